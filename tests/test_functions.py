"""Column functions: parsing rules, great-circle distance and two-decimal rendering."""

import datetime as dt

from pyspark.sql import functions as F

from roadpulse.functions import (
    EARTH_RADIUS_M,
    haversine,
    parse_coordinate,
    parse_epoch_millis,
    parse_int32,
    parse_wall_time,
    parse_wall_time_fraction,
    two_decimals,
)
from tests.helpers import close


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_wall_time_accepts_unpadded_and_rejects_impossible(spark):
    got = _one(spark, parse_wall_time, [
        "2026-03-02 09:05:07", "2026-3-2 9:5:7", "2026-02-30 10:00:00", "2026-03-02 25:10:00",
        "2026-03-02T10:00:00", "not-a-time", "", None, "2026-03-02 10:00:00.5", "26-03-02 10:00:00",
        " 2026-03-02 10:00:00", "2026-03-02 10:00:60", "2024-02-29 00:00:00"])
    assert got == [dt.datetime(2026, 3, 2, 9, 5, 7), dt.datetime(2026, 3, 2, 9, 5, 7), None, None,
                   None, None, None, None, None, None, None, None, dt.datetime(2024, 2, 29)]


def test_wall_time_fraction_keeps_microseconds(spark):
    got = _one(spark, parse_wall_time_fraction, [
        "2026-03-02 09:05:07", "2026-03-02 09:05:07.5", "2026-03-02 09:05:07.123456789",
        "2026-03-02 09:05:07.", "2026-03-02 09:05:07.1234567890"])
    assert got == [dt.datetime(2026, 3, 2, 9, 5, 7), dt.datetime(2026, 3, 2, 9, 5, 7, 500000),
                   dt.datetime(2026, 3, 2, 9, 5, 7, 123456), None, None]


def test_coordinates_must_be_finite_decimals(spark):
    got = _one(spark, parse_coordinate, [
        "116.40", " 39.9 ", "-1.5e2", ".5", "1.", "NaN", "Infinity", "1e400", "abc", "", None, "1,2", "+3"])
    assert got == [116.4, 39.9, -150.0, 0.5, 1.0, None, None, None, None, None, None, None, 3.0]


def test_epoch_and_integer_fields(spark):
    assert _one(spark, parse_epoch_millis, ["1201964400000", "1201964400", "12.5", "", "-1"]) == [
        dt.datetime(2008, 2, 2, 15, 0), dt.datetime(1970, 1, 14, 21, 52, 44, 400000), None, None,
        dt.datetime(1969, 12, 31, 23, 59, 59, 999000)]
    assert _one(spark, parse_int32, ["0", "1", "-1", "2", "true", " 1", "2147483648", ""]) == [
        0, 1, -1, 2, None, None, None, None]


def test_haversine_worked_distances(spark):
    cases = [((0, 0, 0, 0), 0.0), ((0, 0, 0, 1), 111194.927), ((179.5, 0, -179.5, 0), 111194.927),
             ((0, 0, 90, 0), 10007543.398), ((0, 8, 180, -8), 20015086.796)]
    df = spark.createDataFrame([tuple(float(x) for x in c) for c, _ in cases], "lon1 double, lat1 double, lon2 double, lat2 double")
    got = [r[0] for r in df.select(haversine(lon1=F.col("lon1"), lat1=F.col("lat1"), lon2=F.col("lon2"),
                                             lat2=F.col("lat2"), radius=EARTH_RADIUS_M)).collect()]
    for value, (_, expected) in zip(got, cases):
        assert abs(value - expected) < 1e-3
    nulls = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "lon1 double, lat1 double, lon2 double, lat2 double")
    assert nulls.select(haversine(lon1=F.col("lon1"), lat1=F.col("lat1"), lon2=F.col("lon2"),
                                  lat2=F.col("lat2"), radius=1.0)).first()[0] is None


def test_haversine_is_symmetric(spark):
    df = spark.createDataFrame([(116.4, 39.9, -46.6, -23.5), (0.0, 89.9, 180.0, -89.9)],
                               "a double, b double, c double, d double")
    fwd = haversine(lon1=F.col("a"), lat1=F.col("b"), lon2=F.col("c"), lat2=F.col("d"), radius=1.0)
    back = haversine(lon1=F.col("c"), lat1=F.col("d"), lon2=F.col("a"), lat2=F.col("b"), radius=1.0)
    for r in df.select(fwd, back).collect():
        assert close(r[0], r[1], 1e-12)


def test_two_decimals_rounds_half_up_from_shortest_form(spark):
    assert _one(spark, two_decimals, [2.675, 11.1, 1111.949266, -11.119493, 0.0, None, float("nan")],
                "double") == ["2.68", "11.10", "1111.95", "-11.12", "0.00", None, None]
