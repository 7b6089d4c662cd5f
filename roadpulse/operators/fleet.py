"""The fleet as a whole: positions at equal times, pickup zones, demand forecasts and one position history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.analytics import grid_cell
from roadpulse.operators.pings import TAXI
from roadpulse.operators.sequence import with_previous
from roadpulse.session import checkpoint_root
from roadpulse.sources.feeds import ARRIVAL_ORDER

MICROS = 1_000_000


def fleet_snapshots(pings: DataFrame, every_s: int = 300, max_gap_s: int = 1800) -> DataFrame:
    """Each taxi's position at every whole multiple of ``every_s`` seconds.

    ``pings`` are event-time bucketed. A ping at the mark gives the position (``measured``);
    otherwise it is interpolated in time between the pings around the mark, if those are at most
    ``max_gap_s`` apart. Of pings with equal time the last to arrive counts.
    """
    last = F.max_by(F.struct("longitude", "latitude"), F.struct(*ARRIVAL_ORDER))
    fixes = (pings.groupBy("taxi_id", "bucket", "ts").agg(last.alias("fix"))
             .select("taxi_id", "bucket", "ts", "fix.*"))
    step = F.lit(every_s * MICROS)
    paired = (with_previous(fixes, TAXI, ["ts"], "bucket", ["ts", "longitude", "latitude"])
              .withColumn("now", F.unix_micros("ts")).withColumn("before", F.unix_micros("prev.ts")))
    last_mark = F.col("now") - F.pmod("now", step)
    first_mark = F.col("before") - F.pmod("before", step) + step
    near = F.coalesce(F.col("now") - F.col("before") <= max_gap_s * MICROS, F.lit(False))
    marks = (F.when(near & (first_mark <= last_mark), F.sequence(first_mark, last_mark, step))
             .when(~near & (last_mark == F.col("now")), F.array(last_mark)))
    placed = paired.withColumn("mark", F.explode(marks))
    measured = F.col("mark") == F.col("now")
    share = (F.col("mark") - F.col("before")) / (F.col("now") - F.col("before"))

    def at_mark(name: str) -> Column:
        between = F.col(f"prev.{name}") + (F.col(name) - F.col(f"prev.{name}")) * share
        return F.when(measured, F.col(name)).otherwise(between).alias(name)

    return placed.select("taxi_id", F.timestamp_micros("mark").alias("at"), at_mark("longitude"),
                         at_mark("latitude"), measured.alias("measured"))


def on_the_map(longitude: Column, latitude: Column) -> Column:
    """Whether a position is a fix: within the coordinate ranges and not exactly 0,0."""
    return longitude.between(-180, 180) & latitude.between(-90, 90) & ~((longitude == 0) & (latitude == 0))


def pickup_zones(trips: DataFrame, factor: float = 2.0) -> DataFrame:
    """Cells of a hundredth of a degree where trips start unusually often, joined into zones.

    A cell is busy with more than ``factor`` times the mean pickups of all cells that have any. Busy
    cells that touch, also at a corner, share a zone, which is named by its first cell.
    """
    longitude, latitude = F.col("start_longitude"), F.col("start_latitude")
    cells = (trips.filter(on_the_map(longitude, latitude))
             .groupBy(grid_cell("start_longitude").alias("cell_x"), grid_cell("start_latitude").alias("cell_y"))
             .agg(F.count("*").alias("pickups")))
    mean = cells.agg(F.avg("pickups").alias("mean"))  # one row
    busy = (cells.join(F.broadcast(mean), F.col("pickups") > factor * F.col("mean"))
            .select("cell_x", "cell_y", "pickups"))
    zones = _touching(busy)
    totals = zones.groupBy("zone").agg(F.count("*").alias("zone_cells"), F.sum("pickups").alias("zone_pickups"))
    return zones.join(totals, "zone").select("cell_x", "cell_y", "pickups", F.col("zone.x").alias("zone_x"),
                                             F.col("zone.y").alias("zone_y"), "zone_cells", "zone_pickups")


def _touching(cells: DataFrame) -> DataFrame:
    """Add ``zone``: the smallest cell that is reachable over touching cells.

    Each round joins every zone to the smallest zone beside it and follows those links to their
    ends, so the number of rounds grows with the logarithm of a chain's length.
    """
    checkpoint_root(cells.sparkSession)
    zoned = cells.withColumn("zone", F.struct(F.col("cell_x").alias("x"), F.col("cell_y").alias("y"))).checkpoint()
    around = F.array(*[F.struct(F.lit(x).alias("dx"), F.lit(y).alias("dy")) for x in (-1, 0, 1) for y in (-1, 0, 1) if x or y])
    while True:
        beside = (zoned.select("cell_x", "cell_y", "zone", F.explode(around).alias("d"))
                  .select((F.col("cell_x") + F.col("d.dx")).alias("cell_x"), (F.col("cell_y") + F.col("d.dy")).alias("cell_y"),
                          F.col("zone").alias("other")))
        links = (zoned.join(beside, ["cell_x", "cell_y"]).groupBy("zone").agg(F.min("other").alias("up"))
                 .filter("up < zone").checkpoint())
        if links.isEmpty():
            return zoned
        while True:  # pointer doubling: a zone whose parent has a parent moves up to it
            parents = links.select(F.col("zone").alias("up"), F.col("up").alias("top"))
            links = links.join(parents, "up", "left").select("zone", F.coalesce("top", "up").alias("up"),
                                                             F.col("top").isNotNull().alias("moved")).checkpoint()
            if links.filter("moved").isEmpty():
                break
        zoned = (zoned.join(links.select("zone", "up"), "zone", "left")
                 .select("cell_x", "cell_y", "pickups", F.coalesce("up", "zone").alias("zone")).checkpoint())


def pickup_demand_forecast(pings: DataFrame) -> DataFrame:
    """Pickups expected per area (a tenth of a degree) and hour of the latest day, beside the actual ones.

    The forecast is the area's mean hourly rate over the earlier days, shaped by the fleet's daily
    profile. The profile counts for less the fewer pickups it rests on, so little data gives a flat
    forecast.
    """
    longitude, latitude = F.col("longitude"), F.col("latitude")
    counts = (pings.filter(F.col("is_starting") & on_the_map(longitude, latitude))
              .groupBy(F.to_date("ts").alias("date"), grid_cell("longitude", 10).alias("area_x"),
                       grid_cell("latitude", 10).alias("area_y"), F.hour("ts").alias("hour"))
              .agg(F.count("*").alias("n")))
    latest = F.broadcast(counts.agg(F.max("date").alias("day")))  # one row
    split = counts.join(latest, F.col("date") <= F.col("day"))
    past = split.filter("date < day")
    profile = past.groupBy("hour").agg(F.sum("n").alias("hour_n"))  # at most 24 rows
    total = past.groupBy("day").agg(F.sum("n").alias("total"), F.count_distinct("date").alias("days"))  # one row
    areas = past.groupBy("area_x", "area_y").agg(F.sum("n").alias("area_n"))
    actual = split.filter("date = day").select("area_x", "area_y", "hour", F.col("n").alias("actual"))
    rows = (areas.join(F.broadcast(total)).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .join(F.broadcast(profile), "hour", "left").join(actual, ["area_x", "area_y", "hour"], "left"))
    flat = F.col("area_n") / (24 * F.col("days"))
    trust = F.col("total") / (F.col("total") + 2400)
    shape = 24 * F.coalesce("hour_n", F.lit(0)) / F.col("total")
    return rows.select("day", "area_x", "area_y", "hour", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
                       (flat * (1 + trust * (shape - 1))).alias("forecast"))


def ping_history(topics: dict[str, DataFrame], log_pings: DataFrame, stored_pings: DataFrame) -> DataFrame:
    """One position per taxi and time from everything that reported it, with the number of reports.

    ``topics`` are decoded pings by source name. The message that arrived last wins; without one, the
    stored row; without that, the last line of the last log file.
    """
    empty = {"arrived": "timestamp", "partition": "int", "offset": "long", "file_name": "string", "line_no": "long"}

    def reports(pings: DataFrame, source: str, rank: int, **known: str) -> DataFrame:
        order = [F.col(known[c]).cast(t).alias(c) if c in known else F.lit(None).cast(t).alias(c) for c, t in empty.items()]
        order.insert(1, F.lit(source).alias("source"))
        return pings.select("taxi_id", F.col("ts").alias("timestamp"), F.struct("longitude", "latitude", F.lit(source).alias("source")).alias("report"),
                            F.struct(F.lit(rank).alias("rank"), *order).alias("order"))

    parts = [reports(pings, name, 3, arrived="timestamp", partition="partition", offset="offset") for name, pings in topics.items()]
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) for c in ("longitude", "latitude")]
    parts += [reports(stored_pings.filter(finite[0] & finite[1]).withColumnRenamed("timestamp", "ts"), "stored", 2),
              reports(log_pings, "log", 1, file_name="file_name", line_no="line_no")]
    merged = reduce(DataFrame.unionByName, parts).groupBy("taxi_id", "timestamp").agg(
        F.max_by("report", "order").alias("report"), F.count("*").alias("reports"))
    return merged.select("taxi_id", "timestamp", "report.*", "reports")
