"""The nearest free taxi against brute force on small made-up tracks."""

import datetime as dt
import math
import random

from roadpulse.operators.dispatch import nearest_free_taxi
from roadpulse.operators.pings import event_time_pings
from tests.helpers import BASE, close, feed_rows


def metres(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6371000 * math.atan2(math.sqrt(min(h, 1)), math.sqrt(1 - min(h, 1)))


def brute_force(pings):
    """``pings``: (taxi, seconds, longitude, latitude, starts, ends) in arrival order."""
    result = {}
    for offset, (taxi, at, lon, lat, starts, _) in enumerate(pings):
        if not starts:
            continue
        free = []
        for other in {p[0] for p in pings} - {taxi}:
            track = sorted((p[1], i) for i, p in enumerate(pings) if p[0] == other and p[1] <= at)
            flags = [pings[i][4] for _, i in track if pings[i][4] or pings[i][5]]
            if track and not (flags and flags[-1]) and at - track[-1][0] <= 600:
                last = pings[track[-1][1]]
                far = metres((lon, lat), last[2:4])
                if far <= 3000:
                    free.append((far, other, BASE + dt.timedelta(seconds=last[1])))
        result[offset] = min(free, default=(None, None, None))
    return result


def nearest(spark, pings):
    lines = [f"{t},{BASE + dt.timedelta(seconds=s):%Y-%m-%d %H:%M:%S},{lon!r},{lat!r},{str(a).lower()},{str(b).lower()}" for t, s, lon, lat, a, b in pings]
    rows = nearest_free_taxi(event_time_pings(feed_rows(spark, lines), "flagged")).collect()
    return {r.offset: (r.distance_m, r.free_taxi_id, r.free_ts) for r in rows}


def same(got, want):
    assert got.keys() == want.keys()
    for key, (far, taxi, ts) in want.items():
        assert close(got[key][0], far, 1e-6) and got[key][1:] == (taxi, ts), (key, got[key], want[key])


def test_random_tracks_match_brute_force(spark):
    rng = random.Random(8)
    for lon, lat in ((116.4, 39.9), (179.99, -16.8), (20.0, 89.98)):  # a city, the date line, a pole
        pings = [(str(rng.randrange(12)), rng.randrange(7200) // 5 * 5, (lon + rng.gauss(0, 0.02) + 180) % 360 - 180, lat + rng.gauss(0, 0.01),
                  rng.random() < 0.15, rng.random() < 0.2) for _ in range(350)]
        got, want = nearest(spark, pings), brute_force(pings)
        same(got, want)
        assert sum(v[1] is not None for v in want.values()) > 10


def test_ties_age_and_later_pings(spark):
    pings = [("b", 0, 10.0, 50.0, False, False), ("a", 0, 10.0, 50.0, False, False), ("c", 600, 10.0, 50.0, True, False),  # equally near; just young enough
             ("c", 601, 10.0, 50.0, True, False),  # too old by a second
             ("a", 700, 10.0, 50.0, False, False), ("a", 700, 11.0, 50.0, False, False), ("c", 700, 10.0, 50.0, True, False),  # the later of two at one time is far away
             ("b", 800, 10.0, 50.0, True, True), ("c", 800, 10.0, 50.0, True, False)]  # both flags start a trip
    got = nearest(spark, pings)
    same(got, brute_force(pings))
    assert [got[i][1] for i in (2, 3, 6, 7, 8)] == ["a", None, None, None, None]
