"""Jump removal against a plain round-by-round version, on tracks made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from roadpulse.functions import EARTH_RADIUS_M
from roadpulse.operators.jumps import jump_filtered_track
from roadpulse.operators.pings import event_time_pings
from tests.helpers import feed_rows

START = dt.datetime(2026, 3, 2)


def metres(p, q):
    (lon1, lat1), (lon2, lat2) = (map(math.radians, x) for x in (p, q))
    a = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


def round_by_round(track, limit=50.0):
    """Kept offsets and number of rounds; a track is a list of (seconds, offset, (lon, lat))."""
    kept, rounds = sorted(track), 0
    while True:
        rounds += 1
        left = kept[:1] + [q for p, q in zip(kept, kept[1:]) if q[0] == p[0] or metres(p[2], q[2]) / (q[0] - p[0]) <= limit]
        if len(left) == len(kept):
            return {offset: rounds for _, offset, _ in kept}
        kept = left


def tracks():
    rng = random.Random(3)
    drive = [(30 * i, (5.0 + i / 10_000, 50.0)) for i in range(900)]
    far = lambda place: (place[0] + 3, place[1])
    yield "calm", drive
    yield "single", [(s, far(p) if rng.random() < 0.05 else p) for s, p in drive]
    yield "layers", [(s, far(p) if 300 <= i < 500 else p) for i, (s, p) in enumerate(drive)]
    yield "zero", [(s, (0.0, 0.0) if i % 120 == 0 else p) for i, (s, p) in enumerate(drive)]
    yield "two devices", [(s, far(p) if rng.random() < 0.5 else p) for s, p in drive]
    yield "wild", [(30 * rng.randrange(600), (5 + rng.random() / 8, 50 + rng.random() / 8)) for _ in range(500)]
    yield "one", drive[:1]


@pytest.fixture(scope="module")
def feed(spark):
    lines, want = [], {}
    for taxi, track in tracks():
        placed = []
        for seconds, (lon, lat) in track:
            placed.append((seconds, len(lines), (lon, lat)))
            lines.append(f"{taxi},{START + dt.timedelta(seconds=seconds)},{lon!r},{lat!r}")
        want |= round_by_round(placed)
    return feed_rows(spark, lines), want


@pytest.mark.parametrize("part_rows", [1_000_000, 200])
def test_one_pass_equals_removal_round_by_round(feed, part_rows):
    messages, want = feed
    got = jump_filtered_track(event_time_pings(messages, "plain"), part_rows=part_rows).collect()
    assert len(got) == len(want) and {r.offset: r.rounds for r in got} == want
    layers = {r.rounds for r in got if r.taxi_id == "layers"}
    assert layers and min(layers) > 100


def test_empty_feed(spark):
    assert jump_filtered_track(event_time_pings(feed_rows(spark, ["x,y"]), "plain")).count() == 0
