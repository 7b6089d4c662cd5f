"""Removing position jumps from tracks.

A round looks at each taxi's kept pings in event-time order and removes, all at once, every ping
reached from its predecessor faster than the limit. Rounds repeat until one removes nothing.

The fate of a ping depends on earlier pings only: it meets its predecessor first, and once that is
removed the next earlier ping which outlasts it, and so on. One pass in event order therefore finds
the round that removes each ping. It carries the pings that a later one can still meet: the last
kept ping and those removed after it, each in an earlier round than the one before.

Long tracks are cut into parts of about equal row counts, at full hours. Tasks walk the parts side by
side, each from a guess of what the part before carries over. Parts are walked again only where that
guess was wrong, so the number of Spark jobs depends neither on rounds nor on the length of tracks,
but on how many parts in a row a wrong guess reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import EARTH_RADIUS_M
from roadpulse.session import checkpoint_root, ship_package

PART_ROWS = 200_000
KEPT = 2**31 - 1  # stands for the round that removes a ping which stays
WALK_ORDER = ["time", "arrived", "partition", "offset"]
PING = [*WALK_ORDER, "longitude", "latitude"]
WALKED = ("taxi_id string, part int, last_part int, time long, arrived long, partition int, offset long, "
          "longitude double, latitude double, gone int, carried boolean")


def _too_fast(lon1, lat1, time1, lon2, lat2, time2, limit: float):
    """Whether the great circle from the first to the second ping takes more than ``limit`` m/s; never at equal times."""
    phi1, phi2 = np.radians(lat1), np.radians(lat2)
    a = (np.sin((phi2 - phi1) / 2) ** 2
         + np.cos(phi1) * np.cos(phi2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2)
    a = np.minimum(a, 1.0)
    metres = 2 * EARTH_RADIUS_M * np.arctan2(np.sqrt(a), np.sqrt(1 - a))
    return (time2 != time1) & (metres > limit * ((time2 - time1) / 1e6))


def _removal_round(ahead: list[tuple], ping: tuple, limit: float) -> int:
    """The round that removes a ping, given the earlier pings it can meet and their own rounds."""
    round_no = 1
    for gone, met in reversed(ahead):
        if _too_fast(met[4], met[5], met[0], ping[4], ping[5], ping[0], limit):
            return round_no
        if gone == KEPT:
            break
        round_no = gone + 1
    return KEPT


def _carried(current: tuple | None, ahead: list[tuple]) -> list[tuple]:
    """What a finished part hands to the next one, as rows of that part."""
    if current is None or current[1] == current[2]:
        return []
    taxi, part, last = current
    return [(taxi, part + 1, last, *ping, gone, True) for gone, ping in ahead]


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _walk(batches: Iterator[pa.RecordBatch], limit: float) -> Iterator[pa.RecordBatch]:
    """Find the removal round of each ping; rows come sorted by taxi, part and event order.

    Rows that already have a round were carried over from the part before and aren't returned.
    """
    current, ahead, schema = None, [], None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        taxis, part, last = batch["taxi_id"], batch["part"].to_numpy(), batch["last_part"].to_numpy()
        ping = [batch[c].to_numpy() for c in PING]
        time, lon, lat = ping[0], ping[4], ping[5]
        known = batch["gone"].fill_null(0).to_numpy()
        code = taxis.dictionary_encode().indices.to_numpy()
        starts = np.ones(n, bool)
        starts[1:] = (code[1:] != code[:-1]) | (part[1:] != part[:-1])
        starts[0] = current is None or current[:2] != (taxis[0].as_py(), part[0])
        jumps = np.zeros(n + 1, bool)
        jumps[1:n] = _too_fast(lon[:-1], lat[:-1], time[:-1], lon[1:], lat[1:], time[1:], limit) & ~starts[1:]
        visits = starts | jumps[:n] | (known > 0)
        visits = np.append(np.flatnonzero(visits), n)
        gone, finished, i = np.full(n, KEPT, np.int32), [], 0
        while i < n:
            if starts[i]:
                finished += _carried(current, ahead)
                current, ahead = (taxis[i].as_py(), int(part[i]), int(last[i])), []
            if not ahead and part[i] and not known[i] and jumps[i + 1]:
                i += 1  # nothing was carried over yet: a guess had better not start at a displaced ping
                continue
            here = tuple(c[i].item() for c in ping)
            gone[i] = known[i] or _removal_round(ahead, here, limit)
            while ahead and ahead[-1][0] <= gone[i]:
                ahead.pop()
            ahead.append((int(gone[i]), here))
            if gone[i] < KEPT:
                i += 1
                continue
            following = int(visits[np.searchsorted(visits, i, "right")])  # all pings up to there stay
            if following - 1 > i:
                ahead = [(KEPT, tuple(c[following - 1].item() for c in ping))]
            i = following
        own = pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("taxi_id", "part", "last_part", *PING)), pa.array(gone), pa.array(np.zeros(n, bool))],
            ["taxi_id", "part", "last_part", *PING, "gone", "carried"])
        schema = own.schema
        yield own.filter(pa.array(known == 0))
        yield _as_batch(finished, schema)
    if schema is not None:
        yield _as_batch(_carried(current, ahead), schema)


def _walked(tracks: DataFrame, limit: float) -> DataFrame:
    """Every ping with the round that removes it, and what each part carries over to the next."""
    ordered = (tracks.select("taxi_id", "part", "last_part", *PING, "gone").repartition("taxi_id", "part")
               .sortWithinPartitions("taxi_id", "part", *WALK_ORDER))
    return ordered.mapInArrow(partial(_walk, limit=limit), WALKED).checkpoint(eager=True)


def _in_parts(pings: DataFrame, part_rows: int) -> DataFrame:
    """Number the parts of each taxi's track; a part ends with the hour in which it reaches ``part_rows``."""
    hours = pings.groupBy("taxi_id", "bucket").agg(F.count("*").alias("n"))
    track = Window.partitionBy("taxi_id")
    before = F.sum("n").over(track.orderBy("bucket")) - F.col("n")
    parts = (hours.withColumn("block", F.floor(before / part_rows))
             .withColumn("part", F.dense_rank().over(track.orderBy("block")) - 1)
             .withColumn("last_part", F.max("part").over(track)))
    return pings.join(parts.select("taxi_id", "bucket", "part", "last_part"), ["taxi_id", "bucket"])


def jump_filtered_track(pings: DataFrame, max_speed_mps: float = 50.0, part_rows: int = PART_ROWS) -> DataFrame:
    """Pings kept after repeated jump removal, with ``rounds``: rounds the taxi needed.

    ``pings`` are event-time bucketed pings (``event_time_pings``). The last round, which removes
    nothing, counts too, so a taxi that never loses a ping needs one. ``part_rows`` is the number of
    pings after which a track is cut for another task; it doesn't change the result.
    """
    checkpoint_root(pings.sparkSession)
    ship_package(pings.sparkSession)
    plain = pings.select("taxi_id", "bucket", F.unix_micros("ts").alias("time"), F.unix_micros("timestamp").alias("arrived"),
                         "partition", "offset", "longitude", "latitude").checkpoint(eager=True)
    tracks = _in_parts(plain, part_rows).withColumn("gone", F.lit(None).cast("int"))
    carried = _walked(tracks.where("last_part > 0"), max_speed_mps).where("carried")
    settled: list[DataFrame] = []
    while True:
        walked = _walked(tracks.unionByName(carried.select("taxi_id", "part", "last_part", *PING, "gone"),
                                            allowMissingColumns=True), max_speed_mps)
        given, found = (frame.select("taxi_id", "part", "partition", "offset", "gone")
                        for frame in (carried, walked.where("carried")))
        wrong = (given.exceptAll(found).union(found.exceptAll(given)).select("taxi_id").distinct().checkpoint(eager=True))
        settled.append(walked.where("not carried").join(wrong, "taxi_id", "left_anti"))
        if wrong.isEmpty():
            break
        tracks = tracks.join(wrong, "taxi_id", "left_semi")
        carried = walked.where("carried").join(wrong, "taxi_id", "left_semi")
    result = reduce(DataFrame.unionByName, settled)
    removed = F.max(F.when(F.col("gone") < KEPT, F.col("gone")))
    rounds = result.groupBy("taxi_id").agg((F.coalesce(removed, F.lit(0)) + 1).cast("int").alias("rounds"))
    return (result.where(F.col("gone") == KEPT).join(rounds, "taxi_id")
            .select("partition", "offset", "taxi_id", F.timestamp_micros("time").alias("ts"), "longitude", "latitude", "rounds"))
