"""Latest row per key: the last position of a taxi and last-write-wins ping keys.

Both are aggregations with ``max_by`` over the arrival order, which Spark
combines map-side before the shuffle, so a key with many rows costs one
partial result per input partition rather than one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.sources.feeds import ARRIVAL_ORDER

PING_KEY = ["taxi_id", "ts"]


def _arrival() -> F.Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def last_position(pings: DataFrame) -> DataFrame:
    """Each taxi's last ping by arrival (not the latest ping time)."""
    last = F.max_by(F.struct("partition", "offset", "ts", "longitude", "latitude"), _arrival())
    return (pings.groupBy("taxi_id").agg(last.alias("p"))
            .select("taxi_id", "p.partition", "p.offset", "p.ts", "p.longitude", "p.latitude"))


def upsert_pings(pings: DataFrame) -> DataFrame:
    """One row per (taxi_id, ts): position and flags of the last-arriving ping with that key.

    Idempotent: applying it to its own output (or the same feed twice) changes nothing.
    """
    last = F.max_by(F.struct("longitude", "latitude", "is_starting", "is_ending"), _arrival())
    return (pings.groupBy(*PING_KEY).agg(last.alias("v"))
            .select("taxi_id", F.col("ts").alias("timestamp"), "v.longitude", "v.latitude",
                    "v.is_starting", "v.is_ending"))


def upsert_conflicts(pings: DataFrame) -> DataFrame:
    """Ping keys reported more than once with differing position or flags."""
    version = F.struct("longitude", "latitude", "is_starting", "is_ending")
    return (pings.groupBy(*PING_KEY)
            .agg(F.count("*").alias("reports"), F.count_distinct(version).alias("versions"))
            .filter(F.col("versions") > 1)
            .select("taxi_id", F.col("ts").alias("timestamp"), "reports", "versions"))
