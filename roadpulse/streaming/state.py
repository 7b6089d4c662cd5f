"""What stream jobs carry from one micro-batch to the next, for each taxi.

A job keeps one row per taxi in a keyed table: its last ping, and the totals so far
where it needs them. These rows are put in front of a batch's pings, so the first ping
of a taxi finds its predecessor there and later ones in the row before them, as in the
batch operators. Window functions work on the whole batch at once, so a taxi with few
pings costs little; a window group is one taxi's rows of one micro-batch, bounded by the
source's rate limit. The table keeps a version for each batch, so a replayed batch
meets the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.operators.segments import elapsed_seconds, segment_distance_m
from roadpulse.operators.trips import PING_COLUMNS, completed_trips, flagged_only, with_trip_metrics
from roadpulse.sinks.keyed_table import DELETE
from roadpulse.sources.feeds import ARRIVAL_ORDER

_PING = [T.StructField("taxi_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
         T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
         T.StructField("ts", T.TimestampType()), T.StructField("longitude", T.DoubleType()),
         T.StructField("latitude", T.DoubleType())]
LAST_PING_SCHEMA = T.StructType(_PING)
STATS_SCHEMA = T.StructType([*_PING, T.StructField("segment_count", T.LongType()), T.StructField("speed_sum", T.DoubleType()),
                             T.StructField("total_distance_m", T.DoubleType())])
OPEN_TRIP_SCHEMA = T.StructType([*_PING, T.StructField("is_starting", T.BooleanType()), T.StructField("is_ending", T.BooleanType())])


def _stream_order() -> WindowSpec:
    """A taxi's rows as they came: the one of earlier batches, then those of this batch by arrival."""
    return Window.partitionBy("taxi_id").orderBy(F.col("earlier").desc(), *ARRIVAL_ORDER)


def _after(earlier: DataFrame, pings: DataFrame) -> DataFrame:
    return pings.withColumn("earlier", F.lit(False)).unionByName(earlier.withColumn("earlier", F.lit(True)), allowMissingColumns=True)


def walked_segments(pings: DataFrame, earlier: DataFrame) -> DataFrame:
    """A batch's pings and the ``earlier`` ones, each with its way from the taxi's previous ping.

    ``speed_mps`` is null unless time moved forward; only such rows (``emitted``) are segments.
    """
    previous = F.lag(F.struct("ts", "longitude", "latitude")).over(_stream_order())
    rows = (_after(earlier, pings).withColumn("prev", previous)
            .select("*", *[F.col(f"prev.{c}").alias(f"prev_{c}") for c in ("ts", "longitude", "latitude")]).drop("prev"))
    rows = rows.withColumn("distance_m", segment_distance_m(rows)).withColumn("elapsed_s", elapsed_seconds(F.col("ts"), F.col("prev_ts")))
    return rows.withColumn("speed_mps", F.when(F.col("elapsed_s") > 0, F.col("distance_m") / F.col("elapsed_s")))


def emitted(rows: DataFrame) -> DataFrame:
    """The segments that end in this batch."""
    return rows.filter(~F.col("earlier") & (F.col("elapsed_s") > 0))


def walked_stats(pings: DataFrame, earlier: DataFrame) -> DataFrame:
    """``walked_segments`` with each taxi's segment count, speed sum and distance up to each row; ``earlier`` holds those so far."""
    totals = {"segment_count": F.lit(1).cast("long"), "speed_sum": F.col("speed_mps"), "total_distance_m": F.col("distance_m")}
    upto = _stream_order().rowsBetween(Window.unboundedPreceding, 0)
    rows = walked_segments(pings, earlier)
    for name, value in totals.items():
        own = F.when(F.col("earlier"), F.col(name)).when(F.col("elapsed_s") > 0, value)
        rows = rows.withColumn(name, F.coalesce(F.sum(own).over(upto), F.lit(0)))
    return rows


def last_rows(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The last row of each taxi that sent pings in this batch: what the next batch meets as its earlier row."""
    last = F.max_by(F.struct(*schema.fieldNames()[1:]), F.struct(*ARRIVAL_ORDER))
    return rows.filter(~F.col("earlier")).groupBy("taxi_id").agg(last.alias("r")).select("taxi_id", "r.*")


def closed_trips(pings: DataFrame, earlier: DataFrame) -> DataFrame:
    """Trips that end in this batch, with their metrics; ``earlier`` holds the starts of open trips."""
    opened = F.lag(F.struct(*PING_COLUMNS, "is_starting")).over(_stream_order())
    rows = _after(earlier, flagged_only(pings)).withColumn("open", opened)
    return with_trip_metrics(completed_trips(rows.filter(~F.col("earlier"))))


def open_trips(pings: DataFrame) -> DataFrame:
    """The new state of each taxi with flagged pings: its last one if that is a start, else a deletion."""
    rows = flagged_only(pings).withColumn("earlier", F.lit(False))
    return last_rows(rows, OPEN_TRIP_SCHEMA).withColumn(DELETE, ~F.col("is_starting"))
