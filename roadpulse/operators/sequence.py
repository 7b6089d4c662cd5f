"""Per-key sequential operators that stay parallel when one key is huge.

Segment speeds, trip pairing and running statistics all walk each taxi's
messages in order. A plain ``Window.partitionBy(taxi)`` puts all of a taxi's
rows into one task, so one busy taxi (or a misconfigured device flooding one
key) would make the whole job wait on a single core.

These operators instead split every key into ordered *buckets* (by default an
hour of the ordering time), run the window inside each ``(key, bucket)`` and
stitch the bucket boundaries back together with a small per-bucket summary:

1. ``lag`` / running aggregates inside each ``(key, bucket)``;
2. one summary row per non-empty ``(key, bucket)``: its last row or totals;
3. a window over the summaries (rows = buckets, not messages) gives each bucket
   what came before it;
4. an equi-join on ``(key, bucket)`` fills the first row of each bucket.

The big data is shuffled once, by ``(key, bucket)``; the summary is as large as
the number of non-empty buckets. The bucket must be a non-decreasing function
of the ordering, so that ordering by ``(bucket, order)`` equals ordering by
``order``. Operators keep the bucket column, so chained operators reuse the
same partitioning without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def time_bucket(ts: Column | str, micros: int = HOUR_MICROS) -> Column:
    """Bucket number of a timestamp: whole ``micros`` periods since the epoch."""
    column = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(column) / F.lit(micros)).cast("long")


MINUTE_MICROS = 60_000_000


def split_hot_buckets(df: DataFrame, keys: Sequence[str], ts: str, hot_rows: int,
                      coarse_micros: int = HOUR_MICROS, fine_micros: int = MINUTE_MICROS,
                      name: str = "bucket") -> DataFrame:
    """Add bucket ``name``: the coarse period, split into fine periods where one key is hot.

    A key holding more than ``hot_rows`` rows in one coarse period (say a
    device flooding one hour) gets fine buckets there, so no window group
    exceeds about ``hot_rows`` rows unless a key floods a single fine period.
    The buckets stay non-decreasing in ``ts`` within each key: coarse period c
    is numbered ``c * ratio`` and its fine periods ``c * ratio`` to
    ``c * ratio + ratio - 1``.

    Hot pairs are found with a map-side combined count; there are at most
    ``total rows / hot_rows`` of them, which bounds the broadcast.
    """
    ratio = coarse_micros // fine_micros
    micros = F.unix_micros(F.col(ts))
    with_coarse = df.withColumn("__coarse", F.floor(micros / F.lit(coarse_micros)).cast("long"))
    hot = (with_coarse.groupBy(*keys, "__coarse").count().filter(F.col("count") > hot_rows)
           .select(*keys, "__coarse", F.lit(True).alias("__hot")))
    joined = with_coarse.join(F.broadcast(hot), [*keys, "__coarse"], "left")
    fine = F.floor(micros / F.lit(fine_micros)).cast("long")
    bucket = F.when(F.col("__hot"), fine).otherwise(F.col("__coarse") * F.lit(ratio))
    return joined.withColumn(name, bucket).drop("__coarse", "__hot")


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def drop_adjacent_copies(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                         bucket: str, identity: Sequence[str]) -> DataFrame:
    """Keep one of each run of identical rows.

    Copies share every column, so they land in the same ``(key, bucket)`` and
    sort next to each other; comparing with the previous row removes them
    without a shuffle of their own.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    ident = F.struct(*_cols(identity))
    same = F.coalesce(F.lag(ident).over(w) == ident, F.lit(False))
    return df.withColumn("__copy", same).filter(~F.col("__copy")).drop("__copy")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                  carry: Sequence[str], name: str = "prev") -> DataFrame:
    """Add struct column ``name`` holding ``carry`` of the key's previous row in ``order``.

    The first row of each key gets null.
    """
    payload = F.struct(*_cols(carry))
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    inner = df.withColumn("__prev_in", F.lag(payload).over(w))
    last = inner.groupBy(*keys, bucket).agg(
        F.max_by(payload, F.struct(*_cols(order))).alias("__last"))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    before = last.select(*keys, bucket, F.lag("__last").over(wb).alias("__prev_bucket"))
    return (inner.join(before, [*keys, bucket], "left")
            .withColumn(name, F.coalesce("__prev_in", "__prev_bucket"))
            .drop("__prev_in", "__prev_bucket"))


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
              carry: Sequence[str], name: str = "next") -> DataFrame:
    """Add struct column ``name`` holding ``carry`` of the key's next row in ``order``; null for the last."""
    payload = F.struct(*_cols(carry))
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    inner = df.withColumn("__next_in", F.lead(payload).over(w))
    first = inner.groupBy(*keys, bucket).agg(F.min_by(payload, F.struct(*_cols(order))).alias("__first"))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    after = first.select(*keys, bucket, F.lead("__first").over(wb).alias("__next_bucket"))
    return (inner.join(after, [*keys, bucket], "left")
            .withColumn(name, F.coalesce("__next_in", "__next_bucket")).drop("__next_in", "__next_bucket"))


def _last_non_null(col: Column) -> Column:
    return F.last(col, ignorenulls=True)


_WITHIN = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "last": _last_non_null}
_ACROSS = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min, "last": _last_non_null}


def with_running(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                 aggs: dict[str, tuple], include_current: bool = True) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``, in one pass.

    ``aggs`` maps an output name to ``(kind, column)`` or ``(kind, column,
    include_current)`` with kind ``sum``, ``count``, ``max``, ``min`` or
    ``last`` (the last non-null value). With ``include_current`` the frame
    ends at the row itself, otherwise at the row before it, so ``last`` of a
    struct excluding the current row is the previous row (``lag``), and
    ``last`` of a value that is null except on marked rows is the previous
    marked row. Sums and counts start at null/0 for a key's first row.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    out = df
    totals, carried, specs = [], [], {}
    for name, spec in aggs.items():
        kind, column = spec[0], spec[1]
        current = spec[2] if len(spec) > 2 else include_current
        col = F.col(column) if isinstance(column, str) else column
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if current else -1)
        specs[name] = kind
        out = out.withColumn(f"__in_{name}", _WITHIN[kind](col).over(frame))
        totals.append(_WITHIN[kind](col).alias(f"__tot_{name}"))
        carried.append(_ACROSS[kind](f"__tot_{name}").over(wb).alias(f"__before_{name}"))
    summary = out.groupBy(*keys, bucket).agg(*totals)
    before = summary.select(*keys, bucket, *carried)
    out = out.join(before, [*keys, bucket], "left")
    for name, kind in specs.items():
        inner, prior = F.col(f"__in_{name}"), F.col(f"__before_{name}")
        if kind in ("sum", "count"):
            zero = F.lit(0) if kind == "count" else F.lit(None)
            value = F.when(inner.isNull() & prior.isNull(), zero).otherwise(
                F.coalesce(inner, F.lit(0)) + F.coalesce(prior, F.lit(0)))
        elif kind == "max":
            value = F.greatest(inner, prior)
        elif kind == "min":
            value = F.least(inner, prior)
        else:
            value = F.coalesce(inner, prior)
        out = out.withColumn(name, value).drop(f"__in_{name}", f"__before_{name}")
    return out


def global_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """1-based rank of every row in a total ``order``, without funnelling rows into one task.

    A global sort range-partitions the rows; inside each sorted partition
    ``monotonically_increasing_id`` counts rows in order, and a prefix sum over
    the per-partition counts (one row per partition) turns those into global
    positions. The sorted rows are checkpointed so both uses see one result.
    """
    from roadpulse.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*_cols(order)).withColumn("__id", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    low_bits = (1 << 33) - 1
    located = (sorted_rows.withColumn("__part", F.shiftright("__id", 33))
               .withColumn("__idx", F.col("__id").bitwiseAND(F.lit(low_bits))))
    counts = located.groupBy("__part").agg(F.count("*").alias("__n"))
    starts = counts.select("__part", F.coalesce(
        F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("__start"))
    # One row per Spark partition: bounded by the partition count, safe to broadcast.
    return (located.join(F.broadcast(starts), "__part")
            .withColumn(name, (F.col("__start") + F.col("__idx") + 1).cast("long"))
            .drop("__id", "__part", "__idx", "__start"))
