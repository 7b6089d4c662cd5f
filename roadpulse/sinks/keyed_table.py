"""Keyed tables updated in place by micro-batches, stored as bucketed Parquet versions.

Rows are spread over ``buckets`` by a hash of the primary key. Version 0 is the
table's initial content; micro-batch ``b`` adds version ``b + 1``. A merge writes
only its own rows: for each bucket a small manifest per version
(``_manifest/<n>.json``) lists the versions that hold rows of it, and a reader
takes each key's newest row. Once the rows added to a bucket have outgrown those it
began with, the next merge writes the bucket as a whole again. So what all merges
write together grows with the rows merged, not with the table's size at every merge,
and a reader meets few outdated rows.

A replayed batch rebuilds the same version on the same earlier ones, so every merge
(even an additive one) is idempotent under Spark's at-least-once ``foreachBatch``. A
version exists only once its manifest is written, after its data.

The same merges can target a database or a lakehouse table through their own
MERGE statements; this folder form needs nothing beyond Spark and shared storage.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Merge = Callable[[DataFrame, DataFrame], DataFrame]
Parts = dict[int, list[tuple[int, int]]]  # of each bucket: the versions that hold rows of it, oldest first, with their bytes

DELETE = "__delete"
VERSION = "__version"


class KeyedTable:
    """A primary-keyed table kept as bucketed, versioned Parquet under ``path``.

    With ``totals`` (for each value column the aggregate that combines it) merged rows add to the stored ones.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType,
                 buckets: int = 64, totals: dict[str, Callable[[str], Column]] | None = None):
        self.spark, self.path, self.key, self.schema = spark, path.rstrip("/"), list(key), schema
        self.buckets, self.totals = buckets, totals
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._manifests = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_manifest")
        self._fs = self._manifests.getFileSystem(self._conf)

    # ------------------------------------------------------------ storage helpers

    def bucket_of(self) -> Column:
        """Bucket number of a row from its key columns."""
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def _versions(self) -> list[int]:
        if not self._fs.exists(self._manifests):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(self._manifests)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def _manifest(self, version: int) -> Parts:
        stream = self._fs.open(self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_manifest/{version}.json"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {int(b): [(v, size) for v, size in parts] for b, parts in json.loads(text)["buckets"].items()}

    def _write_manifest(self, version: int, buckets: Parts) -> None:
        target = self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_manifest/{version}.json")
        out = self._fs.create(target, True)
        try:
            out.write(bytearray(json.dumps({"buckets": {str(b): parts for b, parts in sorted(buckets.items())}}),
                                "utf-8"))
        finally:
            out.close()

    def _written(self, manifest: Parts, only: set[int] | None = None) -> DataFrame:
        """The rows of the buckets as merges wrote them, outdated ones and deletions included."""
        held: dict[int, list[int]] = {}
        for bucket, parts in manifest.items():
            if only is None or bucket in only:
                for version, _ in parts:
                    held.setdefault(version, []).append(bucket)
        schema = T.StructType([*self.schema, T.StructField(DELETE, T.BooleanType()), T.StructField(VERSION, T.LongType())])
        if not held:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path}/v={v:012d}/bucket={{{','.join(map(str, buckets))}}}" for v, buckets in held.items()]
        return self.spark.read.schema(schema).parquet(*paths)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Each key's rows of its newest version, or with ``totals`` its combined row."""
        if self.totals:
            combined = [total(name).alias(name) for name, total in self.totals.items()]
            return rows.groupBy(*self.key).agg(*combined, F.lit(False).alias(DELETE), F.max(VERSION).alias(VERSION))
        newest = F.max(VERSION).over(Window.partitionBy(*self.key))
        return rows.withColumn("__newest", newest).where(F.col(VERSION) == F.col("__newest")).drop("__newest")

    def _content(self, manifest: Parts, only: set[int] | None = None) -> DataFrame:
        """The table's current rows."""
        rows = self._written(manifest, only)
        if any(len(parts) > 1 for bucket, parts in manifest.items() if only is None or bucket in only):
            rows = self._newest(rows)
        return rows.where(~F.col(DELETE)).select(*self.schema.fieldNames())

    def _write_version(self, rows: DataFrame, version: int) -> dict[int, int]:
        """Write ``rows`` as version ``version``, partitioned by bucket; return the bytes of each bucket written."""
        target = f"{self.path}/v={version:012d}"
        deleted = F.coalesce(F.col(DELETE), F.lit(False)) if DELETE in rows.columns else F.lit(False)
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema]
        with_bucket = (rows.select(*columns, deleted.alias(DELETE), F.lit(version).cast("long").alias(VERSION))
                       .withColumn("bucket", self.bucket_of()))
        # One writer task per bucket: one file per bucket and version. Size
        # ``buckets`` to the table (about a gigabyte per bucket) on large tables.
        (with_bucket.repartition("bucket").write.mode("overwrite")
         .partitionBy("bucket").parquet(target))
        written: dict[int, int] = {}
        for status in self._fs.globStatus(self._jvm.org.apache.hadoop.fs.Path(f"{target}/bucket=*/part-*")) or []:
            bucket = int(status.getPath().getParent().getName().split("=")[1])
            written[bucket] = written.get(bucket, 0) + status.getLen()
        return written

    # ------------------------------------------------------------ table operations

    def exists(self) -> bool:
        return bool(self._versions())

    def create_if_absent(self, initial: DataFrame | None = None) -> None:
        """Write version 0 (``initial`` or an empty table) unless the table exists."""
        if self._versions():
            return
        written = self._write_version(initial, 0) if initial is not None else {}
        self._write_manifest(0, {b: [(0, size)] for b, size in written.items()})

    def read(self, below: int | None = None) -> DataFrame:
        """The newest complete version (strictly older than ``below`` when given)."""
        versions = [v for v in self._versions() if below is None or v < below]
        if not versions:
            raise FileNotFoundError(f"keyed table {self.path} has no version")
        return self._content(self._manifest(versions[-1]))

    def merge(self, incoming: DataFrame, batch_id: int, merge: Merge | None = None,
              attempts: int = 3) -> None:
        """Merge one micro-batch's rows (one per key) as version ``batch_id + 1``.

        Incoming rows replace stored rows with the same key, or add to them in a table with ``totals``; rows
        with a true ``__delete`` column remove their key instead. With ``merge``, a function of the stored and
        the incoming rows gives the new content of the buckets that hold an incoming key.
        A failed attempt is retried; each attempt rebuilds the same version from the
        same base, so retries cannot double-apply.
        """
        version = batch_id + 1
        for attempt in range(1, attempts + 1):
            try:
                manifest = self._manifest(max(v for v in self._versions() if v < version))
                if merge:
                    # At most `buckets` small integers reach the driver.
                    whole = {r[0] for r in incoming.select(self.bucket_of()).distinct().collect()}
                    rows = merge(self._content(manifest, whole), incoming)
                else:
                    whole = {b for b, parts in manifest.items() if len(parts) > 1 and sum(size for _, size in parts[1:]) >= parts[0][1]}
                    rows = self._with_stored(incoming, self._written(manifest, whole), version, whole) if whole else incoming
                updated = {b: parts for b, parts in manifest.items() if b not in whole}
                for bucket, size in self._write_version(rows, version).items():
                    updated[bucket] = [*updated.get(bucket, []), (version, size)]
                self._write_manifest(version, updated)
                return
            except Exception:
                if attempt == attempts:
                    raise

    def _with_stored(self, incoming: DataFrame, stored: DataFrame, version: int, whole: set[int]) -> DataFrame:
        """Incoming rows together with the current stored ones, for buckets that are written as a whole."""
        deleted = F.coalesce(F.col(DELETE), F.lit(False)) if DELETE in incoming.columns else F.lit(False)
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema]
        incoming = incoming.select(*columns, deleted.alias(DELETE), F.lit(version).cast("long").alias(VERSION))
        rows = self._newest(incoming.unionByName(stored))
        return rows.where(~(F.col(DELETE) & self.bucket_of().isin(*whole)))  # no older row is left there to delete

    def next_batch_id(self) -> int:
        """Batch id that follows the newest version (for one-off batch merges)."""
        versions = self._versions()
        return versions[-1] if versions else 0
