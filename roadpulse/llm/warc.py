"""Web archives (WARC 1.1): write pages as records, and read archives by verifying record boundaries.

Pages may contain the text that opens a record, so finding it doesn't prove a record. Tasks read
their part of a file and give for each such candidate the offset where its successor must start.
Within a part, candidates that follow one another form runs; pointer jumping from the start of each
file then finds the runs that the chain of records passes through. Candidates off the chain are
part of a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored

MAGIC = "WARC/1.1\r\n"
LEAST_SHARED_BYTES = 100  # smaller payloads are always stored


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", compression: str = "none") -> None:
    """Write pages (page_id, url, html) as archive files; a null html has an empty payload.

    Of equal payloads the page with the smallest page_id is a response record, the others are
    revisit records that name it. Line breaks in a url are percent-encoded.
    Files with compression (such as gzip) are read by one task each.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first_id"))
    rows = rows.join(shared, "digest", "left")
    again = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">\r\n"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first_id")))).otherwise(""),
        F.lit("WARC-Target-URI: "), url, F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nX-Payload-Length: "), F.octet_length("payload").cast("string"),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.when(again, "0").otherwise(F.octet_length("payload").cast("string")),
        F.lit("\r\n\r\n"), F.when(again, "").otherwise(F.col("payload")), F.lit("\r\n"))
    rows.select(record).write.option("lineSep", "\r\n").option("compression", compression).text(folder)


def _header(name: str, kind: str = r"[^\r\n]*") -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?i)\r\n{name}:[ \t]*({kind})", 1), F.lit(""))


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The text before, between and after all opening lines of records, with its file, part and turn."""
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("turn"), "value")


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every place that looks like a record: file, start, successor, run, head and payload digest.

    whole tells whether the record ends exactly at the next candidate; only then is the digest known.
    """
    chunks = _chunks(spark, folder)
    head = F.concat(F.lit("\r\n"), F.substring_index("value", "\r\n\r\n", 1))
    chunks = chunks.withColumn("head", F.when(F.instr("value", "\r\n\r\n") > 0, head)).withColumn("length", F.octet_length("value").cast("long"))
    chunks = chunks.withColumn("body", F.octet_length("head") + 2).withColumn("content", _header("Content-Length", r"\d{1,18}").cast("long"))
    whole = F.coalesce(F.col("length") == F.col("body") + F.col("content") + 4, F.lit(False))
    payload = F.substring(F.col("value").cast("binary"), F.col("body") + 1, F.col("content").cast("int"))
    chunks = stored(chunks.select("file", "part", "turn", "length", "body", "content", "head", whole.alias("whole"),
                                  F.when(whole, F.sha2(payload, 256)).alias("digest")), "warc-candidates")
    size = F.col("length") + len(MAGIC)
    parts = chunks.groupBy("file", "part").agg(F.sum(size).alias("size"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    order = Window.partitionBy("file", "part").orderBy("turn")
    placed = chunks.join(parts, ["file", "part"]).withColumn(
        "start", F.col("part_start") + F.sum(size).over(order) - size - len(MAGIC))
    placed = placed.withColumn("successor", F.col("start") + len(MAGIC) + F.col("body") + F.col("content") + 4)
    far = placed.where("not whole and successor is not null").select("file", F.col("successor").alias("start"), F.lit(True).alias("far")).distinct()
    placed = placed.join(far, ["file", "start"], "left")
    opens = F.coalesce(F.lag("successor").over(order) != F.col("start"), F.lit(True)) | F.col("far").isNotNull()
    return placed.withColumn("run", F.max(F.when(opens, F.col("start"))).over(order))


def reachable_runs(found: DataFrame) -> DataFrame:
    """The runs (file, run) that the chain of records from each file's start passes through."""
    runs = stored(found.groupBy("file", "run").agg(F.max_by("successor", "start").alias("next")), "warc-runs")
    reached = runs.where("run = 0").select("file", "run")
    jumps = runs.join(runs.select("file", F.col("run").alias("next")), ["file", "next"]).select("file", "run", "next")
    while not jumps.isEmpty():
        ahead = jumps.select("file", "run", "next")
        reached = stored(reached.union(reached.join(ahead, ["file", "run"]).select("file", F.col("next").alias("run"))).distinct(), "warc-reached")
        onward = ahead.select("file", F.col("run").alias("next"), F.col("next").alias("after"))
        jumps = stored(ahead.join(onward, ["file", "next"]).select("file", "run", F.col("after").alias("next")), "warc-jumps")
    return reached


def _mended(chunks: DataFrame, found: DataFrame, records: DataFrame) -> DataFrame:
    """Give records whose payload holds opening lines the digest of their joined text."""
    torn = records.where("not whole").select("file", F.col("start").alias("record"), "successor", "body", "content")
    if torn.isEmpty():
        return records
    inside = found.select("file", "part", "turn", "start").join(torn, "file").where("start >= record and start < successor")
    pieces = chunks.join(inside, ["file", "part", "turn"]).groupBy("file", "record", "body", "content").agg(
        F.sort_array(F.collect_list(F.struct("start", "value"))).alias("pieces"))
    text = F.array_join(F.col("pieces.value"), MAGIC).cast("binary")
    digests = pieces.select("file", F.col("record").alias("start"),
                            F.sha2(F.substring(text, F.col("body") + 1, F.col("content").cast("int")), 256).alias("mended"))
    return records.join(digests, ["file", "start"], "left").withColumn("digest", F.coalesce("mended", "digest"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all archive files of a folder.

    Returns file, start (byte offset), record_type, record_id, refers_to, url, payload_bytes and
    payload_digest (SHA-256). A revisit record's payload is described by its headers.
    """
    found = candidates(spark, folder)
    records = found.join(reachable_runs(found), ["file", "run"], "left_semi").where("start >= 0")
    records = _mended(_chunks(spark, folder), found, stored(records, "warc-records"))
    revisit = _header("WARC-Type") == "revisit"
    page = lambda name: F.nullif(F.regexp_extract(_header(name), "<urn:page:(.*)>", 1), F.lit(""))
    return records.select(
        "file", "start", _header("WARC-Type").alias("record_type"), page("WARC-Record-ID").alias("record_id"), page("WARC-Refers-To").alias("refers_to"),
        _header("WARC-Target-URI").alias("url"), F.when(revisit, _header("X-Payload-Length", r"\d+").cast("long")).otherwise(F.col("content")).alias("payload_bytes"),
        F.when(revisit, F.regexp_extract(_header("WARC-Payload-Digest"), "sha256:(.*)", 1)).otherwise(F.col("digest")).alias("payload_digest"))
