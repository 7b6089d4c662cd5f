"""Trajectory log files: one text file per taxi, one ping per line.

A directory scan yields the same table as the exported ``log_lines`` table
(``file_name``, ``line_no``, ``line``), so every log job works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.sequence import with_running
from roadpulse.sources.feeds import use_utc


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """The exported lines table: ``file_name``, ``line_no``, ``line``."""
    use_utc(spark)
    return spark.read.parquet(path).select("file_name", "line_no", "line")


def read_log_directory(spark: SparkSession, directory: str) -> DataFrame:
    """Lines of every file in ``directory`` (not recursive) as ``file_name, line_no, line``.

    Line numbers follow each file's byte order. Spark already hides names
    starting with '_' or '.'. Large files are split across tasks; a line's
    number is a running count per file over (split start, position in split),
    computed per split and stitched, so one huge file is not numbered by a
    single task.
    """
    text = (spark.read.option("lineSep", "\n").text(directory)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("pos"),
                    F.col("value").alias("line")))
    numbered = with_running(text, ["file_name"], ["block", "pos"], "block",
                            {"line_no": ("count", F.lit(1))})
    return numbered.select("file_name", F.col("line_no").cast("long"), "line")
