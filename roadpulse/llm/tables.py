"""Small helpers shared by the corpus operators: intermediate tables and Arrow mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.session import run_folder, ship_package


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as a table in the shared folder and read it back.

    Later steps then start from files that survive the loss of an executor, and nothing before
    the table is computed twice.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def map_tasks(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """Apply a function to the Arrow batches of each task, which come in the order of the task's rows."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def map_batches(frame: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Apply a function to every Arrow batch of a frame."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return map_tasks(frame, run, schema)
