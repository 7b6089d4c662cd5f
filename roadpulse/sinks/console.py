"""Console output of stream rows, printed by the executors that hold them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_rows(rows: DataFrame) -> None:
    """Print every row as JSON on the executor holding it (like a stream's print sink); nothing is collected."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                print("\n".join(batch.column(0).to_pylist()), flush=True)
            yield batch.slice(0, 0)

    lines = rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
    lines.mapInArrow(emit, "line string").write.format("noop").mode("overwrite").save()
