"""Trip documents for a search index keyed by taxi id.

Documents are indexed with the taxi id as document id, so a later trip replaces
an earlier one. ``bulk_lines`` renders the newline-delimited bulk request body
(an action line, then the document) as a column, so any writer can send it
partition by partition; the index content itself is kept as a keyed table.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roadpulse.operators.trips import trip_document
from roadpulse.session import ship_package

INDEX = "average_speed_distance"


def last_document_per_id(docs: DataFrame) -> DataFrame:
    """The document whose trip end arrived last, per doc id (what the index finally holds)."""
    arrival = F.struct("timestamp", "end_partition", "end_offset")
    last = F.max_by(F.struct("document", "timestamp", "end_partition", "end_offset"), arrival)
    return docs.groupBy("doc_id").agg(last.alias("d")).select("doc_id", "d.*")


def bulk_lines(docs: DataFrame, index: str) -> DataFrame:
    """Bulk request lines: ``{"index":{"_index":..,"_id":..}}`` followed by the document."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col("doc_id").alias("_id")).alias("index")))
    return docs.select(F.explode(F.array(action, F.col("document"))).alias("value"))


def stored_documents(stored_trips: DataFrame) -> DataFrame:
    """The documents of a keyed trip table; missing, NaN and infinite numbers become null."""
    distance, speed = (F.when(F.abs(c) < float("inf"), F.col(c)) for c in ("trip_distance", "average_speed"))
    return stored_trips.select(F.col("taxi_id").alias("doc_id"), trip_document(F.col("taxi_id"), distance, speed).alias("document"))


def deliver(docs: DataFrame, send: Callable[[str], None], index: str = INDEX, request_documents: int = 500,
            attempts: int = 5, wait_s: float = 1.0) -> None:
    """Send documents (doc_id, document; one for each id) to a search system as bulk requests.

    ``send`` gets the body of one request and raises if any of it fails. It runs in the tasks, so requests go
    out in parallel and never pass the driver. A failed request is sent again, each time after twice the wait;
    one that fails ``attempts`` times fails the call. Documents replace each other by id, so repeating is safe.
    """
    ship_package(docs.sparkSession)

    def send_all(rows: Iterator[Row]) -> None:
        bodies = iter(lambda: "".join(f"{row.action}\n{row.document}\n" for row in islice(rows, request_documents)), "")
        for body in bodies:
            for attempt in range(attempts):
                try:
                    send(body)
                    break
                except Exception:
                    if attempt == attempts - 1:
                        raise
                    time.sleep(wait_s * 2 ** attempt)

    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    docs.select(action.alias("action"), "document").foreachPartition(send_all)


def http_sender(url: str, timeout_s: float = 30.0) -> Callable[[str], None]:
    """A ``send`` for ``deliver`` that posts to the bulk endpoint of a search server, such as http://search:9200/_bulk."""
    def send(body: str) -> None:
        request = urllib.request.Request(url, body.encode(), {"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            if json.load(response).get("errors"):
                raise OSError(f"{url} refused some documents of a request")

    return send
