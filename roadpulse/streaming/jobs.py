"""The streaming jobs.

Each job reads a topic as a stream (live Kafka, or a folder of exported topic
files), decodes it with the batch decoders, and keeps its per-taxi state in
versioned keyed tables (or Spark's state store), so a stopped job
resumes from its checkpoint without losing or repeating output. Arrival order
across micro-batches is the stream order; inside a batch, rows are ordered by
(broker time, partition, offset).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators import latest, trips
from roadpulse.operators.analytics import taxi_daily_distance
from roadpulse.operators.decode import REASON_FIELD_COUNT, decode_epoch, decode_flagged, decode_plain
from roadpulse.operators.stats import report_line
from roadpulse.sinks.console import print_rows
from roadpulse.sinks import jdbc as jdbc_sink
from roadpulse.sinks.keyed_table import KeyedTable
from roadpulse.sinks.search_index import deliver, last_document_per_id, stored_documents
from roadpulse.streaming import state as st

PING_TABLE_SCHEMA = T.StructType([
    T.StructField("taxi_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("is_starting", T.BooleanType()), T.StructField("is_ending", T.BooleanType())])
TRIP_TABLE_SCHEMA = T.StructType([
    T.StructField("taxi_id", T.StringType()), T.StructField("trip_distance", T.DoubleType()),
    T.StructField("average_speed", T.DoubleType())])
INDEX_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("document", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("end_partition", T.IntegerType()),
    T.StructField("end_offset", T.LongType())])
LAST_POSITION_SCHEMA = T.StructType([
    T.StructField("taxi_id", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType())])
DAILY_SCHEMA = T.StructType([
    T.StructField("taxi_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("segments", T.LongType()), T.StructField("distance_m", T.DoubleType()),
    T.StructField("max_speed_mps", T.DoubleType())])


SPEED_COLUMNS = ["partition", "offset", "taxi_id", "ts", "longitude", "latitude", "distance_m", "elapsed_s", "speed_mps"]

# Buckets of tables with one row per taxi (or per taxi and day).
TAXI_BUCKETS = 8


@dataclass
class StreamRun:
    """One job: where it keeps its checkpoint and outputs, and the queries it runs."""

    folder: str
    queries: list[StreamingQuery] = field(default_factory=list)

    def process_all(self) -> None:
        """Wait until everything that has arrived so far is processed."""
        for query in self.queries:
            query.processAllAvailable()

    def await_termination(self) -> None:
        """Wait until the job is stopped; raises what made it fail."""
        while any(query.isActive for query in self.queries):
            for query in self.queries:
                query.awaitTermination(1)
        for query in self.queries:
            query.awaitTermination()

    def stop(self) -> None:
        """Stop after the current batches; the job resumes when it is started with the same folder."""
        for query in self.queries:
            query.stop()

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.folder}/{name}"


def _run(writer, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Start a stream; with ``available_now`` process everything present, then stop."""
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    run.queries.append(query)
    if available_now:
        query.awaitTermination()
    return query


def _taxi_state(stream: DataFrame, run: StreamRun, name: str, schema: T.StructType) -> KeyedTable:
    """The table of what a job carries from batch to batch, one row per taxi."""
    table = KeyedTable(stream.sparkSession, run.output(name), ["taxi_id"], schema, buckets=TAXI_BUCKETS)
    table.create_if_absent()
    return table


def _decoded(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("reason").isNull()).drop("reason")


def _account(decoded: DataFrame, run: StreamRun, batch_id: int, silent: str | None = None) -> None:
    """Write each rejected message of a batch once, with its reason, and the batch's counts.

    Both are kept under the batch's number, so a batch that runs again replaces them and counts nothing twice.
    """
    messages, rejected = decoded.select("partition", "offset", "reason"), F.col("reason").isNotNull()
    once = messages.dropDuplicates(["partition", "offset"])
    # Copies of a message have the same reason, so only the rejected ones are compared.
    (messages.filter(rejected & ~F.col("reason").eqNullSafe(F.lit(silent))).dropDuplicates(["partition", "offset"])
     .write.mode("overwrite").parquet(f"{run.output('quarantine')}/batch={batch_id}"))
    (once.agg(F.count("*").alias("messages"), F.count(F.when(rejected, 1)).alias("rejected"))
     .write.mode("overwrite").parquet(f"{run.output('counts')}/batch={batch_id}"))


# ------------------------------------------------------------------ speed job

def speed_stream(stream: DataFrame, run: StreamRun, echo: bool = False, available_now: bool = True):
    """Plain topic -> per-taxi speed between consecutive pings, last ping kept as state.

    Lines without exactly four fields are dropped silently, other undecodable
    lines are quarantined, speeds are appended to the ``speeds`` output.
    """
    state = _taxi_state(stream, run, "last_pings", st.LAST_PING_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _account(batch, run, batch_id, silent=REASON_FIELD_COUNT)
        rows = st.walked_segments(_decoded(batch), state.read(below=batch_id + 1)).persist()
        speeds = st.emitted(rows).select(*SPEED_COLUMNS)
        speeds.write.mode("overwrite").parquet(f"{run.output('speeds')}/batch={batch_id}")
        if echo:
            print_rows(speeds)
        state.merge(st.last_rows(rows, st.LAST_PING_SCHEMA), batch_id)
        rows.unpersist()
        batch.unpersist()

    return _run(decode_plain(stream, keep=("timestamp",)).writeStream.foreachBatch(each_batch)
                .option("checkpointLocation", f"{run.checkpoint}/speeds"), run, available_now)


def jump_alert_stream(stream: DataFrame, run: StreamRun, max_speed_mps: float = 50.0, available_now: bool = True) -> StreamingQuery:
    """Plain topic -> segments faster than any taxi can drive, appended to the ``alerts`` output as batches end.

    An alert carries both of its pings. It comes out once, with the batch that brings the later one.
    """
    state = _taxi_state(stream, run, "last_pings", st.LAST_PING_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = st.walked_segments(_decoded(batch), state.read(below=batch_id + 1)).persist()
        alerts = st.emitted(rows).filter(F.col("speed_mps") > max_speed_mps)
        (alerts.select(*SPEED_COLUMNS, "prev_ts", "prev_longitude", "prev_latitude").drop("elapsed_s")
         .write.mode("overwrite").parquet(f"{run.output('alerts')}/batch={batch_id}"))
        state.merge(st.last_rows(rows, st.LAST_PING_SCHEMA), batch_id)
        rows.unpersist()

    return _run(decode_plain(stream, keep=("timestamp",)).writeStream.foreachBatch(each_batch)
                .option("checkpointLocation", f"{run.checkpoint}/alerts"), run, available_now)


# ------------------------------------------------------------------ statistics job

def running_stats_stream(stream: DataFrame, run: StreamRun, available_now: bool = True,
                         kafka_options: dict[str, str] | None = None):
    """Epoch topic -> per-taxi running mean speed and distance -> report lines keyed by taxi.

    Report lines go to the output topic: Kafka with ``kafka_options``, else a
    Parquet topic folder with the Kafka sink's ``key``/``value`` columns (plus
    the source message's partition and offset). Exactly once into files;
    at least once into Kafka.
    """
    state = _taxi_state(stream, run, "running_stats", st.STATS_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _account(batch, run, batch_id)
        rows = st.walked_stats(_decoded(batch), state.read(below=batch_id + 1)).persist()
        line = report_line(F.col("taxi_id"), F.col("speed_sum") / F.col("segment_count"), F.col("total_distance_m"))
        reports = st.emitted(rows).select("partition", "offset", F.encode(F.col("taxi_id"), "UTF-8").alias("key"),
                                          F.encode(line, "UTF-8").alias("value"))
        if kafka_options:
            reports.select("key", "value").write.format("kafka").options(**kafka_options).save()
        else:
            reports.write.mode("overwrite").parquet(f"{run.output('report_topic')}/batch={batch_id}")
        state.merge(st.last_rows(rows, st.STATS_SCHEMA), batch_id)
        rows.unpersist()
        batch.unpersist()

    return _run(decode_epoch(stream, keep=("timestamp",)).writeStream.foreachBatch(each_batch)
                .option("checkpointLocation", f"{run.checkpoint}/reports"), run, available_now)


# ------------------------------------------------------------------ trips

def _follow_trips(stream: DataFrame, run: StreamRun, name: str, use: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
    """Give the trips that each batch of the flagged topic completes to ``use``; the starts of open trips are kept as state."""
    state = _taxi_state(stream, run, "open_trips", st.OPEN_TRIP_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = trips.flagged_only(_decoded(batch)).persist()
        use(st.closed_trips(flagged, state.read(below=batch_id + 1)), batch_id)
        state.merge(st.open_trips(flagged), batch_id)
        flagged.unpersist()

    return _run(decode_flagged(stream, keep=("timestamp",)).writeStream.foreachBatch(each_batch)
                .option("checkpointLocation", f"{run.checkpoint}/{name}"), run, available_now)


def trip_stream(stream: DataFrame, run: StreamRun, available_now: bool = True):
    """Flagged topic -> completed trips, open start per taxi as checkpointed state, written exactly once."""
    def write(done: DataFrame, batch_id: int) -> None:
        done.select(*trips.METRIC_COLUMNS).write.mode("overwrite").parquet(f"{run.output('trips')}/batch={batch_id}")

    return _follow_trips(stream, run, "trips", write, available_now)


def trip_job(stream: DataFrame, run: StreamRun, stored_pings: DataFrame | None = None,
             stored_trips: DataFrame | None = None, echo: bool = False, available_now: bool = True,
             jdbc: dict[str, str] | None = None, send: Callable[[str], None] | None = None):
    """The trip job: one source read feeds the ping table, trip table, index and quarantine.

    Per micro-batch: rejects go to quarantine; decoded pings are (optionally)
    printed and upserted by (taxi_id, timestamp); trips are paired from the
    carried open starts plus the batch's flagged pings; each taxi's last trip is
    upserted by taxi_id and its document indexed by taxi id. Open starts live in
    a versioned keyed table, so a replayed batch recomputes the same result.
    With ``jdbc`` (``url``, ``user``, ``password``) the same per-batch rows are
    also upserted into the database tables ``taxi_data`` and
    ``average_speed_distance``; with ``send`` the documents also go to a search index (see ``search_index.deliver``).
    A live job (``available_now=False``) is awaited and stopped through ``run``.
    """
    pings_table = KeyedTable(stream.sparkSession, run.output("taxi_data"), ["taxi_id", "timestamp"],
                             PING_TABLE_SCHEMA)
    # Tables keyed by taxi hold one row per taxi: a few buckets suffice.
    trip_table = KeyedTable(stream.sparkSession, run.output("average_speed_distance"), ["taxi_id"],
                            TRIP_TABLE_SCHEMA, buckets=TAXI_BUCKETS)
    index = KeyedTable(stream.sparkSession, run.output("index"), ["doc_id"], INDEX_SCHEMA,
                       buckets=TAXI_BUCKETS)
    open_state = _taxi_state(stream, run, "open_trips", st.OPEN_TRIP_SCHEMA)
    pings_table.create_if_absent(stored_pings)
    trip_table.create_if_absent(stored_trips)
    index.create_if_absent()
    decoded = decode_flagged(stream, keep=("timestamp",))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _account(batch, run, batch_id)
        pings = batch.filter(F.col("reason").isNull()).drop("reason")
        if echo:
            print_rows(pings)
        ping_rows = latest.upsert_pings(pings)
        pings_table.merge(ping_rows, batch_id)
        if jdbc:
            jdbc_sink.upsert(ping_rows, jdbc["url"], "taxi_data", ["taxi_id", "timestamp"],
                             jdbc["user"], jdbc["password"])
        done = st.closed_trips(pings, open_state.read(below=batch_id + 1)).persist()
        trip_rows = trips.latest_trip(done)
        trip_table.merge(trip_rows, batch_id)
        if jdbc:
            jdbc_sink.upsert(trip_rows, jdbc["url"], "average_speed_distance", ["taxi_id"],
                             jdbc["user"], jdbc["password"])
        done.select(*trips.METRIC_COLUMNS).write.mode("overwrite").parquet(f"{run.output('trips')}/batch={batch_id}")
        docs = last_document_per_id(trips.trip_documents(done)).select(*INDEX_SCHEMA.fieldNames())
        index.merge(docs, batch_id)
        if send:
            deliver(docs, send)
        open_state.merge(st.open_trips(pings), batch_id)
        done.unpersist()
        batch.unpersist()

    _run(decoded.writeStream.foreachBatch(each_batch)
         .option("checkpointLocation", f"{run.checkpoint}/trip_job"), run, available_now)
    return pings_table, trip_table, index


def trip_index_stream(stream: DataFrame, run: StreamRun, stored_trips: DataFrame, send: Callable[[str], None] | None = None,
                      available_now: bool = True) -> KeyedTable:
    """Flagged topic -> a search index with each taxi's latest trip, on top of the trips already stored.

    The index starts with the documents of ``stored_trips``. Each batch's documents replace those of their taxis,
    and with ``send`` go to the search system as bulk requests before the batch counts as done. Returns the table
    of what the index holds.
    """
    index = KeyedTable(stream.sparkSession, run.output("index"), ["doc_id"], INDEX_SCHEMA, buckets=TAXI_BUCKETS)
    if not index.exists():
        stored = stored_documents(stored_trips)
        if send:  # before the table exists, so a job that fails here starts over, and a resumed one doesn't send them again
            deliver(stored, send)
        index.create_if_absent(stored.select("*", *[F.lit(None).alias(c) for c in INDEX_SCHEMA.fieldNames()[2:]]))

    def put(done: DataFrame, batch_id: int) -> None:
        docs = last_document_per_id(trips.trip_documents(done)).select(*INDEX_SCHEMA.fieldNames()).persist()
        if send:
            deliver(docs, send)
        index.merge(docs, batch_id)
        docs.unpersist()

    _follow_trips(stream, run, "trip_index", put, available_now)
    return index


# ------------------------------------------------------------------ keyed upserts

def ping_upsert_stream(stream: DataFrame, run: StreamRun, stored_pings: DataFrame | None = None,
                       available_now: bool = True) -> KeyedTable:
    """Flagged topic -> keyed ping table, one merge per micro-batch (last arrival per key wins)."""
    table = KeyedTable(stream.sparkSession, run.output("taxi_data"), ["taxi_id", "timestamp"],
                       PING_TABLE_SCHEMA)
    table.create_if_absent(stored_pings)
    decoded = decode_flagged(stream, keep=("timestamp",))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        pings = batch.filter(F.col("reason").isNull()).drop("reason")
        table.merge(latest.upsert_pings(pings), batch_id)

    _run(decoded.writeStream.foreachBatch(each_batch)
         .option("checkpointLocation", f"{run.checkpoint}/pings"), run, available_now)
    return table


def last_position_stream(stream: DataFrame, run: StreamRun, available_now: bool = True) -> KeyedTable:
    """Plain topic -> each taxi's last ping by arrival, as a streaming aggregation (state store)
    whose updated rows are upserted into a table keyed by taxi."""
    table = KeyedTable(stream.sparkSession, run.output("last_position"), ["taxi_id"], LAST_POSITION_SCHEMA,
                       buckets=TAXI_BUCKETS)
    table.create_if_absent()
    pings = decode_plain(stream, keep=("timestamp",)).filter(F.col("reason").isNull())
    arrival = F.struct("timestamp", "partition", "offset")
    last = pings.groupBy("taxi_id").agg(F.max_by(
        F.struct("partition", "offset", "ts", "longitude", "latitude", "timestamp"), arrival).alias("p"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select("taxi_id", "p.*"), batch_id)

    _run(last.writeStream.outputMode("update").foreachBatch(each_batch)
         .option("checkpointLocation", f"{run.checkpoint}/last_position"), run, available_now)
    return table


def daily_distance_stream(stream: DataFrame, run: StreamRun, available_now: bool = True) -> KeyedTable:
    """Plain topic -> segments (last ping as state) -> per taxi and day totals, merged per batch.

    Each batch's partial totals are added to the stored day rows; versioned
    merges make the addition safe to replay. No late message is dropped.
    """
    table = KeyedTable(stream.sparkSession, run.output("daily_distance"), ["taxi_id", "day"], DAILY_SCHEMA,
                       buckets=TAXI_BUCKETS, totals={"segments": F.sum, "distance_m": F.sum, "max_speed_mps": F.max})
    table.create_if_absent()
    state = _taxi_state(stream, run, "last_pings", st.LAST_PING_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = st.walked_segments(_decoded(batch), state.read(below=batch_id + 1)).persist()
        table.merge(taxi_daily_distance(st.emitted(rows)), batch_id)
        state.merge(st.last_rows(rows, st.LAST_PING_SCHEMA), batch_id)
        rows.unpersist()

    _run(decode_plain(stream, keep=("timestamp",)).writeStream.foreachBatch(each_batch)
         .option("checkpointLocation", f"{run.checkpoint}/daily"), run, available_now)
    return table
