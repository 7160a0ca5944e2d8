"""The streaming jobs: collect, archive, and the three alert branches.

Every job is one streaming query with its own checkpoint folder.  Each has
a builder (``*_stream``) that returns the streaming DataFrame, and a starter
(``*_job``) that runs it into its sink:

- Single-output jobs append to a Parquet folder through Spark's file sink
  (:func:`to_files`).  Its commit log makes each micro-batch land exactly
  once, also when a batch is replayed after a failure, and readers of the
  folder see committed files only.
- Jobs with several outputs, or that re-read a changing dimension each
  batch, write in ``foreachBatch`` through :class:`BatchTable`, keyed by the
  micro-batch id.

``trigger`` is passed to ``writeStream.trigger``: the default checkpoints
every 10 seconds; ``{"availableNow": True}`` processes what has landed and
stops.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hostpulse.functions import grades as G
from hostpulse.functions.timecols import load_time
from hostpulse.operators import archive, history, ingest, rollup, spikes, thresholds, windows
from hostpulse.sinks import alert_tables
from hostpulse.sinks.batch_table import BATCH_COLUMN, BatchTable, if_present
from hostpulse.sinks.compacted import COMPACT_EVERY, CompactedTable
from hostpulse.sinks.keyed_store import KeyedStore
from hostpulse.sinks.mirror import MirrorTable
from hostpulse.sinks.topics import as_records
from hostpulse.streaming import sources
from hostpulse.streaming.event_time import INPUT_COLUMNS, latest_times, moved_batch
from hostpulse.streaming.seen import distinct_changes, distinct_records, first_landings
from hostpulse.streaming.spike_slices import newest_slices, spike_slices, spikes_of_slices

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
RECORD_KEY = ["topic", "partition", "offset"]


# --------------------------------------------------------------------------
# Running queries
# --------------------------------------------------------------------------

def to_files(df: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
             partition_by: Sequence[str] = (), name: str | None = None) -> StreamingQuery:
    """Append a stream to the Parquet folder ``out``, exactly once per micro-batch."""
    writer = (df.writeStream.format("parquet").outputMode("append").option("path", out)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_files(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a folder written by :func:`to_files`."""
    return spark.read.schema(schema).parquet(out)


def console_tap(df: DataFrame, label: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print a stream's rows as they arrive, each with ``label``."""
    return (df.select(F.lit(label).alias("label"), "*").writeStream.format("console")
            .option("truncate", "false").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def _each_batch(df: DataFrame, checkpoint: str, body: Callable[[DataFrame, int], None],
                trigger: dict | None, mode: str = "append") -> StreamingQuery:
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(body).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


# --------------------------------------------------------------------------
# Scans and taps
# --------------------------------------------------------------------------

def change_scan_stream(spark: SparkSession, changes_path: str, db: str = ingest.CAPTURED_DB,
                       table: str = ingest.CAPTURED_TABLE) -> DataFrame:
    """Changes of one captured table from the latest position: no snapshot reads."""
    events = ingest.from_captured_table(sources.change_stream(spark, changes_path), db, table)
    return distinct_changes(events.where(F.col("op") != F.lit("r"))).select(
        "seq", "op", "before", "after")


def change_scan_job(spark: SparkSession, changes_path: str, out: str, checkpoint: str,
                    db: str = ingest.CAPTURED_DB, table: str = ingest.CAPTURED_TABLE,
                    trigger: dict | None = None) -> StreamingQuery:
    return to_files(change_scan_stream(spark, changes_path, db, table), out, checkpoint, trigger)


def topic_tail_stream(spark: SparkSession, topic_path: str, topic: str, label: str = "") -> DataFrame:
    """Every record of one topic, unparsed, with a label."""
    return distinct_records(sources.topic_stream(spark, topic_path, topic)).select(
        F.lit(label).alias("label"), "partition", "offset", "value")


def topic_tail_job(spark: SparkSession, topic_path: str | DataFrame, topic: str, out: str, checkpoint: str,
                   label: str = "", shown: int = 20, trigger: dict | None = None) -> StreamingQuery:
    """Print one topic as it arrives, up to ``shown`` records of each batch, and keep every record in ``out``."""
    sink = BatchTable(spark, out)

    def body(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch, batch_id)
        batch_rows(sink, batch_id).show(shown, truncate=False)

    return _each_batch(topic_tail_stream(spark, topic_path, topic, label), checkpoint, body, trigger)


def batch_rows(table: BatchTable, batch_id: int) -> DataFrame:
    """The rows that one batch wrote."""
    return table.read(with_batch=True).where(F.col(BATCH_COLUMN) == F.lit(batch_id)).drop(BATCH_COLUMN)


def topic_scan_job(spark: SparkSession, topic_path: str, topic: str, out: str, checkpoint: str,
                   reset: str = "earliest", trigger: dict | None = None) -> StreamingQuery:
    """Raw records of one topic.  With ``reset='latest'`` only files that landed after
    the query first started are read; that time is stored beside the checkpoint, so a
    restart goes on from the same point."""
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    records = sources.topic_stream(spark, topic_path, topic)
    if reset == "latest":
        start = F.timestamp_millis(F.lit(first_start(spark, f"{checkpoint}-start")))
        records = records.where(F.col("_metadata.file_modification_time") > start)
    sink = BatchTable(spark, out)
    return _each_batch(distinct_records(records).select("partition", "offset", "timestamp", "value"), checkpoint,
                       lambda batch, batch_id: sink.write(batch, batch_id), trigger)


def first_start(spark: SparkSession, path: str) -> int:
    """Epoch ms at which this was first called for ``path``."""
    stored = if_present(lambda: spark.read.schema("ms long").parquet(path))
    if stored is None:
        stored = spark.createDataFrame([(int(time.time() * 1000),)], "ms long")
        stored.write.parquet(path)
    return stored.first()[0]


# --------------------------------------------------------------------------
# Collect and archive
# --------------------------------------------------------------------------

def collect_stream(spark: SparkSession, changes_path: str, db: str = ingest.CAPTURED_DB,
                   table: str = ingest.CAPTURED_TABLE, routes=ingest.ROUTES) -> DataFrame:
    """Captured changes of the metric table as per-topic JSON records.

    Starts at the latest log position (no snapshot reads) and emits the after
    image of each create or update whose name is a route, stamped with the
    micro-batch's processing clock as ``timenew``.
    """
    events = ingest.from_captured_table(sources.change_stream(spark, changes_path), db, table)
    events = distinct_changes(events.where(F.col("op") != F.lit("r")))
    routed = ingest.route_by_name(ingest.cdc_after_image(events), routes)
    return as_records(routed.withColumn("timenew", F.unix_millis(F.current_timestamp())))


def collect_job(spark: SparkSession, changes_path: str, topics_out: str, checkpoint: str,
                db: str = ingest.CAPTURED_DB, table: str = ingest.CAPTURED_TABLE,
                routes=ingest.ROUTES, label: str | None = None,
                trigger: dict | None = None) -> list[StreamingQuery]:
    """Run the collect stream into one folder per topic; with ``label``, also print
    the routed records."""
    stream = collect_stream(spark, changes_path, db, table, routes)
    queries = [to_files(stream, topics_out, checkpoint, trigger, partition_by=["topic"])]
    if label is not None:
        queries.append(console_tap(stream, label, f"{checkpoint}-console", trigger))
    return queries


def json_collect_stream(spark: SparkSession, events: str | DataFrame, db: str = ingest.CAPTURED_DB,
                        table: str = ingest.CAPTURED_TABLE, routes=ingest.ROUTES) -> DataFrame:
    """As :func:`collect_stream`, from change events that arrive as JSON texts.

    ``events`` is a folder of (seq, text) rows or a stream of them.  An unreadable
    event becomes a record of topic ``rejects`` with its text as the value.
    """
    if not isinstance(events, DataFrame):
        events = sources.json_event_stream(spark, events)
    once = first_landings(events.select("seq", "text"), [], "seq")
    routed = ingest.with_event_topic(ingest.parse_change_events(once), db, table, routes)
    sample = F.struct("event.after.*", F.unix_millis(F.current_timestamp()).alias("timenew"))
    return routed.select("topic", "seq", F.lit(None).cast("string").alias("key"),
                         F.when(F.col("topic") == F.lit(ingest.REJECTS), F.col("text"))
                         .otherwise(F.to_json(sample)).alias("value"))


def to_kafka(records: DataFrame, servers: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish (topic, key, value) records, such as :func:`collect_stream`'s, to Kafka.

    Needs the Spark Kafka connector on the classpath; each record goes to the
    topic named in its ``topic`` column.
    """
    return (records.select("topic", "key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def archive_job(spark: SparkSession, topic_path: str | DataFrame, store_path: str, rejects_path: str,
                checkpoint: str, topic: str = archive.ARCHIVE_TOPIC, separator: str = "",
                max_files: int | None = None, compact_every: int = COMPACT_EVERY,
                trigger: dict | None = None) -> StreamingQuery:
    """Memory records into the keyed store; unusable records into a rejects table.

    The store is compacted after every ``compact_every`` batches, so reading it costs
    its size, whatever the number of writes.
    """
    stream = distinct_records(sources.topic_stream(spark, topic_path, topic, max_files))
    store = KeyedStore(spark, store_path, compact_every)
    rejects = BatchTable(spark, rejects_path)

    def body(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        candidates = archive.archive_candidates(batch, topic, separator)
        store.put(archive.metric_cells(candidates), batch_id)
        rejects.write(archive.archive_rejects(batch, topic), batch_id)
        batch.unpersist()

    return _each_batch(stream, checkpoint, body, trigger)


def mirror_job(spark: SparkSession, changes_path: str, mirror_path: str, checkpoint: str,
               db: str = ingest.CAPTURED_DB, table: str = ingest.CAPTURED_TABLE,
               max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep a mirror of the captured table by merging each batch of its changes."""
    events = ingest.from_captured_table(sources.change_stream(spark, changes_path, max_files), db, table)
    mirror = MirrorTable(spark, mirror_path)

    def body(batch: DataFrame, batch_id: int) -> None:
        mirror.merge(batch, batch_id)

    return _each_batch(events.select("seq", "op", "before", "after"), checkpoint, body, trigger)


def history_job(spark: SparkSession, changes_path: str, out: str, checkpoint: str, db: str = ingest.CAPTURED_DB,
                table: str = ingest.CAPTURED_TABLE, max_files: int | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Keep every change of the captured table; :func:`read_history` gives the row versions."""
    events = ingest.from_captured_table(sources.change_stream(spark, changes_path, max_files), db, table)
    return to_files(history.row_events(events), out, checkpoint, trigger)


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """The row versions of a table written by :func:`history_job`; see ``history.as_of``."""
    return history.versions(spark.read.parquet(out))


def rollup_job(spark: SparkSession, topic_path: str | DataFrame, out: str, checkpoint: str, topics=ingest.ROUTES,
               max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Hourly and daily figures per host, which :func:`read_rollup` reads; late samples correct them."""
    records = distinct_records(sources.topic_stream(spark, topic_path, topics, max_files))
    samples = windows.with_event_t(ingest.good_samples(records, dedupe=False))
    sink = CompactedTable(spark, out, rollup.merged_hours)
    return _each_batch(samples, checkpoint, lambda batch, batch_id: sink.write(rollup.hour_parts(batch), batch_id), trigger)


def read_rollup(spark: SparkSession, out: str) -> DataFrame:
    """The figures of a table written by :func:`rollup_job`."""
    return rollup.figures(CompactedTable(spark, out, rollup.merged_hours).read())


# --------------------------------------------------------------------------
# Alerts
# --------------------------------------------------------------------------

def spike_job(spark: SparkSession, topic_path: str | DataFrame, out: str, checkpoint: str,
              topic: str = "cpu.usage", ttl_ms: int | None = None, max_files: int | None = None,
              trigger: dict | None = None, slice_ms: int = spikes.DEFAULT_BUCKET_MS) -> StreamingQuery:
    """CPU spikes, which :func:`read_spikes` reads; samples may land in any order.

    All samples of a host's slice of ``slice_ms`` are held in one row of the state
    store, so slices of a hot host should be narrow.  With ``ttl_ms`` a host's value
    is forgotten after that time.
    """
    samples = ingest.good_samples(sources.topic_stream(spark, topic_path, topic, max_files), dedupe=False)
    sink = CompactedTable(spark, out, newest_slices)

    def body(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch.withColumn("version", F.lit(batch_id).cast("bigint")), batch_id)

    return _each_batch(spike_slices(samples, slice_ms, ttl_ms), checkpoint, body, trigger, "update")


def read_spikes(spark: SparkSession, out: str, ttl_ms: int | None = None) -> DataFrame:
    """The spikes of a table written by :func:`spike_job`, with the same ``ttl_ms``."""
    return spikes_of_slices(CompactedTable(spark, out, newest_slices).read(), ttl_ms)


def high_low_job(spark: SparkSession, topic_path: str, out: str, checkpoint: str,
                 topic: str = "mem.used", size_ms: int = windows.WINDOW_MS,
                 max_files: int | None = None, trigger: dict | None = None,
                 offset_bucket: int = windows.DEFAULT_OFFSET_BUCKET) -> StreamingQuery:
    """Window highs and lows with late rows moved forward; :func:`read_high_low` reads them.

    Each sample gets its moved event time (the running maximum of ``t`` in its
    topic partition) in slices of ``offset_bucket`` offsets; the maxima so far
    are stored beside the checkpoint.  Each micro-batch then appends one partial
    row per window it touches.  No watermark drops rows, so a topic partition
    that trails the others by any time still counts in its own windows.
    """
    records = distinct_records(sources.topic_stream(spark, topic_path, topic, max_files))
    timed = windows.with_event_t(ingest.good_samples(records, dedupe=False)).withColumn(
        "record_us", F.unix_micros("record_ts")).select(*INPUT_COLUMNS)
    sink = CompactedTable(spark, out, windows.merged_parts)
    latest = BatchTable(spark, f"{checkpoint}-latest")

    def body(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        moved = moved_batch(batch, latest_times(batch, latest, batch_id), offset_bucket)
        sink.write(windows.window_parts(moved, size_ms).withColumn("etl_time", load_time()), batch_id)
        batch.unpersist()

    return _each_batch(timed, checkpoint, body, trigger)


def read_high_low(spark: SparkSession, out: str, delay_ms: int = windows.WATERMARK_DELAY_MS) -> DataFrame:
    """The closed windows of a table written by :func:`high_low_job`."""
    return windows.closed_windows(CompactedTable(spark, out, windows.merged_parts).read(), delay_ms)


def drop_late_window_stream(spark: SparkSession, topic_path: str, topic: str = "mem.used",
                            size_ms: int = windows.WINDOW_MS,
                            delay_ms: int = windows.WATERMARK_DELAY_MS) -> DataFrame:
    """Window highs and lows with plain watermarking: rows behind it are dropped.

    Each sample's event time is its own ``t``; Spark's streaming aggregation
    keeps the open windows as state and appends a window once the watermark
    passes its end.  Landed copies of a record need no dedupe here: max, min
    and last-by give the same answer with or without them.
    """
    records = sources.topic_stream(spark, topic_path, topic)
    samples = windows.with_event_t(ingest.good_samples(records, dedupe=False))
    timed = samples.withColumn("event_time", F.timestamp_millis("t")).withWatermark(
        "event_time", f"{delay_ms} milliseconds")
    arrival = F.struct("record_ts", "partition", "offset")
    return (timed.groupBy(F.window("event_time", f"{size_ms} milliseconds").alias("w")).agg(
        F.greatest(F.max("value"), F.lit(0).cast("bigint")).alias("high"),
        F.min("value").alias("low"), F.max_by("hostname", arrival).alias("hostname"))
        .select(F.lit(1).alias("id"), "hostname", "high", "low",
                F.unix_millis("w.start").alias("start_ms"), F.unix_millis("w.end").alias("end_ms")))


def drop_late_window_job(spark: SparkSession, topic_path: str, out: str, checkpoint: str,
                         topic: str = "mem.used", size_ms: int = windows.WINDOW_MS,
                         delay_ms: int = windows.WATERMARK_DELAY_MS,
                         trigger: dict | None = None) -> StreamingQuery:
    return to_files(drop_late_window_stream(spark, topic_path, topic, size_ms, delay_ms), out,
                    checkpoint, trigger)


def level_job(spark: SparkSession, topic_path: str | DataFrame, versions: Callable[[], DataFrame], out: str,
              checkpoint: str, topic: str = "mem.used", poller=None, trigger: dict | None = None,
              as_rows: Callable[[DataFrame], DataFrame] | None = None, label: str | None = None) -> StreamingQuery:
    """Grade every memory sample by the pinned threshold in force at its time.

    ``versions()`` returns the recorded polls of the pinned server and metric
    (``polled_at`` and the four threshold fields).  Before each batch the
    optional ``poller`` refreshes that record when its cycle is due; an empty
    poll keeps the previous threshold because nothing is appended.  Samples
    take the latest poll at or before their time, so a replay grades alike.
    ``as_rows`` sets the columns of the table (default :func:`graded_rows`).  With
    ``label``, the first rows of each batch are also printed.
    """
    records = distinct_records(sources.topic_stream(spark, topic_path, topic))
    samples = windows.with_event_t(ingest.good_samples(records, dedupe=False))
    sink = BatchTable(spark, out)

    def body(batch: DataFrame, batch_id: int) -> None:
        if poller is not None:
            poller.poll_if_due()
        graded = grade_by_polls(batch.withColumn("metric_name", F.col("name")), versions())
        sink.write((as_rows or graded_rows)(graded), batch_id)
        if label is not None:
            batch_rows(sink, batch_id).select(F.lit(label).alias("label"), "*").show(truncate=False)

    return _each_batch(samples, checkpoint, body, trigger)


LEVEL_ROW_COLUMNS = ["partition", "offset", "id", "hostname", "metric_name", "value", "level",
                     "amber_threshold", "red_threshold"]


def graded_rows(graded: DataFrame) -> DataFrame:
    """Graded samples as appended by the level job: missing audit times become '-'."""
    return graded.select(
        *LEVEL_ROW_COLUMNS,
        F.coalesce("creation_time", F.lit(alert_tables.MISSING_TIME)).alias("creation_time"),
        F.coalesce("update_time", F.lit(alert_tables.MISSING_TIME)).alias("update_time"),
        load_time().alias("etl_time"))


def grade_by_polls(samples: DataFrame, polls: DataFrame) -> DataFrame:
    """Grade samples by the latest usable poll at or before ``t``; ties take the
    larger amber, then red.  The polls are those of one pinned server and
    metric, one row per poll, so their window needs no partitioning."""
    per_time = (thresholds.usable_polls(polls)
                .groupBy("polled_at").agg(F.max(F.struct(*thresholds.VERSION_FIELDS)).alias("_v"))
                .select("polled_at", "_v.*"))
    versions = per_time.withColumn("valid_from", F.col("polled_at")).withColumn(
        "valid_to", F.lead("polled_at").over(Window.orderBy("polled_at")))
    joined = thresholds.pinned_asof(samples, versions, "t")
    return joined.withColumn("level", G.level(F.col("value"), F.col("amber_threshold"),
                                              F.col("red_threshold")))


def window_level_job(spark: SparkSession, topic_path: str | DataFrame, polls: str | DataFrame, out: str, checkpoint: str,
                     topic: str = "mem.used", delay_ms: int = thresholds.HOUR_MS, max_files: int | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Pair memory samples with the pinned polls of the same window as both land; :func:`read_window_levels` reads them.

    ``polls`` is a folder of landed polls or a stream of them.  Samples and polls wait
    ``delay_ms`` for each other.
    """
    if not isinstance(polls, DataFrame):
        polls = sources.poll_stream(spark, polls, max_files)
    samples = windows.with_event_t(ingest.good_samples(sources.topic_stream(spark, topic_path, topic, max_files), dedupe=False))
    sink = CompactedTable(spark, out, thresholds.distinct_pairs)
    return _each_batch(thresholds.window_pairs(samples, polls, delay_ms=delay_ms), checkpoint,
                       lambda batch, batch_id: sink.write(batch, batch_id), trigger)


def read_window_levels(spark: SparkSession, out: str) -> DataFrame:
    """The pairs of a table written by :func:`window_level_job`."""
    return CompactedTable(spark, out, thresholds.distinct_pairs).read()


def rejects_job(spark: SparkSession, topic_path: str | DataFrame, out: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Records of any topic that are no usable samples, with their text and the reason."""
    parsed = ingest.parse_records(distinct_records(sources.topic_stream(spark, topic_path)))
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("raw").alias("value"), "reason")
    sink = BatchTable(spark, out)
    return _each_batch(rejects, checkpoint, lambda batch, batch_id: sink.write(batch, batch_id), trigger)
