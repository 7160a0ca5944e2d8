"""Streaming jobs and sinks run end to end over the landed tables.

Each function starts its job on the landed table with ``availableNow``, lets
it process everything, and returns what the job wrote, read back from its
sink.  Sinks and checkpoints go to a new folder under the session's
``spark.checkpoint.dir`` for every call.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.operators import archive, spikes, thresholds
from hostpulse.plans import batch
from hostpulse.schemas import SPIKE_COLUMNS
from hostpulse.session import run_folder
from hostpulse.sinks import alert_tables
from hostpulse.sinks.batch_table import BatchTable
from hostpulse.sinks.keyed_store import KeyedStore
from hostpulse.sinks.mirror import MirrorTable
from hostpulse.sinks.topics import TopicFolders, read_back
from hostpulse.sources import tables
from hostpulse.streaming import alerts, jobs

ONCE = {"availableNow": True}


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


# --------------------------------------------------------------------------
# Streaming jobs
# --------------------------------------------------------------------------

def _run_files(spark: SparkSession, name: str, stream: DataFrame, partition_by=()) -> DataFrame:
    """Run ``stream`` once into a new folder through the file sink; read it back."""
    out, ckpt = _paths(spark, name)
    jobs.run_to_end(jobs.to_files(stream, out, ckpt, ONCE, partition_by=partition_by))
    return jobs.read_files(spark, out, stream.schema)


def cdc_change_scan(spark: SparkSession, base: str) -> DataFrame:
    return _run_files(spark, "cdc_change_scan",
                      jobs.change_scan_stream(spark, tables.table_path(base, "change_log")))


def topic_scan(spark: SparkSession, base: str, topic: str = "mem.used",
               reset: str = "earliest") -> DataFrame:
    out, ckpt = _paths(spark, "topic_scan")
    jobs.run_to_end(jobs.topic_scan_job(spark, tables.table_path(base, "metric_topic"), topic, out,
                                        ckpt, reset=reset, trigger=ONCE))
    return BatchTable(spark, out).read()


def topic_tail(spark: SparkSession, base: str, topic: str = "mem.used", label: str = "") -> DataFrame:
    """Every record of one topic with a label, the first of each batch also printed."""
    out, ckpt = _paths(spark, "topic_tail")
    jobs.run_to_end(jobs.topic_tail_job(spark, tables.table_path(base, "metric_topic"), topic, out, ckpt, label, trigger=ONCE))
    return BatchTable(spark, out).read()


def metric_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each row of the captured table, with the log positions it was in force."""
    out, ckpt = _paths(spark, "metric_history_job")
    jobs.run_to_end(jobs.history_job(spark, tables.table_path(base, "change_log"), out, ckpt, trigger=ONCE))
    return jobs.read_history(spark, out)


def metric_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    """Hourly and daily CPU and memory figures per host."""
    out, ckpt = _paths(spark, "metric_rollup_job")
    jobs.run_to_end(jobs.rollup_job(spark, tables.table_path(base, "metric_topic"), out, ckpt, trigger=ONCE))
    return jobs.read_rollup(spark, out)


def collect_changes_to_topics(spark: SparkSession, base: str) -> DataFrame:
    stream = jobs.collect_stream(spark, tables.table_path(base, "change_log"))
    records = _run_files(spark, "collect", stream, partition_by=["topic"])
    return read_back(records).select(
        "topic", "seq", "id", "name", "hostname", "value", "timestamp", "timenew")


def archive_memory_samples(spark: SparkSession, base: str) -> DataFrame:
    root = run_folder(spark, "archive")
    jobs.run_to_end(jobs.archive_job(spark, tables.table_path(base, "metric_topic"), f"{root}/store",
                                     f"{root}/rejects", f"{root}/checkpoint", trigger=ONCE))
    return KeyedStore(spark, f"{root}/store").rows().select("rowkey", "name", "value", "hostname")


def metric_table_mirror(spark: SparkSession, base: str) -> DataFrame:
    """The captured table rebuilt by merging its change log batch by batch."""
    root = run_folder(spark, "mirror")
    jobs.run_to_end(jobs.mirror_job(spark, tables.table_path(base, "change_log"), f"{root}/mirror",
                                    f"{root}/checkpoint", trigger=ONCE))
    return MirrorTable(spark, f"{root}/mirror").rows()


def spike_alert_job(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "spike_alert_job")
    jobs.run_to_end(jobs.spike_job(spark, tables.table_path(base, "metric_topic"), out, ckpt,
                                   max_files=max_files, trigger=ONCE))
    return jobs.read_spikes(spark, out)


def spike_alerts_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    return spike_alert_job(spark, base, max_files).drop("etl_time")


def memory_high_low_job(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _paths(spark, "memory_high_low_job")
    jobs.run_to_end(jobs.high_low_job(spark, tables.table_path(base, "metric_topic"), out, ckpt, trigger=ONCE))
    return jobs.read_high_low(spark, out)


def window_high_low_drop_late_stream(spark: SparkSession, base: str) -> DataFrame:
    stream = jobs.drop_late_window_stream(spark, tables.table_path(base, "metric_topic"))
    return _run_files(spark, "window_drop_late", stream)


def recorded_polls(spark: SparkSession, base: str, server_id: int = thresholds.PINNED_SERVER,
                   metric_name: str = "mem.used") -> DataFrame:
    """The recorded threshold polls of one server and metric."""
    polls = tables.read_threshold_polls(spark, base)
    return polls.where((F.col("server_id") == F.lit(server_id)) & (F.col("metric_name") == F.lit(metric_name)))


def memory_level_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """The level job replayed: the recorded polls are its threshold history."""
    out, ckpt = _paths(spark, "memory_level_alert_job")
    jobs.run_to_end(jobs.level_job(spark, tables.table_path(base, "metric_topic"),
                                   lambda: recorded_polls(spark, base), out, ckpt, trigger=ONCE))
    return BatchTable(spark, out).read()


def threshold_window_join_stream(spark: SparkSession, base: str) -> DataFrame:
    """Memory samples paired with the pinned polls of the same five minutes, both read as streams."""
    out, ckpt = _paths(spark, "threshold_window_join_stream")
    jobs.run_to_end(jobs.window_level_job(spark, tables.table_path(base, "metric_topic"),
                                          tables.table_path(base, "threshold_polls"), out, ckpt, trigger=ONCE))
    return jobs.read_window_levels(spark, out)


def alert_tables_job(spark: SparkSession, base: str) -> DataFrame:
    """All alert tables filled by one job, one row per table row.

    ``value`` holds a window's high or a reject's text, ``low`` and ``starttime`` belong to
    windows, and ``grade`` is the color, the level or the reason.
    """
    out, ckpt = _paths(spark, "alert_tables_job")
    alerts.keep_running(alerts.alert_branches(spark, tables.table_path(base, "metric_topic"),
                                              lambda: recorded_polls(spark, base), out, ckpt, trigger=ONCE))
    filled = alerts.read_alert_tables(spark, out)
    columns = {
        alert_tables.SPIKE_TABLE: ("id", "hostname", "value", None, None, "color"),
        alert_tables.HIGH_LOW_TABLE: ("id", "hostname", "highuse", "lowuse", "starttime", None),
        alert_tables.LEVEL_TABLE: ("id", "hostname", "value", None, None, "alertlev"),
        alerts.REJECTS_TABLE: (None, None, "value", None, None, "reason"),
    }
    names = ("id", "hostname", "value", "low", "starttime", "grade")
    return reduce(DataFrame.unionByName, (
        filled[table].select(F.lit(table).alias("table_name"), *(
            (F.lit(None) if source is None else F.col(source)).cast("string").alias(name)
            for source, name in zip(chosen, names)))
        for table, chosen in columns.items()))


# --------------------------------------------------------------------------
# Sinks
# --------------------------------------------------------------------------

def topic_sink(spark: SparkSession, base: str) -> DataFrame:
    """Routed change samples written to their topic folders, replayed once, read back."""
    routed = batch.route_by_name(spark, base).withColumn(
        "timenew", F.unix_millis(F.current_timestamp()))
    folders = TopicFolders(spark, run_folder(spark, "topic_sink"))
    folders.publish(routed, 0)
    folders.publish(routed, 0)
    return folders.samples().select("topic", "key", "id", "name", "hostname", "value", "timestamp",
                                    "timenew")


def metric_store_upsert(spark: SparkSession, base: str, batch_hours: int = 6) -> DataFrame:
    """Memory cells put into the keyed store in batches of ``batch_hours`` record
    hours, oldest first; the first batch is put twice, as a retry would.  The
    write log is then compacted and the compacted cells returned."""
    block_ms = batch_hours * spikes.HOUR_MS
    cells = archive.metric_cells(batch.archive_candidates(spark, base)).withColumn(
        "_block", F.floor(F.unix_millis("record_ts") / block_ms)).persist()
    store = KeyedStore(spark, run_folder(spark, "metric_store"))
    blocks = [r[0] for r in cells.select("_block").distinct().orderBy("_block").collect()]
    for i, block in enumerate(blocks):
        store.put(cells.where(F.col("_block") == F.lit(block)), i)
    if blocks:
        store.put(cells.where(F.col("_block") == F.lit(blocks[0])), 0)
    cells.unpersist()
    store.compact()
    return store.cells()


def archive_repair_job(spark: SparkSession, base: str) -> DataFrame:
    """Make the archive built from the change feed agree with the captured table.

    The archive never sees snapshot reads, deletes or renames.  The puts and deletes that
    it lacks are written down, applied to the store, and returned; the repaired store
    must then equal the source.
    """
    changes = tables.read_change_log(spark, base)
    root = run_folder(spark, "archive_repair")
    store, repairs = KeyedStore(spark, f"{root}/store"), BatchTable(spark, f"{root}/repairs")

    def at(seq) -> list:
        """The place in the change log as a position of the store: one time, one partition."""
        return [F.timestamp_millis(F.lit(0)), F.lit(0), seq]

    store.put(archive.as_cells(archive.archive_from_changes(changes), *at(F.col("last_seq"))), 0)
    # Compared before and after the repair.  Kept on disk, so that it takes no memory from the shuffles.
    source = archive.source_rows(archive.metric_table_mirror(changes)).persist(StorageLevel.DISK_ONLY)
    repairs.write(archive.archive_repairs(store.rows(), source), 0)
    newest = changes.agg(F.max("seq")).first()[0] or 0
    # Behind every change that the source has seen, and before any later one.
    store.repair(archive.as_cells(repairs.read(), *at(F.lit(newest).cast("bigint"))))
    left = archive.archive_repairs(store.rows(), source).count()
    source.unpersist()
    if left:
        raise RuntimeError(f"{left} row keys still differ from the source after the repair")
    return repairs.read()


def _written_once(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    table = BatchTable(spark, run_folder(spark, name))
    table.write(rows, 0)
    return table.read()


def spike_alert_sink(spark: SparkSession, base: str) -> DataFrame:
    return _written_once(spark, alert_tables.SPIKE_TABLE,
                         alert_tables.spike_alert_rows(batch.cpu_spikes(spark, base)))


def high_low_sink(spark: SparkSession, base: str) -> DataFrame:
    return _written_once(spark, alert_tables.HIGH_LOW_TABLE,
                         alert_tables.high_low_rows(batch.window_high_low(spark, base)))


def level_alert_sink(spark: SparkSession, base: str) -> DataFrame:
    graded = batch.threshold_broadcast_join(spark, base)
    return _written_once(spark, alert_tables.LEVEL_TABLE, alert_tables.level_rows(graded))


def idempotent_write(spark: SparkSession, base: str) -> DataFrame:
    """Spike alerts written one record-hour per batch, then every even batch again."""
    alerts = batch.cpu_spikes(spark, base)
    first = alerts.agg(F.min("record_ms")).first()[0]
    table = BatchTable(spark, run_folder(spark, "idempotent_write"))
    if first is None:
        table.write(alerts.select(*SPIKE_COLUMNS), 0)
        return table.read()
    first_hour = first - first % spikes.HOUR_MS
    indexed = alerts.withColumn(
        "_b", F.floor((F.col("record_ms") - F.lit(first_hour)) / spikes.HOUR_MS)).persist()
    ids = [r[0] for r in indexed.select("_b").distinct().orderBy("_b").collect()]
    for b in ids:
        table.write(indexed.where(F.col("_b") == F.lit(b)).select(*SPIKE_COLUMNS), int(b))
    for b in ids:
        if b % 2 == 0:
            table.write(indexed.where(F.col("_b") == F.lit(b)).select(*SPIKE_COLUMNS), int(b))
    indexed.unpersist()
    return table.read()

