"""Batch jobs over the landed tables, one function per report.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected.  They compose the operators of
:mod:`hostpulse.operators` the same way the streaming jobs do, so a replay of
the landed feeds gives the answer the live jobs converge to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.operators import archive, audit, capacity, ingest, spikes, thresholds, windows
from hostpulse.schemas import PARSED_SAMPLE, SAMPLE_COLUMNS, SPIKE_COLUMNS
from hostpulse.sources import tables

CPU = "cpu.usage"
MEM = "mem.used"
# Session setting for the record-time slice width of the order-dependent
# steps; size it with hostpulse.operators.ordered.suggest_bucket_width.
BUCKET_MS_SETTING = "hostpulse.ordered.bucketMs"
DEFAULT_BUCKET_MS = 60_000


def bucket_ms(spark: SparkSession) -> int:
    """Slice width in ms for per-host ordered steps, from the session settings."""
    return int(spark.conf.get(BUCKET_MS_SETTING, str(DEFAULT_BUCKET_MS)))


# --------------------------------------------------------------------------
# Shared inputs
# --------------------------------------------------------------------------

def samples_setting(base: str) -> str:
    """The session setting that names the samples table made from ``base`` by :func:`write_samples`.

    Reports over ``base`` read it instead of parsing the topic again; reports
    over another folder do not.
    """
    return f"hostpulse.samples.path.{base.rstrip('/')}"


def samples_of(spark: SparkSession, base: str, topic=None, dedupe: bool = True) -> DataFrame:
    """Good samples of ``topic`` (all topics when None); one row per record unless
    ``dedupe`` is False, when landed copies are left for a later shuffle to drop.

    With the samples table setting, the rows come from that table (already
    one per record), and the topic filter prunes its partitions.
    """
    path = spark.conf.get(samples_setting(base), None)
    if path:
        stored = spark.read.schema(PARSED_SAMPLE).parquet(path)
        if topic is not None:
            topics = [topic] if isinstance(topic, str) else list(topic)
            stored = stored.where(F.col("topic").isin(topics))
        return stored
    return ingest.good_samples(tables.read_metric_topic(spark, base), topic, dedupe=dedupe)


def write_samples(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Parse the topic once into a typed samples table at ``out``, partitioned by topic.

    Reports that read it (see :func:`samples_setting`) skip the JSON parse
    and the copy dedupe.  ``out`` must not exist yet; nothing is overwritten.
    """
    good = ingest.good_samples(tables.read_metric_topic(spark, base))
    good.select(*PARSED_SAMPLE.fieldNames()).write.mode("errorifexists").partitionBy("topic").parquet(out)
    return spark.read.schema(PARSED_SAMPLE).parquet(out)


def cpu_deltas(spark: SparkSession, base: str) -> DataFrame:
    return spikes.value_delta(samples_of(spark, base, CPU, dedupe=False),
                              bucket_ms=bucket_ms(spark), distinct_on=ingest.RECORD_KEY)


def cpu_spikes(spark: SparkSession, base: str) -> DataFrame:
    return spikes.spike_alerts(cpu_deltas(spark, base))


def pinned_versions(spark: SparkSession, base: str, server_id: int = thresholds.PINNED_SERVER,
                    metric_name: str = MEM) -> DataFrame:
    versions = thresholds.threshold_refresh(tables.read_threshold_polls(spark, base))
    return versions.where((F.col("server_id") == F.lit(server_id))
                          & (F.col("metric_name") == F.lit(metric_name)))


def pinned_first_row(spark: SparkSession, base: str) -> DataFrame:
    return thresholds.threshold_first_row(
        thresholds.threshold_scan(tables.read_thresholds(spark, base)))


def graded_by_host_history(spark: SparkSession, base: str) -> DataFrame:
    """Memory samples graded by their own server's threshold version at their time."""
    samples = windows.with_event_t(samples_of(spark, base, MEM, dedupe=False))
    servers = thresholds.host_servers(tables.read_hosts(spark, base)).select(
        F.col("hostname").alias("_h"), "server_id")
    placed = samples.join(servers, samples["hostname"] == servers["_h"], "left").drop("_h")
    versions = thresholds.threshold_refresh(tables.read_threshold_polls(spark, base))
    joined = thresholds.asof_versions(placed, versions, "t", ["server_id", "name"],
                                      ["server_id", "metric_name"], bucket_ms=bucket_ms(spark),
                                      drop_copies=True)
    return thresholds.grade(joined)


def current_memory_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """The memory threshold in force for each server."""
    return thresholds.threshold_per_key(
        tables.read_thresholds(spark, base).where(F.col("metric_name") == F.lit(MEM)))


def keyed_levels(spark: SparkSession, base: str) -> DataFrame:
    return thresholds.threshold_keyed_join(samples_of(spark, base, MEM),
                                           tables.read_hosts(spark, base),
                                           tables.read_thresholds(spark, base))


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------

def parse_metrics(spark: SparkSession, base: str) -> DataFrame:
    return ingest.parse_metrics(tables.read_metric_topic(spark, base))


def parse_metrics_rejects(spark: SparkSession, base: str) -> DataFrame:
    return ingest.parse_metrics_rejects(tables.read_metric_topic(spark, base))


def reject_counts(spark: SparkSession, base: str) -> DataFrame:
    records = tables.read_metric_topic(spark, base)
    return audit.reject_counts(ingest.parse_metrics_rejects(records), records)


def dedupe_topic_records(spark: SparkSession, base: str) -> DataFrame:
    return ingest.dedupe_records(tables.read_metric_topic(spark, base))


def union_metric_streams(spark: SparkSession, base: str) -> DataFrame:
    records = tables.read_metric_topic(spark, base)
    mem = ingest.good_samples(records, MEM).select(*SAMPLE_COLUMNS)
    cpu = ingest.good_samples(records, CPU).select(*SAMPLE_COLUMNS)
    return ingest.union_metric_streams(mem, cpu)


def captured_events(spark: SparkSession, base: str) -> DataFrame:
    return ingest.distinct_events(ingest.from_captured_table(tables.read_change_log(spark, base)))


def cdc_envelope(spark: SparkSession, base: str) -> DataFrame:
    return ingest.cdc_envelope(captured_events(spark, base))


def ingest_stamp(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_stamp(captured_events(spark, base))


def cdc_after_image(spark: SparkSession, base: str) -> DataFrame:
    return ingest.cdc_after_image(captured_events(spark, base))


def route_by_name(spark: SparkSession, base: str) -> DataFrame:
    return ingest.route_by_name(cdc_after_image(spark, base))


def unrouted_change_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit.unrouted_change_audit(tables.read_change_log(spark, base))


def metric_table_mirror(spark: SparkSession, base: str) -> DataFrame:
    return archive.metric_table_mirror(tables.read_change_log(spark, base))


# --------------------------------------------------------------------------
# Archive
# --------------------------------------------------------------------------

def archive_candidates(spark: SparkSession, base: str) -> DataFrame:
    return ingest.dedupe_records(archive.archive_candidates(tables.read_metric_topic(spark, base)))


def metric_cells(spark: SparkSession, base: str) -> DataFrame:
    return archive.metric_cells(archive_candidates(spark, base)).select(
        "partition", "offset", "rowkey", "family", "qualifier", "cell")


def archive_rowkey_collisions(spark: SparkSession, base: str) -> DataFrame:
    return archive.archive_rowkey_collisions(
        archive.archive_candidates(tables.read_metric_topic(spark, base)))


def archive_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Memory records the archive job turns away, once each, with the reason."""
    return ingest.dedupe_records(archive.archive_rejects(tables.read_metric_topic(spark, base))).select(
        "partition", "offset", "value", "reason")


def archive_from_changes(spark: SparkSession, base: str) -> DataFrame:
    return archive.archive_from_changes(tables.read_change_log(spark, base)).select(
        "rowkey", "name", "value", "hostname", "last_seq")


def deleted_rows_still_archived(spark: SparkSession, base: str) -> DataFrame:
    changes = tables.read_change_log(spark, base)
    return archive.deleted_rows_still_archived(archive.archive_from_changes(changes), changes).select(
        "rowkey", "id", "last_seq", "delete_seq")


# --------------------------------------------------------------------------
# Spikes
# --------------------------------------------------------------------------

def value_delta(spark: SparkSession, base: str) -> DataFrame:
    return cpu_deltas(spark, base).select("partition", "offset", "hostname", "value",
                                          "last_value", "diff_value")


def spike_alerts(spark: SparkSession, base: str) -> DataFrame:
    return cpu_spikes(spark, base).select(*SPIKE_COLUMNS)


def spike_state_expiry(spark: SparkSession, base: str) -> DataFrame:
    deltas = spikes.value_delta_with_expiry(samples_of(spark, base, CPU, dedupe=False),
                                            bucket_ms=bucket_ms(spark), distinct_on=ingest.RECORD_KEY)
    return spikes.spike_alerts(deltas).select(*SPIKE_COLUMNS)


def spike_severity(spark: SparkSession, base: str) -> DataFrame:
    return spikes.spike_severity(cpu_deltas(spark, base)).select(
        "partition", "offset", "diff_value", "severity")


def host_spike_summary(spark: SparkSession, base: str) -> DataFrame:
    return spikes.host_spike_summary(cpu_deltas(spark, base))


def spike_alerts_from_changes(spark: SparkSession, base: str) -> DataFrame:
    routed = ingest.collected_changes(tables.read_change_log(spark, base), routes=[CPU])
    return spikes.spikes_in_seq_order(routed).select(
        "seq", "id", "hostname", "value", "timestamp", "last_value", "diff_value", "color")


# --------------------------------------------------------------------------
# Windows
# --------------------------------------------------------------------------

def monotonic_event_time(spark: SparkSession, base: str) -> DataFrame:
    return windows.monotonic_event_time(samples_of(spark, base, MEM, dedupe=False),
                                        distinct_on=ingest.RECORD_KEY).select(
        "partition", "offset", "t", "event_ms", "moved")


def event_time_watermark(spark: SparkSession, base: str) -> DataFrame:
    return windows.event_time_watermark(samples_of(spark, base, MEM, dedupe=False),
                                        bucket_ms=bucket_ms(spark), distinct_on=ingest.RECORD_KEY).select(
        "partition", "offset", "event_time", "watermark_ms")


def tumbling_window(spark: SparkSession, base: str) -> DataFrame:
    timed = windows.with_event_t(samples_of(spark, base, MEM))
    return windows.tumbling_window(timed).select("partition", "offset", "start_ms", "end_ms")


def memory_samples_with_copies(spark: SparkSession, base: str) -> DataFrame:
    """Good memory samples without the copy filter: max, min and last-by
    aggregates give the same answer on exact copies, so the windows skip that
    shuffle."""
    return samples_of(spark, base, MEM, dedupe=False)


def window_high_low(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_high_low(memory_samples_with_copies(spark, base))


def window_high_low_own_time(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_high_low_own_time(memory_samples_with_copies(spark, base))


def window_high_low_by_host(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_high_low_by_host(samples_of(spark, base, MEM)).select(
        "hostname", "start_ms", "end_ms", "high", "low", "samples")


def late_row_report(spark: SparkSession, base: str) -> DataFrame:
    return windows.late_row_report(windows.monotonic_event_time(
        samples_of(spark, base, MEM, dedupe=False), distinct_on=ingest.RECORD_KEY))


# --------------------------------------------------------------------------
# Thresholds and levels
# --------------------------------------------------------------------------

LEVEL_COLUMNS = ["partition", "offset", "id", "hostname", "metric_name", "value", "level",
                 "amber_threshold", "red_threshold", "creation_time", "update_time"]


def threshold_scan(spark: SparkSession, base: str) -> DataFrame:
    return thresholds.threshold_scan(tables.read_thresholds(spark, base))


def threshold_first_row(spark: SparkSession, base: str) -> DataFrame:
    return pinned_first_row(spark, base)


def threshold_refresh(spark: SparkSession, base: str) -> DataFrame:
    return thresholds.threshold_refresh(tables.read_threshold_polls(spark, base))


def threshold_level(spark: SparkSession, base: str) -> DataFrame:
    return thresholds.threshold_level(samples_of(spark, base, MEM)).select(
        "partition", "offset", "value", "level")


def threshold_broadcast_join(spark: SparkSession, base: str) -> DataFrame:
    samples = samples_of(spark, base, MEM).withColumn("metric_name", F.col("name"))
    return thresholds.threshold_broadcast_join(samples, pinned_first_row(spark, base)).select(
        *LEVEL_COLUMNS)


def threshold_asof_join(spark: SparkSession, base: str) -> DataFrame:
    samples = windows.with_event_t(samples_of(spark, base, MEM)).withColumn("metric_name", F.col("name"))
    joined = thresholds.pinned_asof(samples, pinned_versions(spark, base), "t",
                                    bucket_ms=bucket_ms(spark))
    return thresholds.grade(joined).select(*LEVEL_COLUMNS)


def threshold_window_join(spark: SparkSession, base: str) -> DataFrame:
    samples = windows.with_event_t(samples_of(spark, base, MEM)).withColumn("metric_name", F.col("name"))
    joined = thresholds.threshold_window_join(samples, tables.read_threshold_polls(spark, base))
    return joined.select("partition", "offset", "polled_at", *LEVEL_COLUMNS[2:])


def threshold_keyed_join(spark: SparkSession, base: str) -> DataFrame:
    return keyed_levels(spark, base).select(
        "partition", "offset", "server_id", "id", "hostname", "value", "level",
        "amber_threshold", "red_threshold", "creation_time", "update_time")


def level_by_host_history(spark: SparkSession, base: str) -> DataFrame:
    return graded_by_host_history(spark, base).select(
        "partition", "offset", "server_id", "hostname", "t", "value", "level",
        "amber_threshold", "red_threshold", "valid_from")


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    return audit.alert_episodes(graded_by_host_history(spark, base), bucket_ms=bucket_ms(spark))


def level_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Moments a host's memory grade changes, by its own threshold history."""
    return audit.level_transitions(graded_by_host_history(spark, base), bucket_ms=bucket_ms(spark))


def host_level_summary(spark: SparkSession, base: str) -> DataFrame:
    return audit.host_level_summary(graded_by_host_history(spark, base))


def threshold_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    versions = thresholds.threshold_refresh(tables.read_threshold_polls(spark, base))
    return audit.threshold_coverage_gaps(graded_by_host_history(spark, base), versions)


def level_alerts_from_changes(spark: SparkSession, base: str) -> DataFrame:
    routed = ingest.collected_changes(tables.read_change_log(spark, base), routes=[MEM])
    usable = routed.where(F.col("id").isNotNull() & F.col("value").isNotNull())
    graded = thresholds.threshold_broadcast_join(usable, pinned_first_row(spark, base))
    return graded.select("seq", "id", "hostname", "value", "level", "amber_threshold",
                         "red_threshold")


# --------------------------------------------------------------------------
# Host reports
# --------------------------------------------------------------------------

def unregistered_hosts(spark: SparkSession, base: str) -> DataFrame:
    return audit.unregistered_hosts(samples_of(spark, base), tables.read_hosts(spark, base))


def host_silence_gaps(spark: SparkSession, base: str) -> DataFrame:
    return audit.host_silence_gaps(samples_of(spark, base, dedupe=False),
                                   bucket_ms=bucket_ms(spark), distinct_on=ingest.RECORD_KEY)


def memory_percentiles_by_host(spark: SparkSession, base: str) -> DataFrame:
    return audit.memory_percentiles_by_host(samples_of(spark, base, MEM))


def spikes_by_datacenter_day(spark: SparkSession, base: str) -> DataFrame:
    """CPU spike counts and the largest rise per datacenter and UTC day."""
    return audit.spikes_by_datacenter_day(cpu_spikes(spark, base), tables.read_hosts(spark, base))


def host_status_board(spark: SparkSession, base: str) -> DataFrame:
    """Each host's registry row, newest values and grade, last spike, and whether it went silent."""
    return audit.host_status_board(cpu_deltas(spark, base), graded_by_host_history(spark, base),
                                   tables.read_hosts(spark, base))


def threshold_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """How many past memory samples each host would have graded otherwise by the current thresholds."""
    return audit.threshold_change_impact(graded_by_host_history(spark, base), current_memory_thresholds(spark, base))


def datacenter_memory_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Memory that the hosts of each datacenter use together, every five minutes."""
    samples = windows.with_event_t(memory_samples_with_copies(spark, base))
    return capacity.datacenter_memory_timeline(samples, tables.read_hosts(spark, base))


def memory_red_forecast(spark: SparkSession, base: str) -> DataFrame:
    """When each host's memory reaches its red threshold, if its trend goes on."""
    return capacity.memory_red_forecast(windows.with_event_t(samples_of(spark, base, MEM)), tables.read_hosts(spark, base),
                                        current_memory_thresholds(spark, base))


def datacenter_alert_rollup(spark: SparkSession, base: str) -> DataFrame:
    hosts = tables.read_hosts(spark, base)
    return audit.datacenter_alert_rollup(cpu_deltas(spark, base), keyed_levels(spark, base), hosts)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "annotations", "BUCKET_MS_SETTING",
    "DEFAULT_BUCKET_MS", "bucket_ms", "archive", "audit", "capacity", "ingest",
    "spikes", "thresholds", "windows", "tables", "SAMPLE_COLUMNS", "SPIKE_COLUMNS", "PARSED_SAMPLE",
    "samples_setting", "write_samples"}]
