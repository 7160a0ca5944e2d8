"""Explicit schemas of every input and output; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# One row image of the captured ``metric`` table.
METRIC_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("timestamp", T.LongType()),
])

CHANGE_SOURCE = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
])

# A captured change event: log position, operation code, both images.
CHANGE_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("before", METRIC_ROW),
    T.StructField("after", METRIC_ROW),
    T.StructField("source", CHANGE_SOURCE),
    T.StructField("captured_at", T.TimestampType()),
])

# A change event as the capture connector writes it in JSON.
CHANGE_EVENT = T.StructType([
    T.StructField("before", METRIC_ROW),
    T.StructField("after", METRIC_ROW),
    T.StructField("op", T.StringType()),
    T.StructField("source", CHANGE_SOURCE),
])

# A record of a sample topic, as landed from the message bus.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

THRESHOLD = T.StructType([
    T.StructField("server_id", T.LongType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("amber_threshold", T.LongType()),
    T.StructField("red_threshold", T.LongType()),
    T.StructField("creation_time", T.StringType()),
    T.StructField("update_time", T.StringType()),
])

THRESHOLD_POLL = T.StructType([
    T.StructField("server_id", T.LongType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("amber_threshold", T.LongType()),
    T.StructField("red_threshold", T.LongType()),
    T.StructField("creation_time", T.StringType()),
    T.StructField("update_time", T.StringType()),
])

HOSTS = T.StructType([
    T.StructField("server_id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("datacenter", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "change_log": CHANGE_LOG,
    "metric_topic": TOPIC_RECORD,
    "metric_thresholds": THRESHOLD,
    "threshold_polls": THRESHOLD_POLL,
    "hosts": HOSTS,
}

# Parsed sample columns, in output order.
SAMPLE_COLUMNS = ["topic", "partition", "offset", "id", "name", "hostname",
                  "value", "timestamp", "timenew"]

SPIKE_COLUMNS = ["partition", "offset", "id", "hostname", "value", "timestamp",
                 "last_value", "diff_value", "color"]

# Typed good samples, one row per record, as written by the samples table.
PARSED_SAMPLE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("timenew", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("record_ms", T.LongType()),
])
