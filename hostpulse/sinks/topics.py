"""Topic folders: routed samples written as unkeyed JSON records per topic.

Stands in for a message-bus producer: each record's value is a JSON object
with ``id``, ``name``, ``hostname``, ``value``, ``timestamp`` and
``timenew`` (null fields omitted), and records of a topic live under its own
folder ``topic=<name>``.  On a cluster with a Kafka connector the same frame
(``topic``, ``key``, ``value``) goes to ``write.format("kafka")`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostpulse.operators.ingest import REJECTS
from hostpulse.sinks.batch_table import BatchTable

RECORD_FIELDS = ["id", "name", "hostname", "value", "timestamp", "timenew"]
VALUE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("hostname", T.StringType()), T.StructField("value", T.LongType()),
    T.StructField("timestamp", T.LongType()), T.StructField("timenew", T.LongType()),
])


def as_records(routed: DataFrame) -> DataFrame:
    """Routed samples as (topic, seq, key, value) records with a JSON value."""
    return routed.select(
        "topic", "seq", F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in RECORD_FIELDS])).alias("value"))


def read_back(records: DataFrame) -> DataFrame:
    """Topic records with their JSON value parsed back into sample columns, null for rejects."""
    parsed = F.from_json(F.when(F.col("topic") != F.lit(REJECTS), F.col("value")), VALUE_SCHEMA)
    return records.select("topic", "seq", "key", parsed.alias("_v")).select(
        "topic", "seq", "key", *[F.col(f"_v.{c}").alias(c) for c in RECORD_FIELDS])


class TopicFolders:
    """Per-topic record folders; a replayed batch writes no second copy."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, partition_by=["topic"])

    def publish(self, routed: DataFrame, batch_id: int) -> bool:
        return self.table.write(as_records(routed), batch_id)

    def records(self) -> DataFrame:
        return self.table.read()

    def samples(self) -> DataFrame:
        """The records read back with their value parsed."""
        return read_back(self.records())
