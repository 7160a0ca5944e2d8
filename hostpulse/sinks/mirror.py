"""A mirror of the captured table, merged batch by batch from its change log.

Each merge appends a batch of row versions; reading keeps, per row id, the
event with the largest ``seq``: a create, update or snapshot read keeps its
after image, a delete keeps a tombstone.  Tombstones (with their ``seq``) mean
that an older event arriving in a later batch cannot bring a deleted row back,
so the mirror does not depend on reading order or batch cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.schemas import METRIC_ROW
from hostpulse.sinks.compacted import COMPACT_EVERY, CompactedTable


def as_versions(changes: DataFrame) -> DataFrame:
    """Change events as row versions: (id, deleted, row, last_seq); null ids are ignored."""
    row_id = F.when(F.col("op") == F.lit("d"), F.col("before.id")).otherwise(F.col("after.id"))
    return (changes.withColumn("_id", row_id).where(F.col("_id").isNotNull())
            .select(F.col("_id").alias("id"), (F.col("op") == F.lit("d")).alias("deleted"),
                    F.col("after").alias("row"), F.col("seq").alias("last_seq")))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per id, the version with the largest seq (a partial aggregate before the shuffle)."""
    last = F.max_by(F.struct("deleted", "row", "last_seq"), "last_seq")
    return versions.groupBy("id").agg(last.alias("_v")).select(
        "id", "_v.deleted", "_v.row", "_v.last_seq")


class MirrorTable:
    def __init__(self, spark: SparkSession, path: str, compact_every: int = COMPACT_EVERY):
        self.table = CompactedTable(spark, path, latest_versions, compact_every)

    def merge(self, changes: DataFrame, batch_id: int) -> bool:
        """Merge one batch of change events; a batch id already merged is skipped."""
        return self.table.write(latest_versions(as_versions(changes)), batch_id)

    def rows(self) -> DataFrame:
        """The mirror's current rows: one per id whose last event is not a delete."""
        return self.table.read().where(~F.col("deleted")).select(
            "id", *[F.col(f"row.{f.name}").alias(f.name) for f in METRIC_ROW.fields if f.name != "id"],
            "last_seq")
