"""Every version of each row of the captured table, from its change log.

A create, update or snapshot read starts a version of its row, and the next
event of the same row ends it.  Events are kept as they come; where a version
ends is worked out on reading, so neither batch cuts nor late events matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.operators.ordered import with_previous
from hostpulse.operators.spikes import DEFAULT_SEQ_BUCKET

IMAGE = ["name", "hostname", "value", "timestamp"]


def row_events(changes: DataFrame) -> DataFrame:
    """Changes as events of a row: id, seq, whether it lives on, its image and commit time."""
    gone = F.col("op") == F.lit("d")
    row_id = F.when(gone, F.col("before.id")).otherwise(F.col("after.id"))
    return changes.select(row_id.alias("id"), "seq", (~gone).alias("starts"), F.col("source.ts_ms").alias("committed_ms"),
                          *(F.col(f"after.{c}").alias(c) for c in IMAGE)).where(F.col("id").isNotNull())


def versions(events: DataFrame, seq_bucket: int = DEFAULT_SEQ_BUCKET) -> DataFrame:
    """Each version with the log positions where it starts and ends; null if it is current.

    Copies of an event count once.  A row that changes very often is split by
    ``seq_bucket`` log positions.
    """
    # Seen from the end of the log, the event before is the one that follows.
    backwards = events.withColumn("_back", -F.col("seq"))
    ended = with_previous(backwards, ["id"], ["_back"], ["seq"], F.floor(F.col("_back") / seq_bucket), "next_",
                          distinct_on=["seq"])
    return ended.where("starts").select("id", F.col("seq").alias("from_seq"), F.col("next_seq").alias("to_seq"),
                                        "committed_ms", *IMAGE)


def as_of(history: DataFrame, seq: int) -> DataFrame:
    """The captured table as it stood at log position ``seq``."""
    return history.where((F.col("from_seq") <= F.lit(seq)) & (F.col("to_seq").isNull() | (F.col("to_seq") > F.lit(seq))))
