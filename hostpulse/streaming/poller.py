"""Threshold polling on a cycle, recorded as a version log.

The live level job re-reads the threshold table every 60 seconds.  Each
poll that returns usable rows (both bounds present) differing from those in
force is appended to a poll log with its ``polled_at`` time, so the log grows
with the changes and not with time.  An empty or unusable result appends
nothing, and the previous threshold stays in force.  The log has the columns
of ``threshold_polls`` and feeds both the grading and
:func:`hostpulse.operators.thresholds.threshold_refresh`.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.operators.thresholds import threshold_per_key
from hostpulse.schemas import THRESHOLD_POLL
from hostpulse.sinks.batch_table import if_present

POLL_INTERVAL_S = 60


class ThresholdPoller:
    def __init__(self, spark: SparkSession, read_thresholds: Callable[[], DataFrame], log_path: str,
                 interval_s: float = POLL_INTERVAL_S, clock: Callable[[], float] = time.time):
        self.spark = spark
        self.read_thresholds = read_thresholds
        self.log_path = log_path
        self.interval_s = interval_s
        self.clock = clock
        self._last = None

    def poll_if_due(self) -> bool:
        """Poll when the cycle is due; return True when a poll ran."""
        now = self.clock()
        if self._last is not None and now - self._last < self.interval_s:
            return False
        self._last = now
        self.poll(now)
        return True

    def poll(self, now: float) -> int:
        """Read the threshold source once and append its usable rows that changed."""
        fields = [f for f in THRESHOLD_POLL.fieldNames() if f != "polled_at"]
        newest = F.max_by(F.struct(*fields), "polled_at")
        in_force = self.log().groupBy("server_id", "metric_name").agg(newest.alias("_n")).select("_n.*")
        rows = (threshold_per_key(self.read_thresholds())
                .where(F.col("amber_threshold").isNotNull() & F.col("red_threshold").isNotNull())
                .select(*fields).subtract(in_force)
                .withColumn("polled_at", F.timestamp_millis(F.lit(int(now * 1000))))
                .select(*THRESHOLD_POLL.fieldNames()))
        rows = rows.persist()
        n = rows.count()
        if n:
            rows.write.mode("append").parquet(self.log_path)
        rows.unpersist()
        return n

    def log(self) -> DataFrame:
        """All recorded polls; none before the first usable one."""
        found = if_present(lambda: self.spark.read.schema(THRESHOLD_POLL).parquet(self.log_path))
        return found if found is not None else self.spark.createDataFrame([], THRESHOLD_POLL)
