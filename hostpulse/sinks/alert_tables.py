"""Row formats of the three alert tables.

``alert_realtime`` holds CPU spikes as eight text columns,
``alert_realtime_batch_highandlow`` holds window highs and lows, and
``alert_level_real_time`` holds every graded memory sample (green too).
Each row carries its load time as ``yyyy-MM-dd HH:mm:ss``.  Column names
and types are those of the tables downstream readers already query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostpulse.functions.timecols import load_time

SPIKE_TABLE = "alert_realtime"
HIGH_LOW_TABLE = "alert_realtime_batch_highandlow"
LEVEL_TABLE = "alert_level_real_time"
# Text written for a missing threshold audit time.
MISSING_TIME = "-"


def spike_alert_rows(spikes: DataFrame, clock: Column | None = None) -> DataFrame:
    """Spikes as ``alert_realtime`` rows: all eight columns are text."""
    def text(c: str) -> Column:
        return F.col(c).cast("string")

    return spikes.select(
        text("id").alias("id"), F.col("hostname").alias("hostname"), text("value").alias("value"),
        text("timestamp").alias("timestamp"), text("last_value").alias("lastvalue"),
        text("diff_value").alias("diffvalue"), F.col("color").alias("color"),
        load_time(clock).alias("etl_time"))


def high_low_rows(windows: DataFrame, clock: Column | None = None) -> DataFrame:
    """Window results as ``alert_realtime_batch_highandlow`` rows."""
    return windows.select(
        F.col("id").cast("int").alias("id"), "hostname",
        F.col("high").cast("bigint").alias("highuse"), F.col("low").cast("bigint").alias("lowuse"),
        F.col("start_ms").cast("string").alias("starttime"),
        F.col("end_ms").cast("string").alias("endtime"),
        load_time(clock).alias("etltime"))


def level_rows(levels: DataFrame, clock: Column | None = None) -> DataFrame:
    """Graded samples as ``alert_level_real_time`` rows; missing audit times become '-'."""
    return levels.select(
        "id", "hostname", F.col("metric_name").alias("metricname"), F.col("level").alias("alertlev"),
        F.coalesce(F.col("update_time"), F.lit(MISSING_TIME)).alias("timehrehupdatetime"),
        F.coalesce(F.col("creation_time"), F.lit(MISSING_TIME)).alias("threhcreatetime"),
        F.col("amber_threshold").alias("amberthreshold"), F.col("red_threshold").alias("redthreshold"),
        load_time(clock).alias("etltime"), F.col("value").cast("string").alias("value"))
