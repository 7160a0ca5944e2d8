"""Hourly and daily figures per host, kept as parts that add up.

A batch of samples gives one part per hour, topic and host.  Parts of the same
hour are merged on reading, so a late sample corrects figures already written
and no order of arrival matters.  Days are added up from their hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.functions.timecols import HOUR_MS, window_start

DAY_MS = 24 * HOUR_MS
HOST = ["topic", "hostname"]


def merged(parts: DataFrame, *keys) -> DataFrame:
    return parts.groupBy(*keys).agg(F.sum("samples").alias("samples"), F.min("low").alias("low"),
                                    F.max("high").alias("high"), F.sum("total").alias("total"))


def hour_parts(samples: DataFrame) -> DataFrame:
    """Samples with their time ``t``, as one row per hour, topic and host."""
    # A sum of 64-bit values may need more than 64 bits.
    total = F.col("value").cast("decimal(20,0)")
    ones = samples.select(window_start(F.col("t"), HOUR_MS).alias("hour_ms"), *HOST, F.lit(1).alias("samples"),
                          F.col("value").alias("low"), F.col("value").alias("high"), total.alias("total"))
    return merged_hours(ones)


def merged_hours(parts: DataFrame) -> DataFrame:
    """The parts of each hour, topic and host as one."""
    return merged(parts, "hour_ms", *HOST).withColumn("total", F.col("total").cast("decimal(38,0)"))


def figures(hours: DataFrame) -> DataFrame:
    """One row per grain ('hour' or 'day'), start, topic and host, from merged hours."""
    hours = hours.withColumnRenamed("hour_ms", "start_ms")
    days = merged(hours, window_start(F.col("start_ms"), DAY_MS).alias("start_ms"), *HOST)
    grains = hours.withColumn("grain", F.lit("hour")).unionByName(days.withColumn("grain", F.lit("day")))
    return grains.select("grain", F.timestamp_millis("start_ms").alias("start"), *HOST, "samples", "low", "high",
                         (F.col("total").cast("double") / F.col("samples")).alias("average"))
