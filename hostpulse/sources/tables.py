"""Batch readers of the landed Parquet tables, always with an explicit schema.

Every reader returns a plain DataFrame so that Catalyst prunes columns and
pushes filters into the Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostpulse.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a scan over the session's cores when it yields fewer partitions.

    A file written as one row group is read by one task whatever its size;
    parsing it then runs on one core.  Large landed tables have many files
    and row groups, so there the scan is left as it is.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_change_log(spark: SparkSession, base: str) -> DataFrame:
    return spread(spark, read_table(spark, base, "change_log"))


def read_metric_topic(spark: SparkSession, base: str) -> DataFrame:
    return spread(spark, read_table(spark, base, "metric_topic"))


def read_thresholds(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metric_thresholds")


def read_threshold_polls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "threshold_polls")


def read_hosts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "hosts")
