"""The threshold table read straight from the monitoring database over JDBC.

The reader keeps the six threshold columns; :func:`threshold_scan` then
filters by server and metric, and Spark pushes that filter into the
database query.  Connection details are parameters; nothing is built in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostpulse.schemas import THRESHOLD


def read_thresholds_jdbc(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    """Rows of the threshold table, cast to the threshold schema."""
    df = spark.read.jdbc(url, table, properties=properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in THRESHOLD.fields])
