"""Streaming readers of the change feed and the sample topics.

Landed Parquet folders stand in for the message bus: a file stream reads
new files as they land, with an explicit schema and no inference.  With a
Kafka connector on the classpath, :func:`kafka_topic_stream` reads the same
columns from the bus itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.schemas import CHANGE_LOG, THRESHOLD_POLL, TOPIC_RECORD


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.exists(place) and store.getFileStatus(place).isFile()


def _file_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        # A stream reads folders, here the file's own with no other file.
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def change_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Change events as they land under ``path`` (a folder, or one Parquet file)."""
    return _file_stream(spark, path, CHANGE_LOG, max_files)


def json_event_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Change events as JSON texts with their log position, as they land under ``path``."""
    return _file_stream(spark, path, "seq long, text string", max_files)


def poll_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Threshold polls as they land under ``path``."""
    return _file_stream(spark, path, THRESHOLD_POLL, max_files)


def topic_stream(spark: SparkSession, path: str | DataFrame, topics=None, max_files: int | None = None) -> DataFrame:
    """Topic records as they land under ``path``, optionally of some topics only.

    ``path`` may also be a stream of records, such as :func:`kafka_topic_stream`'s.
    """
    df = path if isinstance(path, DataFrame) else _file_stream(spark, path, TOPIC_RECORD, max_files)
    if topics is not None:
        topics = [topics] if isinstance(topics, str) else list(topics)
        df = df.where(F.col("topic").isin(topics))
    return df


def kafka_topic_stream(spark: SparkSession, servers: str, topics, starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Topic records read from Kafka, in the landed-record columns.

    Needs the Spark Kafka connector on the classpath.  ``starting_offsets``
    applies only when the checkpoint holds no offsets yet.
    """
    topics = [topics] if isinstance(topics, str) else list(topics)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
