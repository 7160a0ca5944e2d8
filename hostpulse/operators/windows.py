"""Event time, watermarks and tumbling windows over memory samples.

A sample's time ``t`` is its capture time ``timenew``, or the record time in
ms when the producer did not stamp it.  Late samples are moved forward rather
than dropped: within each topic partition, in offset order, the event time is
the running maximum of ``t``, so a late row lands in the newest window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.functions.timecols import window_start
from hostpulse.operators.ordered import with_running_max

WINDOW_MS = 30_000
WATERMARK_DELAY_MS = 30_000
HOST_WINDOW_MS = 300_000
# Offsets per slice when a partition's running maximum is split across tasks.
DEFAULT_OFFSET_BUCKET = 1_000_000
# Record-time slices for the watermark's running maximum over all rows.
DEFAULT_BUCKET_MS = 60_000


def with_event_t(samples: DataFrame) -> DataFrame:
    """Add ``t``: ``timenew``, else the record time in ms."""
    return samples.withColumn("t", F.coalesce(F.col("timenew"), F.col("record_ms")))


def monotonic_event_time(samples: DataFrame, offset_bucket: int = DEFAULT_OFFSET_BUCKET,
                         distinct_on=None) -> DataFrame:
    """Add ``event_ms``, the running maximum of ``t`` per topic partition in offset order,
    and ``moved``, true where the sample was moved forward."""
    timed = with_event_t(samples)
    out = with_running_max(timed, ["topic", "partition"], ["offset"], "t",
                           F.floor(F.col("offset") / offset_bucket), "event_ms",
                           distinct_on=distinct_on)
    return out.withColumn("moved", F.col("event_ms") > F.col("t"))


def event_time_watermark(samples: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
                         bucket_ms: int = DEFAULT_BUCKET_MS, distinct_on=None) -> DataFrame:
    """Add ``event_time`` and ``watermark_ms``: the largest ``t`` so far in arrival
    order (record time, partition, offset) minus the delay."""
    timed = with_event_t(samples)
    out = with_running_max(timed, [], ["record_ts", "partition", "offset"], "t",
                           F.floor(F.col("record_ms") / bucket_ms), "_max_t",
                           distinct_on=distinct_on)
    return (out.withColumn("event_time", F.timestamp_millis("t"))
            .withColumn("watermark_ms", F.col("_max_t") - F.lit(delay_ms))
            .drop("_max_t"))


def tumbling_window(df: DataFrame, time_col: str = "t", size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``start_ms`` and ``end_ms`` of the epoch-aligned window holding ``time_col``."""
    start = window_start(F.col(time_col), size_ms)
    return df.withColumn("start_ms", start).withColumn("end_ms", start + F.lit(size_ms))


def high_low(df: DataFrame, time_col: str, size_ms: int = WINDOW_MS,
             keys: Sequence[str] = ()) -> DataFrame:
    """High and low value per window (and keys), with the window's last hostname.

    ``high`` is never below 0; the hostname is that of the window's last sample
    in arrival order, not of its peak.  The aggregates are all max/min style,
    so exact copies of a record do not change them and the partial aggregate
    runs before the shuffle.
    """
    arrival = F.struct("record_ts", "partition", "offset")
    windowed = tumbling_window(df, time_col, size_ms)
    return (windowed.groupBy(*keys, "start_ms", "end_ms").agg(
        F.greatest(F.max("value"), F.lit(0).cast("bigint")).alias("high"),
        F.min("value").alias("low"),
        F.max_by("hostname", arrival).alias("hostname"),
        F.count(F.lit(1)).alias("samples"),
    ))


def window_high_low(samples: DataFrame, size_ms: int = WINDOW_MS,
                    offset_bucket: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """High and low per window over all hosts, windows chosen by the moved event time."""
    timed = monotonic_event_time(samples, offset_bucket)
    return (high_low(timed, "event_ms", size_ms)
            .select(F.lit(1).alias("id"), "hostname", "high", "low", "start_ms", "end_ms"))


def window_high_low_own_time(samples: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """High and low per window over all hosts, each sample in the window of its own time."""
    return (high_low(with_event_t(samples), "t", size_ms)
            .select(F.lit(1).alias("id"), "hostname", "high", "low", "start_ms", "end_ms"))


def window_high_low_by_host(samples: DataFrame, size_ms: int = HOST_WINDOW_MS) -> DataFrame:
    """High, low and sample count per exact hostname and window of ``t``."""
    windows = tumbling_window(with_event_t(samples), "t", size_ms)
    return (windows.groupBy("hostname", "start_ms", "end_ms").agg(
        F.greatest(F.max("value"), F.lit(0).cast("bigint")).alias("high"),
        F.min("value").alias("low"),
        F.count(F.lit(1)).alias("samples"),
    ))


def late_row_report(timed: DataFrame) -> DataFrame:
    """Per partition: samples, how many were moved forward, the largest move,
    and how many lacked ``timenew``.  ``timed`` is the output of
    :func:`monotonic_event_time`."""
    lag_ms = F.col("event_ms") - F.col("t")
    return timed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("moved"), 1)).alias("moved"),
        F.coalesce(F.max(lag_ms), F.lit(0).cast("bigint")).alias("max_lag_ms"),
        F.count(F.when(F.col("timenew").isNull(), 1)).alias("missing_timenew"),
    )


def final_watermark(timed: DataFrame, event_col: str = "event_ms",
                    delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """One-row frame with the watermark after all rows: the largest event time minus the delay."""
    return timed.agg((F.max(event_col) - F.lit(delay_ms)).alias("watermark_ms"))


def window_parts(moved: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """One row per window of a micro-batch's samples, to be merged by :func:`closed_windows`.

    ``moved`` carries ``event_ms`` and the arrival position (``record_us``, partition, offset).
    """
    last = F.struct("record_us", "partition", "offset", "hostname")
    return tumbling_window(moved, "event_ms", size_ms).groupBy("start_ms", "end_ms").agg(
        F.max("value").alias("high"), F.min("value").alias("low"), F.max(last).alias("last"),
        F.max("event_ms").alias("latest_ms"))


def merged_parts(parts: DataFrame) -> DataFrame:
    """The parts of each window as one."""
    return parts.groupBy("start_ms", "end_ms").agg(
        F.max("high").alias("high"), F.min("low").alias("low"), F.max("last").alias("last"),
        F.max("latest_ms").alias("latest_ms"), F.max("etl_time").alias("etl_time"))


def closed_windows(whole: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """High and low per merged window that ends at or below the watermark after all parts.

    A part that arrives for a closed window corrects it, so no sample is lost
    when one topic partition trails the others.
    """
    # One row, whatever the number of windows.
    mark = F.broadcast(final_watermark(whole, "latest_ms", delay_ms))
    return whole.join(mark, F.col("end_ms") <= F.col("watermark_ms")).select(
        F.lit(1).alias("id"), "last.hostname", F.greatest("high", F.lit(0).cast("bigint")).alias("high"), "low",
        "start_ms", "end_ms", "etl_time")
