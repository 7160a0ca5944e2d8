"""CPU spike detection: each host's previous value, the rise, and its grade.

A host alerts when its value rose by more than 70 points over its previous
sample.  The previous value starts at 1, so a first sample of 72 or more
alerts; every sample updates the previous value, whatever its difference.
Samples are taken per exact hostname in arrival order: record time, then
partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.functions import grades as G
from hostpulse.operators.ordered import with_previous

ARRIVAL_ORDER = ["record_ts", "partition", "offset"]
# Width of the record-time slices that split a host's rows across tasks.
DEFAULT_BUCKET_MS = 60_000
# Width of the log-position slices used when the order is the change seq.
DEFAULT_SEQ_BUCKET = 1_000_000
HOUR_MS = 3_600_000


def value_delta(samples: DataFrame, initial: int = G.SPIKE_INITIAL,
                bucket_ms: int = DEFAULT_BUCKET_MS, distinct_on=None) -> DataFrame:
    """Add ``last_value`` and ``diff_value`` per exact hostname in arrival order.

    ``samples`` are good samples of one topic with ``record_ts`` and
    ``record_ms`` (see :func:`hostpulse.operators.ingest.good_samples`).
    ``distinct_on`` names the record identity when copies are still present;
    they are then dropped inside the same shuffle.
    """
    withprev = with_previous(samples, ["hostname"], ARRIVAL_ORDER, ["value"],
                             F.floor(F.col("record_ms") / bucket_ms), distinct_on=distinct_on)
    last = F.coalesce(F.col("prev_value"), F.lit(initial).cast("bigint"))
    return (withprev.withColumn("last_value", last)
            .withColumn("diff_value", F.col("value") - F.col("last_value"))
            .drop("prev_value"))


def spike_alerts(deltas: DataFrame, threshold: int = G.SPIKE_THRESHOLD,
                 red_from: int = G.SPIKE_RED_FROM) -> DataFrame:
    """Rows whose rise exceeds ``threshold``, colored amber or red."""
    return (deltas.where(F.col("diff_value") > F.lit(threshold))
            .withColumn("color", G.spike_color(F.col("diff_value"), red_from)))


def value_delta_with_expiry(samples: DataFrame, ttl_ms: int = HOUR_MS,
                            initial: int = G.SPIKE_INITIAL,
                            bucket_ms: int = DEFAULT_BUCKET_MS, distinct_on=None) -> DataFrame:
    """As :func:`value_delta`, but a host's value is forgotten after ``ttl_ms``.

    The gap is the record time since the host's previous good sample; a gap
    exactly equal to the time to live keeps the value.
    """
    withprev = with_previous(samples, ["hostname"], ARRIVAL_ORDER, ["value", "record_ms"],
                             F.floor(F.col("record_ms") / bucket_ms), distinct_on=distinct_on)
    gap = F.col("record_ms") - F.col("prev_record_ms")
    last = (F.when(F.col("prev_value").isNull() | (gap > F.lit(ttl_ms)),
                   F.lit(initial).cast("bigint"))
            .otherwise(F.col("prev_value")))
    return (withprev.withColumn("last_value", last)
            .withColumn("diff_value", F.col("value") - F.col("last_value"))
            .drop("prev_value", "prev_record_ms"))


def spike_severity(deltas: DataFrame, threshold: int = G.SPIKE_THRESHOLD,
                   red_from: int = G.SPIKE_RED_FROM) -> DataFrame:
    """Every difference with its severity: null up to the threshold, amber, red."""
    return deltas.withColumn("severity", G.spike_severity(F.col("diff_value"), threshold, red_from))


def host_spike_summary(deltas: DataFrame, threshold: int = G.SPIKE_THRESHOLD,
                       red_from: int = G.SPIKE_RED_FROM) -> DataFrame:
    """Per host: good samples, amber and red alerts, and the largest rise."""
    sev = G.spike_severity(F.col("diff_value"), threshold, red_from)
    return (deltas.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(sev == G.AMBER, 1)).alias("amber"),
        F.count(F.when(sev == G.RED, 1)).alias("red"),
        F.max("diff_value").alias("max_diff"),
    ))


def spikes_in_seq_order(samples: DataFrame, initial: int = G.SPIKE_INITIAL,
                        threshold: int = G.SPIKE_THRESHOLD, red_from: int = G.SPIKE_RED_FROM,
                        seq_bucket: int = DEFAULT_SEQ_BUCKET) -> DataFrame:
    """Spikes of change samples per exact hostname, ordered by log position."""
    usable = samples.where(F.col("hostname").isNotNull() & F.col("value").isNotNull())
    withprev = with_previous(usable, ["hostname"], ["seq"], ["value"],
                             F.floor(F.col("seq") / seq_bucket))
    last = F.coalesce(F.col("prev_value"), F.lit(initial).cast("bigint"))
    deltas = (withprev.withColumn("last_value", last)
              .withColumn("diff_value", F.col("value") - F.col("last_value")))
    return spike_alerts(deltas, threshold, red_from)
