"""Thresholds: picking the row in force, versioning the polls, and grading.

Memory samples are graded green, amber or red against an amber and a red
bound.  Bounds come from a threshold table keyed by server and metric, which
is polled on a cycle; each poll that returns a usable row either confirms the
current version or starts a new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.functions import grades as G
from hostpulse.operators.ordered import with_running_max

PINNED_SERVER = 2
PINNED_METRIC = "mem.used"
POLL_WINDOW_MS = 300_000
HOUR_MS = 3_600_000
THRESHOLD_COLUMNS = ["server_id", "metric_name", "amber_threshold", "red_threshold",
                     "creation_time", "update_time"]
VERSION_FIELDS = ["amber_threshold", "red_threshold", "creation_time", "update_time"]
# Record-time slices of the as-of lookup, per (server, metric).
DEFAULT_BUCKET_MS = 60_000


def threshold_scan(thresholds: DataFrame, server_id: int = PINNED_SERVER,
                   metric_name: str = PINNED_METRIC) -> DataFrame:
    """Rows of one server and metric, exact match, repeated rows kept."""
    return (thresholds.where((F.col("server_id") == F.lit(server_id))
                             & (F.col("metric_name") == F.lit(metric_name)))
            .select(*THRESHOLD_COLUMNS))


def first_row_order() -> list[Column]:
    """Latest update first (nulls last), then latest creation, larger amber, larger red."""
    return [F.col("update_time").desc_nulls_last(), F.col("creation_time").desc_nulls_last(),
            F.col("amber_threshold").desc_nulls_last(), F.col("red_threshold").desc_nulls_last()]


def threshold_first_row(scanned: DataFrame) -> DataFrame:
    """At most one row: the first under :func:`first_row_order`."""
    return scanned.orderBy(*first_row_order()).limit(1)


def threshold_per_key(thresholds: DataFrame) -> DataFrame:
    """The row in force for every (server_id, metric_name), by the same order."""
    w = Window.partitionBy("server_id", "metric_name").orderBy(*first_row_order())
    return (thresholds.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def usable_polls(polls: DataFrame) -> DataFrame:
    """Poll results that carry both bounds: one per key and time, the larger amber, then the larger red."""
    key = ["server_id", "metric_name", "polled_at"]
    return (polls.where(F.col("amber_threshold").isNotNull() & F.col("red_threshold").isNotNull())
            .groupBy(*key).agg(F.max(F.struct(*VERSION_FIELDS)).alias("_v")).select(*key, "_v.*"))


def threshold_refresh(polls: DataFrame) -> DataFrame:
    """Version table of the polls: one row per version with its validity range.

    Per (server_id, metric_name), polls are taken in ``polled_at`` order (ties:
    larger amber, then red).  A poll starts a new version when any of the
    bounds or audit times differs from the current version; empty polls change
    nothing.  ``valid_to`` is the next version's ``valid_from``.  Each key
    holds one row per recorded poll, so the per-key window is bounded by the
    poll count, not by the sample volume.
    """
    pair = ["server_id", "metric_name"]
    order = [F.col("polled_at"), F.col("amber_threshold").desc(), F.col("red_threshold").desc()]
    w = Window.partitionBy(*pair).orderBy(*order)
    ranked = usable_polls(polls)
    same = F.lit(True)
    for c in VERSION_FIELDS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    changed = ranked.withColumn("_new", ~same | F.lag("polled_at").over(w).isNull())
    versions = (changed.where("_new")
                .withColumn("valid_from", F.col("polled_at"))
                .withColumn("valid_to", F.lead("polled_at").over(
                    Window.partitionBy(*pair).orderBy(*order))))
    return versions.select("server_id", "metric_name", "valid_from", "valid_to", *VERSION_FIELDS)


def grade(df: DataFrame, red_inclusive: bool = False) -> DataFrame:
    """Add ``level`` from ``value``, ``amber_threshold`` and ``red_threshold``."""
    return df.withColumn("level", G.level(F.col("value"), F.col("amber_threshold"),
                                          F.col("red_threshold"), red_inclusive))


def threshold_level(samples: DataFrame, amber: int | None = 6144, red: int | None = 7168,
                    red_inclusive: bool = False) -> DataFrame:
    """Grade samples against fixed bounds."""
    return samples.withColumn("level", G.level(F.col("value"), F.lit(amber).cast("bigint"),
                                               F.lit(red).cast("bigint"), red_inclusive))


def threshold_broadcast_join(samples: DataFrame, first_row: DataFrame) -> DataFrame:
    """Attach the single current threshold row to every sample and grade it.

    ``first_row`` holds at most one row (it ends in ``limit(1)``), so
    broadcasting it is safe at any data size.  Samples without a threshold
    keep their row with null level and thresholds.
    """
    th = first_row.select(*VERSION_FIELDS)
    return grade(samples.join(F.broadcast(th), how="left"))


def asof_versions(samples: DataFrame, versions: DataFrame, time_col: str,
                  sample_keys: Sequence[str], version_keys: Sequence[str],
                  bucket_ms: int = DEFAULT_BUCKET_MS, drop_copies: bool = False) -> DataFrame:
    """Attach the version in force at ``time_col`` (ms) to each sample, per key.

    A version applies from its ``valid_from`` until the next version of its
    key starts, so only ``valid_from`` matters.  Samples and versions are
    merged in one frame and ordered by time per key, versions first at equal
    times; the running maximum of the version rows (a struct led by
    ``valid_from``, then the bounds, so the larger amber and red win a tie)
    is the version in force.  Keys are split by time slices, so one hot key
    is spread over many tasks and nothing is broadcast.

    Adds ``valid_from`` and the version fields; they are null before the
    key's first version.  With ``drop_copies``, exact copies among the
    samples count once; they are dropped inside the same shuffle.
    """
    vfrom = F.unix_millis("valid_from")
    ver_struct = F.struct(vfrom.alias("from_ms"), *[F.col(c) for c in VERSION_FIELDS],
                          F.col("valid_from"))
    sample_cols = samples.columns
    keyed_samples = samples.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(sample_keys)],
        F.col(time_col).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(versions.select(ver_struct.alias("v")).schema["v"].dataType).alias("_v"),
        F.struct(*[F.col(c) for c in sample_cols]).alias("_row"),
    )
    keyed_versions = versions.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(version_keys)],
        vfrom.alias("_t"), F.lit(0).alias("_kind"), ver_struct.alias("_v"),
        F.lit(None).cast(keyed_samples.schema["_row"].dataType).alias("_row"),
    )
    keys = [f"_k{i}" for i in range(len(sample_keys))]
    merged = keyed_samples.unionByName(keyed_versions)
    run = with_running_max(merged, keys, ["_t", "_kind"], "_v",
                           F.floor(F.col("_t") / bucket_ms), "_in_force",
                           distinct_on=["_t", "_kind", "_v", "_row"] if drop_copies else None)
    out = run.where(F.col("_kind") == 1).select("_row.*", "_in_force")
    return out.select(*sample_cols, F.col("_in_force.valid_from").alias("valid_from"),
                      *[F.col(f"_in_force.{c}").alias(c) for c in VERSION_FIELDS])


def pinned_asof(samples: DataFrame, versions: DataFrame, time_col: str,
                bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Attach to every sample the version of one pinned key in force at its time.

    This is :func:`asof_versions` with a constant key, split by time slices.
    """
    one = versions.withColumn("_pin", F.lit(0))
    return asof_versions(samples.withColumn("_pin", F.lit(0)), one, time_col, ["_pin"], ["_pin"],
                         bucket_ms).drop("_pin")


def host_servers(hosts: DataFrame) -> DataFrame:
    """Registered server per exact hostname: the smallest server_id, and its datacenter."""
    return hosts.groupBy("hostname").agg(
        F.min("server_id").alias("server_id"),
        F.min_by("datacenter", "server_id").alias("datacenter"),
    )


def threshold_keyed_join(samples: DataFrame, hosts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Grade each sample by its own host's threshold row, found through the registry.

    Both dimensions are reduced to one row per key before the joins; adaptive
    execution broadcasts them once their measured size is small and otherwise
    runs skew-aware sort-merge joins.
    """
    servers = host_servers(hosts).select(F.col("hostname").alias("_h"), "server_id")
    rows = threshold_per_key(thresholds).select(
        F.col("server_id").alias("_sid"), F.col("metric_name").alias("_m"), *VERSION_FIELDS)
    with_server = samples.join(servers, samples["hostname"] == servers["_h"], "left").drop("_h")
    joined = with_server.join(
        rows, (with_server["server_id"] == rows["_sid"]) & (with_server["name"] == rows["_m"]), "left")
    return grade(joined.drop("_sid", "_m"))


def threshold_window_join(samples: DataFrame, polls: DataFrame, server_id: int = PINNED_SERVER,
                          window_ms: int = POLL_WINDOW_MS) -> DataFrame:
    """Pair samples with the pinned server's polls of the same window and grade each pair."""
    p = usable_polls(polls.where(F.col("server_id") == F.lit(server_id)))
    p = p.select(F.col("metric_name").alias("_m"), "polled_at", *VERSION_FIELDS,
                 (F.unix_millis("polled_at") - F.pmod(F.unix_millis("polled_at"), F.lit(window_ms)))
                 .alias("_w"))
    s = samples.withColumn("_sw", F.col("t") - F.pmod(F.col("t"), F.lit(window_ms)))
    joined = s.join(p, (s["name"] == p["_m"]) & (s["_sw"] == p["_w"]), "inner")
    return grade(joined.drop("_m", "_w", "_sw"))


PAIR_KEY = ["partition", "offset", "polled_at"]


def window_pairs(samples: DataFrame, polls: DataFrame, server_id: int = PINNED_SERVER, window_ms: int = POLL_WINDOW_MS,
                 delay_ms: int = HOUR_MS) -> DataFrame:
    """:func:`threshold_window_join` of two streams, whichever side of a pair lands first.

    Both sides are held until the watermark, ``delay_ms`` behind the newest time of the
    side that trails, has passed their window; rows that land later find no partner.
    Landed copies pair again, which :func:`distinct_pairs` mends.
    """
    size, delay = f"{window_ms} milliseconds", f"{delay_ms} milliseconds"
    usable = F.col("amber_threshold").isNotNull() & F.col("red_threshold").isNotNull()
    # Spark takes one watermark column on each side, here the window.
    p = (polls.where((F.col("server_id") == F.lit(server_id)) & usable)
         .withColumn("_at", F.col("polled_at")).withWatermark("_at", delay)
         .select(F.col("metric_name").alias("_m"), "polled_at", *VERSION_FIELDS, F.window("_at", size).alias("_w")))
    s = (samples.withColumn("_at", F.timestamp_millis("t")).withWatermark("_at", delay)
         .withColumn("_sw", F.window("_at", size)).drop("_at"))
    return grade(s.join(p, (F.col("name") == F.col("_m")) & (F.col("_sw") == F.col("_w")))).select(
        *PAIR_KEY, "id", "hostname", F.col("name").alias("metric_name"), "value", "level", *VERSION_FIELDS)


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """One row per sample and poll time: that of the larger amber, then the larger red."""
    rest = [c for c in pairs.columns if c not in PAIR_KEY]
    best = F.max_by(F.struct(*rest), F.struct(*VERSION_FIELDS)).alias("_p")
    return pairs.groupBy(*PAIR_KEY).agg(best).select(*PAIR_KEY, "_p.*")
