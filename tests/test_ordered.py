"""The sliced order-dependent helpers equal a brute-force scan, whatever the slices."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hostpulse.operators.ordered import with_previous, with_running_max

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 50), st.integers(-100, 100)),
    min_size=1, max_size=40)


def frame(spark, rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, t long, i long, v long")


def brute_previous(rows):
    df = pd.DataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(rows)], columns=["k", "t", "i", "v"])
    df = df.sort_values(["k", "t", "i"], na_position="first")
    df["prev"] = df.groupby("k", dropna=False)["v"].shift(1)
    return {int(i): (None if pd.isna(p) else int(p)) for i, p in zip(df["i"], df["prev"])}


def brute_running_max(rows):
    df = pd.DataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(rows)], columns=["k", "t", "i", "v"])
    df = df.sort_values(["k", "t", "i"], na_position="first")
    df["run"] = df.groupby("k", dropna=False)["v"].cummax()
    return {int(i): int(r) for i, r in zip(df["i"], df["run"])}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.sampled_from([1, 3, 7, 1000]))
def test_previous_matches_brute_force(spark, rows, width):
    out = with_previous(frame(spark, rows), ["k"], ["t", "i"], ["v"], F.floor(F.col("t") / width),
                        null_keys=True)
    got = {r["i"]: r["prev_v"] for r in out.collect()}
    assert got == brute_previous(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.sampled_from([1, 3, 7, 1000]))
def test_running_max_matches_brute_force(spark, rows, width):
    out = with_running_max(frame(spark, rows), ["k"], ["t", "i"], "v", F.floor(F.col("t") / width), "m",
                           null_keys=True)
    got = {r["i"]: r["m"] for r in out.collect()}
    assert got == brute_running_max(rows)


def test_running_max_without_keys(spark):
    rows = [("a", 5, 3), ("b", 1, 9), ("a", 9, 1), ("b", 2, 4)]
    out = with_running_max(frame(spark, rows), [], ["t", "i"], "v", F.floor(F.col("t") / 2), "m")
    got = sorted((r["t"], r["m"]) for r in out.collect())
    assert got == [(1, 9), (2, 9), (5, 9), (9, 9)]


def test_jobs_do_not_depend_on_partitioning(spark, data_dir):
    import os

    import oracle
    from hostpulse.plans import batch

    base = os.path.join(data_dir, "sf0.001")
    jobs = ["spike_alerts", "window_high_low", "alert_episodes", "threshold_asof_join"]
    baseline = {j: oracle.spark_rows(getattr(batch, j)(spark, base)) for j in jobs}
    for parts, adaptive in (("1", "false"), ("13", "false"), ("3", "true")):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            for j in jobs:
                assert oracle.diff(oracle.spark_rows(getattr(batch, j)(spark, base)), baseline[j]) == ""
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_suggested_width_keeps_the_hot_key_near_the_target(spark):
    from hostpulse.operators.ordered import suggest_bucket_width

    hot = [("hot", t) for t in range(0, 100_000, 10)]          # 10,000 rows over 100,000 units
    cold = [("cold", t) for t in range(0, 100_000, 10_000)]    # 10 rows
    df = spark.createDataFrame(hot + cold, "k string, t long")
    width = suggest_bucket_width(df, ["k"], "t", target_rows=1_000)
    assert 9_000 <= width <= 11_000
    assert suggest_bucket_width(df, ["k"], "t", target_rows=1_000_000) == 100_000 - 9
