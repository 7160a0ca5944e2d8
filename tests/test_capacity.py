"""Capacity reports: memory trends against their reference SQL, and on small made-up series."""

from __future__ import annotations

import math
import os

import pytest

import builders as B
import oracle
from hostpulse.operators import capacity, ingest, windows
from hostpulse.plans import batch
from hostpulse.plans.reference_sql import MEMORY_FORECAST_SQL


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_matches_reference_sql(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    got = sorted(map(tuple, batch.memory_red_forecast(spark, base).collect()))
    want = sorted(oracle.duck(base).sql(MEMORY_FORECAST_SQL).fetchall())
    assert got and len(got) == len(want)
    for left, right in zip(got, want):
        assert left[:2] == right[:2] and left[4] == right[4]
        for a, b in zip(left[2:], right[2:]):
            assert (a is None) == (b is None)
            assert a is None or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def memory_samples(spark, series):
    """series: host -> (ms since the base time, value) pairs."""
    rows = [("mem.used", 0, t, B.BASE_MS + t, B.sample_json(id=1, name="mem.used", hostname=host, value=value, timenew=B.BASE_MS + t))
            for host, pairs in series.items() for t, value in pairs]
    return windows.with_event_t(ingest.good_samples(B.topic_records(spark, rows), "mem.used", dedupe=False))


def test_forecast_of_rising_flat_passed_and_unknown_hosts(spark):
    hour = 3_600_000
    samples = memory_samples(spark, {
        "rising": [(0, 10), (hour, 20), (30 * hour, 310)],
        "flat": [(0, 2**60 + 1), (hour, 2**60 + 1)],
        "even": [(0, 1), (hour, 2), (2 * hour, 1)],
        "passed": [(0, 900), (1, 901)],
        "once": [(5, 3), (5, 4)],
        "unknown": [(0, 1), (hour, 2)],
    })
    hosts = B.hosts(spark, [(k, h, None) for k, h in enumerate(["rising", "flat", "even", "passed", "once"])])
    current = spark.createDataFrame([(k, 2**61 if k == 1 else 400) for k in range(5)], "server_id long, red_threshold long")
    found = {r["hostname"]: r for r in capacity.memory_red_forecast(samples, hosts, current).collect()}
    assert set(found) == {"rising", "flat", "even", "passed", "unknown"}
    assert math.isclose(found["rising"]["rise_per_hour"], 10) and math.isclose(found["rising"]["hours_to_red"], 9)
    assert found["flat"]["rise_per_hour"] == 0 and found["flat"]["expected"] == 2**60 + 1.0
    assert found["even"]["rise_per_hour"] == 0 and found["even"]["hours_to_red"] is None
    assert math.isclose(found["passed"]["rise_per_hour"], hour) and found["passed"]["hours_to_red"] == 0
    assert found["unknown"]["red_threshold"] is None and found["unknown"]["hours_to_red"] is None


def test_timeline_keeps_a_host_for_an_hour_and_takes_its_newest_value(spark):
    minute = 60_000
    samples = memory_samples(spark, {"a": [(0, 5), (minute, 7), (2 * minute, 8), (181 * minute, 1)], "b": [(10 * minute, 100)]})
    rows = capacity.datacenter_memory_timeline(samples, B.hosts(spark, [(2, "a", "east"), (1, "a", "west")])).collect()
    found = {((r["point"].timestamp() * 1000 - B.BASE_MS) // minute, r["datacenter"]): (r["hosts"], int(r["memory"])) for r in rows}
    want = {(0, "west"): (1, 5)} | {(m, "west"): (1, 8) for m in range(5, 61, 5)} | {(m, None): (1, 100) for m in range(10, 71, 5)}
    assert found == want
    none = capacity.datacenter_memory_timeline(samples.where("false"), B.hosts(spark, []))
    assert none.count() == 0
