"""Every batch job with an exact answer equals its reference SQL run in DuckDB."""

import os

import pytest

import oracle
from hostpulse.plans import batch
from hostpulse.plans.reference_sql import BY_JOB

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {s: oracle.duck(os.path.join(data_dir, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, data_dir, connections, job, scale):
    base = os.path.join(data_dir, scale)
    got = oracle.spark_rows(getattr(batch, job)(spark, base))
    want = oracle.duck_rows(connections[scale], BY_JOB[job])
    assert oracle.diff(got, want) == ""


@pytest.mark.parametrize("job", ["spike_alerts", "window_high_low", "level_by_host_history",
                                 "alert_episodes", "metric_table_mirror"])
def test_job_matches_reference_sql_at_larger_scale(spark, data_dir, job):
    base = os.path.join(data_dir, "sf0.01")
    got = oracle.spark_rows(getattr(batch, job)(spark, base))
    want = oracle.duck_rows(oracle.duck(base), BY_JOB[job])
    assert oracle.diff(got, want) == ""


@pytest.mark.parametrize("width", ["1000", "86400000"])
@pytest.mark.parametrize("job", ["spike_alerts", "alert_episodes", "host_silence_gaps",
                                 "event_time_watermark", "level_by_host_history"])
def test_answers_do_not_depend_on_slice_width(spark, data_dir, connections, job, width):
    base = os.path.join(data_dir, "sf0.001")
    spark.conf.set(batch.BUCKET_MS_SETTING, width)
    try:
        got = oracle.spark_rows(getattr(batch, job)(spark, base))
    finally:
        spark.conf.unset(batch.BUCKET_MS_SETTING)
    want = oracle.duck_rows(connections["sf0.001"], BY_JOB[job])
    assert oracle.diff(got, want) == ""


@pytest.mark.parametrize("job", ["spike_alerts", "window_high_low", "level_by_host_history",
                                 "datacenter_alert_rollup", "host_silence_gaps", "unregistered_hosts"])
def test_reports_from_a_samples_table_match(spark, data_dir, connections, scratch, job):
    base = os.path.join(data_dir, "sf0.001")
    batch.write_samples(spark, base, f"{scratch}/samples")
    spark.conf.set(batch.samples_setting(base), f"{scratch}/samples")
    try:
        got = oracle.spark_rows(getattr(batch, job)(spark, base))
    finally:
        spark.conf.unset(batch.samples_setting(base))
    want = oracle.duck_rows(connections["sf0.001"], BY_JOB[job])
    assert oracle.diff(got, want) == ""
