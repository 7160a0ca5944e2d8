"""Physical plans of the batch jobs: JVM-only, pruned scans, no single-task windows."""

from __future__ import annotations

import os

import pytest

import builders as B
from hostpulse.plans import batch

JOBS = ["spike_alerts", "value_delta", "window_high_low", "event_time_watermark",
        "level_by_host_history", "alert_episodes", "threshold_asof_join", "threshold_keyed_join",
        "datacenter_alert_rollup", "metric_table_mirror", "host_silence_gaps"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS)
def test_no_python_in_batch_plan(spark, data_dir, job):
    plan = plan_of(getattr(batch, job)(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("job", ["spike_alerts", "window_high_low", "alert_episodes",
                                 "level_by_host_history"])
def test_sample_windows_are_partitioned(spark, data_dir, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(getattr(batch, job)(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SinglePartition" not in plan


def test_topic_scan_prunes_columns_and_pushes_topic(spark, data_dir):
    df = batch.value_delta(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,cpu.usage)]" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,value:string>" in plan
    assert "key:string" not in plan


def test_a_samples_table_serves_only_the_folder_it_was_made_from(spark, scratch):
    for folder, value in (("one", 90), ("two", 5)):
        B.topic_records(spark, B.cpu_series("h", [value])).write.parquet(f"{scratch}/{folder}/metric_topic.parquet")
    batch.write_samples(spark, f"{scratch}/one", f"{scratch}/samples")
    setting = batch.samples_setting(f"{scratch}/one")
    spark.conf.set(setting, f"{scratch}/samples")
    try:
        assert "samples" in batch.samples_of(spark, f"{scratch}/one").inputFiles()[0]
        assert [len(batch.spike_alerts(spark, f"{scratch}/{f}").collect()) for f in ("one", "two")] == [1, 0]
    finally:
        spark.conf.unset(setting)
