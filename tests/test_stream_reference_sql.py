"""Streaming jobs and sinks, run to the end, equal their reference SQL."""

import os

import pytest

import oracle
from hostpulse.plans import streams
from hostpulse.plans.reference_sql import BY_CLOCKED_JOB, BY_STREAM_JOB

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job", sorted(BY_STREAM_JOB))
def test_stream_job_matches_reference_sql(spark, data_dir, job, scale):
    base = os.path.join(data_dir, scale)
    got = oracle.spark_rows(getattr(streams, job)(spark, base))
    want = oracle.duck_rows(oracle.duck(base), BY_STREAM_JOB[job])
    assert oracle.diff(got, want) == ""


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job", sorted(BY_CLOCKED_JOB))
def test_clocked_job_matches_reference_sql(spark, data_dir, job, scale):
    base = os.path.join(data_dir, scale)
    sql, clock = BY_CLOCKED_JOB[job]
    df = getattr(streams, job)(spark, base)
    assert df.where(df[clock].isNull()).count() == 0
    got = oracle.spark_rows(df.drop(clock))
    want = oracle.duck_rows(oracle.duck(base), sql)
    assert oracle.diff(got, want) == ""
