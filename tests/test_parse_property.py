"""The sample parse rule agrees with DuckDB's JSON functions on random records."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import builders as B
import oracle
from hostpulse.operators import ingest
from hostpulse.plans.reference_sql import PARSE_REJECTS_SQL, PARSED_SAMPLES_SQL

# made up for the test: values a producer might put in a sample field
FIELD_VALUES = st.one_of(
    st.integers(-10**12, 10**12),
    st.integers(10**19, 10**20),
    st.sampled_from(["57", "-3", "57.3", "", "abc", "0", "007"]),
    st.sampled_from([57.5, 1.0, -0.25]),
    st.none(),
    st.just({"nested": 1}),
    st.just([1, 2]),
)
KEYS = ["id", "name", "hostname", "value", "timestamp", "timenew", "unit"]


@st.composite
def record_text(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "truncated", "scalar", "null"]))
    if kind == "null":
        return None
    if kind == "scalar":
        return json.dumps(draw(st.sampled_from([57, "x", [1]])))
    fields = {}
    for key in draw(st.lists(st.sampled_from(KEYS), unique=True)):
        if key in ("name", "hostname"):
            fields[key] = draw(st.one_of(st.sampled_from(["mem.used", "h-1", "H-1 ", ""]), st.none()))
        else:
            fields[key] = draw(FIELD_VALUES)
    text = json.dumps(fields)
    if kind == "truncated" and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    return text


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(record_text(), min_size=1, max_size=30))
def test_parse_rule_matches_duckdb(spark, scratch, values):
    rows = [("mem.used", 0, i, B.BASE_MS + i, v) for i, v in enumerate(values)]
    folder = f"{scratch}/{abs(hash(tuple(map(str, values))))}"
    B.topic_records(spark, rows).write.mode("overwrite").parquet(f"{folder}/metric_topic.parquet")
    records = spark.read.parquet(f"{folder}/metric_topic.parquet")
    con = oracle.duck(folder, tables=("metric_topic",))
    got_good = oracle.spark_rows(ingest.parse_metrics(records))
    got_bad = oracle.spark_rows(ingest.parse_metrics_rejects(records))
    assert oracle.diff(got_good, oracle.duck_rows(con, PARSED_SAMPLES_SQL)) == ""
    assert oracle.diff(got_bad, oracle.duck_rows(con, PARSE_REJECTS_SQL)) == ""
