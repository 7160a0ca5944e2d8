"""Hand-worked cases on each side of every boundary of the alert rules."""

from __future__ import annotations

import pytest

import builders as B
from hostpulse.operators import ingest, spikes, thresholds, windows


def last_rows(df, key="hostname"):
    return {r[key]: r for r in df.collect()}


SPIKE_CASES = [
    ([71], 70, None),
    ([72], 71, "amber"),
    ([10, 80], 70, None),
    ([10, 89], 79, "amber"),
    ([10, 90], 80, "red"),
    ([10, 92], 82, "red"),
    ([10, 92, 93], 1, None),
    ([95, 5], -90, None),
]


def test_spike_golden_cases(spark):
    rows = []
    for i, (values, _, _) in enumerate(SPIKE_CASES):
        rows += B.cpu_series(f"h{i}", values, start_offset=100 * i)
    samples = ingest.good_samples(B.topic_records(spark, rows))
    deltas = spikes.value_delta(samples)
    alerts = {(r["hostname"], r["offset"]): r for r in spikes.spike_alerts(deltas).collect()}
    last = {}
    for r in deltas.collect():
        if r["hostname"] not in last or r["offset"] > last[r["hostname"]]["offset"]:
            last[r["hostname"]] = r
    for i, (values, diff, color) in enumerate(SPIKE_CASES):
        row = last[f"h{i}"]
        assert row["diff_value"] == diff
        hit = alerts.get((f"h{i}", row["offset"]))
        assert (hit["color"] if hit else None) == color


@pytest.mark.parametrize("gap,expected", [(3_600_000, None), (3_600_001, ("red", 89))])
def test_spike_expiry_boundary(spark, gap, expected):
    rows = B.cpu_series("h", [60]) + [
        ("cpu.usage", 0, 1, B.BASE_MS + gap,
         B.sample_json(id=2, name="cpu.usage", hostname="h", value=90, timestamp=1, timenew=1))]
    samples = ingest.good_samples(B.topic_records(spark, rows))
    alerts = spikes.spike_alerts(spikes.value_delta_with_expiry(samples)).where("offset = 1").collect()
    got = (alerts[0]["color"], alerts[0]["diff_value"]) if alerts else None
    assert got == expected


def test_level_boundaries(spark):
    values = [5119, 5120, 5121, 5759, 5760, 5761, 26647]
    want = ["green", "green", "amber", "amber", "green", "red", "red"]
    df = spark.createDataFrame([(v,) for v in values], "value long")
    got = [r["level"] for r in thresholds.threshold_level(df, 5120, 5760).orderBy("value").collect()]
    assert got == want
    inclusive = thresholds.threshold_level(df, 5120, 5760, red_inclusive=True)
    assert inclusive.where("value = 5760").first()["level"] == "red"
    missing = thresholds.threshold_level(df, None, 5760)
    assert missing.where("level IS NOT NULL").count() == 0


WINDOW_INPUT = [(1000, "a", 50), (29999, "b", 70), (30000, "a", 20), (5000, "b", 90),
                (61000, "a", -5), (95000, "b", 10)]


def window_samples(spark):
    rows = []
    for i, (ms, host, value) in enumerate(WINDOW_INPUT):
        t = B.BASE_MS + ms
        rows.append(("mem.used", 0, i, B.BASE_MS + 100_000 + i,
                     B.sample_json(id=i, name="mem.used", hostname=host, value=value, timestamp=t,
                                   timenew=t)))
    return ingest.good_samples(B.topic_records(spark, rows))


def test_window_golden_with_late_rows_moved(spark):
    got = sorted((r["start_ms"] - B.BASE_MS, r["hostname"], r["high"], r["low"], r["id"])
                 for r in windows.window_high_low(window_samples(spark)).collect())
    assert got == [(0, "b", 70, 50, 1), (30000, "b", 90, 20, 1), (60000, "a", 0, -5, 1),
                   (90000, "b", 10, 10, 1)]


def test_window_golden_by_own_time(spark):
    got = sorted((r["start_ms"] - B.BASE_MS, r["hostname"], r["high"], r["low"])
                 for r in windows.window_high_low_own_time(window_samples(spark)).collect())
    assert got == [(0, "b", 90, 50), (30000, "a", 20, 20), (60000, "a", 0, -5), (90000, "b", 10, 10)]


def test_final_watermark_of_golden_windows(spark):
    timed = windows.monotonic_event_time(window_samples(spark))
    assert windows.final_watermark(timed).first()[0] - B.BASE_MS == 65000


def test_routing_cases(spark):
    mem = B.image(1, "mem.used", "h", 64, 5)
    cpu = B.image(2, "cpu.usage", "h", 5, 5)
    renamed = B.image(2, "mem.used", "h", 128, 6)
    changes = B.change_rows(spark, [
        (1, "c", None, mem),
        (2, "u", cpu, cpu),
        (3, "u", cpu, renamed),
        (4, "d", mem, None),
        (5, "c", None, B.image(3, "disk.used", "h", 1, 1)),
        (6, "c", None, B.image(4, "MEM.USED", "h", 1, 1)),
        (7, "c", None, B.image(5, None, "h", 1, 1)),
        (8, "c", None, B.image(6, "cpu.usage ", "h", 1, 1)),
        (9, "r", None, mem),
        (10, "c", None, mem, "monitor_staging", "metric"),
    ])
    got = sorted((r["seq"], r["topic"]) for r in ingest.collected_changes(changes).collect())
    assert got == [(1, "mem.used"), (2, "cpu.usage"), (3, "mem.used")]


def test_envelope_fills_missing_images(spark):
    changes = B.change_rows(spark, [(1, "c", None, B.image(1, "mem.used", "h", 1, 1)),
                                    (2, "d", B.image(1, "mem.used", "h", 1, 1), None)])
    rows = {r["seq"]: r for r in ingest.cdc_envelope(changes).collect()}
    assert rows[1]["op"] == "CREATE" and rows[1]["before"] is not None
    assert rows[1]["before"]["id"] is None
    assert rows[2]["op"] == "DELETE" and rows[2]["after"]["name"] is None


def test_stamp_leaves_missing_images_unstamped(spark):
    changes = B.change_rows(spark, [(1, "c", None, B.image(1, "mem.used", "h", 1, 1)),
                                    (2, "d", B.image(1, "mem.used", "h", 1, 1), None)])
    rows = {r["seq"]: r for r in ingest.ingest_stamp(changes).collect()}
    assert rows[1]["before_timenew"] is None and rows[1]["after_timenew"] > 0
    assert rows[2]["after_timenew"] is None and rows[2]["before_timenew"] > 0


def test_rejects_and_reasons(spark):
    # made up for the test: broken and incomplete producer records
    rows = [
        ("cpu.usage", 0, 0, B.BASE_MS, '{"hostname":"d'),
        ("cpu.usage", 0, 1, B.BASE_MS, '{"id":1,"name":"cpu.usage","hostname":"h"}'),
        ("cpu.usage", 0, 2, B.BASE_MS, '{"id":1,"name":"cpu.usage","value":3}'),
        ("cpu.usage", 0, 3, B.BASE_MS, '{"id":1,"name":"cpu.usage","hostname":"h","value":"9.5"}'),
        ("cpu.usage", 0, 4, B.BASE_MS, '{"id":1,"name":"cpu.usage","hostname":"h","value":57.5}'),
        ("cpu.usage", 0, 5, B.BASE_MS, '{"message":"heartbeat missed","status":"firing"}'),
        ("cpu.usage", 0, 6, B.BASE_MS, None),
        ("cpu.usage", 0, 7, B.BASE_MS, '{"id":"8","name":"cpu.usage","hostname":"h","value":"-57"}'),
        ("cpu.usage", 0, 8, B.BASE_MS, '{"id":9,"name":"cpu.usage","hostname":"h","value":""}'),
        ("cpu.usage", 0, 8, B.BASE_MS, '{"id":9,"name":"cpu.usage","hostname":"h","value":""}'),
    ]
    records = B.topic_records(spark, rows)
    reasons = {r["offset"]: r["reason"] for r in ingest.parse_metrics_rejects(records).collect()}
    assert reasons == {0: "malformed", 1: "missing", 2: "missing", 3: "not_integer",
                       4: "not_integer", 5: "missing", 6: "malformed", 8: "not_integer"}
    good = ingest.parse_metrics(records).collect()
    assert [(r["offset"], r["id"], r["value"]) for r in good] == [(7, 8, -57)]


def test_first_row_order_and_missing_threshold(spark):
    rows = [(2, "mem.used", 5000, 6000, "2020-01-01 00:00:00", None),
            (2, "mem.used", 5120, 5760, "2018-09-01 00:00:00", "2018-09-01 00:00:00"),
            (2, "Mem.used", 1, 2, "2030-01-01 00:00:00", "2030-01-01 00:00:00")]
    first = thresholds.threshold_first_row(thresholds.threshold_scan(B.thresholds(spark, rows)))
    assert [tuple(r) for r in first.collect()] == [
        (2, "mem.used", 5120, 5760, "2018-09-01 00:00:00", "2018-09-01 00:00:00")]
    empty = thresholds.threshold_first_row(thresholds.threshold_scan(B.thresholds(spark, rows), 3))
    samples = spark.createDataFrame([(1, 6000)], "id long, value long")
    graded = thresholds.threshold_broadcast_join(samples, empty).first()
    assert graded["level"] is None and graded["amber_threshold"] is None


def test_refresh_keeps_version_on_empty_poll(spark):
    c = "2018-09-01 00:00:00"
    polls = B.polls(spark, [
        (2, "mem.used", B.BASE_MS, 5120, 5760, c, c),
        (2, "mem.used", B.BASE_MS + 60_000, None, None, c, c),
        (2, "mem.used", B.BASE_MS + 120_000, 5120, 5760, c, c),
        (2, "mem.used", B.BASE_MS + 120_000, 5120, 5760, c, c),
        (2, "mem.used", B.BASE_MS + 180_000, 3200, 6400, c, None),
        (2, "mem.used", B.BASE_MS + 240_000, 5120, 5760, c, c),
    ])
    versions = thresholds.threshold_refresh(polls).orderBy("valid_from").collect()
    assert [(r["amber_threshold"], r["update_time"]) for r in versions] == [
        (5120, c), (3200, None), (5120, c)]
    assert versions[0]["valid_to"] == versions[1]["valid_from"]
    assert versions[-1]["valid_to"] is None


def test_asof_grading_before_and_between_versions(spark):
    c = "2018-09-01 00:00:00"
    versions = thresholds.threshold_refresh(B.polls(spark, [
        (2, "mem.used", B.BASE_MS + 3_600_000, 5120, 5760, c, c),
        (2, "mem.used", B.BASE_MS + 5 * 3_600_000, 3200, 6400, c, c)]))
    samples = spark.createDataFrame(
        [(1, 6000, B.BASE_MS), (2, 6000, B.BASE_MS + 3_600_000), (3, 6000, B.BASE_MS + 6 * 3_600_000)],
        "id long, value long, t long")
    got = {r["id"]: r["level"] for r in thresholds.grade(thresholds.pinned_asof(samples, versions, "t")).collect()}
    assert got == {1: None, 2: "red", 3: "amber"}


def test_polls_of_one_time_make_one_version(spark):
    c = "2018-09-01 00:00:00"
    versions = thresholds.threshold_refresh(B.polls(spark, [
        (2, "mem.used", B.BASE_MS, 100, 200, c, c), (2, "mem.used", B.BASE_MS, 300, 400, c, c)])).collect()
    assert [(v["amber_threshold"], v["red_threshold"], v["valid_to"]) for v in versions] == [(300, 400, None)]
