"""Streams equal batch: across micro-batch cuts, restarts and replays."""

from __future__ import annotations

import os
import random

import pytest

import builders as B
import oracle
from pyspark.sql import functions as F

from hostpulse.operators import ingest, spikes, thresholds, windows
from hostpulse.schemas import SPIKE_COLUMNS
from hostpulse.sinks.batch_table import BatchTable
from hostpulse.streaming import jobs
from hostpulse.streaming.poller import ThresholdPoller

ONCE = {"availableNow": True}


def cpu_rows(n_hosts=4, per_host=30, seed=7):
    rng = random.Random(seed)
    rows, offset = [], 0
    for step in range(per_host):
        for h in range(n_hosts):
            t = B.BASE_MS + step * 60_000 + h
            value = rng.choice([1, 5, 10, 80, 95, 99999])
            rows.append(("cpu.usage", h % 2, offset, t,
                         B.sample_json(id=offset, name="cpu.usage", hostname=f"host-{h}", value=value,
                                       timestamp=t, timenew=t)))
            offset += 1
    # made up for the test: one truncated record and one landed copy
    rows.append(("cpu.usage", 0, offset, B.BASE_MS + per_host * 60_000, '{"id":'))
    rows.append(rows[5])
    return rows


def land(spark, rows, folder, parts):
    """Write ``rows`` in arrival order as ``parts`` files, one append each."""
    ordered = sorted(rows, key=lambda r: (r[3], r[1], r[2]))
    size = (len(ordered) + parts - 1) // parts
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            B.topic_records(spark, chunk).coalesce(1).write.mode("append").parquet(folder)


def batch_spikes(spark, rows):
    samples = ingest.good_samples(B.topic_records(spark, rows), "cpu.usage")
    return spikes.spike_alerts(spikes.value_delta(samples)).select(*SPIKE_COLUMNS)


def land_as_is(spark, rows, folder, parts):
    """Write ``rows`` in the given order as ``parts`` files."""
    for i in range(parts):
        B.topic_records(spark, rows[i::parts]).coalesce(1).write.mode("append").parquet(folder)


def test_spike_stream_equals_batch_for_any_landing_order_and_after_a_restart(spark, scratch):
    rows = cpu_rows()
    shuffled = random.Random(1).sample(rows, len(rows))
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for part in (shuffled[:70], shuffled[70:] + shuffled[:9]):
        land_as_is(spark, part, landing, 2)
        jobs.run_to_end(jobs.spike_job(spark, landing, out, ckpt, max_files=1, trigger=ONCE, slice_ms=150_000))
    got = oracle.spark_rows(jobs.read_spikes(spark, out).select(*SPIKE_COLUMNS))
    want = oracle.spark_rows(batch_spikes(spark, rows))
    assert want and oracle.diff(got, want) == ""


def test_a_late_sample_corrects_the_alert_after_it(spark, scratch):
    first, late, last = B.cpu_series("h", [5, 95, 96])
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    found = []
    for part in ([first, last], [late]):
        land_as_is(spark, part, landing, 1)
        jobs.run_to_end(jobs.spike_job(spark, landing, out, ckpt, trigger=ONCE))
        found.append([(r["value"], r["diff_value"]) for r in jobs.read_spikes(spark, out).collect()])
    assert found == [[(96, 91)], [(95, 90)]]


def test_spike_stream_with_ttl_equals_batch(spark, scratch):
    rows = cpu_rows(n_hosts=2, per_host=10)
    late = [("cpu.usage", 0, 1000, B.BASE_MS + 20 * 3_600_000,
             B.sample_json(id=1000, name="cpu.usage", hostname="host-0", value=90, timestamp=1))]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, rows + late, landing, 3)
    jobs.run_to_end(jobs.spike_job(spark, landing, out, ckpt, max_files=1, ttl_ms=3_600_000, trigger=ONCE))
    got = oracle.spark_rows(jobs.read_spikes(spark, out, ttl_ms=3_600_000).select(*SPIKE_COLUMNS))
    samples = ingest.good_samples(B.topic_records(spark, rows + late), "cpu.usage")
    want = oracle.spark_rows(spikes.spike_alerts(spikes.value_delta_with_expiry(samples))
                             .select(*SPIKE_COLUMNS))
    assert oracle.diff(got, want) == ""


def mem_rows(n=120, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        t = B.BASE_MS + i * 7_000
        if i % 17 == 0:
            t -= 90_000  # a late capture time
        rows.append(("mem.used", i % 3, i // 3, B.BASE_MS + i * 7_000,
                     B.sample_json(id=i, name="mem.used", hostname=f"h{i % 5}",
                                   value=rng.randrange(0, 400) * 64, timestamp=t, timenew=t)))
    return rows


def closed_batch_windows(spark, rows):
    samples = ingest.good_samples(B.topic_records(spark, rows), "mem.used")
    mark = windows.final_watermark(windows.monotonic_event_time(samples)).first()[0]
    return oracle.spark_rows(windows.window_high_low(samples).where(f"end_ms <= {mark}")
                             .select("id", "hostname", "high", "low", "start_ms", "end_ms"))


def test_high_low_stream_equals_batch_windows_below_final_watermark(spark, scratch):
    rows = mem_rows()
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, rows, landing, 1)
    jobs.run_to_end(jobs.high_low_job(spark, landing, out, ckpt, trigger=ONCE))
    got = oracle.spark_rows(jobs.read_high_low(spark, out).drop("etl_time"))
    want = closed_batch_windows(spark, rows)
    assert want and oracle.diff(got, want) == ""


def test_high_low_stream_keeps_the_windows_of_a_trailing_partition(spark, scratch):
    rows = mem_rows()
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    # Partition 2 lands after all others, 14 minutes behind, and an early record lands again.
    land(spark, [r for r in rows if r[1] != 2], landing, 2)
    jobs.run_to_end(jobs.high_low_job(spark, landing, out, ckpt, max_files=1, trigger=ONCE))
    land(spark, [r for r in rows if r[1] == 2] + [rows[1]], landing, 1)
    jobs.run_to_end(jobs.high_low_job(spark, landing, out, ckpt, max_files=1, trigger=ONCE))
    got = oracle.spark_rows(jobs.read_high_low(spark, out).drop("etl_time"))
    assert oracle.diff(got, closed_batch_windows(spark, rows)) == ""


def test_high_low_stream_splits_a_partition_into_slices(spark, scratch):
    rows = mem_rows()
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, rows, landing, 3)
    query = jobs.run_to_end(jobs.high_low_job(spark, landing, out, ckpt, max_files=1, trigger=ONCE, offset_bucket=7))
    got = oracle.spark_rows(jobs.read_high_low(spark, out).drop("etl_time"))
    assert oracle.diff(got, closed_batch_windows(spark, rows)) == ""
    # The state is one bitmap for each of the three topic partitions.
    assert {p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators} == {3}


def test_batch_table_replay_adds_nothing(spark, scratch):
    table = BatchTable(spark, f"{scratch}/alerts")
    rows = spark.createDataFrame([(i, f"h{i}") for i in range(49)], "id long, hostname string")
    assert table.write(rows, 7)
    assert not table.write(rows, 7)
    assert not BatchTable(spark, f"{scratch}/alerts").write(rows, 7)
    assert table.read().count() == 49
    table.write(rows.limit(0), 8)
    assert table.read().count() == 49
    table.write(spark.createDataFrame([], rows.schema), 9)
    table.write(rows.union(rows).repartition(5, "id").distinct(), 10)
    assert {r["batch_id"]: r["rows"] for r in table.ledger().collect()} == {7: 49, 8: 0, 9: 0, 10: 49}


def test_poller_keeps_previous_threshold_on_empty_poll(spark, scratch):
    c = "2018-09-01 00:00:00"
    state = {"rows": [(2, "mem.used", 5120, 5760, c, c)]}
    clock = {"now": 1000.0}

    def source():
        return B.thresholds(spark, state["rows"])

    poller = ThresholdPoller(spark, source, f"{scratch}/polls", interval_s=60,
                             clock=lambda: clock["now"])
    assert poller.poll_if_due()
    clock["now"] += 30
    assert not poller.poll_if_due()
    clock["now"] += 30
    state["rows"] = [(2, "mem.used", None, None, c, c)]
    assert poller.poll_if_due()
    # The same threshold again is no change, but one that returns is.
    for amber, appended in ((5120, 0), (100, 1), (5120, 1)):
        state["rows"] = [(2, "mem.used", amber, 5760, c, None)] if amber == 100 else [(2, "mem.used", amber, 5760, c, c)]
        clock["now"] += 60
        assert poller.poll(clock["now"]) == appended
    log = poller.log().collect()
    assert sorted(r["amber_threshold"] for r in log) == [100, 5120, 5120]


def test_mirror_merge_ignores_batch_order_and_replays(spark, scratch):
    from hostpulse.sinks.mirror import MirrorTable
    a1 = B.image(1, "mem.used", "a", 1, 1)
    a2 = B.image(1, "mem.used", "a", 2, 1)
    b = B.image(2, "cpu.usage", "b", 5, 1)
    first = B.change_rows(spark, [(1, "c", None, a1), (3, "c", None, b)])
    second = B.change_rows(spark, [(2, "u", a1, a2), (4, "d", b, None)])
    late = B.change_rows(spark, [(0, "r", None, B.image(2, "cpu.usage", "old", 9, 0))])
    mirror = MirrorTable(spark, f"{scratch}/mirror", compact_every=2)
    for batch_id, batch in enumerate([second, first, late]):
        mirror.merge(batch.select("seq", "op", "before", "after"), batch_id)
    mirror.merge(first.select("seq", "op", "before", "after"), 1)
    got = [tuple(r) for r in mirror.rows().collect()]
    assert got == [(1, "mem.used", "a", 2, 1, 2)]


def test_batch_table_hides_a_batch_that_never_committed(spark, scratch):
    table = BatchTable(spark, f"{scratch}/alerts")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, hostname string")
    assert table.write(first, 0)
    # a failed attempt: batch 1's rows landed, its ledger row did not
    (spark.createDataFrame([(3, "c"), (4, "d"), (5, "e")], "id long, hostname string")
     .withColumn("batch_id", F.lit(1).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table.path))
    assert sorted(r["id"] for r in BatchTable(spark, table.path).read().collect()) == [1, 2]
    retry = spark.createDataFrame([(3, "c"), (4, "d")], "id long, hostname string")
    assert BatchTable(spark, table.path).write(retry, 1)
    assert sorted(r["id"] for r in BatchTable(spark, table.path).read().collect()) == [1, 2, 3, 4]


def test_records_that_land_hours_late_are_kept(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    hour = 3_600_000
    rows = [("mem.used", k % 2, k, B.BASE_MS + ms, B.sample_json(id=k)) for k, ms in
            enumerate([10 * hour, 11 * hour, 5 * hour, 12 * hour])]
    for batch in ([rows[0]], [rows[1]], [rows[2]], [rows[3], rows[0], rows[2]]):
        B.topic_records(spark, batch).coalesce(1).write.mode("append").parquet(landing)
        jobs.run_to_end(jobs.topic_scan_job(spark, landing, "mem.used", out, ckpt, trigger=ONCE))
    assert sorted(r["offset"] for r in BatchTable(spark, out).read().collect()) == [0, 1, 2, 3]


def test_latest_returns_the_first_records_of_an_empty_folder(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    B.topic_records(spark, []).write.parquet(landing)
    jobs.first_start(spark, f"{ckpt}-start")
    B.topic_records(spark, [("mem.used", 0, 1, B.BASE_MS, "{}")]).write.mode("append").parquet(landing)
    jobs.run_to_end(jobs.topic_scan_job(spark, landing, "mem.used", out, ckpt, reset="latest", trigger=ONCE))
    assert [r["offset"] for r in BatchTable(spark, out).read().collect()] == [1]


def test_a_damaged_ledger_is_an_error(spark, scratch):
    table = BatchTable(spark, f"{scratch}/table")
    table.write(spark.range(3), 0)
    for name in os.listdir(table.ledger_path):
        if name.endswith(".parquet"):
            with open(f"{table.ledger_path}/{name}", "wb") as file:
                file.write(b"damaged")
            os.remove(f"{table.ledger_path}/.{name}.crc")
    with pytest.raises(Exception, match="(?i)parquet"):
        BatchTable(spark, f"{scratch}/table").read().collect()


def test_poller_logs_the_row_in_force_and_starts_empty(spark, scratch):
    rows = [(2, "mem.used", 900, 950, "2018-01-01 00:00:00", None), (2, "mem.used", 10, 20, "2018-01-01 00:00:00", "2018-02-01 00:00:00")]
    found = []
    poller = ThresholdPoller(spark, lambda: B.thresholds(spark, found), f"{scratch}/polls")
    poller.poll(0)
    assert poller.log().count() == 0
    found.extend(rows)
    poller.poll(60)
    assert [(r["amber_threshold"], r["red_threshold"]) for r in poller.log().collect()] == [(10, 20)]


def test_window_join_of_two_streams_equals_batch_over_several_batches(spark, scratch):
    minute = 60_000
    rows = [("mem.used", 0, k, B.BASE_MS + k * minute,
             B.sample_json(id=k, name="mem.used", hostname=f"h{k % 3}", value=k * 10, timenew=B.BASE_MS + k * minute))
            for k in range(60)]
    found = [(2, "mem.used", B.BASE_MS + k * 2 * minute, 100 + k, 300, None, "u") for k in range(30)]
    found += [(2, "mem.used", B.BASE_MS, 500, 600, None, None), (2, "mem.used", B.BASE_MS, None, 9, None, None),
              (1, "mem.used", B.BASE_MS, 1, 2, None, None)]
    landing, polled, out, ckpt = (f"{scratch}/{name}" for name in ("landing", "polls", "out", "ckpt"))
    # The polls of the first half hour land after its samples, the others before theirs.
    for samples, polls in ((rows[:30], found[20:]), (rows[25:], found[:20] + found[:3])):
        land_as_is(spark, samples, landing, 2)
        B.polls(spark, polls).coalesce(1).write.mode("append").parquet(polled)
        jobs.run_to_end(jobs.window_level_job(spark, landing, polled, out, ckpt, max_files=1, trigger=ONCE))
    samples = windows.with_event_t(ingest.good_samples(B.topic_records(spark, rows), "mem.used"))
    want = thresholds.threshold_window_join(samples.withColumn("metric_name", F.col("name")), B.polls(spark, found))
    got = jobs.read_window_levels(spark, out)
    assert got.count() == 60 * 2.5
    assert oracle.diff(oracle.spark_rows(got), oracle.spark_rows(want.select(*got.columns))) == ""
