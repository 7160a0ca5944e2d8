"""Reports without an exact SQL answer: sketches, plain watermarking, reset rules."""

from __future__ import annotations

import math
import os


import builders as B
import oracle
from hostpulse.plans import batch, streams
from hostpulse.plans.reference_sql import ONE_BATCH_DROP_LATE_WINDOWS_SQL, PARSED_SAMPLES_SQL
from hostpulse.sinks.batch_table import BatchTable
from hostpulse.streaming import jobs


def test_percentiles_fall_in_the_allowed_rank_range(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = {r["hostname"]: r for r in batch.memory_percentiles_by_host(spark, base).collect()}
    con = oracle.duck(base)
    values = {}
    for host, value in con.sql(f"SELECT hostname, value FROM ({PARSED_SAMPLES_SQL}) "
                               "WHERE topic = 'mem.used'").fetchall():
        values.setdefault(host, []).append(value)
    assert set(got) == set(values)
    for host, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[host]
        assert row["samples"] == n
        assert row["p50"] <= row["p95"] <= row["p99"]
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = row[name]
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            target = math.ceil(q * n)
            assert first <= target + 0.01 * n and last >= target - 0.01 * n, (host, name)


def test_drop_late_stream_in_one_batch_closes_windows_below_final_watermark(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = oracle.spark_rows(streams.window_high_low_drop_late_stream(spark, base))
    want = oracle.duck_rows(oracle.duck(base), ONE_BATCH_DROP_LATE_WINDOWS_SQL)
    assert want and oracle.diff(got, want) == ""


def test_topic_scan_from_latest_skips_what_had_landed(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    old = [("mem.used", 0, i, B.BASE_MS + i, B.sample_json(id=i)) for i in range(5)]
    new = [("mem.used", 0, i, B.BASE_MS + i, B.sample_json(id=i)) for i in range(5, 8)]
    B.topic_records(spark, old).write.mode("append").parquet(landing)
    jobs.run_to_end(jobs.topic_scan_job(spark, landing, "mem.used", f"{scratch}/latest", ckpt,
                                        reset="latest", trigger={"availableNow": True}))

    assert BatchTable(spark, f"{scratch}/latest").read().count() == 0
    B.topic_records(spark, new).write.mode("append").parquet(landing)
    jobs.run_to_end(jobs.topic_scan_job(spark, landing, "mem.used", f"{scratch}/latest", ckpt,
                                        reset="latest", trigger={"availableNow": True}))
    got = sorted(r["offset"] for r in BatchTable(spark, f"{scratch}/latest").read().collect())
    assert got == [5, 6, 7]
