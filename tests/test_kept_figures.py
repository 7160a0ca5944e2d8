"""Figures and row versions stay right when rows land late, in any cut, or twice."""

from __future__ import annotations

import builders as B
from hostpulse.operators import history
from hostpulse.streaming import jobs

ONCE = {"availableNow": True}
HOUR = 3_600_000


def test_late_samples_correct_written_figures(spark, scratch):
    def sample(offset, ms, value):
        return ("mem.used", 0, offset, B.BASE_MS + ms, B.sample_json(
            id=offset, name="mem.used", hostname="h", value=value, timenew=B.BASE_MS + ms))

    first, late, last = sample(0, 0, 10), sample(1, 1, 41), sample(2, 5 * HOUR, 90)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for rows in ([first, last], [late, first]):
        B.topic_records(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        jobs.run_to_end(jobs.rollup_job(spark, landing, out, ckpt, trigger=ONCE))
    got = sorted((r["grain"], r["start"].hour, r["samples"], r["low"], r["high"], r["average"])
                 for r in jobs.read_rollup(spark, out).collect())
    assert got == [("day", 0, 3, 10, 90, 47.0), ("hour", 0, 2, 10, 41, 25.5), ("hour", 5, 1, 90, 90, 90.0)]


def test_versions_end_when_a_later_change_arrives(spark, scratch):
    a1, a2 = B.image(1, "mem.used", "a", 1, 1), B.image(1, "mem.used", "a", 2, 1)
    changes = [(1, "c", None, a1), (4, "u", a1, a2), (9, "d", a2, None), (12, "c", None, a1)]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for part in (changes[::2], changes[1::2] + changes[:1]):
        B.change_rows(spark, part).coalesce(1).write.mode("append").parquet(landing)
        jobs.run_to_end(jobs.history_job(spark, landing, out, ckpt, trigger=ONCE))
    kept = jobs.read_history(spark, out)
    assert sorted((r["from_seq"], r["to_seq"] or 0, r["value"]) for r in kept.collect()) == [(1, 4, 1), (4, 9, 2), (12, 0, 1)]
    sliced = history.versions(spark.read.parquet(out), seq_bucket=2)
    assert sorted(map(tuple, sliced.collect()), key=str) == sorted(map(tuple, kept.collect()), key=str)
    assert [history.as_of(kept, seq).count() for seq in (0, 3, 4, 9, 12)] == [0, 1, 1, 0, 1]


def test_the_tail_prints_what_arrives(spark, scratch, capfd):
    B.topic_records(spark, [("mem.used", 0, 1, B.BASE_MS, "a made-up text")]).write.parquet(f"{scratch}/landing")
    jobs.run_to_end(jobs.topic_tail_job(spark, f"{scratch}/landing", "mem.used", f"{scratch}/out", f"{scratch}/ckpt",
                                        "tail", trigger=ONCE))
    shown = capfd.readouterr().out
    assert "tail" in shown and "a made-up text" in shown
