"""The alert job fills all tables once, over several batches, restarts and failures."""

from __future__ import annotations

import pytest

import builders as B
from hostpulse.sinks import alert_tables
from hostpulse.streaming import alerts, sources

ONCE = {"availableNow": True}
TIME = "2018-09-01 00:00:00"
COLUMNS = {
    "alert_realtime": ["id", "hostname", "value", "timestamp", "lastvalue", "diffvalue", "color", "etl_time"],
    "alert_realtime_batch_highandlow": ["id", "hostname", "highuse", "lowuse", "starttime", "endtime", "etltime"],
    "alert_level_real_time": ["id", "hostname", "metricname", "alertlev", "timehrehupdatetime", "threhcreatetime",
                              "amberthreshold", "redthreshold", "etltime", "value"],
    "rejects": ["topic", "partition", "offset", "value", "reason"],
}


def memory(offset, ms, value):
    return ("mem.used", 0, offset, B.BASE_MS + ms,
            B.sample_json(id=offset, name="mem.used", hostname="h", value=value, timenew=B.BASE_MS + ms))


def test_tables_are_filled_once_in_their_readers_columns(spark, scratch, capfd):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    polls = B.polls(spark, [(2, "mem.used", B.BASE_MS, 50, 90, TIME, None)])
    # made up for the test: a truncated record
    first = [memory(0, 0, 10), memory(1, 31_000, 70), ("cpu.usage", 0, 9, B.BASE_MS, '{"id":'),
             *B.cpu_series("h", [5, 96])]
    second = [memory(1, 31_000, 70), memory(2, 95_000, 99), first[2], *B.cpu_series("h", [10, 99], 2, start_ms=B.BASE_MS + 2000)]
    for rows in (first, second):
        B.topic_records(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        # The topic given as a stream, as a message bus would be.
        topic = sources.topic_stream(spark, landing)
        alerts.keep_running(alerts.alert_branches(spark, topic, lambda: polls, out, ckpt, label="graded", trigger=ONCE))
    found = alerts.read_alert_tables(spark, out)
    assert {name: table.columns for name, table in found.items()} == COLUMNS
    assert sorted((r["value"], r["color"]) for r in found[alert_tables.SPIKE_TABLE].collect()) == [("96", "red"), ("99", "red")]
    assert sorted((r["starttime"], r["highuse"]) for r in found[alert_tables.HIGH_LOW_TABLE].collect()) == [
        (str(B.BASE_MS), 10), (str(B.BASE_MS + 30_000), 70)]
    levels = found[alert_tables.LEVEL_TABLE].collect()
    assert sorted((r["value"], r["alertlev"], r["timehrehupdatetime"]) for r in levels) == [
        ("10", "green", "-"), ("70", "amber", "-"), ("99", "red", "-")]
    assert [(r["offset"], r["reason"]) for r in found[alerts.REJECTS_TABLE].collect()] == [(9, "malformed")]
    assert "graded" in capfd.readouterr().out


class Query:
    """A stand-in that has ended, with or without an error."""

    def __init__(self, error=None):
        self.isActive, self.lastProgress, self.error, self.stopped = False, None, error, False

    def exception(self):
        return self.error

    def stop(self):
        self.stopped = True


def test_a_failed_query_starts_again():
    ends = iter([Query("lost"), Query("lost"), Query()])
    alerts.keep_running({"a": lambda: next(ends), "b": Query}, pause_s=0)
    assert next(ends, None) is None


def test_a_query_that_keeps_failing_is_an_error():
    with pytest.raises(RuntimeError, match="a keeps failing: lost"):
        alerts.keep_running({"a": lambda: Query("lost")}, pause_s=0, most_failures=2)


def test_the_command_runs_all_branches(spark, scratch):
    B.topic_records(spark, [memory(0, 0, 10), memory(1, 5_000, 95)]).write.parquet(f"{scratch}/landing")
    B.thresholds(spark, [(2, "mem.used", 50, 90, TIME, TIME)]).write.parquet(f"{scratch}/thresholds")
    alerts.main(["--files", f"{scratch}/landing", "--thresholds", f"{scratch}/thresholds", "--once",
                 f"{scratch}/out", f"{scratch}/ckpt"])
    assert alerts.read_alert_tables(spark, f"{scratch}/out")[alert_tables.LEVEL_TABLE].count() == 2
