"""Small hand-built inputs in the landed-table shapes."""

from __future__ import annotations

import datetime as dt
import json

from hostpulse.schemas import CHANGE_LOG, HOSTS, THRESHOLD, THRESHOLD_POLL, TOPIC_RECORD

BASE_MS = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def sample_json(**fields) -> str:
    return json.dumps(fields)


def topic_records(spark, rows):
    """rows: (topic, partition, offset, record_ms, value_text[, key])."""
    data = [(r[0], r[1], r[2], ts(r[3]), r[5] if len(r) > 5 else None, r[4]) for r in rows]
    return spark.createDataFrame(data, TOPIC_RECORD)


def image(id_, name, host, value, stamp):
    return (id_, name, host, value, stamp)


def change_rows(spark, rows):
    """rows: (seq, op, before, after[, db, table])."""
    data = []
    for r in rows:
        db = r[4] if len(r) > 4 else "monitor"
        table = r[5] if len(r) > 5 else "metric"
        data.append((r[0], r[1], r[2], r[3], (db, table, "binlog.000001", r[0], BASE_MS), ts(BASE_MS)))
    return spark.createDataFrame(data, CHANGE_LOG)


def thresholds(spark, rows):
    return spark.createDataFrame(rows, THRESHOLD)


def polls(spark, rows):
    """rows: (server_id, metric, polled_ms, amber, red, created, updated)."""
    return spark.createDataFrame([(r[0], r[1], ts(r[2]), *r[3:]) for r in rows], THRESHOLD_POLL)


def hosts(spark, rows):
    """rows: (server_id, hostname, datacenter)."""
    return spark.createDataFrame([(r[0], r[1], r[2], "app", ts(BASE_MS), None) for r in rows], HOSTS)


def cpu_series(host: str, values, start_offset: int = 0, step_ms: int = 1000, partition: int = 0,
               start_ms: int = BASE_MS):
    out = []
    for i, v in enumerate(values):
        t = start_ms + i * step_ms
        out.append(("cpu.usage", partition, start_offset + i, t,
                    sample_json(id=start_offset + i, name="cpu.usage", hostname=host, value=v,
                                timestamp=t, timenew=t)))
    return out
