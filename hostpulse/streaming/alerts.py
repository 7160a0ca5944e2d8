"""The whole alert job: one sample topic into the tables that readers of alerts use.

    python -m hostpulse.streaming.alerts --files TOPIC --thresholds TABLE OUT CHECKPOINTS
    python -m hostpulse.streaming.alerts --kafka SERVERS --jdbc URL OUT CHECKPOINTS

starts all branches and keeps them running.  ``OUT`` then holds four tables, which
:func:`read_alert_tables` returns in the columns of their readers:

- ``alert_realtime``: CPU spikes,
- ``alert_realtime_batch_highandlow``: highest and lowest memory per window,
- ``alert_level_real_time``: graded memory samples,
- ``rejects``: records that no branch can use.

Each branch is a query with a checkpoint of its own, so one can fail and
start again while the others go on.  Spikes and windows are stored in parts
that are merged on reading, since a sample that lands late corrects them.
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostpulse.operators import ingest, thresholds
from hostpulse.schemas import THRESHOLD
from hostpulse.sinks import alert_tables
from hostpulse.sinks.batch_table import BatchTable
from hostpulse.sources.jdbc import read_thresholds_jdbc
from hostpulse.streaming import jobs, sources
from hostpulse.streaming.poller import ThresholdPoller

REJECTS_TABLE = "rejects"
Starters = dict[str, Callable[[], StreamingQuery]]


def alert_branches(spark: SparkSession, topic: str | DataFrame, polls: Callable[[], DataFrame], out: str,
                   checkpoint: str, poller: ThresholdPoller | None = None, label: str | None = None,
                   trigger: dict | None = None) -> Starters:
    """How to start, or start again, the query that fills each table.

    ``topic`` is a path of landed records or a stream of them.  ``polls`` and
    ``poller`` are those of :func:`hostpulse.streaming.jobs.level_job`; with
    ``label``, graded rows are also printed.
    """
    def places(name: str) -> tuple[str, str]:
        return f"{out.rstrip('/')}/{name}", f"{checkpoint.rstrip('/')}/{name}"

    return {
        alert_tables.SPIKE_TABLE: lambda: jobs.spike_job(
            spark, topic, *places(alert_tables.SPIKE_TABLE), trigger=trigger),
        alert_tables.HIGH_LOW_TABLE: lambda: jobs.high_low_job(
            spark, topic, *places(alert_tables.HIGH_LOW_TABLE), trigger=trigger),
        alert_tables.LEVEL_TABLE: lambda: jobs.level_job(
            spark, topic, polls, *places(alert_tables.LEVEL_TABLE), poller=poller, trigger=trigger,
            as_rows=alert_tables.level_rows, label=label),
        REJECTS_TABLE: lambda: jobs.rejects_job(spark, topic, *places(REJECTS_TABLE), trigger=trigger),
    }


def read_alert_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The four tables below ``out`` by name, in exactly the columns their readers know."""
    def path(name: str) -> str:
        return f"{out.rstrip('/')}/{name}"

    loaded = F.col("etl_time").cast("timestamp")
    return {
        alert_tables.SPIKE_TABLE: alert_tables.spike_alert_rows(
            jobs.read_spikes(spark, path(alert_tables.SPIKE_TABLE)), loaded),
        alert_tables.HIGH_LOW_TABLE: alert_tables.high_low_rows(
            jobs.read_high_low(spark, path(alert_tables.HIGH_LOW_TABLE)), loaded),
        alert_tables.LEVEL_TABLE: BatchTable(spark, path(alert_tables.LEVEL_TABLE)).read(),
        REJECTS_TABLE: BatchTable(spark, path(REJECTS_TABLE)).read(),
    }


def keep_running(starters: Starters, pause_s: float = 10.0, most_failures: int = 5) -> None:
    """Start all queries, and start again from its checkpoint each one that fails.

    Returns when all have ended by themselves.  A query that fails more than
    ``most_failures`` times without finishing a batch in between stops them all,
    and its error is raised.
    """
    running = {name: start() for name, start in starters.items()}
    failures = dict.fromkeys(starters, 0)
    try:
        while running:
            for name, query in list(running.items()):
                if query.isActive:
                    continue
                error = query.exception()
                if error is None:
                    del running[name]
                    continue
                failures[name] = 1 if query.lastProgress else failures[name] + 1
                if failures[name] > most_failures:
                    raise RuntimeError(f"{name} keeps failing: {error}")
                time.sleep(pause_s)
                running[name] = starters[name]()
            time.sleep(min(pause_s, 1.0))
    finally:
        for query in running.values():
            query.stop()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hostpulse.streaming.alerts",
                                     description="Fill the alert tables from the sample topics until stopped.")
    topic = parser.add_mutually_exclusive_group(required=True)
    topic.add_argument("--files", help="folder where topic records land as Parquet")
    topic.add_argument("--kafka", help="bootstrap servers of the message bus")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--thresholds", help="Parquet table of thresholds")
    source.add_argument("--jdbc", help="URL of the database that holds the thresholds")
    parser.add_argument("--jdbc-table", default="metric_thresholds", help="its table (login from the URL)")
    parser.add_argument("--label", help="print graded memory rows with this label")
    parser.add_argument("--once", action="store_true", help="process what has landed, then end")
    parser.add_argument("out", help="folder of the alert tables")
    parser.add_argument("checkpoint", help="folder of the checkpoints")
    args = parser.parse_args(argv)

    from hostpulse.__main__ import _session

    spark = _session()
    records = args.files or sources.kafka_topic_stream(spark, args.kafka, ingest.ROUTES)

    def read_thresholds() -> DataFrame:
        table = (read_thresholds_jdbc(spark, args.jdbc, args.jdbc_table, {}) if args.jdbc
                 else spark.read.schema(THRESHOLD).parquet(args.thresholds))
        return thresholds.threshold_scan(table)

    poller = ThresholdPoller(spark, read_thresholds, f"{args.checkpoint.rstrip('/')}/polls")
    keep_running(alert_branches(spark, records, poller.log, args.out, args.checkpoint, poller, args.label,
                                {"availableNow": True} if args.once else None))


if __name__ == "__main__":
    main()
