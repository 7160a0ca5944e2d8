"""Run one report or job over a folder of landed tables and write it as Parquet.

    python -m hostpulse spike_alerts /data/landed /data/reports/spike_alerts
    python -m hostpulse --list

The output folder must not exist yet; nothing is overwritten.  Spark
settings come from the usual places (spark-submit, spark-defaults), and
streaming jobs need ``spark.checkpoint.dir`` on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hostpulse.plans import batch, streams


def reports() -> dict:
    """Every ``(spark, folder) -> DataFrame`` function of the batch and stream plans."""
    found = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hostpulse", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="report or job to run")
    parser.add_argument("tables", nargs="?", help="folder holding the landed tables")
    parser.add_argument("out", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the reports and jobs")
    args = parser.parse_args(argv)
    known = reports()
    if args.list or not args.name:
        print("\n".join(sorted(known)))
        return 0
    if args.name not in known or not args.tables or not args.out:
        parser.error(f"give a known name ({len(known)} with --list), a tables folder and an output folder")
    spark = _session()
    known[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


def _session():
    """A session configured by spark-submit or spark-defaults, plus the package settings."""
    from pyspark.sql import SparkSession

    from hostpulse.session import DEFAULT_CONF

    builder = SparkSession.builder.appName("hostpulse")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
