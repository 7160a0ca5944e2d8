"""The command line lists the reports and writes one to a new folder."""

import os

from hostpulse.__main__ import main, reports


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"spike_alerts", "memory_high_low_job", "metric_table_mirror"} <= set(listed)
    assert set(listed) == set(reports())


def test_writes_a_report(spark, data_dir, scratch):
    out = f"{scratch}/spikes"
    assert main(["threshold_scan", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns[:2] == ["server_id", "metric_name"]
