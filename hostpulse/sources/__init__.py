"""Readers for the landed tables, the change feed and the sample topics."""

from hostpulse.sources.tables import (
    read_change_log,
    read_hosts,
    read_metric_topic,
    read_table,
    read_threshold_polls,
    read_thresholds,
    table_path,
)

__all__ = [
    "read_change_log",
    "read_hosts",
    "read_metric_topic",
    "read_table",
    "read_threshold_polls",
    "read_thresholds",
    "table_path",
]
