"""Grading expressions: threshold levels and spike severities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GREEN, AMBER, RED = "green", "amber", "red"

# Defaults of the spike rule: alert above 70, red from 80.
SPIKE_THRESHOLD = 70
SPIKE_RED_FROM = 80
# Previous value a host starts from before its first sample.
SPIKE_INITIAL = 1


def level(value: Column, amber: Column, red: Column, red_inclusive: bool = False) -> Column:
    """Green, amber or red for a value against two bounds.

    Amber when ``amber < value < red``, red when ``value > red``, otherwise
    green, so a value equal to either bound is green unless
    ``red_inclusive`` makes a value equal to red red.  A missing bound gives
    null, never green.
    """
    is_red = value >= red if red_inclusive else value > red
    return (F.when(amber.isNull() | red.isNull() | value.isNull(), F.lit(None).cast("string"))
            .when(is_red, F.lit(RED))
            .when((value > amber) & (value < red), F.lit(AMBER))
            .otherwise(F.lit(GREEN)))


def spike_color(diff: Column, red_from: int = SPIKE_RED_FROM) -> Column:
    """Color of an alerting difference: amber below ``red_from``, else red."""
    return F.when(diff < F.lit(red_from), F.lit(AMBER)).otherwise(F.lit(RED))


def spike_severity(diff: Column, threshold: int = SPIKE_THRESHOLD,
                   red_from: int = SPIKE_RED_FROM) -> Column:
    """Null up to the alert threshold, then amber below ``red_from``, then red."""
    return (F.when(diff.isNull() | (diff <= F.lit(threshold)), F.lit(None).cast("string"))
            .otherwise(spike_color(diff, red_from)))
