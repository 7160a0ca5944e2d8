"""Capacity reports over memory samples: what datacenters use, and when hosts run out.

Samples are reduced to one row per host and time slice before anything else, so
that a host with a third of all rows is spread over many tasks, and what is
gathered per host grows with the time span only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.functions.timecols import window_start
from hostpulse.operators.thresholds import host_servers

POINT_MS = 300_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# A weaker correlation than this is what rounding leaves of none.
LEAST_CORRELATION = 1e-12


def datacenter_memory_timeline(samples: DataFrame, hosts: DataFrame, point_ms: int = POINT_MS,
                               lasting_ms: int = HOUR_MS) -> DataFrame:
    """Memory that the hosts of each datacenter use together, at every multiple of ``point_ms``.

    A sample counts from its ``t`` until the host's next one, for ``lasting_ms`` at most.
    Of equal times the last in arrival order counts, and landed copies change nothing.
    A host belongs to its registry row with the smallest server_id; unregistered
    hosts form the null datacenter.
    """
    newest = F.max(F.struct("t", "record_ts", "partition", "offset", "value")).alias("last")
    first_point = -window_start(-F.col("t"), point_ms)
    steps = samples.groupBy("hostname", first_point.alias("start")).agg(newest)
    end = F.broadcast(steps.agg(F.max("last.t").alias("end")))
    following = F.lead("start").over(Window.partitionBy("hostname").orderBy("start")) - F.lit(point_ms)
    until = F.least(window_start(F.col("last.t") + F.lit(lasting_ms), point_ms), "following",
                    window_start(F.col("end"), point_ms))
    spans = steps.withColumn("following", following).join(end).withColumn("until", until).where("start <= until")
    points = spans.select("hostname", F.col("last.value").alias("value"),
                          F.explode(F.sequence("start", "until", F.lit(point_ms).cast("bigint"))).alias("at"))
    places = host_servers(hosts).select("hostname", "datacenter")
    return (points.join(places, "hostname", "left").groupBy("at", "datacenter")
            .agg(F.count(F.lit(1)).alias("hosts"), F.sum(F.col("value").cast("decimal(20,0)")).alias("memory"))
            .select(F.timestamp_millis("at").alias("point"), "datacenter", "hosts",
                    F.col("memory").cast("decimal(38,0)").alias("memory")))


def memory_trends(samples: DataFrame) -> DataFrame:
    """The least-squares line of ``value`` over ``t`` of each host with two different times.

    ``samples`` must hold each record once.  Returns hostname, samples, rise_per_hour and
    ``expected``, the line's value at the host's last time.  Means and deviations are taken
    within each day, where times are small numbers, and then put together per host.
    """
    day = window_start(F.col("t"), DAY_MS)
    x, y = (F.col("t") - day).cast("double"), F.col("value").cast("double")
    days = samples.groupBy("hostname", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), F.var_pop(x).alias("xx"),
        F.var_pop(y).alias("yy"), F.covar_pop(x, y).alias("xy"), F.min("t").alias("first"), F.max("t").alias("last"),
        F.min("value").alias("low"), F.max("value").alias("high"))
    host = Window.partitionBy("hostname")
    n, total = F.col("n"), F.sum("n").over(host)
    days = days.withColumn("x", F.col("x") + F.col("day") - F.min("day").over(host))
    days = days.select("*", (F.sum(n * F.col("x")).over(host) / total).alias("mid_x"),
                       (F.sum(n * F.col("y")).over(host) / total).alias("mid_y"))
    off_x, off_y = F.col("x") - F.col("mid_x"), F.col("y") - F.col("mid_y")
    sums = days.groupBy("hostname").agg(
        F.sum("n").alias("samples"), F.first("mid_x").alias("mid_x"), F.first("mid_y").alias("mid_y"),
        F.sum(n * (F.col("xx") + off_x * off_x)).alias("xx"), F.sum(n * (F.col("yy") + off_y * off_y)).alias("yy"),
        F.sum(n * (F.col("xy") + off_x * off_y)).alias("xy"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("day").alias("day"), F.min("low").alias("low"), F.max("high").alias("high")).where("first < last")
    flat = (F.col("low") == F.col("high")) | (
        F.abs("xy") <= F.lit(LEAST_CORRELATION) * F.sqrt("xx") * F.sqrt("yy"))
    slope = F.when(flat, F.lit(0.0)).otherwise(F.col("xy") / F.col("xx"))
    ahead = (F.col("last") - F.col("day")).cast("double") - F.col("mid_x")
    level = F.when(F.col("low") == F.col("high"), F.col("low").cast("double")).otherwise(F.col("mid_y"))
    return sums.select("hostname", "samples", (slope * F.lit(HOUR_MS)).alias("rise_per_hour"),
                       (level + slope * ahead).alias("expected"))


def memory_red_forecast(samples: DataFrame, hosts: DataFrame, current: DataFrame) -> DataFrame:
    """Hours until each host's memory passes its red threshold, if its trend goes on.

    ``current`` holds at most one threshold row for each server.  ``hours_to_red`` is 0
    where the trend is past the threshold already, and null where there is no threshold or
    the trend never gets there.
    """
    red = host_servers(hosts).join(current, "server_id").select("hostname", "red_threshold")
    left = F.col("red_threshold") - F.col("expected")
    hours = F.when(left < 0, F.lit(0.0)).when(F.col("rise_per_hour") > 0, left / F.col("rise_per_hour"))
    return memory_trends(samples).join(red, "hostname", "left").select(
        "hostname", "samples", "rise_per_hour", "expected", "red_threshold", hours.alias("hours_to_red"))
