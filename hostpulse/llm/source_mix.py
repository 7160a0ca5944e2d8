"""Mixing sources to target weights, with DataFrame functions only.

The words of every source are summed up, each source gets a share of the whole by
its weight, and the ratio of share to size is how often its documents repeat.  A
document comes floor(rate) times, and once more with the fraction as probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

WORD = r"[^\x20\x09-\x0D]+"
DRAWS = 1 << 32


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most_repeats: float) -> DataFrame:
    """One row per source: source_size and target.

    ``sizes`` has source and size.  Sources in code-point order, null last, take
    the ``weights`` in turn.  Together they get the sum of all sizes, in proportion
    to the weights, but none more than ``most_repeats`` times its own size; what is
    over goes to the others by weight.  Sources are capped in order of size over
    weight, so running sums over the table of sources find the level at which the
    rest share.
    """
    summed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = summed.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("source_size").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    most = F.lit(float(most_repeats))
    # What each unit of weight gets if all sources before this one are capped.
    level = weighted.withColumn("level", (total - most * capped) / rest).withColumn("turn", F.row_number().over(by_cap))
    fits = F.min(F.when(F.col("level") * F.col("weight") <= most * F.col("source_size"),
                        F.struct("turn", "level"))).over(Window.partitionBy())
    return level.select("source", "source_size", F.least(
        most * F.col("source_size"), fits["level"] * F.col("weight")).alias("target"))


def mix(docs: DataFrame, key: str, weights: list[float], most_repeats: float = 3.0, seed: int = 0,
        text: str = "text", source: str = "source") -> DataFrame:
    """All rows and columns of ``docs`` plus size, source_size, target and copies.

    ``copies`` says how often the mix takes the document; use ``repeat`` to emit
    them.  The extra copy is drawn from a hash of seed, key and text, so reruns
    agree.  A null source is a source of its own; null and empty texts have size 0
    and come at the same rate as the rest of their source; rows that are equal in
    key and text share one draw.  Columns of ``docs`` with the names added here are
    replaced.
    """
    added = ("size", "source_size", "target", "copies")
    sized = docs.drop(*added).withColumn("size", word_count(F.col(text)))
    targets = source_targets(sized.select(F.col(source).alias("source"), "size"), weights, most_repeats)
    # One row per source: a hot source stays spread over the tasks that read it.
    plan = F.broadcast(targets.withColumnRenamed("source", "__source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(DRAWS)) / F.lit(float(DRAWS))
    return (sized.join(plan, F.col(source).eqNullSafe(F.col("__source"))).drop("__source")
            .withColumn("__rate", rate)
            .withColumn("copies", (F.floor("__rate") + (draw < F.col("__rate") - F.floor("__rate")).cast("long")))
            .drop("__rate"))


def repeat(mixed: DataFrame) -> DataFrame:
    """Each row of ``mix`` as often as the mix takes it, without the added columns."""
    return (mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .where("copies > 0").drop("size", "source_size", "target", "copies", "__copy"))
