"""Order-dependent analytics that stay parallel when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  When one host (or one topic partition) carries a third of all
rows, that task holds a third of the data.  The helpers here split each key
into buckets of its ordering: the bucket must never decrease along the order
(for example the record time cut into minutes, or an offset range).  The
order-dependent step runs per (key, bucket) in parallel, and one small table
with a row per (key, bucket) carries the value across bucket edges: the last
row of the previous non-empty bucket, or the maximum of all earlier buckets.

That table has one row per non-empty bucket, so its size is bounded by the
time span (or offset range) divided by the bucket width, not by the row
count.  It is built straight from the input with a plain aggregate, so the
maximum (or last-by) is taken per task before the shuffle and exact copies
of a row change nothing.  It is joined back on (key, bucket); adaptive
execution broadcasts it when it is measured small and otherwise joins it
without moving the big side again, because the big side is already
hash-partitioned on (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def _staged(df: DataFrame, keys: list[str], bucket: Column,
            distinct_on: Sequence[str] | None) -> DataFrame:
    """Rows hash-partitioned on (keys, bucket), exact copies dropped in the same shuffle.

    Copies agree on every column, so they share the key and the bucket; the
    dedupe on (keys, bucket, distinct_on) then needs no shuffle of its own.
    """
    staged = df.withColumn(_BUCKET, bucket).repartition(*keys, _BUCKET)
    if distinct_on:
        staged = staged.dropDuplicates([*keys, _BUCKET, *distinct_on])
    return staged


def _join_carry(staged: DataFrame, carry: DataFrame, keys: list[str], null_keys: bool) -> DataFrame:
    """Left-join the carry table on (keys, bucket).

    A plain equi-join on the same columns the big side is hash-partitioned by
    lets Spark keep that partitioning.  With ``null_keys``, null keys also
    match each other; the join then compares expressions, which costs a
    shuffle of the big side unless the carry table is broadcast.
    """
    if not null_keys:
        return staged.join(carry, on=[*keys, _BUCKET], how="left")
    renamed = carry.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col(_BUCKET).alias("_c_b"),
                           "_carry")
    cond = staged[_BUCKET] == renamed["_c_b"]
    for k in keys:
        cond = cond & staged[k].eqNullSafe(renamed[f"_c_{k}"])
    return staged.join(renamed, cond, "left").drop(*[f"_c_{k}" for k in keys], "_c_b")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], bucket: Column, prefix: str = "prev_",
                  distinct_on: Sequence[str] | None = None, null_keys: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the row before, per key.

    Rows are ordered by ``order`` within each key, and the order must be a
    total order (no ties) for the result to be deterministic.  The first row
    of a key gets nulls.  ``bucket`` is a column that never decreases along
    ``order`` within a key.  With ``distinct_on``, exact copies of a row
    (equal on those columns) count once.  Rows with a null key form a key of
    their own only with ``null_keys``; otherwise they see no row before their
    own slice.
    """
    keys = list(keys)
    row = F.struct(*[F.col(c).alias(c) for c in carry])
    rank = F.struct(*[F.col(c).alias(c) for c in order])
    staged = _staged(df, keys, bucket, distinct_on)
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    staged = staged.withColumn("_prev_in_bucket", F.lag(row).over(inner))
    tails = (df.withColumn(_BUCKET, bucket).groupBy(*keys, _BUCKET)
             .agg(F.max_by(row, rank).alias("_tail"))
             .withColumn("_carry", F.lag("_tail").over(Window.partitionBy(*keys).orderBy(_BUCKET)))
             .select(*keys, _BUCKET, "_carry"))
    joined = _join_carry(staged, tails, keys, null_keys)
    prev = F.coalesce(F.col("_prev_in_bucket"), F.col("_carry"))
    out = joined
    for c in carry:
        out = out.withColumn(prefix + c, prev.getField(c))
    return out.drop("_prev_in_bucket", "_carry", _BUCKET)


def with_running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     value: str | Column, bucket: Column, out: str,
                     distinct_on: Sequence[str] | None = None, null_keys: bool = False) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the key's rows up to this one.

    Nulls are skipped; ``value`` may be a struct, compared field by field.
    ``bucket`` must never decrease along ``order`` within a key.  With
    ``distinct_on``, exact copies of a row count once; ``null_keys`` as in
    :func:`with_previous`.
    """
    keys = list(keys)
    val = F.col(value) if isinstance(value, str) else value
    staged = _staged(df.withColumn("_val", val), keys, bucket, distinct_on)
    inner = (Window.partitionBy(*keys, _BUCKET).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = staged.withColumn("_run", F.max("_val").over(inner))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    heads = (df.withColumn("_val", val).withColumn(_BUCKET, bucket)
             .groupBy(*keys, _BUCKET).agg(F.max("_val").alias("_bucket_max"))
             .withColumn("_carry", F.max("_bucket_max").over(earlier))
             .select(*keys, _BUCKET, "_carry"))
    joined = _join_carry(staged, heads, keys, null_keys)
    return (joined.withColumn(out, F.greatest(F.col("_run"), F.col("_carry")))
            .drop("_val", "_run", "_carry", _BUCKET))


def suggest_bucket_width(df: DataFrame, keys: Sequence[str], position: str,
                         target_rows: int = 2_000_000) -> int:
    """A bucket width (in units of ``position``) that keeps the hottest key's
    buckets near ``target_rows`` rows.

    One narrow aggregate per key (row count and position range) is enough:
    the width is the hottest key's span times ``target_rows`` over its row
    count (keys with fewer rows than the target fit in one bucket anyway).
    Run it once on a representative slice of the data and pass the result as
    the bucket width of the jobs; a width that is too small only grows the
    carry table, one that is too large grows the hottest task.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    (F.max(position) - F.min(position) + 1).alias("span"))
    row = per_key.agg(
        F.min(F.when(F.col("n") > F.lit(target_rows),
                     F.col("span") * F.lit(target_rows) / F.col("n"))).alias("width"),
        F.max("span").alias("widest")).first()
    width = row["width"] if row["width"] is not None else row["widest"]
    return max(1, int(width or 1))
