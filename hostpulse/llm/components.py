"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hostpulse.session import run_folder


def components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for every node with an edge.

    ``edges`` has the long columns a and b.  Rounds of two steps turn every
    component into a star: each node first hands its larger neighbours to its
    smallest neighbour, then its smaller ones.  Minima are aggregated before they
    are joined back, so a node with very many edges stays spread out.  Each round is
    written to the shared folder, which cuts the lineage.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def saved(frame: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        frame.write.parquet(f"{folder}/{name}")
        stored = spark.read.parquet(f"{folder}/{name}")
        return stored, tuple(stored.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current, mark = saved(ordered, "0")
    round_, before = 0, None
    while mark != before:
        round_, before = round_ + 1, mark
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b")
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        current, mark = saved(small, str(round_))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
