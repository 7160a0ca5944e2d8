"""Exact top-k inner products with one uniform threshold per query.

A score is the sum of partial scores over slices of the dimensions, so every
block of vectors offers one score list per slice.  Phase one takes the best
entries of each list and adds up their scores: the k-th best of them over all
blocks is a score that the answer cannot fall below.  Phase two sends that cutoff
back.  With m slices, a vector can only reach it if one of its partial scores
reaches an m-th of it; phase three adds up the remaining slices of just those.
Vectors too short to reach any cutoff are not multiplied again at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from hostpulse.llm.ragged import column
from hostpulse.session import ship_code

BLOCK = 4096
SLICES = 4
HITS = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """vec_id and floor(scale * x) of the vectors without null or non-finite components."""
    wide = F.transform(F.col(vector), lambda x: x.cast("double"))
    sound = ~F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    # An empty vector has nothing to score with.
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(sound).select(
        F.col(key).alias("vec_id"), F.transform(wide, lambda x: F.floor(x * scale)).alias("x"),
        F.size(vector).alias("dims"))


def matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point is used where it is exact."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if bound < 2**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Mask of the k highest scores per row, ties to the smaller id."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, dtype=bool)
    floor = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
    above, level = scores > floor, scores == floor
    order = np.argsort(ids, kind="stable")
    room = k - above.sum(axis=1, keepdims=True)
    pick = np.zeros_like(level)
    pick[:, order] = level[:, order] & (np.cumsum(level[:, order], axis=1) <= room)
    return above | pick


def first_of_equals(ids: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Places of the rows without the repetitions of a row."""
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    return np.sort(np.unique(np.column_stack((ids, x)), axis=0, return_index=True)[1])


def in_reach(q: np.ndarray, x: np.ndarray, cutoffs: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
    """Mask of the vectors long enough to reach the cutoff of some query.

    A partial score is at most the product of both lengths in its slice.
    """
    lengths = [np.stack([np.linalg.norm(rows[:, p].astype(np.float64), axis=1) for p in parts]) for rows in (q, x)]
    # A little more than the exact bound, for rounding.
    most = lengths[0].T @ lengths[1] * (1 + 1e-9) + 1e-3
    return (most >= cutoffs[:, None]).any(axis=0)


def make_phase(k: int, slices: int, cut: bool) -> callable:
    """Scores of one block of queries against one block of vectors.

    Without ``cut`` it returns the best entries of each slice's list with their
    full scores; with it, the k best entries that reach the queries' cutoffs.
    """

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        queries, vectors = queries.combine_chunks(), vectors.combine_chunks()
        if not len(queries) or not len(vectors):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        q, x = matrix(queries["x"].combine_chunks()), matrix(vectors["x"].combine_chunks())
        q_ids, x_ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
        once, once_x = first_of_equals(q_ids, q), first_of_equals(x_ids, x)
        q, q_ids, x, x_ids = q[once], q_ids[once], x[once_x], x_ids[once_x]
        parts = np.array_split(np.arange(q.shape[1]), min(slices, q.shape[1]))
        if cut:
            need = queries["cutoff"].to_numpy()[once]
            long = in_reach(q, x, need, parts)
            x, x_ids, need = x[long], x_ids[long], need[:, None]
        lists = [products(q[:, p], x[:, p]) for p in parts]
        other = q_ids[:, None] != x_ids[None, :]
        if cut:
            wanted = np.logical_or.reduce([s * len(lists) >= need for s in lists]) & other
        else:
            low = np.iinfo(np.int64).min
            wanted = np.logical_or.reduce([best(np.where(other, s, low + 1), x_ids, k) for s in lists]) & other
        rows, cols = np.nonzero(wanted)
        scores = np.sum([s[rows, cols] for s in lists], axis=0, dtype=np.int64)
        if cut:
            keep = scores >= need[rows, 0]
            rows, cols, scores = rows[keep], cols[keep], scores[keep]
        order = np.lexsort((x_ids[cols], -scores, rows))
        rows, cols, scores = rows[order], cols[order], scores[order]
        first = np.searchsorted(rows, rows, side="left")
        top = np.arange(len(rows)) - first < k
        return pa.table({"query_id": q_ids[rows[top]], "vec_id": x_ids[cols[top]], "score": scores[top]})

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
          scale: float = 256.0, block: int = BLOCK, slices: int = SLICES) -> DataFrame:
    """The k highest scores of each query: query_id, rank from 1, vec_id, score.

    Components become floor(scale * x); the score is the integer inner product.
    ``queries`` is a subset of the rows of ``vectors``; a query never meets its own
    key.  Ties go to the smaller key.  Vectors that are null, empty or hold a null
    or non-finite component take no part, and neither do null keys.  Only vectors
    of the same length are compared.  Repeated rows count once; different vectors
    with the same key each may fill a rank.  Queries and vectors meet in blocks of about ``block``
    rows, so no task holds more than one block of each.
    """
    ship_code()
    everything = quantised(vectors.where(F.col(key).isNotNull()), key, vector, scale)
    asked = quantised(queries.where(F.col(key).isNotNull()), key, vector, scale)
    counts = vectors.select(F.count("*")).first()[0], queries.select(F.count("*")).first()[0]
    x_blocks, q_blocks = (max(1, -(-n // block)) for n in counts)

    def spread(rows: DataFrame, own: int, others: int, first: bool) -> DataFrame:
        """Each row once for every block of the other side."""
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        theirs = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return rows.withColumn("mine", mine).withColumn("theirs", theirs).withColumn(
            "pair", F.col("mine") * others + F.col("theirs") if first else F.col("theirs") * own + F.col("mine")
        ).drop("mine", "theirs")

    right = spread(everything, x_blocks, q_blocks, False).groupBy("pair", "dims")

    def phase(rows: DataFrame, cut: bool) -> DataFrame:
        step = make_phase(k, slices, cut)
        return spread(rows, q_blocks, x_blocks, True).groupBy("pair", "dims").cogroup(right).applyInArrow(step, HITS)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    seen = phase(asked, False).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    # With fewer than k entries the cutoff is the lowest score there is.
    cutoffs = seen.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("cutoff"))
    bound = asked.join(cutoffs, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "x", "dims", F.coalesce("cutoff", F.lit(-(1 << 62))).alias("cutoff"))
    return (phase(bound, True).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
