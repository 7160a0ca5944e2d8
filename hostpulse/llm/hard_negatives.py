"""Hard negatives for contrastive training: the closest vectors of another label, within limits.

Vectors are turned by a fixed random rotation and stored as a chain of one-bit codes.  The
first code keeps the signs of the turned vector; what it leaves over is turned again for the
next, and so on.  Beside each code stands how far the vector lies along it, and what is left.  For an
anchor, counting equal bits gives an estimate of each inner product, and by Cauchy-Schwarz the
estimate is off by no more than the length of what is left times that of the anchor.  Vectors
whose interval can't matter drop out code by code; the rest are scored in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from hostpulse.llm.exact_topk import matrix, products, quantised
from hostpulse.session import ship_code

BLOCK = 8192
CODES = 6
PLANES = 8
# Below and above every score.
LEAST, MOST = -(1 << 62), 1 << 62
HITS = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(12).standard_normal((dims, dims)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    wide = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), dtype=bool)
    wide[:, :bits.shape[1]] = bits
    return np.packbits(wide, axis=1).view(np.uint64)


def sign_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (vector, code, word), lengths along them, and lengths left before and after each."""
    dims = vectors.shape[1]
    turn, rest = rotation(dims), vectors.astype(np.float64)
    codes, along, left = [], [], [np.linalg.norm(rest, axis=1)]
    for _ in range(CODES):
        rest = rest @ turn
        signs = rest >= 0
        codes.append(packed(signs))
        along.append(np.abs(rest).sum(axis=1) / np.sqrt(dims))
        rest = rest - np.where(signs, 1.0, -1.0) * (along[-1] / np.sqrt(dims))[:, None]
        left.append(np.linalg.norm(rest, axis=1))
    return np.stack(codes, axis=1), np.stack(along, axis=1), np.stack(left, axis=1)


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors with their codes."""
    for batch in batches:
        dims = batch.column("dims").to_numpy()
        for size in np.unique(dims):
            part = batch.filter(pa.array(dims == size))
            codes, along, left = sign_codes(matrix(part.column("x")))
            numbers = np.concatenate([along, left], axis=1)
            more = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (codes, numbers)]
            yield pa.RecordBatch.from_arrays([*part.columns, *more], names=[*part.schema.names, "codes", "lengths"])


class TurnedQuery:
    """An anchor as one code sees it, cut into bit planes."""

    def __init__(self, turned: np.ndarray):
        self.root, self.low = np.sqrt(len(turned)), turned.min()
        self.step = (turned.max() - self.low) / (2**PLANES - 1) or 1.0
        grid = np.rint((turned - self.low) / self.step).astype(np.int64)
        self.planes = packed((grid >> np.arange(PLANES)[:, None] & 1).astype(bool))
        rounded = self.low + self.step * grid
        self.total = rounded.sum()
        self.rounding = np.linalg.norm(turned - rounded)

    def estimate(self, codes: np.ndarray) -> np.ndarray:
        """Inner products with the unit vectors that the codes stand for."""
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        weighted = sum(np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << k
                       for k, plane in enumerate(self.planes))
        return (2 * (self.low * ones + self.step * weighted) - self.total) / self.root


def may_rank(lower: np.ndarray, upper: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
    """Mask of the intervals that may hold one of the k highest scores from low to high."""
    open_ = (upper >= low) & (lower <= high)
    sure = lower[(lower >= low) & (upper <= high)]
    if len(sure) >= k:
        open_ &= upper >= np.partition(sure, -k)[-k]
    return open_


def make_search(k: int, same: bool) -> callable:
    """The k highest scores of each anchor within each of its ranges, in one block of vectors."""

    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [[] for _ in range(5)]
        if len(anchors) and len(vectors):
            anchors, vectors = anchors.combine_chunks(), vectors.combine_chunks()
            x, ids, labels = matrix(vectors["x"].combine_chunks()), vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            codes = np.frombuffer(b"".join(vectors["codes"].to_pylist()), np.uint64).reshape(len(ids), CODES, -1)
            lengths = np.frombuffer(b"".join(vectors["lengths"].to_pylist())).reshape(len(ids), -1)
            along, left = lengths[:, :CODES], lengths[:, CODES:]
            ranges = zip(*(anchors[n].to_pylist() for n in ("vec_id", "label", "ranges")))
            turn = rotation(x.shape[1])
            for (anchor, label, wanted), vector in zip(ranges, matrix(anchors["x"].combine_chunks())):
                turned, size = vector.astype(np.float64), np.linalg.norm(vector)
                alive = np.flatnonzero(((labels == label) == same) & (ids != anchor))
                guess = np.zeros(len(alive))
                # What the bit planes round off, with room for floating point.
                rounded = 1e-9 * (1 + left[alive, 0] * size)
                for code in range(CODES):
                    turned = turned @ turn
                    query = TurnedQuery(turned)
                    guess = guess + along[alive, code] * query.estimate(codes[alive, code])
                    rounded = rounded + along[alive, code] * query.rounding
                    half = left[alive, code + 1] * size + rounded
                    keep = np.zeros(len(alive), dtype=bool)
                    for r in wanted:
                        keep |= may_rank(guess - half, guess + half, r["low"], r["high"], k)
                    alive, guess, rounded = alive[keep], guess[keep], rounded[keep]
                scores = products(vector[None], x[alive])[0]
                order = np.lexsort((ids[alive], -scores))
                alive, scores = alive[order], scores[order]
                for r in wanted:
                    top = np.flatnonzero((scores >= r["low"]) & (scores <= r["high"]))[:k]
                    row = [np.full(len(top), v, np.int64) for v in (anchor, r["positive_id"], r["positive_score"])]
                    for values, more in zip(found, (*row, ids[alive[top]], scores[top])):
                        values.append(more)
        names = [part.split()[0] for part in HITS.split(", ")]
        return pa.table({n: np.concatenate(v) if v else np.zeros(0, np.int64) for n, v in zip(names, found)})

    return run


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", scale: float = 256.0, block: int = BLOCK) -> DataFrame:
    """Negatives of each anchor: anchor_id, positive_id, rank, negative_id and both scores.

    Components become floor(scale * x), and a score is the integer inner product with the
    anchor.  The anchor's positives are the ``positives`` highest scores of its own label; for
    each of them the ``negatives`` highest scores of other labels are returned that lie between
    ``low`` and ``high`` per cent of the positive's score.  Ties go to the smaller key.  A
    positive with a score below 0 has no such range and gives no row.

    ``anchors`` is a subset of the rows of ``vectors``.  Rows with a null key or label, and
    vectors that are null, empty or hold a null or non-finite component, take no part.  Only
    vectors of one length are compared.  Keys are unique, but exact copies of a row count once.
    Anchors and vectors meet in blocks of about ``block`` rows, so no task holds more than that.
    """
    ship_code()

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        named = rows.select(F.struct(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label")).alias("__row"),
                            F.col(vector).alias("__vector"))
        return quantised(named, "__row", "__vector", scale).select("vec_id.*", "x", "dims").dropDuplicates()

    kinds = "vec_id long, label long, x array<long>, dims int"
    coded = usable(vectors).mapInArrow(encode, f"{kinds}, codes binary, lengths binary")
    asked = usable(anchors)
    x_blocks, q_blocks = (max(1, -(-rows.count() // block)) for rows in (vectors, anchors))

    def dealt(rows: DataFrame, own: int, others: int, step: tuple[int, int]) -> DataFrame:
        """Each row once for every block of the other side."""
        return rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn(
            "pair", F.pmod(F.xxhash64("vec_id"), F.lit(own)) * step[0] + F.col("other") * step[1]).drop("other")

    spread = dealt(coded, x_blocks, q_blocks, (1, x_blocks)).groupBy("pair", "dims")

    def search(rows: DataFrame, k: int, same: bool) -> DataFrame:
        """The k best of each anchor and range over all blocks, with their rank."""
        hits = dealt(rows, q_blocks, x_blocks, (x_blocks, 1)).groupBy("pair", "dims").cogroup(spread).applyInArrow(
            make_search(k, same), HITS)
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    def bounds(positive: str, score: str, least: str, most: str) -> Column:
        return F.expr(f"struct({positive} as positive_id, {score} as positive_score, {least} as low, {most} as high)")

    everything = asked.withColumn("ranges", F.array(bounds("0L", "0L", f"{LEAST}L", f"{MOST}L")))
    near = search(everything, positives, True).where("score >= 0").groupBy("anchor_id").agg(F.collect_list(bounds(
        "vec_id", "score", f"(score * {low} + 99) div 100", f"score * {high} div 100")).alias("ranges"))
    ranged = asked.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    return search(ranged, negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
