"""Language identification with a convolutional network over bytes.

A window of bytes passes through filters of several widths; the largest response
of each filter in the window feeds a softmax over the languages.  On one-hot bytes
a filter is a table look-up per position, so numpy runs it without multiplying.
A text is all of its windows, and its prediction their average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from hostpulse.llm.ragged import chunks, counts_to_offsets
from hostpulse.session import ship_code

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# Training reads this many documents, and three windows of each.
SAMPLE_DOCS = 3000
EPOCHS = 8
UNKNOWN = "und"
# Windows that pass through the network at a time.
GROUP = 256




def alphabet() -> np.ndarray:
    """A number below 128 for each byte: letters without case, digits and punctuation as one each."""
    out = np.arange(256)
    out[:128] = [1 if c.isdigit() else 2 if c.isspace() else ord(c.lower()) - 94 if c.isalpha() else 0
                 for c in map(chr, range(128))]
    # Continuation bytes keep their 64 values; lead bytes share the rest.
    out[128:192] = np.arange(32, 96)
    out[192:] = 96 + np.arange(64) % 32
    return out.astype(np.intp)


CODES = alphabet()


@dataclass
class Network:
    labels: list[str]
    filters: dict[int, np.ndarray]  # width -> (width, 128, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def pool(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter, and where it is."""
        tops, places = [], []
        for width, table in self.filters.items():
            reach = windows.shape[1] - width + 1
            response = table[0][windows[:, :reach]]
            for k in range(1, width):
                response += table[k][windows[:, k:k + reach]]
            place = response.argmax(axis=1)
            places.append(place)
            tops.append(np.take_along_axis(response, place[:, None, :], axis=1)[:, 0])
        return np.concatenate(tops, axis=1), places

    def tables(self) -> list[list[np.ndarray]]:
        """For each width, the summed filter rows of two neighbours by pair of codes."""
        return [[(t[k][:, None] + t[k + 1][None, :]).reshape(-1, FILTERS) if k + 1 < w else t[k]
                 for k in range(0, w, 2)] for w, t in self.filters.items()]

    def predict(self, codes: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Probabilities of the labels for each column of codes."""
        pairs, tops = codes[:-1] * 128 + codes[1:], []
        for width, parts in zip(self.filters, tables):
            reach = len(codes) - width + 1
            response = parts[0][pairs[:reach]]
            for k, part in enumerate(parts[1:], 1):
                seen = pairs if len(part) > 128 else codes
                response += part[seen[2 * k:2 * k + reach]]
            tops.append(response.max(axis=0))
        return softmax(np.maximum(np.concatenate(tops, axis=1) + self.bias, 0) @ self.weights + self.offset)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each padded with zeros, and their text numbers."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[:-1][owner] + nth * WINDOW
    places = start[:, None] + np.arange(WINDOW)
    padded = np.append(data, np.uint8(0))
    return CODES[padded[np.where(places < offsets[1:][owner][:, None], places, len(data))]], owner


def train(texts: list[str], labels: list[str], epochs: int = EPOCHS, seed: int = 0) -> Network:
    """Fit a network by Adam on the first window of each text."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    target = np.searchsorted(names, labels)
    raw = [t.encode()[:WINDOW] for t in texts]
    windows, _ = cut(np.frombuffer(b"".join(raw), np.uint8), counts_to_offsets([len(r) for r in raw]))
    size = FILTERS * len(WIDTHS)
    net = Network(names, {w: rng.normal(0, 0.1, (w, 128, FILTERS)).astype(np.float32) for w in WIDTHS},
                  np.zeros(size, np.float32), rng.normal(0, 0.3, (size, len(names))).astype(np.float32),
                  np.zeros(len(names), np.float32))
    tensors = [*net.filters.values(), net.bias, net.weights, net.offset]
    moments = [(np.zeros_like(t), np.zeros_like(t)) for t in tensors]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), 128):
            pick = order[low:low + 128]
            batch = windows[pick]
            tops, places = net.pool(batch)
            hidden = np.maximum(tops + net.bias, 0)
            error = softmax(hidden @ net.weights + net.offset)
            error[np.arange(len(pick)), target[pick]] -= 1
            error /= len(pick)
            back = (error @ net.weights.T) * (hidden > 0)
            slopes = []
            for n, (width, place) in enumerate(zip(net.filters, places)):
                slope, own = np.zeros_like(net.filters[width]), back[:, n * FILTERS:(n + 1) * FILTERS]
                for k in range(width):
                    seen = np.take_along_axis(batch, place + k, axis=1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)[None, :]), own)
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for tensor, slope, (mean, square) in zip(tensors, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                tensor -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def fit(docs: DataFrame, text: str = "text", label: str = "lang", order: Column | None = None,
        sample: int = SAMPLE_DOCS) -> Network:
    """Train on about ``sample`` labelled documents, as many of each language as there are.

    Of a language the first documents by a hash of ``order`` are taken; the others never leave
    their partitions.  With more than ``sample`` languages the largest are learned.  Of each document three pieces of one window are read: from its start, its
    middle and its end.  Without any labelled text the network knows no language.
    """
    size, piece = F.length(text), F.lit(WINDOW)
    places = F.array(F.lit(1), F.greatest(F.lit(1), (size / 2).cast("int")), F.greatest(F.lit(1), size - piece + 1))
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    labelled = labelled.withColumn("__label", F.col(label)).withColumn(
        "__h", F.xxhash64(order if order is not None else F.col(text)))
    sizes = labelled.groupBy("__label").agg(F.count("*").alias("count"), F.min("__h").alias("least")).orderBy(F.desc("count"), "__label").limit(sample)
    each = max(1, sample // max(1, sizes.count()))
    # Twice as many as wanted pass this limit, so that each language has enough; with few rows all do.
    # Copies may share a hash, so the smallest always passes.
    limit = F.lit(2.0**64) * F.least(F.lit(1.0), (2 * each + 50) / F.col("count")) - F.lit(2.0**63)
    first = F.row_number().over(Window.partitionBy("__label").orderBy("__h"))
    rows = (labelled.join(sizes, "__label").where((F.col("__h") <= limit) | (F.col("__h") == F.col("least")))
            .select("__label", "__h", F.transform(places, lambda p: F.substring(F.col(text), p, piece)).alias("pieces"))
            .withColumn("n", first).where(F.col("n") <= each).orderBy("__h").collect())
    pairs = [(p, r["__label"]) for r in rows for p in r["pieces"] if any(map(str.isalpha, p))]
    if not pairs:
        return Network([], {}, *(np.zeros(0, np.float32),) * 3)
    return train(*map(list, zip(*pairs)))


def make_predictor(model: Network) -> callable:

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.tables()
        for batch in batches:
            for low, high, data, offsets in chunks(batch, batch.schema.names[0]):
                keys = batch.slice(low, high - low)
                scores = np.zeros((high - low, max(1, len(model.labels))))
                windows, owner = cut(data, offsets)
                for a in range(0, len(windows) if model.labels else 0, GROUP):
                    np.add.at(scores, owner[a:a + GROUP], model.predict(windows[a:a + GROUP].T, tables))
                counts = np.maximum(np.bincount(owner, minlength=high - low), 1)
                lettered = keys.column(1).to_pylist()
                known = [bool(x) and bool(model.labels) for x in lettered]
                best = scores.argmax(axis=1)
                names = [model.labels[b] if k else UNKNOWN for b, k in zip(best.tolist(), known)]
                score = np.where(known, np.minimum(scores.max(axis=1) / counts, 1.0), 0.0)
                yield pa.RecordBatch.from_arrays([*keys.columns[2:], pa.array(names, pa.string()), pa.array(score)],
                                                 names=[*keys.schema.names[2:], "lang_pred", "score"])

    return run


def predict(docs: DataFrame, net: Network, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with lang_pred and its score (0 to 1) for each whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the network was trained on nothing.  Rows keep their number.
    """
    ship_code()
    rows = docs.select(F.col(text).alias("__text"), F.col(text).rlike(r"\p{L}").alias("__letters"), *keys)
    schema = T.StructType(rows.schema.fields[2:]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(make_predictor(net), schema)
