"""Text columns as flat numpy arrays, in slices of bounded size.

An Arrow string column already is one byte buffer with offsets.  The operators
work on such buffers directly, so that numpy sees millions of words at a time
and no Python object is made per word.
"""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Characters between words: space and the five ASCII controls from tab to return.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
# One random odd 64-bit number per byte value, and the base of the polynomial.
BYTE_CODES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def hand_back_memory() -> None:
    """Return freed memory to the machine, which the other workers share with this one."""
    pa.default_memory_pool().release_unused()
    # Only the C library of Linux has this call; others hand memory back by themselves.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def worker_memo(name: str) -> dict:
    """A dict that outlives the task in a reused Python worker.

    Functions are sent to the workers by value, so their module globals are new
    in every task; an entry in ``sys.modules`` is not.
    """
    home = sys.modules.setdefault("hostpulse_worker_memo", types.ModuleType("hostpulse_worker_memo"))
    return home.__dict__.setdefault(name, {})


def column(batch: pa.RecordBatch, name: str | int) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column, by name or place, as (bytes, offsets); null counts as empty."""
    array = batch.column(name if isinstance(name, int) else batch.schema.get_field_index(name))
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``limit`` bytes, or one longer text alone."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, high
        low = high


def chunks(batch: pa.RecordBatch, name: str | int, limit: int = CHUNK_BYTES):
    """(first row, end row, bytes, offsets from 0) for each slice of a text column."""
    data, offsets = column(batch, name)
    for low, high in slices(offsets, limit):
        start, end = int(offsets[low]), int(offsets[high])
        yield low, high, data[start:end], offsets[low:high + 1] - start


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words never cross texts."""
    solid = ~WHITESPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each span, equal for equal bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    inverse = powers(BASE_INVERSE, len(data) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` successive codes (none if there are fewer)."""
    count = max(0, len(codes) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out = out * BASE + codes[k:k + count]
    return mix(out)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=out[1:])
    return out


class WordMemo:
    """Remembers a value per word and has the values of new words worked out together.

    A full memory is set aside instead of cleared, and what is asked for again
    moves back, so frequent words are worked out once.  Long words are forgotten.
    """

    def __init__(self, make, most: int = 500_000, length: int = 40):
        self.make, self.most, self.length = make, most, length
        self.values, self.aside, self.long = {}, {}, []

    def look_up(self, split: list[list]) -> dict:
        """A dict that holds at least the words of ``split``."""
        for word in self.long:
            self.values.pop(word, None)
        words = set().union(*split)
        if len(self.values) + len(words) > self.most:
            self.aside, self.values = self.values, {}
        new = words.difference(self.values)
        if self.aside:
            again = list(filter(self.aside.__contains__, new))
            self.values.update(zip(again, map(self.aside.__getitem__, again)))
            new.difference_update(again)
        new = list(new)
        self.values.update(zip(new, self.make(new)))
        self.long = [w for w in new if len(w) > self.length]
        return self.values
