"""Fill-in-the-middle training texts: documents cut at line ends and put in a new order.

Many texts lie side by side in one buffer, which is divided into blocks of fixed
length.  A Fenwick tree over the blocks sums up their line ends and code points.  To
find a cut, a binary descent of the tree gives the block that holds the wanted line
end, and only that block is looked through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from hostpulse.llm.ragged import chunks
from hostpulse.session import ship_code

BLOCK = 512
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
ADDED = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}


class BlockCounts:
    """Line ends and code points of a buffer of UTF-8 text."""

    def __init__(self, data: np.ndarray):
        self.blocks = len(data) // BLOCK + 1
        marks = np.zeros((2, self.blocks * BLOCK), dtype=bool)
        marks[0, :len(data)] = data == 10
        marks[1, :len(data)] = (data & 0xC0) != 0x80
        self.marks = marks.reshape(2, self.blocks, BLOCK)
        sums = np.zeros((2, self.blocks + 1), dtype=np.int64)
        np.cumsum(self.marks.sum(axis=2), axis=1, out=sums[:, 1:])
        # Node k holds the blocks after k without its lowest bit, up to k.
        node = np.arange(self.blocks + 1)
        self.tree = sums - sums[:, node & (node - 1)]
        self.tree[:, 0] = 0

    def before(self, places: np.ndarray) -> np.ndarray:
        """Line ends and code points in front of each byte position."""
        node = places // BLOCK
        total = (self.marks[:, node] & (np.arange(BLOCK) < (places % BLOCK)[:, None])).sum(axis=2)
        while node.any():
            total += self.tree[:, node]
            node = node & (node - 1)
        return total

    def after_line(self, lines: np.ndarray) -> np.ndarray:
        """Byte position behind each line end, counted from 1 over the buffer."""
        node, left = np.zeros(len(lines), dtype=np.int64), lines.copy()
        step = 1 << (self.blocks.bit_length() - 1)
        while step:
            held = self.tree[0, np.minimum(node + step, self.blocks)]
            further = (node + step <= self.blocks) & (held < left)
            node[further] += step
            left -= np.where(further, held, 0)
            step >>= 1
        return node * BLOCK + (np.cumsum(self.marks[0, node], axis=1) < left[:, None]).sum(axis=1) + 1


def draws(seed: int, key) -> list[int]:
    """Four numbers of 32 bits from a document's key."""
    code = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(code[k:k + 8], 16) for k in range(0, 32, 8)]


def rearranged(data: np.ndarray, offsets: np.ndarray, keys: list, seed: int, rate: int, suffix_first: int) -> list[tuple]:
    """The added columns of each text of a buffer."""
    counts = BlockCounts(data)
    lines_before, _ = counts.before(offsets)
    start, end = offsets[:-1], offsets[1:]
    ends = np.diff(lines_before)
    last = data[end - 1] if len(data) else np.zeros(len(end), np.uint8)
    units = ends + ((end > start) & (last != 10))
    drawn = np.array([draws(seed, k) for k in keys], dtype=np.int64).reshape(-1, 4)
    picks = np.sort(drawn[:, :2] % (units + 1)[:, None], axis=1)
    cuts = []
    for pick in picks.T:
        inner = (pick > 0) & (pick < units)
        cut = np.where(pick > 0, end, start)
        cut[inner] = counts.after_line((lines_before[:-1] + pick)[inner])
        cuts.append(cut)
    chars = [counts.before(x)[1] for x in (start, *cuts)]
    whole, marks = data.tobytes(), [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    rows = []
    for k, (a, b, c, d) in enumerate(zip(start.tolist(), *(x.tolist() for x in cuts), end.tolist())):
        text = whole[a:d]
        if not text or drawn[k, 2] % 100 >= rate or any(m in text for m in marks):
            rows.append((int(units[k]), PLAIN, None, None, text))
            continue
        prefix, middle, suffix = marks[0] + whole[a:b], marks[2] + whole[b:c], marks[1] + whole[c:d]
        first = drawn[k, 3] % 100 < suffix_first
        rows.append((int(units[k]), SUFFIX_FIRST if first else PREFIX_FIRST, int(chars[1][k] - chars[0][k]),
                     int(chars[2][k] - chars[1][k]), (suffix + prefix if first else prefix + suffix) + middle))
    return rows


def make_step(seed: int, rate: int, suffix_first: int) -> callable:

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for low, high, data, offsets in chunks(batch, 0):
                part = batch.slice(low, high - low)
                rows = rearranged(data, offsets, part.column(1).to_pylist(), seed, rate, suffix_first)
                made = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[2:], *made[:-1], made[-1].cast(pa.string(), safe=False)],
                                                 names=[*part.schema.names[2:], *ADDED])

    return run


def fill_in_middle(docs: DataFrame, key: str, text: str = "text", seed: int = 7, rate: int = 100,
                   suffix_first: int = 50) -> DataFrame:
    """All columns of ``docs`` with n, form, prefix_chars, middle_chars and output.

    A text has ``n`` lines, each with its line end.  Two cuts between lines, drawn from a
    hash of ``seed`` and ``key``, make a prefix, a middle and a suffix; each may be empty.
    ``output`` marks them with <P>, <M> and <S> and puts the middle last.  Of 100 documents
    about ``rate`` are rearranged, and of 100 of those about ``suffix_first`` start with the
    suffix (form ``spm``) instead of the prefix (``psm``).  The others stay as they are (form
    ``plain``, null lengths), as do texts that are empty or hold one of the marks.

    A null text is empty.  Rows with equal or null keys are cut by the same draws.  Columns
    of ``docs`` that have the name of an added one are replaced.
    """
    ship_code()
    rest = [c for c in docs.columns if c not in ADDED]
    rows = docs.select(F.col(text).alias("__text"), F.col(key).alias("__key"), *(F.col(f"`{c}`") for c in rest))
    schema = T.StructType(rows.schema.fields[2:])
    for name, kind in ADDED.items():
        schema = schema.add(name, kind)
    return rows.mapInArrow(make_step(seed, rate, suffix_first), schema)


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    def swapped(first: str, second: str, order: str) -> Column:
        return F.regexp_replace(output, rf"(?s)\A{first}(.*){second}(.*){MIDDLE}(.*)\z", order)

    return (F.when(form == PREFIX_FIRST, swapped(PREFIX, SUFFIX, "$1$3$2"))
            .when(form == SUFFIX_FIRST, swapped(SUFFIX, PREFIX, "$2$3$1")).otherwise(output))
