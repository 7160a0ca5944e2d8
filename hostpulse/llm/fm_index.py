"""Removal of word windows that an earlier document already holds, by FM-index search.

A window is a run of successive words.  Windows are dealt to shards by the smallest hash
of a short word run inside them, which neighbouring windows mostly share, so whole pieces
of text travel together.  Pieces whose hash stands in one place only can't be repeated and
stay behind.

Each shard keeps its pieces as a compressed index: the Burrows-Wheeler transform of their
words in a wavelet tree of packed bits.  Documents are streamed against it.  For every
window the search goes backwards from its last word and narrows the interval of equal
places, so the number of steps is the matching statistic up to the window's length.  An
interval that lasts for a whole window is reported with the smallest document in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hostpulse.llm.ragged import WHITESPACE, column, counts_to_offsets, gram_hashes, hand_back_memory, span_hashes, words
from hostpulse.session import ship_code

LENGTH = 13
# Words of the run whose hash picks the shard.
RUN = 5
# Text of a group of documents, and pieces of a shard, on average.
GROUP_BYTES, SHARD_PIECES = 2 << 20, 1 << 17
NO_KEY = (1 << 63) - 1
DIGITS = "shard long, grp long, code binary"
PIECES = "shard long, grp long, code binary, doc binary, row binary, start binary, size binary, text binary"
SPANS = "grp long, row binary, start binary, stop binary"


# --------------------------------------------------------------------------
# The index
# --------------------------------------------------------------------------

class WaveletTree:
    """Ranks of symbols in a sequence; one row of packed bits for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.depth, self.size = max(1, int(kinds - 1).bit_length()), len(symbols)
        self.bits, self.ones, self.zeros = [], [], []
        for level in reversed(range(self.depth)):
            bit = (symbols >> level & 1).astype(bool)
            wide = np.zeros((len(bit) // 64 + 1) * 64, dtype=bool)
            wide[:len(bit)] = bit
            self.bits.append(np.packbits(wide, bitorder="little").view(np.uint64))
            self.ones.append(counts_to_offsets(np.bitwise_count(self.bits[-1])).astype(np.uint32))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])
        # Where each symbol's own run begins on the last level.
        self.first = self.descend(np.arange(kinds), np.zeros(kinds, dtype=np.int64))

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for k, level in enumerate(reversed(range(self.depth))):
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.ones[k][word].astype(np.int64) + np.bitwise_count(self.bits[k][word] & below)
            places = np.where(symbols >> level & 1, self.zeros[k] + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        return self.descend(symbols, places) - self.first[symbols]


class FmIndex:
    """Counts runs of up to ``length`` symbols of a text in which 0 separates the pieces."""

    def __init__(self, text: np.ndarray, length: int):
        kinds = int(text.max(initial=0)) + 1
        self.order = suffix_order(text, length)
        self.tree = WaveletTree(text[self.order - 1], kinds)
        self.smaller = counts_to_offsets(np.bincount(text, minlength=kinds))

    def repeated(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Of the windows at ``starts``, those that stand in more than one place: their number and interval.

        A window drops out at the first word that leaves one place or none.
        """
        window = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(text), np.int64)
        for back in reversed(range(length)):
            symbol = text[starts[window] + back]
            low, high = (self.smaller[symbol] + self.tree.rank(symbol, x) for x in (low, high))
            many = high - low > 1
            window, low, high = window[many], low[many], high[many]
        return window, low, high


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Places of ``text`` in the order of the ``length`` symbols from there on."""
    rank, reach = text.astype(np.int64), 1
    while True:
        step = min(reach, length - reach)
        after = np.zeros(len(rank), dtype=np.int64)
        after[:len(rank) - step] = rank[step:] + 1
        keys = rank * (len(text) + 2) + after
        order = np.argsort(keys, kind="stable")
        if reach + step >= length:
            return order
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        rank = np.empty(len(keys), dtype=np.int64)
        rank[order] = np.cumsum(new) - 1
        reach += step


# --------------------------------------------------------------------------
# Groups of documents and their pieces
# --------------------------------------------------------------------------

def tight(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with one space behind each word: the bytes, word offsets, and word numbers of the texts."""
    starts, ends, text = words(data, offsets)
    sizes = counts_to_offsets(ends - starts + 1)
    out = np.full(sizes[-1], 32, dtype=np.uint8)
    inside = np.ones(len(out), dtype=bool)
    inside[sizes[1:] - 1] = False
    out[inside] = data[~WHITESPACE[data]]
    return out, sizes, np.searchsorted(text, np.arange(len(offsets)))


def distinct_documents(table: pa.Table) -> tuple[np.ndarray, ...]:
    """A group's documents without repeated rows, in order of their row hash: keys and tight texts."""
    hand_back_memory()
    _, first = np.unique(table["rid"].to_numpy(), return_index=True)
    batch = table.select(["doc", "text"]).take(pa.array(first)).combine_chunks().to_batches()
    if not batch:
        return np.zeros(0, np.int64), *tight(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    data, offsets = column(batch[0], 1)
    return batch[0].column(0).to_numpy(), *tight(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def pieces(codes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of successive windows with one shard hash: hash, first word, windows and text number.

    ``codes`` are word hashes and ``bounds`` the first word of each text.
    """
    count = len(codes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    run = min(RUN, length)
    grams = gram_hashes(codes, run)
    least = grams[:count].copy()
    for k in range(1, length - run + 1):
        np.minimum(least, grams[k:k + count], out=least)
    place = np.arange(count)
    text = np.searchsorted(bounds, place, side="right") - 1
    inside = place + length <= bounds[text + 1]
    new = np.ones(count, dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    # Of a piece only the first and last match are kept, so they must touch.
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % length == 0
    opens = np.flatnonzero(new)
    sizes = np.diff(np.append(opens, count))
    first, sizes = opens[inside[opens]], sizes[inside[opens]]
    sizes = np.minimum(sizes, bounds[text[first] + 1] - length + 1 - first)
    return least[first], first, sizes, text[first]


def parts(keys: np.ndarray):
    """Each distinct key with the places where it stands."""
    order = np.argsort(keys, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(order) else ():
        yield int(keys[part[0]]), part


def table_of(rows: list[tuple], kinds: str) -> pa.Table:
    names = [(n, pa.int64() if k == "long" else pa.binary()) for n, k in (p.split() for p in kinds.split(", "))]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table([pa.array(values, kind) for values, (_, kind) in zip(columns, names)], schema=pa.schema(names))


def shard_of(codes: np.ndarray, shards: int) -> np.ndarray:
    return ((codes >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def repeats_earlier(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Mask of the entries whose code also stands in a smaller document."""
    order = np.lexsort((doc, codes))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = codes[order][1:] != codes[order][:-1]
    later = np.zeros(len(order), dtype=bool)
    if len(order):
        later[order] = doc[order] > doc[order[fresh]][np.cumsum(fresh) - 1]
    return later


def make_digits(length: int, shards: int) -> callable:
    """Shard hashes of a group of documents, each once."""

    def run(key: tuple, docs: pa.Table) -> pa.Table:
        _, data, sizes, bounds = distinct_documents(docs)
        codes = np.unique(pieces(span_hashes(data, sizes[:-1], sizes[1:]), bounds, length)[0])
        return table_of([(s, key[0].as_py(), codes[p].astype("<u4").tobytes()) for s, p in parts(shard_of(codes, shards))], DIGITS)

    return run


def in_several_groups(found: pa.Table) -> pa.Table:
    """Of one shard, the hashes that more than one group holds."""
    codes = [np.frombuffer(c, "<u4") for c in found["code"].to_pylist()]
    _, back, times = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    shared = np.split(times[back] > 1, np.cumsum([len(c) for c in codes])[:-1])
    rows = zip(found["shard"].to_pylist(), found["grp"].to_pylist(), (c[s].tobytes() for c, s in zip(codes, shared)))
    return table_of([r for r in rows if r[2]], DIGITS)


def make_pieces(length: int, shards: int) -> callable:
    """Pieces of a group of documents whose hash stands in another document as well."""

    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(docs):
            return table_of([], PIECES)
        group = docs["grp"][0].as_py()
        ids, data, sizes, bounds = distinct_documents(docs)
        code, start, size, text = pieces(span_hashes(data, sizes[:-1], sizes[1:]), bounds, length)
        shard = shard_of(code, shards)
        short = shard.astype(np.uint64) << np.uint64(32) | code & np.uint64(0xFFFFFFFF)
        known = [np.frombuffer(c, "<u4").astype(np.uint64) | np.uint64(s << 32)
                 for s, c in zip(shared["shard"].to_pylist(), shared["code"].to_pylist())]
        # One hash in two documents of this group counts as well.
        order = np.lexsort((text, short))
        near = (short[order][1:] == short[order][:-1]) & (text[order][1:] != text[order][:-1])
        keep = np.isin(short, np.concatenate([*known, short[order][1:][near]]))
        short, shard, start, size, text = (x[keep] for x in (short, shard, start, size, text))
        doc, low, high = ids[text], sizes[start], sizes[start + size + length - 1]
        # Copies inside the group are settled here: a common passage leaves it once.
        later = repeats_earlier(span_hashes(data, low, high), doc)
        rows = []
        for s, p in parts(np.where(later, -1, shard)):
            cells = [x[p].astype("<i8").tobytes() for x in (text, start - bounds[text], size)]
            if s < 0:
                rows.append((-1 - group, group, None, None, *cells, None))
                continue
            grow = counts_to_offsets(high[p] - low[p])
            flat = data[np.repeat(low[p] - grow[:-1], np.diff(grow)) + np.arange(grow[-1])]
            rows.append((s, group, short[p].astype("<u4").tobytes(), doc[p].astype("<i8").tobytes(), *cells, flat.tobytes()))
        return table_of(rows, PIECES)

    return run


# --------------------------------------------------------------------------
# Search and removal
# --------------------------------------------------------------------------

def make_search(length: int) -> callable:
    """Spans of one shard's pieces that a smaller document holds as well."""

    def run(found: pa.Table) -> pa.Table:
        hand_back_memory()
        rows = found.to_pylist()
        row, start, size = (np.concatenate([np.frombuffer(r[n], "<i8") for r in rows]) for n in ("row", "start", "size"))
        group = np.repeat([r["grp"] for r in rows], [len(r["size"]) // 8 for r in rows])
        first, last, hit = np.zeros(len(row), np.int64), size - 1, np.ones(len(row), dtype=bool)
        if rows[0]["text"] is not None:
            doc = np.concatenate([np.frombuffer(r["doc"], "<i8") for r in rows])
            code = np.concatenate([np.frombuffer(r["code"], "<u4") for r in rows])
            data = np.frombuffer(b"".join(r["text"] for r in rows), np.uint8)
            ends = np.flatnonzero(data == 32) + 1
            word = np.append(0, ends)
            place = counts_to_offsets(size + length - 1)
            hit = repeats_earlier(span_hashes(data, word[place[:-1]], word[place[1:]]), doc)
            # Different pieces with one hash may still share some of their windows.
            open_ = np.flatnonzero(~hit)
            _, back, times = np.unique(code[open_], return_inverse=True, return_counts=True)
            open_ = open_[times[back] > 1]
            long = size[open_] + length - 1
            at = counts_to_offsets(long + 1)
            taken = np.repeat(place[open_] - counts_to_offsets(long)[:-1], long) + np.arange(long.sum())
            _, symbols = np.unique(span_hashes(data, word[taken], word[taken + 1]), return_inverse=True)
            text = np.zeros(at[-1], dtype=np.int64)
            solid = np.ones(len(text), dtype=bool)
            solid[at[1:] - 1] = False
            text[solid] = symbols + 1
            owner = np.repeat(np.arange(len(open_)), size[open_])
            nth = np.arange(len(owner)) - np.repeat(counts_to_offsets(size[open_])[:-1], size[open_])
            if len(text):
                index = FmIndex(text, length)
                holders = doc[open_][np.searchsorted(at, index.order, side="right") - 1]
                window, low, high = index.repeated(text, at[owner] + nth, length)
                lows, which = np.unique(low, return_inverse=True)
                highs = np.zeros(len(lows), dtype=np.int64)
                highs[which] = high
                edges = np.stack([lows, np.minimum(highs, len(holders) - 1)], axis=1).ravel()
                least = np.minimum.reduceat(holders, edges)[::2] if len(edges) else holders
                # An interval up to the very end has no edge behind it.
                least = np.where(highs == len(holders), np.minimum(least, holders[-1]), least) if len(edges) else least
                earlier = window[least[which] < doc[open_][owner[window]]]
                piece = open_[owner[earlier]]
                first[piece], last[piece], hit[piece] = length, -1, True
                np.minimum.at(first, piece, nth[earlier])
                np.maximum.at(last, piece, nth[earlier])
        return table_of([(g, *(x[p].astype("<i8").tobytes() for x in (row, start + first, start + last + length)))
                         for g, p in ((g, p[hit[p]]) for g, p in parts(group)) if len(p)], SPANS)

    return run


def make_cutter(names: list[str], schema: pa.Schema) -> callable:
    """Texts without their removed words."""

    def run(docs: pa.Table, spans: pa.Table) -> pa.Table:
        if not len(docs):
            return schema.empty_table()
        _, back = np.unique(docs["rid"].to_numpy(), return_inverse=True)
        _, data, sizes, bounds = distinct_documents(docs)
        depth = np.zeros(len(sizes), dtype=np.int64)
        for row, start, stop in zip(*(spans[n].to_pylist() for n in ("row", "start", "stop"))):
            base = bounds[np.frombuffer(row, "<i8")]
            np.add.at(depth, base + np.frombuffer(start, "<i8"), 1)
            np.add.at(depth, base + np.frombuffer(stop, "<i8"), -1)
        gone = np.cumsum(depth[:-1]) > 0
        kept = data[np.repeat(~gone, np.diff(sizes))].tobytes()
        removed = counts_to_offsets(gone)[bounds]
        ends = counts_to_offsets(np.where(gone, 0, np.diff(sizes)))[bounds].tolist()
        texts = pa.array([kept[a:max(a, b - 1)] for a, b in zip(ends, ends[1:])], pa.binary()).cast(pa.string(), safe=False)
        return pa.table([*(docs[n] for n in names), *(pa.array(np.diff(x)[back]) for x in (bounds, removed)),
                         texts.take(pa.array(back))], schema=schema)

    return run


def remove_repeated_windows(docs: DataFrame, key: str, keep: list[str] = (), text: str = "text",
                            length: int = LENGTH) -> DataFrame:
    """Each document without the words that lie in a window an earlier one holds.

    Words are runs without ASCII white space and are compared unchanged.  A window is
    ``length`` successive words of one document; a word goes if any window over it also starts
    in a document with a smaller ``key`` (an integer).  Windows are judged on the input.
    Returns key, the ``keep`` columns, n_words, n_removed and kept (the other words, joined by
    one space).

    A null text has no words.  Rows with equal keys never remove from each other, and a null
    key counts as larger than all others.  Rows keep their number.  A kept column that has the
    name of an added one is left out.
    """
    ship_code()
    size = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    # Words have six bytes or so, and a piece about five windows.
    groups, shards = 1 + size // GROUP_BYTES, 1 + size // 30 // SHARD_PIECES
    added = ["n_words", "n_removed", "kept"]
    names = [n for n in dict.fromkeys([key, *keep]) if n not in added]
    plain = [f"c{k}" for k in range(len(names))]
    rows = docs.select(*(F.col(f"`{n}`").alias(p) for n, p in zip(names, plain)),
                       F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"), F.col(text).alias("text"))
    rows = rows.withColumn("rid", F.xxhash64("doc", "text"))
    grouped = rows.withColumn("grp", F.pmod(F.xxhash64("rid"), F.lit(groups))).repartition("grp").groupBy("grp")
    digits = grouped.applyInArrow(make_digits(length, shards), DIGITS)
    shared = digits.groupBy("shard").applyInArrow(in_several_groups, DIGITS)
    found = grouped.cogroup(shared.groupBy("grp")).applyInArrow(make_pieces(length, shards), PIECES)
    spans = found.groupBy("shard").applyInArrow(make_search(length), SPANS)
    schema = T.StructType([rows.schema[p] for p in plain])
    for name, kind in zip(added, (T.LongType(), T.LongType(), T.StringType())):
        schema = schema.add(name, kind)
    cut = grouped.cogroup(spans.groupBy("grp")).applyInArrow(make_cutter(plain, to_arrow_schema(schema)), schema)
    return cut.toDF(*names, *added)
