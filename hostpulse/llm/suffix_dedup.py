"""Removal of passages that an earlier document already holds, by suffix sorting.

Every position of a text starts a suffix, and suffixes that agree in their first
``length`` bytes are repeated windows.  They are sorted by their leading bytes, most
significant digits first, and only to that depth; a suffix that is alone in its
group after a pass is dropped.

The first digit deals the suffixes out to buckets, and it is chosen so that little
has to be moved: it is the smallest hash of a short byte run inside the window, which
neighbouring windows mostly share.  Pass one sends only these digits and finds those
in more than one group of documents.  Pass two sends the bytes of the windows that are left
and sorts them to full depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hostpulse.llm.ragged import column, counts_to_offsets, hand_back_memory, mix, span_hashes
from hostpulse.session import ship_code

LENGTH = 50
# Text of a group of documents, and first digits of a bucket, on average.
GROUP_BYTES, BUCKET_DIGITS = 2 << 20, 1 << 18
# Windows in one record at most, never over the length, so that matches at both ends cover all between.
RUN = 32
SEGMENT = 1 << 17
PIECES = ("bucket long, grp long, code binary, doc binary, row binary, start binary, size binary, text binary")
SPANS = "grp long, row binary, start binary, stop binary"


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, zeros past the end."""
    out = np.zeros(len(data) + 8, dtype=np.uint64)
    out[:len(data)] = data
    for step in (1, 2, 4):
        out[:-step] = out[:-step] << np.uint64(8 * step) | out[step:]
    return out[:len(data)]


def records(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of successive windows with one first digit: digit, start, windows and text number."""
    gram = max(8, length // 16 * 8)
    found = []
    for low in range(0, max(0, len(data) - length + 1), SEGMENT):
        piece = data[low:low + SEGMENT + length - 1]
        eight = eights(piece)
        count = len(piece) - gram + 1
        codes = np.zeros(count, dtype=np.uint64)
        for k in range(0, gram, 8):
            codes = codes * np.uint64(0x9E3779B97F4A7C15) + eight[k:k + count]
        codes = mix(codes)
        # Smallest code of each window, from minima over doubled reaches.
        reach, least = 1, codes
        while 2 * reach <= length - gram + 1:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        rest = length - gram + 1 - reach
        least = np.minimum(least[:len(least) - rest], least[rest:])
        starts = np.arange(len(least)) + low
        text = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + length <= offsets[text + 1]
        new = np.ones(len(least), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        opened = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        new |= (np.arange(len(new)) - opened) % min(RUN, length) == 0
        first = np.flatnonzero(new & inside)
        sizes = np.diff(np.append(np.flatnonzero(new), len(new)))[np.cumsum(new)[first] - 1]
        sizes = np.minimum(sizes, offsets[text[first] + 1] - length + 1 - starts[first])
        found.append((least[first], starts[first], sizes, text[first]))
    if not found:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def distinct_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents of a group without repeated rows, by row hash: document ids, bytes, offsets."""
    hand_back_memory()
    table = table.combine_chunks()
    _, first = np.unique(table["rid"].to_numpy(), return_index=True)
    batch = table.take(pa.array(first)).combine_chunks().to_batches()[0]
    data, offsets = column(batch, "text")
    return batch.column(batch.schema.get_field_index("doc")).to_numpy(), \
        data[offsets[0]:offsets[-1]], offsets - offsets[0]


def by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the places where it stands."""
    order = np.argsort(keys, kind="stable")
    ends = np.flatnonzero(np.diff(keys[order])) + 1
    for part in np.split(order, ends) if len(order) else ():
        yield int(keys[part[0]]), part


def blob(values: np.ndarray, kind: str) -> bytes:
    return values.astype(kind).tobytes()


def make_digits(length: int, buckets: int) -> callable:
    """First digits of a group of documents, once each, by bucket."""

    def run(key: tuple, docs: pa.Table) -> pa.Table:
        _, data, offsets = distinct_rows(docs)
        codes = np.unique(records(data, offsets, length)[0])
        rows = [(b, key[0].as_py(), blob(codes[p], "<u4")) for b, p in by_key((codes >> np.uint64(32)) % np.uint64(buckets))]
        return pa.Table.from_pylist([dict(zip(("bucket", "grp", "code"), r)) for r in rows], pa.schema(
            [("bucket", pa.int64()), ("grp", pa.int64()), ("code", pa.binary())]))

    return run


def shared_digits(found: pa.Table) -> pa.Table:
    """Of one bucket, the digits that stand in more than one group."""
    parts = [np.frombuffer(c, "<u4") for c in found["code"].to_pylist()]
    codes = np.sort(np.concatenate(parts))
    twice = np.unique(codes[1:][codes[1:] == codes[:-1]])
    at = np.minimum(np.searchsorted(twice, np.concatenate(parts)), max(len(twice) - 1, 0))
    both = twice[at] == np.concatenate(parts) if len(twice) else np.zeros(len(codes), bool)
    ends = counts_to_offsets([len(p) for p in parts])
    kept = [blob(p[both[a:b]], "<u4") for p, a, b in zip(parts, ends, ends[1:])]
    return found.set_column(found.schema.get_field_index("code"), "code", pa.array(kept, pa.binary()))


def make_pieces(length: int, buckets: int) -> callable:
    """Bytes of the windows whose first digit occurs in another document."""

    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        schema = pa.schema([("bucket", pa.int64()), ("grp", pa.int64()), *(
            (n, pa.binary()) for n in ("code", "doc", "row", "start", "size", "text"))])
        if not len(docs):
            return schema.empty_table()
        group = docs["grp"][0].as_py()
        ids, data, offsets = distinct_rows(docs)
        digit, start, size, text = records(data, offsets, length)
        bucket = (digit >> np.uint64(32)) % np.uint64(buckets)
        short = bucket << np.uint64(32) | digit & np.uint64(0xFFFFFFFF)
        known = [np.frombuffer(c, "<u4").astype(np.uint64) | np.uint64(b << 32)
                 for b, c in zip(shared["bucket"].to_pylist(), shared["code"].to_pylist())]
        keep = np.isin(short, np.concatenate(known)) if known else np.zeros(len(short), dtype=bool)
        order = np.lexsort((text, short))
        next_to = (short[order][1:] == short[order][:-1])
        near = next_to & (text[order][1:] != text[order][:-1])
        keep |= np.isin(short, short[order][1:][near])
        short, bucket, start, size, text = (x[keep] for x in (short, bucket, start, size, text))
        doc, end = ids[text], start + size + length - 1
        # Copies inside the group are settled here: a common passage leaves it once.
        later = after_first(span_hashes(data, start, end), doc)
        rows = []
        for b, p in by_key(np.where(later, -1, bucket.astype(np.int64))):
            cells = [blob(text[p], "<u4"), blob(start[p] - offsets[text[p]], "<i8"), blob(size[p], "u1")]
            if b < 0:
                rows.append((-1 - group, group, None, None, *cells, None))
                continue
            grow = counts_to_offsets(end[p] - start[p])
            flat = data[np.repeat(start[p] - grow[:-1], np.diff(grow)) + np.arange(grow[-1])]
            rows.append((b, group, blob(short[p], "<u4"), blob(doc[p], "<i8"), *cells, flat.tobytes()))
        return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    return run


def after_first(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Mask of the entries whose code also stands in a smaller document."""
    order = np.lexsort((doc, codes))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = codes[order][1:] != codes[order][:-1]
    lowest = doc[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1] if len(order) else doc
    out = np.zeros(len(order), dtype=bool)
    out[order] = doc[order] > lowest
    return out


def sort_windows(eight: np.ndarray, places: np.ndarray, group: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Radix passes over the suffixes at ``places``; gives members and group after the last."""
    members = np.arange(len(places))
    for depth in [*range(0, length - 8, 8), length - 8]:
        digit = eight[places[members] + depth]
        order = np.lexsort((digit, group))
        members, digit, group = members[order], digit[order], group[order]
        new = np.ones(len(members), dtype=bool)
        new[1:] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        group = np.cumsum(new) - 1
        many = (np.bincount(group, minlength=1) > 1)[group] if len(group) else np.zeros(0, bool)
        members, group = members[many], group[many]
    return members, group


def make_matches(length: int) -> callable:
    """Spans of one bucket's records that a smaller document holds as well."""

    def run(found: pa.Table) -> pa.Table:
        hand_back_memory()
        rows = found.to_pylist()
        joined = {n: np.concatenate([np.frombuffer(r[n] or b"", k) for r in rows]).astype(np.int64)
                  for n, k in (("row", "<u4"), ("start", "<i8"), ("size", "u1"))}
        row, start, size = joined.values()
        group = np.repeat([r["grp"] for r in rows], [len(r["size"]) for r in rows])
        first, last = np.zeros(len(row), np.int64), size - 1
        hit = np.ones(len(row), dtype=bool)
        if rows[0]["code"] is not None:
            code = np.concatenate([np.frombuffer(r["code"], "<u4") for r in rows])
            doc = np.concatenate([np.frombuffer(r["doc"], "<i8") for r in rows])
            data = np.frombuffer(b"".join(r["text"] for r in rows), np.uint8)
            place = counts_to_offsets(size + length - 1)
            hit = after_first(span_hashes(data, place[:-1], place[1:]), doc)
            # The others share only some of their windows, if any.
            open_ = np.flatnonzero(~hit)
            order = np.argsort(code[open_], kind="stable")
            open_ = open_[order]
            _, dense, members = np.unique(code[open_], return_inverse=True, return_counts=True)
            open_ = open_[members[dense] > 1]
            owner = np.repeat(open_, size[open_])
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(size[open_]) - size[open_], size[open_])
            suffix, same = sort_windows(eights(data), place[:-1][owner] + nth, code[owner].astype(np.int64), length)
            seen = after_first(same, doc[owner[suffix]])
            suffix = suffix[seen]
            first[owner[suffix]], last[owner[suffix]] = RUN, -1
            np.minimum.at(first, owner[suffix], nth[suffix])
            np.maximum.at(last, owner[suffix], nth[suffix])
            hit[owner[suffix]] = True
        out = [(g, blob(row[p], "<u4"), blob((start + first)[p], "<i8"), blob((start + last)[p] + length, "<i8"))
               for g, p in ((g, p[hit[p]]) for g, p in by_key(group)) if len(p)]
        return pa.Table.from_pylist([dict(zip(("grp", "row", "start", "stop"), r)) for r in out], pa.schema(
            [("grp", pa.int64()), *((n, pa.binary()) for n in ("row", "start", "stop"))]))

    return run


def make_cutter(names: list[str], schema: pa.Schema, characters: bool) -> callable:
    """Texts without their removed spans."""

    def run(docs: pa.Table, spans: pa.Table) -> pa.Table:
        if not len(docs):
            return schema.empty_table()
        docs = docs.combine_chunks()
        _, inverse = np.unique(docs["rid"].to_numpy(), return_inverse=True)
        _, data, offsets = distinct_rows(docs)
        depth = np.zeros(len(data) + 1, dtype=np.int32)
        for row, start, stop in zip(*(spans[n].to_pylist() for n in ("row", "start", "stop"))):
            base = offsets[np.frombuffer(row, "<u4")]
            np.add.at(depth, base + np.frombuffer(start, "<i8"), 1)
            np.add.at(depth, base + np.frombuffer(stop, "<i8"), -1)
        gone = np.cumsum(depth[:-1]) > 0
        if characters and len(gone):
            # A character that loses a byte goes as a whole.
            leads = np.flatnonzero((data & 0xC0) != 0x80)
            gone = np.repeat(np.logical_or.reduceat(gone, leads), np.diff(np.append(leads, len(data))))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        # A run that goes on in the next text starts anew there.
        edges = offsets[:-1][offsets[:-1] < len(data)]
        opens[edges] = gone[edges]
        removed, runs = (np.concatenate(([0], np.cumsum(x)))[offsets] for x in (gone, opens))
        kept = data[~gone].tobytes()
        left = offsets - removed
        texts = [kept[a:b] for a, b in zip(left, left[1:])]
        columns = [docs[n] for n in names]
        columns += [pa.array(np.diff(x)[inverse]) for x in (offsets, removed, runs)]
        return pa.table([*columns, pa.array([texts[i] for i in inverse], pa.binary())], schema=schema)

    return run


def remove_repeats(docs: DataFrame, key: str, keep: list[str] = (), text: str = "text",
                   length: int = LENGTH, characters: bool = False) -> DataFrame:
    """Each document without the bytes that lie in a window an earlier one holds.

    A window is ``length`` bytes (16 or more) of the UTF-8 text; a byte goes if any window over
    it also starts in a document with a smaller ``key`` (an integer).  Windows are compared as they
    stand in the input and never cross documents.  Returns key, the ``keep`` columns, n_bytes,
    n_removed, n_spans (maximal removed runs) and kept (the remaining bytes).  With
    ``characters`` a character that would lose some of its bytes goes as a whole, so that
    ``kept`` stays valid UTF-8.

    A null text is empty.  Rows with equal keys never remove from each other, and a
    null key counts as larger than all others.  Rows keep their number.  A kept column that
    has the name of an added one is left out.
    """
    ship_code()
    if length < 16:
        raise ValueError("length must be 16 or more")
    size = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    groups, buckets = 1 + size // GROUP_BYTES, 1 + size // 14 // BUCKET_DIGITS
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    kept = [n for n in dict.fromkeys([key, *keep]) if n not in added]
    names = [f"c{k}" for k in range(len(kept))]
    rows = docs.select(*(F.col(f"`{n}`").alias(c) for n, c in zip(kept, names)), F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                       F.col(text).alias("text")).withColumn("rid", F.xxhash64("doc", "text"))
    rows = rows.withColumn(
        "grp", F.pmod(F.xxhash64("rid"), F.lit(groups))).repartition("grp")
    grouped = rows.groupBy("grp")
    digits = grouped.applyInArrow(make_digits(length, buckets), "bucket long, grp long, code binary")
    shared = digits.groupBy("bucket").applyInArrow(shared_digits, "bucket long, grp long, code binary")
    pieces = grouped.cogroup(shared.groupBy("grp")).applyInArrow(make_pieces(length, buckets), PIECES)
    spans = pieces.groupBy("bucket").applyInArrow(make_matches(length), SPANS)
    schema = T.StructType([rows.schema[n] for n in names])
    for name, kind in zip(added, (T.LongType(), T.LongType(), T.LongType(), T.BinaryType())):
        schema = schema.add(name, kind)
    return grouped.cogroup(spans.groupBy("grp")).applyInArrow(
        make_cutter(names, to_arrow_schema(schema), characters), schema).toDF(*kept, *added)
