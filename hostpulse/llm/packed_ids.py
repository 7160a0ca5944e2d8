"""Token ids in word-aligned files: Simple-8b coding with escapes and block offsets.

The ids of a document are cut into blocks of ``BLOCK`` ids.  A block is a run of
64-bit words.  The low four bits of a word are its selector, which says how many
ids share the other 60 bits.  Selector 15 is an escape: the id is the whole next
word.  ``blocks`` holds the word at which each block starts, so a reader can seek
in a long document, and both coding directions handle all blocks at once.

Files are Parquet, one row per document in ascending key order: any store that
Spark writes will do, and a lost task is written again without traces.
"""

from __future__ import annotations

import hashlib
import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hostpulse.llm.ragged import WordMemo, chunks, column, counts_to_offsets, slices, worker_memo
from hostpulse.session import ship_code

BLOCK = 256
# Ids per word for selectors 0 to 13; each id has 60 // count bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS
ESCAPE = 15
# Ids taken by each selector; 14 is not used.
STEPS = np.append(COUNTS, [1, 1])
# A control character that is a pre-token of its own between spaces, and how many words it parts at a time.
BORDER = "\x01"
GROUP = 100
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[ord(c) for c in string.ascii_letters]] = True
# Texts that are split together: each distinct word in them is looked up once.
SLICE_BYTES = 1 << 23


def pack(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all blocks, and the first word of each block with the total at the end.

    ``starts`` holds the position of each block's first id; no block is empty.
    """
    ids = ids.astype(np.uint64)
    ends = np.append(starts[1:], len(ids)).astype(np.int64)
    # All blocks advance together, one word a round.
    selector = np.full(len(ids), -1, np.int8)
    active, at = np.arange(len(starts)), starts.astype(np.int64)
    while len(active):
        chosen = np.where(ids[at] >> np.uint64(60) == 0, 0, ESCAPE)
        # What does not fit with a few ids does not fit with more, so ever fewer blocks are left.
        trying = np.flatnonzero(chosen == 0)
        largest = ids[at[trying]]
        for s in range(1, len(COUNTS)):
            room = at[trying] + COUNTS[s] <= ends[active[trying]]
            trying, largest = trying[room], largest[room]
            for reach in range(COUNTS[s - 1], COUNTS[s]):
                largest = np.maximum(largest, ids[at[trying] + reach])
            fits = largest < np.uint64(1) << np.uint64(WIDTHS[s])
            trying, largest = trying[fits], largest[fits]
            if not len(trying):
                break
            chosen[trying] = s
        selector[at] = chosen
        at = at + STEPS[chosen]
        more = at < ends[active]
        active, at = active[more], at[more]
    first = np.flatnonzero(selector >= 0)
    chosen = selector[first]
    place = counts_to_offsets(1 + (chosen == ESCAPE))
    out = np.zeros(place[-1], dtype=np.uint64)
    head = chosen.astype(np.uint64)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            out[place[rows] + 1] = ids[first[rows]]
            continue
        for k in range(COUNTS[s]):
            head[rows] |= ids[first[rows] + k] << np.uint64(4 + k * WIDTHS[s])
    out[place[:-1]] = head
    return out, np.append(place[np.searchsorted(first, starts)], place[-1])


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids in a run of whole blocks."""
    selector = (words & np.uint64(15)).astype(np.int8)
    heads = np.ones(len(words), dtype=bool)
    escapes = np.flatnonzero(selector == ESCAPE)
    if len(escapes):
        # The word after an escape is data, even if it looks like an escape itself.
        last = -2
        for e in escapes.tolist():
            if e != last + 1:
                last = e
                heads[e + 1] = False
    at = np.flatnonzero(heads)
    chosen = selector[at]
    place = counts_to_offsets(STEPS[chosen])
    out = np.zeros(place[-1], dtype=np.uint64)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            out[place[rows]] = words[at[rows] + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out[place[rows] + k] = words[at[rows]] >> np.uint64(4 + k * WIDTHS[s]) & mask
    return out


def parting_marks(tokenizer) -> np.ndarray:
    """Which byte values always start a new pre-token when they follow an ASCII letter."""
    def parts(text: str) -> list[str]:
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    out = np.zeros(256, dtype=bool)
    if tokenizer.pre_tokenizer is not None:
        added = "".join(t.content for t in tokenizer.get_added_tokens_decoder().values())
        out[[ord(m) for m in string.punctuation if m not in added and parts("a" + m) == parts("a") + parts(m)]] = True
    return out


def closing_ids(tokenizer) -> np.ndarray | None:
    """Which ids end a pre-token, if the vocabulary marks them and has one for every byte."""
    from tokenizers.pre_tokenizers import ByteLevel

    suffix, known = getattr(tokenizer.model, "end_of_word_suffix", None), tokenizer.get_vocab()
    if not suffix or not all(c + suffix in known for c in ByteLevel.alphabet()):
        return None
    out = np.zeros(max(known.values()) + 1, dtype=bool)
    out[[i for token, i in known.items() if token.endswith(suffix)]] = True
    out[list(tokenizer.get_added_tokens_decoder())] = True
    return out


def make_tokenizer(content):
    """A function from UTF-8 texts, as bytes with offsets, to all their ids and the bounds of each text.

    Words are runs without ASCII white space, cut before a mark that the
    vocabulary parts from letters, and in small letters if it makes no difference.
    Pre-tokens never cross white space, so the ids of a text are those of its
    words, and each distinct word goes through the library once.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    marks, closing = parting_marks(tokenizer), closing_ids(tokenizer)
    letters = string.ascii_letters
    lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(letters) == letters.lower()

    def ids_in(texts: list[str]) -> list[np.ndarray]:
        coded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, np.uint32) for c in coded]

    border = ids_in([BORDER])[0][0]

    def in_groups(words: list[str], between: str, bounds) -> Iterator[bytes]:
        """The ids of each word; ``bounds`` finds where words start and end in the ids of a group."""
        groups = [words[k:k + GROUP] for k in range(0, len(words), GROUP)]
        for group, ids in zip(groups, ids_in([between.join(g) for g in groups])):
            starts, ends = bounds(ids)
            if len(ends) == len(group):
                data = ids.tobytes()
                yield from (data[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist()))
            else:
                # A word holds the border itself, or several pre-tokens.
                yield from (ids.tobytes() for ids in ids_in(group))

    def at_borders(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(ids == border)
        return np.append(0, at + 1), np.append(at, len(ids))

    def at_closings(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.flatnonzero(closing[ids]) + 1
        return np.append(0, ends[:-1]), ends

    def encode(words: list[str]) -> list[bytes]:
        # Letters alone have at least one pre-token, so as many ends as words mean one each.
        plain = [w for w in words if w.isalpha()] if closing is not None else []
        found = dict(zip(plain, in_groups(plain, " ", at_closings)))
        others = [w for w in words if w not in found]
        found.update(zip(others, in_groups(others, f" {BORDER} ", at_borders)))
        return [found[w] for w in words]

    memo = WordMemo(encode)

    def ids_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cuts = np.flatnonzero(LETTERS[data[:-1]] & marks[data[1:]]) + 1
        data, offsets = np.insert(data, cuts, ord(" ")), offsets + np.searchsorted(cuts, offsets)
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        split = pc.ascii_split_whitespace(texts)
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if lowers:
            # Only where no accent follows: a capital may not join one that its small letter joins.
            words = [w.lower() if w.isascii() and w.isalpha() else w for w in words]
        known = memo.look_up([words])
        ids = pa.array([known[w] for w in words], pa.large_binary()).take(coded.indices)
        ids, places = column(pa.record_batch([ids], ["ids"]), "ids")
        return ids[:places[-1]].view(np.uint32), places[split.offsets.to_numpy()] // 4

    return ids_of


def make_writer(content, end_id: int) -> callable:

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        memo = worker_memo("packed_ids " + hashlib.sha256(content.value.encode()).hexdigest())
        ids_of = memo.get("ids_of") or memo.setdefault("ids_of", make_tokenizer(content.value))
        position = 0
        for batch in batches:
            keys = batch.select(batch.schema.names[1:])
            for low, high, data, offsets in chunks(batch, "__text", SLICE_BYTES):
                ids, bounds = ids_of(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                blocks = -(-sizes // BLOCK)
                first = counts_to_offsets(blocks)
                starts = np.repeat(bounds[:-1] - first[:-1] * BLOCK, blocks) + np.arange(first[-1]) * BLOCK
                words, places = pack(ids, starts)
                cuts = places[first]
                rows = keys.slice(low, high - low)
                own = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(
                    (places[:-1] - np.repeat(cuts[:-1], blocks)).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(position + bounds[:-1]), pa.array(sizes),
                     own, pa.array([words[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=[*rows.schema.names, "position", "n_tokens", "blocks", "words"])
                position += int(bounds[-1])

    return run


def make_reader() -> callable:

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column(batch, "words")
            for low, high in slices(offsets):
                ids = unpack(np.frombuffer(data[offsets[low]:offsets[high]].tobytes(), np.uint64)).astype("<u4")
                rows = batch.slice(low, high - low)
                bounds = counts_to_offsets(rows.column(rows.schema.get_field_index("n_tokens")).to_numpy())
                out = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                kept = [i for i, n in enumerate(rows.schema.names) if n != "words"]
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in kept), pa.array(out, pa.binary())],
                                                 names=[*(rows.schema.names[i] for i in kept), "ids"])

    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str, key: str, end_id: int,
                      text: str = "text") -> None:
    """Encode every whole text and write the ids to new token files at ``path``.

    ``tokenizer`` is the JSON content for the tokenizers library; its pre-tokens
    must not cross white space.  ``end_id`` closes each document.  A null or empty
    text is just the end id.  Documents follow each other in ascending key order,
    null first, documents of equal key by text.  Each file is one shard;
    ``position`` counts the ids before a document within its shard.
    """
    ship_code()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema[key].dataType.simpleString()
    rows = (docs.select(F.col(text).alias("__text"), F.col(key).alias("key"))
            .repartitionByRange("key").sortWithinPartitions("key", "__text"))
    (rows.mapInArrow(make_writer(shared, end_id),
                     f"key {kind}, position long, n_tokens long, blocks array<int>, words binary")
     .withColumn("shard", F.spark_partition_id())
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files at ``path``.

    Columns: key, start (ids of all documents before it), n_tokens, and ids as
    little-endian unsigned 32-bit integers.  Only the shard totals, one row per
    file, are summed up in one place and sent to every task, so no ids are shuffled.
    """
    ship_code()
    files = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = (files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    kind = files.schema["key"].dataType.simpleString()
    return (files.select("key", "shard", "position", "n_tokens", "words")
            .mapInArrow(make_reader(), f"key {kind}, shard int, position long, n_tokens long, ids binary")
            .join(F.broadcast(totals), "shard")
            .select("key", (F.col("base") + F.col("position")).alias("start"), "n_tokens", "ids"))
