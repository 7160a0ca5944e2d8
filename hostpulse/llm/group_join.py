"""Near duplicates by n-gram Jaccard similarity, with a token-group matrix.

Texts become sets of word n-grams.  Each set is dealt into more parts than similar
sets can have differences, so similar sets have an equal part.  Pairs whose token
histograms already differ too much are dropped, and chains of the others put similar
documents into families.
A family's sets meet in blocks of bounded size.  There they are laid out in groups of
64, and a matrix holds for every token which members of a group have it.  The
union of a group bounds the overlap a query can have with any member; only groups
that could qualify are opened and counted member by member.

Which tokens are common comes from counters over the whole corpus.  Their number is
fixed; tokens that share a counter only cost time, never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from hostpulse.llm.components import components
from hostpulse.llm.ragged import chunks, counts_to_offsets, gram_hashes, mix, span_hashes, words
from hostpulse.session import run_folder, ship_code

COUNTERS, PARTS = 1 << 20, 16
# A token is common if its counter lies so many times the spread that chance gives above the mean.
COMMON = 8
# Up to so many sets with one signature are looked at pair by pair.
FEW = 8
# Signatures of a bucket and tokens of a block, on average.
BUCKET_CODES, BLOCK_TOKENS = 1 << 20, 600_000
GROUP = 64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, and where each text's begin.

    A text of fewer words has its whole word sequence as one n-gram.
    """
    data = LOWER[data]
    starts, ends, owner = words(data, offsets)
    codes = span_hashes(data, starts, ends)
    rows = len(offsets) - 1
    counts = np.bincount(owner, minlength=rows)
    first = np.cumsum(counts) - counts
    grams, texts = [], []
    for n in range(1, size + 1):
        found = gram_hashes(codes, n)
        at = np.flatnonzero(owner[:len(found)] == owner[n - 1:]) if n == size and len(found) else first[counts == n]
        grams.append(mix(found[at] + np.uint64(n)) if len(at) else np.zeros(0, np.uint64))
        texts.append(owner[at])
    grams, texts = np.concatenate(grams), np.concatenate(texts)
    order = np.lexsort((grams, texts))
    grams, texts = grams[order], texts[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (texts[1:] != texts[:-1])
    return grams[fresh], counts_to_offsets(np.bincount(texts[fresh], minlength=rows))


def fingerprints(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set; 0 for the empty one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)))
    sizes = np.diff(bounds).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes), 0).astype(np.int64)


def histograms(grams: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Tokens per hash value of each set, capped at 255, over a power of two that grows with the set."""
    sizes = np.diff(bounds)
    width = 1 << np.ceil(np.log2(np.maximum(sizes * 0.12, 1))).astype(np.int64)
    first = counts_to_offsets(width)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    slot = first[owner] + ((grams >> np.uint64(24)).astype(np.int64) & (width[owner] - 1))
    filled = np.minimum(np.bincount(slot, minlength=first[-1]), 255).astype(np.uint8).tobytes()
    return [filled[a:b] for a, b in zip(first, first[1:])]


def make_survey(size: int) -> callable:
    """Size, fingerprint and histogram of every set, then the task's token counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, dtype=np.int64)
        names = ["doc", "rid", "n", "fp", "hist", "part", "counts"]
        for batch in batches:
            for low, high, data, offsets in chunks(batch, "text"):
                grams, bounds = shingle_sets(data, offsets, size)
                counters += np.bincount(grams & np.uint64(COUNTERS - 1), minlength=COUNTERS)
                rows = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(1), rows.column(2), pa.array(np.diff(bounds)), pa.array(fingerprints(grams, bounds)),
                     pa.array(histograms(grams, bounds), pa.binary()),
                     pa.nulls(high - low, pa.int32()), pa.nulls(high - low, pa.binary())], names=names)
        none = pa.nulls(PARTS, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.nulls(PARTS, pa.binary()), pa.array(range(PARTS), pa.int32()),
             pa.array([c.astype("<u8").tobytes() for c in np.split(counters, PARTS)], pa.binary())], names=names)

    return run


def add_counters(found: pa.Table) -> pa.Table:
    total = np.zeros(COUNTERS // PARTS, dtype=np.uint64)
    for cell in found["counts"]:
        total += np.frombuffer(cell.as_buffer(), "<u8")
    return pa.table({"part": found["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Smallest set size of each class; similar sets are in the same class or in neighbouring ones."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(int(lows[-1] * 101 / percent) + 1)
    return np.array([*lows, int(lows[-1] * 101 / percent) + 1])


def signatures(grams: np.ndarray, bounds: np.ndarray, seen: np.ndarray, limit: float,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of which two similar sets have one in common, and the text each belongs to.

    The tokens are dealt into one part more than similar sets of that size can have
    differences, and a few to spare.  So some parts are equal, and a signature is
    what a part holds.  Common tokens, those ``seen`` over ``limit`` times, are left
    out: that only takes differences away.  A set that leaves too many parts empty
    without them also gives its rarest tokens, one more than it can have alone.  Of
    two similar sets in need of that, both have one of these in common, while texts
    that only share widespread lines do not meet.
    """
    common = seen > limit
    sizes = np.diff(bounds)
    lows = size_classes(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(lows, sizes, side="right") - 1
    # A set can be the smaller partner of one in the next class.
    texts = np.arange(len(sizes))
    upper = texts[(sizes > 0) & (100 * sizes >= percent * lows[np.minimum(own + 1, len(lows) - 1)])]
    texts = np.concatenate((texts[sizes > 0], upper))
    level = own[texts] + (np.arange(len(texts)) >= (sizes > 0).sum())
    differences = 2 * (lows[np.minimum(level + 1, len(lows) - 1)] - 1) * (100 - percent) // (100 + percent)
    parts = differences + differences // 10 + 2
    codes, owners = [], []

    def tokens_of(which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entry and place of every token of these entries, and where each entry's begin."""
        length = sizes[texts[which]]
        at = counts_to_offsets(length)
        return (np.repeat(np.arange(len(which)), length),
                np.repeat(bounds[texts[which]] - at[:-1], length) + np.arange(at[-1]), at)

    # What the parts hold without common tokens.
    first = counts_to_offsets(parts)
    entry, place, _ = tokens_of(np.arange(len(texts)))
    entry, place = entry[~common[place]], place[~common[place]]
    token = mix(grams[place] + np.uint64(1))
    slot = first[entry] + (token % parts[entry].astype(np.uint64)).astype(np.int64)
    total = np.zeros(first[-1], dtype=np.uint64)
    np.add.at(total, slot, token)
    part = np.flatnonzero(np.bincount(slot, minlength=first[-1]))
    entry = np.repeat(np.arange(len(texts)), parts)[part]
    label = (part - first[entry]).astype(np.uint64) << np.uint64(8) | level[entry].astype(np.uint64)
    codes.append(mix(total[part] ^ mix(label + np.uint64(1))))
    owners.append(texts[entry])

    again = np.flatnonzero(parts - np.bincount(entry, minlength=len(texts)) >= parts - differences)
    if len(again):
        entry, place, at = tokens_of(again)
        place = place[np.lexsort((grams[place], seen[place], entry))]
        length = np.diff(at)
        rarest = np.arange(at[-1]) - at[entry] <= (length - -(-percent * length // 100))[entry]
        entry, place = entry[rarest], place[rarest]
        codes.append(mix(grams[place] ^ mix(level[again][entry].astype(np.uint64) + np.uint64(2))))
        owners.append(texts[again][entry])
    return np.concatenate(codes), np.concatenate(owners)


def merged(code: np.ndarray, fp: np.ndarray, several: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct entries, but one for a code of more than FEW sets, and edges from its other sets to that one.

    ``several`` marks the entries that stand for more sets than their own.
    """
    order = np.lexsort((~several, fp, code))
    code, fp, several = code[order], fp[order], several[order]
    fresh = np.ones(len(code), dtype=bool)
    fresh[1:] = (code[1:] != code[:-1]) | (fp[1:] != fp[:-1])
    code, fp, several = code[fresh], fp[fresh], several[fresh]
    new = np.ones(len(code), dtype=bool)
    new[1:] = code[1:] != code[:-1]
    group = np.cumsum(new) - 1
    many = np.bincount(group)[group] > FEW if len(code) else new
    leader = fp[new][group] if len(code) else fp
    gone = many & ~new
    edges = np.unique(np.stack((fp[gone], leader[gone])), axis=1)
    return code[~gone], fp[~gone], (several | many)[~gone], edges[0], edges[1]


def few_pairs(code: np.ndarray, fp: np.ndarray, several: np.ndarray) -> np.ndarray:
    """All pairs of the entries of a code, of which there are FEW at most, and 1 if one stands for several sets."""
    found = [np.stack((fp[k:][same], fp[:-k][same], (several[k:] | several[:-k])[same]))
             for k in range(1, FEW) for same in [code[k:] == code[:-k]]]
    return np.unique(np.concatenate(found, axis=1), axis=1)


CELLS = "bucket long, code binary, fp binary, several binary, a binary, b binary"


def cells(**columns) -> pa.RecordBatch:
    count = len(columns["bucket"])
    kinds = {"bucket": pa.int64()} | {n: pa.binary() for n in ("code", "fp", "several", "a", "b")}
    return pa.RecordBatch.from_arrays([pa.array(columns.get(n, [None] * count), k) for n, k in kinds.items()],
                                      names=list(kinds))


def make_signatures(shared, size: int, percent: int, buckets: int) -> callable:
    """Signatures of every set by bucket, each with one set of the slice, and edges within the slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = shared.value
        limit = counters.mean() + COMMON * np.sqrt(counters.mean()) + 20
        for batch in batches:
            for _, _, data, offsets in chunks(batch, "text"):
                grams, bounds = shingle_sets(data, offsets, size)
                code, text = signatures(grams, bounds, counters[grams & np.uint64(COUNTERS - 1)], limit, percent)
                # A signature that many sets of a slice share leaves it once.
                code, fp, several, a, b = merged(code, fingerprints(grams, bounds)[text], np.zeros(len(code), bool))
                bucket = ((code >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                code, fp, several, bucket = code[order], fp[order], several[order], bucket[order]
                rows = [p for p in np.split(np.arange(len(code)), np.flatnonzero(np.diff(bucket)) + 1) if len(p)]
                yield cells(bucket=[int(bucket[p[0]]) for p in rows], code=[code[p].astype("<u4").tobytes() for p in rows],
                            fp=[fp[p].astype("<i8").tobytes() for p in rows], several=[several[p].tobytes() for p in rows])
                if len(a):
                    yield cells(bucket=[-1 - int(a[0] & 0xFFFF)], a=[a.astype("<i8").tobytes()], b=[b.astype("<i8").tobytes()])

    return run


def share_signatures(found: pa.Table) -> pa.Table:
    """Edges between sets that share a signature, over all entries of a bucket.

    Where few sets share it, each pair comes by itself and may still be dropped
    (``sure`` is false); otherwise all hang on one of them.  A pair with an entry that
    stands for several sets is sure: its own set says nothing about the others.
    """
    pairs = np.zeros((3, 0), np.int64)
    if found["bucket"][0].as_py() < 0:
        a, b = (np.frombuffer(b"".join(found[n].to_pylist()), "<i8") for n in "ab")
    else:
        code, fp, several = (np.frombuffer(b"".join(found[n].to_pylist()), k)
                             for n, k in (("code", "<u4"), ("fp", "<i8"), ("several", bool)))
        code, fp, several, a, b = merged(code, fp, several)
        pairs = few_pairs(code, fp, several)
    sure = np.concatenate((np.ones(len(a), bool), pairs[2] > 0))
    return pa.table({"a": np.concatenate((a, pairs[0])), "b": np.concatenate((b, pairs[1])), "sure": sure})


def make_plausible(percent: int) -> callable:
    """Pairs whose histograms allow them to be similar: these differ by no more than the sets do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            keep = []
            for size, *pair in zip(sizes.tolist(), batch.column(4), batch.column(5)):
                short, long = sorted((np.frombuffer(h.as_buffer(), np.uint8) for h in pair), key=len)
                if len(long) > len(short):
                    # A capped count can't be added up.
                    long = np.where(long == 255, 1 << 20, long.astype(np.int64)).reshape(-1, len(short)).sum(axis=0)
                    long = np.minimum(long, 255)
                apart = int(np.abs(long.astype(np.int64) - short).sum())
                keep.append(apart * (100 + percent) <= size * (100 - percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def make_sets(size: int) -> callable:
    """The sets of the texts that have to be compared, for each pair of blocks they are in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch, "text"):
                grams, bounds = shingle_sets(data, offsets, size)
                tokens = [grams[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                rows = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(tokens, pa.binary())],
                                                 names=[*rows.schema.names[1:], "tokens"])

    return run


def similar(flat: np.ndarray, bounds: np.ndarray, members: np.ndarray, queries: np.ndarray,
            percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (member, query) of similar sets, group by group."""
    _, token = np.unique(flat, return_inverse=True)
    sizes = np.diff(bounds)
    # Similar sets mostly share their smallest hash, so they land in the same group.
    members = members[np.lexsort((sizes[members], flat[bounds[members]]))]
    lengths = sizes[queries]
    starts = counts_to_offsets(lengths)
    seen = token[np.repeat(bounds[queries] - starts[:-1], lengths) + np.arange(starts[-1])]
    for low in range(0, len(members), GROUP):
        group = members[low:low + GROUP]
        matrix = np.zeros(token.max() + 1, dtype=np.uint64)
        for bit, member in enumerate(group):
            matrix[token[bounds[member]:bounds[member + 1]]] |= np.uint64(1 << bit)
        held = matrix[seen]
        bound = np.add.reduceat((held != 0).astype(np.int64), starts[:-1])
        least, most = sizes[group].min(), sizes[group].max()
        opened = np.flatnonzero((100 * bound >= percent * lengths) & (100 * most >= percent * lengths)
                                & (100 * lengths >= percent * least))
        for part in np.array_split(opened, 1 + lengths[opened].sum() // 200_000) if len(opened) else ():
            if not len(part):
                continue
            own = counts_to_offsets(lengths[part])
            rows = held[np.repeat(starts[part] - own[:-1], lengths[part]) + np.arange(own[-1])]
            bits = np.unpackbits(rows.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            common = np.add.reduceat(bits, own[:-1], axis=0, dtype=np.int32)[:, :len(group)].astype(np.int64)
            union = lengths[part][:, None] + sizes[group][None, :] - common
            query, member = np.nonzero(100 * common >= percent * union)
            yield group[member], queries[part[query]]


def make_links(percent: int) -> callable:
    """Links of one pair of blocks, as edges from each set to the smallest it is connected with."""

    def run(found: pa.Table) -> pa.Table:
        found = found.combine_chunks()
        fp, first = np.unique(found["fp"].to_numpy(), return_index=True)
        found = found.take(pa.array(first))
        sets = [np.frombuffer(t.as_buffer(), np.uint64) for t in found["tokens"]]
        bounds = counts_to_offsets([len(s) for s in sets])
        block, left, right = (found[n].to_numpy() for n in ("block", "i", "j"))
        everyone = np.arange(len(fp))
        members, queries = everyone[block == left], everyone[block == right]
        root = everyone.copy()
        if len(members) and len(queries):
            for a, b in similar(np.concatenate(sets), bounds, members, queries, percent):
                for member in np.unique(a):
                    joined = np.unique(root[np.append(b[a == member], member)])
                    if len(joined) > 1:
                        root[np.isin(root, joined)] = joined[0]
        linked = root != everyone
        return pa.table({"a": pa.array(fp[linked]), "b": pa.array(fp[root[linked]])})

    return run


def near_duplicates(docs: DataFrame, key: str, text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """key, n_shingles, component_id (the smallest key connected by links), rid and root of every document.

    A document's set holds its distinct runs of ``size`` words, or its whole word
    sequence if that is shorter; A to Z count as lower case.  Two documents link when
    their common n-grams are at least ``percent`` per cent of all n-grams of both.
    No link is missed.  Null texts and texts without words have no n-grams and link
    with nothing.  ``rid`` is xxhash64(key, text), and documents of a component share
    ``root``.  Rows keep their number; equal keys are fine, and a component of
    null keys has a null id.  ``key`` must be an integer.
    """
    ship_code()
    spark = docs.sparkSession
    folder = run_folder(spark, "group-join")
    texts = docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("doc")).withColumn(
        "rid", F.xxhash64("doc", "text"))
    survey = f"{folder}/survey"
    texts.select("text", "doc", "rid").mapInArrow(
        make_survey(size), "doc long, rid long, n long, fp long, hist binary, part int, counts binary").write.parquet(survey)
    found = spark.read.parquet(survey)
    sets = found.where("part is null").select("doc", "rid", "n", "fp")
    counted = (found.where("part is not null").select("part", "counts").groupBy("part")
               .applyInArrow(add_counters, "part int, counts binary").orderBy("part").collect())
    counters = np.frombuffer(b"".join(r["counts"] for r in counted), "<u8") if counted else np.zeros(COUNTERS, np.uint64)
    tokens = sets.select(F.sum("n")).first()[0] or 0
    buckets = 1 + 2 * tokens * (100 - percent) // 100 // BUCKET_CODES
    (texts.select("text").mapInArrow(
        make_signatures(spark.sparkContext.broadcast(counters), size, percent, buckets), CELLS)
        .groupBy("bucket").applyInArrow(share_signatures, "a long, b long, sure boolean")
        .write.parquet(f"{folder}/edges"))
    edges = spark.read.parquet(f"{folder}/edges")
    known = found.where("part is null and n > 0").groupBy("fp").agg(F.first("n").alias("n"), F.first("hist").alias("hist"))
    one, other = (known.select(F.col("fp").alias(k), F.col("n").alias(f"n_{k}"), F.col("hist").alias(f"hist_{k}")) for k in "ab")
    plausible = (edges.where("not sure").select("a", "b").distinct().join(one, "a").join(other, "b")
                 .select("a", "b", "n_a", "n_b", "hist_a", "hist_b").mapInArrow(make_plausible(percent), "a long, b long"))
    families = components(edges.where("sure").select("a", "b").unionByName(plausible))
    # One document stands for all with the same set.
    each = sets.where("n > 0").groupBy("fp").agg(F.min("rid").alias("rid"), F.first("n").alias("n"))
    placed = each.join(families, each["fp"] == families["node"]).select("fp", "rid", "n", "root")
    blocks = placed.groupBy("root").agg((1 + F.floor(F.sum("n") / BLOCK_TOKENS)).alias("blocks"))
    block = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    wanted = (placed.join(blocks, "root").withColumn("block", block)
              .select("rid", "fp", "root", "block", "blocks"))
    opened = (texts.select("text", "rid").join(wanted, "rid").select("text", "fp", "root", "block", "blocks")
              .mapInArrow(make_sets(size), "fp long, root long, block long, blocks long, tokens binary")
              .withColumn("other", other)
              .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
              .select("fp", "root", "block", "i", "j", "tokens"))
    links = components(opened.groupBy("root", "i", "j").applyInArrow(make_links(percent), "a long, b long"))
    smallest = sets.where("n > 0").groupBy("fp").agg(F.min("doc").alias("doc"))
    rooted = smallest.join(links, smallest["fp"] == links["node"], "left").select(
        "fp", "doc", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = rooted.join(lowest, "root").select("fp", "root", "component_id")
    return (sets.withColumn("fp", F.when(F.col("n") > 0, F.col("fp"))).join(named, "fp", "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"),
                    "rid", F.coalesce("root", "rid").alias("root")))


def one_of_each(docs: DataFrame, key: str, text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """All columns of the one document per component that has the smallest key.

    Null keys come last, and of equal keys the text decides.  Documents without
    words are no duplicates of each other, except for rows equal in key and text.
    """
    groups = near_duplicates(docs, key, text, size, percent)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col(key).isNull(), key, "rid"))["rid"].alias("__rid"))
    hashed = docs.withColumn("__rid", F.xxhash64(F.col(key).cast("long"), F.col(text)))
    copy = F.row_number().over(Window.partitionBy("__rid").orderBy("__rid"))
    return (hashed.join(first, "__rid", "left_semi").withColumn("__copy", copy).where("__copy = 1")
            .drop("__rid", "__copy"))
