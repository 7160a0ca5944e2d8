"""Deduplication operators against brute force on made-up texts."""

import collections
import random

import pytest

from hostpulse.llm import group_join, suffix_dedup

LAST = 1 << 63


def cut_by_hand(docs, length=50):
    first = {}
    for i, text in docs:
        data, i = (text or "").encode(), LAST if i is None else i
        for p in range(len(data) - length + 1):
            window = data[p:p + length]
            first[window] = min(first.get(window, LAST), i)
    out = []
    for i, text in docs:
        data, gone = (text or "").encode(), bytearray(len((text or "").encode()))
        for p in range(len(data) - length + 1):
            if first[data[p:p + length]] < (LAST if i is None else i):
                gone[p:p + length] = b"\1" * length
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out.append((i, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return collections.Counter(out)


def test_removed_passages(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(suffix_dedup, "BUCKET_DIGITS", 500)
    rng = random.Random(0)
    base = "".join(rng.choice("abcdef ") for _ in range(3000))
    docs = [(None, base[:200]), (1, None), (2, ""), (5, "a" * 300), (6, "a" * 70), (6, "b" + "a" * 60)]
    for _ in range(200):
        text, size = "", rng.randint(0, 900)
        while len(text) < size:
            at = rng.randint(0, 2900)
            text += base[at:at + rng.choice([10, 49, 50, 51, 75])] + "".join(rng.choice("xyé") for _ in range(rng.randint(0, 4)))
        docs.append((rng.randint(10, 300), text))
    docs += docs[20:40]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = suffix_dedup.remove_repeats(frame, "doc_id").collect()
    assert collections.Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found) == cut_by_hand(docs)
    short = suffix_dedup.remove_repeats(frame, "doc_id", length=17).collect()
    assert collections.Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in short) == cut_by_hand(docs, 17)
    whole = suffix_dedup.remove_repeats(frame, "doc_id", characters=True).collect()
    assert all(bytes(r.kept).decode() is not None for r in whole)
    assert suffix_dedup.remove_repeats(frame.where("false"), "doc_id").count() == 0


def groups_by_hand(docs, size, percent):
    sets = []
    for _, text in docs:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(docs)))
    for k, a in enumerate(sets):
        for j, b in enumerate(sets[:k]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[j] != root[k]:
                root = [root[j] if r == root[k] else r for r in root]
    lowest = {}
    for (i, _), r in zip(docs, root):
        lowest[r] = min((x for x in (lowest.get(r), i) if x is not None), default=None)
    return collections.Counter((i, len(s), lowest[r]) for (i, _), s, r in zip(docs, sets, root))


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicate_groups(spark, monkeypatch, size, percent):
    monkeypatch.setattr(group_join, "BLOCK_TOKENS", 3000)
    rng = random.Random(1)
    vocabulary = [f"w{k}" for k in range(300)]
    docs = [(None, "a b"), (1, None), (2, ""), (5, "A b"), (6, " a  b\n"), (7, "a"), (8, "x " * 500), (9, "X " * 90)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.choice([6, 20, 60, 200]))] for _ in range(8)]
    for _ in range(300):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        docs.append((rng.randint(12, 900), " ".join(words + (bases[0][:8] if rng.random() < 0.3 else []))))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(12)
    found = group_join.near_duplicates(frame, "doc_id", size=size, percent=percent)
    rows = found.select("doc_id", "n_shingles", "component_id", "root").collect()
    assert collections.Counter(tuple(r)[:3] for r in rows) == groups_by_hand(docs, size, percent)
    assert group_join.one_of_each(frame, "doc_id", size=size, percent=percent).count() == len({r.root for r in rows})


def test_links_to_a_crowd_of_another_slice(spark, monkeypatch):
    """Many sets of one slice share each part of a text, but only one of them is similar to it."""
    monkeypatch.setattr(group_join, "COMMON", 1000)
    lows = group_join.size_classes(80, 300)
    small, large = int(lows[-3]), int(lows[-2]) - 1
    core = [f"c{k}" for k in range(small * 9 // 10)]

    def text(name, size):
        return " ".join(core + [f"{name}x{k}" for k in range(size - len(core))])

    crowd = [(k, text(k, large)) for k in range(200)] + [(1200, text(1200, small))]
    other = [(1000, text(1000, small))]
    slices = spark.sparkContext.parallelize([crowd, other], 2).flatMap(list)
    found = group_join.near_duplicates(spark.createDataFrame(slices, "doc_id long, text string"), "doc_id", size=1)
    rows = found.select("doc_id", "n_shingles", "component_id").collect()
    assert collections.Counter(map(tuple, rows)) == groups_by_hand(crowd + other, 1, 80)


def test_widespread_lines_make_no_family(spark, monkeypatch):
    """Texts that share long first and last lines, but have more than a fifth of their own, are not compared."""
    compared = []
    real = group_join.components
    monkeypatch.setattr(group_join, "components", lambda edges: compared.append(edges.count()) or real(edges))
    top, end = (" ".join(f"{side}{k}" for k in range(12)) for side in ("top", "end"))
    docs = [(k, f"{top}\n{' '.join(f'own{k}x{n}' for n in range(8))}\n{end}") for k in range(600)]
    docs.append((1000, docs[7][1] + " more"))
    found = group_join.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id")
    rows = found.select("doc_id", "n_shingles", "component_id").collect()
    assert collections.Counter(map(tuple, rows)) == groups_by_hand(docs, 5, 80)
    assert compared[0] < 10


def test_no_documents(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert group_join.near_duplicates(frame, "doc_id").count() == 0
