"""The word index and the removal of repeated windows against brute force, on made-up texts."""

import random
import re

import numpy as np

from hostpulse.llm import fm_index

LAST = 1 << 63


def by_hand(docs, length=13):
    split = [(LAST if k is None else k, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in docs]
    first = {}
    for k, words in split:
        for p in range(len(words) - length + 1):
            window = tuple(words[p:p + length])
            first[window] = min(first.get(window, LAST), k)
    out = []
    for (key, _), (k, words) in zip(docs, split):
        gone = set()
        for p in range(len(words) - length + 1):
            if first[tuple(words[p:p + length])] < k:
                gone.update(range(p, p + length))
        out.append((key, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)))
    return sorted(out, key=str)


def test_index_counts_runs():
    rng = np.random.default_rng(0)
    for kinds in (1, 2, 5, 90):
        text = np.append(rng.integers(1, kinds + 1, 700), 0)
        text[::53] = 0
        index = fm_index.FmIndex(text, 4)
        starts = np.array([p for p in range(len(text) - 4) if (text[p:p + 4] > 0).all()])
        window, low, high = index.repeated(text, starts, 4)
        runs = [tuple(text[p:p + 4]) for p in range(len(text) - 3)]
        want = {n: runs.count(runs[p]) for n, p in enumerate(starts) if runs.count(runs[p]) > 1}
        assert dict(zip(window.tolist(), (high - low).tolist())) == want
        for n, a, b in zip(window, low, high):
            assert {runs[p] for p in index.order[a:b]} == {runs[starts[n]]}


def test_removed_windows(spark, monkeypatch):
    monkeypatch.setattr(fm_index, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(fm_index, "SHARD_PIECES", 300)
    rng = random.Random(1)
    base = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(900)]
    docs = [(None, " ".join(base[:40])), (1, None), (2, ""), (3, " \n\t "), (5, "a " * 300), (6, "a " * 30), (6, "b " + "a\n" * 20),
            (7, " ".join(base[100:140] + ["q"] + base[100:140])), (400, " ".join((base[200:230] + ["z"]) * 4))]
    for _ in range(250):
        text = []
        while len(text) < rng.randint(0, 120):
            at = rng.randint(0, 880)
            text += base[at:at + rng.choice([3, 12, 13, 14, 30])] + [rng.choice(["é", "B", "xy"])] * rng.randint(0, 2)
        docs.append((rng.randint(10, 300), rng.choice([" ", "\n", "  \t"]).join(text)))
    docs += docs[20:40]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = fm_index.remove_repeated_windows(frame, "doc_id").collect()
    want = by_hand(docs)
    assert sum(w[2] for w in want) > 1000
    assert sorted((tuple(r) for r in found), key=str) == want


def test_clashing_columns_and_empty_tables(spark):
    text = " ".join(map(str, range(20)))
    frame = spark.createDataFrame([(1, text, 8, "g", "s"), (2, text + " end", 9, "h", "t")],
                                  "doc long, text string, n_words int, grp string, `odd name` string")
    cut = fm_index.remove_repeated_windows(frame, "doc", ["text", "n_words", "grp", "odd name"])
    assert cut.columns == ["doc", "text", "grp", "odd name", "n_words", "n_removed", "kept"]
    assert [tuple(r)[2:] for r in cut.orderBy("doc").collect()] == [("g", "s", 20, 0, text), ("h", "t", 21, 20, "end")]
    assert fm_index.remove_repeated_windows(frame.where("false"), "doc").count() == 0
