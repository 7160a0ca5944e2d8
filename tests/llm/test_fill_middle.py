"""Fill-in-the-middle texts against a plain restatement, on made-up texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from hostpulse.llm import fill_middle


def by_hand(key, text, seed=7, rate=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    code = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(code[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or h[2] % 100 >= rate or any(m in text for m in ("<P>", "<S>", "<M>")):
        return key, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < suffix_first:
        return key, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(3)
    docs = [(None, "a\nb"), (1, None), (2, ""), (3, "\n"), (4, "\n\n\n"), (5, "no line end"), (6, "has <S> inside\nx"),
            (7, "é€𝄞\n" * 3000), (8, "x" * 2000 + "\n" + "y" * 512), (9, "\r\n\x00 \n"), (9, "\r\n\x00 \n")]
    for k in range(300):
        docs.append((k + 10, "".join(rng.choice(["a", "é", "\n", "long word ", "𝄞" * 40]) for _ in range(rng.randint(0, 200)))))
    return docs


def test_texts_are_cut_and_marked(spark):
    docs = texts()
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    for options in ({}, {"seed": 1, "rate": 60, "suffix_first": 10}):
        made = fill_middle.fill_in_middle(frame, "doc_id", **options)
        found = made.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
        want = [by_hand(k, t, **options) for k, t in docs]
        got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found]
        assert sorted(got, key=str) == sorted(want, key=str)
        assert all(r.back == (r.text or "") for r in found)
        assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_clashing_columns_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a\nb\n", "old", 5)], "doc_id long, text string, form string, score int")
    made = fill_middle.fill_in_middle(frame, "doc_id")
    row = made.first()
    assert sorted(made.columns) == sorted({"doc_id", "text", "score", *fill_middle.ADDED})
    assert (row.form, row.score, row.text) != ("old", 5, "a\nb\n") and row.score == 5
    assert fill_middle.fill_in_middle(frame.where("false"), "doc_id").count() == 0
