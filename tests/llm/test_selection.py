"""Scores, rules, mixing and search: brute force where exact, held-out accuracy where learned."""

import os
import re

import numpy as np
import pytest

from hostpulse.llm import byte_cnn, exact_topk, jobs, repetition, source_mix, weak_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_by_hand(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    places = {}
    for k in range(len(words) - 4):
        places.setdefault(tuple(words[k:k + 5]), []).append(k)
    inside = {k + n for found in places.values() if len(found) > 1 for k in found for n in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_repetition_counts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "\n\n"), (-4, "a\nb\na\na "), (-5, "é " * 30), (-6, "#\n#")], docs.schema)
    rows = docs.union(odd)
    texts = {r.doc_id: r.text for r in rows.collect()}
    for r in repetition.repetition_rules(rows, ["doc_id"]).collect():
        expected = counts_by_hand(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)


def test_each_repetition_rule_rejects_a_text_that_the_others_keep(spark):
    new = (f"{k:04x}" for k in range(100_000))

    def some(n):
        return " ".join(next(new) for _ in range(n))

    def among(parts, words):
        """The parts, with new words before, between and after them, ``words`` of them in all."""
        gap = words // len(parts)
        return " ".join(f"{some(gap)} {part}" for part in parts) + " " + some(words - gap * len(parts) + 1)

    five, lines = [some(5), some(5)], [some(4) for _ in range(7)]
    texts = {
        "dup_10gram_share": among([some(10)] * 2, 150), "dup_7gram_share": among([some(8)] * 2, 84),
        "dup_5gram_share": among(five + five, 86), "top_2gram_share": among([some(2)] * 12, 80),
        "top_3gram_share": among([some(3)] * 7, 80), "top_4gram_share": among([some(4)] * 5, 96),
        "dup_line_share": "\n".join(f"{line}\n{some(4)}" for line in lines + lines), None: among([some(2)] * 4, 80),
    }
    rows = spark.createDataFrame([(rule, text) for rule, text in texts.items()], "rule string, text string")
    for row in repetition.repetition_rules(rows, ["rule"]).collect():
        over = [name for name, limit in repetition.SHARES.items() if row[name] > limit]
        assert (row.rule, over, row.base_failed, row.kept) == (row.rule, [row.rule] if row.rule else [], False, row.rule is None)
    # One phrase with a changing word in between is repetition, though no run of five words comes twice.
    spam = spark.createDataFrame([(" ".join(f"buy it now {some(1)}" for _ in range(30)),)] * 2, "text string")
    assert [r.kept for r in repetition.repetition_rules(spam, []).collect()] == [False, False]
    assert repetition.repetition_rules(spam.where("false"), []).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(k, [float(x) for x in rng.integers(-3, 4, 12) / 4]) for k in range(400)]
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12), (1004, [])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = exact_topk.top_k(frame, frame.where("vec_id % 50 = 0"), 5, block=64).collect()
    whole = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    expected = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = sorted((k for k in range(400) if k != q), key=lambda k: (-scores[k], k))[:5]
        expected += [(q, n, k, int(scores[k])) for n, k in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    few = frame.where("vec_id < 3")
    assert exact_topk.top_k(few, few.where("vec_id = 0"), 5).count() == 2


def test_top_k_counts_repeated_rows_once_and_takes_an_empty_table(spark):
    rows = [(k, [float(k), 1.0]) for k in range(6)]
    frame = spark.createDataFrame(rows + rows, "vec_id long, embedding array<double>").repartition(4)
    found = exact_topk.top_k(frame, frame.where("vec_id = 5"), 3, scale=1).collect()
    assert sorted(map(tuple, found)) == [(5, 1, 4, 21), (5, 2, 3, 16), (5, 3, 2, 11)]
    assert exact_topk.top_k(frame.where("false"), frame.where("false"), 3).count() == 0


def test_top_k_skips_vectors_too_short_for_any_cutoff():
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(3000, 32)) * 50 * rng.exponential(size=(3000, 1))).astype(np.int64)
    scores = x[:40] @ x.T
    cutoffs = np.sort(scores, axis=1)[:, -5]
    kept = exact_topk.in_reach(x[:40], x, cutoffs, np.array_split(np.arange(32), 4))
    assert kept[(scores >= cutoffs[:, None]).any(axis=0)].all() and kept.mean() < 0.5


def test_mix_reaches_its_targets(spark):
    rows = [(k, "w " * (1 + k % 7), s) for k in range(3000) for s in ("a", "b", None) if s != "b" or k < 100] + [(None, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix(docs, "doc_id", [1, 2, 3])
    found = {r.source: r for r in mixed.groupBy("source").agg({"source_size": "max", "target": "max"}).withColumnsRenamed(
        {"max(source_size)": "size", "max(target)": "target"}).collect()}
    total = sum(r["size"] for r in found.values())
    # Source b is capped at three times its size and d has no words; a and null share the rest one to one.
    assert found["b"].target == 3 * found["b"]["size"] and found["d"].target == 0
    assert found["a"].target == pytest.approx((total - found["b"].target) / 2)
    taken = {r.source: r.n for r in mixed.selectExpr("source", "copies * size as n").groupBy("source").sum("n")
             .withColumnRenamed("sum(n)", "n").collect()}
    for source, row in found.items():
        assert taken[source] == pytest.approx(row.target, rel=0.1)
    assert source_mix.repeat(mixed).count() == mixed.groupBy().sum("copies").first()[0]


def test_languages_held_out(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = jobs.documents(spark, folder).select("doc_id", "lang")
    rows = jobs.languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.9
    odd = spark.createDataFrame([(1, None), (2, "123 !"), (3, "")], "doc_id long, text string")
    net = byte_cnn.train(["the of and"] * 5 + ["der die das"] * 5, ["en"] * 5 + ["de"] * 5)
    assert {(r.lang_pred, r.score) for r in byte_cnn.predict(odd, net, ["doc_id"]).collect()} == {("und", 0.0)}


def test_toxicity_held_out(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    rows = jobs.toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == label] for label in (1, 0))
    assert np.mean(toxic) > 0.6 and np.mean(clean) < 0.02
    assert weak_toxicity.train(["a"], [0]).bias < 0


def test_a_rare_language_is_learned(spark):
    from hostpulse.llm import byte_cnn
    # Made-up texts: one document in 3,000 is of the second language.
    rows = [(k, "the quick brown fox and the lazy dog " * 9, "en") for k in range(3000)]
    rows.append((3000, "zażółć gęślą jaźń szczęście źdźbło " * 9, "pl"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = byte_cnn.fit(frame, sample=200)
    assert net.labels == ["en", "pl"]
    assert byte_cnn.fit(frame, sample=1).labels == ["en"]
    assert byte_cnn.fit(frame.where("false")).labels == []
