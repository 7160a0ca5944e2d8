"""Token operators against the libraries whose results they reproduce, on made-up texts."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hostpulse.llm import packed_ids, prefix_bpe, rank_merge
from hostpulse.session import run_folder

PARTS = ["a", "B", " ", "  ", "é", "\n", "The", "ing", "<|endoftext|>", "'s", "<s>", "▁", "梦", "😀", "aaaa", "=", "\t", " " * 17, "0"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(400)]
    words = [" ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(1, 9))) for _ in range(60)) for _ in range(40)]
    return [*mixed, *words, "", "x" * 5000, "the cat sat. " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # ``n_tokens`` and ``ids`` clash with columns the operators add.
    rows = [(i, t, 7, "other") for i, t in enumerate(texts)] + [(None, None, None, None), (5, texts[5], 7, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string").repartition(5)


def read(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_counts_equal_the_library(docs, texts):
    model = read("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = rank_merge.count_tokens(docs, model, ["doc_id"]).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = texts[row.doc_id] if row.doc_id is not None else ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))


def test_counts_of_very_long_words_equal_the_library():
    rng = random.Random(5)
    model = read("piece_bpe_32k.model")
    table, library = rank_merge.PairTable(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    letters = ["etaoinshrdlu", "ab", "ETAoin01/+", "梦想é", "=\n"]
    words = ["".join(rng.choices(kind, k=length)) for kind in letters for length in (255, 256, 257, 700, 5000)]
    words += ["a" * 10_001, "thequickbrownfox" * 300, "".join(rng.choices("etaoinshrdlu", k=300_000))]
    assert table.count([" " + w for w in words]).tolist() == [len(library.encode(w)) for w in words]


def test_prefix_encoding_equals_the_library_and_decodes(docs, texts):
    content = read("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(content)
    coded = prefix_bpe.encode(docs, content, ["doc_id"])
    for row in coded.collect():
        text = texts[row.doc_id] if row.doc_id is not None else ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids
    for row in prefix_bpe.decode(coded, content, ["doc_id"]).collect():
        assert row.decoded == (texts[row.doc_id] if row.doc_id is not None else "")


def test_token_files_round_trip_in_key_order(spark, docs, texts):
    content = read("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(content)
    path = run_folder(spark, "test") + "/files"
    packed_ids.write_token_files(docs, content, path, "doc_id", 2)
    files = packed_ids.read_token_files(spark, path)
    # The ids stay where they were read, also if Spark would not broadcast the shard totals by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in files.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    found = sorted(files.collect(), key=lambda r: r.start)
    assert [r.key for r in found] == [None, *sorted([*range(len(texts)), 5])]
    start = 0
    for row in found:
        text = texts[row.key] if row.key is not None else ""
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(ids.tobytes())
        start += len(ids)


def flat(texts):
    """Texts as one run of bytes with offsets."""
    coded = [t.encode() for t in texts]
    return np.frombuffer(b"".join(coded), np.uint8), np.cumsum([0, *map(len, coded)])


def test_words_that_differ_in_case_or_marks_are_encoded_once(monkeypatch):
    asked = []

    class Memo(packed_ids.WordMemo):
        def __init__(self, make):
            super().__init__(lambda words: asked.extend(words) or make(words))

    monkeypatch.setattr(packed_ids, "WordMemo", Memo)
    ids_of = packed_ids.make_tokenizer(read("word_bpe_49k.json").decode())
    ids_of(*flat(["Cat cat, CAT. cat!?", "cat"]))
    assert sorted(asked) == ["!?", ",", ".", "cat"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_ids_equal_those_of_whole_texts(name):
    """Capitals with accents, special strings, control characters and marks in odd places; made up for the test."""
    content = read(name).decode()
    odd = ["\u0130,", "J\u030c", "J\u030c.", "T\u0308!", "=\u0338", "a=\u0338b", "<|ENDOFTEXT|>", "a<|endoftext|>b,", "it's,",
           "'S", "l'amour", "\x01", "a\x01b", "x1,2.", "\u3164", "\u0939\u093f\u0928\u094d\u0926\u0940,", "\u4f60\u597d\u3002", "\u00a0", "\x85"]
    library = Tokenizer.from_str(content)
    texts = odd if name.startswith("byte") else [*odd, "", " ", " ".join(odd), "\t".join(reversed(odd)), " " + odd[0] + "  "]
    ids, bounds = packed_ids.make_tokenizer(content)(*flat(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("largest", [2, 100, 50_000, 2**40, 2**63])
def test_packing_keeps_ids_of_any_width(largest):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, largest, 5000, dtype=np.uint64)
    ids[rng.random(len(ids)) < 0.2] = 15
    starts = np.arange(0, len(ids), 700)
    words, places = packed_ids.pack(ids, starts)
    assert (packed_ids.unpack(words) == ids).all()
    for k, start in enumerate(starts):
        assert (packed_ids.unpack(words[places[k]:places[k + 1]]) == ids[start:start + 700]).all()


def test_empty_tables(spark, docs):
    none = docs.where("false")
    content = read("byte_bpe_50k.json").decode()
    assert rank_merge.count_tokens(none, read("piece_bpe_32k.model"), ["doc_id"]).count() == 0
    assert prefix_bpe.encode(none, content, ["doc_id"]).count() == 0
    path = run_folder(spark, "test") + "/files"
    packed_ids.write_token_files(none, read("word_bpe_49k.json").decode(), path, "doc_id", 2)
    assert packed_ids.read_token_files(spark, path).count() == 0
