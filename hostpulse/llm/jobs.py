"""The operators over a folder of corpus tables: functions of (spark, folder).

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id,
embedding).  Every job reads whole tables and whole texts.  Tokenizer files are
looked up in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hostpulse.llm import (byte_cnn, exact_topk, fill_middle, fm_index, group_join, packed_ids, prefix_bpe,
                           rank_merge, repetition, source_mix, suffix_dedup, weak_toxicity)
from hostpulse.session import run_folder

SOURCE_WEIGHTS = [1, 2, 3]
MOST_REPEATS = 3
END_ID = 2
TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(key: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token files, read them back and state each one's place and checksum."""
    path = f"{run_folder(spark, 'tokens')}/files"
    packed_ids.write_token_files(documents(spark, folder), tokenizer_file("word_bpe_49k.json").decode(), path,
                                 "doc_id", END_ID)
    return packed_ids.read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return exact_topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    coded = prefix_bpe.encode(documents(spark, folder), tokenizer, ["doc_id"])
    digests = coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                           F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"))
    decoded = prefix_bpe.decode(digests, tokenizer, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, coverages and the verdict for every document."""
    return repetition.repetition_rules(documents(spark, folder), ["doc_id"])


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them never enters training."""
    docs = documents(spark, folder).withColumn("held_out", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)))
    net = byte_cnn.fit(docs.where("not held_out"), order=F.col("doc_id"))
    return byte_cnn.predict(docs, net, ["doc_id", "held_out"])


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with sources weighing 1, 2 and 3 in turn takes."""
    mixed = source_mix.mix(documents(spark, folder), "doc_id", SOURCE_WEIGHTS, MOST_REPEATS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    counted = rank_merge.count_tokens(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 50 bytes from earlier ones are cut."""
    cut = suffix_dedup.remove_repeats(documents(spark, folder), "doc_id")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the labels never enters training."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = documents(spark, folder).withColumn("held_out", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)))
    scorer = weak_toxicity.fit(docs.where("not held_out"), labels.where(fold("doc_id", 5) != 0))
    return weak_toxicity.score(docs, scorer, ["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 per cent or more."""
    return group_join.near_duplicates(documents(spark, folder), "doc_id", size=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut at two line ends and put in an order with the middle last, as digests."""
    docs = documents(spark, folder).select("doc_id", "text")
    made = fill_middle.fill_in_middle(docs, "doc_id").withColumn(
        "restored", fill_middle.restored(F.col("output"), F.col("form")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))


def without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once runs of 13 words from earlier ones are cut."""
    cut = fm_index.remove_repeated_windows(documents(spark, folder), "doc_id")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
