"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``.  All stages but the last keep
the columns of ``documents``, and any others, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hostpulse.llm import byte_cnn, group_join, jobs, prefix_bpe, source_mix, suffix_dedup
from hostpulse.session import run_folder

# How far a text's mean probability must lie between pure chance and certainty.
LEAST_LEAD = 0.15


def with_row(docs: DataFrame) -> DataFrame:
    """What the stages work on, and the whole row beside it, so that no other column can clash."""
    return docs.select("doc_id", "text", "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("__row"))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in a known language; the given labels train the network.

    Without any labelled document nothing can be told, so all with a letter stay.
    """
    net = byte_cnn.fit(docs, order=F.col("doc_id"))
    if not net.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = byte_cnn.predict(with_row(docs), net, ["__row"])
    chance = 1 / len(net.labels)
    sure = F.col("score") >= chance + LEAST_LEAD * (1 - chance)
    return named.where((F.col("lang_pred") != byte_cnn.UNKNOWN) & sure).select("__row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return group_join.one_of_each(with_row(docs), "doc_id").select("__row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds; documents stay."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_chars")))
    cut = suffix_dedup.remove_repeats(docs.select("doc_id", "text", others.alias("__row")), "doc_id", ["__row"], characters=True)
    text = F.col("kept").cast("string")
    return cut.select("__row.*", text.alias("text"), F.length(text).cast("long").alias("n_chars")).select(
        *(F.col(f"`{c}`") for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until sources have their target shares."""
    mixed = source_mix.mix(with_row(docs), "doc_id", jobs.SOURCE_WEIGHTS, jobs.MOST_REPEATS)
    return source_mix.repeat(mixed).select("__row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    tokenizer = jobs.tokenizer_file("byte_bpe_50k.json").decode()
    coded = prefix_bpe.encode(docs, tokenizer, ["doc_id", "source"], check=True)
    return coded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids",
                        F.col("exact").alias("round_trip"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, out = jobs.documents(spark, folder), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
