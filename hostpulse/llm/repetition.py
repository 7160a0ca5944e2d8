"""Repetition rules: how much of a text lies inside repeated word runs and lines.

Hashes of all word runs of several lengths are rolled over whole slices of the
corpus in numpy.  Runs found twice in one text mark their words, and the marked
characters over all characters is the coverage a rule limits.  Shorter phrases
repeat in good prose too, so there only the one that takes most of a text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hostpulse.llm.ragged import BASE, chunks, gram_hashes, mix, span_hashes, words
from hostpulse.session import ship_code

# Largest share of a text's word characters inside runs of so many words that occur more than once.
GRAM_LIMITS = {5: 0.18, 7: 0.15, 10: 0.10}
# Largest share that the occurrences of a single phrase of so many words take.
PHRASE_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
# A phrase is repetition from so many occurrences on; short clean texts hold some twice.
PHRASE_TIMES = 3
LINE_LIMIT = 0.20
MIN_WORDS = 10
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# The measured shares, each with the most that a kept text may have.
SHARES = ({"dup_line_share": LINE_LIMIT} | {f"dup_{n}gram_share": limit for n, limit in GRAM_LIMITS.items()}
          | {f"top_{n}gram_share": limit for n, limit in PHRASE_LIMITS.items()})


def repeated(codes: np.ndarray, owner: np.ndarray, first_too: bool) -> np.ndarray:
    """Mask of the codes that occur more than once in one text."""
    keys = mix(codes + owner.astype(np.uint64) * BASE)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(codes), dtype=bool)
    out[order[1:][same]] = True
    if first_too:
        out[order[:-1][same]] = True
    return out


def covered(codes: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Mask of the words inside runs of ``size`` words that their text holds twice or more."""
    grams = gram_hashes(codes, size)
    starts = np.flatnonzero(owner[:len(grams)] == owner[size - 1:]) if len(grams) else np.zeros(0, int)
    starts = starts[repeated(grams[starts], owner[starts], True)]
    depth = np.zeros(len(codes) + 1, dtype=np.int64)
    depth[starts] += 1
    depth[starts + size] -= 1
    return np.cumsum(depth[:-1]) > 0


def phrase_share(codes: np.ndarray, owner: np.ndarray, running: np.ndarray, size: int, rows: int) -> np.ndarray:
    """Most characters that the occurrences of one phrase of ``size`` words take in each text."""
    most = np.zeros(rows, dtype=np.int64)
    grams = gram_hashes(codes, size)
    starts = np.flatnonzero(owner[:len(grams)] == owner[size - 1:]) if len(grams) else np.zeros(0, int)
    keys = mix(grams[starts] + owner[starts].astype(np.uint64) * BASE)
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1]))) if len(keys) else order
    times = np.diff(np.append(first, len(keys)))
    often = times >= PHRASE_TIMES
    at = starts[order[first[often]]]
    np.maximum.at(most, owner[at], times[often] * (running[at + size] - running[at]))
    return most


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and coverages of each text."""
    rows = len(offsets) - 1
    starts, ends, owner = words(data, offsets)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = points[ends] - points[starts]
    codes = span_hashes(data, starts, ends)

    def total(where: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(where, values, rows).astype(np.int64)

    breaks = np.flatnonzero(data == 10)
    opens = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    opens = opens[opens < len(data)] if len(data) else opens[:0]
    text = np.searchsorted(offsets, opens, side="right") - 1
    closes = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, opens)], offsets[text + 1])
    solid = np.searchsorted(starts, closes) > np.searchsorted(starts, opens)
    opens, closes, text = opens[solid], closes[solid], text[solid]
    copies = repeated(span_hashes(data, opens, closes), text, False)
    word_chars = total(owner, chars)
    symbols = np.concatenate(([0], np.cumsum(SYMBOLS[data])))
    out = {"n_words": total(owner), "word_chars": word_chars,
           "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]], "n_dup_lines": total(text[copies])}
    running = np.concatenate(([0], np.cumsum(chars)))
    line_chars = running[np.searchsorted(starts, closes)] - running[np.searchsorted(starts, opens)]
    most = np.maximum(word_chars, 1)
    out["dup_line_share"] = total(text[copies], line_chars[copies]) / most
    for size in GRAM_LIMITS:
        mask = covered(codes, owner, size)
        out[f"dup_{size}gram_share"] = total(owner[mask], chars[mask]) / most
        if size == 5:
            out["n_repeat_words"] = total(owner[mask])
    for size in PHRASE_LIMITS:
        out[f"top_{size}gram_share"] = np.minimum(phrase_share(codes, owner, running, size, rows) / most, 1)
    return out


def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in chunks(batch, batch.schema.names[0]):
            found = measure(data, offsets)
            keys = batch.slice(low, high - low)
            shares = [found[c] for c in SHARES]
            yield pa.RecordBatch.from_arrays(
                [*keys.columns[1:], *(pa.array(found[c]) for c in COLUMNS), *map(pa.array, shares)],
                names=[*keys.schema.names[1:], *COLUMNS, *SHARES])


def repetition_rules(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with counts, coverages, base_failed and kept for each whole text.

    Words are runs without ASCII white space.  ``base_failed`` is true for fewer
    than 10 words or over a fifth of the words in repeated five-word runs; ``kept``
    also needs every share in ``SHARES`` within its limit.  Null and empty texts have no
    words, so they fail.  Rows keep their number, whatever their keys.
    """
    ship_code()
    rows = docs.select(F.col(text).alias("__text"), *keys)
    schema = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]),
              *(f"{c} long" for c in COLUMNS), *(f"{c} double" for c in SHARES)]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = F.lit(True)
    for name, limit in SHARES.items():
        within = within & (F.col(name) <= limit)
    return (rows.mapInArrow(run, ", ".join(schema)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & within))
