"""Toxicity scores from weak supervision.

Words and word beginnings that set toxic texts apart are mined from a labelled
sample; each becomes a lexicon voter, next to voters for shouting and symbol
patterns and the given labels themselves, which are noisy too.  A generative model
estimates how often each voter fires in toxic and in clean texts, and how far
voters repeat each other, without taking any of them as the truth.  Its posterior
labels train a linear classifier, which scores whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hostpulse.llm.ragged import column, slices
from hostpulse.session import ship_code

# Training reads at most so many toxic and so many clean labelled texts, none longer than MAX_CHARS.
TOXIC_DOCS, CLEAN_DOCS, MAX_CHARS = 1500, 3000, 20_000
MAX_CANDIDATES, MAX_UNITS, NEED = 6000, 300, 3
MIN_TOXIC_DOCS, MIN_TOXIC_SHARE = 3, 0.005
# How often a given label is taken to be right.
LABEL_ACCURACY = 0.97
MIN_LOG_ODDS = 2.0
PREFIXES = range(4, 9)
WORD = re.compile(r"\w+")
MEMO_WORDS = 400_000


def units(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return ["=" + word, *(word[:n] for n in PREFIXES if n <= len(word))]


def patterns(text: str) -> list[bool]:
    """Votes of the pattern voters: shouting, exclamation, symbols, one word over and over."""
    words = text.split()
    size = max(1, len(text))
    common = Counter(words).most_common(1)
    return [sum(map(str.isupper, text)) > 0.5 * size, text.count("!") > 0.05 * size,
            sum(map(text.count, "#*$%&@")) > 0.1 * size, bool(common) and common[0][1] > 0.5 * len(words) > 5]


def mine(found: list[set[str]], labels: np.ndarray) -> list[str]:
    """Units that set toxic texts apart, picked greedily.

    Each pick is the unit found in most toxic texts that still hold fewer than
    NEED picked units, less its clean texts.  So a stem stands for all words that begin
    with it, and the lexicon stays short.
    """
    counts = Counter(), Counter()
    for own, label in zip(found, labels):
        counts[label].update(own)
    toxic, clean = (labels == 1).sum() + 1, (labels == 0).sum() + 1
    least = max(MIN_TOXIC_DOCS, MIN_TOXIC_SHARE * toxic)
    odds = {u: np.log((n + 0.1) / toxic) - np.log((counts[0][u] + 0.1) / clean)
            for u, n in counts[1].items() if n >= least}
    strong = sorted((u for u, o in odds.items() if o >= MIN_LOG_ODDS), key=lambda u: (-odds[u] * counts[1][u], u))
    strong = strong[:MAX_CANDIDATES]
    place = {u: k for k, u in enumerate(strong)}
    held = np.zeros(((labels == 1).sum(), len(strong)), dtype=np.float32)
    for row, own in zip(held, (f for f, label in zip(found, labels) if label == 1)):
        row[[place[u] for u in own if u in place]] = 1
    price = np.array([counts[0][u] for u in strong]) * toxic / clean
    need, picked = np.full(len(held), NEED), []
    while len(picked) < min(MAX_UNITS, len(strong)):
        gain = (need > 0).astype(np.float32) @ held - price
        best = int(gain.argmax())
        if gain[best] < least:
            break
        picked.append(strong[best])
        need = need - held[:, best]
        # Longer and shorter forms of a picked unit say the same again.
        same = [k for k, u in enumerate(strong) if u.strip("=").startswith(strong[best].strip("="))]
        price[same] = np.inf
    return picked


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of the positive class for each row of votes.

    ``given`` holds the labels, one more voter whose accuracy is set.  Every round re-estimates each voter's rate of
    firing in both classes, and the correlation between voters that the classes do
    not explain; voters that repeat each other share one vote.
    """
    votes, share = votes.astype(float), np.clip(given.mean(), 1e-3, 1 - 1e-3)
    known = np.log(share / (1 - share)) + (2 * given - 1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    posterior = 1 / (1 + np.exp(-known))
    for _ in range(rounds):
        high = (posterior @ votes + 0.5) / (posterior.sum() + 1)
        low = ((1 - posterior) @ votes + 0.05) / ((1 - posterior).sum() + 1)
        rest = votes - np.outer(posterior, high) - np.outer(1 - posterior, low)
        scale = np.sqrt((rest * rest).sum(axis=0)) + 1e-9
        together = rest.T @ rest / np.outer(scale, scale)
        np.fill_diagonal(together, 0)
        weight = 1 / (1 + np.where(together > 0.1, together, 0).sum(axis=0))
        odds = known + votes @ (np.log(high / low) * weight)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


@dataclass
class Scorer:
    """A linear classifier over the mined units a text contains."""

    weights: dict[str, float]
    bias: float

    def word(self, word: str) -> tuple[str, ...]:
        return tuple(u for u in units(word) if u in self.weights)


def train(texts: list[str], labels: list[int]) -> Scorer:
    """Fit the label model and, on its posteriors, the classifier."""
    truth = np.array(labels, dtype=int)
    if len(set(labels)) < 2:
        return Scorer({}, 4.0 if labels and labels[0] else -4.0)
    split = [set(WORD.findall(t.lower())) for t in texts]
    # Texts share the strings of their common words.
    shared = {w: units(w) for w in set().union(*split)}
    found = [set().union(*(shared[w] for w in words)) for words in split]
    lexicon = mine(found, truth)
    place = {u: k for k, u in enumerate(lexicon)}
    features = np.zeros((len(texts), len(lexicon)), dtype=np.float32)
    for row, own in zip(features, found):
        row[[place[u] for u in own if u in place]] = 1
    votes = np.column_stack([features, np.array([patterns(t) for t in texts])])
    posterior = label_model(votes, truth)
    # Ridge logistic regression on the posteriors by Newton's steps.
    inputs = np.column_stack([features, np.ones(len(texts))]).astype(float)
    ridge = np.append(np.full(len(lexicon), 0.5), 1e-3)
    weights = np.zeros(len(ridge))
    for _ in range(15):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (guess - posterior) + ridge * weights
        bend = (inputs * (guess * (1 - guess) + 1e-6)[:, None]).T @ inputs + np.diag(ridge)
        weights = weights - np.linalg.solve(bend, slope)
    return Scorer(dict(zip(lexicon, weights[:-1].tolist())), float(weights[-1]))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Scorer:
    """Train on a bounded sample of labelled rows, chosen by a hash of the key.

    At most 1,500 toxic and 3,000 clean texts of up to 20,000 characters come to
    the driver.  With labels of one kind only, every text gets the same score.
    """
    chosen = None
    for value, most in ((1, TOXIC_DOCS), (0, CLEAN_DOCS)):
        part = (labels.where((F.col(label) == value) & F.col(key).isNotNull()).select(key, F.col(label).alias("__label"))
                .distinct().orderBy(F.xxhash64(key), key).limit(most))
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.select(key, F.col(text).alias("__text")).where(F.length("__text").between(1, MAX_CHARS))
            .join(F.broadcast(chosen), key).orderBy(F.xxhash64(key), key, "__text").limit(TOXIC_DOCS + CLEAN_DOCS).collect())
    return train([r["__text"] for r in rows], [int(r["__label"]) for r in rows])


def make_scorer(scorer: Scorer) -> callable:

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            _, offsets = column(batch, batch.schema.names[0])
            for low, high in slices(offsets):
                part = batch.slice(low, high - low)
                split = [set(WORD.findall((t or "").lower())) for t in part.column(0).to_pylist()]
                if len(memo) > MEMO_WORDS:
                    memo.clear()
                for word in set().union(*split).difference(memo):
                    memo[word] = scorer.word(word)
                odds = [scorer.bias + sum(map(scorer.weights.__getitem__, set().union(*map(memo.__getitem__, words))))
                        for words in split]
                score = 1 / (1 + np.exp(-np.clip(np.array(odds, dtype=float), -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(score)],
                                                 names=[*part.schema.names[1:], "score"])

    return run


def score(docs: DataFrame, scorer: Scorer, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with the toxicity score (0 to 1) of each whole text.

    Null and empty texts hold nothing toxic and get the score of a text without
    any mined word.  Rows keep their number, whatever their keys.
    """
    ship_code()
    rows = docs.select(F.col(text).alias("__text"), *keys)
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
    return rows.mapInArrow(make_scorer(scorer),
                           ", ".join([*schema, "score double"]))
