"""Token counts of a SentencePiece BPE model by rank-synchronous merging.

New pre-tokens are laid end to end in numpy arrays, one array element per
symbol.  Each round finds every sequence's best-ranked adjacent pair and applies
it in all sequences at once.  What survives are the tokens.  Counts of short
pre-tokens are remembered, so that a word costs merging work only when a worker
first meets it.  Long pre-tokens, such as text without spaces, wait in a queue of
ranks instead, so that a round costs what it merges.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from hostpulse.llm.ragged import WordMemo, worker_memo
from hostpulse.session import ship_code

# A run of spaces belongs to the word after it; no piece has a space after another character.
PRE_TOKEN = re.compile(r" *[^ ]+| +")
NEVER = np.int32(2**31 - 1)
# Longer pre-tokens take rounds that touch only the pairs to merge, not all symbols.
LONG = 256


class PairTable:
    """Merges of a piece model: which two symbols join, into what and how early."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = {}
        for i in range(processor.get_piece_size()):
            if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)):
                pieces[processor.id_to_piece(i).replace("▁", " ")] = processor.get_score(i)
        if any(" " in p.lstrip(" ") for p in pieces):
            raise ValueError("the model has pieces that cross a space")
        if processor.normalize("Åﬁ  x ").replace("▁", " ").strip(" ") != "Åﬁ  x":
            raise ValueError("the model normalises its text; only identity models are counted")
        letters = sorted({c for p in pieces for c in p} - pieces.keys())
        self.symbols = {p: i for i, p in enumerate([*pieces, *letters])}
        # Four more symbols stand for unknown characters of one to four bytes, which never merge.
        self.unknown = len(self.symbols)
        self.weights = np.ones(self.unknown + 4, dtype=np.int64)
        self.weights[len(pieces):self.unknown] = [len(c.encode()) for c in letters]
        self.weights[self.unknown:] = [1, 2, 3, 4]
        order = {s: r for r, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        keys, merged, ranks = [], [], []
        early = {}
        for piece, score in pieces.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    merged.append(self.symbols[piece])
                    ranks.append(order[score])
                    for part in (left, right):
                        early[part] = min(early.get(part, NEVER), order[score])
        sort = np.argsort(np.array(keys, dtype=np.int64))
        self.keys = np.array(keys, dtype=np.int64)[sort]
        self.merged = np.array(merged, dtype=np.int32)[sort]
        self.ranks = np.array(ranks, dtype=np.int32)[sort]
        # A merge whose result can join at the same or a better rank goes one at a time.
        own = {s: order[pieces[p]] for p, s in self.symbols.items() if p in pieces}
        lone = np.zeros(self.unknown + 4, dtype=bool)
        lone[[s for s, r in own.items() if early.get(s, NEVER) <= r]] = True
        self.alone = lone[self.merged]

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the merge table, or -1."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, at, -1)

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Tokens of each pre-token."""
        lengths = np.array([len(p) for p in pre_tokens], dtype=np.int64)
        known, unknown = self.symbols, self.unknown
        symbols = np.array([s if (s := known.get(c)) is not None else unknown + len(c.encode()) - 1
                            for p in pre_tokens for c in p], dtype=np.int32)
        owner = np.repeat(np.arange(len(pre_tokens)), lengths)
        long = (lengths > LONG)[owner]
        return (self.count_in_rounds(symbols[~long], owner[~long], len(pre_tokens))
                + self.count_by_queue(symbols[long], owner[long], len(pre_tokens)))

    def count_in_rounds(self, symbols: np.ndarray, owner: np.ndarray, sequences: int) -> np.ndarray:
        """Tokens of each sequence; every round merges the best pair of each and looks at all symbols."""
        out = np.zeros(sequences, dtype=np.int64)
        while len(symbols):
            row = np.full(len(symbols), -1)
            row[:-1] = self.pairs(symbols[:-1], symbols[1:])
            row[:-1][owner[:-1] != owner[1:]] = -1
            rank = np.where(row >= 0, self.ranks[row], NEVER)
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = best < NEVER
            if not live.all():
                out += np.bincount(owner[~live], self.weights[symbols[~live]], len(out)).astype(np.int64)
                symbols, owner, row, rank, best = (x[live] for x in (symbols, owner, row, rank, best))
                if not len(symbols):
                    break
            hit = rank == best
            # Of overlapping pairs, as in "aaa", the first, third, ... of a run merge.
            places = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.concatenate(([False], hit[:-1])), places, 0))
            first = np.concatenate(([True], owner[1:] != owner[:-1]))
            seen = np.cumsum(hit)
            ordinal = seen - np.maximum.accumulate(np.where(first, seen - hit, 0))
            single = np.zeros(len(out), dtype=bool)
            single[owner[hit & self.alone[row]]] = True
            hit &= np.where(single[owner], ordinal == 1, (places - run) % 2 == 0)
            symbols[hit] = self.merged[row[hit]]
            stay = ~np.concatenate(([False], hit[:-1]))
            symbols, owner = symbols[stay], owner[stay]
        return out

    def count_by_queue(self, symbols: np.ndarray, owner: np.ndarray, sequences: int) -> np.ndarray:
        """Tokens of each sequence; every round merges the pairs of one rank, wherever they are.

        Symbols are linked to their neighbours, and each pair waits under its rank for its
        round.  A pair that a merge has broken up meanwhile is passed over.
        """
        end = len(symbols)
        following, before = np.arange(1, end + 1), np.arange(-1, end - 1)
        edge = np.flatnonzero(owner[1:] != owner[:-1]) + 1
        following[edge - 1], before[edge] = end, -1
        alive = np.ones(end, dtype=bool)
        waiting, queue = {}, []

        def wait(places: np.ndarray) -> None:
            places = places[following[places] < end]
            row = self.pairs(symbols[places], symbols[following[places]])
            places, rank = places[row >= 0], self.ranks[row[row >= 0]]
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, part in zip(rank[cuts].tolist(), np.split(places, cuts[1:])):
                if r not in waiting:
                    waiting[r] = []
                    heapq.heappush(queue, r)
                waiting[r].append(part)

        wait(np.arange(end))
        while queue:
            best = heapq.heappop(queue)
            at = np.unique(np.concatenate(waiting.pop(best)))
            at = at[alive[at] & (following[at] < end)]
            row = self.pairs(symbols[at], symbols[following[at]])
            fits = (row >= 0) & (self.ranks[row] == best)
            at, row = at[fits], row[fits]
            if not len(at):
                continue
            # Of overlapping pairs, as in "aaa", the first, third, ... of a run merge.
            places = np.arange(len(at))
            new_run = np.concatenate(([True], following[at[:-1]] != at[1:]))
            chosen = (places - np.maximum.accumulate(np.where(new_run, places, 0))) % 2 == 0
            at, row, rest = at[chosen], row[chosen], at[:0]
            gone, joined = following[at], self.merged[row]
            if self.alone[row].any():
                early = self.first_of_all(symbols, before[at], joined, following[gone], gone, best)
                seen = np.cumsum(early) - early
                first = np.concatenate(([True], owner[at[1:]] != owner[at[:-1]]))
                now = seen == np.maximum.accumulate(np.where(first, seen, 0))
                rest, at, gone, joined = at[~now], at[now], gone[now], joined[now]
            symbols[at] = joined
            alive[gone] = False
            after = following[gone]
            following[at] = after
            inner = after < end
            before[after[inner]] = at[inner]
            left = before[at]
            wait(np.unique(np.concatenate((at, left[left >= 0], rest))))
        return np.bincount(owner[alive], self.weights[symbols[alive]], sequences).astype(np.int64)

    def first_of_all(self, symbols: np.ndarray, left: np.ndarray, joined: np.ndarray, right: np.ndarray,
                     gone: np.ndarray, best: int) -> np.ndarray:
        """Which merges, made from left to right, give a pair that goes before the remaining merges."""
        beside = symbols[left]
        touching = np.concatenate(([False], left[1:] == gone[:-1]))
        beside[touching] = joined[:-1][touching[1:]]
        last = len(symbols) - 1
        early = np.zeros(len(joined), dtype=bool)
        for there, one, other in ((left >= 0, beside, joined), (right <= last, joined, symbols[np.minimum(right, last)])):
            row = self.pairs(one, other)
            early |= there & (row >= 0) & (self.ranks[row] <= best)
        return early


def make_counter(model) -> callable:
    """Spark function that adds token counts to batches of (.., text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = worker_memo("rank_merge " + hashlib.sha256(model.value).hexdigest())
        if "table" not in memo:
            memo["table"] = PairTable(model.value)
            memo["words"] = WordMemo(lambda new: memo["table"].count(new).tolist())
        for batch in batches:
            texts = batch.column(0)
            tokens = np.zeros(len(texts), dtype=np.int64)
            sizes = np.zeros(len(texts), dtype=np.int64)
            for low in range(0, len(texts), 256):
                part = [t or "" for t in texts.slice(low, 256).to_pylist()]
                sizes[low:low + len(part)] = [len(t.encode()) for t in part]
                split = [PRE_TOKEN.findall(" " + t.replace("▁", " ")) if t else [] for t in part]
                counts = memo["words"].look_up(split)
                tokens[low:low + len(part)] = [sum(map(counts.__getitem__, words)) for words in split]
            columns = [*batch.columns[1:], pa.array(sizes), pa.array(tokens)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[1:], "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model: bytes, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with the UTF-8 size (n_bytes) and token count (n_tokens) of each whole text.

    ``model`` is the content of a SentencePiece BPE model with identity
    normalisation.  Counts are those of its encoder without start, end or other
    added tokens.  A null or empty text has 0 tokens.  Rows are neither merged nor
    dropped, whatever their keys; other columns are left out.
    """
    ship_code()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(text).alias("__text"), *keys)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(make_counter(shared), f"{schema}, n_bytes long, n_tokens long")
