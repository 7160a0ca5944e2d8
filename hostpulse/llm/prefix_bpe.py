"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a pre-token ends in exactly one token.  An
automaton over the vocabulary finds the tokens that end at a position, and a
pair test tells which of them may follow the encoding of what stands before.
The last tokens form back-pointers, and following them from the end gives the ids.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from hostpulse.llm.ragged import column, counts_to_offsets, hand_back_memory, slices, worker_memo
from hostpulse.session import ship_code

PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MEMO_WORDS = 150_000
MEMO_LENGTH = 40
MEMO_PAIRS = 200_000
DOUBLE_SPACE = regex.compile(r"\s\s")
ENDLESS = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class PrefixEncoder:
    """A byte-level BPE vocabulary read from the JSON of the tokenizers library."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        pre = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
            raise ValueError("only byte-level models without normaliser or prefix space are supported")
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.pieces = {i: bytes(letters[c] for c in s) for s, i in vocab.items() if s not in self.special}
        self.merges, self.parts = {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            made = vocab[left + right]
            self.merges[vocab[left], vocab[right]] = rank
            self.parts.setdefault(made, (rank, vocab[left], vocab[right]))
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            self.automaton.add_word(piece.decode("latin-1"), (len(piece), i))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether encoding the bytes of both tokens together gives just these two.

        Undo their merges from the latest to the earliest.  At each moment one
        symbol of each side touches the border; the pair is broken if those two
        would have merged before either was used up on its own side.
        """
        merges, parts = self.merges, self.parts
        left_until = right_until = ENDLESS
        while True:
            rank = merges.get((left, right))
            # At equal rank the pair further left merges first.
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            a, b = parts.get(left), parts.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                left_until, left = a[0], a[2]
            else:
                right_until, right = b[0], b[1]

    def encode_piece(self, word: bytes) -> list[int]:
        """Ids of one pre-token."""
        size, fits = len(word), self.fits
        last = [0] * (size + 1)
        length = [0] * (size + 1)
        done = 0
        for end, (n, token) in self.automaton.iter(word.decode("latin-1")):
            end += 1
            if end == done:
                continue
            start = end - n
            if start:
                key = last[start] << 20 | token
                good = fits.get(key)
                if good is None:
                    good = fits[key] = self.compatible(last[start], token)
                if not good:
                    continue
            last[end], length[end], done = token, n, end
        out = []
        while size:
            out.append(last[size])
            size -= length[size]
        return out[::-1]



class Memo(dict):
    """Remembers the ids of short strings and works out the rest when asked.

    ``trim`` sets a full memory aside; what is asked for again moves back, so
    frequent words are never worked out twice.
    """

    def __init__(self, make):
        super().__init__()
        self.make, self.aside = make, {}

    def __missing__(self, key: str) -> bytes:
        value = self.aside.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= MEMO_LENGTH:
            self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > MEMO_WORDS:
            self.aside = dict(self)
            self.clear()


class TextEncoder:
    """Encodes whole texts, with memory for pre-tokens and for words between single spaces."""

    def __init__(self, content: str):
        self.bpe = bpe = PrefixEncoder(content)
        self.pieces = bpe.pieces | {i: s.encode() for s, i in bpe.special.items()}
        self.pre_tokens = Memo(lambda w: array("i", bpe.encode_piece(w.encode())).tobytes())
        self.plain = Memo(self.encode_plain)
        self.spaced = Memo(lambda w: self.encode_plain(" " + w))

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.pre_tokens.__getitem__, PRE_TOKEN.findall(text)))

    def encode(self, text: str) -> bytes:
        """All ids as 32-bit integers; special strings become their own ids."""
        out = []
        for k, part in enumerate(self.bpe.split.split(text) if self.bpe.split else [text]):
            if k % 2:
                out.append(np.int32(self.bpe.special[part]).tobytes())
            elif DOUBLE_SPACE.search(part):
                out.append(self.encode_plain(part))
            elif part:
                # No white space is next to another, so every pre-token lies within a line and a word.
                for n, line in enumerate(part.split("\n")):
                    if n:
                        out.append(self.plain["\n"])
                    first, *rest = line.split(" ")
                    if first:
                        out.append(self.plain[first])
                    out.extend(map(self.spaced.__getitem__, rest))
        for memo in (self.pre_tokens, self.plain, self.spaced):
            memo.trim()
        if len(self.bpe.fits) > MEMO_PAIRS:
            self.bpe.fits.clear()
        return b"".join(out)


def make_encoder(content, check: bool) -> callable:

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hand_back_memory()
        memo = worker_memo("prefix_bpe " + hashlib.sha256(content.value.encode()).hexdigest())
        encoder = memo.get("encoder") or memo.setdefault("encoder", TextEncoder(content.value))
        for batch in batches:
            _, offsets = column(batch, batch.schema.names[0])
            for low, high in slices(offsets):
                part = batch.slice(low, high - low)
                texts = part.column(0).to_pylist()
                coded = [encoder.encode(t or "") for t in texts]
                bounds = counts_to_offsets(np.array([len(c) // 4 for c in coded]))
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(coded), np.int32)))
                made = {"ids": ids}
                if check:
                    made["exact"] = pa.array([b"".join(map(encoder.pieces.__getitem__, np.frombuffer(c, np.int32).tolist()))
                                              == (t or "").encode() for c, t in zip(coded, texts)])
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made.values()], names=[*part.schema.names[1:], *made])

    return run


def make_decoder(content) -> callable:

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, letters = json.loads(content.value), byte_letters()
        pieces = {i: bytes(letters[c] for c in s) for s, i in spec["model"]["vocab"].items()}
        pieces |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                texts = [b"".join(map(pieces.__getitem__, ids.values.to_numpy().tolist() if ids.is_valid else ()))
                         .decode("utf-8", "replace") for ids in part.column(0)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(texts, pa.string())],
                                                 names=[*part.schema.names[1:], "decoded"])

    return run


def _schema(rows: DataFrame, *more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]), *more])


def encode(docs: DataFrame, tokenizer: str, keys: list[str], text: str = "text", check: bool = False) -> DataFrame:
    """``keys`` with the token ids (``ids``, array of int) of each whole text.

    With ``check`` the ids are decoded again on the spot, and ``exact`` tells whether they
    give the text.

    ``tokenizer`` is the JSON content of a byte-level BPE tokenizer.  Special
    strings inside a text become their ids; nothing is added, cut or padded.  A
    null or empty text has no ids.  Rows keep their number, whatever their keys.
    """
    ship_code()
    rows = docs.select(F.col(text).alias("__text"), *keys)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    more = ["ids array<int>", *(["exact boolean"] if check else [])]
    return rows.mapInArrow(make_encoder(shared, check), _schema(rows, *more))


def decode(coded: DataFrame, tokenizer: str, keys: list[str], ids: str = "ids") -> DataFrame:
    """``keys`` with the text (``decoded``) of each row's ids, special tokens included.

    Bytes that are not valid UTF-8 become replacement characters; null ids give
    an empty text.  An id outside the vocabulary is an error.
    """
    ship_code()
    rows = coded.select(F.col(ids).alias("__ids"), *keys)
    shared = coded.sparkSession.sparkContext.broadcast(tokenizer)
    return rows.mapInArrow(make_decoder(shared), _schema(rows, "decoded string"))
