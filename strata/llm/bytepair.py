"""Byte-pair encoding of whole texts, and back.

The encoder is exact without replaying merges. An Aho-Corasick automaton over the vocabulary
finds the longest token at each place of a word; tokens are laid side by side as long as
neighbours are compatible, and the encoder turns to shorter tokens or steps back where not. Two
tokens are compatible if merging their joined text gives these two tokens again; a text split
into pairwise compatible tokens is the one that merging all of it would give. A place that was
given up once is never tried again, so the time is linear in the length of the word.

Decoding looks each token's bytes up in one byte string by a table of offsets.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.recent import Recent

# How texts are cut before tokens are formed; no token crosses a cut.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# How many pieces and how many pairs of tokens an encoder remembers at least.
PIECES_REMEMBERED, PAIRS_REMEMBERED = 1 << 17, 1 << 18


def byte_characters() -> str:
    """The character that stands for each byte in the vocabulary file: printable Latin-1
    characters for themselves, the other bytes from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in shown else next(others)) for b in range(256))


class Codec:
    """Encoder and decoder for one vocabulary file of a byte-level tokenizer."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        vocabulary: dict[str, int] = described["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"])
        self.merge_rank = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in reversed(self.merge_rank)}
        self.character = dict(enumerate(byte_characters()))
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.vocabulary = {t: i for t, i in vocabulary.items() if t not in special}
        self.packed = {t: np.uint32(i).tobytes() for t, i in self.vocabulary.items()}
        self.special = special
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

        self.automaton = ahocorasick.Automaton()
        for token in self.vocabulary:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.vocabulary), default=1)
        self.window = 4 * self.longest
        # The longest token that each token begins with, other than itself.
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.vocabulary), None) for t in self.vocabulary}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.pieces, self.pairs = Recent(PIECES_REMEMBERED), Recent(PAIRS_REMEMBERED)

        byte_of = {c: b for b, c in self.character.items()}
        spelled = {i: bytes(byte_of[c] for c in t) for t, i in self.vocabulary.items()} | {i: t.encode() for t, i in special.items()}
        ordered = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.token_bytes = np.frombuffer(b"".join(ordered), dtype=np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in ordered])))

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at one side of a token (0 left, 1 right) while it is being merged, smallest
        first, each with the rank of the merge that takes it up."""
        known = self.edges.get((token, side))
        if known is None:
            known = []
            if token in self.halves:
                inner = self.edge(self.halves[token][side], side)
                known = [*inner[:-1], (inner[-1][0], self.merge_rank[self.halves[token]])]
            known = self.edges[token, side] = [*known, (token, float("inf"))]
        return known

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two tokens gives the two again.

        It does unless something at the right edge of the left token merges with something at the
        left edge of the right one before their own merges take them up. Of equal merges the
        leftmost goes first.
        """
        known = self.pairs.get((left, right))
        if known is None:
            rank, facing = self.merge_rank.get, self.edge(right, 0)
            known = not any(
                (crossing := rank((a, b))) is not None and crossing < taken_a and crossing <= taken_b
                for a, taken_a in self.edge(left, 1) for b, taken_b in facing
            )
            self.pairs.put((left, right), known)
        return known

    def _ahead(self, word: str, start: int) -> Iterator[tuple[int, str]]:
        """The longest tokens from `start` on, each as the second of a pair. The automaton reads all that
        it is given at every call, so a long word is handed to it in pieces."""
        if len(word) <= self.window:
            return self.automaton.iter_long(word, start)
        return self._in_pieces(word, start)

    def _in_pieces(self, word: str, start: int) -> Iterator[tuple[int, str]]:
        while start < len(word):
            piece = word[start : start + self.window]
            last = len(piece) - self.longest if start + len(piece) < len(word) else len(piece)
            at = 0
            for end, token in self.automaton.iter_long(piece):
                if at > last:  # the piece may end inside a longer token
                    break
                at = end + 1
                yield end, token
            start += at

    def tokens(self, word: str) -> list[str]:
        """The tokens of one word, written in the vocabulary's characters."""
        if word in self.vocabulary:
            return [word]
        laid: list[str] = []
        given_up: set[int] = set()
        at, moved, ahead = 0, False, self._ahead(word, 0)
        token = next(ahead)[1]
        last, known = "", self.pairs.get
        while True:
            end = at + len(token)
            fits = not last or known((last, token))
            if end not in given_up and (self.compatible(last, token) if fits is None else fits):
                laid.append(token)
                last = token
                if end == len(word):
                    return laid
                if moved:
                    ahead, moved = self._ahead(word, end), False
                at, token = end, next(ahead)[1]
                continue
            moved = True
            while (shorter := self.shorter[token]) is None:  # nothing fits here: take the last token back
                given_up.add(at)
                token = laid.pop()
                at -= len(token)
                last = laid[-1] if laid else ""
            token = shorter

    def _ids(self, piece: str) -> bytes:
        word = piece.encode("utf-8").decode("latin-1").translate(self.character)
        return b"".join([self.packed[token] for token in self.tokens(word)])

    def _piece_ids(self, piece: str) -> bytes:
        return self.pieces.find(piece) or self.pieces.put(piece, self._ids(piece))

    def _plain_ids(self, text: str) -> bytes:
        pieces = PIECES.findall(text)
        found = list(map(self.pieces.get, pieces))
        if None in found:
            found = [self._piece_ids(piece) if ids is None else ids for piece, ids in zip(pieces, found)]
        return b"".join(found)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers; none for NULL. A special token's name in
        the text gives that token."""
        text = text or ""
        if self.cut_special and self.cut_special.search(text):
            parts = self.cut_special.split(text)
            ids = b"".join(
                np.uint32(self.special[part]).tobytes() if part in self.special else self._plain_ids(part) for part in parts
            )
        else:
            ids = self._plain_ids(text)
        return np.frombuffer(ids, dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are not UTF-8 become U+FFFD."""
        begins, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        return self.token_bytes[shift + np.arange(len(shift))].tobytes().decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def _codec(path: str) -> Codec:
    return Codec(path)


def encode(docs: DataFrame, tokenizer: str, decoded: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row of `docs`: the token ids of its whole text.

    With `decoded`, a third column of that name holds what the ids decode to, made by the same
    worker, so that one copy of the vocabulary serves both ways.

    tokenizer is the path of a byte-level vocabulary file that every executor can open. NULL and
    empty texts have no ids; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # ids take more room than the text
                part = batch.slice(at, 256)
                ids = [codec.encode(text.as_py()) for text in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32)))
                columns = {"doc_id": part.column(0), "ids": lists}
                if decoded:
                    columns["decoded"] = pa.array([codec.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return rows.mapInArrow(run, schema + ", decoded string" * decoded)


def decode(ids: str | Column, tokenizer: str) -> Column:
    """The text of each list of token ids, special tokens included; NULL for NULL."""

    def run(lists: pd.Series) -> pd.Series:
        codec = _codec(tokenizer)
        return pd.Series([None if i is None else codec.decode(np.asarray(i, dtype=np.int64)) for i in lists], dtype=object)

    return F.pandas_udf(run, "string")(ids)
