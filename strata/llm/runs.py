"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run with period q is a stretch in which words q apart are identical and which cannot be
extended; q is its smallest period. Runs of at least four repetitions are found on a harmonic
grid: such a run holds four neighbouring multiples of q, so for each q only every q-th word is
compared with the next. Where three comparisons in a row succeed, longest common extensions in
both directions give the run's exact ends. They are answered by a grammar (`recompression`).

Texts are independent of each other: nothing is shuffled, and a task holds a few of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress as chosen

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.recompression import common_extension, compress

# A run on the grid of its period is sure to be found from four repetitions on.
REPEATS = 4
SLICE_BYTES = 4 << 20


def _grid(codes: np.ndarray, periods: range) -> Iterator[tuple[np.ndarray, int]]:
    """(positions, q) where the words at a multiple of q and at the next three are equal."""
    for q in periods:
        every = codes[::q]
        same = every[1:] == every[:-1]
        hits = np.flatnonzero(same[2:] & same[1:-1] & same[:-2])
        if len(hits):
            yield hits * q, q


def _with_ends(texts: list[np.ndarray]) -> np.ndarray:
    """One sequence of all texts, each between two symbols that occur nowhere else."""
    above = max((int(t.max()) + 1 for t in texts if len(t)), default=0)
    out = np.empty(sum(map(len, texts)) + len(texts) + 1, dtype=np.int64)
    at = 0
    for i, text in enumerate(texts):
        out[at], out[at + 1 : at + 1 + len(text)] = above + i, text
        at += 1 + len(text)
    out[at] = above + len(texts)
    return out


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given stretches."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def find_runs(texts: list[np.ndarray], least_length: int = 6) -> list[np.ndarray]:
    """The runs of each text, given as whole numbers that are equal for equal words: rows of
    (start, length, period), ordered by start, then period."""
    longest = max(map(len, texts), default=0)
    none = np.zeros((0, 3), dtype=np.int64)
    out = [none] * len(texts)
    # Most texts have no candidate at all and need no grammar.
    joined = _with_ends(texts).astype(np.int32)
    owner = np.repeat(np.arange(len(texts) + 1), [*(len(t) + 1 for t in texts), 1])
    repetitive = np.zeros(len(texts) + 1, dtype=bool)
    for hits, _ in _grid(joined, range(1, longest // REPEATS + 1)):
        repetitive[owner[hits]] = True
    repetitive = np.flatnonzero(repetitive)
    if not len(repetitive):
        return out

    codes = _with_ends([texts[i] for i in repetitive])
    forward = compress(codes)
    backward = [level.mirrored() for level in forward]
    last = len(codes) - 1
    found = none
    until, step = np.zeros(len(codes), np.int64), np.ones(len(codes), np.int64)
    low, longest = 1, max(len(texts[i]) for i in repetitive)
    while low <= longest // REPEATS:
        grid = list(_grid(codes, range(low, min(2 * low, longest // REPEATS + 1))))
        low *= 2
        if not grid:
            continue
        at = np.concatenate([hits for hits, _ in grid])
        q = np.repeat([q for _, q in grid], [len(hits) for hits, _ in grid])
        # Inside a run, multiples of its period lead to the same run again.
        new = (until[at] < at + 2 * q) | (q % step[at] != 0)
        at, q = at[new], q[new]
        starts = at - common_extension(backward, last - at + 1, last - at - q + 1)
        ends = at + q + common_extension(forward, at, at + q)
        fits = ends - starts >= np.maximum(least_length, REPEATS * q)
        runs = np.stack([starts, ends - starts, q], axis=1)[fits]
        runs = np.concatenate([found, runs])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        found = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]  # the smallest period of each stretch
        inside = _spread(found[:, 0], found[:, 1])
        until[inside], step[inside] = np.repeat(found[:, 0] + found[:, 1], found[:, 1]), np.repeat(found[:, 2], found[:, 1])
    bounds = np.cumsum([0, *(len(texts[i]) + 1 for i in repetitive)])
    place = np.searchsorted(bounds, found[:, 0]) - 1
    for k, i in enumerate(repetitive):
        own = found[place == k]
        out[i] = np.column_stack([own[:, 0] - bounds[k] - 1, own[:, 1:]])[np.lexsort((own[:, 2], own[:, 0]))]
    return out


def _coded(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Each text's words as whole numbers that are equal for equal words."""
    codes = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
    return np.split(codes, np.cumsum([len(words) for words in texts])[:-1])


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
    """The ids and words of a few rows at a time, by the size of their texts."""
    first, held, words = 0, 0, []
    for row, text in enumerate(batch.column(1).cast(pa.binary())):
        raw = text.as_py() or b""
        held += len(raw)
        words.append(raw.split())
        if held >= SLICE_BYTES:
            yield batch.column(0)[first : row + 1], words
            first, held, words = row + 1, 0, []
    if words:
        yield batch.column(0)[first:], words


def collapse_runs(docs: DataFrame, least_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, kept) for every row of `docs`.

    runs lists (start, length, period), counted in words from 0, of every run of at least
    `least_length` words and four repetitions, by start, then period. kept is the text without
    what any run repeats: of each run its first `period` words stay, unless another run repeats
    them. Words are what stands between ASCII white space; kept joins them by single spaces.

    A NULL or empty text has no runs and an empty kept. Ids may be NULL or repeated; other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _slices(batch):
                found = find_runs(_coded(texts), least_length)
                kept = []
                for words, runs in zip(texts, found):
                    if len(runs):
                        stay = np.ones(len(words), dtype=bool)
                        stay[_spread(runs[:, 0] + runs[:, 2], runs[:, 1] - runs[:, 2])] = False
                        words = chosen(words, stay.tolist())
                    kept.append(b" ".join(words))
                all_runs = np.concatenate(found)
                offsets = np.concatenate(([0], np.cumsum([len(runs) for runs in found]))).astype(np.int32)
                parts = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in all_runs.T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.ListArray.from_arrays(pa.array(offsets), parts), pa.array(kept, pa.binary()).cast(pa.string(), safe=False)],
                    ["doc_id", "runs", "kept"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, kept string")
