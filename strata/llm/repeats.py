"""Remove passages that repeat anywhere in the corpus.

Every window of consecutive words gets a Rabin-Karp hash. A window whose words also start
earlier, in a document with a smaller id or sooner in the same one, is a repeat, and each word
that a repeat covers goes; overlapping repeats so merge into maximal intervals.

The corpus is cut into chunks of consecutive ids, small enough for one task, so that the order
of chunks is the order of documents. A chunk sends each of its distinct hashes once, sorted and
packed 8 bytes apiece, to the task that owns that range of hashes. There the first chunk
holding a hash keeps it, and every later one gets back a single bit. Within its own chunk
each task sees by itself which windows came earlier. So a passage that a third of all documents
share moves once per chunk, and no group of equal windows ever comes together.

Two windows count as equal if their 64-bit hashes are: among n windows about n * n / 2**65
pairs are expected to be taken for equal wrongly (0.0003 of one in a hundred million).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from strata.llm.texts import BASE, inverse, powers, text_bytes, word_hashes, word_spans

CHUNK_MB = 8


class _Chunk:
    """The documents of one chunk in order, with their words and the hash of every window."""

    def __init__(self, table: pa.Table, window: int):
        order = pa.compute.sort_indices(
            table, sort_keys=[("doc_id", "ascending"), ("text_hash", "ascending")], null_placement="at_end"
        )
        self.table = table.select(["doc_id", "text_hash", "text"]).take(order).combine_chunks()
        texts = self.table["text"]
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
        self.data, self.offsets = text_bytes(texts)
        self.starts, self.ends = word_spans(self.data)
        # First word of each document, and one entry past the last.
        self.first = np.searchsorted(self.starts, self.offsets)
        n = len(self.starts)
        lift, drop = powers(n + 1), powers(n + 1, inverse(BASE))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(word_hashes(self.data, self.starts, self.ends) * lift[:n], dtype=np.uint64)))
        at = np.arange(max(0, n - window + 1))
        document = np.searchsorted(self.first, at, side="right")
        self.at = at[at + window <= self.first[document]]
        hashes = (sums[self.at + window] - sums[self.at]) * drop[self.at]
        hashes = hashes * BASE
        hashes ^= hashes >> np.uint64(32)
        self.distinct, self.earliest, self.which = np.unique(hashes, return_index=True, return_inverse=True)

    def without(self, repeats: np.ndarray, window: int) -> dict[str, pa.Array]:
        """The documents without the words that windows starting at `repeats` cover."""
        n, first = len(self.starts), self.first
        cover = np.zeros(n + 1, dtype=np.int64)
        cover[repeats] += 1
        cover[repeats + window] -= 1
        gone = np.cumsum(cover)[:n] > 0

        # Intervals begin and end where `gone` changes, and at the bounds of documents.
        bound = np.zeros(n + 1, dtype=bool)
        bound[first] = True
        padded = np.concatenate(([False], gone, [False]))
        begins = np.flatnonzero(padded[1:-1] & (~padded[:-2] | bound[:-1]))
        stops = np.flatnonzero(padded[1:-1] & (~padded[2:] | bound[1:])) + 1
        owner = np.searchsorted(first, begins, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array(begins - first[owner]), pa.array(stops - first[owner])], ["start", "end"])
        removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, first), pa.int32()), spans)

        # Each word that stays takes along the one white-space byte behind it, made a space.
        data, stay = self.data.copy(), ~gone
        data[self.ends] = 0x20
        edge = np.zeros(len(data) + 1, dtype=np.int8)
        edge[self.starts[stay]] += 1
        edge[self.ends[stay] + 1] -= 1
        left = data[np.cumsum(edge[:-1], dtype=np.int8).view(bool)].tobytes()
        sizes = np.concatenate(([0], np.cumsum(np.where(stay, self.ends - self.starts + 1, 0))))[first]
        kept = [left[a : max(a, b - 1)] for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist())]
        count = np.concatenate(([0], np.cumsum(gone)))[first]
        return {
            "doc_id": self.table["doc_id"], "text_hash": self.table["text_hash"], "n_words": pa.array(np.diff(first)),
            "n_removed": pa.array(np.diff(count)), "removed": removed, "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        }

    def owners(self, parts: int) -> np.ndarray:
        """Where the hashes of each of `parts` equal ranges begin among the distinct ones."""
        bounds = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
        return np.concatenate(([0], np.searchsorted(self.distinct, bounds), [len(self.distinct)]))


def in_chunks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """(chunk, doc_id, text_hash, text) with chunks of consecutive ids, and their number.

    Only the chunks' bounds come to Spark's driver: one id per chunk. Rows with equal ids share a
    chunk; NULL ids form the last one.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = -(-size // (CHUNK_MB << 20))
    bounds = None
    if parts > 1:
        steps = F.array(*[F.lit(i / parts) for i in range(1, parts)])
        bounds = docs.agg(F.percentile_approx(F.col(id_col).cast("double"), steps, F.lit(20 * parts))).first()[0]
    splits = [-float("inf"), *sorted({0.0, *(bounds or [])}), float("inf")]
    rows = docs.select(
        F.col(id_col).cast("double").alias("_at"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col).alias("text"),
    )
    dealt = Bucketizer(splits=splits, inputCol="_at", outputCol="_chunk", handleInvalid="keep").transform(rows)
    return dealt.select(F.col("_chunk").cast("int").alias("chunk"), "doc_id", "text_hash", "text"), max(1, parts)


def drop_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, n_words, n_removed, removed, kept) for every row of `docs`.

    removed lists the maximal intervals of removed words (first word, one past the last), kept is
    the remaining text with one space between words. Texts that are NULL, empty or shorter than a
    window lose nothing. Of rows with equal ids the one with the smaller text hash counts as the
    earlier; other columns are ignored.
    """
    chunks, parts = in_chunks(docs, id_col, text_col)
    id_type = chunks.schema["doc_id"].dataType.simpleString()

    def hashes(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table, window)
        cuts = chunk.owners(parts)
        packed = [chunk.distinct[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        rows = pa.table({
            "owner": pa.array(range(parts), pa.int32()), "chunk": pa.array([table["chunk"][0].as_py()] * parts, pa.int32()),
            "hashes": pa.array(packed, pa.binary()),
        })
        return rows.filter(pa.array([len(p) > 0 for p in packed]))

    def earlier(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        packed = [np.frombuffer(h.as_buffer(), dtype=np.uint64) for h in table["hashes"]]
        every = np.concatenate(packed)
        known = np.ones(len(every), dtype=bool)
        known[np.unique(every, return_index=True)[1]] = False
        cuts = np.cumsum([len(p) for p in packed])[:-1]
        bits = [np.packbits(k).tobytes() for k in np.split(known, cuts)]
        return pa.table({"chunk": table["chunk"], "owner": table["owner"], "bits": pa.array(bits, pa.binary())})

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.schema(result).empty_table()
        chunk = _Chunk(table, window)
        cuts = chunk.owners(parts)
        known = np.zeros(len(chunk.distinct), dtype=bool)
        for owner, bits in zip(replies["owner"].to_pylist(), replies["bits"]):
            a, b = cuts[owner], cuts[owner + 1]
            known[a:b] = np.unpackbits(np.frombuffer(bits.as_buffer(), dtype=np.uint8), count=b - a)
        repeated = known[chunk.which]
        repeated |= chunk.earliest[chunk.which] != np.arange(len(chunk.which))
        return pa.table(chunk.without(chunk.at[repeated], window), schema=pa.schema(result))

    result = [
        ("doc_id", to_arrow_type(chunks.schema["doc_id"].dataType)), ("text_hash", pa.int64()),
        ("n_words", pa.int64()), ("n_removed", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.string()),
    ]
    replies = (
        chunks.groupBy("chunk").applyInArrow(hashes, "owner int, chunk int, hashes binary")
        .groupBy("owner").applyInArrow(earlier, "chunk int, owner int, bits binary")
    )
    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(
        remove,
        f"doc_id {id_type}, text_hash long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept string",
    )
