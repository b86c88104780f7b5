"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per position of its shingles' 64-bit hashes: 1 where over
half of them have a 1. Documents whose fingerprints differ in few bits link, and linked
documents form groups.

Finding close fingerprints without comparing all pairs: a fingerprint is cut into so few
segments that, by the pigeonhole principle, two fingerprints within the allowed distance have a
segment that differs in at most one bit. Each segment is indexed once per bit position with
that bit masked out (the signature of a one-bit deletion), so such a pair meets in an
equality join on (position, masked segment), and its full distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.session import ensure_checkpoint_dir

BITS = 64
# A-Z to a-z, every other byte as it is.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The unsigned fingerprint of one text; 0 if it is NULL or has no words.

    Words are what stands between ASCII white space, with A-Z lowered. A text of fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[len(words) - n :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), last.tolist())], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 4096):
        ones += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint as a signed long) for every row of `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["doc_id", "text_hash", "fingerprint"]
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, fingerprint long")


def _segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, end) of the fewest segments of which one differs in at most one bit."""
    count = distance // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    return list(zip(cuts[:-1], cuts[1:]))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _mask(first: int, end: int) -> int:
    return (1 << end) - (1 << first)


def _meeting_place(differ: F.Column, segments: list[tuple[int, int]]) -> F.Column:
    """The one bit position at which a pair is reported, though it may meet at many: in the
    first segment with at most one differing bit, that bit, or the first if none differs."""
    place = F.lit(None).cast("int")
    for first, end in reversed(segments):
        own = differ.bitwiseAND(F.lit(_signed(_mask(first, end))))
        lowest = F.bit_count(own.bitwiseAND(-own) - 1).cast("int")
        place = F.when(own == 0, F.lit(first)).when(F.bit_count(own) == 1, lowest).otherwise(place)
    return place


def close_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """(node, component) of every fingerprint within `distance` bits of another one.

    `prints` has one column, fingerprint (long). Components are whole: two fingerprints share
    one if and only if a chain of links joins them. To keep a dense ball of fingerprints from
    producing all of its pairs, every signature's members are first linked to its smallest
    member; only pairs that those links leave apart are then looked for.
    """
    segments = _segments(distance)
    masks = [_signed(_mask(first, end) & ~(1 << bit)) for first, end in segments for bit in range(first, end)]
    spark = prints.sparkSession
    ensure_checkpoint_dir(spark)
    # Signatures are many times the fingerprints: spread these over all tasks first.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.where(F.col("fingerprint").isNotNull()).distinct().checkpoint()

    def signatures(rows: DataFrame) -> DataFrame:
        spread = rows.repartition(parts, "fingerprint")
        return spread.select("*", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("at", "mask")).select(
            F.col("at").cast("tinyint").alias("bit"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("rest"), *rows.columns
        )

    signed = signatures(distinct)
    least = signed.groupBy("bit", "rest").agg(F.min("fingerprint").alias("least")).toDF("_bit", "_rest", "least")
    near = (
        (F.col("bit") == F.col("_bit")) & (F.col("rest") == F.col("_rest")) & (F.col("fingerprint") != F.col("least"))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("least"))) <= distance)
    )
    # Signatures are 64 times the fingerprints that the planner judges a side's size by, and all other
    # sides have a row for each fingerprint or document. So each join here and below says that both
    # sides are large: neither may be gathered in one place for a broadcast.
    stars = signed.join(least.hint("merge"), near).select(F.col("fingerprint").alias("a"), F.col("least").alias("b")).distinct().checkpoint()
    joined = connected_components(stars)
    labelled = signatures(
        distinct.join(joined.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("label")).checkpoint()
    )
    left = labelled.toDF("bit", "rest", "a", "label_a")
    right = labelled.toDF("_bit", "_rest", "b", "label_b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    found = (
        (F.col("bit") == F.col("_bit")) & (F.col("rest") == F.col("_rest")) & (F.col("a") < F.col("b"))
        & (F.col("label_a") != F.col("label_b")) & (F.bit_count(differ) <= distance)
        & (_meeting_place(differ, segments) == F.col("bit"))
    )
    return connected_components(stars.unionAll(left.join(right.hint("merge"), found).select("a", "b")))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint, group, component_id) for every row of `docs`.

    fingerprint is a signed long; group is the smallest fingerprint of the linked group and
    component_id its smallest id (NULL ids only if it has no other). Texts that are NULL or have
    no words have fingerprint 0 and link like any other. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    linked = close_fingerprints(prints.select("fingerprint"), distance)
    grouped = prints.join(linked.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        *prints.columns, F.coalesce("component", "fingerprint").alias("group")
    )
    least = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least.hint("merge"), "group").select(*prints.columns, "group", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each group of near-duplicates: the one with the smallest id.

    Rows that repeat id and text count as one document. Columns keep their names, whatever they are.
    """
    found = near_duplicates(docs, shingle, distance, id_col, text_col)
    first = Window.partitionBy("group").orderBy(F.col("doc_id").asc_nulls_last(), "text_hash")
    chosen = found.withColumn("n", F.row_number().over(first)).where(F.col("n") == 1).select(
        F.struct("doc_id", "text_hash").alias("chosen")
    )
    # One key for the join and the window, so that the texts are shuffled once; in a struct, NULL equals NULL.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash")).alias("key"))
    once = Window.partitionBy("chosen").orderBy(F.lit(1))
    kept = rows.join(chosen.hint("merge"), F.col("key") == F.col("chosen"))
    return kept.withColumn("n", F.row_number().over(once)).where(F.col("n") == 1).select("row.*")
