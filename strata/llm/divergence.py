"""How far the vocabulary of each source diverges from its language's and from other sources'.

Terms are counted with stripes: a task folds whole documents into a table from each term to its
document frequency and its count in each source, and hands that table to the shuffle when it
grows beyond a bound and at its end. A frequent term thus leaves a task as one stripe, not as one
row per document. Stripes of the same term then meet in sorted order, are added up one after
the other in bounded memory, and each finished stripe yields its part of every divergence.

All figures are whole numbers: a term's smoothed share of a group's words in billionths, and the
divergence floor((p - q)^2 / (p + q)) of two shares. They do not depend on how the rows are dealt.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

# Bytes of terms: letters, with A-Z lowered, and all of every non-ASCII character. Others separate.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))
SHARE = 1_000_000_000
STRIPE = "lang string, term string, n_docs long, sources array<string>, counts array<long>"
FIELDS = ["lang", "term", "n_docs", "sources", "counts"]
# Entries that a task holds before it hands its stripes on, and rows it hands on at a time.
HELD_ENTRIES = 1_000_000
ROWS = 20_000
# Parts that each language's terms are dealt into, so that a large language keeps many tasks busy.
SLOTS = 64


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string(), safe=False)


def _stripe_rows(documents: dict, counts: dict) -> Iterator[pa.RecordBatch]:
    """The stripes of a task: documents[lang][term] and counts[lang][source][term] as rows."""
    for lang, frequency in documents.items():
        at = {term: i for i, term in enumerate(frequency)}
        own = counts[lang]
        rows = np.concatenate([np.fromiter(map(at.__getitem__, c), np.int64, len(c)) for c in own.values()])
        held = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in own.values()])
        source = np.repeat(np.arange(len(own)), [len(c) for c in own.values()])
        order = np.argsort(rows, kind="stable")
        ends = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(at)))))
        names = pa.array(list(own), pa.string())
        terms, n_docs = list(frequency), np.fromiter(frequency.values(), np.int64, len(at))
        for first in range(0, len(at), ROWS):
            last = min(first + ROWS, len(at))
            part = order[ends[first] : ends[last]]
            offsets = pa.array((ends[first : last + 1] - ends[first]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * (last - first), pa.string()), _strings(terms[first:last]), pa.array(n_docs[first:last]),
                pa.ListArray.from_arrays(offsets, names.take(pa.array(source[part]))),
                pa.ListArray.from_arrays(offsets, pa.array(held[part])),
            ], FIELDS)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold documents (lang, source, text) into stripes."""
    documents: dict[str, Counter] = {}
    counts: dict[str, dict[str, Counter]] = {}
    since = 0
    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang, source, text in zip(langs, sources, batch.column(2).cast(pa.binary())):
            terms = text.as_buffer().to_pybytes().translate(TERM_BYTES).split() if text.is_valid else []
            if not terms:
                continue
            documents.setdefault(lang, Counter()).update(set(terms))
            counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
            since += len(terms)
            if since >= HELD_ENTRIES:  # only now can the tables have grown by that much
                since = sum(len(c) for own in counts.values() for c in own.values())
                if since >= HELD_ENTRIES // 2:
                    yield from _stripe_rows(documents, counts)
                    documents, counts, since = {}, {}, 0
    yield from _stripe_rows(documents, counts)


def _groups(table: pa.Table) -> np.ndarray:
    """Where a new (lang, term) starts in rows sorted by them."""
    if table.num_rows < 2:
        return np.zeros(table.num_rows, np.int64)
    same = pc.and_(*[pc.equal(table[c][1:], table[c][:-1]) for c in ("lang", "term")]).to_numpy()
    return np.concatenate(([0], np.flatnonzero(~same) + 1))


def _added_up(table: pa.Table, least: int, open_end: bool) -> pa.Table:
    """One stripe per (lang, term) of sorted stripes. Those in fewer than `least` documents go, but
    for the last one while more of it may follow."""
    starts = _groups(table)
    n_docs = np.add.reduceat(table["n_docs"].to_numpy(), starts) if len(starts) else np.zeros(0, np.int64)
    keep = n_docs >= least
    keep[-1:] |= open_end
    sizes = np.diff(np.append(starts, table.num_rows))
    rows = np.flatnonzero(np.repeat(keep, sizes))
    chosen = table.select(["sources", "counts"]).take(pa.array(rows)).combine_chunks()
    lengths = pc.list_value_length(chosen["counts"]).to_numpy()
    group = np.repeat(np.repeat(np.arange(int(keep.sum())), sizes[keep]), lengths)
    names = pc.list_flatten(chosen["sources"]).combine_chunks().dictionary_encode()
    names = names.combine_chunks() if isinstance(names, pa.ChunkedArray) else names
    cell = group * max(1, len(names.dictionary)) + names.indices.to_numpy()
    order = np.argsort(cell, kind="stable")
    firsts = np.flatnonzero(np.diff(cell[order], prepend=-1))
    counts = np.add.reduceat(pc.list_flatten(chosen["counts"]).to_numpy()[order], firsts) if len(firsts) else np.zeros(0, np.int64)
    cells = cell[order][firsts]
    offsets = pa.array(np.searchsorted(cells // max(1, len(names.dictionary)), np.arange(int(keep.sum()) + 1)).astype(np.int32))
    heads = table.select(["lang", "term"]).take(pa.array(starts[keep]))
    return pa.table({
        "lang": heads["lang"], "term": heads["term"], "n_docs": n_docs[keep],
        "sources": pa.ListArray.from_arrays(offsets, names.dictionary.take(pa.array(cells % max(1, len(names.dictionary))))),
        "counts": pa.ListArray.from_arrays(offsets, pa.array(counts)),
    })


def stripes(docs: DataFrame, least_docs: int = 10, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, term, n_docs, sources, counts) of each term in at least `least_docs` documents of its
    language; sources[i] holds it counts[i] times."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the stripe that the next batch may go on with
        for batch in batches:
            table = pa.Table.from_batches([batch])
            done = _added_up(table if last is None else pa.concat_tables([last, table]), least_docs, open_end=True)
            last = done[-1:]
            yield from done[:-1].to_batches()
        if last is not None:
            yield from _added_up(last, least_docs, open_end=False).to_batches()

    rows = docs.select(F.coalesce(lang_col, F.lit("")), F.coalesce(source_col, F.lit("")), F.col(text_col))
    folded = rows.mapInArrow(_fold, STRIPE)
    return folded.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge, STRIPE)


def _share(count, total, kept) -> F.Column:
    """1 + floor(10^9 * (count + 2) / (total + 2 * kept)), in decimals so that no count overflows."""
    wide = "decimal(28,0)"
    return F.call_function("div", (count + 2).cast(wide) * F.lit(SHARE), (total + kept * 2).cast(wide)) + 1


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up, per language, the divergences of all pairs of sources over the terms (lang, shares).
    Held is one square table per language, which is as large as that language's part of the result."""
    sums: dict[str, np.ndarray] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, table in sums.items():
            a, b = np.triu_indices(len(table), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(table[a, b])],
                ["lang", "a", "b", "value"],
            )

    for batch in batches:
        lang = batch.column(0).dictionary_encode()
        for code, name in enumerate(lang.dictionary.to_pylist()):
            own = batch.column(1).filter(pc.equal(lang.indices, code))
            shares = own.flatten().to_numpy().reshape(len(own), -1)
            table = sums.setdefault(name, np.zeros((shares.shape[1],) * 2, np.int64))
            for a in range(len(table) - 1):
                p, q = shares[:, a : a + 1], shares[:, a + 1 :]
                table[a, a + 1 :] += ((p - q) ** 2 // (p + q)).sum(axis=0)
        if sum(t.size for t in sums.values()) > HELD_ENTRIES:
            yield from rows()
            sums.clear()
    yield from rows()


def divergences(docs: DataFrame, least_docs: int = 10, top_terms: int = 10, text_col: str = "text",
                lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank) for every (lang, source) in `docs`.

    part `pair`: item is another source of the language, value the divergence of the two summed
    over all terms of the language. part `term`: item is one of the `top_terms` terms that the
    source uses most above its language, value their divergence. Ranks start at 1 with the greatest
    value; ties go by item.

    NULL text, language and source count as empty; other columns are ignored. Terms in fewer than
    `least_docs` documents of a language are left out; with none left, its pairs have value 0. An
    empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    terms = stripes(docs, least_docs, text_col, lang_col, source_col).checkpoint()
    groups = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source")).distinct()
    counted = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x")).groupBy("lang", F.col("x.sources").alias("source")).agg(
        F.sum("x.counts").alias("total")
    )
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    # One row per language. Its list of sources is short: the result has a row for each pair of them.
    langs = (
        groups.join(counted, ["lang", "source"], "left")
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("own"), F.sum("total").alias("all"))
        .join(kept, "lang", "left").checkpoint()
    )
    counts = F.map_from_arrays("sources", "counts")
    dealt = terms.withColumn("slot", F.pmod(F.hash("term"), F.lit(SLOTS)))
    dense = dealt.join(langs.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1)))), ["lang", "slot"]).select(
        "lang", "term", "own", "kept", "all", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("in_all"),
        F.transform(F.array(counts), lambda m: F.transform("own", lambda s: F.coalesce(m[s["source"]], F.lit(0).cast("long"))))[0].alias("n"),
    )
    shared = dense.select(
        "lang", "term", "own", "n", _share(F.col("in_all"), F.col("all"), F.col("kept")).alias("q"),
        F.zip_with("own", "n", lambda s, n: _share(n, s["total"], F.col("kept"))).alias("shares"),
    )

    sums = shared.select("lang", "shares").mapInArrow(_pair_sums, "lang string, a int, b int, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    places = langs.select("lang", F.posexplode("own").alias("i", "s"), "own")
    every = places.select("lang", "i", F.col("s.source").alias("source"), F.posexplode("own").alias("j", "t")).where("i != j")
    pairs = every.withColumns({"a": F.least("i", "j"), "b": F.greatest("i", "j")}).join(sums, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("t.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    )

    p, q = F.col("x.shares"), F.col("q")
    above = shared.select("lang", "term", "q", F.explode(F.arrays_zip("own", "n", "shares")).alias("x")).where((F.col("x.n") > 0) & (p > q)).select(
        "lang", F.col("x.own.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
        F.call_function("div", (p - q) * (p - q), p + q).alias("value"),
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).unionAll(above.withColumn("rank", rank).where(F.col("rank") <= top_terms))
