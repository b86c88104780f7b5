"""Mix sources of documents to target weights, repeating no source beyond a limit of epochs.

Targets come from capped water-filling: the words to hand out are shared by weight; a source
whose share exceeds `max_epochs` times its own words is clamped there, and what it leaves is
shared among the others by weight, again and again until no share is above its limit. A source
whose target is 2.4 times its words gives every document twice and a seeded selection of
documents, holding four tenths of its words, a third time.

The selection keeps to the target without sorting a source: documents fall into a fixed number
of slots per source by a seeded hash, and the slots are taken in order until the words wanted
are reached. Only DataFrame functions are used. What is kept per source is one row, and per
slot one sum, both combined before the shuffle; joins on the source can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1024


def water_fill(sources: DataFrame, max_epochs: float = 3.0, total: float | None = None) -> DataFrame:
    """`sources` (source, source_size, weight) with `target`, the words each source should give.

    `total` words are shared (default: all there are). Targets sum to `total`, or to
    `max_epochs` times all words if that is less. Sources without words or without a positive
    weight get 0. Each step of the loop clamps all sources above their limit at once and moves
    two sums to Spark's driver; it ends when a step clamps none.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    usable = (F.col("weight") > 0) & (F.col("source_size") > 0)
    if total is None:
        total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        clamped = limit <= F.col("weight") * level
        row = sources.where(usable).agg(
            F.sum(F.when(clamped, limit)).alias("given"), F.sum(F.when(~clamped, F.col("weight"))).alias("weights")
        ).first()
        if not row["weights"]:
            break
        risen = (total - (row["given"] or 0.0)) / row["weights"]
        if risen <= level:
            break
        level = risen
    return sources.withColumn("target", F.when(usable, F.least(limit, F.col("weight") * level)).otherwise(0.0).cast("double"))


def weigh_in_order(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """`sources` (one row each) with `weight`: the given weights in turn, in the order of the
    sources' names by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def mix(docs: DataFrame, weights: tuple[float, ...] | DataFrame, max_epochs: float = 3.0, seed: int = 0,
        source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often the mix takes each document: (doc_id, text_hash, source, size, source_size, target, copies).

    weights: a DataFrame (source, weight), in which absent sources weigh nothing, or a tuple
    that `weigh_in_order` deals out. size is the number of words; a NULL text has none. NULL is
    a source like any other. Rows that repeat id and text are taken equally often. The same
    rows and seed give the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_hash"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("slot", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(SLOTS)).cast("int")).checkpoint()
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("words")).checkpoint()
    sources = slots.groupBy("source").agg(F.sum("words").alias("source_size"))
    if isinstance(weights, DataFrame):
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(0.0, ["weight"])
    else:
        sources = weigh_in_order(sources, weights)
    filled = water_fill(sources.checkpoint(), max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ).withColumn("whole", F.floor("epochs").cast("int"))

    plan = filled.select(F.col("source").alias("_source"), "source_size", "target", "whole")
    before = Window.partitionBy("source").orderBy("slot")
    # A slot is taken once more if that brings the sum nearer to the words still wanted.
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    extra = (
        slots.withColumn("upto", F.sum("words").over(before))
        .join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .where(F.col("upto") - F.col("words") / 2 <= wanted)
        .groupBy("_source").agg(F.max("slot").alias("last_slot"))
        .select(F.col("_source").alias("_extra"), "last_slot")
    )
    plan = plan.join(extra, F.col("_source").eqNullSafe(F.col("_extra")), "left").drop("_extra").checkpoint()
    more = (F.col("slot") <= F.coalesce("last_slot", F.lit(-1))) & (F.col("whole") < max_epochs)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", (F.col("whole") + more.cast("int")).alias("copies")
    )


def take_mix(docs: DataFrame, weights: tuple[float, ...] | DataFrame, max_epochs: float = 3.0, seed: int = 0,
             source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix itself: `docs` with each row as often as `mix` says, and the same columns, whatever
    their names."""
    chosen = mix(docs, weights, max_epochs, seed, source_col, id_col, text_col).groupBy("doc_id", "text_hash", "source").agg(
        F.max("copies").alias("copies")
    ).where(F.col("copies") > 0)
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_hash"), F.col(source_col).alias("own_source")
    )
    same = (
        F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash"))
        & F.col("own_source").eqNullSafe(F.col("source"))
    )
    return rows.join(chosen, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
