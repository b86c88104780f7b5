"""Marts on the wide member table: head counts per dimension and the top payers.

Counts are plain grouped aggregates (NULL is its own group; values are never split or
joined). The six counts of the report come from one pass: each member row is expanded into
its six (dimension, value) pairs and aggregated once, instead of six scans and six shuffles.
The top-k ranking compares `row_number` with a literal, which lets Spark cut every task's
rows to the top k per group before the shuffle (a window group limit), so even a group holding
a large share of all members ships only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import TOTAL_TYPE
from strata.session import ensure_checkpoint_dir

# Mart dimensions in report order, and the mart each count is published to.
COUNT_DIMENSIONS = ("appregurl", "sitename", "regsourcename", "adname", "memberlevel", "vip_level")
COUNT_MART = {
    "appregurl": "appregurl_num",
    "sitename": "sitename_num",
    "regsourcename": "regsourcename_num",
    "adname": "adname_num",
    "memberlevel": "memberlevel_num",
    "vip_level": "viplevel_num",
}

TOP_K = 3
TOP_PAYER_COLUMNS = (
    "uid", "memberlevel", "register", "appregurl", "regsourcename", "adname", "sitename",
    "vip_level", "paymoney", "rownum", "website",
)
TOP_PAYER_DETAIL_COLUMNS = (
    "uid", "ad_id", "memberlevel", "register", "appregurl", "regsource", "regsourcename",
    "adname", "siteid", "sitename", "vip_level", "paymoney", "rownum", "website",
)
MART_INPUT_COLUMNS = (
    "uid", "ad_id", "memberlevel", "register", "appregurl", "regsource", "regsourcename",
    "adname", "siteid", "sitename", "vip_level", "paymoney", "website",
)


def mart_input(wide: DataFrame) -> DataFrame:
    """The 13 wide-table columns every mart starts from."""
    return wide.select(*MART_INPUT_COLUMNS)


def count_by(wide: DataFrame, dimension: str) -> DataFrame:
    """Members per (dimension value, website)."""
    return wide.groupBy(dimension, "website").agg(F.count(F.lit(1)).alias("num")).select(dimension, "num", "website")


def count_report(wide: DataFrame, dimensions=COUNT_DIMENSIONS) -> DataFrame:
    """All head counts in long form (dimension, value, num, website), from one aggregate."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    )
    expanded = wide.select("website", pairs.alias("p")).select("p.dimension", "p.value", "website")
    return expanded.groupBy("dimension", "value", "website").agg(F.count(F.lit(1)).alias("num")).select(
        "dimension", "value", "num", "website"
    )


def rank_payers(wide: DataFrame, k: int = TOP_K, columns=TOP_PAYER_COLUMNS) -> DataFrame:
    """The k highest totals per (website, memberlevel): NULL totals last, ties by smaller uid."""
    w = Window.partitionBy("website", "memberlevel").orderBy(
        F.col("paymoney").desc_nulls_last(), F.col("uid").asc_nulls_last()
    )
    ranked = wide.withColumn("rownum", F.row_number().over(w))
    return ranked.where(F.col("rownum") <= F.lit(k)).select(*columns).withColumn(
        "paymoney", F.col("paymoney").cast(TOTAL_TYPE)
    ).select(*columns)


def rank_within_groups(df: DataFrame, group: list[str], order: list[F.Column], rank_col: str = "rownum") -> DataFrame:
    """Exact `row_number()` within groups, for groups of any size.

    A plain window puts each group in one task, so a group holding a third of all rows would be
    sorted by one task. Here the rows are range-partitioned on (group, order), which splits a
    large group over many tasks; each task numbers its rows locally, the per-task counts of
    each group (one row per task and group) are turned into offsets by a running sum, and each
    row's rank is its offset plus its local number.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = df.repartitionByRange(parts, *keys).withColumn("_task", F.spark_partition_id())
    local = Window.partitionBy("_task", *group).orderBy(*order)
    # Stored once: the bounds of the ranges are sampled, so computing them again for the counts
    # could deal the rows out differently.
    ensure_checkpoint_dir(spark)
    ranged = ranged.withColumn("_local", F.row_number().over(local)).checkpoint()
    counts = ranged.groupBy("_task", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_task").alias("_o_task"), *[F.col(g).alias(f"_o_{g}") for g in group],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    same = ranged["_task"] == offsets["_o_task"]
    for g in group:
        same = same & ranged[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = ranged.join(offsets, same, "inner")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(rank_col))


def presentation_order(top: DataFrame) -> DataFrame:
    """Member level as text (NULL first), then rank, then website (NULL first)."""
    return top.orderBy(
        F.col("memberlevel").asc_nulls_first(), F.col("rownum").asc(), F.col("website").asc_nulls_first()
    )


def conversion(wide: DataFrame, *group: str | F.Column) -> DataFrame:
    """Members, paying members and their revenue per group of the wide table."""
    return wide.groupBy(*group).agg(
        F.count(F.lit(1)).alias("members"),
        F.count("paymoney").alias("payers"),
        F.sum("paymoney").cast(TOTAL_TYPE).alias("paymoney"),
    )
