"""Jobs of the mart layer, each taking (spark, folder of raw log tables).

Every mart is computed from the wide member table and replaces the websites it contains.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import changes as C
from strata.operators import marts as M
from strata.plans.integrated import on_wide
from strata.plans.sources import scratch_warehouse, wide
from strata.plans.warehouse import Warehouse, count_schema, top_payer_schema
from strata.session import ensure_checkpoint_dir, run_together


def _count_mart(spark: SparkSession, log_dir: str, dimension: str) -> DataFrame:
    wh = scratch_warehouse(spark, f"mart-{dimension}")
    mart = M.COUNT_MART[dimension]
    wh.write_mart(mart, M.count_by(wide(spark, log_dir), dimension))
    return wh.read_mart(mart, count_schema(dimension))


def count_by_reg_url(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members per registration URL and website, published as the appregurl_num mart."""
    return _count_mart(spark, log_dir, "appregurl")


def count_by_site(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members per site name and website, published as the sitename_num mart."""
    return _count_mart(spark, log_dir, "sitename")


def count_by_reg_source(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members per sign-up channel and website, published as the regsourcename_num mart."""
    return _count_mart(spark, log_dir, "regsourcename")


def count_by_ad(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members per ad name and website, published as the adname_num mart."""
    return _count_mart(spark, log_dir, "adname")


def count_by_member_level(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members per member level and website, published as the memberlevel_num mart."""
    return _count_mart(spark, log_dir, "memberlevel")


def count_by_vip_level(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members per VIP level and website, published as the viplevel_num mart."""
    return _count_mart(spark, log_dir, "vip_level")


def member_count_report(spark: SparkSession, log_dir: str) -> DataFrame:
    """All six head counts in long form, from one aggregate, returned rather than written."""
    return M.count_report(wide(spark, log_dir))


def all_member_reports(spark: SparkSession, log_dir: str) -> DataFrame:
    """The six head counts and the top payers in detail as one table, told apart by `report`."""
    # Both parts read the same 13 columns, so the wide table's shuffles are made once and reused.
    members = M.mart_input(wide(spark, log_dir))
    counts = M.count_report(members).withColumnRenamed("dimension", "report")
    payers = M.rank_payers(members, columns=M.TOP_PAYER_DETAIL_COLUMNS).withColumnRenamed("memberlevel", "value")
    both = counts.unionByName(payers.withColumn("report", F.lit("top_payers")), allowMissingColumns=True)
    return both.select(
        "report", "value", "num", "website", *[c for c in M.TOP_PAYER_DETAIL_COLUMNS if c not in ("memberlevel", "website")]
    )


def top_payers(spark: SparkSession, log_dir: str) -> DataFrame:
    """The three highest payers per website and member level, published as a mart."""
    wh = scratch_warehouse(spark, "mart-top-payers")
    wh.write_mart("topmemberpay", M.rank_payers(wide(spark, log_dir)))
    return wh.read_mart("topmemberpay", top_payer_schema())


def top_payers_detail(spark: SparkSession, log_dir: str) -> DataFrame:
    """The same ranking with ad id, sign-up source code and site id, returned as a report."""
    return M.rank_payers(wide(spark, log_dir), columns=M.TOP_PAYER_DETAIL_COLUMNS)


def sorted_top_payers(spark: SparkSession, log_dir: str) -> DataFrame:
    """The top-payer ranking in presentation order: member level as text, then rank."""
    return M.presentation_order(M.rank_payers(wide(spark, log_dir)))


def publish_from_wide(wh: Warehouse) -> DataFrame:
    """Publish the six count marts and the top-payer mart from the stored wide table.

    The 13 mart columns are read once and kept (memory, then disk) for all seven writes; if an
    executor holding them is lost, its blocks are recomputed from the stored table. The six
    counts come from one aggregate, which is kept too and split by dimension for the writes.
    Returns the counts read back from the marts, in long form.
    """
    source = M.mart_input(wh.wide.read()).persist()
    try:
        report = M.count_report(source).persist()
        try:
            report.count()  # fill the kept report once, before the writes share it
            run_together([*_count_writes(wh, report), lambda: wh.write_mart("topmemberpay", M.rank_payers(source))])
        finally:
            report.unpersist()
    finally:
        source.unpersist()
    return stored_counts(wh)


def _count_writes(wh: Warehouse, report: DataFrame, dimensions=M.COUNT_DIMENSIONS) -> list[Callable[[], None]]:
    """One write per count mart, from head counts in long form."""

    def write(dim: str) -> Callable[[], None]:
        counts = report.where(F.col("dimension") == F.lit(dim)).select(F.col("value").alias(dim), "num", "website")
        return lambda: wh.write_mart(M.COUNT_MART[dim], counts)

    return [write(d) for d in dimensions]


def stored_counts(wh: Warehouse) -> DataFrame:
    """The six count marts in long form (dimension, value, num, website)."""
    parts = [
        wh.read_mart(M.COUNT_MART[d], count_schema(d)).select(F.lit(d).alias("dimension"), F.col(d).alias("value"), "num", "website")
        for d in M.COUNT_DIMENSIONS
    ]
    return reduce(DataFrame.unionByName, parts)


def update_counts(wh: Warehouse, before: DataFrame, after: DataFrame) -> DataFrame:
    """Bring the six count marts up to date from the changed members' wide rows before and after.

    Marts that no change concerns are left alone. If a run stops between the writes of two marts, publish
    all anew (`publish_from_wide`). Returns the groups that gained or lost members, with their new size.
    """
    ensure_checkpoint_dir(wh.spark)
    changes = C.head_count_changes(before, after).checkpoint()
    concerned = [row[0] for row in changes.select("dimension").distinct().collect()]
    counts = C.apply_changes(stored_counts(wh), changes).checkpoint()
    run_together(_count_writes(wh, counts, concerned))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("dimension", "value", "website")]
    return changes.alias("a").join(counts.alias("b"), reduce(and_, same), "left").select(
        "a.dimension", "a.value", "a.joined", "a.departed", F.coalesce("b.num", F.lit(0).cast("long")).alias("num"), "a.website"
    )


def update_top_payers(wh: Warehouse, before: DataFrame, after: DataFrame) -> DataFrame:
    """Bring the top-payer mart up to date from the changed members' wide rows before and after; the
    whole wide table is read only for groups whose stored candidates have run out. Returns the
    members whose place changed."""
    ensure_checkpoint_dir(wh.spark)
    old = wh.read_mart("topmemberpay", top_payer_schema()).checkpoint()
    stored = wh.payer_candidates.read() if wh.payer_candidates.exists() else None
    candidates = wh.payer_candidates.replace(C.update_candidates(stored, before, after, wh.wide.read()))
    new = M.rank_payers(candidates).checkpoint()
    wh.write_mart("topmemberpay", new)
    return C.ranking_moves(old, new, after)


def publish_marts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Store the wide table, then publish all seven marts from it; returns the six counts."""
    wh = scratch_warehouse(spark, "marts")
    wh.wide.replace(wide(spark, log_dir))
    return publish_from_wide(wh)


def _count_sql(dim: str) -> str:
    return on_wide(f"SELECT {dim}, count(*)::BIGINT AS num, website FROM wide GROUP BY {dim}, website")


COUNT_BY_REG_URL_SQL = _count_sql("appregurl")
COUNT_BY_SITE_SQL = _count_sql("sitename")
COUNT_BY_REG_SOURCE_SQL = _count_sql("regsourcename")
COUNT_BY_AD_SQL = _count_sql("adname")
COUNT_BY_MEMBER_LEVEL_SQL = _count_sql("memberlevel")
COUNT_BY_VIP_LEVEL_SQL = _count_sql("vip_level")
MEMBER_COUNT_REPORT_SQL = on_wide(
    " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, {d} AS value, count(*)::BIGINT AS num, website FROM wide GROUP BY {d}, website"
        for d in M.COUNT_DIMENSIONS
    )
)
_RANKED = (
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY website, memberlevel "
    "ORDER BY paymoney DESC NULLS LAST, uid ASC NULLS LAST)::INTEGER AS rownum FROM wide)"
)
TOP_PAYERS_SQL = on_wide(
    f"SELECT {', '.join(M.TOP_PAYER_COLUMNS)} FROM ({_RANKED.split(' AS (', 1)[1][:-1]}) WHERE rownum <= 3"
)
TOP_PAYERS_DETAIL_SQL = on_wide(
    f"SELECT {', '.join(M.TOP_PAYER_DETAIL_COLUMNS)} FROM ({_RANKED.split(' AS (', 1)[1][:-1]}) WHERE rownum <= 3"
)
_DETAIL = [c for c in M.TOP_PAYER_DETAIL_COLUMNS if c not in ("memberlevel", "website")]
ALL_MEMBER_REPORTS_SQL = f"""
SELECT dimension AS report, value, num, website, {', '.join(f'NULL AS {c}' for c in _DETAIL)} FROM ({MEMBER_COUNT_REPORT_SQL})
UNION ALL
SELECT 'top_payers', memberlevel, NULL, website, {', '.join(_DETAIL)} FROM ({TOP_PAYERS_DETAIL_SQL})"""
SORTED_TOP_PAYERS_SQL = TOP_PAYERS_SQL + " ORDER BY memberlevel ASC NULLS FIRST, rownum, website ASC NULLS FIRST"
PUBLISH_MARTS_SQL = MEMBER_COUNT_REPORT_SQL
