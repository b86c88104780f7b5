"""Reports over cleansed facts: revenue, activity, bindings and unresolved references.

Distinct counts go through Spark's two-level distinct aggregation (partial aggregation on
the group plus the distinct value), so a group holding a third of all rows is still
combined across many tasks. Dimension lookups happen after aggregation, on the small
aggregated side; whether the dimension is broadcast is left to the planner's size check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import TOTAL_TYPE, amount
from strata.operators.profile import dimension, dimension_side, latest_members, latest_registrations, sites_dimension, tiers_dimension


def daily_revenue(payments: DataFrame) -> DataFrame:
    """Per (load day, website): payment rows, distinct payers, revenue, unreadable amounts."""
    p = payments.select("time", "website", "uid", amount(F.col("paymoney")).alias("amount"))
    return p.groupBy("time", "website").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("uid").alias("payers"),
        F.sum("amount").cast(TOTAL_TYPE).alias("paymoney"),
        F.count_if(F.col("amount").isNull()).alias("bad_amounts"),
    )


def tier_revenue(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per (website, level of the tier named on each payment; NULL when unmatched)."""
    t = dimension_side(tiers_dimension(tiers).select("vip_id", "website", "vip_level"))
    p = payments.select("uid", "website", "vip_id", amount(F.col("paymoney")).alias("amount"))
    return p.join(t, ["vip_id", "website"], "left").groupBy("website", "vip_level").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("uid").alias("payers"),
        F.sum("amount").cast(TOTAL_TYPE).alias("paymoney"),
    )


def site_revenue(payments: DataFrame, sites: DataFrame) -> DataFrame:
    """Per (website, siteid named on each payment), with the site's name and delete flag."""
    agg = payments.select("website", "siteid", amount(F.col("paymoney")).alias("amount")).groupBy(
        "website", "siteid"
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(TOTAL_TYPE).alias("paymoney"))
    s = dimension_side(sites_dimension(sites).select("siteid", "website", "sitename", "site_delete"))
    return agg.join(s, ["siteid", "website"], "left").select(
        "website", "siteid", "sitename", "site_delete", "payments", "paymoney"
    )


def new_registrations(registrations: DataFrame) -> DataFrame:
    """Members per (website, creation day, channel), counting each member's latest sign-up."""
    r = latest_registrations(registrations)
    return r.groupBy("website", F.substring("reg_createtime", 1, 10).alias("signup_day"), "regsourcename").agg(
        F.count(F.lit(1)).alias("members")
    )


# Fact columns checked against each dimension: (reference, fact, id column, dimension, key).
REFERENCES = (
    ("member.ad_id", "members", "ad_id", "ads", "adid"),
    ("registration.websiteid", "registrations", "websiteid", "sites", "siteid"),
    ("payment.siteid", "payments", "siteid", "sites", "siteid"),
    ("payment.vip_id", "payments", "vip_id", "tiers", "vip_id"),
    ("binding.bindsource", "bindings", "bindsource", "accounts", "bind_source"),
)


def unresolved_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose id names no dimension row on their website, per (reference, website, id).

    Each fact is first counted per (website, id), then anti-joined with the dimension's keys:
    the join sees one row per distinct id, not one per fact row.
    """
    parts = []
    for ref, fact, col, dim, key in REFERENCES:
        counts = tables[fact].groupBy("website", F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("row_count"))
        keys = dimension_side(tables[dim].select(F.col(key).alias("id"), "website").distinct())
        parts.append(counts.join(keys, ["id", "website"], "left_anti").select(F.lit(ref).alias("reference"), "website", "id", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def bindings_per_account(bindings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (website, bindsource): bindings, distinct members and WeChat users, account name."""
    agg = bindings.groupBy("website", "bindsource").agg(
        F.count(F.lit(1)).alias("bindings"),
        F.countDistinct("uid").alias("members"),
        F.countDistinct("unionid").alias("unionids"),
    )
    acc = dimension_side(
        dimension(accounts, ["bind_source", "website"]).select(F.col("bind_source").alias("bindsource"), "website", "wx_name")
    )
    return agg.join(acc, ["bindsource", "website"], "left").select(
        "website", "bindsource", "wx_name", "bindings", "members", "unionids"
    )


def multi_bound_members(bindings: DataFrame) -> DataFrame:
    """Members bound to two or more distinct WeChat open ids."""
    return (
        bindings.groupBy("uid", "website")
        .agg(F.countDistinct("openid").alias("openids"), F.countDistinct("unionid").alias("unionids"))
        .where(F.col("openids") >= 2)
    )


def payer_activity(payments: DataFrame) -> DataFrame:
    """Per payer: first and last paying load day and the number of distinct paying days."""
    return payments.groupBy("uid", "website").agg(
        F.min("time").alias("first_day"), F.max("time").alias("last_day"), F.countDistinct("time").alias("paying_days")
    )


def longest_streak(payments: DataFrame) -> DataFrame:
    """Each payer's longest run of consecutive paying calendar days (earliest among equals).

    Gaps and islands: over a payer's distinct days in order, day minus its rank is constant
    within a run. The window holds one row per paying day of one payer, so its size is
    bounded by the calendar however often the payer pays.
    """
    days = payments.select("uid", "website", F.to_date("time", "yyyyMMdd").alias("d")).distinct()
    w = Window.partitionBy("uid", "website").orderBy("d")
    runs = days.withColumn("island", F.date_sub(F.col("d"), F.row_number().over(w)))
    lengths = runs.groupBy("uid", "website", "island").agg(
        F.count(F.lit(1)).cast("int").alias("streak_days"), F.min("d").alias("start")
    )
    best = lengths.groupBy("uid", "website").agg(
        F.max(F.struct(F.col("streak_days"), F.negative(F.unix_date("start")).alias("neg"), F.col("start"))).alias("b")
    )
    return best.select(
        "uid", "website", F.date_format("b.start", "yyyyMMdd").alias("streak_start"), F.col("b.streak_days").alias("streak_days")
    )


def lapsed_payers(payments: DataFrame, members: DataFrame, split_day: str) -> DataFrame:
    """Payers with a payment filed before `split_day` and none on or after it, with their
    current member level, last paying day and total before the split."""
    p = payments.select("uid", "website", "time", amount(F.col("paymoney")).alias("amount"))
    per_payer = p.groupBy("uid", "website").agg(
        F.max("time").alias("last_payment_day"),
        F.sum(F.when(F.col("time") < F.lit(split_day), F.col("amount"))).cast(TOTAL_TYPE).alias("total_before"),
    )
    lapsed = per_payer.where(F.col("last_payment_day") < F.lit(split_day))
    level = latest_members(members).select("uid", "website", "memberlevel").where(F.col("website").isNotNull())
    return lapsed.join(level, ["uid", "website"], "left").select(
        "uid", "website", "memberlevel", "last_payment_day", "total_before"
    )


def payer_retention(payments: DataFrame) -> DataFrame:
    """Per website and first paying day: how many of those payers pay again each number of days
    later. Repeated payments within a day count once."""
    days = payments.groupBy("uid", "website").agg(F.collect_set("time").alias("days"))
    cohort = days.select("website", F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    since = F.datediff(F.to_date("day", "yyyyMMdd"), F.to_date("cohort_day", "yyyyMMdd"))
    active = cohort.groupBy("website", "cohort_day", since.alias("days_since")).agg(F.count(F.lit(1)).alias("active_payers"))
    # Every payer of a cohort is active on its first day, so that row holds the cohort's size.
    size = F.max(F.when(F.col("days_since") == 0, F.col("active_payers"))).over(Window.partitionBy("website", "cohort_day"))
    return active.select(
        "website", "cohort_day", "days_since", size.alias("cohort_payers"), "active_payers",
        (F.col("active_payers") / size).alias("retention"),
    )


def tier_upgrades(history: DataFrame) -> DataFrame:
    """The history's versions whose VIP level is greater, as text, than that of the member's
    version before, with both levels and totals."""
    member = Window.partitionBy("uid", "website").orderBy("start_time")
    steps = history.select(
        "uid", "website", F.col("start_time").alias("upgrade_day"),
        F.lag("vip_level").over(member).alias("from_level"), F.col("vip_level").alias("to_level"),
        F.lag("paymoney").over(member).alias("paymoney_before"), F.col("paymoney").alias("paymoney_after"),
    )
    return steps.where(F.col("to_level") > F.col("from_level"))
