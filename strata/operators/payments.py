"""Payments on their own grain: the payment fact table, and how the layers' totals agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import OPEN_END, TOTAL_TYPE, amount
from strata.operators.profile import MEMBER_KEY, greatest_row, latest_registrations, orphan_payments

PAYMENT_COLUMNS = (
    "line_no", "uid", "paymoney", "siteid", "sitename", "vip_id", "vip_level", "memberlevel", "ad_id", "adname",
    "regsourcename", "time", "website",
)


def _greatest_name(dimension: DataFrame, key: str, name: str) -> DataFrame:
    return dimension.groupBy(key, "website").agg(F.max(name).alias(name))


def payment_facts(payments: DataFrame, members: DataFrame, registrations: DataFrame, ads: DataFrame, sites: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row per payment (with its `line_no`), described by its site and tier, the member's
    sign-up channel, and the level and ad of the profile that was current on the payment's day.

    All that depends on the member is first worked out per member and paying day, a table no
    longer than the calendar for any member. The payments meet it in one join, as its left side,
    which adaptive execution can split where one account holds many of them.
    """
    day = [*MEMBER_KEY, "time"]
    profiles = greatest_row(members.dropna(subset=day), day, []).select(*day, F.struct("memberlevel", "ad_id").alias("profile"), F.lit(False).alias("paying"))
    paying = payments.select(*day).dropna().distinct().select(*day, F.lit(None).alias("profile"), F.lit(True).alias("paying"))
    # The frame runs to the end of the row's own day.
    current = F.last("profile", ignorenulls=True).over(Window.partitionBy(*MEMBER_KEY).orderBy("time"))
    known = profiles.unionByName(paying).withColumn("profile", current).where("paying").select(*day, "profile.*")
    channels = latest_registrations(registrations).select(*MEMBER_KEY, "regsourcename")
    described = (
        known.join(channels, list(MEMBER_KEY), "left")
        .join(_greatest_name(ads.withColumnRenamed("adid", "ad_id"), "ad_id", "adname"), ["ad_id", "website"], "left")
    )
    return (
        payments.withColumn("paymoney", amount(F.col("paymoney")))
        .join(described, day, "left")
        .join(_greatest_name(sites, "siteid", "sitename"), ["siteid", "website"], "left")
        .join(_greatest_name(tiers, "vip_id", "vip_level"), ["vip_id", "website"], "left")
        .select(*PAYMENT_COLUMNS)
    )


def reconcile(payments: DataFrame, members: DataFrame, tiers: DataFrame, wide: DataFrame, history: DataFrame) -> DataFrame:
    """Per website of the payments: their total, the totals that the wide table and the history
    hold, what either leaves out by design (payers without a profile, payments without a tier), and
    whether both accounts are exact."""
    paid = payments.groupBy("website", "vip_id").agg(F.sum(amount(F.col("paymoney"))).alias("paymoney"))
    known_tiers = tiers.select("vip_id", "website").dropna().distinct()
    parts = {
        "cleansed": paid,
        "wide": wide,
        "orphaned": orphan_payments(members, payments),
        "history": history.where(F.col("end_time") == OPEN_END),
        "unmatched": paid.join(known_tiers, ["vip_id", "website"], "left_anti"),
    }
    stacked = reduce(DataFrame.unionByName, [df.select("website", F.lit(part).alias("part"), "paymoney") for part, df in parts.items()])
    totals = stacked.groupBy("website").agg(
        F.bool_or(F.col("part") == "cleansed").alias("paid"),
        *[F.coalesce(F.sum(F.when(F.col("part") == part, F.col("paymoney"))), F.lit(0)).cast(TOTAL_TYPE).alias(part) for part in parts],
    )
    c = F.col
    balanced = (c("cleansed") == c("wide") + c("orphaned")) & (c("cleansed") == c("history") + c("unmatched"))
    return totals.where("paid").select("website", *parts, balanced.alias("balanced"))
