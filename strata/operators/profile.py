"""Integration: one current row per member, lifetime payments, VIP bounds and the wide table.

Every reduction is a `groupBy` whose partial aggregate runs before the shuffle, so a hot key
(the corporate account, or `uid` 0 collecting lines without a payer) is combined on the map
side instead of piling into one task. Facts are reduced to one row per member before they are
joined, so joins never fan out and a member's payments are never multiplied by its profile or
sign-up copies. Dimensions are small snapshots reduced to one row per key; whether they are
broadcast is decided by the planner's size check (see `dimension_side`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import OPEN_END, TOTAL_TYPE, amount, day_to_date

MEMBER_KEY = ("uid", "website")

WIDE_COLUMNS = (
    "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password",
    "paymoney", "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode",
    "time", "appkey", "appregurl", "bdp_uuid", "reg_createtime", "domain", "isranreg",
    "regsource", "regsourcename", "adname", "siteid", "sitename", "siteurl", "site_delete",
    "site_createtime", "site_creator", "vip_id", "vip_level", "vip_start_time", "vip_end_time",
    "vip_last_modify_time", "vip_max_free", "vip_min_free", "vip_next_level", "vip_operator",
    "website",
)

REGISTRATION_COLUMNS = (
    "uid", "appkey", "appregurl", "bdp_uuid", "reg_createtime", "domain", "isranreg",
    "regsource", "regsourcename", "siteid", "website",
)


def greatest_row(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by `order` (then the other columns), NULL lowest.

    `max` over a struct compares field by field with NULL lowest, so equal rows collapse and
    ties resolve the same way on every run. The aggregate combines partially per task.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    ranked = F.struct(*[F.col(c) for c in list(order) + rest])
    out = df.groupBy(*key).agg(F.max(ranked).alias("_g"))
    return out.select(*[F.col(k) for k in key], *[F.col("_g").getField(c).alias(c) for c in list(order) + rest]).select(*df.columns)


def latest_members(members: DataFrame) -> DataFrame:
    """The current profile of each member (uid, website): its greatest cleansed row."""
    return greatest_row(members, MEMBER_KEY, ["time"])


def profile_versions(members: DataFrame) -> DataFrame:
    """Every member's profile as dated versions.

    A member's profile on a load day is its greatest row up to that day. Equal neighbouring days are
    one version, from `start_time` to before `end_time`; the newest one is open. A window holds one
    row per member and day with a profile line, so its size is bounded by the calendar.
    """
    daily = greatest_row(members, [*MEMBER_KEY, "time"], [])
    content = [c for c in members.columns if c not in (*MEMBER_KEY, "time")]
    days = Window.partitionBy(*MEMBER_KEY).orderBy("time")
    profile = F.struct(*content)
    starts = daily.withColumn("same", F.lag(profile).over(days).eqNullSafe(profile)).where(~F.col("same"))
    start = day_to_date(F.col("time"))
    return starts.select(
        "uid", *content, start.alias("start_time"), F.lead(start, 1, OPEN_END).over(days).alias("end_time"), "website"
    )


def latest_registrations(registrations: DataFrame) -> DataFrame:
    """One sign-up per member, `createtime` renamed `reg_createtime` and `websiteid` `siteid`."""
    g = greatest_row(registrations, MEMBER_KEY, ["time"])
    return g.select(
        "uid", "appkey", "appregurl", "bdp_uuid", F.col("createtime").alias("reg_createtime"),
        "domain", "isranreg", "regsource", "regsourcename", F.col("websiteid").alias("siteid"),
        "website",
    )


def dimension(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """A dimension snapshot with one row per key (repeated rows count once)."""
    return greatest_row(df, key, [])


def dimension_side(df: DataFrame) -> DataFrame:
    """A dimension side of a join, left to the planner's size check.

    No broadcast is forced: the planner broadcasts the side when its estimated size is under
    `spark.sql.autoBroadcastJoinThreshold`, and adaptive execution re-checks with the measured
    size of the materialized side, falling back to a shuffled join above the threshold. A
    snapshot that grows past the threshold therefore never fills executor memory.
    """
    return df


def ads_dimension(ads: DataFrame) -> DataFrame:
    return dimension(ads, ["adid", "website"]).select(F.col("adid").alias("ad_id"), "adname", "website")


def sites_dimension(sites: DataFrame) -> DataFrame:
    d = dimension(sites, ["siteid", "website"])
    return d.select(
        "siteid", "sitename", "siteurl", F.col("delete").alias("site_delete"),
        F.col("createtime").alias("site_createtime"), F.col("creator").alias("site_creator"),
        "website",
    )


def tiers_dimension(tiers: DataFrame) -> DataFrame:
    return dimension(tiers, ["vip_id", "website"])


def with_amount(payments: DataFrame) -> DataFrame:
    return payments.withColumn("amount", amount(F.col("paymoney")))


def lifetime_payments(payments: DataFrame) -> DataFrame:
    """Per payer (uid, website): payment rows and the exact total of the parsable amounts."""
    return with_amount(payments).groupBy(*MEMBER_KEY).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(TOTAL_TYPE).alias("paymoney"),
    )


def member_tier_pairs(payments: DataFrame) -> DataFrame:
    """Payments reduced to one row per (member, vip_id) with their count and total.

    This integer-keyed aggregate shrinks the fact table to member x tier pairs before any
    join, so the tier join and the string aggregates that follow see only a handful of rows
    per member, however many payments it made.
    """
    return with_amount(payments).groupBy("uid", "website", "vip_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")
    )


def payer_summary(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per payer: lifetime total, the VIP bounds over tier-matched payments, and the greatest
    vip_id over all payments (matched or not) with that tier's attributes."""
    t = dimension_side(tiers_dimension(tiers).withColumn("_matched", F.lit(True)))
    pairs = member_tier_pairs(payments).join(t, ["vip_id", "website"], "left")
    m = F.col("_matched").isNotNull()

    def matched(c: str) -> Column:
        return F.when(m, F.col(c))

    top = F.max(F.when(m, F.struct("vip_id", "max_free", "min_free", "operator")))
    summary = pairs.groupBy(*MEMBER_KEY).agg(
        F.sum("payments").alias("payments"),
        F.sum("paid").cast(TOTAL_TYPE).alias("paymoney"),
        top.alias("_top"),
        F.max(matched("vip_level")).alias("vip_level"),
        F.min(matched("start_time")).alias("vip_start_time"),
        F.max(matched("end_time")).alias("vip_end_time"),
        F.max(matched("last_modify_time")).alias("vip_last_modify_time"),
        F.max(matched("next_level")).alias("vip_next_level"),
        F.max("vip_id").alias("any_vip_id"),
        F.max(m).alias("has_match"),
    )
    return summary.select(
        *MEMBER_KEY, "payments", "paymoney",
        F.col("_top.vip_id").alias("vip_id"),
        "vip_level", "vip_start_time", "vip_end_time", "vip_last_modify_time",
        F.col("_top.max_free").alias("vip_max_free"),
        F.col("_top.min_free").alias("vip_min_free"),
        "vip_next_level",
        F.col("_top.operator").alias("vip_operator"),
        "any_vip_id", "has_match",
    )


def vip_bounds(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per member with a tier-matched payment: greatest tier id and that tier's attributes,
    text maxima of level, end, modify time and next level, and the earliest start."""
    s = payer_summary(payments, tiers).where(F.col("has_match"))
    return s.select(
        "uid", "vip_id", "vip_level", "vip_start_time", "vip_end_time", "vip_last_modify_time",
        "vip_max_free", "vip_min_free", "vip_next_level", "vip_operator", "website",
    )


def member_wide(
    members: DataFrame,
    registrations: DataFrame,
    payments: DataFrame,
    ads: DataFrame,
    sites: DataFrame,
    tiers: DataFrame,
    zero_filled: bool = False,
) -> DataFrame:
    """The wide member table: one row per member with profile, sign-up, ad, site, lifetime
    payments and VIP tier (42 columns).

    The three member-keyed inputs are each aggregated on (uid, website), so their joins reuse
    that partitioning; the dimension joins come last and are broadcast. `zero_filled` gives the
    variant where non-payers total 0, the sign-up's site id survives without a matching site,
    and vip_id is the greatest over all payments with that tier's attributes.
    """
    return join_member_sides(*member_sides(members, registrations, payments, tiers), ads, sites, tiers, zero_filled)


def member_sides(
    members: DataFrame, registrations: DataFrame, payments: DataFrame, tiers: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the wide table joins by member, one row per member each: profile, sign-up, payments."""
    profile = latest_members(members).drop("birthday", "email", "paymoney")
    return profile, latest_registrations(registrations), payer_summary(payments, tiers)


def join_member_sides(
    profile: DataFrame,
    reg: DataFrame,
    pay: DataFrame,
    ads: DataFrame,
    sites: DataFrame,
    tiers: DataFrame,
    zero_filled: bool = False,
) -> DataFrame:
    """The wide table from its `member_sides` and the dimensions."""
    # Member-keyed sides grow with the data: join them by sort-merge on the (uid, website)
    # partitioning their aggregates already have, never by broadcast.
    wide = profile.join(reg.where(F.col("website").isNotNull()).hint("merge"), list(MEMBER_KEY), "left").join(
        pay.where(F.col("website").isNotNull()).hint("merge"), list(MEMBER_KEY), "left"
    )
    wide = wide.join(dimension_side(ads_dimension(ads)), ["ad_id", "website"], "left")
    site = dimension_side(sites_dimension(sites).withColumnRenamed("siteid", "_site_id"))
    wide = wide.join(
        site, (wide["siteid"] == site["_site_id"]) & (wide["website"] == site["website"]), "left"
    ).drop(site["website"])
    if zero_filled:
        tier = tiers_dimension(tiers).select(
            F.col("vip_id").alias("_any_id"), F.col("website").alias("_tier_site"),
            F.col("max_free").alias("_any_max_free"), F.col("min_free").alias("_any_min_free"),
            F.col("next_level").alias("_any_next_level"), F.col("operator").alias("_any_operator"),
        )
        tier = dimension_side(tier)
        wide = wide.join(
            tier, (wide["any_vip_id"] == tier["_any_id"]) & (wide["website"] == tier["_tier_site"]), "left"
        )
        wide = wide.select(
            *[c for c in wide.columns if c not in ("paymoney", "vip_id", "vip_next_level", "vip_max_free", "vip_min_free", "vip_operator")],
            F.coalesce(F.col("paymoney"), F.lit(0).cast(TOTAL_TYPE)).alias("paymoney"),
            F.col("any_vip_id").alias("vip_id"),
            F.col("_any_next_level").alias("vip_next_level"),
            F.col("_any_max_free").alias("vip_max_free"),
            F.col("_any_min_free").alias("vip_min_free"),
            F.col("_any_operator").alias("vip_operator"),
        )
    else:
        wide = wide.withColumn("siteid", F.col("_site_id"))
    return wide.select(*WIDE_COLUMNS)


def members_without_registration(members: DataFrame, registrations: DataFrame) -> DataFrame:
    """Members with no sign-up row of the same uid and website (NULL website never matches)."""
    latest = latest_members(members).select("uid", "website", "time", "memberlevel")
    regs = registrations.select("uid", "website").where(F.col("website").isNotNull()).distinct()
    return latest.join(regs, list(MEMBER_KEY), "left_anti")


def orphan_payments(members: DataFrame, payments: DataFrame) -> DataFrame:
    """Payers (uid, website) with no member row; NULL website never matches."""
    known = members.select("uid", "website").where(F.col("website").isNotNull()).distinct()
    return lifetime_payments(payments).join(known, list(MEMBER_KEY), "left_anti").select(
        "uid", "website", "payments", "paymoney"
    )


def conflicting_profiles(members: DataFrame) -> DataFrame:
    """Members whose profile rows differ in any column but `time`, NULL equal to NULL.

    A row's content is compared by the SHA-256 digest of its JSON form with NULLs written
    out, so the shuffle carries 32 bytes per distinct version instead of the whole row.
    """
    content = [c for c in members.columns if c not in ("uid", "website", "time")]
    as_json = F.to_json(F.struct(*content), {"ignoreNullFields": "false"})
    digest = F.unhex(F.sha2(as_json, 256)).alias("_digest")
    versions = members.groupBy("uid", "website", digest).agg(F.min("time").alias("t0"), F.max("time").alias("t1"))
    return (
        versions.groupBy(*MEMBER_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("t0").alias("first_time"),
            F.max("t1").alias("last_time"),
        )
        .where(F.col("versions") >= 2)
    )


def cross_website_members(members: DataFrame) -> DataFrame:
    """User ids (other than 0) with rows on two or more distinct websites, listed ascending.

    Pairs are deduplicated first, so the per-uid list holds at most one entry per website.
    """
    pairs = members.where((F.col("uid") != 0) & F.col("website").isNotNull()).select("uid", "website").distinct()
    return (
        pairs.groupBy("uid")
        .agg(F.count(F.lit(1)).alias("websites"), F.array_sort(F.collect_list("website")).alias("website_list"))
        .where(F.col("websites") >= 2)
    )
