"""The payment and VIP history of each member, kept as SCD type 2 versions.

A version covers one load day with at least one payment whose (vip_id, website) names a tier:
`start_time` is that day, `end_time` the member's next start (or the open end), `vip_level`
the day's greatest tier level as text, and `paymoney` the running total of the member's
matched amounts up to that day. Windows are partitioned by member and ordered by start, so a
partition holds one row per paying day of one member: its size is bounded by the calendar,
not by how often the member pays. Both windows share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import OPEN_END, TOTAL_TYPE, amount, day_text_to_date, day_to_date
from strata.operators.profile import dimension_side, tiers_dimension

HISTORY_COLUMNS = ("uid", "paymoney", "vip_level", "start_time", "end_time", "website")
MEMBER = ("uid", "website")


def matched_day_totals(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per (member, load day): the total of tier-matched payments (NULL if every amount is
    unreadable) and the greatest matched tier level. Each payment counts once because the
    tiers are first reduced to one row per key."""
    tier = dimension_side(tiers_dimension(tiers).select("vip_id", "website", "vip_level"))
    matched = payments.select("uid", "website", "vip_id", "time", amount(F.col("paymoney")).alias("amount")).join(
        tier, ["vip_id", "website"], "inner"
    )
    return matched.groupBy("uid", "website", "time").agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("paymoney"), F.max("vip_level").alias("vip_level")
    )


def daily_increment(payments: DataFrame, tiers: DataFrame, day: str) -> DataFrame:
    """One load day's open versions: each matched payer's day total and greatest level."""
    day_rows = payments.where(F.col("time") == F.lit(day))
    d = matched_day_totals(day_rows, tiers)
    return d.select(
        "uid", "paymoney", "vip_level",
        F.lit(day_text_to_date(day)).alias("start_time"), F.lit(OPEN_END).alias("end_time"),
        "website",
    )


def _close(versions: DataFrame, delta_col: str) -> DataFrame:
    """Running totals from per-version deltas, and each end from the next start."""
    w = Window.partitionBy(*MEMBER).orderBy("start_time")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return versions.select(
        "uid",
        F.sum(F.coalesce(F.col(delta_col), F.lit(0))).over(running).cast(TOTAL_TYPE).alias("paymoney"),
        "vip_level",
        "start_time",
        F.lead("start_time", 1, OPEN_END).over(w).alias("end_time"),
        "website",
    )


def build_history(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """The whole history in one pass over all load days."""
    d = matched_day_totals(payments, tiers).select(
        "uid", "website", "vip_level", day_to_date(F.col("time")).alias("start_time"),
        F.col("paymoney").alias("delta"),
    )
    return _close(d, "delta")


def merge_day(history: DataFrame, increment: DataFrame, day: str) -> DataFrame:
    """Merge one load day's increment into a running-total history; repeatable and order-free.

    Stored totals are turned back into per-day deltas, the stored versions starting on `day`
    are dropped (a reload replaces them, even when the day no longer has a matched payment),
    the increment's deltas are added, and every total and end is recomputed. Merging a day
    twice, or days out of order, gives the same history as one pass over all days.
    """
    return merge_days(history, increment, [day])


def _remerge(stored_versions: DataFrame, increments: DataFrame, starts: list[str]) -> DataFrame:
    """Stack stored versions and increments, shuffle once by member, and recompute: a first
    window recovers each stored version's delta from the previous stored total, stored
    versions of the merged days are dropped, and a second window in the same partitioning
    recomputes totals and ends."""
    stored = stored_versions.select("uid", "website", "vip_level", "start_time", "paymoney", F.lit(True).alias("_stored"))
    new = increments.select("uid", "website", "vip_level", "start_time", "paymoney", F.lit(False).alias("_stored"))
    both = stored.unionByName(new)
    before = Window.partitionBy(*MEMBER).orderBy("start_time", "_stored").rowsBetween(Window.unboundedPreceding, -1)
    previous_total = F.last(F.when(F.col("_stored"), F.col("paymoney")), ignorenulls=True).over(before)
    delta = F.when(F.col("_stored"), F.col("paymoney") - F.coalesce(previous_total, F.lit(0))).otherwise(F.col("paymoney"))
    with_delta = both.select("uid", "website", "vip_level", "start_time", "_stored", delta.alias("delta"))
    kept = with_delta.where(~(F.col("_stored") & F.col("start_time").isin(*starts)))
    return _close(kept, "delta").select(*HISTORY_COLUMNS)


def merge_days(history: DataFrame, increments: DataFrame, days: list[str]) -> DataFrame:
    """`merge_day` for several load days at once (their increments stacked)."""
    return _remerge(history, increments, [day_text_to_date(d) for d in days])


def day_increments(payments: DataFrame, tiers: DataFrame, days: list[str] | None = None) -> DataFrame:
    """The open versions of several load days (default: all), one per matched payer and day."""
    d = matched_day_totals(payments if days is None else payments.where(F.col("time").isin(*days)), tiers)
    return d.select(
        "uid", "paymoney", "vip_level", day_to_date(F.col("time")).alias("start_time"),
        F.lit(OPEN_END).alias("end_time"), "website",
    )


def merge_day_compound(history: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge one day the compounding way: add the increment as the newest version, end the
    previous newest at it, then set every member's newest total to the sum of all its
    versions (NULLs skipped). Totals therefore grow on idle days; not repeatable."""
    both = history.unionByName(increment.select(*HISTORY_COLUMNS))
    w = Window.partitionBy(*MEMBER).orderBy("start_time")
    whole = Window.partitionBy(*MEMBER)
    newest = F.lead("start_time").over(w).isNull()
    return both.select(
        "uid",
        F.when(newest, F.sum("paymoney").over(whole)).otherwise(F.col("paymoney")).cast(TOTAL_TYPE).alias("paymoney"),
        "vip_level",
        "start_time",
        F.lead("start_time", 1, OPEN_END).over(w).alias("end_time"),
        "website",
    )


_ACC = "decimal(38,4)"


def _nsum(a: Column, b: Column) -> Column:
    """a + b skipping NULLs; NULL only when both are."""
    both_null = a.isNull() & b.isNull()
    return F.when(~both_null, (F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).cast(_ACC))


def build_history_compound(payments: DataFrame, tiers: DataFrame, days: list[str]) -> DataFrame:
    """The history that merging `days` in order with `merge_day_compound` produces, in one pass.

    Per member, the day totals are gathered into a list (one entry per paying day, so bounded
    by the calendar) and the merges are replayed over the calendar by a JVM-side fold: on a day
    with an increment the newest version is frozen and a new one starts at the sum of all
    versions; on an idle day the newest becomes the sum of all versions. The result equals
    the sequence of merges, without writing the history once per day.
    """
    calendar = F.array(*[F.lit(day_text_to_date(d)) for d in sorted(days)])
    d = matched_day_totals(payments.where(F.col("time").isin(*days)), tiers).select(
        "uid", "website", day_to_date(F.col("time")).alias("start_time"), "vip_level",
        F.col("paymoney").cast(_ACC).alias("d"),
    )
    per_member = d.groupBy(*MEMBER).agg(
        F.array_sort(F.collect_list(F.struct("start_time", "vip_level", "d"))).alias("vs")
    )
    by_day = F.map_from_entries(F.transform("vs", lambda v: F.struct(v["start_time"], F.struct(v["d"].alias("d")))))
    first = F.col("vs")[0]["start_time"]
    init = F.struct(
        F.lit(None).cast(_ACC).alias("p"), F.lit(None).cast(_ACC).alias("n"),
        F.array().cast(f"array<{_ACC}>").alias("frozen"), F.lit(False).alias("started"),
    )

    def step(acc: Column, day: Column) -> Column:
        inc = F.try_element_at(by_day, day)
        p, n, frozen, started = acc["p"], acc["n"], acc["frozen"], acc["started"]
        new_p = F.when(started, _nsum(p, n)).otherwise(F.lit(None).cast(_ACC))
        on_increment = F.struct(
            new_p.alias("p"),
            F.when(started, _nsum(_nsum(p, n), inc["d"])).otherwise(inc["d"]).alias("n"),
            F.when(started, F.concat(frozen, F.array(n))).otherwise(frozen).alias("frozen"),
            F.lit(True).alias("started"),
        )
        idle = F.struct(p.alias("p"), _nsum(p, n).alias("n"), frozen.alias("frozen"), started.alias("started"))
        return F.when(inc.isNotNull(), on_increment).otherwise(idle)

    folded = per_member.select(
        *MEMBER, "vs",
        F.aggregate(F.filter(calendar, lambda x: x >= first), init, step).alias("acc"),
    )
    values = F.concat(F.col("acc")["frozen"], F.array(F.col("acc")["n"]))
    nxt = F.try_element_at(F.col("vs"), F.col("i") + 2)
    rows = folded.select(*MEMBER, "vs", F.posexplode(F.arrays_zip(F.col("vs").alias("v"), values.alias("value"))).alias("i", "z"))
    return rows.select(
        "uid",
        F.col("z")["value"].cast(TOTAL_TYPE).alias("paymoney"),
        F.col("z")["v"]["vip_level"].alias("vip_level"),
        F.col("z")["v"]["start_time"].alias("start_time"),
        F.coalesce(nxt["start_time"], F.lit(OPEN_END)).alias("end_time"),
        "website",
    )


def as_of(history: DataFrame, date: str) -> DataFrame:
    """Each member's version in force on `date` (yyyy-MM-dd), compared as text."""
    x = F.lit(date)
    return history.where((F.col("start_time") <= x) & (x < F.col("end_time"))).select(
        "uid", "website", "paymoney", "vip_level", "start_time"
    )


def level_changes(history: DataFrame) -> DataFrame:
    """Versions whose VIP level differs (NULL-safe) from the member's previous version."""
    w = Window.partitionBy(*MEMBER).orderBy("start_time")
    h = history.select(
        "uid", "website", "start_time", "vip_level",
        F.lag("vip_level").over(w).alias("from_level"),
        F.lag("start_time").over(w).alias("prev_start"),
    )
    return h.where(F.col("prev_start").isNotNull() & ~F.col("from_level").eqNullSafe(F.col("vip_level"))).select(
        "uid", "website", F.col("start_time").alias("change_day"), "from_level",
        F.col("vip_level").alias("to_level"),
    )
