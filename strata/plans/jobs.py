"""The warehouse's daily jobs: cleanse a day, integrate it, publish the marts.

Each layer job works on a `Warehouse` (a root folder on shared storage) and is safe to rerun:
cleansed facts replace their (day, website) partitions, dimensions and marts replace their
websites, the wide table is rebuilt, and the history merge is repeatable and replaces the
stored history only from a complete staged copy. A backfill records every finished
(day, step) in an append-only step log, so a run stopped at any point, even mid-write,
restarts at the first unfinished step and ends with the same tables as an uninterrupted run.

Independent writes of one layer are submitted together from a few driver threads; Spark runs
their jobs side by side, which matters when many small partitions are written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import day_text_to_date
from strata.operators import history as H
from strata.operators.cleanse import SPEC_BY_TARGET, SPECS, cleanse, invalid_lines
from strata.operators.keysets import KeySet
from strata.operators.profile import MEMBER_KEY, WIDE_COLUMNS, member_wide
from strata.operators.upkeep import carry_on, look_up
from strata.plans.marts import publish_from_wide
from strata.plans.warehouse import Warehouse, top_payer_schema
from strata.session import ensure_checkpoint_dir, fresh_dir, run_together, small_scans
from strata.sources.log_days import LogDays
from strata.sources.logs import FACT_LOGS, read_log, read_logs
from strata.sources.tables import of_websites, read_partitioned, write_partitions

# Cleansed tables the wide table is built from.
WIDE_FACTS = ("members", "registrations", "payments")
WIDE_INPUTS = (*WIDE_FACTS, "ads", "sites", "tiers")

StepHook = Callable[[str, str], None]


def _cleansed_tables(wh: Warehouse, names: Iterable[str] = WIDE_INPUTS) -> dict[str, DataFrame]:
    return {n: wh.read_cleansed(n) for n in names}


def cleanse_day(wh: Warehouse, log_dir: str, day: str, index: LogDays | None = None) -> DataFrame:
    """Load one day of the eight raw logs into the cleansed layer.

    Fact lines filed under `day` replace all that an earlier load of the day left; dimension
    snapshots replace their websites; invalid lines go to the quarantine. Masking happens in
    the same projection that extracts the fields, before anything is written. Returns one
    row per written (target, time, website) partition with its row count after the run.
    With an `index` of the logs' load days, only files that hold lines of `day` are opened.
    """
    spark = wh.spark
    if index is not None:
        index.refresh()

    def lines_of(spec):
        if index is not None and spec.is_fact:
            return index.read(spec.log, day)
        return read_log(spark, log_dir, spec.log, day if spec.is_fact else None)

    def load(spec):
        lines = lines_of(spec)
        return lambda: wh.write_cleansed(spec.target, cleanse(lines, spec), day=day)

    def quarantine():
        parts = [lines_of(s).withColumn("log", F.lit(s.log)) for s in SPECS]
        lines = parts[0]
        for p in parts[1:]:
            lines = lines.unionByName(p)
        wh.write_quarantine(invalid_lines(lines), day)

    run_together([load(s) for s in SPECS] + [quarantine])
    counts = []
    for spec in SPECS:
        t = wh.read_cleansed(spec.target)
        if spec.is_fact:
            t = t.where(F.col("time") == F.lit(day))
            time = F.lit(day)
        else:
            time = F.lit(None).cast("string")
        counts.append(
            t.groupBy("website").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(spec.target).alias("target"), time.alias("time"), "website", "row_count"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def merge_into_history(wh: Warehouse, increment: DataFrame, day: str) -> None:
    """Merge one load day's open versions into the stored history.

    Only the buckets of the day's payers are rewritten, and, if the day was merged before, those of
    the payers it had then. Finding these reads a single column of the others.
    """
    ensure_checkpoint_dir(wh.spark)
    # Stored, not cached: a cached aggregate keeps all its shuffle partitions, however few its rows are,
    # and each of the steps below would run a task for every one.
    increment = increment.checkpoint()
    earlier = wh.history.read().where(F.col("start_time") == F.lit(day_text_to_date(day)))
    buckets = wh.history.buckets_of(increment.select("uid", "website").unionAll(earlier.select("uid", "website")))
    wh.history.replace(H.merge_day(wh.history.read(buckets), increment, day), buckets)


def integrate_day(wh: Warehouse, day: str, compound: bool = False) -> DataFrame:
    """Rebuild the wide table from every cleansed day and merge `day` into the history.

    With `compound`, each member's newest total becomes the sum of all its versions at every
    run, so days must be merged in order and once each, and the whole history is rewritten.
    The two writes are independent and run side by side. Returns the history read back.
    """
    t = _cleansed_tables(wh)

    def write_wide():
        wh.wide.replace(member_wide(t["members"], t["registrations"], t["payments"], t["ads"], t["sites"], t["tiers"]))

    def merge_history():
        day_payments = t["payments"].where(F.col("time") == F.lit(day))
        increment = H.daily_increment(day_payments, t["tiers"], day)
        if compound:
            wh.history.replace(H.merge_day_compound(wh.history.read(), increment))
        else:
            merge_into_history(wh, increment, day)

    with small_scans(wh.spark):
        run_together([write_wide, merge_history], threads=2)
    return wh.history.read()


def publish_marts(wh: Warehouse) -> DataFrame:
    """Publish the six count marts and the top-payer mart from the stored wide table."""
    return publish_from_wide(wh)


def daily_run(wh: Warehouse, log_dir: str, day: str, index: LogDays | None = None) -> DataFrame:
    """One day end to end: cleanse, integrate, publish. A failing layer raises and stops the
    later ones. `index` as in `cleanse_day`. Returns the top-payer mart read back."""
    cleanse_day(wh, log_dir, day, index)
    integrate_day(wh, day)
    publish_marts(wh)
    return wh.read_mart("topmemberpay", top_payer_schema())


def days_in_logs(wh: Warehouse, log_dir: str) -> list[str]:
    """The load days under which the fact logs hold lines, in order."""
    days = read_logs(wh.spark, log_dir, FACT_LOGS).select("log_day").distinct().na.drop()
    return sorted(row["log_day"] for row in days.collect())


def cleanse_days(wh: Warehouse, log_dir: str, wanted: Column | None = None) -> None:
    """Load the raw logs into an empty cleansed layer, one write per table: every load day, or
    those for which `wanted`, a condition on `log_day`, holds."""
    spark = wh.spark

    def load(spec):
        lines = read_log(spark, log_dir, spec.log)
        if spec.is_fact and wanted is not None:
            lines = lines.where(wanted)
        return lambda: wh.write_cleansed(spec.target, cleanse(lines, spec))

    run_together([load(s) for s in SPECS])


def partition_counts(wh: Warehouse) -> DataFrame:
    """Rows per (target, time, website) partition of the cleansed layer (time NULL for the
    dimension snapshots)."""
    out = None
    for spec in SPECS:
        t = wh.read_cleansed(spec.target)
        time = F.col("time") if spec.is_fact else F.lit(None).cast("string")
        c = t.groupBy(time.alias("time"), "website").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.target).alias("target"), "time", "website", "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out


def bulk_load(wh: Warehouse, log_dir: str, wanted: Column | None = None) -> None:
    """Load all days, or the `wanted` ones, at once into an empty warehouse: every table in one write each and
    the history in one pass. The tables equal those of loading the days one by one (the
    merge is repeatable), at the cost of one run instead of one per day."""
    cleanse_days(wh, log_dir, wanted)
    t = _cleansed_tables(wh)

    def write_wide():
        wh.wide.replace(member_wide(t["members"], t["registrations"], t["payments"], t["ads"], t["sites"], t["tiers"]))

    def write_history():
        wh.history.replace(H.build_history(t["payments"], t["tiers"]))

    with small_scans(wh.spark):
        run_together([write_wide, write_history], threads=2)


def backfill(
    wh: Warehouse,
    log_dir: str,
    days: list[str] | None = None,
    after_step: StepHook | None = None,
) -> DataFrame:
    """Build the warehouse day by day: cleanse and integrate each day in order, then publish
    the marts once. Finished steps are skipped, so calling this again after a stop resumes
    at the first unfinished step. `after_step(day, step)` is called after each recorded step.
    Returns the final history."""
    days = days or days_in_logs(wh, log_dir)
    done = wh.steps.done()
    plan = [(d, s) for d in days for s in ("cleanse", "integrate")] + [("all", "publish")]
    for day, step in plan:
        if (day, step) in done:
            continue
        if step == "cleanse":
            cleanse_day(wh, log_dir, day)
        elif step == "integrate":
            integrate_day(wh, day)
        else:
            publish_marts(wh)
        wh.steps.mark(day, step)
        if after_step is not None:
            after_step(day, step)
    return wh.history.read()


def members_of_day(tables: dict[str, DataFrame], day: str) -> DataFrame:
    """The members (uid, website) with a profile, sign-up or payment row of `day`."""
    keys = [tables[n].where(F.col("time") == F.lit(day)).select("uid", "website") for n in ("members", "registrations", "payments")]
    return reduce(DataFrame.unionAll, keys).distinct()


def _carry_wide(
    wh: Warehouse, t: dict[str, DataFrame], days: dict[str, str], made: dict[str, str], columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """`upsert_wide` from the stored rows, which were made from the days `made`, and the facts of the later days."""
    facts = [t[n].where(F.col("time") > F.lit(max(made, default=""))) for n in WIDE_FACTS]
    touched = reduce(DataFrame.unionAll, [f.select(*MEMBER_KEY) for f in facts]).distinct().checkpoint()
    keys, buckets = KeySet(touched), wh.wide.buckets_of(touched)
    stored, waiting = wh.wide.read(buckets, upkeep=True), wh.waiting.read(upkeep=True)
    if not made:
        waiting = waiting.limit(0)  # left by an earlier table
    rows = carry_on(keys.candidates(stored), keys.candidates(waiting), *facts, columns)
    folder = fresh_dir(wh.spark, "changed-members")
    look_up(rows, t["ads"], t["sites"], t["tiers"]).write.parquet(folder)  # both tables and the marts go on from it
    changed = wh.spark.read.parquet(folder)
    wh.waiting.replace(changed.where(~F.col("has_profile")), staying=keys.others(waiting))
    # The note holds only together with this state of the waiting members.
    note = {"days": days, "waiting": wh.waiting.commits()}
    wh.wide.replace(changed.where("has_profile"), buckets, keys.others(stored), note)
    return changed.where("before IS NOT NULL").select("before.*"), changed.where("has_profile").select(*columns)


def upsert_wide(wh: Warehouse, day: str, columns: Sequence[str] = WIDE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Update the stored wide table for one load day, recomputing only touched members.

    If this function made the table from the days before `day`, starting with none, and they are as they
    were, the new facts are added to the stored rows. Otherwise members with a profile, sign-up or payment
    row of `day` are recomputed from all their days up to `day` (the facts are narrowed to them first).
    Both replace the members' stored rows. Only the buckets that hold such members are rewritten; all other files stay as they are. Neither facts nor stored rows of
    other members are shuffled, but for the few that a `KeySet` cannot tell apart. Returns the touched
    members' rows before and after, with the given columns.
    """
    t = _cleansed_tables(wh)
    for n in ("members", "registrations", "payments"):
        t[n] = t[n].where(F.col("time") <= F.lit(day))
    ensure_checkpoint_dir(wh.spark)
    note = wh.wide.note() or {"days": {}, "waiting": wh.waiting.commits()}
    days, made = {d: files for d, files in wh.fact_files(WIDE_FACTS).items() if "" < d <= day}, note["days"]
    unchanged = note["waiting"] == wh.waiting.commits() and all(days.get(d) == files for d, files in made.items())
    if unchanged and (made or not wh.wide.exists()) and days.keys() - made.keys() == {day} and day > max(made, default=""):
        with small_scans(wh.spark):  # a task sorts the rows that it reads
            return _carry_wide(wh, t, days, made, columns)
    touched = members_of_day(t, day).toDF("touched_uid", "touched_website").persist()
    same = F.col("uid").eqNullSafe(F.col("touched_uid")) & F.col("website").eqNullSafe(F.col("touched_website"))

    def only_touched(df: DataFrame) -> DataFrame:
        return keys.candidates(df).join(touched, same, "left_semi")

    try:
        keys = KeySet(touched.toDF(*MEMBER_KEY))
        fresh = member_wide(*[only_touched(t[n]) for n in ("members", "registrations", "payments")], t["ads"], t["sites"], t["tiers"]).checkpoint()
        buckets = wh.wide.buckets_of(touched.toDF("uid", "website"))
        stored = wh.wide.read(buckets)
        before = only_touched(stored).select(*columns).checkpoint()
        changed = keys.candidates(stored).join(touched, same, "left_anti").unionByName(fresh)
        with small_scans(wh.spark):  # a task sorts the rows that it writes by bucket
            wh.wide.replace(changed, buckets, staying=keys.others(stored))
    finally:
        touched.unpersist()
    return before, fresh.select(*columns)


def load_then_rerun(wh: Warehouse, log_dir: str, day: str) -> None:
    """Load every day, then run the cleanse and integrate jobs for `day`
    again, as when a day's logs are reloaded."""
    bulk_load(wh, log_dir)
    cleanse_day(wh, log_dir, day)
    integrate_day(wh, day)


# Cleansed tables that hold rows of members.
MEMBER_TABLES = ("members", "registrations", "payments", "bindings")


def erase_members(wh: Warehouse, members: Sequence[tuple[int | None, str | None]]) -> DataFrame:
    """Delete all rows of the given members, each (uid, website), from the cleansed tables, the
    wide table and every stored version of the history, and publish the marts again.

    Only partitions that hold such a row are rewritten, each replaced when its write commits, so
    an interrupted run leaves whole tables and can be repeated. The raw logs stay as they are.
    Returns the rows removed from and kept in each table.
    """
    spark = wh.spark
    named = spark.createDataFrame(list(dict.fromkeys(members)), "_uid int, _website string")
    websites = list(dict.fromkeys(website for _, website in members))
    listed = F.col("uid").eqNullSafe(F.col("_uid")) & F.col("website").eqNullSafe(F.col("_website"))

    def erase(path: str, schema, parts: tuple[str, ...]) -> int:
        stored = read_partitioned(spark, path, schema, parts, websites)
        found = stored.join(named, listed, "left_semi")
        if "time" not in parts:
            removed, inside, held = found.count(), of_websites(websites), stored
        else:
            per_day = found.groupBy("time").count().collect()  # one row per load day at most
            removed = sum(row["count"] for row in per_day)
            days = reduce(or_, [F.col("time").eqNullSafe(F.lit(row["time"])) for row in per_day], F.lit(False))
            inside, held = of_websites(websites) & days, stored.where(days)
        if removed:
            write_partitions(held.join(named, listed, "left_anti"), path, parts, replacing=inside)
        return removed

    removed = {t: erase(wh.cleansed_path(t), SPEC_BY_TARGET[t].schema, wh.cleansed_partitions(t)) for t in MEMBER_TABLES}
    keys = named.toDF("uid", "website")
    removed |= {"member_wide": wh.wide.erase(keys), "history": wh.history.erase(keys)}
    wh.waiting.erase(keys)
    publish_marts(wh)
    left = {t: wh.read_cleansed(t) for t in MEMBER_TABLES} | {"member_wide": wh.wide.read(), "history": wh.history.read()}
    rows = [(name, removed.get(name, 0), table.count()) for name, table in left.items()]
    return spark.createDataFrame(rows, "table_name string, removed long, kept long")
