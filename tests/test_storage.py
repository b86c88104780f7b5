"""Partitioned writes, staged replacement and compaction on shared storage."""

import glob
import os
from collections import Counter

import pytest
from example import build
from helpers import rows, table
from pyspark.sql import functions as F

from strata.operators.history import build_history
from strata.operators.profile import member_wide
from strata.plans import jobs
from strata.plans.warehouse import HISTORY_SCHEMA, Warehouse, top_payer_schema
from strata.sources.tables import StagedTable


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def test_overwrite_keeps_other_websites_and_odd_codes(spark, wh):
    first = table(spark, "ads", [(1, "a", "edu01"), (2, "b", "edu02"), (3, "c", " edu02"), (4, "d", None), (5, "e", "EDU02"), (6, "f", "")])
    wh.write_cleansed("ads", first)
    wh.write_cleansed("ads", table(spark, "ads", [(9, "z", "edu02"), (7, "g", "")]))
    got = Counter(tuple(r) for r in wh.read_cleansed("ads").collect())
    assert got == Counter([(1, "a", "edu01"), (9, "z", "edu02"), (3, "c", " edu02"), (4, "d", None), (5, "e", "EDU02"), (7, "g", "")])


def test_rerunning_a_day_replaces_it(spark, wh):
    day = [(1, "10", 1, 1, "20240101", "edu01"), (1, "10", 1, 1, "20240101", "edu01")]
    other = [(2, "5", 1, 1, "20240102", "edu01")]
    wh.write_cleansed("payments", table(spark, "payments", day + other))
    wh.write_cleansed("payments", table(spark, "payments", day))
    got = Counter(tuple(r) for r in wh.read_cleansed("payments").collect())
    assert got == Counter(day + other)


@pytest.mark.parametrize("reloaded", [[(1, "7", 1, 1, "20240101", "a")], []], ids=["one website", "nothing"])
def test_a_reloaded_day_leaves_nothing_of_the_old_load(spark, wh, reloaded):
    other = [(2, "5", 1, 1, "20240102", "b")]
    old = [(1, "10", 1, 1, "20240101", w) for w in ("a", "b", "", None)]
    wh.write_cleansed("payments", table(spark, "payments", old + other), day="20240101")
    broken = table(spark, "payments", old).withColumn("uid", F.raise_error(F.lit("write interrupted")).cast("int"))
    with pytest.raises(Exception):
        wh.write_cleansed("payments", broken, day="20240101")
    assert wh.read_cleansed("payments").count() == 5
    wh.write_cleansed("payments", table(spark, "payments", reloaded), day="20240101")
    assert Counter(tuple(r) for r in wh.read_cleansed("payments").collect()) == Counter(reloaded + other)


def test_websites_are_read_from_their_own_folders(spark, wh):
    wh.write_cleansed("ads", table(spark, "ads", [(1, "a", "edu 01"), (2, "b", ""), (3, "c", None)]))
    for website, ad in (("edu 01", 1), ("", 2), (None, 3)):
        found = wh.read_cleansed("ads", websites=[website])
        assert [r[0] for r in found.collect()] == [ad]
        filters = found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1]
        assert "website_part" in filters.split("]")[0]


def test_day_filter_prunes_partitions(spark, wh):
    wh.write_cleansed("payments", table(spark, "payments", [(1, "1", 1, 1, "20240101", "a"), (2, "1", 1, 1, "20240102", "a")]))
    df = wh.read_cleansed("payments").where(F.col("time") == "20240102")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(time" in plan and "20240102" in plan
    assert [r.uid for r in df.collect()] == [2]


def test_compaction_bounds_files_per_partition(spark, wh):
    data = [(i, str(i), 1, 1, f"2024010{i % 3 + 1}", "edu01") for i in range(300)]
    wh.write_cleansed("payments", table(spark, "payments", data).repartition(20))
    wh.write_cleansed("payments", wh.read_cleansed("payments"), files_per_partition=3)
    for part in glob.glob(f"{wh.cleansed_path('payments')}/time=*/website_part=*"):
        files = [f for f in os.listdir(part) if f.endswith(".parquet")]
        assert 1 <= len(files) <= 3
    assert Counter(tuple(r) for r in wh.read_cleansed("payments").collect()) == Counter(data)


def test_failed_replacement_keeps_the_old_version(spark, tmp_path):
    t = StagedTable(spark, str(tmp_path / "h"), HISTORY_SCHEMA)
    first = spark.createDataFrame([(1, None, "V1", "2024-01-01", "9999-12-31", "a")], HISTORY_SCHEMA)
    t.replace(first)
    broken = first.withColumn("uid", F.raise_error(F.lit("write interrupted")).cast("int"))
    with pytest.raises(Exception):
        t.replace(broken)
    assert rows(StagedTable(spark, str(tmp_path / "h"), HISTORY_SCHEMA).read()) == rows(first)


def test_only_the_current_and_the_previous_version_stay(spark, tmp_path):
    t = StagedTable(spark, str(tmp_path / "h"), HISTORY_SCHEMA)
    versions = [spark.createDataFrame([(n, None, "V1", "2024-01-01", "9999-12-31", "a")], HISTORY_SCHEMA) for n in range(4)]
    stored = [t.replace(v) for v in versions]
    assert rows(stored[3]) == rows(versions[3]) and rows(stored[2]) == rows(versions[2])
    assert len(glob.glob(str(tmp_path / "h" / "v-*"))) == len(t.folders()) == 2
    later = StagedTable(spark, str(tmp_path / "h"), HISTORY_SCHEMA)  # removes nothing that it did not write
    later.replace(versions[0])
    assert len(later.folders()) == 3 and rows(later.read()) == rows(versions[0])


def test_erased_members_are_in_no_stored_table_or_version(spark, wh):
    t = build(spark)
    t["bindings"] = table(spark, "bindings", [(2, "u", "o", "n", "1", None, "2024-01-01 00:00:00", 1, "20240101", "webA")])
    for name, rows_of in t.items():
        wh.write_cleansed(name, rows_of)
    wh.wide.replace(member_wide(*[t[n] for n in ("members", "registrations", "payments", "ads", "sites", "tiers")]))
    for _ in range(2):
        wh.history.replace(build_history(t["payments"], t["tiers"]))
    jobs.publish_marts(wh)

    # The second one is the only member of its website.
    found = jobs.erase_members(wh, [(1, "webA"), (1, "webB"), (1, "webA"), (1, "weba"), (99, "webA")])
    assert {r.table_name: (r.removed, r.kept) for r in found.collect()} == {
        "members": (2, 3), "registrations": (2, 2), "payments": (4, 2), "bindings": (0, 1), "member_wide": (2, 3), "history": (4, 1),
    }
    assert len(wh.history.folders()) == 3  # two versions and the one without the members
    for folder in [*wh.history.folders(), *wh.wide.folders(), *map(wh.cleansed_path, jobs.MEMBER_TABLES)]:
        assert spark.read.schema("uid int").parquet(folder).where("uid = 1").count() == 0
    top = wh.read_mart("topmemberpay", top_payer_schema())
    assert {(r.uid, r.website) for r in top.collect()} == {(2, "webA"), (3, "webA"), (4, "webA")}
