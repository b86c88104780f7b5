"""Tables in which single buckets of members are replaced, on rows made up for these tests."""

import glob
import os
import random

import pytest
from helpers import rows, table
from pyspark.sql import functions as F

import example
from strata.operators import history as H
from strata.operators.profile import member_wide
from strata.plans import jobs
from strata.plans.warehouse import HISTORY_SCHEMA, Warehouse
from strata.sources.buckets import BucketedTable

DAYS = [f"202401{d:02d}" for d in range(1, 6)]


def files_of(table):
    """Path and content of every data file of the table's current and older versions."""
    found = glob.glob(f"{table.root}/v-*/bucket=*/*.parquet")
    return {path: os.stat(path).st_mtime_ns for path in found}


@pytest.fixture()
def payments(spark):
    dice = random.Random(11)
    made = [(dice.randint(1, 40), dice.choice(["1.5", "-2", "abc", "10"]), 1, dice.choice([1, 2, 5]), dice.choice(DAYS), "webA") for _ in range(150)]
    return [*made, (None, "7", 1, 1, DAYS[1], "webA"), (3, "7", 1, 1, DAYS[1], None), (77, "7", 1, 1, DAYS[2], "webA")]


def test_merging_a_day_rewrites_only_its_payers_buckets(spark, tmp_path, payments):
    wh = Warehouse(spark, str(tmp_path), member_buckets=64)
    tiers = example.build(spark)["tiers"]
    paid = table(spark, "payments", payments)
    for day in DAYS:
        before = files_of(wh.history)
        increment = H.daily_increment(paid, tiers, day)
        touched = set(wh.history.buckets_of(increment))
        jobs.merge_into_history(wh, increment, day)
        after = files_of(wh.history)
        assert {p.split("bucket=")[1].split("/")[0] for p in after.keys() - before.keys()} == set(map(str, touched))
        assert len(touched) < 40 and all(after[p] == before[p] for p in after.keys() & before.keys())
    assert rows(wh.history.read()) == rows(H.build_history(paid, tiers))

    # The third day again, without one of its payers: that member's version goes.
    reloaded = table(spark, "payments", [p for p in payments if p[0] != 77])
    jobs.merge_into_history(wh, H.daily_increment(reloaded, tiers, DAYS[2]), DAYS[2])
    assert rows(wh.history.read()) == rows(H.build_history(reloaded, tiers))


def test_upserts_leave_the_files_of_other_members(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), member_buckets=64)
    t = example.build(spark)
    for name, rows_of in t.items():
        wh.write_cleansed(name, rows_of)
    for day in sorted({r.time for n in ("members", "registrations", "payments") for r in t[n].select("time").collect()}):
        before = files_of(wh.wide)
        touched = wh.wide.buckets_of(jobs.members_of_day(t, day))
        old, new = jobs.upsert_wide(wh, day)
        after = files_of(wh.wide)
        assert all(after[p] == before[p] for p in after.keys() & before.keys())
        assert {int(p.split("bucket=")[1].split("/")[0]) for p in after.keys() - before.keys()} <= set(touched)
        upto = [t[n].where(F.col("time") <= day) for n in ("members", "registrations", "payments")]
        assert rows(wh.wide.read()) == rows(member_wide(*upto, t["ads"], t["sites"], t["tiers"]))
        assert old.columns == new.columns == wh.wide.schema.names


def test_a_failed_or_rival_write_changes_nothing(spark, tmp_path):
    first = spark.createDataFrame([(n, None, "V1", "2024-01-01", "9999-12-31", "a") for n in range(20)], HISTORY_SCHEMA)
    own = BucketedTable(spark, str(tmp_path / "t"), HISTORY_SCHEMA, buckets=4)
    assert own.read().count() == 0 and not own.exists()
    own.replace(first)
    rival = BucketedTable(spark, str(tmp_path / "t"), HISTORY_SCHEMA, buckets=9)
    assert rows(rival.read()) == rows(first)
    with pytest.raises(Exception):
        own.replace(first.withColumn("uid", F.raise_error(F.lit("write interrupted")).cast("int")))
    with pytest.raises(ValueError):
        own.replace(first, [own.buckets_of(first)[0]])
    own.replace(first.limit(0), own.buckets_of(first.where("uid = 3")))
    with pytest.raises(RuntimeError):
        rival.replace(first)
    kept = rows(BucketedTable(spark, str(tmp_path / "t"), HISTORY_SCHEMA).read())
    assert kept == rows(own.read()) and 0 < len(kept) < 20


def test_a_small_day_is_merged_by_few_tasks(spark, tmp_path, monkeypatch):
    parts, merge = [], H.merge_day

    def noted(history, increment, day):
        parts.append(increment.rdd.getNumPartitions())
        return merge(history, increment, day)

    monkeypatch.setattr(H, "merge_day", noted)
    t = example.build(spark)
    wh = Warehouse(spark, str(tmp_path / "wh"), member_buckets=2)
    jobs.merge_into_history(wh, H.daily_increment(t["payments"], t["tiers"], example.D1), example.D1)
    assert parts == [1]
    assert wh.history.read().count() == 3
