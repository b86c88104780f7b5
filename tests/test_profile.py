"""The wide member table and its reductions, on the hand-checked example."""

from decimal import Decimal

import example
from pyspark.sql import functions as F
from helpers import rows, table

from strata.operators import profile as P
from strata.operators.marts import count_by, count_report, presentation_order, rank_payers


def _wide(spark, zero_filled=False):
    t = example.build(spark)
    return P.member_wide(t["members"], t["registrations"], t["payments"], t["ads"], t["sites"], t["tiers"], zero_filled)


def test_wide_table_values(spark):
    got = rows(_wide(spark), "uid", "website", "regsourcename", "adname", "siteid", "sitename", "paymoney", "vip_id", "vip_level")
    assert got == [
        (1, "webA", "PC", "search", 1, "main", Decimal("60.0000"), 2, "V9"),
        (1, "webB", "Mobile", None, None, None, Decimal("5.0000"), 1, "V9"),
        (2, "webA", "WeChat", "spring_sale", 1, "main", Decimal("60.0000"), 1, "V9"),
        (3, "webA", "other", None, None, None, Decimal("7.0000"), None, None),
        (4, "webA", None, "search", None, None, None, None, None),
    ]


def test_wide_table_has_42_columns_and_one_row_per_member(spark):
    w = _wide(spark)
    assert len(w.columns) == 42
    assert w.count() == w.select("uid", "website").distinct().count() == 5


def test_zero_filled_variant(spark):
    got = {(r.uid, r.website): r for r in _wide(spark, zero_filled=True).collect()}
    assert got[(3, "webA")].siteid == 9 and got[(3, "webA")].vip_id == 9
    assert got[(4, "webA")].paymoney == Decimal("0.0000")
    assert got[(1, "webA")].vip_next_level == "V10"


def test_profile_rows_multiply_no_payment(spark):
    t = example.build(spark)
    members = t["members"].unionByName(t["members"])  # every profile line delivered twice
    regs = t["registrations"].unionByName(t["registrations"])
    w = P.member_wide(members, regs, t["payments"], t["ads"], t["sites"], t["tiers"])
    assert {r.uid: r.paymoney for r in w.where("website = 'webA'").collect()}[1] == Decimal("60.0000")


def test_latest_profile_prefers_latest_day(spark):
    t = example.build(spark)
    later = (
        t["members"].where("uid = 1 and website = 'webA'")
        .withColumn("time", F.lit("20240105"))
        .withColumn("memberlevel", F.lit("L2"))
    )
    latest = P.latest_members(t["members"].unionByName(later))
    assert rows(latest.where("uid = 1 and website = 'webA'"), "time", "memberlevel") == [("20240105", "L2")]


def test_counts_by_ad(spark):
    got = rows(count_by(_wide(spark), "adname"))
    assert got == [(None, 1, "webA"), (None, 1, "webB"), ("search", 2, "webA"), ("spring_sale", 1, "webA")]


def test_count_report_sums_to_members(spark):
    rep = count_report(_wide(spark))
    for r in rep.groupBy("dimension", "website").sum("num").collect():
        assert r["sum(num)"] == (4 if r.website == "webA" else 1)


def test_top_payers_ties_by_uid(spark):
    top = rank_payers(_wide(spark))
    assert rows(top, "website", "rownum", "uid") == [("webA", 1, 1), ("webA", 2, 2), ("webA", 3, 3), ("webB", 1, 1)]


def test_top_payers_use_a_window_group_limit(spark):
    plan = rank_payers(_wide(spark))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_presentation_order(spark):
    top = rank_payers(_wide(spark)).withColumn("memberlevel", F.when(F.col("uid") == 2, "10").otherwise("2"))
    got = [(r.memberlevel, r.rownum, r.website) for r in presentation_order(top).collect()]
    assert got == [("10", 2, "webA"), ("2", 1, "webA"), ("2", 1, "webB"), ("2", 3, "webA")]


def test_profile_versions_follow_changes(spark):
    lines = [
        example.member(1, "webA", 1, "20240101"), example.member(1, "webA", 1, "20240102"), example.member(1, "webA", 2, "20240104"),
        example.member(1, "webA", 2, "20240104"), example.member(1, "webA", 1, "20240106"), example.member(None, None, None, "20240103"),
    ]
    found = rows(P.profile_versions(table(spark, "members", lines)), "uid", "ad_id", "start_time", "end_time", "website")
    assert found == [
        (None, None, "2024-01-03", "9999-12-31", None),
        (1, 1, "2024-01-01", "2024-01-04", "webA"), (1, 1, "2024-01-06", "9999-12-31", "webA"), (1, 2, "2024-01-04", "2024-01-06", "webA"),
    ]
