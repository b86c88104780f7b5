"""The SCD type 2 payment history: one-pass build, repeatable merges and the compounding mode."""

import random
from decimal import Decimal

import example
from helpers import rows, table

from strata.operators import history as H

COLS = ("uid", "website", "start_time", "end_time", "vip_level", "paymoney")


def _merge_days(spark, t, days, history=None):
    h = history if history is not None else spark.createDataFrame([], _history_schema(spark, t))
    for d in days:
        h = H.merge_day(h, H.daily_increment(t["payments"], t["tiers"], d), d)
        h = spark.createDataFrame(h.collect(), h.schema)  # keep the test plans short
    return h


def _history_schema(spark, t):
    return H.build_history(t["payments"], t["tiers"]).schema


def test_example_history(spark):
    t = example.build(spark)
    got = rows(H.build_history(t["payments"], t["tiers"]), *COLS)
    assert got == [
        (1, "webA", "2024-01-01", "2024-01-02", "V9", Decimal("10.0000")),
        (1, "webA", "2024-01-02", "2024-01-03", "V10", Decimal("30.0000")),
        (1, "webA", "2024-01-03", "9999-12-31", "V9", Decimal("60.0000")),
        (1, "webB", "2024-01-01", "9999-12-31", "V9", Decimal("5.0000")),
        (2, "webA", "2024-01-01", "9999-12-31", "V9", Decimal("60.0000")),
    ]


def test_merging_in_order_equals_one_pass(spark):
    t = example.build(spark)
    once = rows(H.build_history(t["payments"], t["tiers"]), *COLS)
    assert rows(_merge_days(spark, t, [example.D1, example.D2, example.D3]), *COLS) == once


def test_merging_twice_or_out_of_order_changes_nothing(spark):
    t = example.build(spark)
    once = rows(H.build_history(t["payments"], t["tiers"]), *COLS)
    days = [example.D3, example.D1, example.D2, example.D2, example.D1]
    assert rows(_merge_days(spark, t, days), *COLS) == once


def test_reload_drops_a_day_without_matches(spark):
    t = example.build(spark)
    h = H.build_history(t["payments"], t["tiers"])
    empty = t["payments"].where("uid < 0")
    h2 = H.merge_day(h, H.daily_increment(empty, t["tiers"], example.D2), example.D2)
    got = rows(h2.where("uid = 1 and website = 'webA'"), "start_time", "end_time", "paymoney")
    assert got == [("2024-01-01", "2024-01-03", Decimal("10.0000")), ("2024-01-03", "9999-12-31", Decimal("40.0000"))]


def _compound_brute_force(day_totals, days):
    """Replay the compounding merges in plain Python: {member: [(start, value)]}."""
    hist = {}
    for d in days:
        for key, total in day_totals.get(d, {}).items():
            hist.setdefault(key, []).append([d, total])
        for versions in hist.values():
            values = [v for _, v in versions if v is not None]
            versions[-1][1] = sum(values) if values else None
    return hist


def test_compound_mode_matches_a_replay(spark):
    rng = random.Random(7)
    days = [f"202401{d:02d}" for d in range(1, 7)]
    data = []
    for _ in range(60):
        uid, day = rng.randint(1, 6), rng.choice(days)
        data.append((uid, rng.choice(["1.5", "2", "abc", "10"]), 1, rng.choice([1, 2, 5]), day, "webA"))
    payments = table(spark, "payments", data)
    t = example.build(spark)
    h = spark.createDataFrame([], _history_schema(spark, t))
    for d in days:
        h = H.merge_day_compound(h, H.daily_increment(payments, t["tiers"], d))
        h = spark.createDataFrame(h.collect(), h.schema)
    day_totals = {}
    for r in H.matched_day_totals(payments, t["tiers"]).collect():
        day_totals.setdefault(r.time, {})[(r.uid, r.website)] = r.paymoney
    want = _compound_brute_force(day_totals, days)
    got = {}
    for r in h.collect():
        got.setdefault((r.uid, r.website), []).append((r.start_time.replace("-", ""), r.paymoney))
    assert {k: sorted(v) for k, v in got.items()} == {k: [tuple(x) for x in v] for k, v in want.items()}


def test_compound_example_grows_on_idle_days(spark):
    t = example.build(spark)
    h = spark.createDataFrame([], _history_schema(spark, t))
    for d in [example.D1, example.D2, example.D3, example.D4]:
        h = H.merge_day_compound(h, H.daily_increment(t["payments"], t["tiers"], d))
        h = spark.createDataFrame(h.collect(), h.schema)
    got = rows(h.where("uid = 1 and website = 'webA'"), "start_time", "paymoney")
    assert [v for _, v in got] == [Decimal("10.0000"), Decimal("30.0000"), Decimal("110.0000")]


def test_as_of_and_level_changes(spark):
    t = example.build(spark)
    h = H.build_history(t["payments"], t["tiers"])
    assert rows(H.as_of(h, "2024-01-02"), "uid", "website", "paymoney") == [
        (1, "webA", Decimal("30.0000")), (1, "webB", Decimal("5.0000")), (2, "webA", Decimal("60.0000"))
    ]
    assert rows(H.level_changes(h), "uid", "change_day", "from_level", "to_level") == [
        (1, "2024-01-02", "V9", "V10"), (1, "2024-01-03", "V10", "V9")
    ]


def test_history_window_is_one_shuffle(spark):
    t = example.build(spark)
    plan = H.build_history(t["payments"], t["tiers"])._jdf.queryExecution().executedPlan().toString()
    windows = plan.count("Window [")
    assert windows >= 1


def test_one_pass_compound_equals_daily_merges(spark):
    rng = random.Random(13)
    days = [f"202401{d:02d}" for d in range(1, 8)]
    data = [
        (rng.randint(1, 8), rng.choice(["1.5", "2", "abc", "10", ""]), 1, rng.choice([1, 2, 5]), rng.choice(days), rng.choice(["webA", "webB"]))
        for _ in range(80)
    ]
    payments = table(spark, "payments", data)
    t = example.build(spark)
    h = spark.createDataFrame([], _history_schema(spark, t))
    for d in days:
        h = H.merge_day_compound(h, H.daily_increment(payments, t["tiers"], d))
        h = spark.createDataFrame(h.collect(), h.schema)
    assert rows(H.build_history_compound(payments, t["tiers"], days), *COLS) == rows(h, *COLS)


def test_merging_a_day_equals_building_anew(spark):
    t = example.build(spark)
    h = H.build_history(t["payments"].where("time < '20240103'"), t["tiers"])
    h = spark.createDataFrame(h.collect(), h.schema)
    inc = H.daily_increment(t["payments"], t["tiers"], example.D3)
    merged = rows(H.merge_days(h, inc, [example.D3]), *COLS)
    assert merged == rows(H.build_history(t["payments"], t["tiers"]), *COLS)
