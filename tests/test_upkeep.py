"""The wide table carried from day to day, on rows made up for these tests."""

import example
from helpers import rows, table
from pyspark.sql import functions as F

from strata.operators.profile import member_wide
from strata.plans import jobs
from strata.plans.warehouse import Warehouse

PAID = [(1, "10", 1, 1, example.D1, "webA"), (7, "4", 1, 2, example.D1, "webA"), (1, "5", 1, 2, example.D2, "webA"), (7, "x", 1, 1, example.D3, "webA")]


def test_a_day_adds_to_stored_rows_without_reading_earlier_facts(spark, tmp_path, monkeypatch):
    t = example.build(spark, PAID)
    # Member 7 pays and signs up before its profile arrives.
    t["members"] = t["members"].unionAll(table(spark, "members", [example.member(7, "webA", 2, example.D3), example.member(1, "webA", 2, example.D2)]))
    t["registrations"] = t["registrations"].unionAll(table(spark, "registrations", [example.registration(7, "webA", "1", "PC", 1, example.D2)]))
    wh = Warehouse(spark, str(tmp_path), member_buckets=4)
    for name, of in t.items():
        wh.write_cleansed(name, of)
    seen, carry = [], jobs.carry_on

    def noted(stored, waiting, *facts_and_columns):
        seen.append({r.time for f in facts_and_columns[:3] for r in f.select("time").collect()})
        return carry(stored, waiting, *facts_and_columns)

    monkeypatch.setattr(jobs, "carry_on", noted)

    def check(day):
        jobs.upsert_wide(wh, day)
        upto = [wh.read_cleansed(n).where(F.col("time") <= day) for n in jobs.WIDE_FACTS]
        assert rows(wh.wide.read()) == rows(member_wide(*upto, t["ads"], t["sites"], t["tiers"]))

    for day in (example.D1, example.D2, example.D3):
        check(day)
    assert seen == [{example.D1}, {example.D2}, {example.D3}]

    # A reloaded day cannot be added again.
    wh.write_cleansed("payments", table(spark, "payments", [(7, "9", 1, 1, example.D3, "webA")]), day=example.D3)
    check(example.D3)
    assert len(seen) == 3
