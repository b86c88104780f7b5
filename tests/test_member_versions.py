"""The history kept by one state per member: restarts, late lines and repeated days."""

import random
from decimal import Decimal

import example
from helpers import rows
from strata.operators.history import build_history
from strata.plans.warehouse import HISTORY_SCHEMA
from strata.sources.buckets import BucketedTable
from strata.streaming import versions as V


def _lines(dice, count):
    """Made-up payments: unreadable amounts, unknown tiers and members without an id among them."""
    return [
        '{"uid":%s,"paymoney":"%s","vip_id":%d,"dn":"%s"}'
        % (dice.choice(["1", "1", "1", "2", "3", '"x"']), dice.choice(["10", "2.5", "-4", "bad"]), dice.choice([1, 2, 9]), dice.choice(["webA", "webB"]))
        for _ in range(count)
    ]


def test_a_late_day_changes_only_its_neighbour_and_later_totals():
    one, two = Decimal(1), Decimal(2)
    before = V.add_payments({}, [("d1", one, "V1"), ("d2", one, None), ("d5", one, "V2"), ("d5", None, "V1")])
    assert before == {"d1": (one, "V1"), "d2": (one, None), "d5": (one, "V2")}
    after = V.add_payments(before, [("d3", two, "V3")])
    assert set(V.versions(after)) - set(V.versions(before)) == {("d2", "d3", two, None), ("d3", "d5", Decimal(4), "V3"), ("d5", V.OPEN_END, Decimal(5), "V2")}
    free = V.add_payments(before, [("d9", None, "V1")])
    assert len(set(V.versions(free)) - set(V.versions(before))) == 2


def test_upsert_leaves_other_buckets_alone(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), HISTORY_SCHEMA, buckets=8)
    made = [(uid, Decimal(uid), "V1", "2024-01-01", "9999-12-31", "webA") for uid in range(40)] + [(None, Decimal(1), None, "2024-01-01", "9999-12-31", "webA")]
    table.replace(spark.createDataFrame(made, HISTORY_SCHEMA))
    files = set(table.read().inputFiles())
    changed = [(None, Decimal(7), None, "2024-01-01", "9999-12-31", "webA")]
    table.upsert(spark.createDataFrame(changed, HISTORY_SCHEMA), ["uid", "website", "start_time"])
    assert rows(table.read()) == rows(spark.createDataFrame(made[:-1] + changed, HISTORY_SCHEMA))
    assert len(files - set(table.read().inputFiles())) == 1
