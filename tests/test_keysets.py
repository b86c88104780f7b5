"""Telling the rows of some keys from all others, on rows made up for these tests."""

import pytest
from helpers import rows
from strata.plans.warehouse import HISTORY_SCHEMA
from strata.sources import buckets
from strata.sources.tables import write_partitions


def test_staying_rows_are_not_shuffled(spark, tmp_path, monkeypatch):
    made = [(n, None, "V1", "2024-01-01", "9999-12-31", "a") for n in range(400)]
    own = buckets.BucketedTable(spark, str(tmp_path / "t"), HISTORY_SCHEMA, buckets=4)
    own.replace(spark.createDataFrame(made, HISTORY_SCHEMA))
    plans = []

    def write(df, *args, **options):
        plans.append((df._jdf.queryExecution().optimizedPlan().toString(), options))
        write_partitions(df, *args, **options)

    monkeypatch.setattr(buckets, "write_partitions", write)
    stored = own.read()
    new = spark.createDataFrame([(5, None, "V2", "2024-01-02", "9999-12-31", "a")], HISTORY_SCHEMA)
    own.replace(new, staying=stored.where("uid != 5"))
    assert rows(own.read()) == rows(spark.createDataFrame([r for r in made if r[0] != 5], HISTORY_SCHEMA).unionAll(new))
    [(plan, options)] = plans
    # Only the new row passes the shuffle; the stored ones join after it.
    assert options["balance"] is False and plan.count("RebalancePartitions") == 1
    assert plan.index("Union") < plan.index("RebalancePartitions") < plan.index("Relation [")
