"""Connected components, and identity groups over chains of any length."""

from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.identity import identity_groups


def test_components_of_chain_star_and_pair(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 20)] + [(3, 2), (2, 3), (5, 5), (None, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 20)} | {2: 2, 3: 2}
    assert found == want


def test_no_edges_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_chain_of_300_members_is_one_person(spark):
    links = spark.range(1, 301).select(F.col("id").cast("int").alias("uid"), F.explode(F.array(F.col("id").cast("string"), (F.col("id") + 1).cast("string"))).alias("unionid"))
    groups = identity_groups(links.withColumn("website", F.lit("edu01"))).collect()
    assert len(groups) == 300
    assert {(g.group_uid, g.group_size) for g in groups} == {(1, 300)}
