"""Near-duplicate groups of many different texts: what the driver has to hold stays small."""

from contextlib import contextmanager

from pyspark.sql import functions as F

from strata.llm import simhash


@contextmanager
def small_broadcasts(spark):
    """A table of over 4 MB that Spark would gather for a broadcast is an error in here."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4MB")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_signatures_of_different_fingerprints_are_not_gathered(spark):
    # Pairs of made-up fingerprints, one bit apart; their signatures fill over 10 MB.
    pairs = spark.range(0, 6000, 1, 4).select(F.xxhash64(F.col("id") - F.col("id") % 2).bitwiseXOR(F.col("id") % 2).alias("fingerprint"))
    with small_broadcasts(spark):
        found = simhash.close_fingerprints(pairs).groupBy("component").count().collect()
    assert len(found) == 3000
    assert {row["count"] for row in found} == {2}


def test_documents_are_dropped_without_gathering_signatures(spark):
    # Made-up texts: every one stands twice, and no two others are alike.
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.hex(F.xxhash64(F.floor(F.col("doc_id") / 2), i))), " ")
    docs = spark.range(0, 12000, 1, 4).select(F.col("id").alias("doc_id")).withColumn("text", text)
    with small_broadcasts(spark):
        kept = simhash.drop_near_duplicates(docs).select("doc_id").collect()
    assert sorted(row["doc_id"] for row in kept) == list(range(0, 12000, 2))


def test_no_table_of_documents_is_gathered(spark):
    # Made-up texts in pairs. Even these few rows are too many for the limit, so any broadcast fails.
    text = F.concat_ws(" ", *[F.hex(F.xxhash64(F.floor(F.col("doc_id") / 2), F.lit(i))) for i in range(12)])
    docs = spark.range(0, 400, 1, 4).select(F.col("id").alias("doc_id")).withColumn("text", text)
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        kept = simhash.drop_near_duplicates(docs).select("doc_id").collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted(row["doc_id"] for row in kept) == list(range(0, 400, 2))
