"""Tables stored by the buckets of a key, so that Spark joins them on it without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from strata.session import fresh_dir


def colocate(df: DataFrame, key: Sequence[str], buckets: int) -> DataFrame:
    """Store `df` in `buckets` buckets of `key` and read it back.

    Tables with the same number of buckets, and keys of the same types, join on the key where they
    lie; grouping by the key needs no shuffle either. It pays for tables that several jobs join. Each
    bucket is read by one task, so `df` should hold few rows per key: reduce facts before storing them.

    The files go to a new folder of the session's shared storage, and the session's catalog keeps the
    table under a name of its own for as long as the session lives.
    """
    spark, name = df.sparkSession, f"colocated_{uuid.uuid4().hex}"
    dealt = df.repartition(buckets, *key)  # by the hash that buckets use: one file for each
    dealt.write.bucketBy(buckets, *key).option("path", fresh_dir(spark, "colocated")).saveAsTable(name)
    return spark.table(name)
