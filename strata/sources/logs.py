"""Raw log tables as they land: one row per text line, read with a declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every raw log has these four columns.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), True),
        T.StructField("log_day", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The four fact logs (filed per load day) and the four dimension snapshots.
FACT_LOGS = ("member_log", "member_regtype_log", "member_paymoney_log", "member_wxbound_log")
DIMENSION_LOGS = ("base_ad_log", "base_website_log", "vip_level_log", "wx_type_log")
ALL_LOGS = FACT_LOGS + DIMENSION_LOGS


def log_path(log_dir: str, name: str) -> str:
    return f"{log_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, log_dir: str, name: str, day: str | None = None) -> DataFrame:
    """One raw log; with `day`, only the lines filed under that load day (pushed to the scan)."""
    df = spark.read.schema(LOG_SCHEMA).parquet(log_path(log_dir, name))
    if day is not None:
        df = df.where(F.col("log_day") == F.lit(day))
    return df


def read_logs(spark: SparkSession, log_dir: str, names=ALL_LOGS) -> DataFrame:
    """Several logs stacked, with a `log` column naming the source table."""
    parts = [read_log(spark, log_dir, n).withColumn("log", F.lit(n)) for n in names]
    return reduce(DataFrame.unionByName, parts)
