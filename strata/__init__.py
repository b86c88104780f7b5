"""strata: a layered membership warehouse on Spark.

Raw JSON-lines logs of several e-learning websites are cleansed into partitioned tables
(`strata.operators.cleanse`), integrated into one wide row per member and a versioned
payment/VIP history (`strata.operators.profile`, `strata.operators.history`), and published
as head-count and top-payer marts (`strata.operators.marts`). `strata.plans` holds the runnable
jobs that read the raw log tables from a folder and return DataFrames; `strata.streaming`
keeps the same results up to date while lines land.
"""
