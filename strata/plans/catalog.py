"""The warehouse's tables by name, so that analysts can query and join them as `layer.table` in SQL.

The names live in the session's own catalog, or in its metastore where it has one. They point at
the warehouse's files: nothing is copied, and nothing is deleted with a name.
"""

from __future__ import annotations

import zlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.cleanse import SPEC_BY_TARGET
from strata.operators.marts import COUNT_DIMENSIONS, COUNT_MART
from strata.plans import cleansed, jobs, marts
from strata.plans.history import HISTORY_SQL
from strata.plans.integrated import MEMBER_WIDE_SQL
from strata.plans.sources import scratch_warehouse
from strata.plans.warehouse import Warehouse, count_schema, top_payer_schema
from strata.sources.buckets import BUCKET, BucketedTable
from strata.sources.tables import EMPTIED

CLEANSED_NAMES = {
    "members": "bdl_member",
    "registrations": "bdl_member_regtype",
    "payments": "bdl_pcentermempaymoney",
    "bindings": "bdl_member_wxbound",
    "ads": "bdl_base_ad",
    "sites": "bdl_base_website",
    "tiers": "bdl_vip_level",
    "accounts": "bdl_wxtype",
}
MART_SCHEMAS = {COUNT_MART[d]: count_schema(d) for d in COUNT_DIMENSIONS} | {"topmemberpay": top_payer_schema()}
TABLE_NAMES = (
    *(("bdl", name) for name in CLEANSED_NAMES.values()),
    ("idl", "idl_member"), ("idl", "idl_member_zipper"),
    *(("adl", name) for name in MART_SCHEMAS),
)


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{name}`" for name in schema.names)


def _name_folder(spark: SparkSession, layer: str, name: str, path: str, schema: T.StructType) -> None:
    """Name a table kept in partition folders. The folders are found by Spark on each refresh."""
    files = f"{layer}.{name}_files_{zlib.crc32(path.encode()):08x}"
    stored = T.StructType([*schema.fields, T.StructField(EMPTIED, T.BooleanType())])
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {files} ({declared}) USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(files)
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT {_columns(schema)} FROM {files} WHERE {EMPTIED} IS NULL")


def _name_buckets(spark: SparkSession, layer: str, name: str, table: BucketedTable) -> None:
    """Name the current version of a table cut into buckets: one scan per folder that holds some."""
    scans = [
        f"SELECT {_columns(table.schema)} FROM parquet.`{folder}` WHERE {BUCKET} IN ({', '.join(map(str, buckets))})"
        for folder, buckets in table.current_buckets().items()
    ]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in table.schema)
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {' UNION ALL '.join(scans) or f'SELECT {nothing} WHERE false'}")


def name_tables(wh: Warehouse) -> None:
    """Give all 17 tables their names, or renew them: call it after a load, and the names show the
    current rows. Names that another warehouse had in this session then belong to this one."""
    for layer in dict.fromkeys(layer for layer, _ in TABLE_NAMES):
        wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{wh.root}/_names/{layer}'")
    for target, name in CLEANSED_NAMES.items():
        _name_folder(wh.spark, "bdl", name, wh.cleansed_path(target), SPEC_BY_TARGET[target].schema)
    _name_buckets(wh.spark, "idl", "idl_member", wh.wide)
    _name_buckets(wh.spark, "idl", "idl_member_zipper", wh.history)
    for mart, schema in MART_SCHEMAS.items():
        _name_folder(wh.spark, "adl", mart, wh.mart_path(mart), schema)


def table_sizes(spark: SparkSession) -> DataFrame:
    """Rows and distinct websites (NULL counts as one) of every named table; only websites are read."""

    def size(layer: str, name: str) -> DataFrame:
        per_website = spark.table(f"{layer}.{name}").groupBy("website").count()
        return per_website.agg(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("websites"),
        )

    return reduce(DataFrame.unionByName, [size(layer, name) for layer, name in TABLE_NAMES])


def warehouse_catalog(spark: SparkSession, log_dir: str) -> DataFrame:
    """With all days loaded and the marts published, name every table and list them with their sizes."""
    wh = scratch_warehouse(spark, "catalog")
    jobs.bulk_load(wh, log_dir)
    marts.publish_from_wide(wh)
    name_tables(wh)
    return table_sizes(spark)


_TABLE_SQL = {
    "bdl_member": cleansed.CLEAN_MEMBERS_SQL,
    "bdl_member_regtype": cleansed.CLEAN_REGISTRATIONS_SQL,
    "bdl_pcentermempaymoney": cleansed.CLEAN_PAYMENTS_SQL,
    "bdl_member_wxbound": cleansed.CLEAN_WECHAT_BINDINGS_SQL,
    "bdl_base_ad": cleansed.CLEAN_ADS_SQL,
    "bdl_base_website": cleansed.CLEAN_SITES_SQL,
    "bdl_vip_level": cleansed.CLEAN_VIP_LEVELS_SQL,
    "bdl_wxtype": cleansed.CLEAN_WECHAT_ACCOUNTS_SQL,
    "idl_member": MEMBER_WIDE_SQL,
    "idl_member_zipper": HISTORY_SQL,
    "appregurl_num": marts.COUNT_BY_REG_URL_SQL,
    "sitename_num": marts.COUNT_BY_SITE_SQL,
    "regsourcename_num": marts.COUNT_BY_REG_SOURCE_SQL,
    "adname_num": marts.COUNT_BY_AD_SQL,
    "memberlevel_num": marts.COUNT_BY_MEMBER_LEVEL_SQL,
    "viplevel_num": marts.COUNT_BY_VIP_LEVEL_SQL,
    "topmemberpay": marts.TOP_PAYERS_SQL,
}
WAREHOUSE_CATALOG_SQL = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
    count(DISTINCT website) + coalesce(max(CASE WHEN website IS NULL THEN 1 ELSE 0 END), 0) AS websites
    FROM ({_TABLE_SQL[name]}) AS {name}_rows"""
    for layer, name in TABLE_NAMES
)
