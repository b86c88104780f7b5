"""Tables by name: they can be joined in SQL and show later loads; empty tables have names too."""

from helpers import rows, table
from pyspark.sql import functions as F

from strata.plans.catalog import TABLE_NAMES, name_tables, table_sizes
from strata.plans.warehouse import Warehouse


def _history(spark, wh, *payers):
    return spark.createDataFrame([(uid, None, "V1", "2024-01-01", "9999-12-31", site) for uid, site in payers], wh.history.schema)


def test_named_tables_follow_later_loads(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"), member_buckets=4)
    name_tables(wh)
    assert rows(table_sizes(spark)) == sorted((layer, name, 0, 0) for layer, name in TABLE_NAMES)

    wh.write_cleansed("payments", table(spark, "payments", [(1, "5", 1, 1, "20240101", " a"), (2, "6", 1, 1, "20240101", None)]))
    wh.history.replace(_history(spark, wh, (1, " a"), (2, None)))
    name_tables(wh)
    joined = """SELECT p.uid, p.paymoney, h.vip_level FROM bdl.bdl_pcentermempaymoney p
                JOIN idl.idl_member_zipper h ON p.uid = h.uid AND p.website <=> h.website"""
    assert rows(spark.sql(joined)) == [(1, "5", "V1"), (2, "6", "V1")]

    # The day is loaded again without website NULL; one bucket of the history is replaced.
    wh.write_cleansed("payments", table(spark, "payments", [(1, "7", 1, 1, "20240101", " a")]), day="20240101")
    touched = wh.history.buckets_of(_history(spark, wh, (2, None)))
    risen = F.when(F.col("uid") == 2, "V2").otherwise(F.col("vip_level"))
    wh.history.replace(wh.history.read(touched).withColumn("vip_level", risen), touched)
    name_tables(wh)
    assert rows(spark.sql(joined)) == [(1, "7", "V1")]
    assert rows(spark.table("idl.idl_member_zipper"), "uid", "vip_level") == [(1, "V1"), (2, "V2")]
    sizes = {r.table_name: (r.row_count, r.websites) for r in table_sizes(spark).collect()}
    assert (sizes["bdl_pcentermempaymoney"], sizes["idl_member_zipper"]) == ((1, 1), (2, 2))
