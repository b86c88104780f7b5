"""Each job against its plain-SQL statement, run by DuckDB over the same raw log tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and repeated keys.
"""

import collections
import decimal
import glob
import os

import duckdb
import pytest

from strata.plans import catalog, cleansed, history, marts, steps


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(v)
    return v


_CONNECTIONS = {}


def _duck(folder):
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        for p in glob.glob(f"{folder}/*.parquet"):
            con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def test_presentation_order_matches(spark, small_dir):
    got = [tuple(_norm(x) for x in r) for r in marts.sorted_top_payers(spark, small_dir).collect()]
    want = [tuple(_norm(x) for x in r) for r in _duck(small_dir).execute(marts.SORTED_TOP_PAYERS_SQL).fetchall()]
    assert [(g[1], g[9], g[10]) for g in got] == [(w[1], w[9], w[10]) for w in want]
