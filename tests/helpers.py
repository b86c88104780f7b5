"""Small builders shared by the tests."""

from pyspark.sql import types as T

from strata.operators.cleanse import SPEC_BY_TARGET
from strata.sources.logs import LOG_SCHEMA


def log_lines(spark, lines, day="20240101"):
    """A raw log table made of the given text lines, all filed under `day`."""
    import datetime as dt

    landed = dt.datetime(2024, 1, 1, 12, 0, 0)
    data = [(i, day, landed, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, LOG_SCHEMA)


def table(spark, target, data):
    """A cleansed table from tuples in the table's column order."""
    return spark.createDataFrame(data, SPEC_BY_TARGET[target].schema)


def schema(pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


def rows(df, *cols):
    """Collected rows as plain tuples, sorted with NULLs first."""
    out = [tuple(r[c] for c in (cols or df.columns)) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))
