"""Cleansed and integrated inputs computed straight from a folder of raw log tables.

Jobs that only report on the data compose these DataFrames without writing anything; the
planner then fuses cleansing into each report's scan and prunes unused JSON keys' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.cleanse import SPEC_BY_TARGET, cleanse
from strata.operators.history import build_history
from strata.operators.profile import member_wide
from strata.session import fresh_dir
from strata.sources.logs import read_log

# Default load days of the raw logs.
FIRST_DAY = "20261101"
LAST_DAY = "20261121"


def cleansed(spark: SparkSession, log_dir: str, target: str, day: str | None = None, redact=()) -> DataFrame:
    """One cleansed table (members, registrations, payments, bindings, ads, sites, tiers,
    accounts) from its raw log; with `day`, only the lines filed under that load day."""
    spec = SPEC_BY_TARGET[target]
    return cleanse(read_log(spark, log_dir, spec.log, day), spec, redact)


def wide(spark: SparkSession, log_dir: str, zero_filled: bool = False) -> DataFrame:
    def c(target: str) -> DataFrame:
        return cleansed(spark, log_dir, target)

    return member_wide(
        c("members"), c("registrations"), c("payments"), c("ads"), c("sites"), c("tiers"), zero_filled
    )


def history(spark: SparkSession, log_dir: str) -> DataFrame:
    return build_history(cleansed(spark, log_dir, "payments"), cleansed(spark, log_dir, "tiers"))


def load_days(first: str = FIRST_DAY, last: str = LAST_DAY) -> list[str]:
    """The calendar of load days from `first` to `last` inclusive (yyyyMMdd)."""
    import datetime as dt

    d0 = dt.datetime.strptime(first, "%Y%m%d").date()
    d1 = dt.datetime.strptime(last, "%Y%m%d").date()
    return [(d0 + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((d1 - d0).days + 1)]


def scratch_warehouse(spark: SparkSession, label: str):
    """A new, empty warehouse under the session's shared folder."""
    from strata.plans.warehouse import Warehouse

    return Warehouse(spark, fresh_dir(spark, label))
