"""The warehouse's folders and how each layer's tables are written and read back.

Layout under one root folder on shared storage:

    cleansed/<table>     facts partitioned by (time, website); dimensions by website
    quarantine/lines     invalid raw lines, partitioned by (log, log_day)
    integrated/member_wide   cut into buckets by member, each replaced on its own
    integrated/history       likewise
    integrated/waiting_members   sign-ups and payments of members without a profile
    marts/<mart>             partitioned by website
    _steps                   completed (day, step) pairs of the daily jobs
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.cleanse import SPEC_BY_TARGET
from strata.sources.logs import DIMENSION_LOGS
from strata.sources.buckets import BucketedTable
from strata.sources.tables import StepLog, read_partitioned, write_partitions

_S, _I, _D, _L = T.StringType(), T.IntegerType(), T.DecimalType(20, 4), T.LongType()


def _schema(pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


HISTORY_SCHEMA = _schema(
    [("uid", _I), ("paymoney", _D), ("vip_level", _S), ("start_time", _S), ("end_time", _S), ("website", _S)]
)
UPKEEP_SCHEMA = _schema([("signup_site", _I), ("tier_ids", T.ArrayType(_I))])
SUMMARY_SCHEMA = _schema([("website", _S), ("payers", T.BinaryType()), ("time", _S)])
QUARANTINE_SCHEMA = _schema([("log", _S), ("line_no", _L), ("log_day", _S), ("line", _S)])

# Spark's folder name for NULL.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

_WIDE_INTS = {"uid", "ad_id", "siteid", "site_delete", "vip_id"}


def wide_schema() -> T.StructType:
    from strata.operators.profile import WIDE_COLUMNS

    return _schema([(c, _I if c in _WIDE_INTS else _D if c == "paymoney" else _S) for c in WIDE_COLUMNS])


def profile_schema() -> T.StructType:
    profile = [(f.name, f.dataType) for f in SPEC_BY_TARGET["members"].schema if f.name not in ("time", "website")]
    return _schema([*profile, ("start_time", _S), ("end_time", _S), ("website", _S)])


def payment_schema() -> T.StructType:
    from strata.operators.payments import PAYMENT_COLUMNS

    kinds = {"line_no": _L, "paymoney": T.DecimalType(10, 4)} | dict.fromkeys(("uid", "siteid", "vip_id", "ad_id"), _I)
    return _schema([(c, kinds.get(c, _S)) for c in PAYMENT_COLUMNS])


def count_schema(dimension: str) -> T.StructType:
    return _schema([(dimension, _S), ("num", _L), ("website", _S)])


def top_payer_schema() -> T.StructType:
    from strata.operators.marts import TOP_PAYER_COLUMNS

    ints = {"uid", "rownum"}
    return _schema([(c, _I if c in ints else _D if c == "paymoney" else _S) for c in TOP_PAYER_COLUMNS])


def candidate_schema() -> T.StructType:
    """Candidates for the top payers, each with the place up to which its group's list is whole."""
    from strata.operators.marts import MART_INPUT_COLUMNS

    wide = wide_schema()
    last = _schema([("a", T.BooleanType()), ("b", _D), ("c", T.BooleanType()), ("d", _I)])
    return T.StructType([*(wide[c] for c in MART_INPUT_COLUMNS), T.StructField("last", last, True)])


class Warehouse:
    """Paths and typed read/write of every table, rooted at one shared folder.

    member_buckets: into how many buckets a new warehouse cuts the tables kept per member.
    """

    def __init__(self, spark: SparkSession, root: str, member_buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = BucketedTable(spark, f"{self.root}/integrated/history", HISTORY_SCHEMA, buckets=member_buckets)
        # Few rows per website and member level, always replaced together.
        self.payer_candidates = BucketedTable(spark, f"{self.root}/integrated/payer_candidates", candidate_schema(), ("website", "memberlevel"), 1)
        self.wide = BucketedTable(spark, f"{self.root}/integrated/member_wide", wide_schema(), buckets=member_buckets, upkeep=UPKEEP_SCHEMA)
        # Always replaced together.
        self.waiting = BucketedTable(spark, f"{self.root}/integrated/waiting_members", wide_schema(), buckets=1, upkeep=UPKEEP_SCHEMA)

    # cleansed layer
    def cleansed_path(self, target: str) -> str:
        return f"{self.root}/cleansed/{target}"

    @staticmethod
    def cleansed_partitions(target: str) -> tuple[str, ...]:
        return ("time", "website") if SPEC_BY_TARGET[target].is_fact else ("website",)

    def write_cleansed(self, target: str, df: DataFrame, files_per_partition: int | None = None, day: str | None = None) -> None:
        """Facts are rebalanced by partition before the write; dimension snapshots are small
        and written as they are. With `day`, the rows are all that this load day has: nothing of
        an earlier load of the day stays, on any website."""
        is_fact = SPEC_BY_TARGET[target].is_fact
        write_partitions(
            df, self.cleansed_path(target), self.cleansed_partitions(target), files_per_partition, balance=is_fact,
            replacing=F.col("time") == F.lit(day) if is_fact and day is not None else None,
        )

    def read_cleansed(self, target: str, websites: Sequence[str | None] | None = None) -> DataFrame:
        """A cleansed table; with `websites`, only their folders are read."""
        return read_partitioned(
            self.spark, self.cleansed_path(target), SPEC_BY_TARGET[target].schema, self.cleansed_partitions(target), websites
        )

    def fact_files(self, targets: Sequence[str]) -> dict[str, str]:
        """For every load day that the given fact tables hold ('' for rows without one), a digest of its files'
        names. Files are never changed under their names: a day with the same digest has the same rows."""
        files: dict[str, list[str]] = {}
        for target in targets:
            for file in self.read_cleansed(target).inputFiles():
                name = file.split(f"/cleansed/{target}/time=", 1)[1]
                day = unquote(unquote(name.split("/", 1)[0]))  # escaped as a folder name, then as a URI
                files.setdefault("" if day == NO_VALUE else day, []).append(f"{target}/{name}")
        return {day: hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest() for day, names in files.items()}

    # quarantine
    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine/lines"

    def write_quarantine(self, df: DataFrame, day: str | None = None) -> None:
        """Store the invalid lines of one load day (of all days without `day`) and of the dimension
        snapshots, in place of those that an earlier load of them left."""
        reloaded = F.lit(True) if day is None else F.col("log").isin(*DIMENSION_LOGS) | (F.col("log_day") == F.lit(day))
        write_partitions(df, self.quarantine_path, ("log", "log_day"), replacing=reloaded)

    def read_quarantine(self) -> DataFrame:
        return read_partitioned(self.spark, self.quarantine_path, QUARANTINE_SCHEMA, ("log", "log_day"))

    # payment facts
    def write_payment_facts(self, df: DataFrame) -> None:
        write_partitions(df, f"{self.root}/integrated/payment_facts", ("time", "website"))

    def read_payment_facts(self) -> DataFrame:
        return read_partitioned(self.spark, f"{self.root}/integrated/payment_facts", payment_schema(), ("time", "website"))

    # summaries of payers
    def write_payer_summaries(self, df: DataFrame) -> None:
        write_partitions(df, f"{self.root}/integrated/payer_summaries", ("time",))

    def read_payer_summaries(self) -> DataFrame:
        return read_partitioned(self.spark, f"{self.root}/integrated/payer_summaries", SUMMARY_SCHEMA, ("time",))

    # profile versions
    def write_profile_history(self, df: DataFrame) -> None:
        """Replace the whole profile history."""
        write_partitions(df, f"{self.root}/integrated/profile_history", ("website",), replacing=F.lit(True))

    def read_profile_history(self) -> DataFrame:
        return read_partitioned(self.spark, f"{self.root}/integrated/profile_history", profile_schema(), ("website",))

    # marts
    def mart_path(self, mart: str) -> str:
        return f"{self.root}/marts/{mart}"

    def write_mart(self, mart: str, df: DataFrame) -> None:
        """Replace the mart: websites that `df` lacks end up empty."""
        write_partitions(df, self.mart_path(mart), ("website",), replacing=F.lit(True))

    def read_mart(self, mart: str, schema: T.StructType) -> DataFrame:
        return read_partitioned(self.spark, self.mart_path(mart), schema, ("website",))

    # progress of the daily jobs
    @property
    def steps(self) -> StepLog:
        return StepLog(self.spark, f"{self.root}/_steps")

