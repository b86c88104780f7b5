"""Warehouse tables on shared storage: partitioned Parquet and staged, replace-on-commit tables.

Partition folders cannot carry every website code faithfully (a leading space is lost when
the folder name is read back, and an empty code shares the folder of NULL), so the website stays
a data column and an encoded copy of it, `website_part`, names the folder: each code has a folder
of its own. Readers select the data columns and prune on the copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEBSITE_PART = "website_part"
COMPRESSION = "snappy"
# True in the one row that stands in a partition emptied by a reload; absent or NULL in data rows.
EMPTIED = "emptied"


def _folder_code(website: Column) -> Column:
    return F.concat(F.lit("site-"), F.url_encode(website))


def _with_parts(df: DataFrame, partition_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    parts = []
    for c in partition_cols:
        if c == "website":
            df = df.withColumn(WEBSITE_PART, _folder_code(F.col("website")))
            parts.append(WEBSITE_PART)
        else:
            parts.append(c)
    return df, parts


def of_websites(websites: Sequence[str | None]) -> Column:
    """Whether a partition belongs to one of the websites (None stands for NULL)."""
    return reduce(or_, [F.col(WEBSITE_PART).eqNullSafe(_folder_code(F.lit(w).cast("string"))) for w in websites], F.lit(False))


def _stored_partitions(spark: SparkSession, path: str, parts: Sequence[str]) -> DataFrame | None:
    """The partition values a table holds, or None before its first write."""
    schema = T.StructType([T.StructField(p, T.StringType(), True) for p in parts])
    try:
        return spark.read.schema(schema).parquet(path).distinct()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    files_per_partition: int | None = None,
    balance: bool = True,
    replacing: Column | None = None,
) -> None:
    """Replace the partitions present in `df`, keeping all others.

    `replacing`, a condition on the partition columns, names stored partitions that `df` replaces
    as a whole: those it has no rows for end up empty. They are swapped in the same commit, for
    a file whose single row is marked as none, which readers skip.

    Files are staged and the partitions swapped when the job commits (dynamic partition
    overwrite), so rerunning a load replaces its partitions rather than appending to them.
    By default the rows are rebalanced on the partition columns, which lets adaptive
    execution split a hot partition and merge small ones into well-sized files. With
    `files_per_partition`, each partition is spread over at most that many writers (a
    deterministic salt), which bounds the file count per partition. `balance=False` writes
    the rows where they are, for small inputs such as dimension snapshots.
    """
    df, parts = _with_parts(df, partition_cols)
    stored = None if replacing is None else _stored_partitions(df.sparkSession, path, parts)
    if stored is not None:
        emptied = stored.where(replacing).withColumn(EMPTIED, F.lit(True))
        df = df.withColumn(EMPTIED, F.lit(None).cast("boolean")).unionByName(emptied, allowMissingColumns=True)
    if files_per_partition:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        df = df.repartition(*[F.col(c) for c in parts], salt)
    elif parts and balance:
        df = df.hint("rebalance", *parts)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*parts)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str],
    websites: Sequence[str | None] | None = None,
) -> DataFrame:
    """Read a table written by `write_partitions` with its declared schema, in schema order.

    With `websites`, only those websites' folders are read (None stands for NULL).
    """
    fields = list(schema.fields)
    names = [f.name for f in fields]
    data_fields = [f for f in fields if f.name not in partition_cols or f.name == "website"]
    part_fields = []
    for c in partition_cols:
        if c == "website":
            part_fields.append(T.StructField(WEBSITE_PART, T.StringType(), True))
        else:
            part_fields.append(next(f for f in fields if f.name == c))
    full = T.StructType([*data_fields, T.StructField(EMPTIED, T.BooleanType(), True), *part_fields])
    stored = spark.read.schema(full).parquet(path).where(F.col(EMPTIED).isNull())
    if websites is not None:
        stored = stored.where(of_websites(websites))
    return stored.select(*names)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name to `schema`: each field is cast to its declared type (an
    unreadable value becomes NULL), a field the input lacks is NULL, other columns are dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


class StagedTable:
    """A table replaced as a whole only from a complete staged copy.

    Each version is written to its own folder; only after that write has committed is one row
    appended to the table's commit log. Readers take the folder of the newest logged version,
    so a write that fails part-way leaves the previous version current and readable. Appends
    to the log are single new files, which the file committer publishes atomically.

    The current version and the one before it are kept; a version that this object wrote is
    removed when the second one after it has been committed. Versions written by earlier runs stay.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_cols=("website",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_cols = tuple(partition_cols)
        self._known: tuple[int, str] | None = None  # (version, folder) last read or written
        self._written: list[str] = []  # folders that this object made and has not removed

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    _LOG_SCHEMA = T.StructType(
        [T.StructField("version", T.LongType()), T.StructField("folder", T.StringType())]
    )

    def _log(self) -> DataFrame:
        return self.spark.read.schema(self._LOG_SCHEMA).json(self._log_path)

    def _current(self) -> tuple[int, str] | None:
        if self._known is not None:
            return self._known
        try:
            rows = self._log().orderBy(F.col("version").desc()).limit(1).collect()
        except Exception as err:  # the log does not exist before the first commit
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        if rows:
            self._known = (rows[0]["version"], rows[0]["folder"])
        return self._known

    def current_folder(self) -> str | None:
        """Folder of the newest committed version (this object assumes it is the only writer)."""
        current = self._current()
        return current[1] if current else None

    def folders(self) -> list[str]:
        """Folders of all stored versions, superseded ones included."""
        if self._current() is None:
            return []
        logged = [row["folder"] for row in self._log().select("folder").distinct().collect()]
        return [folder for folder in logged if self._files(folder).exists(self._path(folder))]

    def _path(self, folder: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(folder)

    def _files(self, folder: str):
        """The file system that holds a folder."""
        return self._path(folder).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.current_folder() is not None

    def read(self) -> DataFrame:
        folder = self.current_folder()
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return read_partitioned(self.spark, folder, self.schema, self.partition_cols)

    def replace(self, df: DataFrame) -> DataFrame:
        """Stage `df` in a new folder, then commit it as the current version; return it read back."""
        folder = f"{self.root}/v-{uuid.uuid4().hex}"
        df, parts = _with_parts(df.select(*self.schema.names), self.partition_cols)
        (
            df.hint("rebalance", *parts)
            .write.mode("errorifexists")
            .option("compression", COMPRESSION)
            .partitionBy(*parts)
            .parquet(folder)
        )
        current = self._current()
        version = (current[0] if current else 0) + 1
        self.spark.createDataFrame([(version, folder)], self._LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).json(self._log_path)
        self._known = (version, folder)
        self._written.append(folder)
        while len(self._written) > 2:
            superseded = self._written.pop(0)
            self._files(superseded).delete(self._path(superseded), True)
        return self.read()


class StepLog:
    """Append-only record of completed (day, step) pairs, so a stopped run can resume."""

    _SCHEMA = T.StructType([T.StructField("day", T.StringType()), T.StructField("step", T.StringType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def done(self) -> set[tuple[str, str]]:
        try:
            rows = self.spark.read.schema(self._SCHEMA).json(self.path).distinct().collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return set()
            raise
        return {(r["day"], r["step"]) for r in rows}

    def mark(self, day: str, step: str) -> None:
        self.spark.createDataFrame([(day, step)], self._SCHEMA).coalesce(1).write.mode(
            "append"
        ).json(self.path)
