"""Tables cut into buckets by a hash of their key, in which single buckets are replaced.

A change to a few keys then costs as much as their buckets, not as much as the table. New contents
of buckets are staged in a folder of their own:

    v-<id>/bucket=<n>/     the rows of bucket n in one version
    _commits/<number>      a commit: for every bucket, the folder that holds its current version

A commit may carry a note on what the table was made from. It lists all buckets, so it becomes valid as a whole when its file is renamed into place. A
run that stops before that leaves the table as it was; the files of all other buckets stay untouched.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import EMPTIED, read_partitioned, write_partitions

BUCKET = "bucket"


class BucketedTable:
    """A table with one writer at a time, whose rows lie in the bucket that their key hashes to.

    buckets: how many a new table gets; an existing one keeps its own number. Choose it so that a
    bucket fills a few files of some hundred megabytes. The version of a bucket before the current
    one stays for running readers; older ones that this object wrote are removed.
    upkeep: further columns, stored if the rows have them, which only `read(..., upkeep=True)` returns.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str] = ("uid", "website"), buckets: int = 16,
        upkeep: T.StructType | None = None,
    ):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, tuple(key)
        self._new_buckets, self._upkeep = buckets, upkeep or T.StructType()
        self._note: dict | None = None  # of the last commit
        self._state: tuple[int, list[str | None]] | None = None  # number of the last commit, folder of each bucket
        self._made: set[tuple[str, int]] = set()
        self._before: dict[int, str | None] = {}

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        files, path = self._files(), self._path(folder)
        return [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []

    def _current(self) -> tuple[int, list[str | None]]:
        if self._state is None:
            commits = sorted(name for name in self._names(f"{self.root}/_commits") if name.isdigit())
            if commits:
                text = self.spark.read.text(f"{self.root}/_commits/{commits[-1]}", wholetext=True).first()[0]
                held = json.loads(text)
                if isinstance(held, dict):
                    held, self._note = held["folders"], held["note"]
                self._state = int(commits[-1]), held
            else:
                self._state = 0, [None] * self._new_buckets
        return self._state

    def _commit(self, folders: list[str | None], note: dict | None = None) -> None:
        files, number = self._files(), self._current()[0] + 1
        staged, final = (self._path(f"{self.root}/_commits/{name}") for name in (f"_{uuid.uuid4().hex}", f"{number:012d}"))
        out = files.create(staged)
        out.write(bytearray(json.dumps(folders if note is None else {"folders": folders, "note": note}).encode()))
        out.close()
        if files.exists(final) or not files.rename(staged, final):
            raise RuntimeError(f"{self.root} was changed by another writer")
        self._state, self._note = (number, folders), note

    def commits(self) -> int:
        """How often the table has been changed."""
        return self._current()[0]

    def note(self) -> dict | None:
        """What the last change noted; None if it noted nothing."""
        self._current()
        return self._note

    def bucket(self) -> Column:
        """The bucket of a row, from its key columns."""
        return F.pmod(F.xxhash64(*self.key), F.lit(len(self._current()[1]))).cast("int")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the given keys; at most as many as the table has."""
        return sorted(row[0] for row in keys.select(self.bucket()).distinct().collect())

    def folders(self) -> list[str]:
        """The folders of all stored versions, superseded ones included."""
        return [f"{self.root}/{name}" for name in self._names(self.root) if name.startswith("v-")]

    def current_buckets(self) -> dict[str, list[int]]:
        """The folders that hold current versions, each with its current buckets."""
        held: dict[str, list[int]] = {}
        for bucket, name in enumerate(self._current()[1]):
            if name:
                held.setdefault(f"{self.root}/{name}", []).append(bucket)
        return held

    def exists(self) -> bool:
        return self._current()[0] > 0

    def read(self, buckets: Iterable[int] | None = None, upkeep: bool = False) -> DataFrame:
        """The current rows of the whole table, or of some buckets."""
        fields = [*self.schema.fields, *(self._upkeep.fields if upkeep else [])]
        folders = self._current()[1]
        wanted = range(len(folders)) if buckets is None else buckets
        paths = [f"{self.root}/{folders[b]}/{BUCKET}={b}" for b in wanted if folders[b]]
        if not paths:
            return self.spark.createDataFrame([], T.StructType(fields))
        stored = self.spark.read.schema(T.StructType([*fields, T.StructField(EMPTIED, T.BooleanType())])).parquet(*paths)
        return stored.where(F.col(EMPTIED).isNull()).select(*[f.name for f in fields])

    def replace(
        self, df: DataFrame, buckets: Iterable[int] | None = None, staying: DataFrame | None = None, note: dict | None = None,
    ) -> DataFrame:
        """Make `df` all that the given buckets (or the table) hold; returns the table read back.

        `staying` are further rows for them, read from this table: they already lie together by bucket
        and are written by the tasks that read them, while `df` is shuffled into files of a good size.
        `note` is kept with this change until the next one.
        """
        folders = list(self._current()[1])
        replaced = range(len(folders)) if buckets is None else list(buckets)
        if replaced:
            name = f"v-{uuid.uuid4().hex}"
            further = [c for c in self._upkeep.names if c in df.columns]
            columns = [*self.schema.names, *further, self.bucket().alias(BUCKET)]
            rows = df.select(*columns)
            if staying is not None:
                rows = rows.hint("rebalance", BUCKET).unionByName(staying.select(*columns))
            write_partitions(rows, f"{self.root}/{name}", (BUCKET,), balance=staying is None)
            written = {int(part.split("=")[1]) for part in self._names(f"{self.root}/{name}") if part.startswith(f"{BUCKET}=")}
            if not written <= set(replaced):
                raise ValueError("the rows belong to other buckets than those to replace")
            superseded = [(b, self._before.get(b)) for b in replaced]
            self._before.update((b, folders[b]) for b in replaced)
            for b in replaced:
                folders[b] = name if b in written else None
            self._commit(folders, note)
            self._made |= {(name, b) for b in written}
            for b, old in superseded:
                if (old, b) in self._made:
                    self._made.remove((old, b))
                    self._files().delete(self._path(f"{self.root}/{old}/{BUCKET}={b}"), True)
        return self.read()

    def upsert(self, rows: DataFrame, row_key: Sequence[str]) -> None:
        """Insert `rows`, or replace those with the same `row_key` (NULL equals NULL), which holds the
        table's key; only the buckets of `rows` are read and written."""
        buckets = self.buckets_of(rows)
        if not buckets:
            return
        new = rows.select(*[F.col(k).alias(f"new_{k}") for k in row_key])
        same = F.lit(True)
        for k in row_key:
            same &= F.col(k).eqNullSafe(F.col(f"new_{k}"))
        kept = self.read(buckets).join(new, same, "left_anti")
        self.replace(kept.unionByName(rows.select(*self.schema.names)), buckets)

    def erase(self, keys: DataFrame) -> int:
        """Delete the rows of the given keys (NULL equals NULL) from the table and from all its older
        versions; returns how many the table held."""
        buckets = self.buckets_of(keys)
        named = keys.select(*[F.col(k).alias(f"erased_{k}") for k in self.key]).distinct()
        listed = F.lit(True)
        for k in self.key:
            listed &= F.col(k).eqNullSafe(F.col(f"erased_{k}"))
        stored = self.read(buckets, upkeep=True)
        removed = stored.join(named, listed, "left_semi").count()
        if removed:
            self.replace(stored.join(named, listed, "left_anti"), buckets)
        inside = F.col(BUCKET).isin(buckets)
        schema = T.StructType([*self.schema.fields, *self._upkeep.fields, T.StructField(BUCKET, T.IntegerType())])
        for folder in self.folders():
            old = read_partitioned(self.spark, folder, schema, (BUCKET,)).where(inside)
            if not old.join(named, listed, "left_semi").isEmpty():
                write_partitions(old.join(named, listed, "left_anti"), folder, (BUCKET,), replacing=inside)
        return removed
