"""Where a job may write: the shared folder named by the session's checkpoint setting."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

SCAN_SIZE = "spark.sql.files.maxPartitionBytes"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide scratch folder for tables and checkpoints.

    Uses `spark.checkpoint.dir` (or a checkpoint folder already set on the context). Only a
    local-mode session without either gets a fresh temporary folder of its own; on a cluster
    that setting must name shared storage, so its absence is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable: point the context at the shared folder if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"


def run_together(tasks: list[Callable[[], object]], threads: int = 4) -> list[object]:
    """Run independent Spark actions (such as writes of different tables) from a few driver
    threads, so their jobs share the cluster; re-raises the first failure."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


@contextmanager
def small_scans(spark: SparkSession, size: str = "32m") -> Iterator[None]:
    """Let each task of the actions in here read at most `size` of files, unless the session sets a size.

    Member rows are mostly repeated text: stored, they take a small part of the memory that they
    need when a task sorts them to keep one row per member, so Spark's usual 128 MB are too many.
    """
    if spark.conf.get(SCAN_SIZE, None) is not None:
        yield
        return
    spark.conf.set(SCAN_SIZE, size)
    try:
        yield
    finally:
        spark.conf.unset(SCAN_SIZE)
