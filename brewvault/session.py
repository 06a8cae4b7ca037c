"""Session-level helpers: scratch space, lineage cuts and size-checked broadcasts.

Operators leave the caller's session settings as they were. Scratch data goes under the
shared folder the cluster names in ``spark.checkpoint.dir``, never a machine-local
temporary folder, so that a lost executor can be replaced without losing work.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
# Day-grained tables (one row per calendar day) and category tables stay far below it.
BROADCAST_MAX_ROWS = 200_000

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: brewvault needs a shared folder for "
            "intermediate tables and streaming progress"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one intermediate table."""
    return f"{checkpoint_root(spark)}/brewvault-{uuid.uuid4().hex}/{label}"


# Folders of stored tables by the ``temporary_tables`` block that will delete them.
_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("temporary_tables", default=())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize` stores inside the block when it ends.

    Frames that still read them are of no use afterwards, so a result that outlives the block
    is stored in it with ``keep=True``. Only folders written in the block are deleted.
    """
    own: list[str] = []
    token = _blocks.set((*_blocks.get(), own))
    try:
        yield
    finally:
        _blocks.reset(token)
        for path in own:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a job's shuffle files as soon as the job ends, not when the driver
    happens to collect its garbage. The session's own setting is put back afterwards."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage of multi-step jobs (several fitted statistics in a row) so
    that each later action scans the stored rows instead of recomputing the plan, and a
    lost executor only recomputes from the stored table. The job's shuffle files go once
    the table is written: long jobs would otherwise fill the executors' disks. ``keep`` leaves
    the table to the next outer :func:`temporary_tables` block, if any.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    blocks = _blocks.get()[:-1] if keep else _blocks.get()
    if blocks:
        blocks[-1].append(path)
    with _shuffles_freed(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows``.

    Above the bound the frame is returned unmarked, so the join falls back to a shuffle
    join planned by Spark (sort-merge, or a runtime broadcast chosen by adaptive execution).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
