"""Session helpers: where jobs keep the files they write.

Jobs that store tables, checkpoints or stream progress put them under a
shared folder. The folder comes from the session's ``spark.checkpoint.dir``
setting (or the SparkContext's checkpoint directory), which on a cluster names
storage that every executor can reach. Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

#: Lets Spark delete a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: For each open block of ``temporary_stages``, the folders to delete at its end. Every thread has its own blocks.
_open_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("open_blocks", default=())

#: Writes that rely on ``SHUFFLE_CLEANUP`` now, per session, and the setting to put back after the last one.
_cleaning: dict[int, tuple[int, str]] = {}
_cleaning_lock = Lock()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to storage every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint() at the shared folder when it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def job_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/castellan/{label}/{uuid.uuid4().hex}"


def warehouse_root(spark: SparkSession) -> str:
    """Default root under which stored tables live, one folder per table version."""
    return f"{shared_root(spark)}/castellan/warehouse"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used for intermediate results that a plan reads many times: Spark computes
    them once, the read-back scan carries real sizes for join planning, and a
    lost executor never forces recomputing them. The shuffle files behind the
    stage go as soon as it is written, as nothing reads them again.
    """
    return _store(df, _open_blocks.get()[-1:])


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Turn the setting on for as long as any thread needs it."""
    session = id(spark)
    with _cleaning_lock:
        writes, before = _cleaning.get(session, (0, spark.conf.get(SHUFFLE_CLEANUP)))
        _cleaning[session] = writes + 1, before
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleaning_lock:
            writes, before = _cleaning.pop(session)
            if writes > 1:
                _cleaning[session] = writes - 1, before
            else:
                spark.conf.set(SHUFFLE_CLEANUP, before)


def _store(df: DataFrame, blocks: tuple[list[str], ...]) -> DataFrame:
    spark = df.sparkSession
    path = job_folder(spark, "stage")
    for block in blocks:
        block.append(path)
    with _shuffle_cleanup(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the stages that ``materialize`` stores inside the block when it ends.

    Yields a function that stores a result which is still needed after the block.
    """
    own: list[str] = []
    blocks = _open_blocks.get()
    opened = _open_blocks.set((*blocks, own))
    try:
        yield lambda df: _store(df, blocks[-1:])
    finally:
        _open_blocks.reset(opened)
        context = spark.sparkContext
        for folder in own:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
