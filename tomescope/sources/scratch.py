"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tomescope.session import is_local
from tomescope.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by `spark.checkpoint.dir`, which is optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        folder = filesystem.create_temporary_folder(spark, tempfile.gettempdir())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the application or the enclosing `materialize_result` exits."""
    return filesystem.create_temporary_folder(
        spark, _working_folder.get() or get_shared_folder(spark)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table so multiple passes can read them without recomputation.

    Unlike a cache, the table survives executor loss and lets each pass prune columns.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate scratch tables it created."""
    result_folder = create_scratch_folder(spark)
    with filesystem.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _working_folder.set(folder)
        try:
            return _write_and_reload(build_df(), result_folder)
        finally:
            _working_folder.reset(token)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the block, so long-running streams do not accumulate scratch files."""
    spark = rows.sparkSession
    with filesystem.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield _write_and_reload(rows, folder)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder to truncate lineage, preserving partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors during an iterative fit; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
