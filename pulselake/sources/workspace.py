"""Working space on the storage that all executors share, named by ``spark.checkpoint.dir``."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pulselake.session import default_settings, is_single_machine
from pulselake.sources.storage import Storage

Store = Callable[[DataFrame], DataFrame]

# A step's shuffle files are no longer needed once its table is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured on a cluster.

    A single-machine session falls back to ``$PULSELAKE_WORK_DIR``, and then to a folder in its warehouse.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    folder = folder or os.environ.get("PULSELAKE_WORK_DIR")
    return (
        folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/pulselake-work"
    ).rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Inside a ``temporary_results`` block, it is deleted on exit."""
    return f"{_temporary_folder.get() or shared_folder(spark)}/{prefix}-{uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new unpartitioned Parquet table and read it back. The path must not exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Compute ``rows`` once and persist them in a table that survives executor loss."""
    return write_table(rows, new_folder(rows.sparkSession, prefix))


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, for rows that are needed only within the block.

    Pass ``spark`` to read them back in another session; a stateful stream's session lacks adaptive query execution.
    """
    spark = spark or rows.sparkSession
    parent = shared_folder(spark)
    with Storage(spark, parent).working_folder(parent) as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a job's intermediate results. Its tables are deleted on exit."""
    parent = shared_folder(spark)
    with Storage(spark, parent).working_folder(parent) as folder, default_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS
    ):
        yield lambda rows: write_table(rows, f"{folder}/{uuid4().hex}")


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the result tables materialized by operators called within the block."""
    parent = shared_folder(spark)
    with Storage(spark, parent).working_folder(parent) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)
