"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pennyloom.session import is_local
from pennyloom.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scope", default=None)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="pennyloom-")


def _get_shared_folder(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return (shared_dir or _get_local_temp_folder()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder configured by ``spark.checkpoint.dir``.

    The setting is optional only for local sessions, which fall back to a temporary folder.
    """
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, using ``read_session`` if provided.

    This permanently truncates the lineage and gives Spark size statistics for planning the next join.
    """
    spark = read_session or rows.sparkSession
    path = f"{_scope.get() or _get_shared_folder(spark)}/{prefix}-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Store results materialized in this context in a dedicated folder that is deleted on exit."""
    with Folder(spark, _get_shared_folder(spark)).temporary_subfolder() as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
