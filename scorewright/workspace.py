"""Scratch storage for intermediate tables, and concurrent execution of independent steps.

Intermediate results are written to the shared folder set by ``spark.checkpoint.dir`` and never
stored on executors, so losing an executor only loses its running tasks.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from scorewright.sources.files import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 6

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_application_scratch: dict[str, str] = {}


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="scorewright-", ignore_cleanup_errors=True
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions have a default."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file:{_local_temp_dir().name}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/scorewright/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Scope intermediate tables to a ``with`` block and delete them on exit.

    DataFrames built in the block must therefore be written or collected before it exits.
    """
    folder = new_folder_path(spark, "scratch")
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        FileSystem(spark, folder).remove(folder)


def get_current_scratch() -> str | None:
    """Return the path of the active scratch space, if any."""
    return _scratch_folder.get()


def _get_default_scratch(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_scratch:
        folder = new_folder_path(spark, "scratch")
        FileSystem(spark, folder).create_temporary_folder(folder)
        _application_scratch[shared_folder] = folder
    return _application_scratch[shared_folder]


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame that reads it back.

    Like a checkpoint, this truncates the lineage. It also gives downstream joins accurate size
    statistics and enables column pruning. The files last until the current ``scratch_space`` exits
    or, outside one, until the application ends. They are read with ``spark``, which defaults to
    the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    folder = f"{get_current_scratch() or _get_default_scratch(spark)}/{uuid4().hex}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run ``func`` on each item as concurrent Spark jobs, and yield the results in order."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_STEPS)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        for future in futures:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)
