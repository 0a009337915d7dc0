"""Backfill a streaming job from static tables."""

from __future__ import annotations

import math
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame

from scorewright.operators.sizes import estimate_input_bytes, shuffle_partitions
from scorewright.schema import Table
from scorewright.sources.tables import (
    load_tables,
    compute_source_fingerprint,
    list_table_paths,
)
from scorewright.streaming.job import StreamJob
from scorewright.workspace import run_concurrently

# Each state partition writes files on every batch, so small backfills use fewer partitions.
INPUT_BYTES_PER_STATE_PARTITION = 1 << 20


def replay(job: StreamJob, num_batches: int = 3) -> DataFrame:
    """Replay the job's source tables in about ``num_batches`` batches and return its result.

    An interrupted replay resumes where it left off.
    """
    store = job.store
    replay_config = [
        compute_source_fingerprint(store.spark, job.data_dir, job.streams),
        num_batches,
    ]
    if store.remember("replay", lambda: replay_config) != replay_config:
        raise ValueError(
            f"{store.root} holds a replay of other input. Use a new output folder."
        )
    if job.order_matters:
        _replay_in_order(job, num_batches)
    else:
        _replay_files(job, num_batches)
    return job.result()


def _replay_files(job: StreamJob, num_batches: int) -> None:
    """Stream each table's files in place if possible, or else from a copy split into more files."""
    store, spark = job.store, job.store.spark
    source = load_tables(spark, job.data_dir)

    def prepare_input(table: Table) -> tuple[str, int]:
        df = source.table(table.name).select(table.columns)
        folders = list_table_paths(spark, job.data_dir, table)
        if not _can_stream_in_place(folders, df.inputFiles(), num_batches):
            folders = [f"{store.root}/_arrivals/{table.name}/{uuid4().hex}"]
            rows_per_file = math.ceil(df.count() / num_batches)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(folders[0])
        files = spark.read.schema(table.ddl).parquet(folders[0]).inputFiles()
        return folders[0], max(1, len(files) // num_batches)

    inputs = store.remember(
        "replay files",
        lambda: list(run_concurrently(spark, prepare_input, job.streams)),
    )
    folders, files_per_batch = {}, {}
    for table, (folder, num_files) in zip(job.streams, inputs, strict=True):
        folders[table.name], files_per_batch[table.name] = folder, num_files
    input_bytes = sum(
        estimate_input_bytes(source.table(table.name)) for table in job.streams
    )
    state_partitions = min(
        input_bytes // INPUT_BYTES_PER_STATE_PARTITION + 1, shuffle_partitions(spark)
    )
    job.start(folders, None, files_per_batch, state_partitions).awaitTermination()


def _can_stream_in_place(
    folders: list[str], files: list[str], num_batches: int
) -> bool:
    """Check for a single folder with enough files and no Hive-style partition columns."""
    has_enough_files = len(files) >= max(num_batches, 2)
    return (
        len(folders) == 1
        and has_enough_files
        and not any("=" in path for path in files)
    )


def _replay_in_order(job: StreamJob, num_batches: int) -> None:
    """Replay the table by ascending ID range, fully processing each range before the next."""
    store, spark, (table,) = job.store, job.store.spark, job.streams
    df = load_tables(spark, job.data_dir).table(table.name)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = store.remember(
        "replay cuts", lambda: df.approxQuantile(table.key, probabilities, 0.01)
    )
    bound_predicates = [
        "false",
        *(f"{table.key} <= {int(boundary)}" for boundary in boundaries),
        "true",
    ]
    input_dir = f"{store.root}/_arrivals"
    fs = store.files
    batch_filters = {
        f"{input_dir}/{table.name}/{batch_index}": f"{upper} AND NOT ({lower})"
        for batch_index, (lower, upper) in enumerate(pairwise(bound_predicates))
    }

    def stage_input(target: str) -> list[str]:
        """Write a batch to a staging folder so that the stream never reads a partial write."""
        if fs.exists(target):
            return []
        return store.paths(store.write("_deliveries", df.filter(batch_filters[target])))

    for target, staged_paths in zip(
        batch_filters, run_concurrently(spark, stage_input, batch_filters), strict=True
    ):
        if staged_paths:
            fs.move(staged_paths[0], target)
        job.start(input_dir).awaitTermination()
