"""Shared streaming job logic: file sources and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from scorewright.functions.columns import named_exprs
from scorewright.schema import Table
from scorewright.sources.store import Store, TableFiles
from scorewright.workspace import scratch_space

# Late data is always accepted, so no watermark evicts state. Use RocksDB to keep it on disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark ignores files more than a week older than the newest file.
SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

_settings_lock = Lock()


@dataclass
class BatchUpdate:
    """The staged output of one micro-batch, to be committed atomically."""

    replace: Mapping[str, TableFiles] = field(default_factory=dict)
    append: Mapping[str, TableFiles] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    views: Mapping[str, str] = field(default_factory=dict)


class StreamJob(ABC):
    """Base class for jobs that update ``store`` as Parquet files arrive for the ``streams`` tables.

    Spark retries the last micro-batch after a failure. To keep writes idempotent, the batch ID is
    committed together with the batch's rows, and batches that are already committed are skipped.
    Static tables are read from ``data_dir`` as of job start.
    """

    name: ClassVar[str]
    streams: ClassVar[tuple[Table, ...]]
    order_matters: ClassVar[bool] = False

    def __init__(self, store: Store, data_dir: str):
        self.store = store
        self.data_dir = data_dir

    def prepare(self, *stream_dfs: DataFrame) -> DataFrame:
        """Build the streaming part of the plan from one DataFrame per table in ``streams``."""
        return stream_dfs[0]

    @abstractmethod
    def write(self, batch_df: DataFrame) -> BatchUpdate:
        """Stage the output of one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output table as of the last committed batch."""

    def start(
        self,
        input_dirs: str | Mapping[str, str],
        interval: str | None = None,
        files_per_batch: Mapping[str, int] | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process available files and stop, or trigger every ``interval`` (e.g. "1 minute").

        ``input_dirs`` is a folder with one subfolder per streamed table, or a mapping from table
        name to folder. ``state_partitions`` cannot be changed after the first start.
        """
        spark = self.store.spark

        def read_stream(table: Table) -> DataFrame:
            reader = spark.readStream.schema(table.ddl).options(**SOURCE_OPTIONS)
            if files_per_batch:
                reader = reader.option(
                    "maxFilesPerTrigger", files_per_batch[table.name]
                )
            is_root_dir = isinstance(input_dirs, str)
            folder = (
                f"{input_dirs}/{table.name}" if is_root_dir else input_dirs[table.name]
            )
            return reader.parquet(folder)

        writer = (
            self.prepare(*map(read_stream, self.streams))
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
            .option("checkpointLocation", f"{self.store.root}/_checkpoints/{self.name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _override_stream_settings(spark, state_partitions):
            return writer.start()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"{self.name} batch"
        if batch_id <= self.store.notes.get(progress_key, -1):
            # Spark commits its state store only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_space(self.store.spark):
            update = self.write(batch_df)
        metadata = {**update.notes, progress_key: batch_id}
        self.store.publish(update.replace, update.append, metadata, update.views)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. The batch timestamp, which is stable across retries, identifies new rows.
    """
    timestamped_df = stream_df.withColumn("_seen_at", current_timestamp())
    flagged_df = timestamped_df.groupBy(stream_df.columns).agg(
        *named_exprs(_new="min(_seen_at) = max(_seen_at)")
    )
    return flagged_df.filter("_new").drop("_new")


@contextmanager
def _override_stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session config so that a starting query inherits it."""
    with _settings_lock:
        overrides = {
            k: v
            for k, v in STATE_STORE_DEFAULTS.items()
            if spark.conf.get(k, None) is None
        }
        if state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
