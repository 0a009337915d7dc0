"""A versioned store of Parquet tables with atomic multi-table commits.

Data is written to new folders, ``<root>/<table>/<id>``, and is invisible to readers until a
numbered manifest in ``<root>/_versions`` references it. An interrupted job therefore leaves the
previous version intact, and appends never rewrite existing data. A store supports one writer at
a time.

Manifests also hold views: Spark SQL with ``{table}`` placeholders, evaluated on every read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from copy import copy
from dataclasses import asdict, dataclass
from string import Formatter
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scorewright.dataset import Dataset
from scorewright.sources.files import FileSystem
from scorewright.workspace import run_concurrently, new_folder_path, scratch_space


class MissingTableError(LookupError):
    """Raised when a required table is not found in a folder."""


@dataclass(frozen=True)
class TableFiles:
    """The read schema and folder locations of a table's data files."""

    schema: str
    folders: list[str]


class Store:
    """A store pinned to one version: by default the latest when opened, advancing on each publish."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        self.version = self._latest_version() if version is None else version
        self.tables: dict[str, TableFiles] = {}
        self.views: dict[str, str] = {}
        self.notes: dict[str, Any] = {}
        if self.version:
            manifest = json.loads(
                self.files.read_text(self._manifest_path(self.version))
            )
            self.tables = {
                name: TableFiles(**entry) for name, entry in manifest["tables"].items()
            }
            self.views = manifest.get("views", {})
            self.notes = manifest["notes"]

    @classmethod
    def for_output(
        cls, spark: SparkSession, output_dir: str | None, label: str
    ) -> Store:
        """Open the store at ``output_dir``, defaulting to a new store in the shared folder."""
        return cls(spark, output_dir or new_folder_path(spark, label))

    def table(self, name: str, extra_columns: str = "") -> DataFrame:
        """Read a table or view. ``extra_columns`` is DDL for columns present in only some files."""
        if name in self.views:
            dependencies = {
                table for _, table, _, _ in Formatter().parse(self.views[name]) if table
            }
            return self.spark.sql(
                self.views[name], **{table: self.table(table) for table in dependencies}
            )
        if name not in self.tables:
            raise MissingTableError(f"{self.root} has no published table {name}")
        return self.read(self.tables[name], extra_columns)

    def dataset(self) -> Dataset:
        """Return a snapshot of this version's tables, isolated from later commits."""
        return Dataset(copy(self).table)

    def read(self, table_files: TableFiles, extra_columns: str = "") -> DataFrame:
        """Read the given data files, whether or not they have been published."""
        schema = (
            f"{table_files.schema}, {extra_columns}"
            if extra_columns
            else table_files.schema
        )
        return self.spark.read.schema(schema).parquet(*self.paths(table_files))

    def paths(self, table_files: TableFiles) -> list[str]:
        """Return absolute paths. The store's own folders are root-relative to keep it relocatable."""
        return [
            path if ":/" in path else f"{self.root}/{path}"
            for path in table_files.folders
        ]

    def write(self, name: str, df: DataFrame, schema: str | None = None) -> TableFiles:
        """Write table data without publishing it. ``schema`` may omit columns to hide them on read."""
        folder = f"{name}/{uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return TableFiles(schema or _schema_ddl(df), [folder])

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableFiles]:
        """Write multiple tables concurrently without publishing them."""
        table_files = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, table_files, strict=True))

    def write_parts(
        self, name: str, df: DataFrame, partition_column: str, values: Iterable[str]
    ) -> list[TableFiles]:
        """Write ``df`` partitioned by ``partition_column`` in one pass and return each value's files."""
        folder = f"{name}/{uuid4().hex}"
        df.write.partitionBy(partition_column).parquet(f"{self.root}/{folder}")
        partitions = (f"{folder}/{partition_column}={value}" for value in values)
        schema = _schema_ddl(df.drop(partition_column))
        return [
            TableFiles(
                schema,
                [partition] if self.files.exists(f"{self.root}/{partition}") else [],
            )
            for partition in partitions
        ]

    def publish(
        self,
        replace: Mapping[str, TableFiles] | None = None,
        append: Mapping[str, TableFiles] | None = None,
        notes: Mapping[str, Any] | None = None,
        views: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically commit data files, views and job metadata (``notes``) as a new version.

        Raises FileExistsError if another writer has published since this store was opened.
        """
        tables = {**self.tables, **(replace or {})}
        for name, new_files in (append or {}).items():
            existing_files = tables.get(name, TableFiles(new_files.schema, []))
            tables[name] = TableFiles(
                existing_files.schema, existing_files.folders + new_files.folders
            )
        notes = {**self.notes, **(notes or {})}
        retained_views = {
            name: sql for name, sql in self.views.items() if name not in (replace or {})
        }
        views = {**retained_views, **(views or {})}
        table_entries = {name: asdict(table) for name, table in tables.items()}
        manifest = {"tables": table_entries, "views": views, "notes": notes}
        path = self._manifest_path(self.version + 1)
        self.files.create_text(path, json.dumps(manifest, indent=1))
        self.version, self.tables, self.views, self.notes = (
            self.version + 1,
            tables,
            views,
            notes,
        )

    def save(
        self, tables: Mapping[str, DataFrame], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Write tables concurrently and publish them in one commit, replacing their contents."""
        self.publish(replace=self.write_all(tables), notes=notes)

    def remember(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return the metadata value for ``name``, computing and publishing it first if absent."""
        if name not in self.notes:
            self.publish(notes={name: compute_value()})
        return self.notes[name]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; streams create too many manifests to list."""
        latest, step = 0, 1
        while step:
            if self.files.exists(self._manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def publish_table(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Build and publish a table, replacing any existing one, then read it back from the store."""
    store = Store.for_output(spark, output_dir, name)
    with scratch_space(spark):
        store.save({name: build()})
    return store.table(name)


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
