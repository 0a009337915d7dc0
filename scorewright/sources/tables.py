"""Load tables from a folder using their declared schemas, without schema inference."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewright.dataset import Dataset
from scorewright.schema import STORED_TABLES, TABLES, Table
from scorewright.sources.store import MissingTableError, Store, TableFiles


def load_tables(
    spark: SparkSession, folder: str, require: Iterable[Table] = ()
) -> Dataset:
    """Load the latest version of a store, or a plain folder of ``<table>.parquet`` tables.

    A missing table raises immediately if it is in ``require``, and otherwise on first access.
    """
    source = Store(spark, folder)

    def load_table(name: str) -> DataFrame:
        return (
            source.table(name)
            if source.version
            else source.read(_resolve_table(source, name))
        )

    dataset = Dataset(load_table)
    for table in require:
        dataset.table(table.name)
    return dataset


def write_snapshot(dataset: Dataset, store: Store) -> None:
    """Copy the six stored tables into ``store`` and commit them atomically."""
    store.save(
        {
            table.name: dataset.table(table.name).select(table.columns)
            for table in STORED_TABLES
        }
    )


def register_external_tables(
    store: Store, folder: str, tables: Iterable[Table]
) -> None:
    """Register tables from ``folder`` that are missing from ``store``, without copying data.

    The store references the files in place, so they must not be moved or modified.
    """
    source = Store(store.spark, folder)
    external_tables = {
        t.name: _resolve_table(source, t.name)
        for t in tables
        if t.name not in store.tables
    }
    if external_tables:
        store.publish(replace=external_tables)


def list_table_names(spark: SparkSession, folder: str) -> list[str]:
    """List the tables and views of a store, or the declared tables present in a plain folder."""
    source = Store(spark, folder)
    if source.version:
        return [*source.tables, *source.views]
    return [
        name for name in TABLES if source.files.exists(f"{source.root}/{name}.parquet")
    ]


def list_table_paths(spark: SparkSession, folder: str, table: Table) -> list[str]:
    """List the file or folder paths of a table."""
    return _resolve_table(Store(spark, folder), table.name).folders


def compute_source_fingerprint(
    spark: SparkSession, folder: str, tables: Iterable[Table]
) -> str:
    """Fingerprint a folder's current contents so a restarted job can detect changed input."""
    source = Store(spark, folder)
    if source.version:
        return f"{source.root}@{source.version}"
    fingerprints = [
        source.files.stamp(_resolve_table(source, table.name).folders[0])
        for table in tables
    ]
    return f"{source.root}@{','.join(fingerprints)}"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _resolve_table(source: Store, name: str) -> TableFiles:
    """Resolve a table's schema and absolute paths in a store or a plain folder."""
    if name in source.tables:
        return TableFiles(source.tables[name].schema, source.paths(source.tables[name]))
    path = f"{source.root}/{name}.parquet"
    if source.version or name not in TABLES or not source.files.exists(path):
        raise MissingTableError(f"{source.root} has no table {name}")
    return TableFiles(TABLES[name].ddl, [path])
