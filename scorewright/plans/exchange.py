"""Jobs that import and export the six tables as Parquet snapshots or CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.reports.overview import table_row_counts
from scorewright.schema import STORED_TABLES
from scorewright.sources import csv_exchange
from scorewright.sources.store import Store
from scorewright.sources.tables import load_tables, write_snapshot
from scorewright.workspace import new_folder_path


def snapshot_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six tables to a snapshot, and return the ratings read back from it."""
    store = Store.for_output(spark, output_dir, "snapshot")
    write_snapshot(load_tables(spark, data_dir), store)
    return load_tables(spark, store.root, require=STORED_TABLES).evaluations


def export_csv(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Export the six tables as CSV, one directory per table, and return row counts."""
    tables = load_tables(spark, data_dir)
    csv_exchange.export_csv(tables, output_dir)
    return table_row_counts(tables)


def import_csv(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Import six CSV directories as a snapshot and return row counts. Fails on any bad record."""
    store = Store(spark, output_dir)
    write_snapshot(csv_exchange.read_csv(spark, data_dir), store)
    return table_row_counts(store.dataset())


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the six tables as CSV, reimport them, and return the imported responses."""
    base_dir = output_dir or new_folder_path(spark, "exchange")
    export_csv(spark, data_dir, f"{base_dir}/csv")
    import_csv(spark, f"{base_dir}/csv", f"{base_dir}/imported")
    return load_tables(spark, f"{base_dir}/imported").responses
