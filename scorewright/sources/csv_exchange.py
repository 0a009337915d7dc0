"""Lossless CSV import and export for exchanging tables with databases and dashboards.

The dialect is RFC 4180 in UTF-8 with a header row. Nulls are written as empty fields and empty
strings as ``""``, so no string has to be reserved as a null marker.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scorewright.dataset import Dataset
from scorewright.schema import STORED_TABLES, TABLES
from scorewright.workspace import run_concurrently

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With the default value, the parser drops NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each file is read by a single task.
ROWS_PER_FILE = 2_000_000


def export_csv(dataset: Dataset, folder: str) -> None:
    """Write each of the six stored tables to ``<folder>/<table>``, which must not already exist."""
    tables = {
        table.name: dataset.table(table.name).select(table.columns)
        for table in STORED_TABLES
    }

    def export_table(name: str) -> None:
        tables[name].write.options(
            **CSV_OPTIONS,
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            maxRecordsPerFile=ROWS_PER_FILE,
        ).csv(f"{folder}/{name}")

    list(run_concurrently(dataset.models.sparkSession, export_table, tables))


def read_csv(spark: SparkSession, folder: str) -> Dataset:
    """Read CSV tables from ``<folder>/<table>``. Mismatched headers or malformed records fail the read."""

    def read_table(name: str) -> DataFrame:
        reader = spark.read.schema(TABLES[name].ddl).options(
            **CSV_OPTIONS,
            multiLine=True,
            mode="FAILFAST",
            enforceSchema=False,
            unescapedQuoteHandling="RAISE_ERROR",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
            # Spark also reads "" as null unless nullValue is a string that never occurs in the data.
            nullValue=uuid4().hex,
        )
        return reader.csv(f"{folder}/{name}")

    return Dataset(read_table)
