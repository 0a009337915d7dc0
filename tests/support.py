"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scorewright import Dataset, schema
from scorewright.session import session_builder

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,1)": pa.decimal128(3, 1),
    "decimal(7,2)": pa.decimal128(7, 2),
    "decimal(10,4)": pa.decimal128(10, 4),
}

# Test queries are too short for the optimising JIT compiler to pay off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Every write task deserialises the whole Hadoop configuration, most of which is unused locally.
CLUSTER_ONLY_SETTINGS = r"^(yarn|dfs|ipc|mapreduce|fs\.s3a|fs\.azure|fs\.viewfs)\."


def create_local_session() -> SparkSession:
    """Create a local session in a time zone with DST, which must not affect any result."""
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    hadoop_conf = session.sparkContext._jsc.hadoopConfiguration()
    for name in list(hadoop_conf.getValByRegex(CLUSTER_ONLY_SETTINGS)):
        hadoop_conf.unset(name)
    return session


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted trailing columns are null."""
    rows, columns = list(rows), {}
    for position, field in enumerate(schema.TABLES[name].fields):
        values = [row[position] if position < len(row) else None for row in rows]
        if field.type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[field.name] = pa.array(values, ARROW_TYPES[field.type])
    return pa.table(columns)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in schema.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def dataset(spark: SparkSession, **tables: Iterable[Sequence]) -> Dataset:
    """Build an in-memory dataset. Omitted tables are empty."""
    return Dataset(
        lambda name: spark.createDataFrame(
            make_arrow_table(name, tables.get(name, [])), schema.TABLES[name].ddl
        )
    )


def with_sequential_ids(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend a sequential ID, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def make_ratings(scores_by_response: dict[int, Sequence]) -> list[tuple]:
    """Build ratings for one criterion, with a different evaluator for each score of a response."""
    return with_sequential_ids(
        (response_id, evaluator_id, 1, score)
        for response_id, scores in scores_by_response.items()
        for evaluator_id, score in enumerate(scores, start=1)
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return arrow_rows(run_sql(data_dir, sql))


def arrow_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], error=1e-9
) -> None:
    """Assert that rows match, ignoring order and comparing floats with tolerance ``error``."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=error, abs_tol=error)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for got, want in zip(actual, expected, strict=False):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_explain_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted plan, including scan details, without executing it."""
    explain_mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode
    return df._jdf.queryExecution().explainString(explain_mode.fromString("formatted"))
