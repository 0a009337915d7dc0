"""Reference DuckDB queries that define each job's expected output, not optimized for scale.

The tests compare each job with the query of the same name. The queries are never run on Spark.
"""

from __future__ import annotations

from importlib.resources import files

_COMMON_TABLES_FILE = "common_tables"


def get_statement(name: str) -> str:
    """Return a job's reference SQL, which reads from views named after the tables."""
    return (
        f"{_read_sql_file(_COMMON_TABLES_FILE)}SELECT * FROM (\n{_read_sql_file(name)})"
    )


def list_statement_names() -> list[str]:
    """List the jobs that have a reference query."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        {name.removesuffix(".sql") for name in filenames if name.endswith(".sql")}
        - {_COMMON_TABLES_FILE}
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
