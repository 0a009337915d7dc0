"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape the dollar sign so that Spark does not apply variable substitution to ``${name}``.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})


def named_exprs(**exprs: str) -> list[Column]:
    """Convert ``name="expression"`` arguments to aliased columns for ``select`` or ``agg``."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return named_exprs(**{column: f"sum({column})" for column in columns})


def sql_string_list(values: Iterable[str | None]) -> str:
    """Format strings as comma-separated SQL literals."""
    return ", ".join(
        "NULL" if value is None else f"'{value.translate(_ESCAPES)}'"
        for value in values
    )
