"""DuckDB reference SQL for the exact corpus queries. Each file is named after its query."""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
