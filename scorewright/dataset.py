"""The tables of one evaluation project, as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from scorewright import schema
from scorewright.workspace import get_current_scratch


class Dataset:
    """A collection of named tables, loaded lazily so a job requires only the tables it reads.

    ``precomputed`` holds joins of these tables that a run has materialized for reuse by reports.
    """

    def __init__(self, table_loader: Callable[[str], DataFrame]):
        self._open_table = table_loader
        self._opened: dict[tuple[str, str | None], DataFrame] = {}
        self.precomputed: dict[str, DataFrame] = {}

    @staticmethod
    def of(**tables: DataFrame) -> Dataset:
        """Create a dataset from named DataFrames of any source, such as catalog tables."""
        return Dataset(tables.__getitem__)

    def table(self, name: str) -> DataFrame:
        return self._once(name, lambda: self._open_table(name))

    def _once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Memoize a DataFrame per scratch space, as it may depend on temporary tables there."""
        key = (name, get_current_scratch())
        if key not in self._opened:
            self._opened[key] = build_fn()
        return self._opened[key]

    def replace(self, **tables: DataFrame) -> Dataset:
        """Return a new dataset with the given tables replaced."""
        return Dataset(
            lambda name: tables[name] if name in tables else self.table(name)
        )

    def before_deletes(self, table: schema.Table) -> DataFrame:
        """Return ``table``, possibly including rows that cleaning would delete.

        An inner join with a cleaned parent table drops those rows anyway, so reports can use this
        to avoid a redundant join on the largest tables of a lazily cleaned dataset.
        """
        return self.table(table.name)

    def before_repairs(self, table: schema.Table) -> tuple[DataFrame, set[str]]:
        """Return ``table`` as stored, and the columns whose nulls cleaning backfills from text.

        Unlike filters on a repaired column, filters on this DataFrame are pushed down to the scan.
        """
        return self.table(table.name), set()

    def apply_deletes(
        self, table: schema.Table, df: DataFrame, skewed: bool = True
    ) -> DataFrame:
        """Apply the cleaning deletes to a DataFrame derived from ``before_deletes(table)``.

        Filtering or aggregating first reduces the join input. ``df`` must retain the parent's id
        column. Pass ``skewed=False`` if it has at most one row per parent.
        """
        return df

    def create_views(self, names: Iterable[str]) -> None:
        """Register the named tables as temporary views for ``spark.sql``."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)

    @property
    def models(self) -> DataFrame:
        return self.table(schema.MODELS.name)

    @property
    def prompts(self) -> DataFrame:
        return self.table(schema.PROMPTS.name)

    @property
    def responses(self) -> DataFrame:
        return self.table(schema.RESPONSES.name)

    @property
    def evaluators(self) -> DataFrame:
        return self.table(schema.EVALUATORS.name)

    @property
    def criteria(self) -> DataFrame:
        return self.table(schema.CRITERIA.name)

    @property
    def evaluations(self) -> DataFrame:
        return self.table(schema.EVALUATIONS.name)
