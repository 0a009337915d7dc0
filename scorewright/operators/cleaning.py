"""Cleaning: deduplicate prompts, cascade the deletes to dependent rows, and repair fields.

Among prompts with identical text, the one with the lowest id is kept. Responses to the duplicates
and their ratings are deleted, not reassigned. Existing orphan rows are kept for audits to report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs
from scorewright.functions.text import text_digest, normalize_category, word_count
from scorewright.operators.rows import deduplicate_by_key
from scorewright.operators.sizes import materialize_for_reuse
from scorewright.operators.skew import join_parent, lookup
from scorewright.schema import EVALUATIONS, PROMPTS, RESPONSES, TABLES, Table

CLEANED_TABLES = (EVALUATIONS, RESPONSES, PROMPTS)

# SQL expression for the repaired value of each column that cleaning modifies.
REPAIRS = {
    "category": normalize_category(),
    "response_text": "trim(response_text)",
    "word_count": f"coalesce(word_count, {word_count('response_text')})",
}


def duplicate_prompts(dataset: Dataset) -> DataFrame:
    """Return duplicated prompt texts, ordered by descending number of copies.

    Copies are counted by digest, and the text is joined back only for duplicates.
    """
    counts = dataset.prompts.groupBy(expr(text_digest("prompt_text")))
    counts = counts.agg(*named_exprs(prompt_id="min(prompt_id)", num_copies="count(*)"))
    duplicates = materialize_for_reuse(
        counts.filter("num_copies > 1").select("prompt_id", "num_copies")
    )
    texts = join_parent(dataset.prompts, duplicates, "prompt_id").select(
        "prompt_text", "num_copies"
    )
    # Break ties by hash to avoid skew: most texts have two copies, and a sort cannot split equal
    # keys across partitions.
    return texts.orderBy(desc("num_copies"), xxhash64("prompt_text"))


def dedup_prompts(prompts: DataFrame) -> DataFrame:
    """Keep the prompt with the lowest id for each text."""
    with_digest = prompts.withColumn("_digest", expr(text_digest("prompt_text")))
    return deduplicate_by_key(with_digest, ["_digest"], "prompt_id").drop("_digest")


def normalize_categories(prompts: DataFrame) -> DataFrame:
    """Normalize the case and surrounding spaces of ``category``."""
    return prompts.withColumn("category", expr(REPAIRS["category"]))


def trim_response_text(responses: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from ``response_text``."""
    return responses.withColumn("response_text", expr(REPAIRS["response_text"]))


def backfill_word_count(responses: DataFrame) -> DataFrame:
    """Backfill null ``word_count`` values from the response text. Existing counts are kept."""
    return responses.withColumn("word_count", expr(REPAIRS["word_count"]))


def apply_repairs(df: DataFrame) -> DataFrame:
    """Apply all repairs for the columns present, and flag changed rows as ``repaired``."""
    repairs = {name: REPAIRS[name] for name in df.columns if name in REPAIRS}
    is_changed = " OR ".join(
        f"{name} IS DISTINCT FROM {sql}" for name, sql in repairs.items()
    )
    columns = (f"{repairs.get(name, name)} AS {name}" for name in df.columns)
    return df.selectExpr(*columns, f"{is_changed or 'false'} AS repaired")


class CleanedDataset(Dataset):
    """A view of the ``raw`` dataset with cleaning applied."""

    def __init__(self, raw: Dataset):
        super().__init__(self._cleaned)
        self.raw = raw

    @property
    def deleted_prompt_ids(self) -> DataFrame:
        """Ids of duplicate prompts. The anti join uses unique ids, so a common text causes no skew."""

        def compute_ids() -> DataFrame:
            ids = self.raw.prompts.select("prompt_id")
            deduplicated = dedup_prompts(self.raw.prompts)
            return materialize_for_reuse(
                ids.join(deduplicated.select("prompt_id"), "prompt_id", "left_anti")
            )

        return self._once("deleted prompt ids", compute_ids)

    @property
    def deleted_response_ids(self) -> DataFrame:
        def compute_ids() -> DataFrame:
            ids = self.raw.responses.select("response_id", "prompt_id")
            deleted = lookup(ids, self.deleted_prompt_ids, "prompt_id", how="left_semi")
            return materialize_for_reuse(deleted.select("response_id"))

        return self._once("deleted response ids", compute_ids)

    def remaining(self, name: str) -> DataFrame:
        """Return a table's rows after deletes but before repairs."""
        df = self.raw.table(name)
        if name == PROMPTS.name:
            return dedup_prompts(df)
        return self.apply_deletes(TABLES[name], df)

    def before_deletes(self, table: Table) -> DataFrame:
        df = self.raw.table(table.name)
        return df if table is EVALUATIONS else apply_repairs(df).drop("repaired")

    def before_repairs(self, table: Table) -> tuple[DataFrame, set[str]]:
        return self.raw.table(table.name), {"word_count"}

    def apply_deletes(
        self, table: Table, df: DataFrame, skewed: bool = True
    ) -> DataFrame:
        if table not in CLEANED_TABLES:
            return df
        deleted_ids = (
            self.deleted_response_ids
            if table is EVALUATIONS
            else self.deleted_prompt_ids
        )
        join = lookup if skewed else join_parent
        return join(df, deleted_ids, *deleted_ids.columns, how="left_anti").select(
            df.columns
        )

    def _cleaned(self, name: str) -> DataFrame:
        df = self.remaining(name)
        return (
            apply_repairs(df).drop("repaired")
            if name in (PROMPTS.name, RESPONSES.name)
            else df
        )


def clean(dataset: Dataset) -> CleanedDataset:
    """Return the cleaned tables as DataFrames. Cleaning is idempotent."""
    return CleanedDataset(dataset)
