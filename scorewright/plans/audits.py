"""Jobs that run data quality checks on the stored tables and incoming submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright import schema
from scorewright.operators import audits, plausibility
from scorewright.operators.cleaning import clean
from scorewright.sources.store import Store
from scorewright.sources.tables import load_tables
from scorewright.workspace import scratch_space


def check_not_null(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Find nulls in required columns of the feeds, or of the stored tables if ``stored`` is set."""
    tables = schema.STORED_TABLES if stored else schema.FEEDS
    return audits.check_not_null(load_tables(spark, data_dir), tables)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid difficulty levels and evaluator types in stored and incoming rows."""
    return audits.check_allowed_values(
        load_tables(spark, data_dir), schema.TABLES.values()
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlong strings and incoming scores that overflow. Stored scores always fit."""
    tables = [
        table for table in schema.TABLES.values() if table is not schema.EVALUATIONS
    ]
    return audits.check_type_bounds(load_tables(spark, data_dir), tables)


def check_unique_keys(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Find redelivered submissions, and ratings whose keys would conflict if all were appended.

    If ``stored`` is set, find duplicate keys within the six stored tables instead.
    """
    tables = schema.STORED_TABLES if stored else schema.FEEDS
    return audits.check_unique_keys(load_tables(spark, data_dir), tables)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and incoming rows that reference a missing parent row."""
    return audits.check_foreign_keys(
        load_tables(spark, data_dir), schema.TABLES.values()
    )


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that predate their prompt or model, and ratings predating their response."""
    return plausibility.check_time_order(load_tables(spark, data_dir))


def word_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose reported word count is inconsistent with their text."""
    return plausibility.word_count_mismatches(load_tables(spark, data_dir))


def prompt_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate prompts that cleaning misses because case or whitespace differs."""
    return plausibility.prompt_variants(load_tables(spark, data_dir))


def incomplete_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that still have missing values after cleaning."""
    return audits.incomplete_responses(clean(load_tables(spark, data_dir)))


def out_of_range_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned ratings whose score is out of range."""
    return audits.out_of_range_scores(clean(load_tables(spark, data_dir)))


def unevaluated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned responses that have no ratings."""
    return audits.unevaluated_responses(clean(load_tables(spark, data_dir)))


def orphan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned responses that reference a missing prompt."""
    return audits.orphan_responses(clean(load_tables(spark, data_dir))).select(
        "response_id"
    )


def validate_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the cleaned data, write each audit's findings, and return the combined findings."""
    store = Store.for_output(spark, output_dir, "findings")
    with scratch_space(spark):
        store.save(audits.run_audits(clean(load_tables(spark, data_dir))))
    return audits.combine_findings(
        {name: store.table(name) for name in audits.ANALYSIS_AUDITS}
    )
