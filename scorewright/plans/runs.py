"""End-to-end pipelines, from an input directory to published reports.

Each completed step is recorded in its store with the fingerprint or version of its input. A rerun
into the same output directory skips the steps whose input is unchanged and recomputes the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorewright import schema
from scorewright.dataset import Dataset
from scorewright.operators import audits, cleaning, facts
from scorewright.operators.rows import union_by_name, top_n
from scorewright.plans.cleaning import write_cleaned
from scorewright.plans.loading import append_feeds, create_store
from scorewright.reports import evaluators, models, overview, responses, summary, trends
from scorewright.sources.store import Store, TableFiles
from scorewright.sources.tables import load_tables, compute_source_fingerprint
from scorewright.workspace import (
    run_concurrently,
    materialize,
    new_folder_path,
    scratch_space,
)

Report = Callable[[Dataset], DataFrame]


def _compare_raw_and_cleaned_categories(raw: Dataset) -> DataFrame:
    return overview.distinct_categories(raw=raw, cleaned=cleaning.clean(raw))


def _publish_summary(cleaned: Dataset) -> DataFrame:
    """Publish the summary view and materialize it once for both reports that use it."""
    if summary.SUMMARY_VIEW not in cleaned.precomputed:
        view = summary.model_performance_summary(cleaned)
        cleaned.precomputed[summary.SUMMARY_VIEW] = materialize(view)
    return cleaned.precomputed[summary.SUMMARY_VIEW]


def _first_summary_page(cleaned: Dataset) -> DataFrame:
    return top_n(_publish_summary(cleaned), summary.PAGE_ROWS, *summary.SUMMARY_KEYS)


# Sections up to this one read the raw tables. It writes the snapshot that later sections read.
CLEANING_SECTION = 2
VIEW_SECTION = 10
# The reports in these sections share the same per-response aggregates.
TOTALS_SECTIONS = {5, 7, 8}

SECTIONS: dict[int, dict[str, Report]] = {
    1: {
        "table_preview": overview.table_preview,
        "table_totals": overview.table_totals,
        "prompt_distribution": overview.prompt_distribution,
        "responses_per_model": overview.responses_per_model,
    },
    CLEANING_SECTION: {
        "duplicate_prompts": cleaning.duplicate_prompts,
        "distinct_categories": _compare_raw_and_cleaned_categories,
    },
    3: {"validate_dataset": audits.validate},
    4: {"response_details": overview.response_details},
    5: {
        "model_leaderboard": models.model_leaderboard,
        "weak_model_categories": models.weak_model_categories,
    },
    6: {"above_average_responses": responses.above_average_responses},
    7: {"response_quality_tiers": responses.response_quality_tiers},
    8: {
        "model_rank_in_category": models.model_rank_in_category,
        "running_model_average": trends.running_model_average,
    },
    9: {"evaluator_disagreement": evaluators.evaluator_disagreement},
    VIEW_SECTION: {
        "model_performance_summary": _publish_summary,
        "summary_page": _first_summary_page,
    },
}


def analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sections: Sequence[int] = tuple(SECTIONS),
) -> DataFrame:
    """Run the selected exploration, cleaning, audit and report sections.

    Writes the cleaned snapshot to ``cleaned`` and the reports to ``reports`` under the output
    directory. Returns the row count of each report.
    """
    if not sections or not set(sections) <= SECTIONS.keys():
        raise ValueError(f"Choose sections from {list(SECTIONS)}, not {list(sections)}")
    sections = sorted(set(sections))
    run_dir = output_dir or new_folder_path(spark, "analysis")
    cleaned_store = Store(spark, f"{run_dir}/cleaned")
    report_store = Store(spark, f"{run_dir}/reports")
    fingerprint = compute_source_fingerprint(spark, data_dir, schema.STORED_TABLES)
    pending = [
        number
        for number in sections
        if report_store.notes.get(f"section {number}") != fingerprint
    ]

    raw = load_tables(spark, data_dir, require=schema.STORED_TABLES)
    with scratch_space(spark):
        _write_sections(
            report_store,
            raw,
            [n for n in pending if n <= CLEANING_SECTION],
            fingerprint,
        )
        if sections[-1] >= CLEANING_SECTION:
            write_cleaned(cleaned_store, data_dir)
        cleaned = cleaned_store.dataset()
        if TOTALS_SECTIONS.intersection(pending):
            cleaned = facts.precompute_rated_responses(cleaned)
        _write_sections(
            report_store,
            cleaned,
            [n for n in pending if n > CLEANING_SECTION],
            fingerprint,
        )
    if VIEW_SECTION in sections and VIEW_SECTION not in pending:
        # The view is session-scoped, so a restart must recreate it even if the section is complete.
        summary.model_performance_summary(cleaned_store.dataset())

    return union_by_name(
        report_store.table(name).selectExpr(
            f"{number} AS section", f"'{name}' AS report", "count(*) AS row_count"
        )
        for number in sections
        for name in SECTIONS[number]
    )


def _write_sections(
    store: Store, dataset: Dataset, numbers: Sequence[int], fingerprint: str
) -> None:
    """Compute the sections concurrently and publish them sequentially, in order."""

    def write_section(number: int) -> dict[str, TableFiles]:
        section = SECTIONS[number]
        return store.write_all(
            {name: report(dataset) for name, report in section.items()}
        )

    for number, table_files in zip(
        numbers, run_concurrently(store.spark, write_section, numbers), strict=True
    ):
        store.publish(replace=table_files, notes={f"section {number}": fingerprint})


def end_to_end_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a store, load the feeds, clean and audit the result, and rank the models by category.

    The stages publish to ``store``, ``cleaned`` and ``reports`` under the output directory.
    """
    run_dir = output_dir or new_folder_path(spark, "run")
    store = Store(spark, f"{run_dir}/store")
    create_store(store, data_dir)
    feed_fingerprint = compute_source_fingerprint(spark, data_dir, schema.FEEDS)
    if store.notes.get("bulk_load") != feed_fingerprint:
        append_feeds(store, data_dir, schema.FEEDS)
        store.publish(notes={"bulk_load": feed_fingerprint})

    cleaned_store = Store(spark, f"{run_dir}/cleaned")
    write_cleaned(cleaned_store, store.root)

    report_store = Store(spark, f"{run_dir}/reports")
    if report_store.notes.get("cleaned_version") != cleaned_store.version:
        with scratch_space(spark):
            cleaned = facts.precompute_shared_totals(cleaned_store.dataset())
            tables = audits.run_audits(cleaned)
            tables["category_ranking"] = models.rank_totals(
                models.category_totals(cleaned)
            )
            report_store.save(tables, notes={"cleaned_version": cleaned_store.version})
    return report_store.table("category_ranking")
