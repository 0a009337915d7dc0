"""Jobs that report provider costs. They read uncleaned responses, since all were billed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.reports import costs
from scorewright.sources.store import Store
from scorewright.sources.tables import load_tables
from scorewright.workspace import scratch_space


def cost_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cost of every response, and return the monthly spend per model version.

    Unpriced responses and calls without a matching response are written to separate tables.
    A rerun, for example with corrected prices, replaces all four tables atomically.
    """
    store = Store.for_output(spark, output_dir, "costs")
    tables = load_tables(spark, data_dir)
    with scratch_space(spark):
        outcome_expr = f"if({costs.IS_PRICED}, 'priced', 'unpriced') AS outcome"
        ledger_df = costs.build_cost_ledger(tables).selectExpr("*", outcome_expr)
        priced_files, unpriced_files = store.write_parts(
            "ledger", ledger_df, "outcome", ["priced", "unpriced"]
        )
        spend_df = costs.monthly_spend(
            store.read(priced_files).union(store.read(unpriced_files))
        )
        unmatched_df = costs.unmatched_usage(tables)
        report_files = store.write_all(
            {"monthly_spend": spend_df, "unmatched_usage": unmatched_df}
        )
    store.publish(
        replace={
            "cost_ledger": priced_files,
            "unpriced_responses": unpriced_files,
            **report_files,
        }
    )
    return store.table("monthly_spend")


def cost_quality_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the model versions on each category's cost-quality Pareto frontier."""
    return costs.cost_quality_frontier(load_tables(spark, data_dir))
