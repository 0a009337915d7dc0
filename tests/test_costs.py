"""Cost tests on inputs small enough to verify by hand. All prices are fictional."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from scorewright import Store
from scorewright.plans.costs import cost_ledger
from scorewright.reports.costs import cost_quality_frontier
from tests.support import (
    assert_same_rows,
    dataset,
    with_sequential_ids,
    make_ratings,
    collect_tuples,
    write_tables,
)

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
MIDNIGHT = datetime(2025, 4, 1)


def test_ledger_prices_by_effective_date_quarantines_unpriced_rows_and_overwrites(
    spark, tmp_path
):
    before_midnight = datetime(2025, 3, 31, 23, 59)
    february = datetime(2025, 2, 1)
    timestamps = [before_midnight, MIDNIGHT, None, february, MIDNIGHT, MIDNIGHT]
    usage_rows = [
        (1, 10, 1),
        (1, 10, 0),
        (2, 1, 1),
        (3, 1, 1),
        (4, 1, 1),
        (6, 1, None),
        (9, 1, 1),
    ]
    tables = {
        "ai_responses": with_sequential_ids(
            (1, 1, "", None, None, ts) for ts in timestamps
        ),
        "response_usage": with_sequential_ids(usage_rows) * 2,
    }

    def run_ledger(name, prices):
        data_dir = write_tables(
            tmp_path / name, model_prices=with_sequential_ids(prices), **tables
        )
        report_df = cost_ledger(spark, data_dir, str(tmp_path / "out"))
        return Store(spark, str(tmp_path / "out")), sum(
            row.total_cost for row in report_df.collect()
        )

    prices = [(1, MARCH, 2, 5), (1, APRIL, 3, 7)]
    store, total_cost = run_ledger("first", prices)
    assert sorted(
        collect_tuples(store.table("cost_ledger"), "response_id", "price_id", "cost")
    ) == [
        (1, 1, Decimal("0.000045")),
        (2, 2, Decimal("0.00001")),
    ]
    assert total_cost == Decimal("0.000055")
    assert dict(
        collect_tuples(
            store.table("unpriced_responses"), "response_id", "unpriced_reason"
        )
    ) == {
        3: "undated",
        4: "no_price",
        5: "no_usage",
        6: "null_token_count",
    }
    assert collect_tuples(store.table("unmatched_usage")) == [(7, 9, 1, 1)]

    store, total_cost = run_ledger("corrected", [*prices, (1, APRIL, 0, 0.0001)])
    assert store.version == 2 and total_cost == Decimal("0.0000450001")
    assert sorted(collect_tuples(store.table("cost_ledger"), "price_id")) == [
        (1,),
        (3,),
    ]


def test_frontier_keeps_ties_and_compares_costs_beyond_double_precision(spark):
    max_int = 2**31 - 1
    models = {
        "a": (8, max_int, 0),
        "twin": (8, max_int, 0),
        "dearer": (8, max_int, 1),
        "cheap": (1, 1, 0),
    }
    ids = range(1, len(models) + 1)
    data = dataset(
        spark,
        llm_models=with_sequential_ids(zip(models)),
        prompts=[(1, "", " Code")],
        ai_responses=[(n, 1, n, "", None, None, MIDNIGHT) for n in ids],
        evaluations=make_ratings(
            {n: [score] for n, score, *_ in with_sequential_ids(models.values())}
        ),
        model_prices=[(n, n, MARCH, 999999.9999, 0.0001) for n in ids],
        response_usage=[
            (n, n, *tokens) for n, _, *tokens in with_sequential_ids(models.values())
        ],
    )
    assert_same_rows(
        collect_tuples(
            cost_quality_frontier(data), "category", "model_name", "on_frontier"
        ),
        [("code", name, name != "dearer") for name in models],
    )
