"""Estimate two crossed effects on a score, such as response quality and evaluator leniency.

Each score is modelled as ``level[group] + offset[member]`` and fitted by least squares with an L2
``penalty`` on the offsets. Given the offsets, each level is a simple mean, so the levels can be
eliminated, leaving a linear system with one equation per member.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs
from scorewright.functions.scores import tenths
from scorewright.operators import facts
from scorewright.operators.pairs import aggregate_pairs
from scorewright.operators.sizes import materialize_for_reuse, choose_partition_count
from scorewright.operators.skew import join_parent, lookup, with_group_totals
from scorewright.sources.tables import create_literal_df
from scorewright.workspace import materialize

# Up to this many members, the linear system is collected and solved on the driver.
DIRECT_SOLVE_LIMIT = 1024
# The iterative solver stops when the relative residual norm falls to this value.
TOLERANCE = 1e-10
MAX_ITERATIONS = 1000


def fit_offsets(
    cells: DataFrame, group: str, member: str, max_members: int, penalty: float
) -> DataFrame:
    """Return each member's ``offset``. Members that share no group get 0 and may be omitted.

    ``cells`` holds the ``weight`` and ``mean`` of the scores for each observed (group, member)
    pair. ``max_members`` is an upper bound on the number of distinct members.
    """
    solver = (
        _solve_directly if max_members <= DIRECT_SOLVE_LIMIT else _solve_iteratively
    )
    return solver(cells, group, member, penalty)


def _solve_directly(
    cells: DataFrame, group: str, member: str, penalty: float
) -> DataFrame:
    """Aggregate pairwise weights and score differences in one pass, then solve on the driver."""
    spark = cells.sparkSession
    share_expr = f"weight / sqrt(sum(weight) OVER (PARTITION BY {group})) AS share"
    shares_df = cells.repartition(choose_partition_count(cells), group).selectExpr(
        "*", share_expr
    )
    measures = {
        "link": lambda a, b: a.share * b.share,
        "lead": lambda a, b: a.share * b.share * (a.mean - b.mean),
    }
    pairs_df = aggregate_pairs(
        shares_df, [group], member, DIRECT_SOLVE_LIMIT, ["share", "mean"], measures
    )
    a, b, pair_weights, pair_diffs = (
        c.to_numpy() for c in pairs_df.select("a", "b", *measures).toArrow().columns
    )

    member_ids = np.union1d(a, b)
    a, b = np.searchsorted(member_ids, a), np.searchsorted(member_ids, b)
    adjacency, score_diffs = np.zeros((2, len(member_ids), len(member_ids)))
    adjacency[a, b] = adjacency[b, a] = pair_weights
    score_diffs[a, b], score_diffs[b, a] = pair_diffs, -pair_diffs
    offsets = np.linalg.solve(
        np.diag(adjacency.sum(axis=1) + penalty) - adjacency, score_diffs.sum(axis=1)
    )
    offset_rows = zip(member_ids, offsets, strict=True)
    return create_literal_df(spark, offset_rows, f"{member} bigint, offset double")


def _solve_iteratively(
    cells: DataFrame, group: str, member: str, penalty: float
) -> DataFrame:
    """Solve by conjugate gradients with a diagonal preconditioner, keeping vectors distributed."""
    group_aggs = {"group_weight": "sum(weight)", "group_points": "sum(weight * mean)"}
    cells = materialize(
        with_group_totals(materialize_for_reuse(cells), {(group,): group_aggs})
    )
    initial_aggs = named_exprs(
        diagonal=f"sum(weight * (1 - weight / group_weight)) + {penalty}D",
        residual="sum(weight * (mean - group_points / group_weight))",
        offset="0D",
        step="0D",
    )
    state_df = materialize(cells.groupBy(member).agg(*initial_aggs))
    initial_error = previous_error = None
    for _ in range(MAX_ITERATIONS):
        (error,) = state_df.selectExpr("sum(residual * residual / diagonal)").first()
        initial_error = initial_error or error
        if error <= TOLERANCE**2 * initial_error:
            return state_df.select(member, "offset")
        beta = error / previous_error if previous_error else 0.0
        previous_error = error

        state_df = state_df.withColumn(
            "step", *named_exprs(step=f"residual / diagonal + {beta}D * step")
        )
        direction_df = lookup(cells, state_df.select(member, "step"), member)
        off_diagonal_expr = "sum(weight * (group_step - weight * step) / group_weight)"
        direction_df = with_group_totals(
            direction_df, {(group,): {"group_step": "sum(weight * step)"}}
        )
        state_df = state_df.join(
            direction_df.groupBy(member).agg(*named_exprs(pull=off_diagonal_expr)),
            member,
        )
        state_df = materialize(
            state_df.selectExpr("*", "diagonal * step - pull AS effect")
        )

        step_size = error / state_df.selectExpr("sum(step * effect)").first()[0]
        state_df = state_df.selectExpr(
            member,
            "diagonal",
            f"residual - {step_size}D * effect AS residual",
            f"offset + {step_size}D * step AS offset",
            "step",
        )
    raise ArithmeticError(
        f"The offsets did not converge in {MAX_ITERATIONS} iterations."
    )


def fit_leniency(dataset: Dataset, penalty: float = 5) -> DataFrame:
    """Estimate each evaluator's leniency relative to others, controlling for response quality."""
    cells = facts.scored_ratings(dataset).groupBy("response_id", "evaluator_id")
    cells = cells.agg(*named_exprs(weight="count(*)", mean=f"avg({tenths()}) / 10"))
    evaluators_df = materialize_for_reuse(facts.active_evaluator_ids(dataset))
    offsets_df = fit_offsets(
        cells, "response_id", "evaluator_id", evaluators_df.count(), penalty
    )
    fitted_df = join_parent(evaluators_df, offsets_df, "evaluator_id", how="left")
    return fitted_df.selectExpr("evaluator_id", "coalesce(offset, 0) AS leniency")


def adjust_scores(dataset: Dataset, leniency_df: DataFrame) -> DataFrame:
    """Return each response's raw mean score and its mean adjusted for evaluator leniency."""
    scores_df = lookup(
        facts.scored_ratings(dataset), leniency_df, "evaluator_id", how="left"
    )
    raw_mean = f"sum({tenths()}) / (10 * count(*))"
    adjusted_mean = f"{raw_mean} - avg(coalesce(leniency, 0))"
    return scores_df.groupBy("response_id").agg(
        *named_exprs(
            num_scores="count(*)", mean_score=raw_mean, adjusted_score=adjusted_mean
        )
    )
