"""Ridge regression on high-dimensional binary features, with low network traffic to the driver.

A standard iterative solver collects one value per feature to the driver in each of hundreds of
passes. This solver reaches the same optimum with less data and fewer passes:

- Mutually exclusive features partition the rows into groups. Given the remaining (shared) weights,
  a group's weight is its regularized mean residual. It is computed on the executors and collected
  only once.
- The shared weights are solved by conjugate gradients, preconditioned with the full normal equations
  for a core subset of features and with the row counts for the rest. The choice of core features
  affects only the convergence rate.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorewright.functions.columns import named_exprs
from scorewright.workspace import materialize, scratch_space

# The normal equations grow quadratically with the number of features. At this size they take 4 MB.
CORE_FEATURES = 1024
# A group's rows are packed into one record, so features with more rows than this should be shared.
MAX_GROUP_ROWS = 1000
# Approximate number of rows a task processes at a time.
ROWS_PER_BATCH = 10_000
# Partial sums from the tasks are reduced on the executors, in slices of this many values.
VALUES_PER_SLICE = 1 << 13


def fit_ridge(
    df: DataFrame,
    num_features: int,
    shared: int,
    penalty: float,
    max_iterations: int,
    tolerance: float,
) -> tuple[float, np.ndarray]:
    """Minimise the sum of squared errors plus ``penalty`` times the sum of squared weights.

    Each row has a ``label`` and the distinct ``indices`` of its features, all less than
    ``num_features``. Indices at or above ``shared`` are group features, with at most one per row.
    The lowest indices are the core features, so assign them to the features that co-occur most.

    Returns the intercept, which is not penalised, and the weights.
    """
    penalties = np.append(0, np.full(shared, penalty))
    with scratch_space(df.sparkSession):
        aggregate = partial(_total, _pack_row_groups(df, shared), penalty)
        residual, precondition = _build_rhs_and_preconditioner(aggregate, penalties)
        weights, direction = np.zeros(len(penalties)), precondition(residual)
        error = residual @ direction
        error_threshold = error * tolerance**2
        for _ in range(max_iterations):
            if error <= error_threshold:
                break
            matvec = (
                aggregate(_RowGroupBatch.prediction_sums, direction)
                + penalties * direction
            )
            step_size = error / (direction @ matvec)
            weights, residual = (
                weights + step_size * direction,
                residual - step_size * matvec,
            )
            preconditioned = precondition(residual)
            previous_error, error = error, residual @ preconditioned
            direction = preconditioned + error / previous_error * direction
        group_weights = aggregate(_RowGroupBatch.group_weights, weights, num_features)[
            shared:
        ]
    if error > error_threshold:
        warnings.warn(
            f"The weights did not settle in {max_iterations} passes.", stacklevel=2
        )
    return float(weights[0]), np.append(weights[1:], group_weights)


def _pack_row_groups(df: DataFrame, shared: int) -> DataFrame:
    """Collect rows into a ``members`` array per ``group_index``. Ungrouped rows become singletons.

    Members keep their shared feature indices, shifted by one to reserve index 0 for the intercept.
    """
    shifted_indices = f"transform(filter(indices, i -> i < {shared}), i -> i + 1)"
    df = materialize(
        df.selectExpr(
            f"get(filter(indices, i -> i >= {shared}), 0) AS group_index",
            f"struct(concat(array(0), {shifted_indices}) AS indices, label) AS member",
        )
    )
    ungrouped = df.filter("group_index IS NULL").selectExpr(
        "group_index", "array(member) AS members"
    )
    grouped = df.filter("group_index IS NOT NULL").groupBy("group_index")
    return materialize(
        ungrouped.unionByName(grouped.agg(*named_exprs(members="collect_list(member)")))
    )


class _RowGroupBatch:
    """A batch of complete row groups that computes its partial sums for a solver pass."""

    def __init__(self, bundles: pa.RecordBatch, penalty: float):
        group_sizes = bundles["members"].value_lengths().to_numpy()
        indices, labels = bundles["members"].flatten().flatten()
        self.group = bundles["group_index"].fill_null(-1).to_numpy()
        self.grouped = self.group >= 0
        self.shrinkage = self.grouped / (group_sizes + penalty)
        self.bundle = np.repeat(np.arange(len(group_sizes)), group_sizes)
        self.labels = labels.to_numpy()
        self.row = np.repeat(np.arange(len(labels)), indices.value_lengths().to_numpy())
        self.feature = indices.flatten().to_numpy().astype(np.intp)

    def moments(self, size: int, core_size: int) -> np.ndarray:
        """Concatenate the right-hand side, per-feature row counts and core matrix's upper triangle."""
        counts = np.bincount(self.feature, minlength=size)
        upper_triangle = self._core_equations(core_size)[np.triu_indices(core_size)]
        return np.concatenate(
            [self._feature_sums(self.labels, size), counts, upper_triangle]
        )

    def prediction_sums(self, weights: np.ndarray) -> np.ndarray:
        """Evaluate the left-hand side of the normal equations at ``weights``, without the penalty."""
        return self._feature_sums(self._predict(weights), len(weights))

    def group_weights(self, weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return each group's optimal weight at its feature index, given the shared weights."""
        optimal_weights = self._group_means(self.labels - self._predict(weights))
        dense_weights = np.zeros(num_features)
        dense_weights[self.group[self.grouped]] = optimal_weights[self.grouped]
        return dense_weights

    def _predict(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature])

    def _group_means(self, values: np.ndarray) -> np.ndarray:
        return self.shrinkage * np.bincount(self.bundle, values)

    def _feature_sums(self, values: np.ndarray, size: int) -> np.ndarray:
        """Sum the row values per feature after subtracting the regularized group means."""
        residuals = values - self._group_means(values)[self.bundle]
        return np.bincount(self.feature, residuals[self.row], size)

    def _core_equations(self, core_size: int) -> np.ndarray:
        """Compute the Gram matrix of the core features, minus the part explained by the groups."""
        is_core = self.feature < core_size
        row_idx = self.row[is_core]
        feature_idx = self.feature[is_core]
        design_matrix = np.zeros((len(self.labels), core_size), np.float32)
        design_matrix[row_idx, feature_idx] = 1
        group_idx = self.bundle[row_idx]
        flat_idx = np.cumsum(self.grouped)[group_idx] * core_size + feature_idx
        num_bins = (self.grouped.sum() + 1) * core_size
        explained = np.bincount(
            flat_idx, np.sqrt(self.shrinkage)[group_idx], num_bins
        ).reshape(-1, core_size)
        return design_matrix.T @ design_matrix - explained.T @ explained


def _build_rhs_and_preconditioner(
    total: Callable[..., np.ndarray], penalties: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Return the right-hand side of the normal equations and a preconditioner (approximate solver)."""
    size = len(penalties)
    core_size = min(len(penalties), CORE_FEATURES)
    rhs, counts, upper_triangle = np.split(
        total(_RowGroupBatch.moments, size, core_size), [size, 2 * size]
    )
    gram = np.zeros((core_size, core_size))
    upper_idx = np.triu_indices(core_size)
    gram[upper_idx] = gram.T[upper_idx] = upper_triangle
    inverse = np.linalg.inv(gram + np.diag(penalties[:core_size]))
    diagonal = (counts + penalties)[core_size:]
    return rhs, lambda residual: np.append(
        inverse @ residual[:core_size], residual[core_size:] / diagonal
    )


def _total(
    bundles: DataFrame,
    penalty: float,
    sums: Callable[..., np.ndarray],
    *arguments: object,
) -> np.ndarray:
    """Apply ``sums`` to each batch and sum the results.

    The driver collects a single vector regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            sums(_RowGroupBatch(chunk, penalty), *arguments)
            for chunk in _split_batches(batches)
        )
        if (first := next(partial_sums, None)) is not None:
            total = sum(partial_sums, first)
            starts = range(0, len(total), VALUES_PER_SLICE)
            slices = [
                total[start : start + VALUES_PER_SLICE].tobytes() for start in starts
            ]
            yield pa.record_batch({"start": starts, "numbers": slices})

    def sum_slices(slices: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(buffer.as_py()) for buffer in slices["numbers"])
        return pa.table({"start": slices["start"][:1], "numbers": [total.tobytes()]})

    schema = "start bigint, numbers binary"
    grouped_slices = bundles.mapInArrow(sum_partition, schema).groupBy("start")
    slice_totals = sorted(grouped_slices.applyInArrow(sum_slices, schema).collect())
    return np.concatenate([np.frombuffer(buffer) for _, buffer in slice_totals])


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at group boundaries into chunks of about ``ROWS_PER_BATCH`` rows."""
    for batch in batches:
        chunk_ids = np.cumsum(batch["members"].value_lengths().to_numpy()) // (
            ROWS_PER_BATCH + 1
        )
        starts = np.unique(chunk_ids, return_index=True)[1]
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
