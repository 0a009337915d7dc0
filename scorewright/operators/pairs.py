"""Pairwise aggregation over shared groups, such as the items that two evaluators both scored.

A self-join would emit a row for every pair in every group. Instead, rows are sorted by group and
each task aggregates Arrow batches directly into partial totals per member pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorewright.functions.columns import named_exprs, sum_columns
from scorewright.operators.sizes import materialize_for_reuse, choose_partition_count
from scorewright.operators.skew import with_group_totals

# Groups with more members than this are split into blocks to spread comparisons across tasks.
BLOCK_SIZE = 1024
# The number of comparisons that a task holds in memory at a time.
COMPARISONS_AT_ONCE = 1 << 20

Measure = Callable[[SimpleNamespace, SimpleNamespace], np.ndarray]


def aggregate_pairs(
    df: DataFrame,
    group: Sequence[str],
    member: str,
    max_members: int,
    values: Sequence[str] = (),
    measures: Mapping[str, Measure] | None = None,
    by: str | None = None,
    peaks: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Sum measures for each pair of members over all groups that contain both.

    ``df`` must have one row per member and group of id columns, no nulls, and at most
    ``max_members`` per group. A measure is a lambda that takes the lower and higher members of the
    pairs, each exposing ``values`` as arrays; integers and booleans are summed exactly. ``by`` names
    a group-level column to break the totals down by. Measures in ``peaks`` are aggregated with max
    instead of sum.

    Returns ``by``, the members ``a`` and ``b`` with ``a < b``, ``shared`` and the measures.
    """
    input_types, measures, peaks = (
        dict(df.dtypes),
        dict(measures or {}),
        dict(peaks or {}),
    )
    sample = SimpleNamespace(
        **{v: np.ones(1, float if input_types[v] == "double" else int) for v in values}
    )
    output_types = {
        "part": input_types.get(by, "int"),
        "a": input_types[member],
        "b": input_types[member],
    }
    output_types["shared"] = "bigint"
    for name, measure in measures.items():
        output_types[name] = (
            "double" if measure(sample, sample).dtype.kind == "f" else "bigint"
        )
    output_types |= dict.fromkeys(peaks, "double")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())

    if max_members > BLOCK_SIZE:
        df = _replicate_to_tiles(df, group, member)
        group = [*group, "_tile"]
    else:
        df = df.selectExpr("*", "0Y AS _side")
    partial_totals_df = (
        df.repartition(choose_partition_count(df), *group)
        .sortWithinPartitions(*group, member)
        .selectExpr(
            *group, *values, "_side", f"{member} AS _member", f"{by or 0} AS _part"
        )
        .mapInArrow(
            _make_tile_aggregator(list(group), list(values), measures, peaks), schema
        )
    )
    max_exprs = named_exprs(**{name: f"max({name})" for name in peaks})
    totals_df = partial_totals_df.groupBy("part", "a", "b").agg(
        *sum_columns("shared", *measures), *max_exprs
    )
    return totals_df.withColumnRenamed("part", by) if by else totals_df.drop("part")


def _replicate_to_tiles(df: DataFrame, group: Sequence[str], member: str) -> DataFrame:
    """Hash a group's members into blocks, and replicate each row to every tile that has its block.

    A tile is a pair of blocks. ``_side`` is -1 and 1 for its two blocks, or 0 when a block is paired
    with itself. A group of at most ``BLOCK_SIZE`` members has one block, and therefore one tile.
    """
    num_blocks_expr = f"int(ceil(_members / {BLOCK_SIZE}))"
    return (
        with_group_totals(
            materialize_for_reuse(df), {tuple(group): {"_members": "count(*)"}}
        )
        .selectExpr("*", f"int(pmod(xxhash64({member}), {num_blocks_expr})) AS _own")
        .selectExpr("*", f"explode(sequence(0, {num_blocks_expr} - 1)) AS _other")
        .selectExpr(
            *df.columns,
            f"bigint(least(_own, _other)) * {num_blocks_expr} + greatest(_own, _other) AS _tile",
            "tinyint(sign(_own - _other)) AS _side",
        )
    )


def _make_tile_aggregator(
    group: list[str],
    values: list[str],
    measures: dict[str, Measure],
    peaks: dict[str, Measure],
) -> Callable:
    """Build the ``mapInArrow`` function as a closure, so executors need not import this package."""

    def iter_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield batches aligned to group boundaries, each with its group sizes."""
        pending = None
        for batch in batches:
            combined = batch if pending is None else pa.concat_batches([pending, batch])
            keys = np.array([combined[key].to_numpy() for key in group])
            group_starts = np.flatnonzero(
                np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
            )
            pending = combined.slice(group_starts[-1])
            if len(group_starts) > 1:
                yield combined.slice(0, group_starts[-1]), np.diff(group_starts)
        if pending is not None:
            yield pending, np.array([len(pending)])

    def iter_pair_indices(
        group_sizes: np.ndarray, sides: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the row indices of the pairs to compare, in chunks of bounded size."""
        row_indices = np.arange(len(sides))
        following_counts = (
            np.repeat(np.cumsum(group_sizes), group_sizes) - row_indices - 1
        )
        chunk_bounds = np.arange(
            COMPARISONS_AT_ONCE, following_counts.sum(), COMPARISONS_AT_ONCE
        )
        for chunk in np.split(
            row_indices, np.searchsorted(np.cumsum(following_counts), chunk_bounds)
        ):
            counts = following_counts[chunk]
            left = np.repeat(chunk, counts)
            right = (
                left
                + 1
                + np.arange(len(left))
                - np.repeat(np.cumsum(counts) - counts, counts)
            )
            pair_mask = sides[left] == -sides[right]
            yield left[pair_mask], right[pair_mask]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, group_sizes in iter_complete_groups(batches):
            members = batch["_member"].dictionary_encode()
            parts = batch["_part"].dictionary_encode()
            member_codes = members.indices.to_numpy()
            part_codes = parts.indices.to_numpy()
            shape = (
                len(parts.dictionary),
                len(members.dictionary),
                len(members.dictionary),
            )
            for left, right in iter_pair_indices(
                group_sizes, batch["_side"].to_numpy()
            ):
                codes = (part_codes[left], member_codes[left], member_codes[right])
                pairs = pa.array(np.ravel_multi_index(codes, shape)).dictionary_encode()
                pair_codes = pairs.indices.to_numpy().astype(np.intp)
                part, a, b = np.unravel_index(pairs.dictionary.to_numpy(), shape)
                totals = {
                    "part": parts.dictionary.take(part),
                    "a": members.dictionary.take(a),
                    "b": members.dictionary.take(b),
                    "shared": np.bincount(pair_codes),
                }
                left_values, right_values = (
                    SimpleNamespace(
                        **{
                            column: batch[column].to_numpy()[indices]
                            for column in values
                        }
                    )
                    for indices in (left, right)
                )
                for name, measure in measures.items():
                    terms = measure(left_values, right_values)
                    dtype = float if terms.dtype.kind == "f" else np.int64
                    totals[name] = np.bincount(pair_codes, terms).astype(dtype)
                for name, measure in peaks.items():
                    totals[name] = np.full(len(part), -np.inf)
                    np.maximum.at(
                        totals[name], pair_codes, measure(left_values, right_values)
                    )
                yield pa.record_batch(totals)

    return aggregate_partition
