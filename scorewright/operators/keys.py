"""Exact duplicate and membership checks on large tables, using bitmaps to reduce shuffle size.

Keys that differ only in the low six bits of their last id column form a block, represented as a
64-bit bitmap. Before the shuffle, sequential ids shrink up to 64-fold and a hot key to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorewright.functions.columns import named_exprs
from scorewright.operators.sizes import is_broadcastable, is_small
from scorewright.operators.skew import join_parent, lookup
from scorewright.workspace import materialize

# A block contains a duplicate key if it has more rows than set bits.
HAS_DUPLICATE_CONDITION = "_rows > bit_count(_bits)"


def has_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any two rows have the same key. Keys containing a null are ignored."""
    return not _blocks(df, keys).filter(HAS_DUPLICATE_CONDITION).isEmpty()


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the blocks that contain a duplicate key. Small inputs are returned as is."""
    if is_small(df):
        return df
    duplicate_blocks = materialize(
        _blocks(df, keys).filter(HAS_DUPLICATE_CONDITION).select(*_block_key(keys))
    )
    candidates_df = lookup(
        _with_block_and_bit(df, keys),
        duplicate_blocks,
        *_block_key(keys),
        how="left_semi",
    )
    return materialize(candidates_df.select(df.columns))


def anti_join_target(
    df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``target_df``. ``df`` must have unique keys.

    For a small batch, the target is filtered during the scan and only matching keys are shuffled.
    """
    batch_keys = df.select(*keys)
    if is_broadcastable(batch_keys):
        target_df = join_parent(target_df, batch_keys, *keys, how="left_semi")
    joined_df = _with_block_and_bit(df, keys).join(
        _blocks(target_df, keys), _block_key(keys), "left"
    )
    return joined_df.filter("coalesce(_bits & _bit, 0) = 0").select(df.columns)


def _block_key(keys: Sequence[str]) -> list[str]:
    return [*keys[:-1], "_block"]


def _with_block_and_bit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's block and bit mask. A non-bigint last key column gets one block per value."""
    last_key = keys[-1]
    if dict(df.dtypes)[last_key] != "bigint":
        return df.select("*", *named_exprs(_block=last_key, _bit="1L"))
    bitmap_exprs = named_exprs(
        _block=f"shiftright({last_key}, 6)", _bit=f"shiftleft(1L, int({last_key} & 63))"
    )
    return df.select("*", *bitmap_exprs)


def _blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    blocks = _with_block_and_bit(df.select(*keys).dropna(), keys).groupBy(
        *_block_key(keys)
    )
    return blocks.agg(*named_exprs(_bits="bit_or(_bit)", _rows="count(*)"))
