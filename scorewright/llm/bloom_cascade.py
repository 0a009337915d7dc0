"""Exact set membership using a Bloom filter cascade.

The first filter stores the listed keys. The second stores the first filter's false positives within
the key universe, the third stores the listed keys that are false positives of the second, and so on
until a filter has no false positives. A key in the universe is listed if it passes an odd number of
consecutive filters.

See Larisch et al., "CRLite: a scalable system for pushing all TLS revocations to all browsers"
(2017). Filters are built by aggregation and probed with a Spark expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    split,
    when,
    xxhash64,
)

from scorewright.llm.tables import materialize_and_free_shuffles

# The first filter is probed with the whole universe and has a false positive rate of 1 in 2,000.
# Later filters have a rate of 15%.
FIRST_BITS_PER_KEY, BITS_PER_KEY = 16, 4
# Maximum number of bits a cascade may embed in a query plan (16 MB).
MAX_BITS = 1 << 27


class BloomFilter(NamedTuple):
    """A bit array of ``words`` longs, with ``probes`` hash functions derived from ``seed``."""

    seed: int
    words: int
    probes: int
    bits: Column | None = None

    @classmethod
    def sized(cls, seed: int, num_keys: int, bits_per_key: int) -> BloomFilter:
        return cls(
            seed,
            math.ceil(num_keys * bits_per_key / 64),
            round(bits_per_key * math.log(2)),
        )

    def filled(self, keys: DataFrame) -> BloomFilter:
        """Return a copy populated with ``keys``. Only the aggregated words are collected."""
        positions = keys.select(explode(self._places(col("key"))).alias("place"))
        words = positions.groupBy(expr("place DIV 64")).agg(
            expr("bit_or(shiftleft(1L, int(place % 64)))")
        )
        words_by_index = dict(words.collect())
        words_csv = ",".join(str(words_by_index.get(i, 0)) for i in range(self.words))
        return self._replace(bits=split(lit(words_csv), ",").cast("array<bigint>"))

    def might_hold(self, key: Column) -> Column:
        return forall(
            self._places(key),
            lambda pos: getbit(self.bits[shiftright(pos, 6)], pos % 64) == 1,
        )

    def _places(self, key: Column) -> Column:
        hashes = (
            xxhash64(lit(self.seed), lit(probe), key) for probe in range(self.probes)
        )
        return array(
            *(pmod(hashed, lit(64 * self.words)).cast("int") for hashed in hashes)
        )


class BloomCascade:
    """Tests whether a ``key`` from ``universe`` is in ``listed``. Neither may contain null keys.

    The universe is scanned once, and only keys that pass the first filter are shuffled. Keys
    outside the universe may produce false positives.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[BloomFilter] = []
        included = materialize_and_free_shuffles(listed.select("key").distinct())
        excluded = universe.select("key")
        while num_keys := included.count():
            is_first = not self.levels
            bits_per_key = FIRST_BITS_PER_KEY if is_first else BITS_PER_KEY
            level = BloomFilter.sized(len(self.levels), num_keys, bits_per_key)
            if 64 * sum(bloom.words for bloom in [*self.levels, level]) > MAX_BITS:
                raise ValueError(
                    "The cascade is too large for a query plan. List fewer keys."
                )
            self.levels.append(level := level.filled(included))
            positives = excluded.filter(level.might_hold(col("key")))
            included, excluded = (
                materialize_and_free_shuffles(
                    _find_unlisted_keys(positives, included) if is_first else positives
                ),
                included,
            )

    def holds(self, key: Column) -> Column:
        miss_depths = [
            when(~bloom.might_hold(key), depth)
            for depth, bloom in enumerate(self.levels)
        ]
        return coalesce(*miss_depths, lit(len(self.levels))) % 2 == 1


def _find_unlisted_keys(keys: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the distinct keys that are not in ``listed``, using a single aggregation."""
    flagged = keys.selectExpr("key", "false AS listed").union(
        listed.selectExpr("key", "true")
    )
    distinct_keys = flagged.groupBy("key").agg(F.max("listed").alias("listed"))
    return distinct_keys.filter("NOT listed").select("key")
