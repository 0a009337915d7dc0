"""Exact top-k search by integer inner product, using MaxScore.

Each vector dimension is a term. For each term, a shard stores a posting list and its minimum and
maximum weights, which bound the term's contribution to any score. Terms whose upper bounds sum to
less than the current k-th best score are non-essential: they alone cannot put a row in the top k.
Only the essential lists are traversed, and the others are probed for a row only while it can still
reach that threshold.

See Turtle and Flood, "Query evaluation: strategies and optimizations" (1995).
"""

from __future__ import annotations

import math
from copy import copy
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from scorewright.llm.arrays import lengths_to_offsets, owners, concat_ranges, find_runs

# Target number of postings per shard and of terms per query block.
SHARD_POSTINGS = BLOCK_TERMS = 1 << 20
# The initial threshold comes from the top SEED_FACTOR * k rows, ranked by their partial score over
# the SEED_SHARE fraction of terms with the highest upper bounds.
SEED_FACTOR, SEED_SHARE = 8, 0.25
# Queries whose sums might exceed this use Python's arbitrary-precision integers to avoid overflow.
LARGEST_FAST_SUM = 2.0**62

RESULT_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and ``weights``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    weights = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", weights.alias("weights"))


def top_k_search(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    terms: str | None = None,
    shard_postings: int = SHARD_POSTINGS,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return each query's top ``k`` rows as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and integer ``weights``. For sparse vectors, ``terms`` names the
    column with the distinct integer term of each weight. Missing components count as 0, so lengths
    may differ and an empty vector scores 0. Rows with the query's own id are excluded, and ties are
    broken by the smaller id.

    Rows with a null id, null weights or a null element are dropped. Rows that share an id are
    separate candidates; queries that share an id are ranked separately, and identical queries are
    deduplicated. Other columns are ignored. A top score that overflows 64 bits raises an error.

    Each (query block, row shard) pair is searched in one task, and the per-shard results are merged.
    """
    if k < 1:
        raise ValueError("k is at least 1.")
    queries = _filter_valid_vectors(queries, terms).distinct()
    rows = _filter_valid_vectors(rows, terms)
    num_blocks = _count_partitions(queries, block_terms)
    num_shards = _count_partitions(rows, shard_postings)
    replicated_queries = queries.withColumn("query", xxhash64("*")).select(
        "*",
        pmod("query", lit(num_blocks)).alias("block"),
        _explode_range(num_shards).alias("shard"),
    )
    replicated_rows = rows.select(
        "*",
        _explode_range(num_blocks).alias("block"),
        pmod(xxhash64("*"), lit(num_shards)).alias("shard"),
    )
    shard_results = (
        replicated_queries.groupBy("block", "shard")
        .cogroup(replicated_rows.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k), RESULT_SCHEMA
        )
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        desc("score"), "vec_id"
    )
    ranked = shard_results.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame, terms_column: str | None) -> DataFrame:
    array_columns = {"weights": "weights"} | (
        {"terms": terms_column} if terms_column else {}
    )
    vectors = vectors.filter("vec_id IS NOT NULL").select(
        col("vec_id").cast("bigint"),
        *(
            col(column).cast("array<bigint>").alias(name)
            for name, column in array_columns.items()
        ),
    )
    for name in array_columns:
        vectors = vectors.filter(forall(name, lambda value: value.isNotNull()))
    return vectors


def _count_partitions(vectors: DataFrame, partition_size: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(size("weights") + 1)).first()[0] or 1) / partition_size
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(count - 1).cast("bigint")))


def _flatten_vectors(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened terms, the flattened weights and the length of each vector."""
    lengths = pc.list_value_length(vectors["weights"]).to_numpy().astype(np.int64)
    weights = pc.list_flatten(vectors["weights"]).to_numpy()
    if "terms" in vectors.column_names:
        return pc.list_flatten(vectors["terms"]).to_numpy(), weights, lengths
    return concat_ranges(np.zeros_like(lengths), lengths), weights, lengths


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    index = PostingIndex(shard)
    terms, weights, lengths = _flatten_vectors(block)
    offsets = lengths_to_offsets(lengths)
    results = [np.zeros((3, 0), np.int64)]
    for query_index, own_id in enumerate(block["vec_id"].to_pylist()):
        span = slice(offsets[query_index], offsets[query_index + 1])
        ids, scores = index.best(terms[span], weights[span], k, own_id)
        results.append(np.stack([np.full(len(ids), query_index), ids, scores]))
    query_indices, ids, scores = np.hstack(results)
    query_hashes = block["query"].take(query_indices)
    query_ids = block["vec_id"].take(query_indices)
    return pa.table(
        {"query": query_hashes, "query_id": query_ids, "vec_id": ids, "score": scores}
    )


class PostingIndex:
    """Inverted index over one shard. Rows are numbered in ``vec_id`` order."""

    def __init__(self, shard: pa.Table):
        shard = shard.sort_by("vec_id")
        terms, weights, lengths = _flatten_vectors(shard)
        order = np.argsort(terms, kind="stable")
        starts, _ = find_runs(terms[order])
        self.ids = shard["vec_id"].to_numpy()
        self.terms = terms[order[starts]]
        self.rows = owners(lengths)[order]
        self.weights = weights[order]
        self.offsets = np.append(starts, len(order))
        self.lowest = np.minimum.reduceat(self.weights, starts)
        self.highest = np.maximum.reduceat(self.weights, starts)

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of a query's top ``k`` rows, excluding ``own_id``."""
        term_indices = np.searchsorted(self.terms, terms)
        is_active = (term_indices < np.searchsorted(self.terms, terms, "right")) & (
            weights != 0
        )
        term_indices = term_indices[is_active]
        weights = weights[is_active]
        weight_bounds = np.stack(
            [self.lowest[term_indices], self.highest[term_indices]]
        )
        if (
            np.abs(weight_bounds * weights.astype(float)).max(axis=0).sum()
            < LARGEST_FAST_SUM
        ):
            return self._max_score(term_indices, weights, k, own_id)
        return self._unbounded._max_score(
            term_indices, weights.astype(object), k, own_id
        )

    @cached_property
    def _unbounded(self) -> PostingIndex:
        index = copy(self)
        index.weights = self.weights.astype(object)
        return index

    def _max_score(
        self, terms: np.ndarray, weights: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        query, suffix_bounds = self._by_bound(terms, weights)
        scores = np.zeros(len(self.ids), weights.dtype)
        eligible_rows = np.flatnonzero(self.ids != own_id)
        num_seed_terms = math.ceil(SEED_SHARE * len(query))
        self._traverse(query[:num_seed_terms], scores)
        threshold = self._first_threshold(
            query[num_seed_terms:], scores, eligible_rows, k
        )

        num_essential = max(
            np.count_nonzero(suffix_bounds >= threshold), num_seed_terms
        )
        self._traverse(query[num_seed_terms:num_essential], scores)
        rows = eligible_rows
        scores = scores[eligible_rows]
        for (term, weight), remaining_bound in zip(
            query[num_essential:], suffix_bounds[num_essential:], strict=True
        ):
            competitive = np.flatnonzero(scores + remaining_bound >= threshold)
            rows = rows[competitive]
            scores = scores[competitive] + weight * self.probe(term, rows)
        top_indices = np.flatnonzero(scores >= threshold)
        top_indices = top_indices[np.argsort(-scores[top_indices], kind="stable")[:k]]
        return self.ids[rows[top_indices]], scores[top_indices].astype(np.int64)

    def probe(self, term: int, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of ``rows`` in a term's posting list, using 0 for missing rows."""
        posting_rows, weights = self._postings(term)
        if len(posting_rows) == len(self.ids):
            return weights[rows]
        positions = np.searchsorted(posting_rows, rows, "right") - 1
        return weights[positions] * (posting_rows[positions] == rows)

    def _postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[term], self.offsets[term + 1])
        return self.rows[span], self.weights[span]

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return (term, weight) pairs by descending upper bound, and the bounds' suffix sums."""
        bounds = np.maximum(
            weights * self.lowest[terms], weights * self.highest[terms]
        ).clip(0)
        order = np.argsort(-bounds)
        query = list(zip(terms[order].tolist(), weights[order].tolist(), strict=True))
        return query, np.cumsum(bounds[order][::-1])[::-1]

    def _traverse(self, query: list, scores: np.ndarray) -> None:
        for term, weight in query:
            rows, weights = self._postings(term)
            scores[slice(None) if len(rows) == len(scores) else rows] += (
                weight * weights
            )

    def _first_threshold(
        self,
        remaining_terms: list,
        scores: np.ndarray,
        eligible_rows: np.ndarray,
        k: int,
    ) -> int | float:
        """Return a lower bound on the k-th best score by fully scoring the top rows so far."""
        num_seeds = SEED_FACTOR * k
        if len(eligible_rows) <= num_seeds:
            return -math.inf
        rows = eligible_rows[
            np.argpartition(scores[eligible_rows], -num_seeds)[-num_seeds:]
        ]
        full_scores = scores[rows] + sum(
            weight * self.probe(term, rows) for term, weight in remaining_terms
        )
        return int(np.sort(full_scores)[-k])
