from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from scorewright.llm.top_k import PostingIndex, quantize, top_k_search
from tests.llm.corpora import make_df
from tests.support import assert_same_rows, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(
    vectors: list[tuple[int, dict]], every: int, k: int
) -> list[tuple]:
    result = []
    for query_id, query in {
        i: vector for i, vector in vectors if i % every == 0
    }.items():
        scores = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        result += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(scores)[:k], start=1)
        ]
    return result


def test_dense_search_matches_brute_force_with_ties_and_edge_case_rows(spark):
    rng = random.Random(0)
    valid_rows = [
        (i, [rng.randint(-40, 40) / 4096 for _ in range(12)]) for i in range(-20, 900)
    ]
    valid_rows += [(i, valid_rows[20][1]) for i in range(900, 1300)]
    valid_rows += [
        (2000, []),
        (2020, [0.0] * 12),
        (2040, [0.5]),
        valid_rows[40],
        valid_rows[41],
    ]
    invalid_embeddings = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf]]
    rows = [
        *valid_rows,
        *zip(range(3000, 3100, 20), invalid_embeddings, strict=True),
        (None, [1.0] * 12),
    ]
    vectors_df = quantize(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    result_df = top_k_search(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, None, 6000, block_terms=400
    )
    quantized = [
        (i, {term: math.floor(1024 * x) for term, x in enumerate(v)})
        for i, v in valid_rows
    ]
    assert_same_rows(
        collect_tuples(result_df), brute_force_top_k(quantized, every=20, k=5)
    )


def test_sparse_search_matches_brute_force(spark):
    rng = random.Random(1)
    vectors = [
        (
            i,
            {
                int(rng.paretovariate(0.4)) % 500: rng.randint(-3, 9)
                for _ in range(i % 9)
            },
        )
        for i in range(800)
    ]
    schema = "vec_id bigint, words array<bigint>, weights array<int>"
    vectors_df = make_df(
        spark, [(i, list(v), list(v.values())) for i, v in vectors], schema
    )
    result_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        3,
        "words",
        shard_postings=1500,
    )
    assert_same_rows(
        collect_tuples(result_df), brute_force_top_k(vectors, every=10, k=3)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors_df = quantize(
        make_df(spark, [(i, [1.0 - i]) for i in range(count)], EMBEDDINGS_SCHEMA)
    )
    expected = brute_force_top_k(
        [(i, {0: 1024 * (1 - i)}) for i in range(count)], every=1, k=10
    )
    assert_same_rows(collect_tuples(top_k_search(vectors_df, vectors_df)), expected)


def test_low_weight_posting_lists_are_probed_for_few_rows(monkeypatch):
    weights = np.random.default_rng(0).integers(0, 100, (5000, 16))
    index = PostingIndex(
        pa.table({"vec_id": np.arange(5000), "weights": weights.tolist()})
    )
    probe_sizes, original_probe = [], index.probe
    monkeypatch.setattr(
        index,
        "probe",
        lambda term, rows: probe_sizes.append(len(rows)) or original_probe(term, rows),
    )
    query = 2 ** np.arange(16)
    _, scores = index.best(np.arange(16), query, k=10, own_id=-1)
    assert scores.tolist() == sorted(weights @ query, reverse=True)[:10]
    assert 0 < sum(probe_sizes) < 0.05 * weights.size


def test_large_weights_score_exactly_unless_returned_score_overflows():
    weights = [[2**40, 0], [2**40, 1 - 2**40], *([n, 0] for n in range(-50, 0))]
    index = PostingIndex(pa.table({"vec_id": range(len(weights)), "weights": weights}))
    query = np.arange(2), np.array([2**40, 2**40])
    ids, scores = index.best(*query, k=2, own_id=0)
    assert (ids.tolist(), scores.tolist()) == ([1, 51], [2**40, -(2**40)])
    with pytest.raises(OverflowError):
        index.best(*query, k=1, own_id=1)
