from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from scorewright.llm import jaccard_join
from scorewright.llm.components import connected_components
from scorewright.llm.jaccard_join import JaccardJoin
from scorewright.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    random_text,
    make_corpus_with_duplicates,
)
from tests.support import assert_same_rows, collect_tuples


def components(join: JaccardJoin) -> list[tuple]:
    return collect_tuples(join.components(), "doc_id", "n_shingles", "component_id")


def make_borderline_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate texts by successive edits so that many pairs are near the Jaccard threshold."""
    rng = random.Random(seed)
    texts = [random_text(rng, 70) for _ in range(3)]
    for _ in range(200):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(1, 4)))
    return list(enumerate(texts, start=1000))


@pytest.mark.parametrize("width, percent", [(5, 75), (2, 40)])
def test_components_match_brute_force_with_small_tiles(
    big_spark, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "CELLS_PER_ENTRY", 0 if width == 5 else 10**9)
    rows = [
        *make_corpus_with_duplicates(seed=width),
        *make_borderline_duplicates(seed=width),
    ]
    join = JaccardJoin(
        make_documents_df(big_spark, rows), width, percent, 20_000, tile_entries=4000
    )
    assert_same_rows(components(join), brute_force.components(rows, width, percent))


def test_links_returns_all_pairs_of_distinct_shingle_sets_meeting_threshold(spark):
    rows = make_borderline_duplicates(seed=1)
    doc_id_by_shingles = {
        brute_force.shingle_set(text, 5): doc_id for doc_id, text in reversed(rows)
    }
    expected = [
        (
            *sorted([doc_id_by_shingles[a], doc_id_by_shingles[b]]),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(doc_id_by_shingles, 2)
        if brute_force.meets_jaccard_threshold(a, b, 75)
    ]
    edges = collect_tuples(
        JaccardJoin(make_documents_df(spark, rows), tile_entries=4000).links()
    )
    assert_same_rows([(*sorted(edge[:2]), edge[2]) for edge in edges], expected)


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "A B C D"), (3, "a b c d e"), (4, "a b x")]
    rows += [(4, "y z"), (5, ""), (6, ""), (7, None), (None, "y z"), (None, "alone")]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = JaccardJoin(docs_df, width=1).survivors()
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        [
            (1, "a b c"),
            (4, "a b x"),
            (4, "y z"),
            (5, ""),
            (6, ""),
            (7, None),
            (None, "alone"),
        ],
    )


@pytest.mark.parametrize("shared_edits", [False, True])
def test_large_near_duplicate_cluster_computes_about_one_cell_per_document(
    spark, monkeypatch, shared_edits
):
    """Near duplicates that each drop two words have few unique shingles and many candidate pivots."""
    rng = random.Random(2)
    cell_counts = []
    original_product = JaccardJoin._product
    base_text = random_text(rng, 150)

    def make_near_duplicate() -> str:
        if not shared_edits:
            return apply_random_edits(rng, base_text, 2)
        dropped_indices = rng.sample(range(150), 2)
        return " ".join(
            word for i, word in enumerate(base_text.split()) if i not in dropped_indices
        )

    rows = [(doc_id, make_near_duplicate()) for doc_id in range(1500)]
    monkeypatch.setattr(
        JaccardJoin,
        "_product",
        lambda self, cells: cell_counts.append(cells.count())
        or original_product(self, cells),
    )
    assert {
        row[2] for row in components(JaccardJoin(make_documents_df(spark, rows)))
    } == {0}
    assert sum(cell_counts) < 2 * len(rows)


def test_empty_input_returns_empty_result(spark):
    assert components(JaccardJoin(make_documents_df(spark, []))) == []


def test_connected_components_merges_chains_and_stars_across_buckets(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(300, 400))]
    edges_df = create_literal_df(spark, edges, "a bigint, b bigint").repartition(8)
    expected = [(node, 0) for node in chain] + [
        (node, 300) for node in [*range(300, 400), 999]
    ]
    assert_same_rows(
        collect_tuples(connected_components(edges_df, links_per_bucket=20)), expected
    )
