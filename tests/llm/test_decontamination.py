from __future__ import annotations

import math
import random

import numpy as np
import pytest

from scorewright.llm import queries
from scorewright.llm.decontamination import (
    INDEX_BYTES,
    decontaminate,
    find_contamination,
)
from scorewright.llm.simhash import (
    HammingIndex,
    cumulative_bit_counts,
    simhash_fingerprints,
)
from tests.llm.brute_force import sliding_windows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_df,
    random_text,
)
from tests.support import assert_same_rows, collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def matches(spark, texts, items, **options) -> list[list[tuple]]:
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    result_df = find_contamination(
        docs_df, make_df(spark, items, ITEMS_SCHEMA), **options
    )
    return [
        [tuple(m) for m in row]
        for _, row in sorted(collect_tuples(result_df, "doc_id", "matches"))
    ]


@pytest.mark.parametrize("width", [1, 13, 255])
def test_simhash_is_bitwise_majority_of_word_hashes(width):
    hashes = (
        np.random.default_rng(width).integers(2**64, size=900, dtype=np.uint64) | 0xFF
    )
    bit_counts = cumulative_bit_counts(hashes)
    expected = [
        sum(1 << bit for bit in range(64) if 2 * (window >> bit & 1).sum() > width)
        for window in sliding_windows(hashes, width)
    ]
    assert (
        simhash_fingerprints(bit_counts[:-width], bit_counts[width:], width).tolist()
        == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 12])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    indexed = np.array([rng.getrandbits(64) for _ in range(300)], np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 15)) for n in range(6000)
    ]
    probes = np.tile(indexed, 20) ^ np.array(flip_masks, np.uint64)
    actual = np.hstack(list(HammingIndex(indexed, radius).search(probes)))
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert np.unique(actual.T, axis=0).tolist() == expected.tolist()


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 120_000])
def test_detects_items_regardless_of_length_formatting_and_position(spark, index_bytes):
    rng = random.Random(0)
    items = list(enumerate(random_text(rng, n) for n in [*range(5, 62, 3), 130, 700]))
    texts, expected = [], []
    for item_id, text in items:
        prefix_length = 40_000 if item_id == 3 else rng.randint(0, 200)
        reformatted = text.upper().replace(" ", "!\u00a0«\n")
        texts += [
            f"{random_text(rng, prefix_length)} {reformatted}",
            text,
            " ".join(reversed(text.split())),
        ]
        expected += [[(item_id, 1.0)], [(item_id, 1.0)], []]
    texts += [f"{items[1][1]} {items[0][1]} {items[1][1]}", None, "", "too short"]
    expected += [[(0, 1.0), (1, 1.0)], [], [], []]
    items += [(90, None), (91, ""), (92, "too short"), (93, items[0][1]), items[1]]
    actual = matches(spark, texts, items, index_bytes=index_bytes)
    assert [
        [(item_id, overlap) for item_id, _, overlap in row] for row in actual
    ] == expected


def test_detects_lightly_edited_items_with_high_recall(spark):
    rng = random.Random(1)
    items = [(item_id, random_text(rng, rng.randint(26, 60))) for item_id in range(200)]
    texts = [
        f"{random_text(rng, 50)} {apply_random_edits(rng, text, 1)} {random_text(rng, 50)}"
        for _, text in items
    ]
    actual = matches(spark, texts, items)
    assert (
        sum([match[0] for match in row] == [i] for i, row in enumerate(actual)) >= 196
    )


def test_boilerplate_shared_across_items_is_downweighted(spark):
    rng = random.Random(2)
    boilerplate = random_text(rng, 44)
    items = [
        (item_id, f"{boilerplate} own{item_id} {random_text(rng, 9)}")
        for item_id in range(25)
    ]
    boilerplate_matches, edited_matches = matches(
        spark, [f"{boilerplate} x", f"x{items[0][1]}"], items
    )
    assert boilerplate_matches == []
    assert len(edited_matches) == 1
    assert math.isclose(
        edited_matches[0][2], (39 / 5 + 10) / (40 / 5 + 10), abs_tol=1e-8
    )


def test_decontaminate_preserves_clean_rows_and_all_columns(spark):
    item = random_text(random.Random(3), 20)
    halves = item[: len(item) // 2], item[len(item) // 2 :]
    clean_rows = [
        (1, halves[0]),
        (2, halves[1]),
        (None, None),
        (4, "fine"),
        (4, "fine"),
    ]
    docs_df = make_documents_df(spark, [*clean_rows, (5, item), (None, item)])
    clean_df = decontaminate(docs_df, make_df(spark, [(None, item)], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(collect_tuples(clean_df, "doc_id", "text"), clean_rows)
    assert decontaminate(docs_df, make_df(spark, [], ITEMS_SCHEMA)).count() == 7
    assert matches(spark, [], [(1, item)]) == []


def test_benchmark_matches_flags_contaminated_sample_documents(spark, sample_dir):
    def read_normalized_texts(table_name: str, id_column: str) -> dict[int, str]:
        rows = collect_tuples(
            queries.read_table(spark, sample_dir, table_name), id_column, "text"
        )
        return {i: "".join(filter(str.isalnum, text.lower())) for i, text in rows}

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, [item_id for item_id, item in items.items() if item in text])
        for doc_id, text in read_normalized_texts("documents", "doc_id").items()
    ]
    actual = collect_tuples(
        queries.benchmark_matches(spark, sample_dir), "doc_id", "item_ids"
    )
    assert any(ids for _, ids in expected)
    assert_same_rows(actual, expected)
