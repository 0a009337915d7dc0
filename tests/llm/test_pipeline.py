from __future__ import annotations

import random

import pytest

import corpus_pipeline
from scorewright import Store
from tests.llm.corpora import apply_random_edits, make_df, random_text
from tests.support import assert_same_rows, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = random_text(random.Random(9), 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    make_df(spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_affects_only_its_target_rows(spark, folder, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: random_text(rng, 200) for doc_id in range(40)}
    texts |= {40: None, 41: "1 2 3", 42: random_text(rng, 200, "αβγδ")}
    texts |= {
        43: texts[0],
        44: apply_random_edits(rng, texts[1], 2),
        45: f"{random_text(rng, 90)} {BENCHMARK_TEXT}",
    }
    clean_prefix = random_text(rng, 90)
    # Dummy password, not a real credential.
    texts[46] = f"{clean_prefix} password=made-up-for-this-test"
    rows = {
        i: (i, text, None if i in (7, 42) else "aa", "web", -1)
        for i, text in texts.items()
    }
    make_df(spark, [*rows.values(), rows[2]], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )

    packed_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    store = Store(spark, str(tmp_path))
    stage_outputs = [store.table(name) for name, _ in corpus_pipeline.STAGES]

    clean_rows = [rows[doc_id] for doc_id in range(40)]
    redacted_row = (46, f"{clean_prefix} [SECRET]", "aa", "web", len(clean_prefix) + 9)
    assert_same_rows(
        collect_tuples(stage_outputs[0]),
        clean_rows + [rows[i] for i in (2, 43, 44, 45, 46)],
    )
    assert_same_rows(
        collect_tuples(stage_outputs[1]), [*clean_rows, rows[45], rows[46]]
    )
    assert_same_rows(collect_tuples(stage_outputs[2]), [*clean_rows, rows[46]])
    assert_same_rows(collect_tuples(stage_outputs[3]), [*clean_rows, redacted_row])
    assert sorted(collect_tuples(packed_df, "doc_id")) == [
        (doc_id,) for doc_id in [*range(40), 46]
    ]
    assert packed_df.filter(
        "octet_length(ids) != 4 * length OR crc32(ids) != ids_crc32"
    ).isEmpty()

    corpus_pipeline.run(spark, folder, str(tmp_path))
    assert Store(spark, str(tmp_path)).version == store.version


@pytest.mark.parametrize(
    "stage, kept",
    list(zip(dict(corpus_pipeline.STAGES).values(), [4, 6, 7, 7, 7], strict=True)),
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage, kept):
    rows = [
        (None, None),
        (None, "no id"),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, None),
    ]
    rows.append((4, random_text(random.Random(1), 30_000)))
    result_df = stage(
        spark,
        make_df(spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA),
        folder,
    )
    if stage is corpus_pipeline.pack_sequences:
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.columns == list(corpus_pipeline.COLUMNS)
    assert len(result_df.collect()) == kept
    assert stage(spark, make_df(spark, [], DOCUMENTS_SCHEMA), folder).collect() == []
