from __future__ import annotations

import pickle
import random
import subprocess
import sys
import zlib

import pytest
from pyspark.sql.functions import expr

from scorewright.llm import queries
from scorewright.llm.tables import SelfContainedPickle, sample_training_rows
from scorewright.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import make_documents_df, make_df, random_text
from tests.support import assert_same_rows, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labeled_examples(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Generate labeled texts with two synthetic insults: a unigram and a skip-gram.

    The skip-gram's two words are toxic only when exactly one word separates them.
    """
    rng, rows = random.Random(seed), []
    vocabulary = random_text(random.Random(0), 400).split()
    for doc_id in range(count):
        words = [*rng.choices(vocabulary, k=rng.randint(8, 60))]
        words = ["you", *words, "turnip"] if rng.random() < 0.5 else words
        toxic = rng.random() < 0.25
        if toxic:
            insult = rng.choice(["Blorf!", f"you {rng.choice(vocabulary)} turnip"])
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labeled_examples(seed=1, count=900),
        (900, None, 0),
        (901, "", None),
        (None, "blorf", 0),
    ]
    rows.append(rows[0])
    labels_df = make_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in rows], LABELS_SCHEMA
    )
    return fit_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]),
        labels_df,
        shard_bytes=100_000,
    )


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark, model):
    rows = make_labeled_examples(seed=2, count=400)
    scored_df = score_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]), model
    )
    scores = dict(collect_tuples(scored_df, "doc_id", "score"))
    assert sum((scores[doc_id] >= 0.7) == toxic for doc_id, _, toxic in rows) >= 396
    assert len(model.weights) < 300


def test_detects_unseen_insult_variant_by_stem(spark):
    # Give the synthetic insult a unique suffix each time so the full word never repeats.
    rows = [
        (i, text.replace("Blorf", f"Blorf{i}"), toxic)
        for i, text, toxic in make_labeled_examples(3, 400)
    ]
    labels_df = make_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in rows], LABELS_SCHEMA
    )
    model = fit_toxicity(make_documents_df(spark, [row[:2] for row in rows]), labels_df)
    unseen_df = make_documents_df(
        spark, [(1, "what blorfs they are"), (2, "what blocks they are")]
    )
    scores = dict(collect_tuples(score_toxicity(unseen_df, model), "doc_id", "score"))
    assert scores[1] >= 0.7 and scores[2] < 0.3


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    rows = [(1, None), (2, ""), (2, ""), (None, "?!"), (3, "calm " * 100_000 + "blorf")]
    scores = collect_tuples(
        score_toxicity(make_documents_df(spark, rows), model), "doc_id", "score"
    )
    assert len(scores) == 5 and dict(scores)[3] >= 0.7
    (baseline_score,) = {score for doc_id, score in scores if doc_id != 3}
    assert 0 < baseline_score < 0.3
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


def test_pickled_model_runs_without_scorewright_installed(model):
    script = (
        "import pickle, sys, pyarrow; sys.modules['scorewright'] = None; "
        "print(pickle.load(sys.stdin.buffer).probabilities(pyarrow.array(['blorf']))[0])"
    )
    payload = pickle.dumps(SelfContainedPickle(model))
    assert (
        float(subprocess.check_output([sys.executable, "-c", script], input=payload))
        >= 0.7
    )


def test_model_fit_on_empty_input_scores_one_half(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_tuples(
        score_toxicity(make_documents_df(spark, [(1, "any text")]), model), "score"
    ) == [(0.5,)]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn("kind", expr("if(id < 20, NULL, id % 2)"))
    sampled_rows = collect_tuples(sample_training_rows(df, 100, by="id", per="kind"))
    sizes = [
        sum(kind == stratum for _, kind in sampled_rows) for stratum in (None, 0, 1)
    ]
    assert sizes[0] == 20 and all(70 < size <= 100 for size in sizes[1:])
    assert_same_rows(
        collect_tuples(sample_training_rows(df.repartition(5), 100, "id", "kind")),
        sampled_rows,
    )


def test_predicts_held_out_labels_without_label_leakage(spark, sample_dir, tmp_path):
    scores = collect_tuples(queries.toxicity_scores(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, *_ in scores
    )
    labels_df = queries.read_table(spark, sample_dir, "labels")
    true_labels = dict(collect_tuples(labels_df, "doc_id", "toxic"))
    correct = [
        prediction == true_labels[i]
        for i, held_out, _, prediction in scores
        if held_out and i in true_labels
    ]
    assert sum(correct) / len(correct) >= 0.9

    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(
        collect_tuples(queries.toxicity_scores(spark, str(tmp_path))), scores
    )
