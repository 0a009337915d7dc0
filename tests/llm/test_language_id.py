from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from scorewright.llm import language_id, queries
from scorewright.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import make_documents_df, make_df, random_text
from tests.support import assert_same_rows, collect_tuples

EXAMPLES_SCHEMA = "lang string, text string"
PREDICTION_COLUMNS = ("lang_pred", "score", "rejected")
# Synthetic languages and their alphabets. The first language uses two scripts.
LANGUAGE_ALPHABETS = [
    ("aa", "aeklm"),
    ("aa", "аеклм"),
    ("bb", "aeprst"),
    ("cc", "öüprkl"),
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, random_text(rng, rng.randint(3, 200), alphabet))
        for lang, alphabet in LANGUAGE_ALPHABETS * 60
    ]
    rows += [(None, "xyz xyz"), ("dd", None), ("ee", "123"), ("und", "xyz"), rows[0]]
    return fit_language_model(make_df(spark, rows, EXAMPLES_SCHEMA))


def collect_predictions(spark, model, texts: list[str | None]) -> list[tuple]:
    predictions_df = identify_languages(
        make_documents_df(spark, list(enumerate(texts))), model
    )
    return collect_tuples(predictions_df.orderBy("doc_id"), *PREDICTION_COLUMNS)


def test_fits_separate_centroids_for_each_script_of_a_language(spark, model):
    rng = random.Random(1)
    predictions = collect_predictions(
        spark,
        model,
        [random_text(rng, 300, alphabet).upper() for _, alphabet in LANGUAGE_ALPHABETS],
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [row[0] for row in predictions] == [lang for lang, _ in LANGUAGE_ALPHABETS]
    assert all(0.8 < score <= 1 and not rejected for _, score, rejected in predictions)


def test_rejects_outliers_but_accepts_short_and_very_long_texts(spark, model):
    rng = random.Random(2)
    texts = [
        random_text(rng, 100, "αβγδε"),
        random_text(rng, 100, "qwxyzj"),
        "treps sera",
    ]
    predictions = collect_predictions(
        spark, model, [*texts, "0 " * 100_000 + random_text(rng, 30_000, "aeprst")]
    )
    assert [rejected for *_, rejected in predictions] == [True, True, False, False]
    assert {predictions[0][0], predictions[1][0]} <= {*model.languages} and predictions[
        2
    ][0] == predictions[3][0] == "bb"


def test_idf_and_rejection_thresholds_include_unsampled_texts(spark):
    rng = random.Random(3)
    rows = [("aa", random_text(rng, 5, "aeklm")) for _ in range(300)]
    rows.append(("aa", random_text(rng, 5000, "aeklmnopqr")))
    examples_df = make_df(spark, rows, EXAMPLES_SCHEMA)
    sampled_model = fit_language_model(examples_df, 10)
    full_model = fit_language_model(examples_df.repartition(3), 1000)
    assert sampled_model.idf.max() == pytest.approx(1 + math.log(1 + len(rows)))
    assert (sampled_model.idf == full_model.idf).all()
    (sampled_sizes, _), (full_sizes, _) = sampled_model.usual[0], full_model.usual[0]
    assert sampled_sizes == full_sizes and sampled_sizes[-1] > 3 * sampled_sizes[-2]


def test_ngram_counts_match_reference_and_idf_does_not_need_sorted_counts(monkeypatch):
    def count_ngrams(text: str) -> Counter:
        data = re.sub("[^a-zéж]+", " ", f" {text.lower()} ").encode()
        ngrams = (data[i : i + n] for n in (2, 3, 4) for i in range(len(data) - n + 1))
        products = (
            int.from_bytes(ngram, "little") * language_id.HASH_MULTIPLIER
            for ngram in ngrams
        )
        return Counter(
            product % 2**32 >> 32 - language_id.FEATURE_BITS for product in products
        )

    long_text = random_text(random.Random(5), 12_000, "abcdefghéЖ1.")
    texts = ["", "a", "", "12", "ab", "ab", "É\0ж — x", "la " * 500, long_text, " "]
    expected = [count_ngrams(text) for text in texts]
    features, counts, offsets = language_id._gram_counts(pa.array(texts))
    for doc_counts, start, end in zip(expected, offsets[:-1], offsets[1:], strict=True):
        assert [*zip(features[start:end], counts[start:end], strict=True)] == sorted(
            doc_counts.items()
        )

    monkeypatch.delattr(language_id, "_gram_counts")
    batch = pa.record_batch({"text": texts})
    (doc_freqs,) = language_id._count_document_frequencies(
        [batch[:3], batch[:0], batch[3:]]
    )
    expected_doc_freqs = Counter(
        feature
        for doc_counts in expected
        for feature in [*doc_counts, language_id.NUM_FEATURES]
    )
    assert dict(zip(*doc_freqs.to_pydict().values(), strict=True)) == expected_doc_freqs


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_predictions(
        spark, model, [None, None, "", " 12, 34! 😀 ×", "µ"]
    )
    assert predictions[:4] == [("und", 0.0, True)] * 4
    assert predictions[4][:2] == ("aa", 0.0)
    assert collect_predictions(spark, model, []) == []


def test_model_fit_on_empty_input_rejects_only_texts_without_letters(spark):
    model = fit_language_model(make_df(spark, [], EXAMPLES_SCHEMA))
    assert collect_predictions(spark, model, ["word", "1"]) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


@pytest.mark.parametrize("training", ["doc_id % 4 != 2", "false"])
def test_calibration_during_inference_matches_calibration_during_fit(spark, training):
    rng = random.Random(4)
    texts = [
        (lang, random_text(rng, rng.randint(1, 90), alphabet))
        for lang, alphabet in LANGUAGE_ALPHABETS * 20
    ]
    texts += [texts[0]] * 40 + [("dd", None), ("ee", "123"), ("aa", "")]
    texts += [
        (lang, random_text(rng, rng.randint(1, 90), "axyz"))
        for lang in (None, "und") * 20
    ]
    rows = [(doc_id, *text) for doc_id, text in enumerate(texts)]
    docs_df = make_df(
        spark,
        [*rows, *rows[:9], (None, *texts[1])],
        f"doc_id bigint, {EXAMPLES_SCHEMA}",
    )
    examples_df = docs_df.filter(training)
    # This tolerance rejects about half the texts, exposing any shift in the baseline cosine similarities.
    expected_df = identify_languages(docs_df, fit_language_model(examples_df), 1).drop(
        "text"
    )
    model = fit_language_model(examples_df, calibrate=False)
    actual_df = identify_languages(docs_df, model, 1, calibrate_on=expr(training))
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df), error=0)
    assert identify_languages(
        docs_df.limit(0), model, calibrate_on=expr(training)
    ).isEmpty()


def test_languages_query_compares_each_text_to_centroids_once(
    spark, sample_dir, monkeypatch
):
    num_compared = spark.sparkContext.accumulator(0)
    original_nearest = LanguageModel.nearest

    def counting_nearest(model, texts):
        num_compared.add(len(texts))
        return original_nearest(model, texts)

    monkeypatch.setattr(LanguageModel, "nearest", counting_nearest)
    assert (
        len(collect_tuples(queries.languages(spark, sample_dir))) == num_compared.value
    )


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    predictions = collect_tuples(queries.languages(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, *_ in predictions
    )
    docs_df = queries.read_table(spark, sample_dir, "documents")
    true_labels = dict(collect_tuples(docs_df, "doc_id", "lang"))
    correct = [
        lang == true_labels[doc_id]
        for doc_id, held_out, lang, *_ in predictions
        if held_out
    ]
    assert sum(correct) / len(correct) >= 0.95
    assert sum(row[-1] for row in predictions) <= 0.01 * len(predictions)

    masked_lang = expr("if(crc32(string(doc_id)) % 4 = 2, 'zz', lang)")
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        collect_tuples(queries.languages(spark, str(tmp_path))), predictions, error=1e-5
    )
