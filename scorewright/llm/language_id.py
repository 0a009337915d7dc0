"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector over the hashed byte n-grams of its
lowercased letters. Spherical k-means fits several centroids per language to cover its scripts and
registers. A text is assigned the language of the centroid with the highest cosine similarity. The
prediction is rejected if that similarity is far below the median for texts of the same size. The
threshold depends on size because short texts have low similarity to every centroid.

Only the centroids are fitted on a sample. The IDF and median similarities use all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    median,
    struct,
    when,
    xxhash64,
)

from scorewright.llm.arrays import (
    pack_binary,
    unpack_binary,
    lengths_to_offsets,
    segment_sums,
    find_runs,
)
from scorewright.llm.tables import (
    materialize_and_free_shuffles,
    share,
    sample_training_rows,
    use_small_batches,
)
from scorewright.llm.text import (
    SPACE_BYTE,
    TextBuffer,
    is_letter,
    apply_text_udf,
    iter_text_slices,
    sanitize_text,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
NGRAM_SIZES = (2, 3, 4)
FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS
# Constant for Knuth's 32-bit multiplicative hash.
HASH_MULTIPLIER = 2654435761
# Caps the broadcast centroid matrix at 256 MB.
MAX_CENTROIDS = 512
KMEANS_ITERATIONS = 6

CENTROIDS_SCHEMA = "lang string, centroids binary"
NEAREST_CENTROID_SCHEMA = "language bigint, cosine double, size double"
PREDICTION_SCHEMA = "lang string, score double, rejected boolean"

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass
class LanguageModel:
    """Nearest-centroid language classifier.

    ``centroids`` has one column per centroid, and ``owners`` maps each to an index in ``languages``.
    ``usual`` maps a language index to vector sizes and the median cosine similarity at each size.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    usual: dict[int, tuple[list[float], list[float]]]

    def nearest(self, texts: pa.Array) -> pa.Array:
        """Return each text's nearest-centroid language, cosine similarity and vector size."""
        vectors = _unit_vectors(*_gram_counts(texts), self.idf)
        cosines = _cosine_similarities(vectors, self.centroids)
        language_ids = self.owners[cosines.argmax(axis=1)]
        max_cosines = cosines.max(axis=1).astype(float)
        names = ["language", "cosine", "size"]
        return pa.StructArray.from_arrays(
            [language_ids, max_cosines, _vector_sizes(vectors)], names
        )

    def classify(self, matches: pa.Array, tolerance: float) -> pa.Array:
        """Convert the output of ``nearest`` to predictions with a score and a rejection flag."""
        language_ids, scores, sizes = (field.to_numpy() for field in matches.flatten())
        median_cosines = np.zeros(len(matches))
        for language_id in self.usual.keys() & language_ids.tolist():
            mask = language_ids == language_id
            median_cosines[mask] = np.interp(sizes[mask], *self.usual[language_id])
        return pa.StructArray.from_arrays(
            [
                pa.array(self.languages).take(language_ids),
                scores.clip(0, 1),
                scores < tolerance * median_cosines,
            ],
            ["lang", "score", "rejected"],
        )


def fit_language_model(
    examples: DataFrame,
    max_texts_per_language: int = 2000,
    centroids: int = 4,
    calibrate: bool = True,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, clustering a sample of each language's full texts.

    Rows with a null or ``und`` language, or with no letters, are excluded. All other rows are
    scanned once for the IDF and again to calibrate the rejection thresholds. Duplicate rows count
    once, except in the IDF. If ``calibrate`` is false, calibration is deferred to the
    ``calibrate_on`` option of ``identify_languages``.
    """
    labelled = examples.filter(_is_labelled())
    texts = sample_training_rows(
        labelled.select("lang", "text"), max_texts_per_language, by="text", per="lang"
    )
    ngrams = apply_text_udf(
        texts, _packed_feature_counts, "features binary, counts binary"
    ).alias("grams")
    sample = texts.select("lang", xxhash64("text").alias("draw"), ngrams)
    sample = materialize_and_free_shuffles(sample.select("lang", "draw", "grams.*"))
    num_languages = sample.agg(count_distinct("lang")).first()[0]
    if num_languages * centroids > MAX_CENTROIDS:
        raise ValueError(
            f"{num_languages} languages need over {MAX_CENTROIDS} centroids. Use fewer."
        )

    idf = _compute_idf(labelled)
    clusters = sample.groupBy("lang").applyInArrow(
        lambda s: _fit_spherical_kmeans(s, idf, centroids), CENTROIDS_SCHEMA
    )
    clusters = clusters.toArrow().sort_by("lang")
    values, offsets = unpack_binary(clusters["centroids"], np.float32)
    model = LanguageModel(
        languages=clusters["lang"].to_pylist(),
        idf=idf,
        centroids=np.ascontiguousarray(values.reshape(-1, NUM_FEATURES).T),
        owners=np.repeat(np.arange(num_languages), np.diff(offsets) // NUM_FEATURES),
        usual={},
    )
    if num_languages and calibrate:
        broadcast_model = share(labelled.sparkSession, model)
        model = replace(
            model,
            usual=_compute_median_cosines(
                _with_nearest_centroid(labelled, broadcast_model)
            ),
        )
        broadcast_model.destroy()
    return model


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    tolerance: float = 0.3,
    calibrate_on: Column | None = None,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` without shuffling text.

    A text is rejected if its score is below ``tolerance`` times the calibrated median, but is still
    assigned the nearest language; ties are broken alphabetically. A text that is null or has no
    letters is ``und``, has score 0 and is rejected. An empty model predicts ``und`` for every text
    and rejects only those that are null or have no letters. Texts are not truncated, no other
    column is read, duplicate rows get the same result, and existing output columns are overwritten.

    If ``docs`` includes the training examples, ``calibrate_on`` can select them. A single pass over
    the centroids then serves both calibration and prediction. The intermediate result is
    materialized, so the output omits the ``text`` column.
    """
    df = docs.withColumn("_has_letter", coalesce(_has_letter(), lit(False)))
    has_letter = col("_has_letter")
    prediction = struct(lit(UNDETERMINED), lit(0.0), ~has_letter).cast(
        f"struct<{PREDICTION_SCHEMA}>"
    )
    if model.languages:
        if calibrate_on is None:
            model_prediction = _predict_from_text(df, model, tolerance)
        else:
            df = _materialize_nearest_centroids(
                df.withColumn("_example", calibrate_on & _is_labelled()), model
            )
            model = replace(model, usual=_compute_median_cosines(df.filter("_example")))
            model_prediction = _predict_from_nearest_centroid(df, model, tolerance)
        prediction = when(has_letter, model_prediction).otherwise(prediction)
    predictions_df = df.withColumn("lang_pred", prediction).drop("_has_letter")
    if calibrate_on is not None:
        predictions_df = predictions_df.drop("text", "_example", "_digest", "_nearest")
    fields = {"score": "score", "rejected": "rejected", "lang_pred": "lang"}
    return predictions_df.withColumns(
        {name: col("lang_pred")[field] for name, field in fields.items()}
    )


def _has_letter() -> Column:
    return col("text").rlike(LETTER_PATTERN)


def _is_labelled() -> Column:
    return _has_letter() & (col("lang") != UNDETERMINED)


def _with_nearest_centroid(df: DataFrame, shared: Broadcast) -> DataFrame:
    """Add each text's ``_nearest`` centroid in the broadcast model and its hash as ``_digest``."""
    nearest = apply_text_udf(
        df, lambda texts: shared.value.nearest(texts), NEAREST_CENTROID_SCHEMA
    )
    return df.withColumns({"_digest": xxhash64("text"), "_nearest": nearest})


def _materialize_nearest_centroids(df: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = share(df.sparkSession, model)
    materialized_df = materialize_and_free_shuffles(
        _with_nearest_centroid(df, broadcast_model).drop("text")
    )
    broadcast_model.destroy()
    return materialized_df


def _predict_from_text(df: DataFrame, model: LanguageModel, tolerance: float) -> Column:
    broadcast_model = share(df.sparkSession, model)
    return apply_text_udf(
        df,
        lambda texts: broadcast_model.value.classify(
            broadcast_model.value.nearest(texts), tolerance
        ),
        PREDICTION_SCHEMA,
    )


def _predict_from_nearest_centroid(
    df: DataFrame, model: LanguageModel, tolerance: float
) -> Column:
    broadcast_model = share(df.sparkSession, model)
    classify_udf = arrow_udf(
        lambda matches: broadcast_model.value.classify(matches, tolerance),
        PREDICTION_SCHEMA,
    )
    return classify_udf("_nearest")


def _ngram_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram at each position, with one row per n-gram size, and the text offsets.

    Each text is padded with a space at both ends, and runs of non-letters collapse to one space.
    N-grams that extend past the end of their text get the sentinel ``NUM_FEATURES``. Every text has
    at least one such n-gram.
    """
    texts = TextBuffer(pc.binary_join_element_wise("", pc.utf8_lower(column), "", " "))
    letter_mask = is_letter(texts.data)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[texts.offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(positions, texts.offsets)
    normalized = np.maximum(texts.data * letter_mask, SPACE_BYTE)
    data = np.append(normalized.take(positions), np.zeros(3, np.uint8))
    ngrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    features = np.empty((len(NGRAM_SIZES), len(ngrams)), np.uint32)
    for row, width in zip(features, NGRAM_SIZES, strict=True):
        np.bitwise_and(ngrams, (1 << 8 * width) - 1, out=row)
        row *= HASH_MULTIPLIER
        row >>= 32 - FEATURE_BITS
        row[(offsets[1:, None] - np.arange(1, width)).clip(0)] = NUM_FEATURES
    return features, offsets


def _gram_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct features of each text in a slice, their counts, and the text offsets."""
    keys, offsets = _ngram_features(column)
    key_prefixes = np.arange(len(offsets), dtype=np.uint32) << FEATURE_BITS
    past_end = keys == NUM_FEATURES
    keys |= np.repeat(key_prefixes[:-1], np.diff(offsets))
    keys[past_end] = key_prefixes[-1]
    keys = keys.ravel()
    keys.sort()
    starts, counts = find_runs(keys[: np.searchsorted(keys, key_prefixes[-1])])
    keys = keys[starts]
    return (
        keys & NUM_FEATURES - 1,
        counts.astype(np.float32),
        np.searchsorted(keys, key_prefixes),
    )


def _packed_feature_counts(column: pa.Array) -> pa.Array:
    features, counts, offsets = _gram_counts(column)
    packed = [pack_binary(features, offsets), pack_binary(counts, offsets)]
    return pa.StructArray.from_arrays(packed, ["features", "counts"])


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature, pre-aggregating counts within each partition."""
    use_small_batches(labelled.sparkSession)
    texts = labelled.select(sanitize_text("text").alias("text"))
    doc_freqs = texts.mapInArrow(
        _count_document_frequencies, "feature bigint, texts bigint"
    )
    doc_freqs = (
        doc_freqs.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.bincount(
        doc_freqs["feature"].to_numpy(), doc_freqs["texts"].to_numpy(), NUM_FEATURES + 1
    )
    return (
        1 + np.log((1 + counts[NUM_FEATURES]) / (1 + counts[:NUM_FEATURES]))
    ).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count document frequencies in one partition. Index ``NUM_FEATURES`` counts all texts."""
    doc_freqs = np.zeros(NUM_FEATURES + 1, np.uint32)
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            features, offsets = _ngram_features(text_slice)
            for start, end in pairwise(offsets.tolist()):
                _increment_document_frequencies(doc_freqs, features[:, start:end])
    seen_features = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        {"feature": seen_features, "texts": doc_freqs[seen_features].astype(np.int64)}
    )


def _increment_document_frequencies(
    doc_freqs: np.ndarray, features: np.ndarray
) -> None:
    """Increment the count of each feature in a text. NumPy increments a repeated index only once.

    Long texts use a boolean mask, which has a fixed size, unlike an index array.
    """
    if features.size <= NUM_FEATURES:
        doc_freqs[features.astype(np.intp).ravel()] += 1
    else:
        is_present = np.zeros(len(doc_freqs), bool)
        is_present[features] = True
        doc_freqs += is_present


def _compute_median_cosines(nearest_df: DataFrame) -> dict[int, tuple[list, list]]:
    """Compute the median size and cosine of distinct texts per language and size bucket.

    Both are rounded first, which limits each median's histogram to about a thousand entries.
    """
    medians = (
        nearest_df.select("_digest", "_nearest.*")
        .selectExpr(
            "_digest", "language", "round(size) AS size", "round(cosine, 3) AS cosine"
        )
        .distinct()
        .groupBy("language", expr("ceil(2 * log2(size + 1)) AS band"))
        .agg(median("size"), median("cosine"))
        .collect()
    )
    medians_by_language = {}
    for language_id, _, size, cosine in sorted(medians):
        sizes, cosines = medians_by_language.setdefault(language_id, ([0.0], [0.0]))
        sizes.append(size)
        cosines.append(cosine)
    return medians_by_language


def _unit_vectors(
    features: np.ndarray, counts: np.ndarray, offsets: np.ndarray, idf: np.ndarray
) -> list[SparseVector]:
    features = features.astype(np.intp)
    weights = (1 + np.log(counts)) * idf[features]
    weights /= np.repeat(
        np.sqrt(segment_sums(weights**2, offsets, np.float32)), np.diff(offsets)
    )
    return [
        (features[start:end], weights[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def _cosine_similarities(
    vectors: list[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _vector_sizes(vectors: list[SparseVector]) -> np.ndarray:
    """Return the square root of each vector's feature count, which cosines initially scale with."""
    return np.sqrt([len(features) for features, _ in vectors])


def _fit_spherical_kmeans(
    sample: pa.Table, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Run spherical k-means on the sample of one language."""
    sample = sample.sort_by("draw")
    features, offsets = unpack_binary(sample["features"], np.uint32)
    vectors = _unit_vectors(
        features, unpack_binary(sample["counts"], np.float32)[0], offsets, idf
    )
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(KMEANS_ITERATIONS):
        centroids = np.zeros((num_clusters, NUM_FEATURES), np.float32)
        for cluster, (indices, weights) in zip(assignments, vectors, strict=True):
            centroids[cluster, indices] += weights
        centroids = centroids[np.unique(assignments)]
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1e-9)
        assignments = _cosine_similarities(
            vectors, np.ascontiguousarray(centroids.T)
        ).argmax(axis=1)
    return pa.table({"lang": sample["lang"][:1], "centroids": [centroids.tobytes()]})
