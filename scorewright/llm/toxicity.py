"""Toxicity scoring with a logistic regression trained by FTRL-proximal.

Features are binary indicators of hashed words, bigrams and skip-grams. Word stems are features too,
so inflected forms of an insult share weights. Per-feature learning rates let the model learn a rare
insult from a few examples. L1 regularization leaves most weights at exactly zero, and only the
nonzero weights are broadcast.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013). Features are scaled by
their log-count ratio, following Wang and Manning, "Baselines and bigrams" (2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from scorewright.llm.arrays import (
    find_indices,
    hash_pairs,
    lengths_to_offsets,
    owners,
    segment_sums,
    run_start_mask,
    find_runs,
)
from scorewright.llm.tables import (
    materialize_and_free_shuffles,
    share,
    sample_training_rows,
)
from scorewright.llm.text import (
    LOW_BYTE_MASKS,
    ROW_BYTES,
    WordSpans,
    apply_text_udf,
    iter_text_slices,
    sanitize_text,
)

FEATURE_BITS = 31
INTERCEPT_FEATURE = -1
# Distances between the words of a pair: 1 gives bigrams, and larger values give skip-grams.
WORD_PAIR_DISTANCES = (1, 2, 3)
# Prefix lengths in bytes, at most 8. Using prefixes as stems needs no language-specific rules.
STEM_BYTES = (4, 5, 6, 7, 8)
# Target amount of text per training task.
SHARD_BYTES = 8 << 20
# Maximum number of weights to broadcast (32 MB).
MAX_WEIGHTS = 1 << 21
PREFILTER_BITS = 20
# Label samples up to this size use a broadcast join with the documents; larger ones are shuffled.
MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. A feature's learning rate is ``alpha / (beta + its gradient norm)``.

    ``prior_examples`` is the smoothing pseudo-count: roughly how many examples it takes to move a
    feature's scale well away from 0. ``dropout`` is the fraction of an example's features masked on
    each pass, so a text with many insults trains all of them, not just the few that suffice to
    predict its label.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    epochs: int = 10
    prior_examples: float = 10.0
    dropout: float = 0.5


@dataclass
class ToxicityModel:
    """Sparse logistic regression model: sorted feature hashes, their weights and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        prefilter_mask = (1 << PREFILTER_BITS) - 1
        entries = [
            batch[self._sieve[batch >> 32 & prefilter_mask]]
            for batch in _entries(texts)
        ]
        features, rows = _deduplicate_entries(np.concatenate(entries))
        positions = np.searchsorted(self.features, features, "right") - 1
        weights = self.weights[positions] * (self.features[positions] == features)
        return pa.array(
            _sigmoid(self.intercept + np.bincount(rows, weights, len(texts)))
        )

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter on low hash bits that rejects most unknown features without a binary search."""
        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        prefilter[self.features % len(prefilter)] = True
        return prefilter


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    learner: FtrlConfig = FtrlConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train on the ``text`` of at most ``max_examples`` ``labels`` (``doc_id``, ``toxic``).

    The sample is hash-partitioned into shards of bounded size. Each shard runs FTRL over its
    untruncated texts, and the weights are averaged across shards. Null labels and ids are dropped,
    examples are deduplicated, and a null text is treated as empty. With no training examples, every
    text scores 0.5.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labels = materialize_and_free_shuffles(
        sample_training_rows(labels, max_examples, by="doc_id")
    )
    if max_examples <= MAX_BROADCAST_LABELS:
        labels = broadcast(labels)
    examples = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        labels, "doc_id"
    )
    sample = materialize_and_free_shuffles(examples.select("text", "toxic").distinct())
    sample_bytes = sample.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    num_shards = math.ceil(sample_bytes / shard_bytes)
    coefficients = (
        sample.withColumn("draw", xxhash64("toxic", "text"))
        .groupBy(pmod("draw", lit(num_shards)).alias("shard"))
        .applyInArrow(
            lambda shard: _train_shard(learner, shard), "feature bigint, weight double"
        )
        .groupBy("feature")
        .agg((F.sum("weight") / num_shards).alias("weight"))
        .limit(MAX_WEIGHTS + 1)
        .toArrow()
        .sort_by("feature")
    )
    if len(coefficients) > MAX_WEIGHTS:
        raise ValueError(f"The model has over {MAX_WEIGHTS} weights. Raise l1.")
    features = coefficients["feature"].to_numpy()
    weights = coefficients["weight"].to_numpy()
    is_hashed = features != INTERCEPT_FEATURE
    return ToxicityModel(
        features[is_hashed], weights[is_hashed], float(weights[~is_hashed].sum())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each row's full ``text``, without a shuffle.

    A null or empty text is scored from the intercept alone. No other column is read, duplicate rows
    get the same score, and an existing ``score`` column is replaced.
    """
    broadcast_model = share(docs.sparkSession, model)
    score = apply_text_udf(
        docs, lambda texts: broadcast_model.value.probabilities(texts), "double"
    )
    return docs.withColumn("score", score)


def _entries(texts: pa.Array, first_row: int = 0) -> Iterator[np.ndarray]:
    """Yield one array of entries per feature type, each packed as ``feature << 32 | row``."""
    words = WordSpans.folded(texts)
    hashes = words.hashes()
    rows = first_row + owners(words.counts)

    def pack_entries(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return _hashes_to_features(hashes) << 32 | rows

    yield pack_entries(hashes, rows)
    for word_indices, stems in _iter_stem_hashes(words):
        yield pack_entries(stems, rows[word_indices])
    for distance in WORD_PAIR_DISTANCES:
        pairs = hash_pairs(hashes[:-distance] + np.uint64(distance), hashes[distance:])
        yield pack_entries(pairs, rows[distance:])[rows[:-distance] == rows[distance:]]


def _hashes_to_features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - FEATURE_BITS).view(np.int64)


def _iter_stem_hashes(words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem size, yield the indices of words at least that long and their stem hashes."""
    prefixes = words.texts.grams()[words.starts]
    lengths = words.ends - words.starts
    for size in STEM_BYTES:
        word_indices = np.flatnonzero(lengths >= size)
        yield word_indices, hash_pairs(
            prefixes[word_indices] & LOW_BYTE_MASKS[size], np.uint64(size)
        )


def _find_single_word_stems(texts: pa.ChunkedArray) -> np.ndarray:
    """Return stems unique to one word, which would duplicate its feature and amplify its noise."""
    words = WordSpans.folded(texts)
    is_first = np.zeros(len(words.starts), bool)
    is_first[np.unique(words.hashes(), return_index=True)[1]] = True
    stems = np.concatenate(
        [
            stems[is_first[word_indices]]
            for word_indices, stems in _iter_stem_hashes(words)
        ]
    )
    stems, word_counts = np.unique(stems, return_counts=True)
    return _hashes_to_features(stems[word_counts == 1])


def _deduplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and rows of the distinct entries, sorted by feature."""
    entries.sort()
    rows, features = (
        entries[run_start_mask(entries)].astype("<i8", copy=False).view(("<i4", 2)).T
    )
    return features, rows


def _train_shard(learner: FtrlConfig, shard: pa.Table) -> pa.Table:
    """Fit weights on one shard. Features seen in only one example are dropped as uninformative."""
    shard = shard.sort_by("draw")
    labels = shard["toxic"].to_numpy()
    slices = list(iter_text_slices(shard["text"]))
    single_word_stems = _find_single_word_stems(shard["text"])
    row_offsets = lengths_to_offsets([len(texts) for texts in slices])
    features, rows = _deduplicate_entries(
        np.concatenate(
            [
                batch
                for batches in map(_entries, slices, row_offsets)
                for batch in batches
            ]
        )
    )
    is_run_start = run_start_mask(features)
    is_informative = ~(is_run_start & np.roll(is_run_start, -1))
    is_informative[is_informative] = (
        find_indices(features[is_informative], single_word_stems.astype(features.dtype))
        < 0
    )
    features = features[is_informative]
    rows = rows[is_informative]
    starts, counts = find_runs(features)
    toxic_counts = segment_sums(labels[rows], lengths_to_offsets(counts))
    toxic_rate = (labels.sum() + 1) / (len(labels) + 2)
    scales = np.log(
        (toxic_counts / toxic_rate + learner.prior_examples)
        / ((counts - toxic_counts) / (1 - toxic_rate) + learner.prior_examples)
    )
    split_points = lengths_to_offsets(np.bincount(rows, minlength=len(labels)))[1:-1]
    examples = np.split(owners(counts)[np.argsort(rows, kind="stable")], split_points)
    weights, intercept = _run_ftrl(learner, examples, labels, scales)
    nonzero_indices = np.flatnonzero(weights)
    return pa.table(
        {
            "feature": np.append(features[starts[nonzero_indices]], INTERCEPT_FEATURE),
            "weight": np.append((weights * scales)[nonzero_indices], intercept),
        }
    )


def _run_ftrl(
    learner: FtrlConfig,
    examples: list[np.ndarray],
    labels: np.ndarray,
    scales: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Run FTRL-proximal. Each example lists feature indices, and ``scales`` holds their values."""
    z, squares = np.zeros((2, len(scales)))
    compute_weights = partial(_proximal_weights, learner)
    intercept = intercept_squares = 0.0
    rng = np.random.default_rng(0)
    for _ in range(learner.epochs):
        for features, label in zip(examples, labels.tolist(), strict=True):
            active = features[rng.random(len(features)) >= learner.dropout]
            values = scales[active]
            old_squares = squares[active]
            weights = compute_weights(z[active], old_squares)
            error = _sigmoid(intercept + (weights * values).sum()) - label
            gradient = error * values
            squares[active] = new_squares = old_squares + gradient**2
            z[active] += (
                gradient
                - (np.sqrt(new_squares) - np.sqrt(old_squares))
                / learner.alpha
                * weights
            )
            intercept_squares += error**2
            intercept -= (
                error * learner.alpha / (learner.beta + math.sqrt(intercept_squares))
            )
    return compute_weights(z, squares), intercept


def _proximal_weights(
    learner: FtrlConfig, z: np.ndarray, squares: np.ndarray
) -> np.ndarray:
    soft_thresholded = z - np.clip(z, -learner.l1, learner.l1)
    return -soft_thresholded / (
        (learner.beta + np.sqrt(squares)) / learner.alpha + learner.l2
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
