"""Predict a response's mean score before it has been rated.

Each response is represented as a set of terms: categorical features, such as model, category and
length, and the words of its full text. Feature hashing bounds the model size regardless of the
number of terms. One pass selects the features, and a ridge regression is fitted on them, using the
normal equations or, for many features, an iterative solver. The result is a standard Spark ML
``PipelineModel``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, unwrap_udt

from scorewright.dataset import Dataset
from scorewright.fitting.ridge import CORE_FEATURES, MAX_GROUP_ROWS, fit_ridge
from scorewright.functions.columns import named_exprs
from scorewright.functions.scores import mean, round_prediction
from scorewright.functions.text import words
from scorewright.operators import facts
from scorewright.operators.skew import join_parent, lookup
from scorewright.schema import MID_SCORE
from scorewright.sources.tables import create_literal_df

CATEGORICAL_FEATURES = {
    "model": "model_id",
    "category": "category",
    "difficulty": "difficulty_level",
    "model/category": "concat(model_id, '/', category)",
    "model/difficulty": "concat(model_id, '/', difficulty_level)",
    "length": "floor(2 * log2(1 + length(trim(response_text))))",
    "latency": "floor(log2(latency_ms))",
}
# Separate hash spaces keep high-cardinality prompts and words from colliding with categorical features.
HASH_BUCKETS = {"trait": 1 << 20, "prompt": 1 << 18, "word": 1 << 19}
# Minimum number of responses a term must appear in to be selected as a feature.
MIN_RESPONSES = 10
# A word's mean score must also be at least this many standard errors from the global mean.
MIN_WORD_SIGNIFICANCE = 3
# L2 regularization strength, expressed as a pseudo-count of responses shrinking each weight toward zero.
RIDGE_PENALTY = 10
# "auto" uses Spark ML's direct solver for up to ``CORE_FEATURES`` weights and ``fit_ridge`` above
# that. Any other value names a Spark ML solver. All solvers converge to the same optimum.
SOLVER = "auto"
MAX_ITERATIONS = 1000
TOLERANCE = 1e-12


def featurize_responses(dataset: Dataset) -> DataFrame:
    """Return each response's ``terms``, the predictor's input features. Ratings are not used."""
    return _with_prompt_labels(dataset, dataset.responses).select(
        "response_id", _hashed_terms()
    )


def build_labelled_examples(dataset: Dataset) -> DataFrame:
    """Return featurized responses with their timestamp and ``actual_score`` (null if unscored).

    Prompt labels and scores are joined to the IDs first, so the response text is shuffled only once.
    """
    ids = dataset.responses.select("response_id", "prompt_id")
    metadata = facts.with_totals(
        dataset, _with_prompt_labels(dataset, ids), "left"
    ).drop("prompt_id")
    responses = join_parent(dataset.responses, metadata, "response_id")
    return responses.select(
        "response_id",
        "generated_at",
        _hashed_terms(),
        *named_exprs(actual_score=mean()),
    )


def _with_prompt_labels(dataset: Dataset, responses: DataFrame) -> DataFrame:
    return lookup(responses, facts.prompt_labels(dataset), "prompt_id", how="left")


def _hashed_terms() -> Column:
    categoricals = ", ".join(
        f"concat('{name}=', {sql})" for name, sql in CATEGORICAL_FEATURES.items()
    )
    term_exprs = {
        "trait": f"array_compact(array({categoricals}))",
        "prompt": "array(prompt_id)",
        "word": words("response_text"),
    }
    hashed_exprs = ", ".join(
        f"transform(array_distinct({term_exprs[kind]}), t -> '{kind} ' || pmod(xxhash64(t), {num_buckets}))"
        for kind, num_buckets in HASH_BUCKETS.items()
    )
    return expr(f"array_distinct(concat({hashed_exprs})) AS terms")


def fit_response_predictor(examples: DataFrame) -> PipelineModel:
    """Fit a predictor on labelled examples. With no labels, it predicts the midpoint of the scale."""
    train_df = examples.filter("actual_score IS NOT NULL").select(
        "terms", "actual_score"
    )
    num_examples, label_mean, label_stddev = train_df.selectExpr(
        "count(*)", "avg(actual_score)", "stddev_pop(actual_score)"
    ).first()
    if not num_examples:
        num_examples = 1
        label_mean = MID_SCORE
        label_stddev = 0
        schema = "terms array<string>, actual_score double"
        train_df = create_literal_df(examples.sparkSession, [([], label_mean)], schema)

    z_score = f"round(abs(avg(actual_score) - {label_mean}D) * sqrt(count(*)) / {label_stddev or 1}D, 6)"
    selected_terms = (
        train_df.selectExpr("explode(terms) AS term", "actual_score")
        .groupBy("term")
        .agg(*named_exprs(responses="count(*)", evidence=z_score))
        .filter(f"responses >= {MIN_RESPONSES}")
        .filter(f"NOT startswith(term, 'word') OR evidence >= {MIN_WORD_SIGNIFICANCE}")
        .select("term", "responses")
        .collect()
    )
    if SOLVER == "auto" and len(selected_terms) > CORE_FEATURES:
        return _fit_sparse_ridge_pipeline(train_df, selected_terms, label_stddev)
    vectorizer = _build_vectorizer(sorted(row.term for row in selected_terms) or [""])
    regression = LinearRegression(
        labelCol="actual_score",
        standardization=False,
        regParam=RIDGE_PENALTY / num_examples,
        solver=SOLVER,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return PipelineModel([vectorizer, regression.fit(vectorizer.transform(train_df))])


def _build_vectorizer(terms: list[str]) -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(terms, "terms", "features", binary=True)


def _fit_sparse_ridge_pipeline(
    train_df: DataFrame, selected_terms: list[Row], spread: float
) -> PipelineModel:
    """Fit a pipeline that vectorizes the terms, applies the weights and sums them into a prediction."""
    # Each response has one prompt, so prompt terms are mutually exclusive and can be group features.
    # Categorical features co-occur most, so they are ranked first, followed by the most frequent terms.
    group_terms = {
        term
        for term, n in selected_terms
        if term.startswith("prompt") and n <= MAX_GROUP_ROWS
    }
    ranked_terms = sorted(
        (not term.startswith("trait"), -n, term) for term, n in selected_terms
    )
    shared_terms = [term for *_, term in ranked_terms if term not in group_terms]
    vectorizer = _build_vectorizer(shared_terms + sorted(group_terms))
    indices = unwrap_udt("features")["indices"].alias("indices")
    df = vectorizer.transform(train_df).select(
        indices, *named_exprs(label="actual_score")
    )
    # Match Spark ML's solvers, which divide the penalty by the standard deviation of the labels.
    penalty = RIDGE_PENALTY / (spread or 1)
    bias, weights = fit_ridge(
        df, len(selected_terms), len(shared_terms), penalty, MAX_ITERATIONS, TOLERANCE
    )
    weight_stage = ElementwiseProduct(
        scalingVec=weights, inputCol="features", outputCol="weighted"
    )
    sum_expr = (
        f"aggregate({_vector_values('weighted')}, {bias}D, (total, w) -> total + w)"
    )
    sum_stage = SQLTransformer(
        statement=f"SELECT *, {sum_expr} AS prediction FROM __THIS__"
    )
    return PipelineModel([vectorizer, weight_stage, sum_stage])


def _vector_values(vector_col: str) -> str:
    """Extract the stored values of a Spark ML vector, which SQL can only access through JSON."""
    return f"from_json(to_json(struct({vector_col} AS v)), 'v struct<values: array<double>>').v.values"


def predict_responses(predictor: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``predicted_score`` to the output of ``featurize_responses``."""
    prediction_expr = f"{round_prediction('prediction')} AS predicted_score"
    return (
        predictor.transform(features_df)
        .selectExpr(*features_df.columns, prediction_expr)
        .drop("terms")
    )
