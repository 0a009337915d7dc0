"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages but
the last return only the columns of ``documents``. Every stage accepts nulls, duplicate rows and
empty tables, and handles them as described in its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from scorewright.cli import main
from scorewright.llm.decontamination import decontaminate
from scorewright.llm.jaccard_join import JaccardJoin
from scorewright.llm.language_id import fit_language_model, identify_languages
from scorewright.llm.queries import pack_documents, read_table
from scorewright.llm.secret_scan import redact_secrets
from scorewright.sources.files import FileSystem
from scorewright.sources.store import Store
from scorewright.workspace import scratch_space

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    The language model is trained on documents with a ``lang`` label and applied to all documents.
    """
    return (
        identify_languages(docs, fit_language_model(docs))
        .filter("NOT rejected")
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster (nulls last).

    Identical rows are kept once. Texts with no words never match other documents.
    """
    return JaccardJoin(docs.select(*COLUMNS), width=5, percent=75).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null texts are kept."""
    return decontaminate(docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Rows without secrets are unchanged."""
    redacted_df = redact_secrets(docs.select(*COLUMNS, col("text").alias("original")))
    n_chars = expr("if(text <=> original, n_chars, length(text))")
    return redacted_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and position of each document chunk. Null text yields one EOS token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, each reading the previous stage's Parquet output.

    Every stage is checkpointed to the store at ``output_dir``, so an interrupted run can resume.
    """
    store = Store.for_output(spark, output_dir, "corpus")
    fs = FileSystem(spark, sf_dir)
    input_paths = [
        fs.absolute(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")
    ]
    fingerprints = {path: fs.stamp(path) for path in input_paths}
    if store.remember("corpus", lambda: fingerprints) != fingerprints:
        raise ValueError(
            f"{store.root} holds a run on other input. Use a new output folder."
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store.tables:
            with scratch_space(spark):
                store.publish(
                    replace={name: store.write(name, stage(spark, docs, sf_dir))}
                )
        docs = store.table(name)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
