"""Jobs that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from scorewright.llm.decontamination import find_contamination
from scorewright.llm.jaccard_join import JaccardJoin
from scorewright.llm.language_id import fit_language_model, identify_languages
from scorewright.llm.packing import pack_pieces, choose_shard_count, tokenize_pieces
from scorewright.llm.secret_scan import find_secrets
from scorewright.llm.substring_dedup import remove_repeated_windows
from scorewright.llm.suffix_dedup import remove_repeated_bytes
from scorewright.llm.top_k import quantize, top_k_search
from scorewright.llm.toxicity import fit_toxicity, score_toxicity
from scorewright.llm.url_filter import apply_url_rules
from scorewright.sources.tables import create_literal_df

# Each rule is (action, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document, and summarize the result per document."""
    result = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=13
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return result.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_language_model(docs.filter(~held_out), calibrate=False)
    predictions = identify_languages(docs, model, calibrate_on=~held_out)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the allow and block rules to every page URL. URLs that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "action string, host string, path string"
    )
    result = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return result.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (75% Jaccard similarity on 5-word shingles)."""
    join = JaccardJoin(read_table(spark, data_dir, "documents"), width=5, percent=75)
    return join.components().select("doc_id", "n_shingles", "component_id")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "matches.item_id AS item_ids",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in every document, with counts and a digest of the regex matches."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    regex_spans_sql = format_spans_sql("filter(spans, s -> s.kind != 'entropy')")
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("assign", "access", "hex")
        ),
        f"sha2({regex_spans_sql}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and summarize the result per document."""
    result = remove_repeated_bytes(read_table(spark, data_dir, "documents"), length=400)
    span_count = size("removed").cast("bigint").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return result.select("doc_id", "n_bytes", "n_removed", span_count, digest)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with a checksum of each piece's token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)


def pack_documents(
    docs: DataFrame, with_ids: bool = True, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with its checksum, sequence id, offset and, optionally, ``ids``.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0)
    metadata_cols = ("doc_id", "piece", "start", "length", "ids_crc32")
    token_cols = ["ids"] * with_ids
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).select(
        *metadata_cols, *token_cols
    )
    packed_df = pack_pieces(pieces, choose_shard_count(docs), SEQUENCE_TOKENS)
    return packed_df.select(*metadata_cols, "sequence_id", "offset", *token_cols)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 10 matches of each one whose id is a multiple of 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


JOBS = (
    substring_dedup,
    suffix_dedup,
    near_duplicate_components,
    benchmark_matches,
    languages,
    toxicity_scores,
    url_verdicts,
    secret_spans,
    packed_documents,
    nearest_vectors,
)
