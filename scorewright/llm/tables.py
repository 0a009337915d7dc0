"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from scorewright.operators.skew import lookup
from scorewright.workspace import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MB, unless a limit is already configured.

    Spark's default suits narrow rows. With full documents it uses hundreds of megabytes per core.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and let Spark clean up its shuffle files.

    Otherwise the shuffle files from every step of an operator would accumulate on executor disks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


class SelfContainedPickle:
    """Wrapper that unpickles as ``value``, even where this library is not installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(SelfContainedPickle(model))


def sample_training_rows(
    examples: DataFrame, limit: int, by: str, per: str | None = None
) -> DataFrame:
    """Sample at most ``limit`` distinct rows, in total or for each value of the column ``per``.

    Rows are sampled by the hash of the column ``by``, so the sample is independent of partitioning
    and duplicate rows count only once. Rows are downsampled before the shuffle.
    """
    uniform_hash = shiftrightunsigned(xxhash64(by), 11) / 2.0**53
    distinct_count = approx_count_distinct(xxhash64(by)).alias("_size")
    stratified_df = examples.withColumn("_stratum", xxhash64(per or lit(0)))
    if per:
        with_size_df = lookup(
            stratified_df,
            materialize(stratified_df.groupBy("_stratum").agg(distinct_count)),
            "_stratum",
        )
    else:
        with_size_df = stratified_df.withColumn(
            "_size", lit(examples.agg(distinct_count).first()[0])
        )
    sampled_df = with_size_df.filter(uniform_hash * col("_size") < limit).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("_stratum").orderBy(uniform_hash, *examples.columns)
    )
    return (
        sampled_df.withColumn("_place", row_number)
        .filter(f"_place <= {limit}")
        .select(examples.columns)
    )
