"""Size estimates based on a DataFrame's input files. They do not trigger a Spark job."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from scorewright.sources.files import FileSystem
from scorewright.workspace import materialize

# Sequential ids compress to almost nothing, so file size alone does not bound the hash table size.
MAX_BROADCAST_ROWS = 4_000_000


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the distinct input tables of ``rows``."""
    return _PlanInputs(rows).bytes


def is_small(rows: DataFrame) -> bool:
    """Return whether the total input of ``rows`` is within the broadcast size and row limits.

    This bounds the output of filters, aggregates and unique-key joins, but not operators that add rows.
    """
    inputs = _PlanInputs(rows)
    return (
        inputs.bytes <= _broadcast_threshold(rows.sparkSession)
        and inputs.has_few_rows()
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast, allowing for column pruning."""
    inputs = _PlanInputs(rows)
    within_threshold = inputs.bytes <= _broadcast_threshold(
        rows.sparkSession
    ) or is_auto_broadcastable(rows)
    return within_threshold and inputs.has_few_rows()


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark would broadcast ``rows`` automatically, based only on estimated bytes."""
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _broadcast_threshold(rows.sparkSession)


def choose_partition_count(rows: DataFrame) -> int:
    """Choose the partition count for a stage whose cost Spark cannot infer from its input size."""
    spark = rows.sparkSession
    num_partitions = shuffle_partitions(spark)
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_small(rows)
        else num_partitions
    )


def materialize_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for repeated reads, unless it is small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@dataclass(frozen=True)
class _PlanLeaf:
    """A leaf node of a logical plan. Leaves that compare equal read the same rows."""

    identity: int
    bytes: int
    leaf: JavaObject = field(compare=False)
    spark: SparkSession = field(compare=False)


class _PlanInputs:
    """The distinct input tables of a DataFrame's logical plan."""

    def __init__(self, rows: DataFrame):
        leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
        self.tables = {
            _PlanLeaf(
                leaf.semanticHash(),
                int(leaf.stats().sizeInBytes()),
                leaf,
                rows.sparkSession,
            )
            for leaf in map(leaves.apply, range(leaves.size()))
        }
        self.bytes = sum(table.bytes for table in self.tables)

    def has_few_rows(self) -> bool:
        return sum(map(_estimate_row_count, self.tables)) <= MAX_BROADCAST_ROWS


@lru_cache(maxsize=64)
def _estimate_row_count(table: _PlanLeaf) -> int:
    """Sum Parquet footer row counts until over the limit. Other formats count as one row per byte."""
    if table.leaf.nodeName() != "LogicalRelation":
        return 0
    row_count = 0
    try:
        paths = list(table.leaf.relation().inputFiles())
        fs = FileSystem(table.spark, paths[0]) if paths else None
        for path in paths:
            row_count += fs.parquet_rows(path)
            if row_count > MAX_BROADCAST_ROWS:
                break
    except Py4JError:
        return table.bytes
    return row_count
