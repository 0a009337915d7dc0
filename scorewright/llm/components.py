"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from scorewright.llm.tables import materialize_and_free_shuffles
from scorewright.operators.skew import lookup

EDGES_PER_BUCKET = 500_000


def connected_components(
    links: DataFrame, links_per_bucket: int = EDGES_PER_BUCKET
) -> DataFrame:
    """Return each connected ``node`` and its ``root``, the smallest node id in its component.

    ``links`` is a materialized edge list with two node ids per row. Each iteration contracts the
    edges in every bucket into stars centered on their smallest nodes, then repoints each edge to
    its parent's smallest parent (pointer jumping), which halves long chains. Edges are also
    contracted before the shuffle, so a high-degree node sends its bucket only one edge per batch.
    """
    links = links.toDF("node", "parent")
    num_buckets = max(math.ceil(links.count() / links_per_bucket), 1)
    schema = "node bigint, parent bigint"
    while True:
        star_edges = materialize_and_free_shuffles(
            links.mapInArrow(_contract_batches, schema)
            .groupBy(pmod(xxhash64("node"), lit(num_buckets)).alias("bucket"))
            .applyInArrow(_contract_edges, schema)
        )
        roots = materialize_and_free_shuffles(
            star_edges.union(star_edges.select("parent", "parent"))
            .groupBy("node")
            .agg(F.min("parent").alias("root"), F.max("parent").alias("last_parent"))
        )
        if roots.filter("root != last_parent").isEmpty():
            return roots.select("node", "root")
        parent_roots = roots.select(col("node").alias("parent"), "root")
        links = lookup(star_edges, parent_roots, "parent").select(
            "node", col("root").alias("parent")
        )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_edges(pa.table(batch)).to_batches()


def _contract_edges(links: pa.Table) -> pa.Table:
    """Point each non-root node directly at the smallest node reachable through ``links``."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    (left, right), roots = endpoints.reshape(2, len(links)), np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    is_child = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "parent": nodes[roots[is_child]]})
