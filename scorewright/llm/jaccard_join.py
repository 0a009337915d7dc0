"""Exact Jaccard similarity self-join of documents, computed as a blocked sparse matrix product.

The incidence matrix A has one row per distinct set of word shingles and one column per shingle, so
A times its transpose contains all overlap counts. Size-based bounds prune nearly all of that
product without computing it. Given a threshold t and columns ordered by ascending frequency:

- a column with a single entry contributes to no overlap, and a row with less than a fraction t of
  its entries in the remaining columns cannot match any other row;
- rows of sizes m and n need an overlap of t (m + n) / (1 + t), so each must have that many entries
  remaining at their first shared column.

The remaining cells (candidate pairs) are partitioned into tiles, and each tile's task computes
their overlap counts.

See Bayardo et al., "Scaling up all pairs similarity search" (2007), and Xiao et al., "Efficient
similarity joins for near duplicate detection" (2008).
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    first,
    lit,
    pmod,
    struct,
)

from scorewright.functions.columns import named_exprs
from scorewright.llm.arrays import (
    pack_binary,
    unpack_binary,
    mix64,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    release_memory,
    run_start_mask,
    find_runs,
    sliding_window_reduce,
)
from scorewright.llm.blocks import BLOCK_BYTES, DocumentBlocks, DistributedHashCounter
from scorewright.llm.components import connected_components
from scorewright.llm.tables import materialize_and_free_shuffles
from scorewright.llm.text import WordSpans
from scorewright.operators.rows import union_by_name
from scorewright.operators.sizes import shuffle_partitions
from scorewright.operators.skew import join_parent, lookup

# Each side of a tile holds about TILE_ENTRIES entries. Every row counts as at least
# LEAST_ROW_ENTRIES, which also bounds the number of cells per tile.
TILE_ENTRIES, LEAST_ROW_ENTRIES = 500_000, 500
# At or below this many candidate pairs per entry, verify them all instead of trying more pivots.
CELLS_PER_ENTRY = 32
# A pivot is replicated about once per this many rows, so a large cluster spreads across all tasks.
ROWS_PER_PIVOT_TILE = 16

INCIDENCE_SCHEMA = (
    "row bigint, doc_id bigint, digest binary, size bigint, fingerprint binary, "
    "unshared bigint, entries binary, rarest array<struct<shingle: bigint, frequency: bigint>>"
)


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains the 64-bit
    hashes of its distinct ``width``-word shingles; a shorter document forms a single shingle. Null,
    empty or blank text has an empty set and matches nothing. Text is never truncated. Each input
    row is a separate document regardless of its id, so repeated rows are exact duplicates. Other
    columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        block_bytes: int = BLOCK_BYTES,
        tile_entries: int = TILE_ENTRIES,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and percent lies from 1 to 100."
            )
        self._docs = docs
        self._percent = percent
        self._tile_entries = tile_entries
        blocks = DocumentBlocks(
            docs.select("doc_id", "text", _digest().alias("digest")), block_bytes
        )
        counter = DistributedHashCounter(blocks.count)
        shingle_counts = counter.total(
            blocks.map(partial(_count_shingles, counter, width), counter.schema)
        )
        build_rows = partial(_build_incidence_rows, counter, width, percent)
        self._matrix = materialize_and_free_shuffles(
            blocks.receive(shingle_counts, build_rows, INCIDENCE_SCHEMA)
        )
        self._sets = materialize_and_free_shuffles(
            self._matrix.groupBy("fingerprint").agg(
                *named_exprs(
                    row="min(row)", first="min(struct(doc_id IS NULL, doc_id, digest))"
                )
            )
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``set_id`` and ``component_id`` for each input row.

        ``set_id`` is the smallest id with an identical shingle set, and ``component_id`` is the
        smallest id in the connected component. Null ids are ignored unless all ids are null.
        """
        sets = self._connected_sets()
        component_ids = sets.groupBy("root").agg(
            F.min("first.doc_id").alias("component_id")
        )
        ids = lookup(sets, component_ids, "root").selectExpr(
            "fingerprint", "first.doc_id AS set_id", "component_id"
        )
        docs = self._matrix.selectExpr("doc_id", "size AS n_shingles", "fingerprint")
        labeled_docs = lookup(docs, ids, "fingerprint")
        return labeled_docs.select("doc_id", "n_shingles", "component_id", "set_id")

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id per component (all columns)."""
        representatives = (
            self._connected_sets().groupBy("root").agg(F.min("first").alias("first"))
        )
        keyed_docs = self._docs.select(
            _digest().alias("digest"), struct("*").alias("doc")
        )
        row_number = F.row_number().over(Window.partitionBy("digest").orderBy(lit(0)))
        return (
            keyed_docs.withColumn("copy", row_number)
            .filter("copy = 1")
            .join(representatives.select("first.digest"), "digest", "left_semi")
            .select("doc.*")
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ``set_id``, ``other_set_id``, ``jaccard``.

        The pair count is quadratic in the size of a near-duplicate cluster. ``components`` avoids
        enumerating these pairs.
        """
        links = self._product(
            self._open_cells(_filter_candidate_entries(self._entries()))
        )
        for side, id_col in (("a", "set_id"), ("b", "other_set_id")):
            ids = self._sets.selectExpr(f"row AS {side}", f"first.doc_id AS {id_col}")
            links = lookup(links, ids, side)
        return links.select("set_id", "other_set_id", "jaccard")

    def _connected_sets(self) -> DataFrame:
        """Label each set with the ``root`` of its connected component.

        Each row is first compared with a single pivot, which connects a near-duplicate cluster in
        linear time. After that, only pairs that span components can affect the result. The step
        repeats with new pivots while many such pairs remain and each round at least halves them.
        """
        entries = self._entries()
        links = []
        prev_num_cells = math.inf
        while True:
            links.append(self._product(self._pivot_cells(entries, attempt=len(links))))
            roots = _find_components(links)
            entries = _filter_candidate_entries(_with_roots(entries, roots))
            num_cells, num_entries = (
                _column_sizes(entries).selectExpr("sum(cells)", "sum(entries)").first()
            )
            if (
                not num_cells
                or num_cells <= CELLS_PER_ENTRY * num_entries
                or 2 * num_cells > prev_num_cells
            ):
                break
            prev_num_cells = num_cells
        if num_cells:
            roots = _find_components([*links, self._product(self._open_cells(entries))])
        return _with_roots(self._sets, roots)

    def _entries(self) -> DataFrame:
        """Return the prefix entries: those that can be the first shared shingle of a matching pair.

        An entry's ``reach`` is the maximum size the other row in such a pair can have.
        """
        rows = self._matrix.filter("size(rarest) > 0").select(
            "row", "size", "unshared", "rarest"
        )
        remaining_expr = "(size - unshared - place)"
        return (
            join_parent(rows, self._sets.select("row"), "row")
            .selectExpr("*", "posexplode(rarest) AS (place, entry)")
            .selectExpr(
                "entry.*",
                "row",
                "row AS root",
                "size",
                f"{remaining_expr} * {100 + self._percent} DIV {self._percent} - size AS reach",
                f"greatest(size, {LEAST_ROW_ENTRIES}) / {self._tile_entries} AS load",
            )
        )

    def _pivot_cells(self, entries: DataFrame, attempt: int) -> DataFrame:
        """Pair each row with the pivot of one of its most frequent shingles, if their roots differ.

        On the first attempt, a column's pivot is its most representative row, the one with the
        fewest rarer entries. Later attempts choose by hash. Long columns are salted into
        partitions, each with its own pivot.
        """
        salted_window = Window.partitionBy(
            "shingle",
            expr(f"pmod(xxhash64(row), frequency DIV {self._tile_entries} + 1)"),
        )
        rank_expr = f"xxhash64(row, shingle, {attempt})" if attempt else "size / reach"
        pivot = first(struct("rank", "row", "root", "size", "reach", "load"))
        best_pivot_expr = "min(struct(-floor(log2(frequency)), pivot)).pivot"
        num_tiles_expr = (
            f"ceil(frequency * greatest(pivot.load, 1 / {ROWS_PER_PIVOT_TILE}))"
        )
        return (
            entries.withColumn("rank", expr(rank_expr))
            .withColumn("pivot", pivot.over(salted_window.orderBy("rank", "row")))
            .filter(
                "root != pivot.root AND size <= pivot.reach AND pivot.size <= reach"
            )
            .groupBy("row", "size")
            .agg(*named_exprs(pivot=best_pivot_expr, frequency="max(frequency)"))
            .selectExpr(
                "pivot.row AS a",
                "row AS b",
                "size + pivot.size AS sizes",
                f"xxhash64(pivot.row, pmod(xxhash64(row), {num_tiles_expr})) AS tile",
            )
        )

    def _open_cells(self, entries: DataFrame) -> DataFrame:
        """Return the candidate pairs that satisfy the size bounds and have different roots.

        Each column is split into tiles. Its main component appears on only one side of the join,
        so a large component is never joined with itself.
        """
        tile_grids = (
            _column_sizes(entries)
            .filter("downs > 0")
            .select("shingle", "downs", "acrosses")
        )
        entries = lookup(entries, tile_grids, "shingle")
        entry_expr = "struct(row, root, size, reach, outside)"
        left = entries.filter("outside").selectExpr(
            "shingle",
            "pmod(xxhash64(row), downs) AS down",
            "explode(sequence(0, acrosses - 1)) AS across",
            f"{entry_expr} AS a",
        )
        right = entries.selectExpr(
            "shingle",
            "explode(sequence(0, downs - 1)) AS down",
            "pmod(xxhash64(row), acrosses) AS across",
            f"{entry_expr} AS b",
        )
        return (
            left.join(right, ["shingle", "down", "across"])
            .filter("a.root != b.root AND (a.row < b.row OR NOT b.outside)")
            .filter("a.size <= b.reach AND b.size <= a.reach")
            .selectExpr(
                "least(a.row, b.row) AS a",
                "greatest(a.row, b.row) AS b",
                "a.size + b.size AS sizes",
                "xxhash64(shingle, down, across) AS tile",
            )
            .groupBy("a", "b", "sizes")
            .agg(F.min("tile").alias("tile"))
        )

    def _product(self, cells: DataFrame) -> DataFrame:
        """Verify candidate pairs and return those meeting the threshold: ``a``, ``b``, ``jaccard``.

        Small tiles share a task, and a row is shuffled to a task only once, regardless of how many
        of that task's pairs include it.
        """
        cells = materialize_and_free_shuffles(cells)
        num_entries = cells.agg(F.sum("sizes")).first()[0] or 0
        num_tasks = max(
            math.ceil(num_entries / self._tile_entries),
            shuffle_partitions(cells.sparkSession),
        )
        cells = cells.select(
            pmod("tile", lit(num_tasks)).alias("task"), "a", "b", "sizes"
        )
        required_rows = cells.select(
            "task", explode(array("a", "b")).alias("row")
        ).distinct()
        matrix_rows = self._matrix.filter("size(rarest) > 0").select("row", "entries")
        task_rows = matrix_rows.join(required_rows, "row").selectExpr(
            "task AS row_task", "row", "entries"
        )
        overlaps = (
            cells.groupBy("task")
            .cogroup(task_rows.groupBy("row_task"))
            .applyInArrow(
                _overlap_counts, "a bigint, b bigint, sizes bigint, overlap bigint"
            )
        )
        links = overlaps.filter(f"100 * overlap >= {self._percent} * (sizes - overlap)")
        return materialize_and_free_shuffles(
            links.selectExpr("a", "b", "overlap / (sizes - overlap) AS jaccard")
        )


def _find_components(links: list[DataFrame]) -> DataFrame:
    return connected_components(
        union_by_name(links).select("a", "b")
    ).withColumnRenamed("node", "row")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_parent(rows.drop("root"), roots, "row", how="left")
    return materialize_and_free_shuffles(
        joined.withColumn("root", coalesce("root", "row"))
    )


def _filter_candidate_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries that could pair with a row from another component in their column.

    ``outside`` flags entries that are not connected to the column's most representative row.
    """
    column_stats = entries.groupBy("shingle").agg(
        *named_exprs(
            main="max_by(root, reach / size)",
            mixed="min(root) != max(root)",
            least_size="min(size)",
            most_reach="max(reach)",
        )
    )
    return materialize_and_free_shuffles(
        lookup(
            entries,
            materialize_and_free_shuffles(column_stats.filter("mixed")),
            "shingle",
        )
        .filter("reach >= least_size AND size <= most_reach")
        .withColumn("outside", expr("root != main"))
        .drop("main", "mixed", "least_size", "most_reach")
    )


def _column_sizes(candidate_entries: DataFrame) -> DataFrame:
    """Return each column's entry count, candidate pair count and tile grid dimensions."""
    return candidate_entries.groupBy("shingle").agg(
        *named_exprs(
            entries="count(*)",
            cells="double(count(*)) * count_if(outside)",
            downs="ceil(sum(if(outside, load, 0)))",
            acrosses="ceil(sum(load))",
        )
    )


def _digest() -> Column:
    """Return a SHA-256 digest of a row's id and text, either of which may be null."""
    return expr("unhex(sha2(concat_ws(' ', coalesce(string(doc_id), ''), text), 256))")


def _shingle_sets(docs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingle hashes as a flat array with offsets."""
    words = WordSpans(pc.ascii_lower(docs["text"]))
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(counts))
    shingles = sliding_window_reduce(padded, width)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(segment_sums(is_distinct, offsets))


def _count_shingles(
    census: DistributedHashCounter, width: int, block: int, docs: pa.Table
) -> pa.Table:
    return census.ask(block, _shingle_sets(docs, width)[0])


def _build_incidence_rows(
    census: DistributedHashCounter,
    width: int,
    percent: int,
    block: int,
    docs: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Build one incidence matrix row per document.

    Entries are stored only for sets that could match, and only for the first of any identical sets.
    """
    shingles, offsets = _shingle_sets(docs, width)
    row_ids = (block << 32) + np.arange(len(docs))
    sizes = np.diff(offsets)
    fingerprints = np.column_stack(
        [segment_sums(s, offsets, np.uint64) for s in (shingles, mix64(shingles))]
    )
    fingerprints[sizes == 0, 0] = row_ids[sizes == 0]
    is_first = np.zeros(len(docs), bool)
    is_first[np.unique(fingerprints, axis=0, return_index=True)[1]] = True

    frequencies = census.counts(shingles, answers)
    shared_counts = segment_sums(frequencies > 1, offsets)
    prefix_lengths = (shared_counts - (percent * sizes + 99) // 100 + 1).clip(
        0, shared_counts
    ) * is_first
    entry_idx = np.flatnonzero((frequencies > 1) & np.repeat(prefix_lengths > 0, sizes))
    entry_offsets = lengths_to_offsets(shared_counts * (prefix_lengths > 0))
    by_frequency = entry_idx[
        np.lexsort((frequencies[entry_idx], np.repeat(row_ids, np.diff(entry_offsets))))
    ]
    prefixes = by_frequency[concat_ranges(entry_offsets[:-1], prefix_lengths)]
    prefixes = pa.StructArray.from_arrays(
        [shingles[prefixes].view(np.int64), frequencies[prefixes]],
        ["shingle", "frequency"],
    )
    return pa.table(
        {
            "row": row_ids,
            "doc_id": docs["doc_id"],
            "digest": docs["digest"],
            "size": sizes,
            "fingerprint": pack_binary(
                fingerprints.ravel(), 2 * np.arange(len(docs) + 1)
            ),
            "unshared": sizes - shared_counts,
            "entries": pack_binary(shingles[entry_idx], entry_offsets),
            "rarest": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths), prefixes
            ),
        }
    )


def _overlap_counts(cells: pa.Table, rows: pa.Table) -> pa.Table:
    """Count shared shingles per pair: scatter each left row once, then probe with its right rows."""
    cells, rows = cells.sort_by("a"), rows.sort_by("row")
    shingles, offsets = unpack_binary(rows["entries"], np.uint64)
    distinct_shingles, column_idx = np.unique(shingles, return_inverse=True)
    left, right = (
        np.searchsorted(rows["row"].to_numpy(), cells[side].to_numpy()) for side in "ab"
    )
    lengths = np.diff(offsets)
    overlaps = np.zeros(len(cells), np.int64)
    scatter_buffer = np.full(len(distinct_shingles), -1)
    for start, count in zip(*find_runs(left), strict=True):
        left_row = left[start]
        right_rows = right[start : start + count]
        scatter_buffer[column_idx[offsets[left_row] : offsets[left_row + 1]]] = left_row
        hits = (
            scatter_buffer[
                column_idx[concat_ranges(offsets[right_rows], lengths[right_rows])]
            ]
            == left_row
        )
        overlaps[start : start + count] = segment_sums(
            hits, lengths_to_offsets(lengths[right_rows])
        )
    release_memory()
    return cells.select(["a", "b", "sizes"]).append_column(
        "overlap", pa.array(overlaps)
    )
