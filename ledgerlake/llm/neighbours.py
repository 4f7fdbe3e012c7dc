"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Index entries are ordered by cell and split into segments of roughly equal size, so a skewed cell spans several
segments. Each query probes cells in order of increasing distance and is routed to the segments that contain them. A
task keeps one segment in memory, streams its queries, and reranks the entries of the probed cells on the original
vectors, using one matrix product for all the queries that probe a cell.

The number of probes is calibrated: exact neighbours are computed by brute force for a sample of the queries, and the
search probes as many cells as that sample needs to reach the target recall.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import groupby, pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    size,
    xxhash64,
)

from ledgerlake.llm.multi_index import (
    as_matrix,
    best,
    assign_cells,
    fit_codebooks,
    compute_subspace_distances,
    iter_nearest_cells,
)
from ledgerlake.llm.words import lengths_to_bounds, bounds_to_range_ids
from ledgerlake.session import tasks_for
from ledgerlake.workspace import ScratchTable, materialize

MAX_CENTROIDS = 1024
_ROWS_PER_SLICE = 512
_CELL_VISITS_PER_TASK = 2**24
_MATCH_SCHEMA = "query_id long, vec_id long, score double, cell long"


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite, non-zero ``embedding``.

    Valid rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid_df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def _sample_vectors(vectors: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample at most ``sample_size`` of the ``row_count`` vectors, ordered deterministically by a hash of the id."""
    sample_key = shiftrightunsigned(xxhash64("vec_id"), 11) / float(2**53)
    return (
        vectors.filter(sample_key * row_count < 2 * sample_size)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches for each query. Spark also applies the limit before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


class _IndexEntries:
    """In-memory index entries, sorted by cell."""

    def __init__(self, batches: list[pa.RecordBatch], dimension: int):
        table = pa.Table.from_batches(batches).sort_by("cell")
        self.ids = table["vec_id"].to_numpy()
        self.cells = table["cell"].to_numpy()
        self.vectors = as_matrix(table["vector"].combine_chunks(), dimension)

    def contenders(
        self, queries: np.ndarray, cells: pa.ListArray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield the positions of the top ``k`` candidates in each query's ``cells``, including possible ties."""
        probed_cells = cells.flatten().to_numpy()
        bounds = lengths_to_bounds(cells.value_lengths().to_numpy())
        cell_starts, cell_ends = (
            np.searchsorted(self.cells, probed_cells, side)
            for side in ("left", "right")
        )
        cell_order = np.argsort(probed_cells)
        query_indices = bounds_to_range_ids(bounds)
        products = np.empty((len(queries), len(self.ids)))
        for probes in np.split(
            cell_order, np.flatnonzero(np.diff(probed_cells[cell_order])) + 1
        ):
            rows = query_indices[probes]
            cell_slice = slice(cell_starts[probes[0]], cell_ends[probes[0]])
            products[rows, cell_slice] = queries[rows] @ self.vectors[cell_slice].T

        # Upper bound on the floating-point error between two scores, regardless of summation order.
        tolerance = (
            4
            * queries.shape[1]
            * np.finfo(float).eps
            * (np.abs(queries) @ self._largest)
        )
        for row, (start, end) in enumerate(pairwise(bounds)):
            positions = _ranges(
                cell_starts[start:end], cell_ends[start:end] - cell_starts[start:end]
            )
            if len(positions) > k:
                scores = products[row][positions]
                positions = positions[
                    ~(scores < np.partition(scores, -k)[-k] - tolerance[row])
                ]
            yield positions

    @cached_property
    def _largest(self) -> np.ndarray:
        return np.abs(self.vectors).max(axis=0)

    def matches(
        self, query_id: int, positions: np.ndarray, scores: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the top ``k`` scored entries, excluding the query's own id."""
        non_self = np.flatnonzero(self.ids[positions] != query_id)
        top_k = non_self[best(scores[non_self], self.ids[positions[non_self]], k)]
        columns = {
            "vec_id": self.ids[positions[top_k]],
            "score": scores[top_k],
            "cell": self.cells[positions[top_k]],
        }
        return pa.record_batch({"query_id": np.full(len(top_k), query_id), **columns})


def _iter_slices_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(turn, slice)`` pairs, where each slice has at most ``_ROWS_PER_SLICE`` rows with the same ``turn``."""
    for batch in batches:
        turns = batch["turn"].to_numpy()
        starts = np.union1d(
            np.flatnonzero(np.diff(turns)) + 1,
            np.arange(0, len(turns), _ROWS_PER_SLICE),
        )
        for start, end in pairwise([*starts, len(turns)]):
            yield turns[start], batch.slice(start, end - start)


class VectorIndex:
    """An inverted multi-index over the valid vectors in ``embeddings`` (see ``select_valid_vectors``).

    The codebooks are fitted to at most ``max_training_vectors`` rows and sized for about ``cell_rows`` rows per cell.
    They have at most ``MAX_CENTROIDS`` centroids each, which bounds the cell size table sent to each task.
    Shorter vectors are zero-padded. Other columns are ignored, and an empty index returns no matches.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        *,
        max_training_vectors: int = 32_768,
        cell_rows: int = 16,
        segment_rows: int = 16_384,
    ):
        self._spark = embeddings.sparkSession
        self._segment_rows = segment_rows
        metrics = {"count": count("*"), "dimension": F.max(size("vector"))}
        with ScratchTable(
            select_valid_vectors(embeddings), "vectors", **metrics
        ) as vectors:
            self.size = vectors["count"]
            dimension = self._dimension = 2 * ceil((vectors["dimension"] or 1) / 2)
            sample = _sample_vectors(vectors.rows, self.size, max_training_vectors)[
                "vector"
            ].combine_chunks()
            num_centroids = min(isqrt(self.size // cell_rows) + 1, MAX_CENTROIDS)
            codebooks = self._codebooks = fit_codebooks(
                as_matrix(sample, dimension), num_centroids
            )

            def add_cell_column(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    cells = assign_cells(
                        as_matrix(batch["vector"], dimension), codebooks
                    )
                    yield batch.append_column("cell", pa.array(cells))

            entry_schema = vectors.rows.withColumn(
                "cell", lit(None).cast("long")
            ).schema
            self.entries = materialize(
                vectors.rows.mapInArrow(add_cell_column, entry_schema), "entries"
            )
        cell_counts = self.entries.groupBy("cell").count().toArrow()
        self._cell_sizes = np.zeros(num_centroids**2, np.int64)
        self._cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts[
            "count"
        ].to_numpy()

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.96,
        max_calibration_queries: int = 256,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the ``k`` nearest entries found per query.

        ``queries`` is filtered with ``select_valid_vectors``. The score is the double-precision inner product, with
        ties broken by lowest id. A query never matches its own id, and gets ``k`` rows unless the index has fewer.
        The number of probes is calibrated to reach ``recall`` on a sample of at most ``max_calibration_queries``.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("count must be positive, and recall above 0 and at most 1")
        query_table = ScratchTable(
            select_valid_vectors(queries), "queries", count=count("*")
        )
        num_probes = self._probes_for(
            _sample_vectors(
                query_table.rows, query_table["count"], max_calibration_queries
            ),
            k,
            recall,
        )
        num_tasks = tasks_for(
            self._spark, query_table["count"] * num_probes, _CELL_VISITS_PER_TASK
        )
        matches = self._rerank(
            self._route(
                query_table.rows.repartition(num_tasks, "vec_id"), num_probes, k + 1
            ),
            k,
        )
        return _select_top_matches(matches, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _probes_for(self, sample: pa.Table, k: int, recall: float) -> int:
        """Return the number of cells the sampled queries must probe to reach the target ``recall``."""
        dimension = self._dimension
        query_ids = sample["vec_id"].to_numpy()
        queries = as_matrix(sample["vector"].combine_chunks(), dimension)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = _IndexEntries([batch], dimension)
                all_positions = np.arange(len(batch))
                for query_id, scores in zip(query_ids, queries @ entries.vectors.T):
                    yield entries.matches(query_id, all_positions, scores, k)

        ground_truth = _select_top_matches(
            self.entries.mapInArrow(search_brute_force, _MATCH_SCHEMA), k
        ).toArrow()
        truth_query_ids = ground_truth["query_id"].to_numpy()
        truth_cells = ground_truth["cell"].to_numpy()
        probe_counts = [1]
        for query_id, query in zip(query_ids, queries):
            distances = np.add.outer(
                *compute_subspace_distances(query, self._codebooks)
            ).ravel()
            probe_counts += np.searchsorted(
                np.sort(distances),
                distances[truth_cells[truth_query_ids == query_id]],
                "right",
            ).tolist()
        return int(np.quantile(probe_counts, recall, method="higher"))

    def _route(
        self, queries: DataFrame, num_probes: int, min_entries: int
    ) -> DataFrame:
        """Return one row per query and probed ``segment``, with the ``cells`` to search in that segment."""
        dimension = self._dimension
        codebooks = self._codebooks
        cell_sizes = self._cell_sizes
        segment_rows = self._segment_rows

        def select_probe_cells(
            query: np.ndarray, size_by_cell: list[int]
        ) -> np.ndarray:
            cells, num_entries = [], 0
            for num_visited, cell in enumerate(
                iter_nearest_cells(compute_subspace_distances(query, codebooks)), 1
            ):
                if size_by_cell[cell]:
                    cells.append(cell)
                    num_entries += size_by_cell[cell]
                if num_visited >= num_probes and num_entries >= min_entries:
                    break
            return np.sort(np.array(cells, np.int32))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            size_by_cell = cell_sizes.tolist()
            bounds = lengths_to_bounds(cell_sizes)
            first_segment = bounds[:-1] // segment_rows
            last_segment = (bounds[1:] - 1) // segment_rows
            for batch in batches:
                for row, query in enumerate(as_matrix(batch["vector"], dimension)):
                    cells = select_probe_cells(query, size_by_cell)
                    spans = last_segment[cells] - first_segment[cells] + 1
                    segments, counts = np.unique(
                        _ranges(first_segment[cells], spans), return_counts=True
                    )
                    cells_by_segment = pa.ListArray.from_arrays(
                        lengths_to_bounds(counts), np.repeat(cells, spans)
                    )
                    routed = batch.take(np.full(len(segments), row)).append_column(
                        "segment", pa.array(segments)
                    )
                    yield routed.append_column("cells", cells_by_segment)

        routing_columns = {
            "segment": lit(None).cast("long"),
            "cells": lit(None).cast("array<int>"),
        }
        return queries.mapInArrow(
            route_queries, queries.withColumns(routing_columns).schema
        )

    def _segmented(self) -> DataFrame:
        """Assign each entry a ``segment``, hashing its id to a position within its cell's range."""
        cells = np.flatnonzero(self._cell_sizes)
        layout = pa.table(
            {
                "cell": cells,
                "first": lengths_to_bounds(self._cell_sizes)[cells],
                "size": self._cell_sizes[cells],
            }
        )
        joined_df = self.entries.join(
            broadcast(self._spark.createDataFrame(layout)), "cell"
        )
        position = col("first") + pmod(xxhash64("vec_id"), "size")
        return joined_df.select(
            "vec_id",
            "vector",
            "cell",
            floor(position / self._segment_rows).alias("segment"),
        )

    def _rerank(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` entries in every segment it was routed to."""
        dimension = self._dimension

        def search_segment(
            entries: _IndexEntries, query_batch: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            queries = as_matrix(query_batch["vector"], dimension)
            candidates = entries.contenders(queries, query_batch["cells"], k + 1)
            for query_id, query, positions in zip(
                query_batch["vec_id"].to_numpy(), queries, candidates
            ):
                # Unlike a matrix product, einsum gives identical vectors identical scores regardless of position.
                scores = np.einsum("ij,j->i", entries.vectors[positions], query)
                yield entries.matches(query_id, positions, scores, k)

        def rerank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries, loaded_turn = None, None
            for turn, slices in groupby(
                _iter_slices_by_turn(batches), key=lambda item: item[0]
            ):
                if turn % 2 == 0:
                    entries, loaded_turn = (
                        _IndexEntries([batch for _, batch in slices], dimension),
                        turn,
                    )
                elif turn - 1 == loaded_turn:
                    yield from (
                        pa.concat_batches(list(search_segment(entries, batch)))
                        for _, batch in slices
                    )

        # The "turn" sort key puts a segment's entries (even value) directly before its queries (next odd value).
        combined_df = self._segmented().unionByName(
            routed_queries, allowMissingColumns=True
        )
        keyed_df = combined_df.withColumn(
            "turn", 2 * col("segment") + col("cell").isNull().cast("long")
        )
        num_partitions = tasks_for(self._spark, self.size, self._segment_rows)
        partitioned_df = keyed_df.repartitionById(
            num_partitions, col("segment").cast("int")
        )
        return partitioned_df.sortWithinPartitions("turn").mapInArrow(
            rerank_partition, _MATCH_SCHEMA
        )
