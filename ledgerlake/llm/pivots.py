"""Link 64-bit fingerprints within a small Hamming distance, using pivot distance tables.

Each fingerprint's Hamming distances to a fixed set of pivots are precomputed. By the triangle inequality, the
difference between two fingerprints' distances to any pivot is a lower bound on their distance, so a pair is pruned if
its largest such difference exceeds the threshold. Exact distances are computed only for the remaining candidates.

A table must fit in one task, so larger sets are first bucketed without losing any link: if two fingerprints differ in
at most d bits and the bits not yet in the bucket key are split into d + 1 blocks, they match on at least one block.
Buckets that are still oversized, whether from corpus size or from many near-duplicates, are split recursively.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, map_from_arrays

from ledgerlake.operators.joins import join_on_id
from ledgerlake.workspace import ScratchTable, materialize

FINGERPRINT_BITS = 64
# Rows of the Walsh-Hadamard matrix. Any two differ in half their bits, so their distances are uncorrelated.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(FINGERPRINT_BITS))
        for row in range(32)
    ],
    np.uint64,
)
_BUCKET_KEYS = ["key", "mask"]


def _to_signed(bits: int) -> int:
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of ``mask`` round-robin into blocks, and return ``mask`` extended by each block."""
    unset_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    return [
        mask | _to_signed(sum(1 << bit for bit in unset_bits[block::num_blocks]))
        for block in range(num_blocks)
    ]


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. On entry and exit, every item's parent is the lowest item in its set."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents


def link_in_buckets(
    fingerprints: np.ndarray, buckets: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint pairs that preserve each bucket's connected components, using fewer edges than rows."""
    distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS], axis=1
    ).astype(np.int8)
    order = np.lexsort((distances[:, 0], buckets))
    fingerprints, distances = fingerprints[order], distances[order]
    # After sorting by distance to the first pivot, the candidates it cannot prune directly follow each row.
    sort_keys = buckets[order] * 2 * FINGERPRINT_BITS + distances[:, 0]
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, side="right")
        - np.arange(len(order))
        - 1
    )

    parents = np.arange(len(order))
    rows = np.flatnonzero(candidate_counts)
    step = 1
    while len(rows):
        candidates = rows[
            np.abs(distances[rows] - distances[rows + step]).max(axis=1) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + step])
            <= max_distance
        ]
        _union_sets(parents, matches, matches + step)
        rows = rows[candidate_counts[rows] > step]
        step = step + 1
    non_roots = np.flatnonzero(parents != np.arange(len(order)))
    return fingerprints[non_roots], fingerprints[parents[non_roots]]


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket ids in batches that never split a bucket. Input must be sorted by bucket."""
    rows = np.zeros((0, 3), np.int64)
    for batch in batches:
        rows = np.vstack(
            [
                rows,
                np.column_stack(
                    [batch[name].to_numpy() for name in ("fingerprint", *_BUCKET_KEYS)]
                ),
            ]
        )
        buckets = np.cumsum(
            np.any(rows[:, 1:] != np.roll(rows[:, 1:], 1, axis=0), axis=1)
        )
        last_bucket_start = np.searchsorted(buckets, buckets.max(initial=0))
        yield rows[:last_bucket_start, 0].view(np.uint64), buckets[:last_bucket_start]
        rows = rows[last_bucket_start:]
    yield rows[:, 0].view(np.uint64), np.zeros(len(rows), np.int64)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 1024
) -> DataFrame:
    """Return edges (``source``, ``target``) that preserve the connected components of linked ``fingerprint`` values.

    Two distinct fingerprints are linked if they differ in at most ``max_distance`` bits. ``max_bucket`` limits the
    rows in one pivot distance table; it only affects how the work is partitioned.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must not be negative, and max_bucket must be at least 2 ** max_distance"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, buckets in _iter_complete_buckets(batches):
            source, target = link_in_buckets(values, buckets, max_distance)
            yield pa.record_batch(
                {"source": source.view(np.int64), "target": target.view(np.int64)}
            )

    pending_df, masks, final_dfs = (
        fingerprints.select("fingerprint", lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    with ExitStack() as stack:
        while masks:
            # Each split adds a fixed fraction of the 64 bits to the mask, which bounds the number of masks.
            refined_masks = [_refine_mask(mask, max_distance + 1) for mask in masks]
            lookup = map_from_arrays(
                lit(masks).cast("array<long>"),
                lit(refined_masks).cast("array<array<long>>"),
            )
            split_df = pending_df.select(
                "fingerprint", explode(lookup[col("mask")]).alias("mask")
            )
            split_df = split_df.withColumn(
                "key", col("fingerprint").bitwiseAND(col("mask"))
            )
            oversized_keys = (
                split_df.groupBy(*_BUCKET_KEYS)
                .count()
                .filter(col("count") > max_bucket)
                .drop("count")
            )
            oversized = stack.enter_context(
                ScratchTable(oversized_keys, "crowded", masks=collect_set("mask"))
            )
            masks = oversized["masks"]
            final_dfs.append(
                join_on_id(split_df, oversized.rows, _BUCKET_KEYS, "left_anti")
                if masks
                else split_df
            )
            if masks:
                oversized_df = join_on_id(
                    split_df, oversized.rows, _BUCKET_KEYS, "left_semi"
                )
                pending_df = stack.enter_context(
                    ScratchTable(oversized_df, "crowd")
                ).rows
        bucketed_df = (
            reduce(DataFrame.unionByName, final_dfs)
            .repartition(*_BUCKET_KEYS)
            .sortWithinPartitions(*_BUCKET_KEYS)
        )
        return materialize(
            bucketed_df.mapInArrow(find_edges, "source long, target long"), "links"
        )
