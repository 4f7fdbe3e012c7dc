"""Tests comparing the vector index with brute-force nearest neighbour search."""

from collections import defaultdict
from math import inf, nan

import numpy as np
import pytest

from ledgerlake.llm import plans
from ledgerlake.llm.multi_index import iter_nearest_cells
from ledgerlake.llm.neighbours import VectorIndex
from tests.llm.support import collect_records, read_records

EMBEDDINGS = "vec_id long, embedding array<float>"


def _recall(
    results: list[dict], vectors: dict[int, list], query_ids: list[int], k: int
) -> float:
    """Validate ranks and scores, then return recall@k against brute-force search."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float32).astype(np.float64)
    by_query, hits = defaultdict(list), 0
    for row in sorted(results, key=lambda row: (-row["score"], row["vec_id"])):
        by_query[row["query_id"]].append(row)
    assert sorted(by_query) == sorted(query_ids)
    for query_id, matches in by_query.items():
        scores = dict(zip(ids, (matrix * matrix[ids.index(query_id)]).sum(axis=1)))
        del scores[query_id]
        assert [row["rank"] for row in matches] == list(range(1, k + 1))
        assert [row["score"] for row in matches] == pytest.approx(
            [scores[row["vec_id"]] for row in matches], rel=1e-12
        )
        hits += len(
            {row["vec_id"] for row in matches}
            & set(sorted(scores, key=lambda n: (-scores[n], n))[:k])
        )
    return hits / k / len(query_ids)


def test_iter_nearest_cells_yields_all_cells_by_summed_distance():
    distances = np.random.default_rng(0).integers(0, 9, (2, 12)).astype(float)
    cells = list(iter_nearest_cells(distances))
    assert sorted(cells) == list(range(144))
    assert (np.diff(np.add.outer(*distances).ravel()[cells]) >= 0).all()


def test_nearest_neighbours_recall_is_at_least_90_percent(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_records(large_dir, "embeddings")
    }
    results = collect_records(plans.nearest_neighbours(spark, large_dir))
    assert _recall(results, vectors, [n for n in vectors if n % 20 == 0], 20) >= 0.9


def test_recall_holds_for_uncalibrated_queries_with_cell_skew_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(25, 15))[np.arange(3000) % 25] + rng.normal(
        0, 0.3, (3000, 15)
    )
    points = clustered * rng.uniform(0.5, 2, (3000, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = spark.createDataFrame(vectors.items(), EMBEDDINGS)
    index = VectorIndex(embeddings, max_training_vectors=500, segment_rows=200)
    results = collect_records(
        index.search(
            embeddings.filter("vec_id % 10 = 0"), 10, max_calibration_queries=100
        )
    )
    assert _recall(results, vectors, list(range(0, 3000, 10)), 10) >= 0.9


def test_duplicate_vectors_tie_across_segments(spark):
    points = np.random.default_rng(2).uniform(0, 1, (900, 33))
    points[::3] = 7 * points[0]
    embeddings = spark.createDataFrame(enumerate(points.tolist()), EMBEDDINGS)
    results = collect_records(
        VectorIndex(embeddings, segment_rows=70)
        .search(embeddings, 5)
        .orderBy("query_id", "rank")
    )
    expected_ids = [
        [vec_id for vec_id in range(0, 18, 3) if vec_id != query_id][:5]
        for query_id in range(900)
    ]
    assert [row["vec_id"] for row in results] == sum(expected_ids, [])


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, inf], [-inf, 1.0]]
    valid = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (23, [2.0, 5.0]),
        (22, [2.0]),
        (21, [-1.0, 0.0, 4.0]),
        (None, [9.0]),
    ]
    embeddings = spark.createDataFrame(
        [*enumerate(invalid), *valid], EMBEDDINGS
    ).selectExpr("*", "1 cell", "2 vector")
    results = VectorIndex(embeddings).search(embeddings.filter("vec_id <= 20"), 20)
    assert sorted(map(tuple, results.collect())) == [
        (20, 1, 22, 2.0),
        (20, 2, 23, 2.0),
        (20, 3, 21, -1.0),
    ]


def test_empty_index_or_queries_return_no_results(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(vectors, EMBEDDINGS)
        for vectors in ([], [(1, [1.0, 2.0])])
    )
    assert (
        VectorIndex(empty_df).search(single_row_df, 5).collect()
        == VectorIndex(single_row_df).search(empty_df, 5).collect()
        == []
    )
