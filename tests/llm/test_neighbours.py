"""Test random projection forest search against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from dockledger.llm import queries
from dockledger.llm.neighbours import IndexSettings, build_index, search
from dockledger.llm.projection_forest import Forest
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_rows, read_table_rows, values


def _create_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def _validate_and_compute_recall(results, vectors, query_ids, k):
    """Assert that scores and ranks are exact, then return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert len(results) == k * len(query_ids)
    hits = 0
    for query_id in query_ids:
        similarities = dict(zip(ids.tolist(), matrix @ matrix[ids == query_id][0]))
        del similarities[query_id]
        rows = (row for row in results if row["query_id"] == query_id)
        neighbours = sorted((-row["score"], row["vec_id"], row["rank"]) for row in rows)
        assert [rank for _, _, rank in neighbours] == list(range(1, k + 1))
        assert all(
            -neg_score == pytest.approx(similarities[vec_id], abs=1e-12)
            for neg_score, vec_id, _ in neighbours
        )
        hits += len(
            {vec_id for _, vec_id, _ in neighbours}
            & set(sorted(similarities, key=similarities.get)[-k:])
        )
    return hits / len(results)


def test_traversal_visits_all_leaves_starting_with_those_containing_the_query():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((333, 8)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = Forest.grow(points, trees=3, leaf_size=16, random=rng)

    visited = list(forest.nearest_leaves(points[7]))

    assert sorted(visited) == list(range(3 * 32))
    assert all(7 in forest.members(np.array([leaf])) for leaf in visited[:3])
    assert forest.members(np.arange(32)).tolist() == list(range(333))


def test_clustered_vectors_reach_target_recall_with_few_leaf_visits_per_segment(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((60, 24))
    matrix = centroids[rng.integers(60, size=6000)] + 0.3 * rng.standard_normal(
        (6000, 24)
    )
    vectors = dict(enumerate((matrix * rng.uniform(0.1, 9, (6000, 1))).tolist()))
    embeddings_df = _create_embeddings_df(spark, list(vectors.items()))

    index_df = build_index(
        embeddings_df, IndexSettings(vectors_per_segment=2000, trees=8)
    )
    results = collect_rows(
        search(
            index_df, embeddings_df.where("vec_id % 100 = 0"), 5, queries_per_block=25
        )
    )

    assert _validate_and_compute_recall(results, vectors, range(0, 6000, 100), 5) >= 0.9
    assert [visits < 8 * 64 / 10 for (visits,) in values(index_df, "visits")] == [
        True
    ] * 3


def test_recall_on_sample_embeddings(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(medium_dir, "embeddings")
    }

    results = collect_rows(queries.nearest_embeddings(spark, medium_dir))

    assert (
        _validate_and_compute_recall(
            results, vectors, [n for n in vectors if n % 50 == 0], 5
        )
        >= 0.9
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    random_vectors = np.random.default_rng(2).standard_normal((900, 4)).tolist()
    embeddings_df = _create_embeddings_df(
        spark,
        [(n, random_vectors[n] if n % 3 else [0.1, 0.2, 0.3, 0.4]) for n in range(900)],
    )

    index_df = build_index(embeddings_df, IndexSettings(vectors_per_segment=200))
    result_df = search(index_df, embeddings_df.where("vec_id = 6"), 4)

    assert values(result_df, "rank", "vec_id") == [(1, 0), (2, 3), (3, 9), (4, 12)]


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 1e-300]),
        (3, [-2.0, 0.0]),
        (3, [-2.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        *valid_rows,
        (None, [1.0, 0.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    embeddings_df = with_conflicting_columns(_create_embeddings_df(spark, rows))

    result_df = search(build_index(embeddings_df), embeddings_df, 5)

    assert values(result_df, "query_id", "rank", "vec_id") == [
        *[(1, 1, 2), (1, 2, 3)],
        *[(2, 1, 1), (2, 2, 3)],
        *[(3, 1, 2), (3, 2, 1)],
    ]


def test_empty_index_or_empty_queries_return_no_results(spark):
    empty_df = _create_embeddings_df(spark, [])
    embeddings_df = _create_embeddings_df(spark, [(1, [1.0]), (2, [2.0])])

    assert search(build_index(empty_df), embeddings_df, 3).collect() == []
    assert search(build_index(embeddings_df), empty_df, 3).collect() == []
