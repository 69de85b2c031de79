"""Test that the permutation index achieves high recall against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import queries
from duebook.llm.permutation_index import (
    PermutationIndexConfig,
    build_index,
    measure_recall,
    search,
)
from tests.llm.corpus import table, add_colliding_columns
from tests.support.rows import collect_dicts, read_rows, collect_sorted_tuples

VECTOR_TYPES = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}


def recall(results, vectors, query_ids, k=20):
    """Validate ranks and scores, and return recall@k against the exact nearest neighbors."""
    hits = 0
    for query_id in query_ids:
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        _, ranks, neighbor_ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1))
        assert actual_scores == pytest.approx(
            sorted(exact_scores[list(neighbor_ids)], reverse=True), rel=1e-12
        )
        hits += len(set(neighbor_ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / (k * len(query_ids))


def test_recall_on_sample_data(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])

    results = collect_sorted_tuples(queries.nearest_vectors(spark, sample_dir))

    vectors = np.array([row["embedding"] for row in rows])
    assert recall(results, vectors, range(0, len(rows), 20)) >= 0.95


@pytest.mark.parametrize("spread_of_lengths", [0, 0.3])
def test_recall_on_unclustered_vectors_across_shards(spark, spread_of_lengths):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= rng.lognormal(sigma=spread_of_lengths, size=(len(vectors), 1))
    vectors_df = table(spark, enumerate(vectors), VECTOR_TYPES)

    index = build_index(vectors_df)

    assert index.shard_count > 1
    assert index.shards.selectExpr("sum(size(ids))").first()[0] == len(vectors)
    results = collect_sorted_tuples(
        search(index, vectors_df.filter("vec_id < 60"), k=20)
    )
    assert recall(results, vectors, range(60)) >= 0.95


def test_measured_recall_matches_brute_force_for_coarse_index(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 32))
    vectors_df = table(spark, enumerate(vectors), VECTOR_TYPES)
    queries_df = vectors_df.filter("vec_id < 40")
    index = build_index(
        vectors_df,
        PermutationIndexConfig(pivots=32, prefix=4, rerank_share=0, rerank_factor=1),
    )

    measured_recall = measure_recall(index, queries_df, k=20)

    assert measured_recall == pytest.approx(
        recall(collect_sorted_tuples(search(index, queries_df, 20)), vectors, range(40))
    )
    assert measured_recall < 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (2, [2, -5]),
        (4, [-1]),
        (None, [9, 9]),
    ]
    vectors_df = table(spark, rows + list(enumerate(invalid_vectors, 10)), VECTOR_TYPES)
    vectors_df = add_colliding_columns(vectors_df, "vector", "norm", "shard", "score")

    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10"), k=20
    )

    assert collect_sorted_tuples(result_df) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 4, -1),
    ]


def test_returns_smallest_ids_among_many_identical_vectors(spark):
    vectors_df = table(
        spark, [(vec_id, [0.6, 0.8]) for vec_id in range(3000)], VECTOR_TYPES
    )

    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id = 1"), k=3)

    assert collect_sorted_tuples(result_df, "rank", "vec_id") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_empty_index_returns_no_results(spark):
    empty_df, single_row_df = (
        table(spark, rows, VECTOR_TYPES) for rows in ([], [(1, [1.0])])
    )
    index = build_index(empty_df)

    assert (
        collect_dicts(search(index, single_row_df, k=5))
        == collect_dicts(search(index, empty_df, k=5))
        == []
    )
    assert measure_recall(index, single_row_df, k=5) == 1
