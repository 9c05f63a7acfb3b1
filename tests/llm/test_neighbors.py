"""Test inner-product estimates against error bounds, and neighbor search against brute force."""

import math

import numpy as np
import pytest

from freshet.llm.bit_codes import Quantizer, rerank
from freshet.llm.neighbors import BitIndex
from tests.llm.corpus import with_clashing_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> dict[int, list[int]]:
    neighbors = {}
    for query_idx in np.flatnonzero(ids % 20 == 0):
        order = np.lexsort(
            (ids, -(vectors.astype(np.float64) * vectors[query_idx]).sum(axis=1))
        )
        neighbors[int(ids[query_idx])] = ids[order[order != query_idx][:k]].tolist()
    return neighbors


def recall(rows: list, ground_truth: dict[int, list[int]]) -> float:
    return sum(row.vec_id in ground_truth[row.query_id] for row in rows) / sum(
        map(len, ground_truth.values())
    )


def make_skewed_vectors(count: int, length: int) -> np.ndarray:
    """Generate clustered vectors with widely varying norms, offset from the origin."""
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(10, length))[rng.integers(10, size=count)]
    return (centers + rng.normal(size=(count, length))) * rng.lognormal(
        0, 0.5, (count, 1)
    ) + 2


def test_estimates_are_unbiased_and_within_error_bounds():
    vectors = make_skewed_vectors(3000, 48)
    quantizer = Quantizer({48: vectors.mean(axis=0)})
    codes = quantizer.encode(vectors)
    [(_, estimate, error)] = quantizer.estimates(vectors[:100], codes)
    z_scores = (estimate - vectors[:100] @ vectors.T) / error
    assert codes.bits.shape == (3000, 32)
    assert abs(z_scores.mean()) < 0.1 and 0.8 < z_scores.std() < 1.1
    assert (np.abs(z_scores) > 3).mean() < 0.006


def test_error_bounds_prune_most_rerank_candidates():
    vectors = np.random.default_rng(2).normal(size=(20_000, 64))
    quantizer, queries = Quantizer({}), vectors[:50]
    [(_, estimate, error)] = quantizer.estimates(queries, quantizer.encode(vectors))
    rows, columns, _ = rerank(
        queries, vectors, estimate, 3 * error, np.isfinite(error), 20
    )
    scored_pairs = set(zip(rows, columns))
    top_k = np.argsort(-queries @ vectors.T)[:, :20]
    assert len(scored_pairs) < 0.06 * estimate.size
    assert (
        np.mean(
            [
                (row, column) in scored_pairs
                for row in range(50)
                for column in top_k[row]
            ]
        )
        > 0.99
    )


@pytest.mark.parametrize("tile_values", [2**21, 2000])
def test_recall_with_one_third_duplicate_vectors(spark, tile_values):
    vectors = make_skewed_vectors(1500, 32).astype(np.float32)
    ids = np.arange(1500)
    vectors[::3] = 2 * vectors[1]
    df = spark.createDataFrame(
        list(zip(ids.tolist(), vectors.tolist())), EMBEDDING_SCHEMA
    )
    result_df = BitIndex.build(df).search(
        df.filter("vec_id % 20 = 0"), 20, 3.0, tile_values
    )
    rows = result_df.orderBy("query_id", "rank").collect()
    ground_truth = brute_force_neighbors(ids, vectors, 20)
    assert recall(rows, ground_truth) >= 0.99
    assert [row.rank for row in rows] == list(range(1, 21)) * len(ground_truth)
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    exact_scores = [
        vectors[row.query_id].astype(np.float64) @ vectors[row.vec_id] for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-12)


def test_search_preserves_double_precision(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 3.0]), (2, [1 + 2.0**-40, 3.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    result_df = BitIndex.build(df).search(df.filter("vec_id = 0"), 2)
    assert result_df.orderBy("rank").collect() == [
        (0, 1, 2, 1 + 2.0**-40),
        (0, 2, 1, 1.0),
    ]


def test_search_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 5.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 7.0]),
        (2, [1.0, 7.0]),
        (4, [2.0**100, 0.0]),
        (5, [1.0, 1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_clashing_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    index = BitIndex.build(df)
    queries_df = df.filter("vec_id = 0 OR vec_id >= 5")
    assert index.search(queries_df, 20).orderBy("rank").collect() == [
        (0, 1, 4, 2.0**100),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
        (0, 4, 1, -2.0),
    ]
    assert index.search(df.limit(0), 20).collect() == []
    assert BitIndex.build(df.limit(0)).search(df, 20).collect() == []
