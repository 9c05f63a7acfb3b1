"""Test nearest-neighbor search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from freshet.operators.neighbor_graph import approximate_neighbors
from freshet.operators.neighbors import find_nearest_neighbors
from freshet.session import temporary_settings
from tests.events import recording
from tests.support import assert_rows_equal, normalize_rows

SCHEMA = "id bigint, vector array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def cosine(a: list[float], b: list[float]) -> float:
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scored = sorted(
            (-cosine(query, vector), vec_id)
            for vec_id, vector in candidates
            if len(vector) == len(query) and vec_id != query_id
        )
        hits += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return hits


def make_df_with_invalid_vectors(spark, rows: list[tuple]):
    return spark.createDataFrame([*rows, *enumerate(INVALID_VECTORS, 10**12)], SCHEMA)


@pytest.mark.parametrize("limits", [{}, {"broadcast_values": 0, "tile_rows": 16}])
def test_broadcast_and_tiled_search_match_brute_force(spark, limits):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(80, 6)).tolist()
    candidates = list(enumerate([*vectors, *vectors[:30], [1.0, 2.0], [-1.0, -3.0]]))
    queries = list(
        enumerate([*rng.normal(size=(20, 6)).tolist(), [2.0, 1.0], [1.0]], 1000)
    )
    result_df = find_nearest_neighbors(
        make_df_with_invalid_vectors(spark, queries),
        make_df_with_invalid_vectors(spark, candidates),
        5,
        **limits,
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, candidates, 5))


@pytest.mark.parametrize("asked, offered", [(32, 1024), (1024, 32)])
def test_tiled_search_distributes_shuffle_across_tasks(spark, tmp_path, asked, offered):
    def make_vectors(first_id: int, count: int):
        ids = spark.range(
            first_id, first_id + count, numPartitions=math.ceil(count / 128)
        )
        return ids.selectExpr(
            "id", "array(sin(id), cos(id * id), sin(id / 7)) AS vector"
        )

    queries = make_vectors(10_000, asked)
    candidates = make_vectors(0, offered)
    # AQE would coalesce partitions this small, regardless of how the rows were distributed.
    no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with temporary_settings(spark, no_coalesce), recording(spark, tmp_path) as events:
        result = find_nearest_neighbors(
            queries, candidates, 1, broadcast_values=0, tile_rows=32
        ).toArrow()
    assert_rows_equal(
        spark.createDataFrame(result),
        brute_force_top_k(queries.collect(), candidates.collect(), 1),
    )
    assert events.most_rows_shuffled_by_a_task() < max(asked, offered) / 2


def test_tiled_search_is_empty_when_dimensions_differ(spark):
    queries, candidates = (
        make_df_with_invalid_vectors(spark, [(n, [1.0] * n)]) for n in (2, 3)
    )
    assert find_nearest_neighbors(queries, candidates, 5, broadcast_values=0).isEmpty()


def test_approximate_search_has_high_recall_on_edge_case_vectors(spark):
    rng = np.random.default_rng(2)
    random_vectors = rng.normal(size=(400, 24))
    near_duplicates = random_vectors[0] + rng.normal(size=(100, 24)) / 100
    duplicates = np.tile(random_vectors[1], (150, 1))
    vectors = [
        *np.vstack([random_vectors, near_duplicates, duplicates]).tolist(),
        [1.0, 0.0],
        [1.0, 1.0],
    ]
    rows = list(enumerate(vectors))

    result = normalize_rows(
        approximate_neighbors(
            make_df_with_invalid_vectors(spark, rows), 10, tile_rows=64
        )
    )
    exact = brute_force_top_k(rows, rows, 10)
    kth_similarity = {query_id: similarity for query_id, _, _, similarity in exact}
    num_correct = sum(
        similarity >= kth_similarity[query_id] - 1e-12
        for query_id, _, _, similarity in result
    )
    assert num_correct >= 0.85 * len(exact)

    hits_by_query = {}
    for query_id, rank, vec_id, similarity in sorted(result):
        assert similarity == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-9
        )
        hits_by_query.setdefault(query_id, []).append((-similarity, vec_id))
        assert rank == len(hits_by_query[query_id]) <= 10 and vec_id != query_id
    assert all(hits == sorted(set(hits)) for hits in hits_by_query.values())

    reordered_df = make_df_with_invalid_vectors(spark, rows[::-1]).repartition(3)
    assert normalize_rows(approximate_neighbors(reordered_df, 10)) == result


def measure_recall_and_comparison_ratio(
    spark, count: int, clusters: int, **settings: int
) -> tuple:
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(count, 64))
    if clusters:
        vectors += rng.normal(size=(clusters, 64))[rng.integers(clusters, size=count)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(
        pa.table({"id": np.arange(count), "vector": list(vectors)})
    )
    comparisons = spark.sparkContext.accumulator(0)
    hits = approximate_neighbors(df, 10, comparisons=comparisons, **settings).toArrow()
    retrieved = set(zip(hits["query_id"].to_pylist(), hits["vec_id"].to_pylist()))
    exact = enumerate(
        np.argsort(-(unit_vectors[:500] @ unit_vectors.T), axis=1)[:, 1:11]
    )
    recall = np.mean(
        [
            (query, neighbor) in retrieved
            for query, neighbors in exact
            for neighbor in neighbors
        ]
    )
    return recall, comparisons.value / count**2


@pytest.mark.parametrize("clusters, largest_share", [(0, 0.6), (40, 0.3)])
def test_comparison_ratio_decreases_with_dataset_size(spark, clusters, largest_share):
    runs = [
        measure_recall_and_comparison_ratio(spark, count, clusters)
        for count in (2_000, 20_000)
    ]
    (small_recall, small_ratio), (large_recall, large_ratio) = runs
    assert min(small_recall, large_recall) >= 0.82
    assert large_ratio < 0.85 * small_ratio < largest_share


def test_centroid_training_is_split_above_sample_limit(spark):
    recall, ratio = measure_recall_and_comparison_ratio(
        spark, 3_000, 40, sample_values=64_000
    )
    assert recall >= 0.82 and ratio < 0.3


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_fewer_than_two_valid_vectors_return_no_neighbors(spark, rows):
    assert approximate_neighbors(
        make_df_with_invalid_vectors(spark, rows), 10
    ).isEmpty()
