"""Approximate nearest neighbours for every vector, using an inverted file (IVF) index.

Each vector is assigned to the cell of its nearest k-means centroid and probes several cells, so
each pair is scored at most once. The probe count is calibrated by running an exact search on a
sample and choosing the smallest count that reaches the target recall.

Nearby cells are grouped into regions, and a vector is shuffled once to each region it probes. The
number of cells grows with the square root of the vector count. When the centroids would be too
large to train and broadcast together, the index is split into shards, each with its own centroids.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from freshet.functions.cells import Cells
from freshet.functions.vectors import group_by_dimension
from freshet.operators.joins import skew_join
from freshet.operators.neighbors import (
    TILE_ROWS,
    find_nearest_neighbors,
    rank_hits,
    search_cells,
    filter_valid_vectors,
)
from freshet.operators.ranking import top_k_per_group
from freshet.session import materialize

CELLS_PER_ROOT = 4
SAMPLE_PER_CELL = 32
CALIBRATION_QUERIES = 512
# Target maximum number of vector elements in one shard's training sample (128 MB).
SAMPLE_VALUES = 2**24


def approximate_neighbors(
    vectors: DataFrame,
    k: int,
    recall: float = 0.86,
    tile_rows: int = TILE_ROWS,
    calibration_queries: int = CALIBRATION_QUERIES,
    sample_values: int = SAMPLE_VALUES,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Return up to `k` approximate neighbours per vector, with exact cosine similarities.

    Self-matches are excluded, and IDs must be unique. The search is calibrated to the target
    `recall` on `calibration_queries` vectors. Sampling is hash-based, so results are deterministic.
    `comparisons` counts the search's similarity computations, including those against centroids.
    """
    vectors = filter_valid_vectors(vectors)
    sc = vectors.sparkSession.sparkContext
    comparisons = comparisons or sc.accumulator(0)
    # Ties are broken by lowest ID, so only the first k + 1 copies of a vector can be neighbours.
    # Only the first copy is queried; its hits include itself and are reused for its duplicates.
    candidates = materialize(
        top_k_per_group(vectors, ["vector"], ["id"], k + 1, "copy")
    )
    queries = candidates.filter(col("copy") == 1)
    ground_truth = _find_exact_neighbors(
        _sample(vectors, calibration_queries, "calibration"), candidates, k
    )

    num_queries, max_dim = queries.agg(count("*"), F.max(F.size("vector"))).first()
    target_cells = CELLS_PER_ROOT * math.isqrt(num_queries)
    num_shards = max(
        math.ceil(
            min(target_cells * SAMPLE_PER_CELL, num_queries)
            * (max_dim or 0)
            / sample_values
        ),
        1,
    )

    def search_shard(shard: int) -> DataFrame:
        in_shard = pmod(xxhash64("id", lit("part")), lit(num_shards)) == shard
        num_cells = target_cells // num_shards + 1
        sample_df = _sample(
            queries.filter(in_shard), num_cells * SAMPLE_PER_CELL, "centres"
        )
        sample = group_by_dimension(sample_df.toArrow())
        num_regions = num_queries // (num_shards * TILE_ROWS) + 1
        cells = {
            dim: Cells.train(unit_vectors, num_cells, num_regions)
            for dim, (_, unit_vectors) in sample.items()
        }
        broadcast_cells = sc.broadcast(cells)
        num_probes = _calibrate_probes(ground_truth, cells, recall)
        shard_candidates = candidates.filter(in_shard)
        return _search(
            queries,
            shard_candidates,
            broadcast_cells,
            num_probes,
            k + 1,
            tile_rows,
            comparisons,
        )

    hits = reduce(DataFrame.union, map(search_shard, range(num_shards)))
    top_hits = rank_hits(hits, k + 1).selectExpr(
        "query_id AS id", "vec_id", "similarity"
    )
    id_mapping = skew_join(
        vectors.withColumnRenamed("id", "query_id"), queries, ["vector"]
    )
    expanded_hits = skew_join(id_mapping.select("query_id", "id"), top_hits, ["id"])
    return rank_hits(expanded_hits.filter(col("query_id") != col("vec_id")), k)


def _sample(vectors: DataFrame, size: int, salt: str) -> DataFrame:
    return vectors.orderBy(xxhash64("id", lit(salt)), "id").limit(size)


def _find_exact_neighbors(
    sample: DataFrame, candidates: DataFrame, k: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the query and neighbour unit vectors of the sample's exact hits, by dimension."""
    sample = sample.sparkSession.createDataFrame(
        sample.select("id", "vector").toArrow()
    )
    # Safe to broadcast: at most k + 1 rows per calibration query.
    hits = broadcast(
        find_nearest_neighbors(sample, candidates, k + 1).filter("query_id <> vec_id")
    )
    pairs = (
        candidates.join(hits, col("id") == col("vec_id"))
        .join(broadcast(sample.toDF("query_id", "query")), "query_id")
        .toArrow()
    )
    queries = group_by_dimension(
        pa.table({"id": pairs["query_id"], "vector": pairs["query"]})
    )
    return {
        dim: (queries[dim][1], unit_vectors)
        for dim, (_, unit_vectors) in group_by_dimension(pairs).items()
    }


def _calibrate_probes(
    ground_truth: dict[int, tuple[np.ndarray, np.ndarray]],
    cells: dict[int, Cells],
    recall: float,
) -> int:
    """Return the minimum number of cells to probe per query to reach the target `recall`."""
    dims = ground_truth.keys() & cells.keys()
    probe_counts = [cells[dim].searches_needed(*ground_truth[dim]) for dim in dims]
    return (
        int(np.quantile(np.concatenate(probe_counts), recall, method="higher"))
        if probe_counts
        else 1
    )


def _search(
    queries: DataFrame,
    candidates: DataFrame,
    broadcast_cells: Broadcast,
    num_probes: int,
    k: int,
    tile_rows: int,
    comparisons: Accumulator,
) -> DataFrame:
    def get_cells(dim: int) -> Cells:
        return broadcast_cells.value.get(dim) or Cells.single(dim)

    def assign_regions(df: DataFrame, num_cells: int) -> DataFrame:
        """Replicate rows to their nearest cells' regions, with the similarity cutoff in `bar`."""

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                dims = pc.list_value_length(batch["vector"])
                for dim, (_, unit_vectors) in group_by_dimension(batch).items():
                    comparisons.add(len(unit_vectors) * len(get_cells(dim).centres))
                    input_arrays = batch.filter(pc.equal(dims, dim)).columns
                    routing_arrays = get_cells(dim).route(unit_vectors, num_cells)
                    yield pa.record_batch(
                        [*input_arrays, *routing_arrays], schema.names
                    )

        vectors = df.select("id", "vector")
        routing_cols = {"home": lit(0), "bar": lit(0.0), "regions": lit([0])}
        schema = vectors.withColumns(routing_cols).schema.toNullable()
        routed = vectors.mapInArrow(route_batches, schema).withColumn(
            "regions", explode("regions")
        )
        return routed.withColumn("cell", struct(F.size("vector"), "regions")).drop(
            "regions"
        )

    def search_tile(
        query_table: pa.Table, candidate_table: pa.Table, k: int
    ) -> Iterator[pa.RecordBatch]:
        queries_by_dim = group_by_dimension(query_table)
        candidates_by_dim = group_by_dimension(candidate_table)
        cutoffs = query_table["bar"].to_numpy()
        cell_ids = candidate_table["home"].to_numpy()
        # All vectors in a tile have the same dimension, but either side may be empty.
        for dim in queries_by_dim.keys() & candidates_by_dim.keys():
            hits, num_comparisons = get_cells(dim).search(
                queries_by_dim[dim], candidates_by_dim[dim], cutoffs, cell_ids, k
            )
            comparisons.add(num_comparisons)
            yield hits

    return search_cells(
        assign_regions(queries, num_probes),
        assign_regions(candidates, 1),
        k,
        tile_rows,
        search_tile,
    )
