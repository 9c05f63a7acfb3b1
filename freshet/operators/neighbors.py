"""Exact nearest neighbours by cosine similarity.

Inputs have the columns `id` and `vector`. Only vectors of the same dimension are compared. Invalid
vectors (null, empty, all zeros, or containing a null or non-finite element) never match.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from freshet.functions.vectors import top_k_hits, group_by_dimension
from freshet.session import PARTITIONS_SETTING, materialize

# Takes a tile's queries, its candidates and `k`, and yields the top `k` hits per query.
TileSearch = Callable[[pa.Table, pa.Table, int], Iterator[pa.RecordBatch]]

# Broadcast the queries only if they contain at most this many vector elements (2 MB).
BROADCAST_VALUES = 2**18
# Approximate number of rows on each side of a tile when the queries are too large to broadcast.
TILE_ROWS = 8192
# Repartition a side first if its rows would be replicated to more than this many tiles.
MAX_COPIES_IN_PLACE = 8


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-zero vector whose elements are all non-null and finite."""
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    # Also rejects null elements, for which array_contains returns null instead of false.
    is_numeric = ~array_contains("vector", lit(float("nan")).cast("float"))
    return vectors.where(is_numeric & (max_abs > 0) & (max_abs < float("inf")))


def find_nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    broadcast_values: int = BROADCAST_VALUES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the `k` most similar candidates per query, ranked in `hit_rank`.

    Ties are broken by lowest ID. A small query set is broadcast to avoid shuffling the candidates;
    otherwise both sides are partitioned into tiles. In both cases, similarities are computed by
    matrix multiplication within a task, and only the top `k` hits per query are emitted.
    """
    queries, candidates = filter_valid_vectors(queries), filter_valid_vectors(
        candidates
    )
    num_elements = queries.agg(F.sum(size("vector"))).first()[0] or 0
    if num_elements <= broadcast_values:
        return rank_hits(_broadcast_search(queries, candidates, k), k)
    dimension_key = size("vector").alias("cell")
    keyed_sides = (
        side.select("id", "vector", dimension_key) for side in (queries, candidates)
    )

    def search_tile(
        query_table: pa.Table, candidate_table: pa.Table, k: int
    ) -> Iterator[pa.RecordBatch]:
        return top_k_hits(
            group_by_dimension(query_table), group_by_dimension(candidate_table), k
        )

    return rank_hits(search_cells(*keyed_sides, k, tile_rows, search_tile), k)


def search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_rows: int,
    search_fn: TileSearch,
) -> DataFrame:
    """Apply `search_fn` to the queries and candidates that share a `cell`, and return the hits.

    A cell with more than `tile_rows` rows on either side is split into a grid of tiles, which are
    distributed across tasks and searched one at a time. Both inputs are materialized. The grid
    dimensions of every cell are broadcast, so there must be far fewer cells than rows.
    """
    queries = materialize(queries)
    candidates = materialize(candidates)

    def count_buckets(side: DataFrame, axis: str) -> DataFrame:
        return side.groupBy("cell").agg(ceil(count("*") / tile_rows).alias(axis))

    grid = materialize(
        count_buckets(queries, "rows").join(
            count_buckets(candidates, "columns"), "cell"
        )
    )
    max_copies = grid.agg(
        F.max("rows").alias("rows"), F.max("columns").alias("columns")
    ).first()

    def assign_tiles(side: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        if (max_copies[replica_axis] or 0) > MAX_COPIES_IN_PLACE:
            # An explicit partition count stops AQE from coalescing a side that is still small.
            side = side.repartition(
                int(side.sparkSession.conf.get(PARTITIONS_SETTING)), "id"
            )
        # A shuffle join would send an entire cell to one task before it is split into tiles.
        return side.join(broadcast(grid), "cell").select(
            # Re-alias to avoid ambiguous columns when both sides come from the same table.
            *(col(name).alias(name) for name in side.columns),
            pmod(xxhash64("id"), col(hash_axis)).alias(hash_axis),
            explode(sequence(lit(0), col(replica_axis) - 1)).alias(replica_axis),
        )

    schema = _hit_schema(queries, candidates)
    arrow_schema = to_arrow_schema(schema)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            search_fn(query_table, candidate_table, k), arrow_schema
        )

    tile_keys = ("cell", "rows", "columns")
    return (
        assign_tiles(queries, "rows", "columns")
        .groupBy(*tile_keys)
        .cogroup(assign_tiles(candidates, "columns", "rows").groupBy(*tile_keys))
        .applyInArrow(search_tile, schema)
    )


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per query, ranked in `hit_rank`; duplicate hits share a rank."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("similarity"), "vec_id")
    return hits.select(
        "query_id",
        dense_rank().over(rank_window).alias("hit_rank"),
        "vec_id",
        "similarity",
    ).where(col("hit_rank") <= k)


def _broadcast_search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        group_by_dimension(queries.toArrow())
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from top_k_hits(broadcast_queries.value, group_by_dimension(batch), k)

    return candidates.select("id", "vector").mapInArrow(
        search_batches, _hit_schema(queries, candidates)
    )


def _hit_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    return (
        StructType()
        .add("query_id", queries.schema["id"].dataType)
        .add("vec_id", candidates.schema["id"].dataType)
        .add("similarity", DoubleType())
    )
