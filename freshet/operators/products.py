"""Many-to-many joins that distribute each key's Cartesian product evenly across tasks.

Adaptive query execution (AQE) sizes tasks by join input bytes. A key with a thousand rows in each
of three tables is not detected as skewed, yet would produce a billion rows in one task. This module
counts the rows per key first, then splits each table's rows for a hot key into buckets. Each
combination of one bucket per table forms a tile that is joined independently, as in Afrati and
Ullman's multiway join.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from freshet.functions.numbers import truncated_quotient
from freshet.operators.joins import deduplicate_with_count, drop_nulls
from freshet.session import PARTITIONS_SETTING, materialize

# Minimum number of output rows that justifies a separate task.
MIN_TILE_SIZE = 25_000
# Tiles are hash-partitioned, so each task needs several to balance the load.
TILES_PER_TASK = 8
COPY_CHUNK_SIZE = 4096


def skew_aware_join(
    tables: Sequence[DataFrame], keys: Sequence[str], smallest_tile: int = MIN_TILE_SIZE
) -> DataFrame:
    """Inner join `tables` on `keys`, which must be their only shared column names.

    Only the inputs are shuffled, never the joined rows, and a key missing from any table produces
    no intermediate rows. Spark pushes filters on the result down to the earliest join that has the
    required columns. Calling this triggers Spark jobs to count the rows per key.
    """
    key_counts = _count_rows_per_key(tables, keys)
    if len(tables) > 2:
        key_counts = materialize(key_counts)
    total_rows, max_key_rows = (
        key_counts.agg(F.sum("_product"), F.max("_product")).fillna(1).first()
    )
    num_partitions = int(key_counts.sparkSession.conf.get(PARTITIONS_SETTING))
    # Use at least two: Spark does not preserve a single partition through a chain of joins.
    num_tasks = max(min(math.ceil(total_rows / smallest_tile), num_partitions), 2)
    tile_size = max(total_rows / (num_tasks * TILES_PER_TASK), smallest_tile)

    sides = [key_counts.select(*keys), *tables]
    if max_key_rows <= tile_size:
        # Two tables need no key prefilter, as their single join already drops unmatched keys.
        join_inputs = sides if len(tables) > 2 else tables
        return _join_all(
            [side.repartition(num_tasks, *keys) for side in join_inputs], keys
        )
    # Safe to broadcast: at most `num_tasks * TILES_PER_TASK` keys can exceed `tile_size`.
    grid = broadcast(
        _build_tile_grid(
            key_counts.filter(col("_product") > tile_size), keys, len(tables), tile_size
        )
    )
    tiled_sides = [
        _partition_by_tile(side, axis, grid, keys, num_tasks)
        for axis, side in enumerate(sides)
    ]
    return _join_all(tiled_sides, [*keys, "_tile"]).drop("_tile")


def has_skewed_key(
    tables: Sequence[DataFrame], keys: Sequence[str], smallest_tile: int = MIN_TILE_SIZE
) -> bool:
    """Check whether any join key produces more than `smallest_tile` rows. Triggers a Spark job."""
    return (
        not _count_rows_per_key(tables, keys)
        .filter(col("_product") > smallest_tile)
        .isEmpty()
    )


def get_max_key_counts(*key_dfs: DataFrame) -> list[int]:
    """Return the highest key frequency in each single-column DataFrame. Triggers one Spark job."""
    tagged = (
        df.toDF("key").withColumn("table", lit(i)) for i, df in enumerate(key_dfs)
    )
    key_counts = (
        drop_nulls(reduce(DataFrame.union, tagged), "key")
        .groupBy("table", "key")
        .count()
    )
    max_counts = dict(key_counts.groupBy("table").max("count").collect())
    return [max_counts.get(i, 0) for i in range(len(key_dfs))]


def _join_all(sides: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    return reduce(lambda joined, side: joined.join(side, list(keys)), sides)


def _count_rows_per_key(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the keys common to all tables, with per-table row `_counts` and their `_product`."""
    tagged = (
        table.select(*keys, lit(i).alias("_table")) for i, table in enumerate(tables)
    )
    counts = [count_if(col("_table") == i).cast("double") for i in range(len(tables))]
    return (
        drop_nulls(reduce(DataFrame.union, tagged), *keys)
        .groupBy(*keys)
        .agg(array(*counts).alias("_counts"), math.prod(counts).alias("_product"))
        .filter(col("_product") > 0)
    )


def _build_tile_grid(
    hot_keys: DataFrame, keys: Sequence[str], num_tables: int, tile_size: float
) -> DataFrame:
    """Compute each key's bucket counts in `_bands`: the key axis first, then one axis per table.

    The remaining splits are allocated by each table's share of the remaining product on a log
    scale, so large tables are split and small ones are replicated.
    """
    grid = hot_keys.withColumn("_cuts", col("_product") / tile_size)
    bucket_cols = [f"_bands_{i}" for i in range(num_tables)]
    weights = [log(col("_counts")[i]) for i in range(num_tables)]
    for i, name in enumerate(bucket_cols):
        target_buckets = F.round(
            F.pow("_cuts", try_divide(weights[i], sum(weights[i:])))
        )
        num_buckets = least(greatest(target_buckets, lit(1)), col("_counts")[i]).cast(
            "bigint"
        )
        grid = grid.withColumn(name, num_buckets).withColumn(
            "_cuts", col("_cuts") / col(name)
        )
    return grid.select(*keys, array(lit(1), *bucket_cols).alias("_bands"))


def _partition_by_tile(
    df: DataFrame, axis: int, grid: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Replicate rows to every `_tile` of their bucket on `axis`, and partition by key and tile.

    Each row is hashed to a bucket, and its duplicates are assigned round-robin from there. This
    keeps the assignment deterministic across task retries.
    """
    product_template = "aggregate({}, 1L, (tiles, bands) -> tiles * bands)"
    shape_exprs = {
        "_own": f"_bands[{axis}]",
        "_stride": product_template.format(f"slice(_bands, 1, {axis})"),
        "_tiles": product_template.format("_bands"),
    }
    num_buckets, stride, num_tiles = map(col, shape_exprs)
    copies = col("_copies")
    bucket_offset = col("_turn")
    replica = col("_across")
    bucket = (pmod(xxhash64(*df.columns), num_buckets) + bucket_offset) % num_buckets
    tile_id = (
        truncated_quotient(replica, stride) * num_buckets + bucket
    ) * stride + replica % stride
    bucket_copies = truncated_quotient(copies - bucket_offset - 1, num_buckets) + 1
    tiled_df = (
        deduplicate_with_count(df, "_copies")
        .join(grid, list(keys), "left")
        .withColumns(
            {
                name: F.expr(f"coalesce({expr}, 1L)")
                for name, expr in shape_exprs.items()
            }
        )
        .withColumn("_turn", explode(sequence(lit(0), least(copies, num_buckets) - 1)))
        .withColumn(
            "_across",
            explode(sequence(lit(0), truncated_quotient(num_tiles, num_buckets) - 1)),
        )
        .select(*df.columns, tile_id.alias("_tile"), bucket_copies.alias("_copies"))
    )
    return _expand_copies(tiled_df.repartition(num_tasks, *keys, "_tile"))


def _expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `_copies` times, exploding in chunks to keep the generated arrays small."""
    remaining = explode(sequence("_copies", lit(1), lit(-COPY_CHUNK_SIZE)))
    chunk = explode(sequence(lit(1), least("_copies", lit(COPY_CHUNK_SIZE))))
    return (
        df.withColumn("_copies", remaining).withColumn("_copies", chunk).drop("_copies")
    )
