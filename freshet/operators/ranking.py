"""Latest-row deduplication, top-k selection and global ranking.

Every `order` should end with unique tie-breaker columns; otherwise ties are nondeterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
)

from freshet.session import materialize

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows per group, numbered from 1 in `rank_col`.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles
    at most `k` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_per_key(df: DataFrame, keys: Sequence[str], *order_cols: str) -> DataFrame:
    """Return the latest row for each key, ordered by `order_cols`; nulls count as oldest."""
    order = [desc_nulls_last(column) for column in order_cols]
    return top_k_per_group(df, keys, order, 1, "_recency").drop("_recency")


def top_k_overall(df: DataFrame, order: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the global top `k` rows, numbered from 1 in a leading `rank_col` column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias(rank_col), "*")


def filter_max_rows(
    df: DataFrame, column: str, among: DataFrame | None = None
) -> DataFrame:
    """Keep all rows where `column` equals its maximum in `among`, which defaults to `df`."""
    max_df = (df if among is None else among).agg(F.max(column))
    return df.filter(col(column) == max_df.scalar())


def add_global_rank(df: DataFrame, order: SortOrder, rank_col: str) -> DataFrame:
    """Add a global row number, starting at 1, without moving all rows to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    counts of the preceding partitions. Range boundaries are sampled, so the partitions are
    checkpointed to keep the counts consistent with the rows, even after a retry.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("base")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - col("size")
    # Safe to broadcast: one row per shuffle partition, regardless of data volume.
    offsets = broadcast(
        partition_stats.select(
            "_range", (preceding_count - col("base")).alias("_offset")
        )
    )
    row_number = col("_serial") + col("_offset") + 1
    return sorted_df.join(offsets, "_range").select(
        *df.columns, row_number.alias(rank_col)
    )
