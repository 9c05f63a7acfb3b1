"""Ways of keeping all cores busy when rows are spread unevenly over keys or files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

Transform = Callable[[DataFrame], DataFrame]

# The busy keys are broadcast only while there are at most this many.
LISTED_KEYS = 100_000


def transform_by_key_size(
    rows: DataFrame,
    keys: Sequence[str],
    quiet_rows: int,
    quiet_plan: Transform,
    busy_plan: Transform,
) -> DataFrame:
    """Apply `quiet_plan` to the keys with at most `quiet_rows` rows, and `busy_plan` to the rest.

    Both must give the same result. The first may hold a whole key in one task; the second pays
    more per row to split it, and takes all rows if the busy keys are too many to list. Keys must
    not be null. Calling this runs one job, which counts the rows per key.
    """
    sizes = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    busy = (
        sizes.filter(col("_rows") > quiet_rows)
        .select(*keys)
        .limit(LISTED_KEYS + 1)
        .toArrow()
    )
    if not busy.num_rows:
        return quiet_plan(rows)
    if busy.num_rows > LISTED_KEYS:
        return busy_plan(rows)
    listed = broadcast(rows.sparkSession.createDataFrame(busy))
    quiet, crowded = (rows.join(listed, list(keys), how) for how in ("anti", "semi"))
    return quiet_plan(quiet).unionByName(busy_plan(crowded))


def repartition_if_few_splits(rows: DataFrame, scan: DataFrame) -> DataFrame:
    """`rows` that come from the table `scan`, dealt out to all cores ahead of costly work on each.

    A table with many splits keeps the cluster busy as it lies, and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.hint("rebalance") if scan.rdd.getNumPartitions() <= 2 * cores else rows
