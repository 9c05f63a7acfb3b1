"""Change data capture (CDC): materialize change logs and diff snapshots into change feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, first, inline, lit, struct, when

from freshet.operators.ranking import latest_per_key

# Change feed operations. An update is emitted as the old row followed by the new row.
INSERT = "Insert"
DELETE = "Delete"
UPDATE_DELETE = "UpdateDelete"
UPDATE_INSERT = "UpdateInsert"


def upsert(
    current: DataFrame, updates: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Merge `updates` into `current`, keeping the latest whole row for each key."""
    return latest_per_key(current.unionByName(updates), keys, *order_cols)


def drop_deletes(latest_changes: DataFrame) -> DataFrame:
    """Convert the latest change per key into table rows, excluding deleted keys."""
    return latest_changes.filter(col("op") != "delete").drop("op")


def materialize_change_log(change_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a table from a log of `seq`, `op` and row images, possibly unordered or duplicated."""
    return drop_deletes(latest_per_key(change_log, keys, "seq"))


def compute_change_feed(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Diff `old` and `new` into a change feed. Each must have one row per key; null is a valid key.

    Without `keys`, duplicates are allowed and a changed row is emitted as a delete and an insert.
    """
    if not keys:
        deletes = old.exceptAll(new).select(lit(DELETE).alias("op"), "*")
        return deletes.union(new.exceptAll(old).select(lit(INSERT), "*"))
    value_cols = [name for name in new.columns if name not in keys]
    row = struct(*value_cols)
    versions = (
        old.select(*keys, row.alias("_old"))
        .unionByName(new.select(*keys, row.alias("_new")), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(first(side, ignorenulls=True).alias(side) for side in ("_old", "_new")))
    )
    changed = versions.filter(~col("_old").eqNullSafe(col("_new")))
    return to_change_rows(changed, keys, col("_old"), col("_new")).select(
        "op", *new.columns
    )


def to_change_rows(
    pairs: DataFrame, keys: Sequence[str], old: Column, new: Column
) -> DataFrame:
    """Explode pairs of `old` and `new` structs into change feed rows, skipping null structs."""
    before_image = struct(
        when(new.isNull(), DELETE).otherwise(UPDATE_DELETE).alias("op"),
        old.alias("_row"),
    )
    after_image = struct(
        when(old.isNull(), INSERT).otherwise(UPDATE_INSERT).alias("op"),
        new.alias("_row"),
    )
    return (
        pairs.select(*keys, inline(array(before_image, after_image)))
        .filter(col("_row").isNotNull())
        .select(*keys, "op", "_row.*")
    )


def to_append_only(feed: DataFrame) -> DataFrame:
    """Return a feed's inserted and updated rows, for consumers that cannot handle retractions."""
    return feed.filter(col("op").isin(INSERT, UPDATE_INSERT)).drop("op")
