"""Views of the user table and its change log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lag,
    lit,
    max_by,
    struct,
    to_date,
    try_divide,
    when,
)

from freshet.functions.numbers import widen_to_decimal
from freshet.functions.time import timestamp_literal
from freshet.operators.changes import to_change_rows, drop_deletes
from freshet.operators.joins import drop_nulls
from freshet.operators.ranking import latest_per_key
from freshet.operators.windows import running_total

MINIMUM_MEAN_AGE = 21


def user_table(mirror: DataFrame) -> DataFrame:
    """Return the mirrored users, each with the log position of their latest change."""
    return mirror.drop("committed_at").withColumnRenamed("seq", "last_seq")


def after_images(changes: DataFrame) -> DataFrame:
    """Return the after-image of every insert and update."""
    images = drop_deletes(changes)
    return images.select(
        "seq", "committed_at", *images.drop("seq", "committed_at").columns
    )


def net_changes(changes: DataFrame, since: datetime) -> DataFrame:
    """Return the net change feed from `since` to the current state, omitting reverted changes."""
    value_columns = changes.drop("user_id", "seq", "committed_at", "op").columns
    image = when(col("op") != "delete", struct(*value_columns))
    baseline_seq = when(col("committed_at") <= timestamp_literal(since), col("seq"))
    images = changes.groupBy("user_id").agg(
        max_by(image, baseline_seq).alias("old"), max_by(image, "seq").alias("new")
    )
    old, new = col("old"), col("new")
    feed = to_change_rows(images.filter(~old.eqNullSafe(new)), ["user_id"], old, new)
    return feed.select("op", "user_id", *value_columns)


def age_totals(
    users: DataFrame, weight: Column | None = None, *extra_keys: str
) -> DataFrame:
    """Sum and count the non-null ages per city. A `weight` of -1 retracts a user."""
    weight = lit(1) if weight is None else weight
    return (
        drop_nulls(users, "city", "age")
        .groupBy("city", *extra_keys)
        .agg(
            F.sum(col("age").cast("bigint") * weight).alias("age_sum"),
            F.sum(weight).alias("ages"),
        )
    )


def with_known_ages(totals: DataFrame) -> DataFrame:
    """Filter `age_totals` to rows with a positive age count."""
    return totals.filter(col("ages") > 0)


def city_ages(totals: DataFrame, minimum: int = MINIMUM_MEAN_AGE) -> DataFrame:
    """Return the cities in `age_totals` whose mean age is at least `minimum`."""
    return totals.filter(_meets_minimum_mean_age(minimum)).select("city", _mean_age())


def daily_city_changes(
    changes: DataFrame, minimum: int = MINIMUM_MEAN_AGE
) -> DataFrame:
    """Return the change feed between consecutive end-of-day (UTC) snapshots of `city_ages`.

    All days are computed in one pass. Each user change retracts the old age from the old city and
    adds the new age to the new city. Running sums of these deltas give each city's daily totals.
    """
    deltas = _daily_age_deltas(changes)
    running_totals = {
        name: running_total(name, ["city"], "change_date")
        for name in ("age_sum", "ages")
    }
    qualifying_totals = when(
        _meets_minimum_mean_age(minimum), struct("age_sum", "ages")
    )
    daily_totals = (
        deltas.withColumns(running_totals)
        .withColumn("new", qualifying_totals)
        .withColumn(
            "old", lag("new").over(Window.partitionBy("city").orderBy("change_date"))
        )
    )
    is_mean_unchanged = widen_to_decimal("old.age_sum") * col(
        "new.ages"
    ) == widen_to_decimal("new.age_sum") * col("old.ages")
    changed_totals = daily_totals.filter(~is_mean_unchanged.eqNullSafe(True))
    feed = to_change_rows(
        changed_totals, ["change_date", "city"], col("old"), col("new")
    )
    return feed.select("change_date", "city", "op", _mean_age())


def _daily_age_deltas(changes: DataFrame) -> DataFrame:
    """Compute the net change to `age_totals` per city and day."""
    dated_changes = changes.select(
        "user_id",
        "seq",
        "op",
        "city",
        "age",
        to_date("committed_at").alias("change_date"),
    )
    user_window = Window.partitionBy("user_id").orderBy("change_date")
    # A later day may have a lower `seq`, so use a running maximum to find the effective change.
    effective_change = F.max(struct("seq", "op", "city", "age")).over(user_window)
    addition = struct(col("today").alias("user"), lit(1).alias("weight"))
    retraction = struct(col("before").alias("user"), lit(-1).alias("weight"))
    deltas = (
        latest_per_key(dated_changes, ["user_id", "change_date"], "seq")
        .withColumn("today", effective_change)
        .withColumn("before", lag("today").over(user_window))
        .select("change_date", inline(array(addition, retraction)))
        .select("change_date", "weight", "user.*")
    )
    return age_totals(drop_deletes(deltas), col("weight"), "change_date")


def _meets_minimum_mean_age(minimum: int) -> Column:
    return (col("ages") > 0) & (col("age_sum") >= col("ages") * minimum)


def _mean_age() -> Column:
    return try_divide("age_sum", "ages").alias("avg_age")
