"""Views of page visits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
)

from freshet.functions.time import MINUTE, shift_timestamp
from freshet.operators.joins import skew_join, drop_nulls
from freshet.operators.ranking import SortOrder, top_k_overall
from freshet.operators.windows import group_by_window, add_tumbling_window

VISIT_WINDOW = 3 * MINUTE
USER_DETAILS = ("first_name", "last_name", "age")
YOUNG_BELOW, TOP_PAGES = 35, 3

# 8,192 registers: at most 8 KB per page, for a standard error of about 1.2%.
SKETCH_PRECISION = 13


def typed_visits(messages: DataFrame) -> DataFrame:
    """Map decoded `website_visits` messages to the landing table schema."""
    return messages.select(
        "message_id",
        "ingested_at",
        col("timestamp").alias("visit_time"),
        "user_id",
        "page_id",
        col("action").alias("user_action"),
    )


def page_stats(visits: DataFrame, time_column: str, *extra_aggs: Column) -> DataFrame:
    """Compute the visit count, exact distinct visitor count and last visit time per page."""
    return visits.groupBy("page_id").agg(
        count("*").alias("total_visits"),
        countDistinct("user_id").alias("unique_visitors"),
        F.max(time_column).alias("last_visit_time"),
        *extra_aggs,
    )


def visitors(visits: DataFrame) -> DataFrame:
    """Return the (page, user) pair of each visit with a non-null `user_id`."""
    return drop_nulls(visits, "user_id").select("page_id", "user_id")


def page_stats_deltas(visits: DataFrame, new_visitors: DataFrame) -> DataFrame:
    """Compute `page_stats` deltas from `visits` and previously unseen (page, user) pairs."""
    is_visit = col("is_visit").isNotNull()
    return (
        visits.select("page_id", "action_time", lit(True).alias("is_visit"))
        .unionByName(new_visitors.select("page_id"), allowMissingColumns=True)
        .groupBy("page_id")
        .agg(
            count_if(is_visit).alias("total_visits"),
            count_if(~is_visit).alias("unique_visitors"),
            F.max("action_time").alias("last_visit_time"),
        )
    )


def approximate_audiences(visits: DataFrame) -> DataFrame:
    """Count visits per page exactly and estimate distinct visitors with a HyperLogLog sketch."""
    sketch = hll_sketch_agg("user_id", SKETCH_PRECISION)
    # An unmerged sketch's estimate depends on update order. After a self-union it depends only on
    # the set of users, so duplicates and batch boundaries cannot affect it.
    estimate = hll_sketch_estimate(hll_union(sketch, sketch))
    return visits.groupBy("page_id").agg(
        count("*").alias("total_visits"), estimate.alias("approx_visitors")
    )


def visits_with_users(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join visits to current users, adding each user's name and age."""
    user_details = users.selectExpr(
        "user_id", "username AS user_name", "age AS user_age"
    )
    return skew_join(visits, user_details, ["user_id"]).select(
        "action_time", "user_id", "user_name", "user_age", "page_id", "user_action"
    )


def young_visitors(
    pairs: DataFrame, users: DataFrame, below_age: int = YOUNG_BELOW
) -> DataFrame:
    """Filter (page, user) pairs to users younger than `below_age`."""
    young_users = users.filter(col("age") < below_age).select("user_id")
    return skew_join(pairs, young_users, ["user_id"], "left_semi")


def audiences(pairs: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count already deduplicated (page, user) pairs per page. A `weight` of -1 retracts a pair."""
    weight = lit(1) if weight is None else weight
    return pairs.groupBy("page_id").agg(F.sum(weight).alias("total_visits"))


def _page_rank_order() -> SortOrder:
    return [desc("total_visits"), asc_nulls_last("page_id")]


def most_visited_pages(
    visits: DataFrame,
    users: DataFrame,
    below_age: int = YOUNG_BELOW,
    limit: int = TOP_PAGES,
) -> DataFrame:
    """Return the top `limit` pages by distinct visitors younger than `below_age`."""
    visitor_counts = audiences(
        young_visitors(visitors(visits).distinct(), users, below_age)
    )
    return top_k_overall(visitor_counts, _page_rank_order(), limit, "page_rank")


def action_counts(visits: DataFrame) -> DataFrame:
    """Count actions per user, page and tumbling window."""
    return (
        add_tumbling_window(visits, "action_time", VISIT_WINDOW)
        .groupBy("user_id", "page_id", "window_end")
        .agg(count("user_action").alias("num_actions"))
    )


def enrich_actions_with_users(counts: DataFrame, users: DataFrame) -> DataFrame:
    """Left join `action_counts` to users, adding first name, last name and age."""
    user_details = users.select("user_id", *USER_DETAILS)
    return skew_join(counts, user_details, ["user_id"], "left").select(
        *user_details.columns, "page_id", "num_actions", "window_end"
    )


def is_on_time(lateness: timedelta) -> Column:
    """Check that ingestion time is at most `lateness` after event time; false if either is null."""
    return coalesce(
        col("ingested_at") <= shift_timestamp("action_time", lateness), lit(False)
    )


def visits_per_window(visits: DataFrame) -> DataFrame:
    """Count visits per page and tumbling window."""
    return group_by_window(visits, ["page_id"], "action_time", VISIT_WINDOW).agg(
        count("*").alias("total_visits")
    )
