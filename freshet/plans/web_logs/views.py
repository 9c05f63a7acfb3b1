"""Per-minute views of HTTP requests. All views drop requests with a null timestamp.

Each report is built in two steps: partial aggregates that can be summed across batches, and a
function that computes the final metrics from them.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from freshet.functions.time import MINUTE
from freshet.operators.joins import drop_nulls
from freshet.operators.ranking import top_k_per_group
from freshet.operators.windows import (
    WINDOW,
    cumulative_share,
    group_by_window,
    mark_median_values,
    running_total,
    add_tumbling_window,
)

LOG_COLUMNS = (
    "request_timestamp",
    "ip_address",
    "status_code",
    "response_time",
    "referrer",
    "username",
    "user_action",
    "security_level",
)
USER_MINUTE_KEY = ("username", *WINDOW)
FIRST_ERROR_STATUS = 400

# Maps each category reported per referrer to the user actions it includes.
ACTION_CATEGORIES = {
    "page_visits": ("view_page", "navigate_page"),
    "interactions": ("submit_form", "login", "logout"),
    "content_interactions": ("scroll_page", "download_file", "upload_file"),
    "window_interactions": ("close_window", "open_new_tab"),
}


def latency_counts(logs: DataFrame) -> DataFrame:
    """Build a response time histogram per user and minute, sufficient for an exact median."""
    action = col("user_action")
    return _group_by_minute(logs, "username", "response_time").agg(
        count("*").alias("requests"),
        count_if(col("status_code") >= FIRST_ERROR_STATUS).alias("total_errors"),
        count_if(action == "login").alias("login_count"),
        count_if(action == "logout").alias("logout_count"),
    )


def addresses(logs: DataFrame) -> DataFrame:
    """Return the user, window and IP address of each request with a non-null address."""
    requests = add_tumbling_window(
        drop_nulls(logs, "ip_address"), "request_timestamp", MINUTE
    )
    return requests.select(*USER_MINUTE_KEY, "ip_address")


def user_metrics(latencies: DataFrame, distinct_addresses: DataFrame) -> DataFrame:
    """Compute request, latency, error, login and distinct IP metrics per user and minute.

    `latencies` may contain multiple rows per response time. `total_requests` counts requests
    with a non-null username, so it is 0 for the anonymous group.
    """
    address_counts = distinct_addresses.groupBy(*USER_MINUTE_KEY).agg(
        count("*").alias("unique_ips")
    )
    partial_aggregates = latencies.unionByName(address_counts, allowMissingColumns=True)
    latency = col("response_time")
    requests = col("requests")
    mean = try_divide(
        F.sum(latency * requests), F.sum(when(latency.isNotNull(), requests))
    )
    total_requests = when(col("username").isNotNull(), F.sum(requests)).otherwise(0)
    return (
        mark_median_values(
            partial_aggregates, USER_MINUTE_KEY, "response_time", "requests"
        )
        .groupBy(*USER_MINUTE_KEY)
        .agg(
            total_requests.alias("total_requests"),
            F.min(latency).alias("min_response_time"),
            F.max(latency).alias("max_response_time"),
            mean.alias("avg_response_time"),
            avg("middle").alias("median_response_time"),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in (
                    "total_errors",
                    "login_count",
                    "logout_count",
                    "unique_ips",
                )
            ),
        )
    )


def approximate_medians(logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate median response time per user and minute, with relative rank error 1/`accuracy`."""
    return (
        _group_by_minute(logs, "username")
        .agg(
            count("response_time").alias("timed_requests"),
            percentile_approx("response_time", 0.5, accuracy).alias("approx_median"),
        )
        .drop("window_end")
    )


def action_counts(logs: DataFrame) -> DataFrame:
    """Count requests per action and minute. Null actions form a group with a count of 0."""
    return _group_by_minute(logs, "user_action").agg(
        count("user_action").alias("count_user_activity")
    )


def top_actions(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most frequent actions per minute, breaking ties by ascending action name."""
    order_by = [desc("count_user_activity"), asc_nulls_last("user_action")]
    return top_k_per_group(counts, WINDOW, order_by, k, "action_rank").select(
        *WINDOW, "action_rank", "user_action", "count_user_activity"
    )


def referrer_activity(logs: DataFrame) -> DataFrame:
    """Count visits per referrer and minute, in total and by action category."""
    return _group_by_minute(logs, "referrer").agg(
        count("referrer").alias("referrer_visit_count"),
        *(
            count_if(col("user_action").isin(*actions)).alias(category)
            for category, actions in ACTION_CATEGORIES.items()
        ),
    )


def status_totals(logs: DataFrame) -> DataFrame:
    """Compute partial aggregates per status code and minute for `status_distribution`."""
    return _latency_totals(logs, "status_code", "count_status_code")


def status_distribution(totals: DataFrame) -> DataFrame:
    """Compute each minute's mean latency and cumulative distribution by ascending status code."""
    cumulative_args = ("count_status_code", WINDOW, "status_code")
    return totals.select(
        "status_code",
        *WINDOW,
        "count_status_code",
        _mean_latency(),
        running_total(*cumulative_args).alias("cumulative_count"),
        cumulative_share(*cumulative_args).alias("cumulative_percentage"),
    )


def security_totals(logs: DataFrame) -> DataFrame:
    """Compute partial aggregates per security level and minute for `security_summary`."""
    return _latency_totals(
        drop_nulls(logs, "security_level"), "security_level", "request_count"
    )


def security_summary(totals: DataFrame) -> DataFrame:
    """Compute mean latency per security level and minute, with the median count across levels."""
    median = F.median("request_count").over(Window.partitionBy(*WINDOW))
    return totals.select(
        "security_level",
        *WINDOW,
        "request_count",
        _mean_latency(),
        median.alias("median_count"),
    )


def _group_by_minute(logs: DataFrame, *keys: str) -> GroupedData:
    return group_by_window(logs, keys, "request_timestamp", MINUTE)


def _latency_totals(logs: DataFrame, key: str, count_alias: str) -> DataFrame:
    return _group_by_minute(logs, key).agg(
        count(key).alias(count_alias),
        F.sum("response_time").alias("latency_sum"),
        count("response_time").alias("timed_requests"),
    )


def _mean_latency() -> Column:
    return try_divide("latency_sum", "timed_requests").alias("avg_response_time")
