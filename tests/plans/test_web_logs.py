"""Tests for exact and approximate medians on a hot key (a crawler) and on small groups."""

import random
import statistics

from freshet.plans.web_logs import queries
from tests.support import assert_rows_equal, at, normalize_rows


def test_medians_are_exact_or_within_rank_error(spark, site):
    rng = random.Random(6)
    latencies = {
        "crawler": [int(rng.lognormvariate(5, 2)) for _ in range(60_000)],
        "even": [4, 1, 9, 2],
        "one": [7],
        None: [3, 3, 8],
        "untimed": [],
    }
    for part in range(3):
        site.add(
            "web_logs",
            [
                {
                    "username": username,
                    "request_timestamp": at(),
                    "response_time": latency,
                }
                for username, values in latencies.items()
                for latency in [None, *values[part::3]]
            ],
        )

    exact_df = queries.user_metrics(spark, site.input).select(
        "username", "median_response_time"
    )
    medians = (
        float(statistics.median(values)) if values else None
        for values in latencies.values()
    )
    assert_rows_equal(exact_df, zip(latencies, medians))

    estimates = normalize_rows(queries.approx_response_medians(spark, site.input))
    assert len(estimates) == len(latencies)
    for username, _, count, median in estimates:
        values = latencies[username]
        assert count == len(values) and median in (values or [None])
        assert sum(value < median for value in values) <= 0.51 * count
        assert sum(value > median for value in values) <= 0.51 * count
