"""Check that every query expressible in SQL returns the same schema and rows as DuckDB."""

from concurrent.futures import wait

import pytest

from freshet import registry
from tests.events import recording
from tests.support import assert_matches_sql, get_reference_sql

QUERIES = registry.queries()

# Approximations and model outputs are checked against error bounds in their domain tests.
QUERIES_WITHOUT_SQL = {
    "retrieval.document_embeddings",
    "retrieval.free_text_search",
    "retrieval.help_article_search",
    "retrieval.similar_documents",
    "traffic.congestion_outlook",
    "traffic.held_out_errors",
    "traffic.held_out_forecasts",
    "visits.approx_unique_visitors",
    "web_logs.approx_response_medians",
}

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
SLOW_OPERATORS = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}


@pytest.fixture(scope="module")
def runs(spark, untidy_data, for_each_name, tmp_path_factory):
    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, str(untidy_data))
        assert assert_matches_sql(result_df, get_reference_sql(name), untidy_data) > 0

    with recording(spark, tmp_path_factory.mktemp("events")) as events:
        futures = for_each_name(check_query)
        wait(futures.values())
    return futures, events


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_query_matches_sql(runs, name):
    futures, _ = runs
    futures[name].result()


def test_executed_plans_have_no_slow_operators(runs):
    _, events = runs
    assert not events.operators() & SLOW_OPERATORS
