"""Check that many-to-many joins distribute a hot key across multiple tasks."""

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import input_file_name, spark_partition_id

from freshet.plans.fleet import queries as fleet
from freshet.plans.order_book import queries as order_book
from freshet.session import temporary_settings
from tests.support import at, messages

BURST_SIZE = 1500


@pytest.fixture(params=["-1", "10MB"])
def with_and_without_broadcasts(spark, request):
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


def assert_load_balanced(df: DataFrame, partition_col: Column, total_rows: int) -> None:
    row_counts = (
        df.select(partition_col.alias("place"))
        .toArrow()["place"]
        .value_counts()
        .field("counts")
    )
    assert (
        sum(row_counts.to_pylist()) == total_rows
        and max(row_counts.to_pylist()) < total_rows / 3
    )


@pytest.fixture
def burst(site):
    base_record = {
        "symbol": "S",
        "venue": "V",
        "order_action": "A",
        "levels": [{"bid_px": 1}],
    }
    events = [
        {"ts_event": at(n / BURST_SIZE), "order_id": n} for n in range(BURST_SIZE)
    ]
    feeds = ({"feed": "order"}, {"feed": "quote"})
    site.add(
        "book_records",
        [base_record | event | feed for event in events for feed in feeds],
    )
    return site


def test_order_quote_join_balances_one_second_burst(burst, with_and_without_broadcasts):
    joined_df = burst.ask(order_book.orders_with_recent_quotes)
    assert_load_balanced(
        joined_df, spark_partition_id(), BURST_SIZE * (BURST_SIZE + 1) // 2
    )


def test_streaming_order_quote_join_balances_one_second_burst(burst):
    joined_df = burst.ask(order_book.quoted_orders)
    assert_load_balanced(
        joined_df, input_file_name(), BURST_SIZE * (BURST_SIZE + 1) // 2
    )


@pytest.mark.parametrize("crowded", [("routes", "drivers"), ("trucks", "routes")])
def test_fleet_overview_balances_hot_truck_id(
    site, with_and_without_broadcasts, crowded
):
    for n, topic in enumerate(("trucks", "routes", "drivers")):
        payloads = [{"truck_id": 1, "driver_id": 1}] * (
            BURST_SIZE if topic in crowded else 1
        )
        site.add("topic_messages", messages(topic, payloads, n * BURST_SIZE))
    assert_load_balanced(
        site.ask(fleet.fleet_overview), spark_partition_id(), BURST_SIZE * BURST_SIZE
    )
