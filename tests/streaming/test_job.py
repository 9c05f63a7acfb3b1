"""Tests for common job behavior: continuous runs, change feeds, watermarks and validation."""

import pytest
from pyspark.errors import StreamingQueryException

from freshet import Source
from freshet.functions.time import MINUTE, SECOND
from freshet.plans.airline.jobs import CheckinNotificationJob
from freshet.plans.order_book.jobs import QuotedOrdersJob
from freshet.plans.purchases.jobs import OutboundVolumeJob
from freshet.plans.visits.jobs import PageStatsJob
from freshet.streaming import scope
from freshet.streaming.scope import Scope
from tests.events import recording
from tests.support import assert_rows_equal, at, messages, get_executed_plan


def visits(*page_user_pairs: tuple[int, int]) -> list[dict]:
    return [
        {"page_id": page, "user_id": user, "action_time": at()}
        for page, user in page_user_pairs
    ]


def test_running_job_ingests_new_files_and_exposes_change_feed(spark, site):
    site.add("site_visits", visits((1, 1), (2, 1)))
    job = site.job(PageStatsJob)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        site.add("site_visits", visits((1, 2), (3, 1)))
        query.processAllAvailable()
    finally:
        query.stop()

    old_row = (1, 1, 1, at())
    updated_row = (1, 2, 2, at())
    inserted_row = (3, 1, 1, at())
    assert_rows_equal(
        job.changes("page_stats", 0, 1, ["page_id"]),
        [
            ("UpdateDelete", *old_row),
            ("UpdateInsert", *updated_row),
            ("Insert", *inserted_row),
        ],
    )
    unkeyed_changes = [
        ("Delete", *old_row),
        ("Insert", *updated_row),
        ("Insert", *inserted_row),
    ]
    assert_rows_equal(job.changes("page_stats", 0, 1), unkeyed_changes)
    assert_rows_equal(
        job.changes("visitors", -1, 0), [("Insert", 1, 1), ("Insert", 2, 1)]
    )

    job.register_views()
    assert_rows_equal(spark.sql("SELECT sum(total_visits) FROM page_stats"), [(4,)])


def test_backlog_is_processed_in_multiple_batches(spark, site):
    for user in range(3):
        site.add("site_visits", visits((1, user), (1, 0)))
    source = Source(spark, site.input, stream_options={"maxFilesPerTrigger": "1"})
    job = PageStatsJob(source, site.path("output"), site.path("checkpoint")).run()
    assert job.last_complete_batch() == 2
    assert_rows_equal(job.read("page_stats"), [(1, 6, 3, at())])


def test_batch_result_is_correct_after_cache_is_cleared(spark, site):
    class CacheClearingJob(PageStatsJob):
        caches_input = True

        def update(self, batch):
            spark.catalog.clearCache()
            super().update(batch)
            spark.catalog.clearCache()

    for user in range(2):
        site.add("site_visits", visits((1, user), (1, 0)))
        job = site.job(CacheClearingJob).run()
    assert_rows_equal(job.read("page_stats"), [(1, 4, 2, at())])


def test_activity_counts_stored_quarantined_and_published_rows(spark, site):
    eligible_passenger = {"opted_in": True, "departure_time": at(hours=-60)}
    site.add(
        "topic_messages",
        messages("passengers", [eligible_passenger, eligible_passenger, {}, None]),
    )
    site.job(CheckinNotificationJob, as_of=at()).run().register_views()
    assert_rows_equal(
        spark.table("activity"),
        [
            ("passengers", 0, 3),
            ("quarantine", 0, 1),
            ("notified", 0, 2),
            ("notifications", 0, 2),
        ],
    )


def test_rejects_output_written_with_different_checkpoint(site):
    site.add("site_visits", visits((1, 1)))
    job = site.job(PageStatsJob).run()
    with pytest.raises(
        StreamingQueryException, match="was not written with checkpoint"
    ):
        PageStatsJob(job.source, job.output, site.path("other")).run()


@pytest.mark.parametrize(("lateness", "first_minute"), [(None, 2), (MINUTE, 1)])
def test_aggregation_watermark_is_opt_in(site, lateness, first_minute):
    for batch_index, event_times in enumerate([[at(), at(hours=1)], [at(1)]]):
        payloads = [{"ts": ts, "quant_out": 1} for ts in event_times]
        site.add(
            "topic_messages", messages("purchase_varying", payloads, 10 * batch_index)
        )
        job = site.job(OutboundVolumeJob, lateness=lateness).run()
    expected = [(at(60), first_minute, None), (at(60, hours=1), 1, None)]
    assert_rows_equal(job.read("outbound_per_minute"), expected)


@pytest.mark.parametrize(
    ("lateness", "quote_times"), [(None, [0.5, 1]), (SECOND, [0.5])]
)
def test_join_watermark_is_opt_in_and_evicts_state(site, lateness, quote_times):
    def make_book_record(feed: str, seconds: float) -> dict:
        details = {"order_action": "A", "levels": [{"bid_px": 1, "ask_px": 2}]}
        return {
            "feed": feed,
            "symbol": "S",
            "venue": "V",
            "ts_event": at(seconds),
            **details,
        }

    early_records = [make_book_record("quote", 0.5), make_book_record("order", 1)]
    site.add(
        "book_records",
        [
            *early_records,
            make_book_record("order", 100),
            make_book_record("quote", 200),
        ],
    )
    query = site.job(QuotedOrdersJob, lateness=lateness).start()
    query.awaitTermination()
    assert (query.lastProgress.stateOperators[0].numRowsRemoved > 0) == bool(lateness)

    site.add("book_records", [make_book_record("quote", 1)])
    joined_df = site.job(QuotedOrdersJob, lateness=lateness).run().read("quoted_orders")
    assert_rows_equal(
        joined_df.select("ts_event", "quote_time"),
        [(at(1), at(t)) for t in quote_times],
    )


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
@pytest.mark.parametrize("days", [[], [0, 50], range(40)])
def test_large_key_scope_pushes_down_range_filters(
    spark, site, monkeypatch, kind, days
):
    monkeypatch.setattr(scope, "LISTED_VALUES", 0)
    schema = f"id bigint, time {kind}"
    timestamps = [None, *(at(days=day) for day in range(60))]
    rows = [(key, ts) for key in (None, 1, 2) for ts in timestamps]
    spark.createDataFrame(rows, schema).write.parquet(site.path("rows"))
    keys = [(None if day % 4 else 1, at(days=day)) for day in days] + [
        (2, None)
    ] * bool(days)

    filtered_df = Scope(spark.createDataFrame(keys, schema)).restrict(
        spark.read.load(site.path("rows"))
    )
    expected_range_count = {0: 0, 2: 2, 40: 1}[len(days)]
    assert (
        get_executed_plan(filtered_df).count("GreaterThanOrEqual(time")
        == expected_range_count
    )
    assert_rows_equal(filtered_df, keys)


@pytest.mark.parametrize("listed_values", [0, 600])
def test_key_scope_matches_edge_case_values_exactly(
    spark, site, monkeypatch, listed_values
):
    monkeypatch.setattr(scope, "LISTED_VALUES", listed_values)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "it's",
        "\\",
        "${x}",
        "é",
        "e\u0301",
        "😀",
        "\x00",
    ]
    texts.append("z" * 999)
    rows = [
        (text, at(n / 10**6), at(days=n).date(), n / 2)
        for text in texts
        for n in range(3)
    ]
    schema = "`odd name` string, time timestamp, day date, real double"
    spark.createDataFrame(rows, schema).write.parquet(site.path("rows"))
    key_scope = Scope(spark.createDataFrame(rows[::2], schema))
    assert_rows_equal(key_scope.restrict(spark.read.load(site.path("rows"))), rows[::2])


def test_event_log_captures_physical_plans_of_job_writes(spark, site):
    class CrossJoinJob(PageStatsJob):
        def update(self, batch):
            batch.append("visitors", batch["visits"].crossJoin(spark.range(2)))

    site.add("site_visits", visits((1, 1)))
    with recording(spark, site.root) as event_log:
        site.job(CrossJoinJob).run()
    assert "BroadcastNestedLoopJoin" in event_log.operators()
