"""Tests for incremental processing of visits and users. All user data is synthetic."""

from datetime import date

import numpy as np
import pyarrow as pa

from freshet.plans.users import jobs as user_jobs
from freshet.plans.visits import jobs, queries
from freshet.sinks.database import DatabaseTable
from freshet.sinks.folders import VersionedTable
from tests.support import assert_rows_equal, at, change_row, messages, normalize_rows


def user(
    seq: int,
    user_id: int,
    age: int | None,
    city: str = "",
    op: str = "update",
    **fields,
):
    return change_row(
        "users",
        seq,
        user_id,
        op,
        age=age,
        city=city,
        username=f"user{user_id}",
        **fields,
    )


def visit_row(
    user_id: int | None, page_id: int | None, seconds: float | None = 0, **fields
) -> dict:
    action_time = None if seconds is None else at(seconds)
    row = {
        "user_id": user_id,
        "page_id": page_id,
        "action_time": action_time,
        "user_action": "view",
    }
    return row | fields


def test_landing_respects_start_time_and_quarantines_malformed_messages(site):
    payloads = [
        {"page_id": 1},
        {"page_id": "2", "timestamp": "2024-03-12T09:00:00Z"},
        "[]",
    ]
    site.add("topic_messages", messages("website_visits", payloads))
    job = site.job(jobs.VisitLandingJob, since=at(2)).run()
    assert_rows_equal(job.read("visits"), [(2, at(2), at(), None, None, None)])
    assert_rows_equal(
        job.read("quarantine").select("message_id", "payload"), [(3, "[]")]
    )


def test_user_changes_update_delete_and_insert_enriched_visits(site):
    def run_enrichment():
        enriched_df = site.job(jobs.VisitEnrichmentJob).run().read("enriched_visits")
        return enriched_df.select("user_id", "user_age")

    site.add(
        "site_visits",
        [
            visit_row(1, 1),
            visit_row(1, 1),
            visit_row(2, 2),
            visit_row(3, 1),
            visit_row(None, 1),
        ],
    )
    site.add("db_changes", [user(1, 1, 25), user(2, 2, 30)])
    assert_rows_equal(run_enrichment(), [(1, 25), (1, 25), (2, 30)])

    site.add(
        "db_changes", [user(4, 1, 26), user(5, 2, 30, op="delete"), user(6, 3, None)]
    )
    assert_rows_equal(run_enrichment(), [(1, 26), (1, 26), (3, None)])

    site.add("db_changes", [user(3, 2, 31)])
    assert_rows_equal(run_enrichment(), [(1, 26), (1, 26), (3, None)])


def test_only_new_and_changed_action_counts_are_written(spark, site, database):
    site.add("site_visits", [visit_row(1, 1), visit_row(2, 1)])
    site.add("db_changes", [user(1, 1, 25), user(2, 2, 30)])
    target = DatabaseTable(database, "actions")
    site.job(jobs.VisitActionsJob, target=target).run()

    site.add("site_visits", [visit_row(1, 1, 179), visit_row(1, 1, None)])
    site.add("db_changes", [user(3, 2, 30, city="Elsewhere")])
    site.job(jobs.VisitActionsJob, target=target).run()
    written_df = database.query(
        spark, 'SELECT "batch", "user_id", "num_actions" FROM actions'
    )
    assert_rows_equal(written_df, [(0, 1, 1), (0, 2, 1), (1, 1, 2)])


def test_visit_exactly_at_lateness_threshold_is_on_time(site):
    arrivals = [(0, at(600)), (0, at(600.000001)), (None, at())]
    site.add(
        "site_visits",
        [visit_row(1, None, seconds, ingested_at=ts) for seconds, ts in arrivals],
    )
    job = site.job(jobs.OnTimeVisitsJob).run()
    assert_rows_equal(job.read("visit_counts"), [(None, at(), at(180), 1)])
    assert job.read("set_aside").count() == 2


def test_approx_unique_visitors_are_within_tolerance_and_ignore_duplicates(spark, site):
    visitor_counts = {1: 200_000, 2: 5_000, 3: 700, 4: 3}
    page_ids = np.repeat(list(visitor_counts), list(visitor_counts.values()))
    visits_table = pa.table(
        {"page_id": page_ids, "user_id": np.arange(len(page_ids)) + 10**10}
    )
    site.add("site_visits", visits_table)
    site.add("site_visits", [visit_row(None, None)])
    initial_rows = normalize_rows(
        site.job(jobs.ApproximateAudienceJob).run().read("audiences")
    )
    assert len(initial_rows) == 5 and (None, 1, 0) in initial_rows
    for page_id, visits, estimate in initial_rows:
        assert (
            page_id is None
            or visits == visitor_counts[page_id]
            and abs(estimate - visits) <= 0.05 * visits
        )

    site.add("site_visits", visits_table.take(np.arange(len(page_ids))[::-1]))
    expected = [
        (page_id, visits * 2 if page_id else 1, estimate)
        for page_id, visits, estimate in initial_rows
    ]
    assert_rows_equal(
        site.job(jobs.ApproximateAudienceJob).run().read("audiences"), expected
    )
    assert_rows_equal(queries.approx_unique_visitors(spark, site.input), expected)


def test_database_target_stays_in_sync_with_city_ages(spark, site, database):
    def sync_and_verify(*changes: dict):
        site.add("db_changes", changes)
        job = site.job(
            user_jobs.CityAgeJob, target=DatabaseTable(database, "ages")
        ).run()
        assert_rows_equal(
            database.query(spark, "SELECT * FROM ages"), job.read("city_ages")
        )
        return job.read("city_ages")

    initial_df = sync_and_verify(
        user(1, 1, 25, "A"), user(2, 2, 30, "B"), user(3, 3, 22, "C")
    )
    assert_rows_equal(initial_df, [("A", 25.0), ("B", 30.0), ("C", 22.0)])
    after_inserts_df = sync_and_verify(
        user(4, 4, 18, "A"), user(5, 5, None, "B"), user(6, 6, 20, "C")
    )
    assert_rows_equal(after_inserts_df, [("A", 21.5), ("B", 30.0), ("C", 21.0)])
    final_df = sync_and_verify(user(7, 1, 25, "C"), user(8, 2, 30, "B", op="delete"))
    assert_rows_equal(final_df, [("C", 67 / 3)])


def test_city_change_feed_emits_only_net_changes(spark, site):
    daily_changes = [
        [user(1, 1, 30, "A")],
        [user(2, 1, 50, "B"), user(3, 1, 30, "A"), user(4, 2, 30, "A")],
        [user(6, 2, 40, "A")],
        [user(5, 2, 99, "A")],
        [user(7, 1, 0, "A")],
    ]
    for day, changes in enumerate(daily_changes):
        site.add(
            "db_changes",
            [change | {"committed_at": at(days=day)} for change in changes],
        )
    assert_rows_equal(
        user_jobs.publish_city_change_feed(site.source, site.path("out")),
        [
            (date(2024, 3, 12), "A", "Insert", 30.0),
            (date(2024, 3, 14), "A", "UpdateDelete", 30.0),
            (date(2024, 3, 14), "A", "UpdateInsert", 35.0),
            (date(2024, 3, 16), "A", "Delete", 35.0),
        ],
    )
    append_only_df = VersionedTable(spark, site.path("out/append_only_feed")).read()
    assert_rows_equal(
        append_only_df, [(date(2024, 3, 12), "A", 30.0), (date(2024, 3, 14), "A", 35.0)]
    )
