"""Tests for materialized views defined by user SQL over events, topics and CDC tables."""

import pytest

from freshet.streaming.sql_view import SqlViewJob
from tests.support import assert_rows_equal, change_row, messages

VISITS_PER_USER = {
    "statement": """SELECT user_id, city, count(*) AS visits
        FROM site_visits JOIN users USING (user_id) GROUP BY ALL;""",
    "reads": ["site_visits", "users"],
    "keys": ["user_id"],
}


def test_keyed_view_updates_only_changed_keys(site):
    site.add("site_visits", [{"user_id": user} for user in (1, 1, 2, 3, 4, None)])
    site.add(
        "db_changes", [change_row("users", user, user, city="A") for user in (1, 2, 3)]
    )
    job = site.job(SqlViewJob, **VISITS_PER_USER).run()
    assert_rows_equal(job.read("result"), [(1, "A", 2), (2, "A", 1), (3, "A", 1)])

    update_event = change_row("users", 4, 1, city="B")
    delete_event = change_row("users", 5, 2, "delete")
    site.add(
        "db_changes", [update_event, delete_event, change_row("users", 6, 4, "insert")]
    )
    site.add("site_visits", [{"user_id": 1}])
    job = site.job(SqlViewJob, **VISITS_PER_USER).run()
    assert_rows_equal(job.read("result"), [(1, "B", 3), (3, "A", 1), (4, None, 1)])

    first_batch_counts = [("site_visits", 0, 6), ("users", 0, 3), ("result", 0, 3)]
    second_batch_counts = [("site_visits", 1, 1), ("users", 1, 3), ("result", 1, 2)]
    assert_rows_equal(job.activity(), first_batch_counts + second_batch_counts)

    with pytest.raises(ValueError, match="another view"):
        site.job(
            SqlViewJob, **VISITS_PER_USER | {"statement": "SELECT * FROM users"}
        ).run()


def test_unkeyed_view_recomputes_global_aggregate(site):
    statement = """WITH top AS (SELECT max(risk) AS risk FROM user_risk)
        SELECT id, '{top}' AS label FROM user_risk JOIN top USING (risk) -- ties stay"""
    for batch_index, payloads in enumerate(
        [[{"id": 1, "risk": 3}], [{"id": 2, "risk": 4}, "[]"]]
    ):
        site.add("topic_messages", messages("user_risk", payloads, 10 * batch_index))
        job = site.job(SqlViewJob, statement=statement, reads=["user_risk"]).run()
    assert_rows_equal(job.read("result"), [(2, "{top}")])
    assert_rows_equal(job.read("quarantine").select("message_id"), [(11,)])


@pytest.mark.parametrize(
    ("mistake", "complaint"),
    [
        ({"reads": ["visits"]}, "must read one or more of"),
        ({"keys": ["city"]}, "site_visits lacks"),
        ({"statement": "SELECT city FROM users"}, "result lacks"),
    ],
)
def test_rejects_invalid_definition_before_writing_output(site, mistake, complaint):
    site.add("site_visits", [])
    site.add("db_changes", [])
    with pytest.raises(ValueError, match=complaint):
        site.job(SqlViewJob, **VISITS_PER_USER | mistake).run()
    assert not (site.root / "output").exists()
