"""Tests for web log, wiki edit and document queries."""

import pytest

from freshet.plans.retrieval import queries as retrieval
from freshet.plans.web_logs import queries as web_logs
from freshet.plans.wiki import queries as wiki
from tests.support import assert_rows_equal, at, messages, minute, make_records


@pytest.fixture
def logs(site):
    requests = make_records(
        "request_timestamp user_action referrer status_code response_time security_level",
        *[(at(0), "view_page", "a", 200, 10, "low")] * 2,
        (at(1), "login", "a", 200, 40, "low"),
        (at(2), "Login", "a", 404, None, "high"),
        (at(3), "scroll_page", "a", None, 7, None),
        (at(4), "close_window", None, None, None, None),
        (at(59), "upload_file", None, None, None, None),
        (at(60), None, None, None, 5, "Low"),
        (None, "login", "a", 200, 1, "low"),
    )
    site.add("web_logs", requests)
    return site


def test_top_user_actions(logs):
    ranked = [
        ("view_page", 2),
        ("Login", 1),
        ("close_window", 1),
        ("login", 1),
        ("scroll_page", 1),
    ]
    first_window_rows = [
        (*minute(0), rank, *row) for rank, row in enumerate(ranked, start=1)
    ]
    assert_rows_equal(
        logs.ask(web_logs.top_user_actions),
        [*first_window_rows, (*minute(1), 1, None, 0)],
    )


def test_referrer_activity(logs):
    assert_rows_equal(
        logs.ask(web_logs.referrer_activity),
        [
            ("a", *minute(0), 5, 2, 1, 1, 0),
            (None, *minute(0), 0, 0, 0, 1, 1),
            (None, *minute(1), 0, 0, 0, 0, 0),
        ],
    )


def test_status_code_distribution(logs):
    assert_rows_equal(
        logs.ask(web_logs.status_code_distribution),
        [
            (200, *minute(0), 3, 20.0, 3, 75.0),
            (404, *minute(0), 1, None, 4, 100.0),
            (None, *minute(0), 0, 7.0, 4, 100.0),
            (None, *minute(1), 0, 5.0, 0, None),
        ],
    )


def test_security_level_summary(logs):
    assert_rows_equal(
        logs.ask(web_logs.security_level_summary),
        [
            ("low", *minute(0), 3, 20.0, 2.0),
            ("high", *minute(0), 1, None, 2.0),
            ("Low", *minute(1), 1, 5.0, 1.0),
        ],
    )


def test_assembled_edits(site):
    topics = {
        "wiki_changes": make_records(
            "user", ("ann",), ("ann",), ("Ann",), ("bob",), (None,)
        ),
        "wiki_contributions": make_records(
            "user title timestamp",
            ("ann", "tied", at(0)),
            ("ann", "tied and later", at(0)),
            ("ann", "timeless", None),
            ("bob", "no profile", at(0)),
            (None, "nobody's", at(0)),
        ),
        "wiki_users": make_records(
            "name gender editcount", ("ann", "x", 1), ("ann", None, 2), (None, "x", 3)
        ),
    }
    for n, (topic, payloads) in enumerate(topics.items()):
        site.add("topic_messages", messages(topic, payloads, 10 * n + 1))
    expected_edit = ("ann", "tied and later", at(0), None, None, 2)
    assert_rows_equal(
        site.ask(wiki.assembled_edits), [(1, *expected_edit), (2, *expected_edit)]
    )


def test_missing_embeddings(site):
    site.add(
        "documents",
        make_records("doc_id text", (1, "a"), (2, "a"), (3, None), (4, ""), (5, "b")),
    )
    vectors = make_records(
        "vec_id embedding", (1, [1.0]), (2, None), (4, []), (5, [0.0]), (6, None)
    )
    site.add("embeddings", vectors)
    assert_rows_equal(
        site.ask(retrieval.missing_embeddings), [(2, "null embedding"), (3, "no row")]
    )
