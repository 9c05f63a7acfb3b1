"""A shop's change log, its users and their visits."""

from decimal import Decimal

import pytest

from freshet.plans.shop import queries as shop
from freshet.plans.users import queries as users
from freshet.plans.visits import queries as visits
from freshet.plans.visits.jobs import PageStatsJob, TopPagesJob, VisitEnrichmentJob
from tests.support import (
    assert_rows_equal,
    at,
    change_row,
    messages,
    minute,
    make_records,
)

FIVE, TEN, FIFTEEN = map(Decimal, ("5.00", "10.00", "15.00"))


@pytest.fixture
def log(site):
    def sale(seq: int, sale_id: int, *values: object, op: str = "update") -> dict:
        (row,) = make_records(
            "user_id product_id sale_timestamp quantity total_price", values
        )
        return change_row("sales", seq, sale_id, op, **row)

    old = {"committed_at": at(hours=-23)}
    site.add(
        "db_changes",
        [
            change_row(
                "users", 2, 1, username="ann", last_login=at(59), city="Oslo", age=21
            ),
            *[change_row("users", 1, 1, username="ann", last_login=at(-60), **old)] * 2,
            change_row(
                "users",
                3,
                2,
                username="bob",
                last_login=at(0),
                city="Rome",
                age=25,
                **old,
            ),
            change_row("users", 4, 3, last_login=at(60), city="Oslo"),
            change_row("users", 5, 4, username="cy", last_login=at(0), **old),
            change_row("users", 6, 4, "delete", username="cy"),
            change_row("users", 7, 5, username="dee", city="Bern", age=20),
            change_row("products", 8, 1, category="drink", product_name="tea"),
            change_row("products", 9, 2, category="drink", product_name="tea"),
            change_row("products", 10, 3),
            change_row("products", 11, 4, "delete"),
            *[sale(13, 1, 1, 1, at(0), 2, TEN)] * 2,
            sale(12, 1, 1, 1, at(-60), 9, FIFTEEN),
            sale(14, 2, 2, 1, at(59), None, FIVE),
            sale(15, 3, 2, 2, at(1), 1, FIVE),
            sale(16, 4, 3, 3, at(60), 3, None),
            sale(17, 5, 3, 4, at(0), 8, FIVE),
            sale(18, 6, 5, 1, None, 8, FIFTEEN),
            sale(19, 7, 1, 1, at(0), 8, FIFTEEN, op="delete"),
        ],
    )
    return site


def test_sales_by_minute(log):
    assert_rows_equal(
        log.ask(shop.sales_summary),
        [
            (1, 1, TEN, TEN, *minute(0)),
            (2, 1, FIVE, FIVE, *minute(0)),
            (3, 2, FIVE, FIVE, *minute(0)),
            (4, 3, None, None, *minute(1)),
        ],
    )
    assert_rows_equal(
        log.ask(shop.product_revenue_per_minute),
        [
            (1, *minute(0), FIFTEEN, 7.5),
            (2, *minute(0), FIVE, 5.0),
            (3, *minute(1), None, None),
        ],
    )


def test_active_users(log):
    assert_rows_equal(
        log.ask(shop.active_users_per_minute), [(*minute(0), 2), (*minute(1), 1)]
    )


def test_top_products(log):
    tea = ("drink", "tea", *minute(0), 3)
    nameless = (None, None, *minute(1), 3)
    assert_rows_equal(log.ask(shop.top_products_sold), [(1, *tea), (2, *nameless)])
    assert_rows_equal(
        log.ask(shop.top_products_of_each_minute), [(1, *tea), (1, *nameless)]
    )


def test_top_spenders_of_each_minute(log):
    assert_rows_equal(
        log.ask(shop.top_spenders_of_each_minute),
        [
            (1, 1, "ann", None, TEN, *minute(0)),
            (2, 2, "bob", None, TEN, *minute(0)),
            (1, 3, None, None, FIVE, *minute(1)),
        ],
    )


def test_user_history(log):
    assert_rows_equal(
        log.ask(users.user_history).select("seq", "user_id", "username", "age"),
        [
            (1, 1, "ann", None),
            (2, 1, "ann", 21),
            (3, 2, "bob", 25),
            (4, 3, None, None),
            (5, 4, "cy", None),
            (7, 5, "dee", 20),
        ],
    )


def test_changes_since_exactly_a_day_ago(log):
    assert_rows_equal(
        log.ask(users.user_changes_since).select("op", "user_id", "username", "city"),
        [
            ("UpdateDelete", 1, "ann", None),
            ("UpdateInsert", 1, "ann", "Oslo"),
            ("Insert", 3, None, "Oslo"),
            ("Delete", 4, "cy", None),
            ("Insert", 5, "dee", "Bern"),
        ],
    )


def test_cities_from_21_to_below_25(log):
    assert_rows_equal(log.ask(users.young_cities), [("Oslo", 21.0)])


def test_a_range_of_ingestion_time(site):
    first, last = at(hours=-9), at(hours=-3)
    visit = {"page_id": 1, "user_id": 5, "timestamp": at(days=9)}
    sent = messages(
        "website_visits", [visit, visit, visit, visit, {"page_id": "1"}, "{"]
    )
    times = [first - (at(1) - at()), first, first, last, at(-1, hours=-3), first]
    site.add(
        "topic_messages",
        [row | {"ingested_at": time} for row, time in zip(sent, times)],
    )
    assert_rows_equal(
        site.ask(visits.page_stats_by_ingest_time),
        [(1, 2, 1, at(days=9), first), (None, 1, 0, None, at(-1, hours=-3))],
    )


def test_five_visits_and_then_a_sixth(site):
    def ran(job_type: type):
        name = job_type.__name__
        return job_type(
            site.source, site.path(name), site.path(f"{name}-progress")
        ).run()

    rows = [
        (at(minutes=user), user, page)
        for user, page in enumerate([1, 2, 1, 2, 3, 4], start=1)
    ]
    ages = {1: 25, 2: 30, 3: 22}
    site.add("site_visits", make_records("action_time user_id page_id", *rows[:5]))
    site.add(
        "db_changes", [change_row("users", n, n, age=age) for n, age in ages.items()]
    )
    stats = [
        (1, 2, 2, at(minutes=3)),
        (2, 2, 2, at(minutes=4)),
        (3, 1, 1, at(minutes=5)),
    ]
    assert_rows_equal(ran(PageStatsJob).read("page_stats"), stats)
    enriched = (
        ran(VisitEnrichmentJob).read("enriched_visits").select("user_age", "page_id")
    )
    assert_rows_equal(enriched, [(25, 1), (30, 2), (22, 1)])
    assert_rows_equal(site.ask(visits.most_visited_pages), [(1, 1, 2), (2, 2, 1)])

    site.add("site_visits", make_records("action_time user_id page_id", rows[5]))
    assert_rows_equal(
        ran(PageStatsJob).read("page_stats"), [*stats, (4, 1, 1, at(minutes=6))]
    )


def test_the_top_pages_follow_their_visitors(site):
    def expect(top: list[tuple], changes: list[dict], *pairs: tuple) -> None:
        site.add("site_visits", make_records("page_id user_id", *pairs))
        site.add("db_changes", changes)
        assert_rows_equal(site.job(TopPagesJob).run().read("top_pages"), top)
        assert_rows_equal(site.ask(visits.most_visited_pages), top)

    known = [
        change_row("users", n, n, age=age)
        for n, age in enumerate([34, 20, 35, None], start=1)
    ]
    pairs = [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 2),
        (None, 2),
        (4, 3),
        (4, 4),
        (4, 9),
        (4, None),
    ]
    expect([(1, 2, 2), (2, 1, 1), (3, 3, 1)], known, *pairs)
    expect([(1, 2, 1), (2, 3, 1), (3, None, 1)], [change_row("users", 5, 1, age=35)])
    expect(
        [(1, 4, 2), (2, 2, 1), (3, 3, 1)], [change_row("users", 6, 9, age=9)], (4, 2)
    )
    expect([(1, 4, 1)], [change_row("users", 7, 2, "delete", age=20)])
