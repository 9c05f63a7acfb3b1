"""Tests for the CLI, run in-process with the shared test SparkSession."""

import json
from pathlib import Path

import pytest

from freshet import registry
from freshet.cli import main
from freshet.sinks.outbox import Outbox
from tests.support import assert_rows_equal, at, change_row, messages


def test_list_prints_all_jobs_and_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(registry.jobs()) + len(registry.queries())
    assert all(line.endswith(".") for line in lines)


def test_job_accepts_custom_options_and_saves_sql_result(spark, site):
    site.add(
        "site_visits", [{"action_time": at(), "ingested_at": at(n)} for n in (30, 90)]
    )
    command = [
        "job",
        "visits.OnTimeVisitsJob",
        "--input",
        site.input,
        "--lateness",
        "1m",
    ]
    command += [
        "--output",
        site.path("output"),
        "--checkpoint",
        site.path("checkpoint"),
    ]
    main(command)
    main(
        [
            *command,
            "--sql",
            "SELECT total_visits FROM visit_counts",
            "--save",
            site.path("saved"),
        ]
    )
    assert_rows_equal(spark.read.parquet(site.path("saved")), [(1,)])


def test_jdbc_target_is_loaded_from_config_file(spark, site, database):
    site.add("db_changes", [change_row("users", 1, 1, city="A", age=40)])
    Path(site.path("jdbc.json")).write_text(json.dumps({"url": database.url}))
    command = [
        "job",
        "users.CityAgeJob",
        "--input",
        site.input,
        "--output",
        site.path("output"),
    ]
    main(
        [
            *command,
            "--checkpoint",
            site.path("cp"),
            "--target",
            f"ages@{site.path('jdbc.json')}",
        ]
    )
    assert_rows_equal(database.query(spark, "SELECT * FROM ages"), [("A", 40.0)])


def test_query_and_sql_commands_print_results(site, capsys):
    site.add(
        "topic_messages", messages("user_risk", [{"id": 1, "risk": 3, "cost": 4711}])
    )
    site.add(
        "db_changes",
        [change_row("users", 1, 1, city="Old"), change_row("users", 2, 1, city="New")],
    )
    site.add("betting_feed", [{"feed": "bet", "user_id": 1, "bet_result": "Win"}])
    main(["query", "risk.spending_by_risk", "--input", site.input])
    assert "4711" in capsys.readouterr().out

    statement = """SELECT concat(city, risk, bet_result) FROM user_risk
        JOIN users ON id = user_id JOIN betting_feed_bet USING (user_id)"""
    main(["sql", statement, "--input", site.input])
    assert "New3Win" in capsys.readouterr().out


def test_view_command_materializes_and_queries_view(spark, site):
    site.add("site_visits", [{"page_id": 1}, {"page_id": 1}])
    statement = "SELECT page_id, count(*) AS visits FROM site_visits GROUP BY page_id"
    command = [
        "view",
        "--statement",
        statement,
        "--reads",
        "site_visits",
        "--keys",
        "page_id",
    ]
    command += ["--input", site.input]
    command += [
        "--output",
        site.path("output"),
        "--checkpoint",
        site.path("checkpoint"),
    ]
    main(command)
    main([*command, "--sql", "SELECT * FROM result", "--save", site.path("saved")])
    assert_rows_equal(spark.read.parquet(site.path("saved")), [(1, 2)])


def test_relay_writes_outbox_messages_to_sink(spark, site):
    Outbox(spark, site.path("outbox")).append(0, spark.range(1))
    sink_args = ["--format", "text", "--checkpoint", site.path("progress")]
    main(["relay", site.path("outbox"), f"path={site.path('sent')}", *sink_args])
    assert_rows_equal(spark.read.text(site.path("sent")), [('{"id":0}',)])


def test_time_dependent_job_requires_as_of_option(capsys):
    path_args = ["--input", "a", "--output", "b", "--checkpoint", "c"]
    with pytest.raises(SystemExit):
        main(["job", "warehouse.RecentSalesJob", *path_args])
    assert "--as-of" in capsys.readouterr().err
