"""Test onboarding unknown topics into typed tables. The malformed payloads are synthetic."""

import json

import pytest

from freshet import Source
from freshet.plans.onboarding.declarations import TableDeclaration
from freshet.plans.onboarding.jobs import (
    LITERAL_NAME_CONF,
    TableMirrorJob,
    TopicLandingJob,
    onboard_topics,
)
from freshet.session import temporary_settings
from freshet.sinks.folders import VersionedTable
from freshet.sources.inference import infer_fields
from tests.support import assert_rows_equal, at, messages


def test_infers_field_types_from_json_literals(site):
    payloads = [
        '{"n": 1, "mixed": 1, "tie": "true", "when": "2024-03-12T09:00:00Z", "void": null}',
        '{"n": 123456789012345678901234567890123456789012, "mixed": 1.0, "tie": true}',
        '{"n": "1", "mixed": "x", "when": "2024-03-12", "when": "2024-03-12 09:00:00"}',
        '{"list": [1], "map": {}, "text": "[1]", "huge": 1e999, " say \\"hi\\" ": "", "": 0}',
        "{}",
        '{"n": 1',
        "[1]",
    ]
    site.add("topic_messages", messages("t", payloads))
    fields_df = infer_fields(site.source.messages())
    assert_rows_equal(fields_df.select("topic", "topic_rows").distinct(), [("t", 5)])
    assert_rows_equal(
        fields_df.drop("topic", "topic_rows"),
        [
            ("n", "bigint", 3, 0, 1),
            ("mixed", "decimal", 3, 0, 1),
            ("tie", "boolean", 2, 0, 1),
            ("when", "timestamp", 2, 0, 0),
            ("void", "string", 1, 1, 0),
            ("list", "array", 1, 0, 0),
            ("map", "object", 1, 0, 0),
            ("text", "string", 1, 0, 0),
            ("huge", "decimal", 1, 0, 0),
            (' say "hi" ', "string", 1, 0, 0),
            ("", "bigint", 1, 0, 0),
        ],
    )


def test_onboarding_preserves_field_names_and_writes_report(spark, site):
    payload = {
        "ID": "A",
        "id": 1,
        "message_id": 2.5,
        "batch": 9,
        "a.b `c`": [1],
        "${env:HOME}": at(),
    }
    site.add(
        "topic_messages", messages("a/b c", [payload] * 6 + [{"id": "x"}, "not json"])
    )
    site.add("topic_messages", messages("unwanted", [{"id": 1}], 100))
    onboard_topics(site.source, site.path("out"), ["a/b c"])

    (report,) = VersionedTable(spark, site.path("out/report")).read().collect()
    assert (report.topic, report.row_count, len(report.preview)) == ("a/b c", 7, 5)
    assert json.loads(report.preview[0]).keys() == {"message_id_", *payload}
    with temporary_settings(spark, LITERAL_NAME_CONF):
        rows = (
            VersionedTable(spark, report.location)
            .read()
            .orderBy("message_id_")
            .collect()
        )
    first_row = rows[0].asDict()
    assert first_row | {"a.b `c`": first_row["a.b `c`"].toPython()} == {
        "message_id_": 1,
        **payload,
    }
    assert list(rows[-1]) == [7, *[None] * len(payload)]


def test_onboards_wide_empty_and_normal_topics_together(spark, site):
    wide_payloads = [
        {"kind": "k"} | {f"id{n}_{m}": m for m in range(60_000)} for n in range(2)
    ]
    topics = {
        "wide": wide_payloads,
        "empty": ["{}", "{}"],
        "junk": ["{"],
        "normal": [{"a": 1}],
    }
    for n, (topic, payloads) in enumerate(topics.items()):
        site.add("topic_messages", messages(topic, payloads, 10 * n))
    assert (
        onboard_topics(site.source, site.path("out"), max_columns=2).count() == 120_002
    )

    report = {
        row.topic: row
        for row in VersionedTable(spark, site.path("out/report")).read().collect()
    }
    tables = {
        topic: VersionedTable(spark, row.location).read()
        for topic, row in report.items()
    }
    expected_counts = {"wide": 2, "empty": 2, "junk": 0, "normal": 1}
    assert {topic: row.row_count for topic, row in report.items()} == expected_counts
    assert_rows_equal(tables["empty"], [(10,), (11,)])
    assert_rows_equal(tables["normal"], [(30, 1)])
    overflow_exprs = "size(other_fields)", "int(other_fields['id1_7'])"
    assert_rows_equal(
        tables["wide"].selectExpr("kind", "id0_0", *overflow_exprs),
        [("k", 0, 59_999, None), ("k", None, 60_000, 7)],
    )


def test_topic_landing_applies_declared_schema_and_allows_new_columns(site):
    def run_landing(schema: str, payloads: list, first_id: int):
        site.add("topic_messages", messages("app.events", payloads, first_id))
        return site.job(TopicLandingJob, topic="app.events", fields=schema).run()

    event = {"_id": "a", "batch": 2, "tags": [1, "x"], "late": True}
    schema = "_id string, batch double, tags array<int>"
    run_landing(schema, [event, {"batch": "2"}, "[]"], 1)
    job = run_landing(f"{schema}, late boolean", [event], 4)
    assert_rows_equal(
        job.read("rows"),
        [
            (1, at(1), "a", 2.0, [1, None], None),
            (2, at(2), None, None, None, None),
            (4, at(4), "a", 2.0, [1, None], True),
        ],
    )
    assert_rows_equal(
        job.read("quarantine").select("message_id", "payload"), [(3, "[]")]
    )
    assert (
        site.source.topic("app.events", fields="late boolean").filter("late").count()
        == 2
    )


STAFF_TABLE_SPEC = "staff(site int, badge string, salary decimal(8,2)) key(site, badge)"
# CDC records per batch: (log sequence number, operation, site, badge, salary).
STAFF_CHANGES = [
    [(1, "insert", 1, "a", 10), (2, "insert", 1, "A", 20), (5, "delete", 2, "a", 30)],
    [
        (6, "update", 1, "a", None),
        (4, "update", 2, "a", 31),
        (7, "insert", None, "b", 1),
    ],
    [(1, "insert", 1, "a", 10), (8, "insert", 1, "a ", 40)],
]


@pytest.mark.parametrize("as_events", [False, True])
def test_table_mirror_supports_composite_key_with_string_column(spark, site, as_events):
    source = Source(spark, site.input, change_topics=["events"] * as_events)
    cdc_schema = "seq long, op string, site int, badge string, salary int"
    for changes in STAFF_CHANGES:
        if as_events:
            events = [
                {
                    "op": {"insert": "c"}.get(op, op[0]),
                    "after": dict(zip(("site", "badge", "salary"), row)),
                    "source": {"table": table, "lsn": seq, "ts_ms": 0},
                }
                for seq, op, *row in changes
                for table in ("staff", "other")
            ]
            site.add("topic_messages", messages("events", events))
        else:
            changes_df = spark.createDataFrame(changes, cdc_schema).selectExpr(
                "* EXCEPT (salary)",
                "salary::decimal(8,2)",
                "explode(array('staff', 'other')) AS table_name",
            )
            changes_df.write.mode("append").parquet(f"{site.input}/db_changes.parquet")
        job = TableMirrorJob(
            source, site.path("out"), site.path("cp"), declarations=[STAFF_TABLE_SPEC]
        ).run()
    assert_rows_equal(
        job.read("staff"), [(1, "A", 20, 2), (1, "a ", 40, 8), (1, "a", None, 6)]
    )
    assert_rows_equal(job.read("set_aside").select("table_name", "seq"), [("staff", 7)])


@pytest.mark.parametrize(
    "text", ["t(a int)", "t(a int) key(b)", "t(a int, seq int) key(a)"]
)
def test_rejects_invalid_table_declaration(spark, text):
    with pytest.raises(ValueError):
        TableDeclaration.parse(text)
