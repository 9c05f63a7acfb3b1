"""Tests for reading and writing topic messages. The malformed payloads are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import struct

from freshet import Source
from freshet.functions.json import to_json_message
from freshet.plans.visits.jobs import OnTimeVisitsJob
from freshet.sinks.outbox import Outbox, decode_outbox_messages, relay
from freshet.sources.kafka import Broker, records_to_messages
from freshet.sources.messages import accepted_records, rejected, parse_and_validate
from freshet.sources.schemas import topic_schemas
from tests.support import assert_rows_equal, at, messages, get_executed_plan


def test_every_message_is_accepted_or_rejected(site):
    payloads = [
        {"sensor_id": 1, "temperature": "warm"},
        {"temperature": 2},
        '{"sensor_id',
        None,
    ]
    site.add("topic_messages", messages("machine_sensors", payloads))
    schemas = topic_schemas("machine_sensors")
    validated_df = parse_and_validate(
        site.source.messages(*schemas), schemas, ["sensor_id"]
    )
    assert_rows_equal(
        accepted_records(validated_df, *schemas, *schemas.values()),
        [(1, at(1), 1, None, None)],
    )
    assert_rows_equal(
        rejected(validated_df).select("message_id", "payload", "problem"),
        [
            (2, '{"temperature": 2}', "no sensor_id"),
            (3, '{"sensor_id', "not a JSON object"),
            (4, None, "not a JSON object"),
        ],
    )


def test_ingestion_time_filter_is_pushed_down(site):
    site.add("topic_messages", messages("user_risk", [{"risk": n} for n in range(5)]))
    df = site.source.topic("user_risk", since=at(2), until=at(4))
    assert_rows_equal(df.select("message_id"), [(2,), (3,)])
    plan = get_executed_plan(df.filter("risk > 0"))
    assert "EqualTo(topic,user_risk)" in plan and "LessThan(ingested_at" in plan
    assert plan.count("Generate explode") == 1


@pytest.mark.parametrize(
    "table", ["db_changes", "book_records", "road_passages", "embeddings"]
)
def test_raw_table_round_trips_through_topic(spark, site, data_root, table):
    df = Source(spark, str(data_root / "sf0.001")).table(table)
    payloads = [
        payload for (payload,) in df.select(to_json_message(struct("*"))).collect()
    ]
    site.add("topic_messages", messages(table, [*payloads, "not json"]))
    assert_rows_equal(Source(spark, site.input, from_topics=[table]).table(table), df)


def test_quoted_amount_parses_as_null(spark, site):
    site.add(
        "topic_messages",
        messages("marketing_feed", [{"amount": "1.50"}, {"amount": 1.5}]),
    )
    events_df = Source(spark, site.input, from_topics=["marketing_feed"]).table(
        "marketing_feed"
    )
    assert_rows_equal(events_df.select("amount"), [(None,), (Decimal("1.50"),)])


def test_job_streams_raw_table_from_topic_with_ingestion_times(spark, site):
    visits = [
        {"page_id": 1, "action_time": action_time}
        for action_time in (at(), at(hours=-1))
    ]
    site.add("topic_messages", messages("site_visits", visits))
    source = Source(spark, site.input, from_topics=["site_visits"])
    job = OnTimeVisitsJob(source, site.path("output"), site.path("checkpoint")).run()
    assert_rows_equal(job.read("visit_counts"), [(1, at(), at(180), 1)])


def test_kafka_records_get_unique_increasing_message_ids(spark):
    records_df = spark.createDataFrame(
        [
            ("t", 0, 0, at(), b"{}"),
            ("t", 1, 0, at(), "é".encode()),
            ("t", 0, 1, at(1), None),
        ],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    first, other_partition, second = records_to_messages(records_df).collect()
    assert first.message_id < other_partition.message_id < second.message_id
    assert (other_partition.payload, second.payload, second.ingested_at) == (
        "é",
        None,
        at(1),
    )


def test_broker_reads_from_earliest_offset_or_timestamp():
    broker = Broker("broker.example:9092", {"minPartitions": "3"})
    assert broker.read_options(["a", "b"], None, tasks=8) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "minPartitions": "3",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
    }
    options = broker.read_options([], at(), tasks=8)
    assert (
        options["startingTimestamp"] == "1710234000000"
        and "subscribePattern" in options
    )


def test_outbox_relay_is_exactly_once_and_lossless(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 'two\nlines, "quoted" 文', at(0.000001)), (None, None, None)],
        "id bigint, text string, time timestamp",
    )
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    target_path = str(tmp_path / "target")
    for batch_id in (0, 1):
        outbox.append(batch_id, df)
        checkpoint_path = str(tmp_path / "progress")
        relay(
            spark, outbox.path, checkpoint_path, "parquet", {"path": target_path}
        ).awaitTermination()
    assert_rows_equal(
        decode_outbox_messages(spark.read.parquet(target_path), df.schema), df.union(df)
    )
