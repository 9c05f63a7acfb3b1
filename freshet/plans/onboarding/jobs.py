"""Ingestion jobs for topics and database tables that have no built-in schema."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.types import StructType

from freshet.plans.onboarding import views
from freshet.plans.onboarding.declarations import TableDeclaration, merge_columns
from freshet.session import new_scratch_folder, temporary_settings
from freshet.sinks.folders import AppendTable, MirrorTable, VersionedTable
from freshet.sources.inference import infer_fields
from freshet.sources.source import Source
from freshet.streaming.batch import Batch
from freshet.streaming.job import Frames, Job, TopicJob

# Topics may use dynamic field names, such as IDs, so only the most frequent fields become columns.
MAX_COLUMNS = 500
CONCURRENT_LOADS = 8

# Field names come from the data, so make them case-sensitive and disable `${...}` substitution.
LITERAL_NAME_CONF = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variable.substitute": "false",
}

_SCHEMA_BATCH_SIZE = 256
_REPORT_SCHEMA = (
    "topic string, location string, row_count bigint, preview array<string>"
)


def onboard_topics(
    source: Source,
    output_path: str,
    topics: Sequence[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Infer schemas for `topics` (default: all), load a typed table for each and return the fields.

    Writes `fields`, `tables` and a `report` of each table's location, row count and preview under
    `output_path`. Every topic gets a table, even if it has no fields or JSON objects. Fields beyond
    a topic's `max_columns` most frequent are stored in the `other_fields` map column.
    """
    spark = source.spark
    # Stage messages in one pass, partitioned by topic hash, so each load scans a single partition.
    staging_path = new_scratch_folder(spark, "topics")
    messages = source.messages(*topics)
    hashed = messages.select(
        "message_id", "topic", "payload", xxhash64("topic").alias("folder")
    )
    hashed.write.partitionBy("folder").parquet(staging_path)
    staged = spark.read.schema(hashed.schema).parquet(staging_path)
    fields = VersionedTable(spark, f"{output_path}/fields").write(infer_fields(staged))

    def load_topic(schema: Row) -> tuple:
        topic = lit(schema.topic)
        observation = Observation()
        topic_df = staged.filter(
            (col("folder") == xxhash64(topic)) & (col("topic") == topic)
        )
        typed_df = views.build_typed_table(topic_df, schema.kinds, schema.has_more)
        location = f"{output_path}/tables/{quote(schema.topic, safe='')}.table"
        table = VersionedTable(spark, location).write(
            typed_df.observe(observation, count("*").alias("n"))
        )
        preview = [row.json for row in views.preview(table).collect()]
        return schema.topic, location, observation.get["n"], preview

    schemas = views.table_schemas(staged, fields, max_columns).toLocalIterator()
    report = []
    with temporary_settings(spark, LITERAL_NAME_CONF), ThreadPoolExecutor(
        CONCURRENT_LOADS
    ) as pool:
        for schema_batch in batched(schemas, _SCHEMA_BATCH_SIZE):
            futures = [
                pool.submit(inheritable_thread_target(spark)(load_topic), schema)
                for schema in schema_batch
            ]
            report += [future.result() for future in futures]
    VersionedTable(spark, f"{output_path}/report").write(
        spark.createDataFrame(report, _REPORT_SCHEMA)
    )
    return fields


@dataclass(kw_only=True)
class TopicLandingJob(TopicJob):
    """Ingest a JSON `topic` into the typed table `rows`, quarantining messages that fail to parse.

    `fields` is a DDL schema, such as `"id bigint, ts timestamp, tags array<string>"`. Fields added
    on a later run are null in previously ingested rows.
    """

    topic: str
    fields: str

    append_tables = ("rows", "quarantine")

    @property
    def topics(self) -> tuple[str]:
        return (self.topic,)

    @property
    def schemas(self) -> dict[str, StructType]:
        schema = StructType.fromDDL(self.fields)
        if {"message_id", "ingested_at"} & set(map(str.lower, schema.names)):
            raise ValueError(
                "The columns message_id and ingested_at come from the broker"
            )
        return {self.topic: schema}

    def update(self, batch: Batch) -> None:
        batch.append("rows", batch["rows"])
        batch.append("quarantine", batch["rejected"])

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last complete batch, including declared `_`-prefixed columns."""
        return self.tables[name].read(self.last_complete_batch())

    def _input_name(self, topic: str) -> str:
        return "rows"


@dataclass(kw_only=True)
class TableMirrorJob(Job):
    """Mirror database tables from a single CDC log using user-supplied schemas and primary keys.

    Each declaration, such as `"staff(site int, badge string, name string) key(site, badge)"`,
    creates a table of that name, which includes the `seq` of each row's latest change. Changes
    with a null key column are quarantined in `set_aside`.
    """

    declarations: Sequence[str]

    append_tables = ("set_aside",)

    @cached_property
    def declared(self) -> list[TableDeclaration]:
        parsed = [TableDeclaration.parse(text) for text in self.declarations]
        if len({"set_aside", *(table.name for table in parsed)}) != len(parsed) + 1:
            raise ValueError("Every table must be declared once, and none as set_aside")
        return parsed

    @cached_property
    def tables(self) -> dict[str, AppendTable | MirrorTable]:
        spark, root = self.spark, self.output
        mirrors = {
            t.name: MirrorTable(spark, f"{root}/{t.name}", t.key) for t in self.declared
        }
        return mirrors | {"set_aside": AppendTable(spark, f"{root}/set_aside")}

    def update(self, batch: Batch) -> None:
        for table in self.declared:
            batch.keep_latest(table.name, table.keyed_changes(batch["changes"]), "seq")
        null_key_changes = (
            table.keyless_changes(batch["changes"]) for table in self.declared
        )
        batch.append("set_aside", reduce(DataFrame.union, null_key_changes))

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last complete batch, including declared `_`-prefixed columns."""
        return self.tables[name].read(self.last_complete_batch())

    def _streams(self, source: Source) -> Frames:
        table_names = [table.name for table in self.declared]
        return {"changes": source.change_log(table_names, merge_columns(self.declared))}

    def _inputs(self, frames: Frames) -> Frames:
        return frames
