"""A single entry point for reading inputs in batch or streaming mode."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from freshet.filesystem import Folder, escape_glob
from freshet.functions.time import timestamp_literal
from freshet.operators.changes import materialize_change_log
from freshet.operators.skew import repartition_if_few_splits
from freshet.session import materialize, prepare_session
from freshet.sources import inputs
from freshet.sources.change_events import change_log
from freshet.sources.kafka import Broker, records_to_messages
from freshet.sources.messages import accepted_records, parse_and_validate
from freshet.sources.schemas import (
    CHANGE_HEADER_SCHEMA,
    DATABASE_TABLES,
    TABLE_SCHEMAS,
    TOPIC_SCHEMAS,
    topic_schemas,
)

# Backlog micro-batches scale with cluster size, since each is held on the cluster while it runs.
BATCH_BYTES_PER_CORE = 512 * 2**20


@dataclass
class Source:
    """Reader for the inputs under `folder`, each a Parquet file or folder named `<table>.parquet`.

    If `broker` is set, topics are read from Kafka instead of the `topic_messages` archive. Raw
    tables in `from_topics` are decoded from JSON topics of the same name instead of from files.
    If `change_topics` is set, the change log is decoded from the Debezium events in those topics.
    `stream_options` are passed to Spark's file stream source and replace the default batch limit.
    Creating a source applies the library's required settings to the session.
    """

    spark: SparkSession
    folder: str
    broker: Broker | None = None
    from_topics: Sequence[str] = ()
    change_topics: Sequence[str] = ()
    stream_options: Mapping[str, str] = field(default_factory=dict)
    is_streaming: bool = False

    def __post_init__(self) -> None:
        prepare_session(self.spark)

    @property
    def decoded_tables(self) -> set[str]:
        """Names of the raw tables that are decoded from messages."""
        return {*self.from_topics, *(["db_changes"] if self.change_topics else [])}

    def streaming(self) -> "Source":
        """Return a streaming copy of this source that picks up new files as they arrive."""
        return replace(self, is_streaming=True)

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        if name == "db_changes" and self.change_topics:
            return change_log(self.messages(*self.change_topics))
        return self._raw(name, TABLE_SCHEMAS[name])

    def change_log(self, tables: Sequence[str], columns_ddl: str) -> DataFrame:
        """Read the change log of arbitrary database `tables`, with the columns in `columns_ddl`."""
        schema_ddl = f"{CHANGE_HEADER_SCHEMA}, {columns_ddl}"
        if self.change_topics:
            return change_log(
                self.messages(*self.change_topics), dict.fromkeys(tables), schema_ddl
            )
        return self._raw("db_changes", schema_ddl).filter(
            col("table_name").isin(*tables)
        )

    def feed(self, table: str, *feed_names: str) -> DataFrame:
        """Read the given feeds from `table`, including the `feed` column if there are several."""
        return inputs.feed(table, *feed_names).pick(self.table(table))

    def changes(self, table: str) -> DataFrame:
        """Read one table's change log, renaming `row_id` to its primary key name."""
        return inputs.changes(table).pick(self.table("db_changes"))

    def current(self, table: str) -> DataFrame:
        """Return the current state of a database table by applying its change log."""
        return materialize_change_log(self.changes(table), [DATABASE_TABLES[table][0]])

    def messages(
        self, *topics: str, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read messages from `topics` (all if empty) ingested in the interval `[since, until)`."""
        if self.broker:
            reader = self.spark.readStream if self.is_streaming else self.spark.read
            min_partitions = self.spark.sparkContext.defaultParallelism
            options = self.broker.read_options(topics, since, min_partitions)
            messages = records_to_messages(
                reader.format("kafka").options(**options).load()
            )
        else:
            messages = self.table("topic_messages")
        if topics:
            messages = messages.filter(col("topic").isin(*topics))
        if since:
            messages = messages.filter(col("ingested_at") >= timestamp_literal(since))
        if until:
            messages = messages.filter(col("ingested_at") < timestamp_literal(until))
        if self.broker:
            return messages
        return repartition_if_few_splits(
            messages, replace(self, is_streaming=False).table("topic_messages")
        )

    def topic(
        self,
        name: str,
        since: datetime | None = None,
        until: datetime | None = None,
        fields: str | None = None,
    ) -> DataFrame:
        """Read a JSON topic as typed rows. `fields` sets a custom DDL schema, e.g. `"id int"`."""
        schemas = {name: StructType.fromDDL(fields)} if fields else topic_schemas(name)
        parsed_df = parse_and_validate(
            self.messages(name, since=since, until=until), schemas
        )
        return accepted_records(parsed_df, name, schemas[name])

    def topics(self, *names: str) -> list[DataFrame]:
        """Read multiple JSON topics as typed rows in one pass over the messages. Batch only."""
        schemas = topic_schemas(*names)
        parsed_df = materialize(parse_and_validate(self.messages(*names), schemas))
        return [accepted_records(parsed_df, name, schemas[name]) for name in names]

    def view(self, name: str) -> DataFrame:
        """Read an input by its SQL view name.

        Raw tables, decoded topics and current-state database tables use their own names. Feeds are
        named `<table>_<feed>`, e.g. `market_feed_tick`.
        """
        if name in TOPIC_SCHEMAS:
            return self.topic(name)
        if name in DATABASE_TABLES:
            return self.current(name)
        spec = inputs.named_inputs()[name]
        return spec.pick(self.table(spec.table))

    def register_views(self) -> None:
        """Register a temporary view for each input whose raw table exists."""
        files = Folder(self.spark, str(self.folder)).names()
        available_tables = {
            name for name in TABLE_SCHEMAS if f"{name}.parquet" in files
        } | self.decoded_tables
        view_names = [
            name
            for name, spec in inputs.named_inputs().items()
            if spec.table in available_tables
        ]
        if "topic_messages" in available_tables or self.broker:
            view_names += TOPIC_SCHEMAS
        for name in view_names:
            self.view(name).createOrReplaceTempView(name)

    def _raw(self, name: str, schema_ddl: str) -> DataFrame:
        if name in self.from_topics:
            schema = StructType.fromDDL(schema_ddl)
            parsed_df = parse_and_validate(self.messages(name), {name: schema})
            return accepted_records(parsed_df, name, schema).select(*schema.names)
        folder = escape_glob(str(self.folder).rstrip("/"))
        if not self.is_streaming:
            return self.spark.read.schema(schema_ddl).parquet(
                f"{folder}/{name}.parquet"
            )
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        options = self.stream_options or {"maxBytesPerTrigger": batch_bytes}
        reader = self.spark.readStream.schema(schema_ddl).options(**options)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{folder}/{{{name}.parquet}}")
