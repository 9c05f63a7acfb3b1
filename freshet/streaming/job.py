"""Base classes for streaming jobs.

Spark cannot run exact distinct counts, ranks, outer joins or updates to earlier output as native
streaming operators. A job therefore reads all its inputs in one query and updates its stored
tables in `foreachBatch`. After every batch, each table equals its batch view of all input so far;
late data is never dropped.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from freshet.filesystem import Folder
from freshet.functions.time import to_utc
from freshet.operators.changes import compute_change_feed
from freshet.session import is_local_mode, new_scratch_folder, temporary_settings
from freshet.sinks.folders import (
    AppendTable,
    KeyedTable,
    MirrorTable,
    drop_internal_columns,
)
from freshet.sinks.outbox import Outbox
from freshet.sources.inputs import Input, prune_for_inputs
from freshet.sources.messages import accepted_records, rejected, parse_and_validate
from freshet.sources.schemas import DATABASE_TABLES, topic_schemas
from freshet.sources.source import Source
from freshet.streaming.batch import Batch
from freshet.streaming.scope import Scope

Frames = dict[str, DataFrame]

# Batches are cached only briefly, so compression would cost more than the original read.
STREAM_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
# Defaults that the session can override. RocksDB keeps state on disk so it is not limited by
# executor heap size, and changelog checkpointing uploads only each batch's state changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, Spark's default checkpoint file manager spawns several processes per rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


@dataclass
class Job(ABC):
    """A job that reads `source`, stores tables under `output` and tracks progress in `checkpoint`.

    Subclasses declare their `inputs` and tables, and implement `update` to process each batch.
    Restarting a job with the same three locations resumes where it stopped.
    """

    source: Source
    output: str
    checkpoint: str

    inputs: ClassVar[Mapping[str, Input]] = {}
    append_tables: ClassVar[Sequence[str]] = ()
    keyed_tables: ClassVar[Mapping[str, Sequence[str]]] = {}
    mirrors: ClassVar[Sequence[str]] = ()
    outboxes: ClassVar[Sequence[str]] = ()
    # Sort columns per table, matching the lookup keys of later batches; see `Batch`.
    sorted_by: ClassVar[Mapping[str, Sequence[str]]] = {}
    output_mode: ClassVar[str] = "update"
    # Rescanning a batch's files a few times is cheaper than caching, but decoding twice is not.
    caches_input: ClassVar[bool] = False

    @abstractmethod
    def update(self, batch: Batch) -> None:
        """Update every table with one batch of input."""

    @classmethod
    def backfill(cls, spark: SparkSession, folder: str, **options: object) -> Self:
        """Process all of `folder`, using new output and checkpoint locations on shared storage."""
        temp_dir = new_scratch_folder(spark, cls.__name__)
        job = cls(
            Source(spark, folder),
            f"{temp_dir}/output",
            f"{temp_dir}/checkpoint",
            **options,
        )
        return job.run()

    @classmethod
    def table_names(cls) -> list[str]:
        return [*cls.append_tables, *cls.keyed_tables, *cls.mirrors, *cls.outboxes]

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    @cached_property
    def tables(self) -> dict[str, AppendTable | KeyedTable]:
        spark, root = self.spark, self.output
        tables = {
            name: AppendTable(spark, f"{root}/{name}") for name in self.append_tables
        }
        for name, keys in self.keyed_tables.items():
            tables[name] = KeyedTable(spark, f"{root}/{name}", keys)
        for name in self.mirrors:
            tables[name] = MirrorTable(
                spark, f"{root}/{name}", DATABASE_TABLES[name][:1]
            )
        return tables | {
            name: Outbox(spark, f"{root}/{name}") for name in self.outboxes
        }

    def run(self) -> Self:
        """Process all available input, then stop."""
        self.start().awaitTermination()
        return self

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query; with a trigger interval such as `"30 seconds"`, it keeps running."""
        streams = self._streams(self.source.streaming())
        stream_columns = {name: stream.columns for name, stream in streams.items()}
        trigger = {"processingTime": every} if every else {"availableNow": True}
        has_local_checkpoint = (
            Folder(self.spark, self.checkpoint).uri().startswith("file:")
        )
        is_local = has_local_checkpoint and is_local_mode(self.spark)
        state_settings = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_DEFAULTS.items()
        }
        settings = (
            STREAM_SETTINGS | state_settings | (LOCAL_DISK_SETTINGS if is_local else {})
        )
        with temporary_settings(self.spark, settings):
            return (
                _multiplex(streams)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(
                    lambda df, batch_id: self._process(df, batch_id, stream_columns)
                )
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last complete batch, without its `_`-prefixed internal columns.

        A batch is complete once all tables are written, so they always reflect the same input.
        """
        return drop_internal_columns(self.tables[name].read(self.last_complete_batch()))

    def changes(
        self, name: str, after: int, through: int, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return a table's change feed from batch `after` (exclusive) to `through` (inclusive).

        Consumers start with `after=-1` and resume from the last batch they read. If `keys`
        identify the rows, a changed row is an update; otherwise it is a delete and an insert.
        """
        table = self.tables[name]
        scope = Scope(
            table.keys_written(after, through)
            if isinstance(table, KeyedTable)
            else None
        )
        new_df = drop_internal_columns(table.read(through, scope))
        old_df = (
            drop_internal_columns(table.read(after, scope))
            if after >= 0
            else new_df.limit(0)
        )
        return compute_change_feed(old_df, new_df, keys)

    def activity(self) -> DataFrame:
        """Return `rows_written` per `table_name` and complete `batch`, including quarantined rows."""
        last_batch_id = self.last_complete_batch()
        written_dfs = (
            table.all_written(last_batch_id).select(
                lit(name).alias("table_name"), "batch"
            )
            for name, table in self.tables.items()
        )
        empty_df = self.spark.sql("SELECT '' AS table_name, 0 AS batch LIMIT 0")
        return (
            reduce(DataFrame.union, written_dfs, empty_df)
            .groupBy("table_name", "batch")
            .agg(F.count("*").alias("rows_written"))
        )

    def register_views(self) -> None:
        """Register temporary views for each table and `activity`, as of the last complete batch."""
        self.activity().createOrReplaceTempView("activity")
        batch_id = self.last_complete_batch()
        for name, table in self.tables.items():
            drop_internal_columns(table.read(batch_id)).createOrReplaceTempView(name)

    def last_complete_batch(self) -> int:
        return max(map(int, self._complete_batches.names()), default=-1)

    @cached_property
    def _complete_batches(self) -> Folder:
        return Folder(self.spark, f"{self.output}/_complete")

    def _streams(self, source: Source) -> Frames:
        """Return one stream per raw table, shared by all inputs that read from it."""
        table_inputs = defaultdict(list)
        for spec in self.inputs.values():
            table_inputs[spec.table].append(spec)
        return {
            table: prune_for_inputs(source.table(table), specs)
            for table, specs in table_inputs.items()
        }

    def _inputs(self, batch_dfs: Frames) -> Frames:
        """Build the inputs for `update` from the new rows of each stream in `_streams`."""
        return {
            name: spec.pick(batch_dfs[spec.table]) for name, spec in self.inputs.items()
        }

    def _process(
        self, df: DataFrame, batch_id: int, stream_columns: Mapping[str, Sequence[str]]
    ) -> None:
        self._claim_output()
        try:
            if self.caches_input or self.source.decoded_tables:
                # count() also evaluates every partition, which stateful streams need even on replay.
                df.persist().count()
            inputs = self._inputs(_demultiplex(df, stream_columns))
            with Batch(
                self.spark, batch_id, inputs, self.tables, self.sorted_by
            ) as batch:
                self.update(batch)
        finally:
            df.unpersist()
        self._complete_batches.write_once(str(batch_id))

    def _claim_output(self) -> None:
        """Reject output written with another checkpoint, whose batch IDs refer to different input."""
        query_metadata = Folder(self.spark, self.checkpoint).read_text("metadata")
        if (
            self._complete_batches.write_once("_query", query_metadata)
            != query_metadata
        ):
            raise ValueError(
                f"{self.output} was not written with checkpoint {self.checkpoint}"
            )


@dataclass(kw_only=True)
class TopicJob(Job):
    """A job that consumes JSON `topics` from the earliest message or from ingestion time `since`.

    Each batch exposes a topic's parsed records under the topic name. Messages that are not JSON
    objects, or are missing any of the `required_fields`, go to the `rejected` input.
    """

    since: datetime | None = None

    topics: ClassVar[Sequence[str]]
    required_fields: ClassVar[Sequence[str]] = ()
    caches_input = True

    @property
    def schemas(self) -> dict[str, StructType]:
        """The schema of each topic."""
        return topic_schemas(*self.topics)

    def _streams(self, source: Source) -> Frames:
        if not self.topics:
            return super()._streams(source)
        messages_df = source.messages(*self.topics, since=self.since)
        parsed_df = parse_and_validate(messages_df, self.schemas, self.required_fields)
        return super()._streams(source) | {"messages": parsed_df}

    def _inputs(self, batch_dfs: Frames) -> Frames:
        if not self.topics:
            return super()._inputs(batch_dfs)
        parsed_df = batch_dfs["messages"]
        topic_dfs = {
            self._input_name(topic): accepted_records(parsed_df, topic, schema)
            for topic, schema in self.schemas.items()
        }
        return (
            super()._inputs(batch_dfs) | topic_dfs | {"rejected": rejected(parsed_df)}
        )

    def _input_name(self, topic: str) -> str:
        return topic


@dataclass(kw_only=True)
class ClockedJob(Job):
    """A job whose results also depend on the logical time `as_of`; it never reads the wall clock.

    Each clock update is written as a file in a dedicated stream, so changing the clock triggers a
    batch even if no data has arrived.
    """

    as_of: datetime

    def set_clock(self, as_of: datetime) -> None:
        """Set the logical time. Can be called while the job is running."""
        self.as_of = to_utc(as_of)
        clock_log = Folder(self.spark, f"{self.checkpoint}/clock/settings")
        count = len(clock_log.names())
        timestamp = self.as_of.isoformat()
        if not count or clock_log.read_text(str(count - 1)) != timestamp:
            clock_log.write_once(str(count), timestamp)

    def clock(self, batch: Batch) -> tuple[datetime, datetime]:
        """Return the previous and current batch's logical times; replays reuse the recorded time."""
        batch_times = Folder(self.spark, f"{self.checkpoint}/clock/batches")
        current = batch_times.write_once(str(batch.number), self.as_of.isoformat())
        previous = (
            current if batch.is_first else batch_times.read_text(str(batch.number - 1))
        )
        return datetime.fromisoformat(previous), datetime.fromisoformat(current)

    def _streams(self, source: Source) -> Frames:
        self.set_clock(self.as_of)
        clock_df = self.spark.readStream.text(f"{self.checkpoint}/clock/settings")
        return super()._streams(source) | {"clock": clock_df.select()}


def _multiplex(streams: Frames) -> DataFrame:
    """Tag and union streams so that they share one checkpoint; `_demultiplex` is the inverse."""
    tagged_dfs = (
        stream.toDF(*(f"{name}__{column}" for column in stream.columns)).withColumn(
            "_stream", lit(name)
        )
        for name, stream in streams.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def _demultiplex(df: DataFrame, stream_columns: Mapping[str, Sequence[str]]) -> Frames:
    return {
        name: df.filter(col("_stream") == name).selectExpr(
            *(f"`{name}__{column}` AS `{column}`" for column in columns)
        )
        for name, columns in stream_columns.items()
    }
