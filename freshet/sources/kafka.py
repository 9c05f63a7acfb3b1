"""Read Kafka topics as messages. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftleft

from freshet.functions.time import EPOCH, to_utc

PARTITION_BITS = 16


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings. `options` are passed to the connector and override defaults."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(
        self, topics: Sequence[str], since: datetime | None, tasks: int
    ) -> dict[str, str]:
        """Build options to read `topics` (all if empty) from `since` or the earliest offsets.

        Offsets are split into at least `tasks` ranges, so a hot partition is read in parallel.
        """
        options = {"kafka.bootstrap.servers": self.servers, "minPartitions": str(tasks)}
        if topics:
            options["subscribe"] = ",".join(topics)
        else:
            options["subscribePattern"] = "(?!__).*"
        if since is None:
            options["startingOffsets"] = "earliest"
        else:
            options["startingTimestamp"] = str(
                (to_utc(since) - EPOCH) // timedelta(milliseconds=1)
            )
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return options | dict(self.options)


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs are unique per topic and increase per partition."""
    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("message_id"),
        "topic",
        col("timestamp").alias("ingested_at"),
        col("value").cast("string").alias("payload"),
    )
