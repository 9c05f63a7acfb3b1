"""Outbox sink for publishing rows as JSON messages.

Jobs write their messages to an outbox folder exactly once. `relay` forwards an outbox to a broker
or any other streaming sink, so a slow or unavailable consumer never blocks a job.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, struct
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from freshet.functions.json import to_json_message
from freshet.sinks.folders import AppendTable


class Outbox(AppendTable):
    """An append-only folder of text files with one JSON object per line."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "text")

    def append(self, batch: int, rows: DataFrame, order: Sequence[str] = ()) -> None:
        super().append(
            batch, rows.select(to_json_message(struct("*")).alias("value")), order
        )


def decode_outbox_messages(messages: DataFrame, schema: StructType | str) -> DataFrame:
    """Deserialize JSON outbox messages into rows with the given schema."""
    return messages.select(inline(array(from_json("value", schema))))


def relay(
    spark: SparkSession,
    outbox_path: str,
    checkpoint_path: str,
    sink_format: str,
    options: Mapping[str, str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream outbox messages to a sink in a `value` column, as the `kafka` format expects.

    The query polls every `trigger_interval`. If omitted, it processes all available messages
    and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        spark.readStream.text(outbox_path, recursiveFileLookup=True)
        .writeStream.format(sink_format)
        .options(checkpointLocation=checkpoint_path, **options)
        .trigger(**trigger)
        .start()
    )
