"""Find the range of a time series to recompute when each row depends on the previous one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from freshet.functions.time import HOUR, shift_timestamp
from freshet.operators.joins import without
from freshet.operators.ranking import latest_per_key
from freshet.session import materialize
from freshet.streaming.batch import Batch
from freshet.streaming.scope import Scope

# Search this far back for the row preceding a change before falling back to the key's full history.
LOOKBACK = HOUR


class RecomputeRange:
    """The time range to recompute for each key in `changed_df`, starting at its earliest change."""

    def __init__(
        self, batch: Batch, changed_df: DataFrame, keys: Sequence[str], time_column: str
    ):
        self._batch = batch
        self._keys = list(keys)
        self._time = time_column
        self._starts = materialize(
            changed_df.groupBy(*keys).agg(F.min(time_column).alias("_start"))
        )
        earliest_micros = self._starts.agg(unix_micros(F.min("_start"))).first()[0]
        self._earliest = timestamp_micros(lit(earliest_micros).cast("bigint"))
        self.scope = Scope(self._starts.select(*keys))

    def onward(self, name: str) -> DataFrame:
        """Return the rows at or after each key's first change, with this batch's write applied."""
        event_time = col(self._time)
        recent_df = self._batch.read(name, self.scope).filter(
            event_time >= self._earliest
        )
        return (
            self._with_start(recent_df)
            .filter(event_time >= col("_start"))
            .drop("_start")
        )

    def preceding(self, name: str) -> DataFrame:
        """Return each key's last stored row before its first change, if any."""
        is_recent = col(self._time) >= shift_timestamp(self._earliest, -LOOKBACK)
        recent_df = materialize(
            self._last(self._batch.previous(name, self.scope).filter(is_recent))
        )
        missing_keys = self._batch.scope(
            self._keys, without(self._starts, recent_df.select(*self._keys))
        )
        return recent_df.unionByName(
            self._last(self._batch.previous(name, missing_keys))
        )

    def _last(self, df: DataFrame) -> DataFrame:
        earlier_df = self._with_start(df).filter(col(self._time) < col("_start"))
        return latest_per_key(earlier_df.drop("_start"), self._keys, self._time)

    def _with_start(self, df: DataFrame) -> DataFrame:
        """Add each key's `_start`, using a struct join key so that the join is null-safe."""
        join_key = struct(*self._keys).alias("_key")
        return (
            df.select(join_key, "*")
            .join(self._starts.select(join_key, "_start"), "_key")
            .drop("_key")
        )
