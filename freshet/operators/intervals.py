"""Time interval joins for batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, unix_micros, when

from freshet.functions.numbers import floor_quotient
from freshet.functions.time import ZERO_DURATION, to_micros
from freshet.operators.joins import skew_join
from freshet.operators.products import MIN_TILE_SIZE, has_skewed_key, skew_aware_join

# Stream skew cannot be measured up front, so every key is salted into this many buckets per side.
STREAM_SALT_BUCKETS = 6


@dataclass(frozen=True)
class JoinInterval:
    """The interval `[time - before, time + after]`, expressed as a join key and a join condition.

    Time is divided into buckets as wide as the interval. A left row belongs to one bucket, and a
    right row is replicated to the buckets that can match it (at most two), so no pair is duplicated.
    """

    before: timedelta
    after: timedelta

    def __post_init__(self) -> None:
        if self.before + self.after < ZERO_DURATION:
            raise ValueError("The band ends before it starts")

    def bucket(self, left_time: str) -> Column:
        """Return the time bucket of a left row."""
        return self._number(unix_micros(left_time))

    def offered_buckets(self, right_time: str) -> Column:
        """Explode a right row into the buckets that may contain matching left rows."""
        return explode(sequence(*map(self._number, self._reached_from(right_time))))

    def holds(self, left_time: str, right_time: str) -> Column:
        """Return whether `right_time` falls within the interval around `left_time`."""
        return unix_micros(left_time).between(*self._reached_from(right_time))

    def best_partners(self, right_time: str, bucket_col: str) -> tuple[Column, Column]:
        """Aggregate a bucket to two right timestamps; a left row with any match matches one of them.

        This holds because each right row's match range covers the bucket's start or its end.
        """
        starts_in_bucket = self._number(self._reached_from(right_time)[0]) == col(
            bucket_col
        )
        time = col(right_time)
        return F.min(when(starts_in_bucket, time)), F.max(when(~starts_in_bucket, time))

    def _reached_from(self, right_time: str) -> tuple[Column, Column]:
        micros = unix_micros(right_time)
        return micros - to_micros(self.after), micros + to_micros(self.before)

    def _number(self, micros: Column) -> Column:
        return floor_quotient(micros, max(to_micros(self.before + self.after), 1))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    before: timedelta,
    after: timedelta = ZERO_DURATION,
    how: Literal["inner", "left"] = "inner",
    min_tile_size: int = MIN_TILE_SIZE,
) -> DataFrame:
    """Join on `keys` where `right_time` is in `[left_time - before, left_time + after]`.

    Adding a time bucket to the join key spreads hot keys across buckets and limits comparisons to
    rows close in time. A skewed bucket is further split into tiles. The two sides must not share
    column names other than `keys`. Null keys and timestamps never match.
    """
    interval = JoinInterval(before, after)
    join_keys = [*keys, "_bucket"]
    left_bucketed = left.withColumn("_bucket", interval.bucket(left_time))
    right_bucketed = right.withColumn("_bucket", interval.offered_buckets(right_time))
    in_interval = interval.holds(left_time, right_time)
    output_cols = [*left.columns, *right.drop(*keys).columns]
    if not has_skewed_key([left_bucketed, right_bucketed], join_keys, min_tile_size):
        return _join(left_bucketed, right_bucketed, join_keys, in_interval, how).select(
            *output_cols
        )

    matched = (
        skew_aware_join([left_bucketed, right_bucketed], join_keys, min_tile_size)
        .filter(in_interval)
        .select(*output_cols)
    )
    if how == "inner":
        return matched
    earliest, latest = interval.best_partners(right_time, "_bucket")
    candidates = right_bucketed.groupBy(*join_keys).agg(
        earliest.alias("_early"), latest.alias("_late")
    )
    has_match = interval.holds(left_time, "_early") | interval.holds(left_time, "_late")
    unmatched = skew_join(left_bucketed, candidates, join_keys, "left").filter(
        ~has_match.eqNullSafe(True)
    )
    return matched.unionByName(
        unmatched.select(*left.columns), allowMissingColumns=True
    )


def stream_interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    before: timedelta,
    after: timedelta = ZERO_DURATION,
    bands: int = STREAM_SALT_BUCKETS,
) -> DataFrame:
    """Run an inner `interval_join` on two streams. State is unbounded unless they have watermarks.

    Each row is hashed into one of `bands` salt buckets and replicated for each salt of the other
    side. This spreads a hot key across `bands` squared tiles, at `bands` times the state size.
    """
    interval = JoinInterval(before, after)

    def add_salt(
        df: DataFrame, bucket: Column, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            df.withColumn(salt_col, pmod(F.hash(*df.columns), lit(bands)))
            .withColumn("_bucket", bucket)
            .withColumn(other_salt_col, explode(sequence(lit(0), lit(bands - 1))))
        )

    left_salted = add_salt(left, interval.bucket(left_time), "_row", "_column")
    right_salted = add_salt(
        right, interval.offered_buckets(right_time), "_column", "_row"
    )
    # Express the interval as a time range condition that Spark can use to evict state.
    right_ts = col(right_time)
    in_interval = col(left_time).between(right_ts - lit(after), right_ts + lit(before))
    matched = _join(
        left_salted,
        right_salted,
        [*keys, "_bucket", "_row", "_column"],
        in_interval,
        "inner",
    )
    return matched.drop("_bucket", "_row", "_column")


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], condition: Column, how: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    return left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, condition], how
    ).drop(*aliases.values())
