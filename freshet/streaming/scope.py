"""Restrict reads of stored data to the keys affected by a batch."""

from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import batched
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    octet_length,
    to_date,
    unix_date,
    when,
    width_bucket,
    zeroifnull,
)

from freshet.functions.json import quoted
from freshet.operators.joins import null_safe_semi_join

# Maximum number of values pushed down in IN predicates, so that scans read only matching pages.
LISTED_VALUES = 600
# Maximum number of range predicates used for larger key sets.
SEPARATE_RANGES = 64
# Maximum number of per-day ranges. Above this, consecutive days are merged into one range.
SEPARATE_DAYS = 32
# Broadcast key sets up to this size to filter stored rows without a shuffle.
BROADCAST_BYTES = 32 * 2**20

# Parquet predicate pushdown would turn a longer IN list into a min/max range.
_VALUES_PER_LIST = 10
_TIMES = ("timestamp", "timestamp_ntz")
_INTEGERS = ("bigint", "int")
_ORDERED = (*_TIMES, "date", *_INTEGERS, "string")


class Scope:
    """A set of keys, given as distinct rows. Matches every row if `keys` is None."""

    def __init__(self, keys: DataFrame | None = None):
        self.keys = keys

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to the keys in this scope, using null-safe equality."""
        if self.keys is None:
            return rows
        predicate, size = self._outline
        keys_df = broadcast(self.keys) if size <= BROADCAST_BYTES else self.keys
        return null_safe_semi_join(rows.filter(predicate), keys_df)

    def depends_only_on(self, columns: tuple[str, ...]) -> bool:
        """Return whether `columns` includes all of this scope's key columns."""
        return self.keys is None or set(self.keys.columns) <= set(columns)

    @cached_property
    def _ordered_keys(self) -> dict[str, str]:
        return {quoted(key): kind for key, kind in self.keys.dtypes if kind in _ORDERED}

    @cached_property
    def _outline(self) -> tuple[str, int]:
        """A data-skipping predicate that matches all keys, and their estimated size in bytes."""
        size = reduce(
            add, (_estimate_key_bytes(*column) for column in self.keys.dtypes)
        )
        return self._listing(size) or self._ranges(size)

    def _listing(self, size: Column) -> tuple[str, int] | None:
        """Return an IN-list predicate and the total key size, or None if there are too many keys."""
        max_rows = LISTED_VALUES // max(len(self._ordered_keys), 1)
        literals = (
            _sql_literal(col(key), kind) for key, kind in self._ordered_keys.items()
        )
        rows = self.keys.select(size, *literals).take(max_rows + 1)
        if len(rows) > max_rows:
            return None
        if not rows:
            return "false", 0
        sizes, *columns = zip(*rows)
        return " AND ".join(
            ["true", *map(_in_predicate, self._ordered_keys, columns)]
        ), sum(sizes)

    def _ranges(self, size: Column) -> tuple[str, int]:
        """Build range predicates per group of keys, so an outlier does not force a wide scan."""
        predicate = concat_ws(
            " AND ", lit("true"), *map(_range, self._ordered_keys.items())
        )
        aggregations = F.sum(size).alias("size"), predicate.alias("within")
        for group_by, max_groups in self._groupings():
            ranges = (
                self.keys.groupBy(*group_by).agg(*aggregations).take(max_groups + 1)
            )
            if len(ranges) <= max_groups:
                break
        return " OR ".join(row.within for row in ranges), sum(
            row.size for row in ranges
        )

    def _groupings(self) -> Iterator[tuple[list[Column], int]]:
        """Yield candidate groupings of the keys, each with its maximum number of groups.

        In order: by day, by consecutive days, by equal-width day or integer bucket, then ungrouped.
        """
        key_types = self._ordered_keys.items()
        days = [unix_date(to_date(key)) for key, kind in key_types if kind in _TIMES]
        numeric_keys = days + [col(key) for key, kind in key_types if kind in _INTEGERS]
        if days:
            yield days[:1], SEPARATE_DAYS
            day_rows = self.keys.select(days[0]).distinct().take(SEPARATE_RANGES + 1)
            if len(day_rows) <= SEPARATE_RANGES:
                yield [
                    _day_range_index(days[0], {row[0] for row in day_rows} - {None})
                ], SEPARATE_RANGES
        if numeric_keys:
            bucket_key = numeric_keys[0].cast("double")
            bounds = map(
                lit, self.keys.agg(F.min(bucket_key), F.max(bucket_key)).first()
            )
            # The maximum value and null each get an extra bucket.
            yield [
                width_bucket(bucket_key, *bounds, SEPARATE_RANGES - 2)
            ], SEPARATE_RANGES
        yield [], 1


EVERYTHING = Scope()


def _estimate_key_bytes(key: str, kind: str) -> Column:
    return zeroifnull(octet_length(quoted(key))) + 8 if kind == "string" else lit(8)


def _day_range_index(day: Column, days: set[int]) -> Column:
    """Return the index of the range of consecutive `days` containing `day`, or null if it is null."""
    return reduce(
        add, ((day >= start).cast("int") for start in days if start - 1 not in days)
    )


def _sql_literal(value: Column, kind: str) -> Column:
    """Render `value` as a SQL literal, hex-encoded to avoid escaping."""
    hex_value = F.hex(value.cast("string"))
    return concat(lit("cast(string(X'"), hex_value, lit(f"') AS {kind})"))


def _in_predicate(key: str, literals: tuple[str | None, ...]) -> str:
    chunks = batched(sorted(filter(None, set(literals))), _VALUES_PER_LIST)
    predicates = [f"{key} IN ({', '.join(values)})" for values in chunks]
    return f"({' OR '.join(predicates + [f'{key} IS NULL'] * (None in literals))})"


def _range(column: tuple[str, str]) -> Column:
    """Aggregate a key column into a SQL min/max predicate that also matches null if present."""
    key, kind = column
    low, high = (_sql_literal(agg_func(key), kind) for agg_func in (F.min, F.max))
    range_predicate = concat(lit(f"{key} BETWEEN "), low, lit(" AND "), high)
    null_predicate = when(bool_or(isnull(key)), f"{key} IS NULL")
    return concat(
        lit("("), concat_ws(" OR ", range_predicate, null_predicate), lit(")")
    )
