"""Micro-batch API for reading and incrementally updating a job's stored tables."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from freshet.operators.joins import without
from freshet.operators.ranking import SortOrder, latest_per_key, top_k_overall
from freshet.operators.windows import explode_periods
from freshet.session import materialize
from freshet.sinks.folders import AppendTable, KeyedTable
from freshet.streaming.scope import EVERYTHING, Scope

View = Callable[..., DataFrame]


class Batch:
    """One micro-batch's input, with access to the job's tables before and after the batch.

    Each table is written once per batch. Writes are asynchronous, so independent writes run
    concurrently; reading a table blocks until its write completes. Every operation starts from the
    previous batch's state, which makes replay after a failure idempotent.

    `sorted_by` sets the sort order of tables that later batches use for lookups. Tables that are
    merged with their existing rows default to being sorted by their keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        number: int,
        inputs: Mapping[str, DataFrame],
        tables: Mapping[str, AppendTable | KeyedTable],
        sorted_by: Mapping[str, Sequence[str]],
    ):
        self.number = number
        self._spark = spark
        self._inputs = inputs
        self._tables = tables
        self._sorted_by = sorted_by
        self._threads = ThreadPoolExecutor(max(len(tables), 1))
        self._writes: dict[str, Future] = {}
        self._stale: dict[str, Scope] = {}
        self._replaced: dict[str, DataFrame] = {}

    def __enter__(self) -> "Batch":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._threads.shutdown()
        if exc_type is None:
            for future in self._writes.values():
                future.result()

    @property
    def is_first(self) -> bool:
        return self.number == 0

    # New input

    def __getitem__(self, name: str) -> DataFrame:
        return self._inputs[name]

    # Stored tables

    def read(self, name: str, scope: Scope = EVERYTHING) -> DataFrame:
        """Return a table's rows in `scope`, with this batch's write applied."""
        return self._settled(name).read(self.number, scope)

    def previous(self, name: str, scope: Scope = EVERYTHING) -> DataFrame:
        """Return a table's rows in `scope` as of the previous batch."""
        if self.is_first:
            return self.written(name).limit(0)
        return self._tables[name].read(self.number - 1, scope)

    def written(self, name: str) -> DataFrame:
        """Return the rows that this batch added to a table."""
        return self._settled(name).written(self.number)

    def replaced(self, name: str) -> DataFrame:
        """Return the rows that this batch removed from a table."""
        if isinstance(self._settled(name), AppendTable) or self.is_first:
            return self.written(name).limit(0)
        if name not in self._replaced:
            self._replaced[name] = materialize(self.previous(name, self._stale[name]))
        return self._replaced[name]

    def revised(self, name: str) -> DataFrame:
        """Return the rows that this batch added to a table, excluding those rewritten unchanged."""
        added_df = self.written(name)
        return added_df if self.is_first else without(added_df, self.replaced(name))

    def delta(self, name: str) -> DataFrame:
        """Return a table's added rows with `weight` 1 and its removed rows with `weight` -1."""
        added_df = self.written(name).withColumn("weight", lit(1))
        if self.is_first:
            return added_df
        return added_df.unionByName(self.replaced(name).withColumn("weight", lit(-1)))

    # Affected keys

    def scope(self, keys: Sequence[str], *frames: DataFrame) -> Scope:
        """Return the distinct `keys` in `frames`. The first batch covers all keys without a scan."""
        if self.is_first:
            return EVERYTHING
        keys_df = reduce(DataFrame.unionByName, (df.select(*keys) for df in frames))
        return Scope(materialize(keys_df.distinct()))

    def touched(self, keys: Sequence[str], *names: str) -> Scope:
        """Return the `keys` of the rows that this batch added to or removed from the given tables."""
        if self.is_first:
            return EVERYTHING
        frames = [self.written(name) for name in names]
        for name in filter(self._stale.get, names):
            stale_keys_df = self._stale[name].keys
            has_keys = stale_keys_df is not None and set(keys) <= set(
                stale_keys_df.columns
            )
            frames.append(stale_keys_df if has_keys else self.replaced(name))
        return self.scope(keys, *frames)

    def widened(
        self, scope: Scope, period: timedelta, before: timedelta, after: timedelta
    ) -> Scope:
        """Extend a scope keyed by `_period` to the periods within `before` and `after` of it."""
        if scope.keys is None:
            return scope
        end_offset = period - timedelta.resolution + after
        periods_df = explode_periods(scope.keys, "_period", period, before, end_offset)
        return self.scope(scope.keys.columns, periods_df)

    # Writes

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to an append-only table or an outbox."""
        sort_columns = self._sorted_by.get(name, ())
        self._start(
            name, lambda: self._tables[name].append(self.number, df, sort_columns)
        )

    def append_new(self, name: str, df: DataFrame) -> None:
        """Deduplicate `df` and append the rows that are not already in the table."""

        def write() -> None:
            new_df = df.distinct()
            if not self.is_first:
                input_scope = self.scope(df.columns, df)
                new_df = without(input_scope.keys, self.previous(name, input_scope))
            self._tables[name].append(
                self.number, new_df, self._sorted_by.get(name, df.columns)
            )

        self._start(name, write)

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a table. Intended for small results where every row depends on all input."""
        self.replace(name, EVERYTHING, df)

    def replace(self, name: str, scope: Scope, df: DataFrame) -> None:
        """Delete a table's rows in `scope` and insert `df`."""
        self._start(name, lambda: self._replace(name, scope, df))

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert `df`, replacing all existing rows with matching keys."""
        self.replace(name, self.scope(self._tables[name].keys, df), df)

    def keep_latest(self, name: str, df: DataFrame, *order_by: str) -> None:
        """Store the latest row for each key, regardless of arrival order."""

        def select_latest(candidates_df: DataFrame) -> DataFrame:
            return latest_per_key(candidates_df, self._tables[name].keys, *order_by)

        self._start(name, lambda: self._merge(name, select_latest(df), select_latest))

    def mirror(self, *names: str) -> None:
        """Update each mirror table with the CDC records from the input of the same name."""
        for name in names:
            self.keep_latest(name, self[name], "seq")

    def accumulate(
        self,
        name: str,
        totals_df: DataFrame,
        maxima: Sequence[str] = (),
        finish: View | None = None,
    ) -> None:
        """Merge this batch's `totals_df`, one row per key, into the stored running totals.

        Columns in `maxima` are aggregated with max and the rest are summed. `finish` may add
        derived columns such as means, or drop empty totals. Earlier input is never reread.
        """
        keys = self._tables[name].keys

        def merge_totals(df: DataFrame) -> DataFrame:
            aggregations = [
                (F.max if column in maxima else F.sum)(column).cast(dtype).alias(column)
                for column, dtype in df.drop(*keys).dtypes
            ]
            return df.groupBy(*keys).agg(*aggregations).select(*df.columns)

        self._start(name, lambda: self._merge(name, totals_df, merge_totals, finish))

    def refresh(self, name: str, view: View, *sources: str) -> None:
        """Recompute `view` for the keys that this batch changed in the `sources` tables.

        The view's rows for a key must depend only on source rows with that key.
        """

        def write() -> None:
            scope = self.touched(self._tables[name].keys, *sources)
            self._replace(
                name, scope, view(*(self.read(source, scope) for source in sources))
            )

        self._start(name, write)

    def enrich(self, name: str, view: View, facts: str, *dimensions: str) -> None:
        """Incrementally maintain `view(facts, *dimensions)`, where each fact is joined independently.

        New facts are appended. Existing facts are recomputed only if their dimension rows changed,
        so a hot key does not rewrite its history in every batch.
        """

        def write() -> None:
            keys = self._tables[name].keys
            stale = self.touched(keys, *dimensions)
            affected = self.touched(keys, facts, *dimensions)
            facts_df = self.previous(facts, stale).unionByName(self.written(facts))
            self._replace(
                name,
                stale,
                view(facts_df, *(self.read(dim, affected) for dim in dimensions)),
            )

        self._start(name, write)

    def rank(self, name: str, source: str, order_by: SortOrder, k: int) -> None:
        """Maintain the top `k` rows of table `source`, with the rank in the key column of `name`.

        The candidates are the remaining previous top rows and the rows written by this batch. All
        of `source` is ranked only if fewer than `k` of them match or outrank the previous kth row.
        """
        (rank_column,) = self._tables[name].keys

        def write() -> None:
            df = self.read(source)
            if not self.is_first:
                previous_top_df = self.previous(name)
                retained_df = without(
                    previous_top_df.drop(rank_column), self.replaced(source)
                )
                candidates_df = retained_df.unionByName(self.written(source))
                cutoff_df = previous_top_df.filter(col(rank_column) == k)
                union_df = candidates_df.unionByName(
                    cutoff_df, allowMissingColumns=True
                )
                if not any(
                    row[rank_column]
                    for row in union_df.orderBy(*order_by, rank_column).take(k)
                ):
                    df = candidates_df
            self._replace(name, EVERYTHING, top_k_overall(df, order_by, k, rank_column))

        self._start(name, write)

    def _merge(
        self, name: str, df: DataFrame, combine: View, finish: View | None = None
    ) -> None:
        """Merge `df`, one row per key, with the stored rows for those keys using `combine`."""
        table, scope = self._tables[name], EVERYTHING
        if not self.is_first:
            df = materialize(df)
            scope = Scope(df.select(*table.keys))
            existing_df = table.stored(self.number - 1, scope).select(*df.columns)
            df = combine(existing_df.unionByName(df))
        self._replace(name, scope, finish(df) if finish else df, table.keys)

    def _replace(
        self, name: str, scope: Scope, df: DataFrame, sort_columns: Sequence[str] = ()
    ) -> None:
        self._stale[name], sort_columns = scope, self._sorted_by.get(name, sort_columns)
        if scope.keys is None:
            self._tables[name].overwrite(self.number, df, sort_columns)
        else:
            self._tables[name].replace(self.number, scope.keys, df, sort_columns)

    def _start(self, name: str, write: Callable[[], None]) -> None:
        if name in self._writes:
            raise ValueError(f"Table {name} is written twice in one batch")
        self._writes[name] = self._threads.submit(
            inheritable_thread_target(self._spark)(write)
        )

    def _settled(self, name: str) -> AppendTable | KeyedTable:
        if name in self._writes:
            self._writes[name].result()
        return self._tables[name]
