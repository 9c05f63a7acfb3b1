"""File-based tables with idempotent batch writes.

Each batch is written to a hidden temporary folder and renamed to `batch=<id>` once complete.
Readers therefore see only committed batches, and files are never overwritten or deleted. Like
Structured Streaming checkpoints, this requires a file system with atomic renames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from freshet.filesystem import Folder, generate_temp_name, escape_glob
from freshet.functions.json import quoted
from freshet.operators.changes import drop_deletes
from freshet.streaming.scope import EVERYTHING, Scope

# Maximum rows per Parquet page. A key lookup in a sorted table reads one page from each batch.
PAGE_ROWS = 1024
# Number of batches between compaction checks. A new snapshot is written once reading the changes
# costs as much as reading the last snapshot, counting `FOLDER_BYTES` of fixed overhead per batch.
CHANGES_PER_SNAPSHOT = 16
FOLDER_BYTES = 2**20


def drop_internal_columns(rows: DataFrame) -> DataFrame:
    """Drop internal metadata columns, which are prefixed with `_`."""
    return rows.drop(*(column for column in rows.columns if column.startswith("_")))


class AppendTable:
    """An append-only table, which any Spark reader can load as a folder partitioned by `batch`."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format
        self._schema: StructType | None = None

    def batches(self, through: int | None = None) -> list[int]:
        batch_ids = sorted(
            int(name.removeprefix("batch=")) for name in self._folder.names()
        )
        return [
            batch_id for batch_id in batch_ids if through is None or batch_id <= through
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def has_batch(self, batch: int) -> bool:
        return self._folder.contains(f"batch={batch}")

    def location(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def size(self, batch: int) -> int:
        return self._folder.size(f"batch={batch}")

    def append(self, batch: int, rows: DataFrame, order: Sequence[str] = ()) -> None:
        """Append `rows` as the given batch, skipping the write if that batch already exists.

        If `order` is set, rows are range-partitioned and sorted by those columns, so filters on
        them can skip data using Parquet page statistics. A hot key spans multiple partitions.
        """
        self._schema = rows.schema
        if not self.has_batch(batch):
            temp_name = generate_temp_name()
            writer = rows.write
            if order:
                writer = _range_partition_and_sort(rows, order).write
                writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
            writer.format(self._format).save(f"{self.path}/{temp_name}")
            self._folder.rename(temp_name, f"batch={batch}")

    def read(self, through: int | None = None, scope: Scope = EVERYTHING) -> DataFrame:
        """Read the rows in `scope` from all batches up to and including `through`."""
        return scope.restrict(self.read_batches(self.batches(through)))

    def written(self, batch: int) -> DataFrame:
        """Return the rows written by `batch`."""
        return self.read_batches([batch])

    def all_written(self, through: int) -> DataFrame:
        """Return all rows written up to and including batch `through`, with a `batch` column."""
        return self.read_batches(self.batches(through), numbered=True)

    def read_batches(self, batches: Sequence[int], numbered: bool = False) -> DataFrame:
        """Read the given batches, including the `batch` partition column if `numbered` is set."""
        if not batches:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet")
        paths = [escape_glob(self.location(batch)) for batch in batches]
        reader = self._spark.read.format(self._format)
        self._schema = self._schema or reader.load(paths[-1]).schema
        options = {"basePath": self.path} if numbered else {}
        return reader.load(paths, schema=self._schema, **options)


class KeyedTable:
    """A merge-on-read table whose rows are replaced by key. Keys need not be unique.

    Each batch stores only its new rows and tombstones for the keys it replaces, so write cost is
    proportional to the change. Readers apply the changes since the last full snapshot with one
    anti-join. Compaction runs less often as the table grows, so its amortized overhead is a
    constant factor per write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        file_format: str = "parquet",
    ):
        self.keys = tuple(keys)
        self.snapshots = AppendTable(spark, f"{path}/snapshots", file_format)
        self.changes = AppendTable(spark, f"{path}/changes", file_format)

    def next_batch(self) -> int:
        return max(self.snapshots.next_batch(), self.changes.next_batch())

    def overwrite(self, batch: int, rows: DataFrame, order: Sequence[str] = ()) -> None:
        """Write `rows` as a full snapshot that replaces the table contents as of `batch`."""
        self.snapshots.append(batch, rows, order)

    def replace(
        self,
        batch: int,
        stale_keys: DataFrame,
        rows: DataFrame,
        order: Sequence[str] = (),
    ) -> None:
        """Delete existing rows matching `stale_keys`, then insert `rows`."""
        snapshots = self.snapshots.batches(batch - 1)
        if not snapshots:
            self.overwrite(batch, rows, order)
            return
        tombstones = stale_keys.select(*self.keys, lit(True).alias("_removes"))
        inserts = rows.withColumn("_removes", lit(False))
        self.changes.append(
            batch, inserts.unionByName(tombstones, allowMissingColumns=True), order
        )
        if (batch - snapshots[-1]) % CHANGES_PER_SNAPSHOT == 0:
            change_batches = [
                batch_id
                for batch_id in self.changes.batches(batch)
                if batch_id > snapshots[-1]
            ]
            read_cost = sum(
                map(self.changes.size, change_batches)
            ) + FOLDER_BYTES * len(change_batches)
            if read_cost >= self.snapshots.size(snapshots[-1]):
                self.overwrite(batch, self.stored(batch), order)

    def upsert(self, batch: int, rows: DataFrame, order: Sequence[str] = ()) -> None:
        self.replace(batch, rows, rows, order)

    def read(self, through: int | None = None, scope: Scope = EVERYTHING) -> DataFrame:
        """Read the rows in `scope` as of batch `through`."""
        return self.stored(through, scope)

    def stored(
        self, through: int | None = None, scope: Scope = EVERYTHING
    ) -> DataFrame:
        """Like `read`, but include rows retained only as state for later batches."""
        latest_snapshot = self.snapshots.batches(through)[-1:]
        rows = self.snapshots.read_batches(latest_snapshot, numbered=True)
        change_batches = [
            batch
            for batch in self.changes.batches(through)
            if batch > latest_snapshot[0]
        ]
        if not change_batches:
            return scope.restrict(rows).drop("batch")

        changes = self.changes.read_batches(change_batches, numbered=True)
        rows = rows.unionByName(changes.filter("NOT _removes").drop("_removes"))
        tombstone_scope = scope if scope.depends_only_on(self.keys) else EVERYTHING
        tombstones = (
            tombstone_scope.restrict(changes.filter("_removes"))
            .groupBy(*(col(key).alias(f"_stale_{key}") for key in self.keys))
            .agg(F.max("batch").alias("_removed_in"))
        )
        is_superseded = [
            *(col(key).eqNullSafe(col(f"_stale_{key}")) for key in self.keys),
            col("batch") < col("_removed_in"),
        ]
        return (
            scope.restrict(rows)
            .join(tombstones, is_superseded, "left_anti")
            .drop("batch")
        )

    def written(self, batch: int) -> DataFrame:
        """Return the rows written by `batch`."""
        if not self.changes.has_batch(batch):
            return self.snapshots.written(batch)
        return self.changes.written(batch).filter("NOT _removes").drop("_removes")

    def all_written(self, through: int) -> DataFrame:
        """Return all rows written up to and including batch `through`, with a `batch` column.

        Includes rows that were later replaced.
        """
        rows = self.snapshots.all_written(through)
        change_batches = self.changes.batches(through)
        if not change_batches:
            return rows
        inserts = (
            self.changes.all_written(through).filter("NOT _removes").drop("_removes")
        )
        return rows.filter(~col("batch").isin(change_batches)).unionByName(inserts)

    def keys_written(self, after: int, through: int) -> DataFrame | None:
        """Return the distinct keys changed by batches in the range (`after`, `through`].

        Return None if the range is empty or any batch in it may have overwritten the table.
        """
        batches = [batch for batch in self.changes.batches(through) if batch > after]
        if not batches or len(batches) < through - after:
            return None
        return self.changes.read_batches(batches).select(*self.keys).distinct()

    def superseded_folders(self, oldest_needed: int) -> list[str]:
        """List folders that can be deleted once no reader needs batches before `oldest_needed`."""
        snapshot_batch = max(self.snapshots.batches(oldest_needed), default=0)
        tables = (self.snapshots, self.changes)
        return [
            table.location(batch)
            for table in tables
            for batch in table.batches(snapshot_batch - 1)
        ]


class MirrorTable(KeyedTable):
    """A CDC replica of a database table, holding the latest change for each key.

    Deletes are retained but hidden from readers, so a stale change cannot restore a deleted row.
    """

    def read(self, through: int | None = None, scope: Scope = EVERYTHING) -> DataFrame:
        return drop_deletes(self.stored(through, scope))

    def written(self, batch: int) -> DataFrame:
        return drop_deletes(super().written(batch))


class VersionedTable:
    """A table that is fully rewritten on each run. Readers see the latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = AppendTable(spark, path)

    def write(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as the next version and return a DataFrame over the written files."""
        version = self._versions.next_batch()
        self._versions.append(version, rows)
        return self._versions.written(version)

    def write_clustered(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Like `write`, but range-partition and sort by `columns` to enable file skipping."""
        return self.write(_range_partition_and_sort(rows, columns))

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._versions.read_batches(self._versions.batches()[-1:])


def _range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    # Exclude doubles from the hash: floating-point sums can differ slightly when a task is retried,
    # which must not change a row's partition.
    hash_cols = [quoted(name) for name, dtype in rows.dtypes if dtype != "double"]
    return rows.repartitionByRange(
        *order, F.hash(lit(0), *hash_cols)
    ).sortWithinPartitions(*order)
