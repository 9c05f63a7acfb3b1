"""Named tables in Spark's catalog, in a lakehouse format or as plain files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from freshet.filesystem import escape_glob
from freshet.functions.json import quoted
from freshet.operators.changes import upsert
from freshet.operators.joins import without
from freshet.operators.ranking import latest_per_key
from freshet.session import materialize
from freshet.sinks.folders import AppendTable, KeyedTable
from freshet.streaming.scope import Scope

# Formats that support a transactional MERGE. Their connectors must be on the classpath.
MERGE_CAPABLE_FORMATS = ("delta", "iceberg")


@dataclass(frozen=True)
class CatalogTable:
    """A Spark catalog table, created under `location` if it does not exist."""

    spark: SparkSession
    name: str
    table_format: str
    location: str

    def read(self) -> DataFrame:
        """Refresh and read the table using the schema registered in the catalog."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Deduplicate `rows` by `keys` and append only new keys, making the write idempotent."""
        new_rows = rows.dropDuplicates(list(keys))
        if not self.spark.catalog.tableExists(self.name):
            self._create(rows.schema, self.location)
        # Data files outlive a session-scoped catalog, so even a newly created table may have rows.
        existing_rows = self.read()
        if not existing_rows.isEmpty():
            new_rows = materialize(new_rows)
            matched_rows = Scope(new_rows.select(*keys)).restrict(existing_rows)
            new_rows = without(new_rows, matched_rows.select(*keys))
        new_rows.write.format(self.table_format).mode("append").saveAsTable(self.name)
        self.spark.catalog.refreshTable(self.name)

    def upsert(
        self, batch: int, rows: DataFrame, keys: Sequence[str], version_col: str
    ) -> None:
        """Atomically upsert a batch, keeping the row with the highest `version_col` per key.

        Plain file formats do not support MERGE, so each batch stores only its changes and the
        table is registered as a merge-on-read view over the latest snapshot. Only an externally
        created plain-file table requires a full rewrite. Keys must not be null.
        """
        rows = latest_per_key(rows, keys, version_col)
        catalog = self.spark.catalog
        if self.table_format in MERGE_CAPABLE_FORMATS:
            self._merge(rows, keys, version_col)
        elif (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType != "VIEW"
        ):
            self._swap_in(batch, rows, keys, version_col)
        else:
            self._store_changes(batch, rows, keys, version_col)

    def _create(self, schema: StructType, location: str) -> None:
        self.spark.catalog.createTable(self.name, location, self.table_format, schema)

    def _merge(self, rows: DataFrame, keys: Sequence[str], version_col: str) -> None:
        if not self.spark.catalog.tableExists(self.name):
            self._create(rows.schema, self.location)
        merge_condition = " AND ".join(
            f"{self.name}.{key} = incoming.{key}" for key in keys
        )
        (
            rows.alias("incoming")
            .mergeInto(self.name, expr(merge_condition))
            .whenMatched(expr(f"incoming.{version_col} > {self.name}.{version_col}"))
            .updateAll()
            .whenNotMatched()
            .insertAll()
            .merge()
        )

    def _store_changes(
        self, batch: int, rows: DataFrame, keys: Sequence[str], version_col: str
    ) -> None:
        table = KeyedTable(self.spark, self.location, keys, self.table_format)
        if table.snapshots.batches(batch - 1):
            rows = materialize(rows)
            existing_rows = table.read(batch - 1, Scope(rows.select(*keys)))
            table.replace(
                batch, rows, upsert(existing_rows, rows, keys, version_col), keys
            )
        else:
            table.overwrite(batch, rows, keys)
        self._define_view(table, batch, rows.columns)

    def _define_view(
        self, table: KeyedTable, batch: int, columns: Sequence[str]
    ) -> None:
        def to_table_ref(path: str) -> str:
            return f"{self.table_format}.{quoted(escape_glob(path))}"

        snapshot_batch = table.snapshots.batches(batch)[-1]
        select_list, key_list = (
            ", ".join(map(quoted, names)) for names in (columns, table.keys)
        )
        query = f"SELECT {select_list} FROM {to_table_ref(table.snapshots.location(snapshot_batch))}"
        if batch > snapshot_batch:
            query = f"""
                WITH changed AS (
                    SELECT *, row_number() OVER (PARTITION BY {key_list} ORDER BY batch DESC) AS _age
                    FROM {to_table_ref(table.changes.path)}
                    WHERE batch > {snapshot_batch} AND batch <= {batch} AND NOT _removes)
                {query} ANTI JOIN changed USING ({key_list})
                UNION ALL SELECT {select_list} FROM changed WHERE _age = 1"""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def _swap_in(
        self, batch: int, rows: DataFrame, keys: Sequence[str], version_col: str
    ) -> None:
        """Write a full new version of the table and update its location in the catalog."""
        versions = AppendTable(self.spark, self.location, self.table_format)
        versions.append(batch, upsert(self.read(), rows, keys, version_col))
        self.spark.sql(
            "ALTER TABLE IDENTIFIER({name}) SET LOCATION {location}",
            name=self.name,
            location=versions.location(batch),
        )
