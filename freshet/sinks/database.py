"""Idempotent writes to database tables over JDBC.

Executors load a staging table in parallel, and a single database transaction then applies it to
the target table. Readers never see a partial write.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from freshet.sources.database import Database

MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseTable:
    """A target table in `database`, created if it does not exist.

    String key columns are created as `VARCHAR(key_length)`, since some databases cannot compare
    the unbounded text type that Spark uses by default.
    """

    database: Database
    name: str
    connections: int = 16
    key_length: int = 1024

    def replace(self, stale_keys: DataFrame, rows: DataFrame) -> None:
        """Delete rows matching `stale_keys` and upsert `rows` on the same key columns."""
        keys = stale_keys.columns
        self._save(rows.limit(0), self.name, keys, mode="ignore")
        changes = rows.withColumn("is_row", lit(1)).unionByName(
            stale_keys.withColumn("is_row", lit(0)), allowMissingColumns=True
        )
        columns = _column_list(rows)
        key_condition = " AND ".join(
            self._same_value(*field) for field in stale_keys.dtypes
        )
        with self._staged(changes, keys) as staging_table:
            self._transact(
                rows.sparkSession,
                f"DELETE FROM {self.name} "
                f"WHERE EXISTS (SELECT 1 FROM {staging_table} staged WHERE {key_condition})",
                f"INSERT INTO {self.name} ({columns}) "
                f'SELECT {columns} FROM {staging_table} WHERE "is_row" = 1',
            )

    def append(self, batch: int, rows: DataFrame) -> None:
        """Insert `rows` with the batch ID in a `batch` column, unless that batch already exists."""
        batch_rows = rows.withColumn("batch", lit(batch).cast("bigint"))
        self._save(batch_rows.limit(0), self.name, (), mode="ignore")
        columns = _column_list(batch_rows)
        with self._staged(batch_rows, ()) as staging_table:
            self._transact(
                rows.sparkSession,
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table} "
                f'WHERE NOT EXISTS (SELECT 1 FROM {self.name} WHERE "batch" = {batch:d})',
            )

    def _same_value(self, key: str, dtype: str) -> str:
        """Build a SQL equality predicate on `key` between the staging and target tables.

        String lengths must also match, since some databases ignore trailing spaces in comparisons.
        """
        source = f'staged."{key}"'
        target = f'{self.name}."{key}"'
        length_check = (
            f" AND LENGTH({source}) = LENGTH({target})" if dtype == "string" else ""
        )
        return f"{source} = {target}{length_check}"

    @contextmanager
    def _staged(self, rows: DataFrame, keys: Sequence[str]) -> Iterator[str]:
        """Load `rows` into a new staging table, yield its name and drop it on exit.

        If an executor is lost just after a task commits, the retried task writes duplicates.
        A row count check detects this, and the load is retried with a new staging table.
        """
        spark = rows.sparkSession
        expected_count = rows.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
            self._save(rows.limit(0), staging_table, keys, mode="error")
            try:
                self._save(rows, staging_table, keys, mode="append")
                count_df = self.database.query(
                    spark, f"SELECT COUNT(*) AS n FROM {staging_table}"
                )
                if count_df.first()[0] == expected_count:
                    yield staging_table
                    return
            finally:
                self._transact(spark, f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows for {self.name}"
        )

    def _save(
        self, rows: DataFrame, table: str, keys: Sequence[str], mode: str
    ) -> None:
        options = {"numPartitions": str(self.connections), **self.database.options}
        string_keys = [
            name for name, dtype in rows.dtypes if name in keys and dtype == "string"
        ]
        if string_keys:
            column_types = ", ".join(
                f"{key} VARCHAR({self.key_length})" for key in string_keys
            )
            options["createTableColumnTypes"] = column_types
        rows.write.jdbc(self.database.url, table, mode, options)

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        java = spark._jvm.java
        properties = java.util.Properties()
        for option, value in self.database.options.items():
            properties.setProperty(option, value)
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def _column_list(df: DataFrame) -> str:
    return ", ".join(f'"{column}"' for column in df.columns)
