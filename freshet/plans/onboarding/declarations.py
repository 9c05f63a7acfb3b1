"""User-supplied declarations of database table schemas and primary keys."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from freshet.functions.json import quoted

# Metadata column names used by the change log and the mirror tables.
RESERVED_NAMES = {"seq", "table_name", "op", "committed_at", "batch"}

_DECLARATION_PATTERN = re.compile(
    r"\s*([\w.]+)\s*\((.+)\)\s*key\s*\((.+)\)\s*", re.IGNORECASE | re.DOTALL
)


@dataclass(frozen=True)
class TableDeclaration:
    """A table definition: its `name` in the change log, its `columns` and its primary `key`."""

    name: str
    columns: StructType
    key: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> "TableDeclaration":
        """Parse a declaration of the form `name(column type, ...) key(column, ...)`."""
        if not (match := _DECLARATION_PATTERN.fullmatch(text)):
            raise ValueError(
                f"Expected name(column type, ...) key(column, ...), not: {text}"
            )
        columns = StructType.fromDDL(match[2])
        key = tuple(map(str.strip, match[3].split(",")))
        if not set(key) <= set(columns.names):
            raise ValueError(
                f"The key of {match[1]} names a column that is not declared"
            )
        if conflicts := RESERVED_NAMES.intersection(map(str.lower, columns.names)):
            raise ValueError(f"A mirrored table cannot have a column {min(conflicts)}")
        return cls(match[1], columns, key)

    def keyed_changes(self, change_log: DataFrame) -> DataFrame:
        """Select the declared columns, `seq` and `op` of this table's changes with no null keys."""
        valid_changes = change_log.filter(
            (col("table_name") == self.name) & self._has_key()
        )
        return valid_changes.select(*map(quoted, self.columns.names), "seq", "op")

    def keyless_changes(self, change_log: DataFrame) -> DataFrame:
        """Return this table's raw change records that have a null in any key column."""
        return change_log.filter((col("table_name") == self.name) & ~self._has_key())

    def _has_key(self) -> Column:
        return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in self.key))


def merge_columns(tables: Sequence[TableDeclaration]) -> str:
    """Merge the table schemas into one DDL string for the change log, raising on type conflicts."""
    dtypes = {}
    for field in (field for table in tables for field in table.columns):
        if dtypes.setdefault(field.name, field.dataType) != field.dataType:
            raise ValueError(f"Column {field.name} is declared with two types")
    return ", ".join(
        f"{quoted(name)} {dtype.simpleString()}" for name, dtype in dtypes.items()
    )
