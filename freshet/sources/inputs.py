"""Logical inputs defined over raw tables. Multiple inputs may share the same table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freshet.sources.schemas import DATABASE_TABLES, FEED_COLUMNS, TABLE_SCHEMAS


@dataclass(frozen=True)
class Input:
    """A projection of a raw table, optionally filtered to rows whose `tag_column` is in `tags`."""

    table: str
    columns: Sequence[str] = ("*",)
    tag_column: str | None = None
    tags: Sequence[str] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)

    def pick(self, raw_df: DataFrame) -> DataFrame:
        filtered_df = (
            raw_df.filter(col(self.tag_column).isin(*self.tags))
            if self.tags
            else raw_df
        )
        return filtered_df.select(*self.columns).withColumnsRenamed(dict(self.renamed))


def table(name: str, *columns: str) -> Input:
    """Define an input for a raw table, optionally limited to `columns`."""
    return Input(name, columns or ("*",))


def feed(table_name: str, *tags: str) -> Input:
    """Define an input for the given feeds, including the `feed` column if there are several."""
    columns = dict.fromkeys(
        column for tag in tags for column in FEED_COLUMNS[table_name][tag].split()
    )
    return Input(
        table_name,
        (*columns, "feed") if len(tags) > 1 else tuple(columns),
        "feed",
        tags,
    )


def feed_inputs(table_name: str, *tags: str) -> dict[str, Input]:
    """Define one input for each of the given feeds, keyed by feed name."""
    return {tag: feed(table_name, tag) for tag in tags}


def changes(table_name: str, *columns: str) -> Input:
    """Define an input for one table's change log, renaming `row_id` to its primary key name."""
    primary_key, all_columns = DATABASE_TABLES[table_name]
    selected_columns = (
        "row_id",
        *(columns or all_columns.split()),
        "seq",
        "committed_at",
        "op",
    )
    return Input(
        "db_changes",
        selected_columns,
        "table_name",
        (table_name,),
        {"row_id": primary_key},
    )


def named_inputs() -> dict[str, Input]:
    """Return all inputs, keying raw and database tables by name and feeds by `<table>_<feed>`."""
    return (
        {name: table(name) for name in TABLE_SCHEMAS}
        | {
            f"{name}_{tag}": feed(name, tag)
            for name, tags in FEED_COLUMNS.items()
            for tag in tags
        }
        | {name: changes(name) for name in DATABASE_TABLES}
    )


def prune_for_inputs(raw_df: DataFrame, inputs: Sequence[Input]) -> DataFrame:
    """Prune a raw table to the rows and columns that `inputs` need, so they can share one scan."""
    columns = dict.fromkeys(column for spec in inputs for column in spec.columns)
    if all(spec.tags for spec in inputs):
        tag_column = inputs[0].tag_column
        filtered_df = raw_df.filter(
            col(tag_column).isin([tag for spec in inputs for tag in spec.tags])
        )
        return filtered_df.select(*dict.fromkeys([tag_column, *columns]))
    return raw_df.select(*columns) if len(inputs) == 1 else raw_df
