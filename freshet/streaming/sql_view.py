"""A job that maintains a materialized view of a user-defined SQL statement."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from freshet.filesystem import Folder
from freshet.sources.inputs import Input, named_inputs
from freshet.sources.schemas import DATABASE_TABLES, TOPIC_SCHEMAS
from freshet.sources.source import Source
from freshet.sql_functions import register_functions
from freshet.streaming.batch import Batch
from freshet.streaming.job import Frames, TopicJob


@dataclass(kw_only=True)
class SqlViewJob(TopicJob):
    """Maintain a materialized view of a Spark SQL `statement` in the `result` table.

    The statement can reference the inputs in `reads` by their `Source.view` names.
    With `keys`, each batch recomputes only the affected keys. Every input and the result must then
    contain the key columns, and a key's result must depend only on rows with that key.
    Without `keys`, each batch does a full refresh.
    """

    statement: str
    reads: Sequence[str]
    keys: Sequence[str] = ()

    def __post_init__(self) -> None:
        valid_inputs = {*named_inputs(), *TOPIC_SCHEMAS}
        if not self.reads or not valid_inputs.issuperset(self.reads):
            raise ValueError(
                f"A view must read one or more of {', '.join(sorted(valid_inputs))}"
            )

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the only table common to all views; input tables are stored alongside it."""
        return ["result"]

    @property
    def inputs(self) -> dict[str, Input]:
        return {
            name: spec for name, spec in named_inputs().items() if name in self.reads
        }

    @property
    def topics(self) -> list[str]:
        return [name for name in self.reads if name in TOPIC_SCHEMAS]

    @property
    def caches_input(self) -> bool:
        return bool(self.topics)

    @property
    def mirrors(self) -> list[str]:
        return [name for name in self.reads if name in DATABASE_TABLES]

    @property
    def append_tables(self) -> list[str]:
        landing_tables = [name for name in self.reads if name not in DATABASE_TABLES]
        return [*landing_tables, "quarantine"] if self.topics else landing_tables

    @property
    def keyed_tables(self) -> dict[str, Sequence[str]]:
        return {"result": self.keys}

    def update(self, batch: Batch) -> None:
        batch.mirror(*self.mirrors)
        for name in self.append_tables:
            batch.append(name, batch["rejected" if name == "quarantine" else name])
        if self.keys:
            batch.refresh("result", self._evaluate, *self.reads)
        else:
            batch.overwrite("result", self._evaluate(*map(batch.read, self.reads)))

    def _streams(self, source: Source) -> Frames:
        register_functions(self.spark)
        self._check_definition()
        return super()._streams(source)

    def _check_definition(self) -> None:
        """Fail before writing data if key columns are missing or the output belongs to another view."""
        input_dfs = [self.source.view(name) for name in self.reads]
        for name, df in zip(
            [*self.reads, "result"], [*input_dfs, self._evaluate(*input_dfs)]
        ):
            if not set(self.keys) <= set(df.columns):
                raise ValueError(
                    f"{name} lacks some of the key columns {', '.join(self.keys)}"
                )
        definition = json.dumps([self.statement, sorted(self.reads), sorted(self.keys)])
        if (
            Folder(self.spark, self.output).write_once("_definition", definition)
            != definition
        ):
            raise ValueError(f"{self.output} holds the result of another view")

    def _evaluate(self, *input_dfs: DataFrame) -> DataFrame:
        """Run the statement with its inputs bound as CTEs, so that views can share a session."""
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in self.reads)
        escaped_sql = (
            self.statement.strip()
            .removesuffix(";")
            .replace("{", "{{")
            .replace("}", "}}")
        )
        query = f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)"
        return self.spark.sql(query, **dict(zip(self.reads, input_dfs)))
