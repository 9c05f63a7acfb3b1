"""Jobs that use Spark's native stateful operators and never read back their stored tables."""

from abc import abstractmethod

from pyspark.sql import DataFrame

from freshet.sources.source import Source
from freshet.streaming.batch import Batch
from freshet.streaming.job import Frames, Job


class NativeJob(Job):
    """A job that writes the output of a stateful streaming query to a single table."""

    caches_input = True

    @abstractmethod
    def result(self, source: Source) -> DataFrame:
        """Build the streaming query."""

    def _streams(self, source: Source) -> Frames:
        return {"emitted": self.result(source)}

    def _inputs(self, batch_dfs: Frames) -> Frames:
        return batch_dfs


class AggregateJob(NativeJob):
    """A streaming aggregation for metrics with fixed-size state per key.

    Spark emits the keys updated by each batch, and they are upserted into the keyed table. The
    cost of a batch does not grow with the length of the history.
    """

    def update(self, batch: Batch) -> None:
        (name,) = self.keyed_tables
        batch.upsert(name, batch["emitted"])


class JoinJob(NativeJob):
    """An inner join of append-only streams. Each match is appended once both rows have arrived."""

    output_mode = "append"

    def update(self, batch: Batch) -> None:
        (name,) = self.append_tables
        batch.append(name, batch["emitted"])
