"""Capture a Spark event log for part of a test and inspect its plans and task metrics."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

RECORDING_PROPERTY = "tests.recording"


class EventLog:
    """A captured Spark event log, readable after its `recording` context exits."""

    def __init__(self, folder: Path):
        self._folder = folder

    def operators(self) -> set[str]:
        """Return the physical operator names from all executed plans, including streaming jobs."""

        def iter_node_names(node: dict) -> Iterator[str]:
            yield node["nodeName"]
            for child in node["children"]:
                yield from iter_node_names(child)

        plans = (
            event["sparkPlanInfo"]
            for event in self._events("SparkListenerSQLExecutionStart")
        )
        return {name for plan in plans for name in iter_node_names(plan)}

    def rows_read(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self._tasks())

    def rows_written(self) -> int:
        return sum(task["Output Metrics"]["Records Written"] for task in self._tasks())

    def most_rows_shuffled_by_a_task(self) -> int:
        shuffle_metrics = (task["Shuffle Write Metrics"] for task in self._tasks())
        return max(metrics["Shuffle Records Written"] for metrics in shuffle_metrics)

    def _tasks(self) -> Iterator[dict]:
        """Return task metrics for the recording thread and its children, ignoring other threads."""
        jobs = self._events("SparkListenerJobStart")
        recorded_jobs = (
            job
            for job in jobs
            if job["Properties"].get(RECORDING_PROPERTY) == self._folder.name
        )
        stage_ids = {stage_id for job in recorded_jobs for stage_id in job["Stage IDs"]}
        task_ends = (
            event
            for event in self._events("SparkListenerTaskEnd")
            if event["Stage ID"] in stage_ids
        )
        return filter(None, (event.get("Task Metrics") for event in task_ends))

    def _events(self, event_type: str) -> Iterator[dict]:
        with (self._folder / "events").open() as lines:
            yield from (json.loads(line) for line in lines if event_type in line[:100])


@contextmanager
def recording(spark: SparkSession, parent: Path) -> Iterator[EventLog]:
    folder = parent / uuid.uuid4().hex
    folder.mkdir(parents=True)
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    sc.setLocalProperty(RECORDING_PROPERTY, folder.name)
    try:
        yield EventLog(folder)
    finally:
        sc.setLocalProperty(RECORDING_PROPERTY, None)
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
