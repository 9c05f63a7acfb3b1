"""Streaming jobs over the fleet topics."""

from pyspark.sql import DataFrame

from freshet.plans.fleet import views
from freshet.streaming.batch import Batch
from freshet.streaming.job import TopicJob

WAREHOUSE_KEYS = ("warehouse_location",)
DRIVER_KEYS = ("driver_id",)


class FleetJoinJob(TopicJob):
    """Join seven logistics topics into one wide table, with no time bound on the join.

    Each stored message is tagged with its ingestion batch number. A joined row is appended only in
    the batch that ingested its newest message, so it is written exactly once.
    """

    topics = tuple(views.TOPIC_COLUMNS)
    append_tables = (*views.TOPIC_COLUMNS, "combinations", "quarantine")
    sorted_by = dict.fromkeys(views.TRUCK_KEYED_TOPICS, views.TRUCK_KEYS) | {
        "warehouses": WAREHOUSE_KEYS
    }

    def update(self, batch: Batch) -> None:
        for topic in self.topics:
            batch.append(
                topic, views.select_topic_columns(topic, batch[topic], batch.number)
            )
        batch.append("quarantine", batch["rejected"])
        new_combinations = views.combinations(
            self._parts_with_news(batch), since=batch.number
        )
        batch.append("combinations", new_combinations)

    @staticmethod
    def _parts_with_news(batch: Batch) -> dict[str, DataFrame]:
        """Read the join inputs for trucks with a new message or a shipment to a new warehouse."""
        new_warehouse_scope = batch.touched(WAREHOUSE_KEYS, "warehouses")
        affected_shipments = batch.previous("shipments", new_warehouse_scope)
        truck_scope = batch.scope(
            views.TRUCK_KEYS,
            affected_shipments,
            *map(batch.written, views.TRUCK_KEYED_TOPICS)
        )
        topic_dfs = {
            topic: batch.read(topic, truck_scope) for topic in views.TRUCK_KEYED_TOPICS
        }
        warehouse_scope = batch.scope(WAREHOUSE_KEYS, topic_dfs["shipments"])
        return topic_dfs | {"warehouses": batch.read("warehouses", warehouse_scope)}


class FleetOverviewJob(TopicJob):
    """Maintain each truck's load, costs, routes and drivers from six topics.

    Shipments, fuel and maintenance are stored only as per-truck totals. Each message refreshes the
    rows of the trucks it affects; `crews` maps each driver to the trucks on their routes.
    """

    topics = (*views.SUM_COLUMN_BY_TOPIC, *views.DETAIL_COLUMNS_BY_TOPIC)
    append_tables = (*views.DETAIL_COLUMNS_BY_TOPIC, "crews", "quarantine")
    keyed_tables = {"truck_totals": views.TRUCK_KEYS, "overview": views.TRUCK_KEYS}
    sorted_by = {
        "trucks": views.TRUCK_KEYS,
        "routes": views.TRUCK_KEYS,
        "drivers": DRIVER_KEYS,
    }

    def update(self, batch: Batch) -> None:
        for topic, columns in views.DETAIL_COLUMNS_BY_TOPIC.items():
            batch.append(topic, batch[topic].select(*columns))
        batch.append_new(
            "crews", batch["routes"].select(*DRIVER_KEYS, *views.TRUCK_KEYS)
        )
        batch.append("quarantine", batch["rejected"])
        topic_dfs = {topic: batch[topic] for topic in views.SUM_COLUMN_BY_TOPIC}
        batch.accumulate("truck_totals", views.truck_totals(topic_dfs))

        affected_assignments = batch.previous(
            "crews", batch.touched(DRIVER_KEYS, "drivers")
        )
        source_tables = ("truck_totals", "trucks", "routes")
        refresh_scope = batch.scope(
            views.TRUCK_KEYS, affected_assignments, *map(batch.written, source_tables)
        )
        totals, trucks, routes = (
            batch.read(name, refresh_scope) for name in source_tables
        )
        drivers = batch.read("drivers", batch.scope(DRIVER_KEYS, routes))
        batch.replace(
            "overview",
            refresh_scope,
            views.fleet_overview(totals, trucks, routes, drivers),
        )
