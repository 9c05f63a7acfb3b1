"""Views of trucks and their shipments, routes, fuel logs and maintenance records."""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from freshet.functions.numbers import (
    MONEY_TYPE,
    widen_to_decimal,
    from_cents,
    rounded_quotient,
)
from freshet.operators.joins import skew_join, deduplicate_with_count, drop_nulls
from freshet.operators.products import (
    MIN_TILE_SIZE,
    get_max_key_counts,
    skew_aware_join,
)
from freshet.session import materialize

TRUCK_KEYS = ("truck_id",)

KILOGRAMS_PER_TON = 1000
FUEL_PRICE = Decimal("1.2")

# Columns selected from each topic for the wide table, with the join key first.
TOPIC_COLUMNS = {
    "drivers": (
        "assigned_truck_id AS truck_id",
        "driver_id",
        "driver_name",
        "license_number",
    ),
    "trucks": ("truck_id", "truck_model", "capacity_tons", "current_location"),
    "shipments": (
        "truck_id",
        "shipment_id",
        "origin",
        "destination AS warehouse_location",
    ),
    "warehouses": (
        "location AS warehouse_location",
        "capacity_tons AS warehouse_capacity_tons",
    ),
    "routes": ("truck_id", "route_id", "estimated_departure_time", "distance_km"),
    "fuel": ("truck_id", "fuel_log_id", "fuel_date", "liters_filled"),
    "maintenance": ("truck_id", "maintenance_id", "maintenance_date", "cost_usd"),
}
TRUCK_KEYED_TOPICS = tuple(topic for topic in TOPIC_COLUMNS if topic != "warehouses")

# Overview inputs: the column to sum for each aggregated topic, and the columns to select for each
# detail topic.
SUM_COLUMN_BY_TOPIC = {
    "shipments": "shipment_weight",
    "fuel": "liters_filled",
    "maintenance": "cost_usd",
}
DETAIL_COLUMNS_BY_TOPIC = {
    "trucks": ("truck_id", "truck_model", "capacity_tons"),
    "routes": (
        "truck_id",
        "driver_id",
        "route_id",
        "estimated_departure_time",
        "estimated_arrival_time",
        "distance_km",
    ),
    "drivers": ("driver_id", "driver_name", "license_number"),
}


def select_topic_columns(
    topic: str, messages: DataFrame, batch_number: int = 0
) -> DataFrame:
    """Select a topic's wide-table columns and add the ingestion batch number as `_arrival`."""
    return messages.selectExpr(*TOPIC_COLUMNS[topic]).withColumn(
        "_arrival", lit(batch_number)
    )


def combinations(topic_dfs: Mapping[str, DataFrame], since: int = 0) -> DataFrame:
    """Inner-join all topics, keeping rows whose newest input arrived in batch `since` or later.

    Trucks with no match in one of the topics produce no rows. Skewed keys are split across tasks.
    """
    batch_columns = {topic: f"_arrival_{topic}" for topic in TOPIC_COLUMNS}
    join_inputs = {
        topic: topic_dfs[topic].withColumnRenamed("_arrival", batch_columns[topic])
        for topic in TOPIC_COLUMNS
    }
    warehouses = join_inputs.pop("warehouses")
    join_inputs["shipments"] = skew_join(
        join_inputs["shipments"], warehouses, ["warehouse_location"]
    )
    joined = skew_aware_join(list(join_inputs.values()), TRUCK_KEYS)
    if since:
        # Separate filters can be pushed down below the last join, so it produces only new rows.
        *other_batch_columns, last_batch_column = batch_columns.values()
        is_new = greatest(*other_batch_columns) >= since
        joined = joined.filter(is_new).union(
            joined.filter(~is_new & (col(last_batch_column) >= since))
        )
    columns = (
        column
        for topic in TOPIC_COLUMNS
        for column in topic_dfs[topic].drop("_arrival").columns
    )
    return joined.select(*dict.fromkeys(columns))


def truck_totals(topic_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the sum and message count per truck for each topic in `SUM_COLUMN_BY_TOPIC`."""
    projections = (
        topic_dfs[topic].select(*TRUCK_KEYS, column, lit(1).alias(topic))
        for topic, column in SUM_COLUMN_BY_TOPIC.items()
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = drop_nulls(reduce(union, projections), *TRUCK_KEYS)
    return combined.groupBy(*TRUCK_KEYS).agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )


def truck_metrics(trucks: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute load and cost metrics per truck and reported capacity.

    Loads equal sums over the join of trucks and shipments, and costs equal sums over the join of
    trucks, fuel and maintenance. Each topic's total is multiplied by the other topics' row counts,
    which gives the same result without join fan-out.
    """
    truck_row_count = F.sum("copies").over(Window.partitionBy(*TRUCK_KEYS))
    capacities = deduplicate_with_count(
        drop_nulls(trucks, *TRUCK_KEYS).select(*TRUCK_KEYS, "capacity_tons")
    )

    weight = col("shipment_weight") * col("copies")
    capacity = col("capacity_tons").cast("bigint") * KILOGRAMS_PER_TON
    utilization = from_cents(
        rounded_quotient(widen_to_decimal(weight) * 100 * 100, capacity), MONEY_TYPE
    )
    fuel_count, maintenance_count = (
        coalesce(column, lit(1)) for column in ("fuel", "maintenance")
    )
    fuel_cost = (
        widen_to_decimal("liters_filled")
        * col("listings")
        * maintenance_count
        * lit(FUEL_PRICE)
    )
    maintenance_cost = col("cost_usd") * col("listings") * fuel_count
    totals_by_capacity = capacities.withColumn("listings", truck_row_count).join(
        totals, "truck_id", "left"
    )
    return totals_by_capacity.select(
        *TRUCK_KEYS,
        weight.alias("total_shipment_weight"),
        capacity.alias("max_capacity_weight"),
        utilization.alias("capacity_utilization_percentage"),
        fuel_cost.cast(MONEY_TYPE).alias("total_fuel_cost"),
        maintenance_cost.alias("total_maintenance_cost"),
        (fuel_cost + maintenance_cost).cast(MONEY_TYPE).alias("total_operational_cost"),
    )


def fleet_overview(
    totals: DataFrame, trucks: DataFrame, routes: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Join `truck_metrics` to each truck's model, routes and route drivers.

    Both the truck and driver joins fan out. If any key could produce many rows, each join is
    distributed across tasks by output size.
    """
    models = trucks.select(*TRUCK_KEYS, "truck_model")
    metrics = truck_metrics(trucks, totals)
    routes, drivers = routes.select(*DETAIL_COLUMNS_BY_TOPIC["routes"]), drivers.select(
        *DETAIL_COLUMNS_BY_TOPIC["drivers"]
    )
    max_truck_count, *max_route_counts, max_driver_count = get_max_key_counts(
        *(df.select(*TRUCK_KEYS) for df in (trucks, routes)),
        *(df.select("driver_id") for df in (routes, drivers)),
    )
    if (
        max_truck_count**2 * max(*max_route_counts, 1) * max(max_driver_count, 1)
        <= MIN_TILE_SIZE
    ):
        truck_routes = models.join(metrics, "truck_id").join(routes, "truck_id")
        overview = truck_routes.join(drivers, "driver_id")
    else:
        truck_routes = materialize(
            skew_aware_join([models, metrics, routes], TRUCK_KEYS)
        )
        overview = skew_aware_join([truck_routes, drivers], ["driver_id"])
    return overview.drop("driver_id")
