"""DuckDB SQL equivalents of the fleet queries."""

from freshet.plans.sql import topic

_FIELDS = {
    "trucks": """truck_id BIGINT, truck_model VARCHAR, capacity_tons INTEGER,
        current_location VARCHAR""",
    "drivers": """driver_id BIGINT, driver_name VARCHAR, license_number VARCHAR,
        assigned_truck_id BIGINT""",
    "shipments": """truck_id BIGINT, shipment_id VARCHAR, origin VARCHAR, destination VARCHAR,
        shipment_weight INTEGER""",
    "warehouses": "location VARCHAR, capacity_tons INTEGER",
    "routes": """truck_id BIGINT, driver_id BIGINT, route_id VARCHAR, distance_km INTEGER,
        estimated_departure_time TIMESTAMPTZ, estimated_arrival_time TIMESTAMPTZ""",
    "fuel": "truck_id BIGINT, fuel_log_id VARCHAR, fuel_date TIMESTAMPTZ, liters_filled INTEGER",
    "maintenance": """truck_id BIGINT, maintenance_id VARCHAR, maintenance_date TIMESTAMPTZ,
        cost_usd INTEGER""",
}
_TOPICS = ", ".join(
    f"{name} AS {topic(name, fields)}" for name, fields in _FIELDS.items()
)

FLEET_COMBINATIONS = f"""
WITH {_TOPICS}
SELECT truck_id, drivers.driver_id, driver_name, license_number, truck_model, trucks.capacity_tons,
    current_location, shipment_id, origin, location AS warehouse_location,
    warehouses.capacity_tons AS warehouse_capacity_tons, route_id, estimated_departure_time,
    distance_km, fuel_log_id, fuel_date, liters_filled, maintenance_id, maintenance_date, cost_usd
FROM trucks JOIN shipments USING (truck_id) JOIN routes USING (truck_id) JOIN fuel USING (truck_id)
JOIN maintenance USING (truck_id) JOIN drivers ON assigned_truck_id = truck_id
JOIN warehouses ON location = destination"""

FLEET_OVERVIEW = f"""
WITH {_TOPICS},
loads AS (
    SELECT truck_id, sum(shipment_weight)::BIGINT AS weight, 1000 * capacity_tons::BIGINT AS room
    FROM trucks LEFT JOIN shipments USING (truck_id) GROUP BY ALL),
costs AS (
    SELECT truck_id, sum(1.2 * liters_filled)::DECIMAL(38, 2) AS on_fuel,
        sum(cost_usd)::BIGINT AS on_repairs
    FROM trucks LEFT JOIN fuel USING (truck_id) LEFT JOIN maintenance USING (truck_id) GROUP BY ALL)
SELECT truck_id, truck_model, weight AS total_shipment_weight, room AS max_capacity_weight,
    (round(10000 * weight / nullif(room, 0)) / 100)::DECIMAL(38, 2)
        AS capacity_utilization_percentage,
    on_fuel AS total_fuel_cost, on_repairs AS total_maintenance_cost,
    on_fuel + on_repairs AS total_operational_cost, route_id, estimated_departure_time,
    estimated_arrival_time, distance_km, driver_name, license_number
FROM loads JOIN costs USING (truck_id) JOIN trucks USING (truck_id) JOIN routes USING (truck_id)
JOIN drivers USING (driver_id)"""

CURRENT_OVERVIEW = FLEET_OVERVIEW
