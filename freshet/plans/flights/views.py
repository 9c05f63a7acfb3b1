"""Views of flight API responses.

Flights are assigned to hourly windows by scheduled arrival time, even when counted as departures.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    lit,
    posexplode,
    stack,
)

from freshet.functions.time import HOUR, parse_time
from freshet.operators.joins import drop_nulls
from freshet.operators.windows import group_by_window
from freshet.sources.schemas import FLIGHT_TIME_FIELDS

# Flight description format string, its input columns, and the placeholder for null values.
DESCRIPTION_TEMPLATE = (
    "%s flight %s is currently in the air, flying from %s (%s) to %s (%s)"
)
DESCRIPTION_COLUMNS = (
    "airline_name",
    "flight_iata",
    "departure_airport",
    "departure_iata",
    "arrival_airport",
    "arrival_iata",
)
NULL_PLACEHOLDER = "None"


def flatten_flights(responses: DataFrame) -> DataFrame:
    """Flatten API responses to one row per flight. `flight_number` holds the IATA flight code."""
    items = responses.select(
        "message_id", posexplode("data").alias("flight_index", "item")
    )

    def flatten_struct(path: str, prefix: str) -> list[str]:
        return [
            f"{path}.{name} AS {prefix}_{name}"
            for name in items.select(f"{path}.*").columns
        ]

    flattened = drop_nulls(items, "item").selectExpr(
        "message_id",
        "flight_index",
        "item.flight_date",
        "item.flight_status",
        *flatten_struct("item.departure", "departure"),
        *flatten_struct("item.arrival", "arrival"),
        *flatten_struct("item.airline", "airline"),
        "item.flight.iata AS flight_number",
        "item.flight.iata AS flight_iata",
        "item.flight.icao AS flight_icao",
        *flatten_struct("item.flight.codeshared", "codeshared"),
    )
    time_cols = [
        f"{prefix}_{field}"
        for prefix in ("departure", "arrival")
        for field in FLIGHT_TIME_FIELDS
    ]
    parsed = flattened.withColumns({name: parse_time(col(name)) for name in time_cols})
    format_args = (
        coalesce(name, lit(NULL_PLACEHOLDER)) for name in DESCRIPTION_COLUMNS
    )
    return parsed.withColumn(
        "flight_info", format_string(DESCRIPTION_TEMPLATE, *format_args)
    )


def airline_hourly_flights(flights: DataFrame) -> DataFrame:
    """Count flights per airline and hour. Null airlines form a group with a count of 0."""
    return group_by_window(flights, ["airline_name"], "arrival_scheduled", HOUR).agg(
        count("airline_name").alias("total_flights")
    )


def airport_movements(flights: DataFrame) -> DataFrame:
    """Count arrivals and departures per airport and hour."""
    return _count_arrivals_and_departures(flights, "airport", "airport")


def zone_movements(flights: DataFrame) -> DataFrame:
    """Count arrivals and departures per time zone and hour."""
    return _count_arrivals_and_departures(flights, "timezone", "zone_name")


def in_both_directions(movements: DataFrame) -> DataFrame:
    """Filter to locations and hours with both arrivals and departures."""
    return movements.filter("total_flights_arrival > 0 AND total_flights_departure > 0")


def sort_by_flight_count(movements: DataFrame) -> DataFrame:
    """Sort by arrival count, then departure count, both descending."""
    return movements.orderBy(
        desc("total_flights_arrival"), desc("total_flights_departure")
    )


def _count_arrivals_and_departures(
    flights: DataFrame, attribute: str, key_col: str
) -> DataFrame:
    """Count arrivals and departures per location and hour, unpivoting to get both in one pass."""
    stack_expr = stack(
        lit(2), lit(True), f"arrival_{attribute}", lit(False), f"departure_{attribute}"
    )
    unpivoted = drop_nulls(
        flights.select("arrival_scheduled", stack_expr.alias("arrives", key_col)),
        key_col,
    )
    return group_by_window(unpivoted, [key_col], "arrival_scheduled", HOUR).agg(
        count_if("arrives").alias("total_flights_arrival"),
        count_if(~col("arrives")).alias("total_flights_departure"),
    )
