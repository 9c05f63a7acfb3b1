"""DuckDB SQL equivalents of the flight queries."""

from freshet.plans.sql import json_field, topic, tumble

_AIRPORT_FIELDS = "airport timezone iata icao terminal gate"
_TIME_FIELDS = "scheduled estimated actual estimated_runway actual_runway"
_CODESHARE_FIELDS = "airline_name airline_iata airline_icao flight_number flight_iata"


def _fields(path: str, field_names: str, sql_type: str = "VARCHAR") -> str:
    prefix = path.rpartition(".")[2]
    return ", ".join(
        f"{json_field('item', f'{path}.{name}', sql_type)} AS {prefix}_{name}"
        for name in field_names.split()
    )


FLATTENED_FLIGHTS = f"""
SELECT *, concat(
    coalesce(airline_name, 'None'), ' flight ', coalesce(flight_iata, 'None'),
    ' is currently in the air, flying from ',
    coalesce(departure_airport, 'None'), ' (', coalesce(departure_iata, 'None'), ') to ',
    coalesce(arrival_airport, 'None'), ' (', coalesce(arrival_iata, 'None'), ')') AS flight_info
FROM (
    SELECT message_id, (place - 1)::INTEGER AS flight_index,
        item ->> 'flight_date' AS flight_date, item ->> 'flight_status' AS flight_status,
        {_fields("departure", _AIRPORT_FIELDS)},
        {_fields("departure", "delay", "INTEGER")},
        {_fields("departure", _TIME_FIELDS, "TIMESTAMPTZ")},
        {_fields("arrival", _AIRPORT_FIELDS + " baggage")},
        {_fields("arrival", "delay", "INTEGER")},
        {_fields("arrival", _TIME_FIELDS, "TIMESTAMPTZ")},
        {_fields("airline", "name iata icao")},
        item ->> '$.flight.iata' AS flight_number,
        {_fields("flight", "iata icao")},
        {_fields("flight.codeshared", _CODESHARE_FIELDS)}
    FROM (
        SELECT message_id, unnest(data) AS item, generate_subscripts(data, 1) AS place
        FROM {topic("flight_responses", "data JSON[]")})
    WHERE json_type(item) = 'OBJECT')"""

_HOURLY_FLIGHTS = tumble(f"({FLATTENED_FLIGHTS})", "arrival_scheduled", "1 hour")


def _arrivals_and_departures_sql(key_field: str, key_alias: str) -> str:
    arrivals, departures = (
        f"""(SELECT {direction}_{key_field} AS {key_alias}, window_start, window_end,
            count(*) AS total_flights_{direction} FROM {_HOURLY_FLIGHTS} GROUP BY ALL)"""
        for direction in ("arrival", "departure")
    )
    return f"SELECT * FROM {arrivals} NATURAL JOIN {departures}"


AIRPORT_HOURLY_FLIGHTS = _arrivals_and_departures_sql("airport", "airport")

TIMEZONE_HOURLY_FLIGHTS = _arrivals_and_departures_sql("timezone", "zone_name")

AIRLINE_HOURLY_FLIGHTS = f"""
SELECT airline_name, window_start, window_end, count(airline_name) AS total_flights
FROM {_HOURLY_FLIGHTS} GROUP BY ALL"""
