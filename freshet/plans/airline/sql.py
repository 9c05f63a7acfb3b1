"""DuckDB reference SQL for the airline queries."""

from freshet.plans.sql import AS_OF, topic

_PASSENGERS = topic(
    "passengers",
    """flight_id VARCHAR, passenger_ref_number VARCHAR, flight_number VARCHAR, carrier_code VARCHAR,
    departure_time TIMESTAMPTZ, contact_info VARCHAR, opted_in BOOLEAN""",
)
_CHECKINS = topic(
    "checkins",
    "flight_id VARCHAR, flight_number VARCHAR, class VARCHAR, passenger_ref_number VARCHAR",
)
_MEALS = topic("meals", "flight_id VARCHAR, class VARCHAR, available_meals INTEGER")

CHECKIN_NOTIFICATIONS = f"""
SELECT * EXCLUDE (ingested_at, opted_in) FROM {_PASSENGERS}
WHERE opted_in AND departure_time > {AS_OF} - INTERVAL '72 hours'
    AND departure_time <= {AS_OF} - INTERVAL '48 hours'"""

MEAL_STATUS = f"""
SELECT *,
    if(0.95 * checked_in_passengers > available_meals, 'Meal Shortage', 'Sufficient Meals')
        AS meal_status
FROM (
    SELECT flight_id, flight_number, class AS cabin_class, available_meals,
        count(passenger_ref_number) AS checked_in_passengers
    FROM {_CHECKINS} LEFT JOIN {_MEALS} USING (flight_id, class) GROUP BY ALL)"""

MEAL_SHORTAGES = f"SELECT * FROM ({MEAL_STATUS}) WHERE meal_status = 'Meal Shortage'"
