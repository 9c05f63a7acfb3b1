"""Schema definitions for all inputs: raw tables, their feeds, and JSON topics."""

from pyspark.sql.types import StructType

# Metadata columns on every change log row, in addition to the source table's columns.
CHANGE_HEADER_SCHEMA = (
    "seq bigint, table_name string, op string, committed_at timestamp"
)

TABLE_SCHEMAS = {
    "web_logs": """
        request_timestamp timestamp, ip_address string, user_agent string, url string,
        http_method string, status_code int, response_time int, referrer string, user_id string,
        username string, user_action string, security_level string""",
    "site_visits": """
        page_id bigint, user_id bigint, user_action string, action_time timestamp,
        ingested_at timestamp""",
    "db_changes": """
        seq bigint, table_name string, op string, row_id bigint, committed_at timestamp,
        username string, first_name string, last_name string, age int, city string, email string,
        registration_date date, last_login timestamp, address string, product_name string,
        brand string, category string, supplier_name string, base_price decimal(18,2),
        stock_level int, reorder_threshold int, user_id bigint, product_id bigint,
        sale_timestamp timestamp, quantity int, total_price decimal(18,2), meter_id bigint,
        price_plan string""",
    "market_feed": """
        asset_id bigint, feed string, event_time timestamp, price decimal(18,2), volume int,
        bid_price decimal(18,2), ask_price decimal(18,2), sector string,
        historical_volatility double, sector_performance double, sentiment_score double,
        trade_id bigint, buyer_id bigint, seller_id bigint, rolling_volume int""",
    "book_records": """
        symbol string, feed string, venue string, ts_event timestamp, order_id bigint,
        order_action string, side string, price bigint, order_size int,
        levels array<struct<bid_px bigint, ask_px bigint>>""",
    "marketing_feed": """
        campaign_id string, feed string, event_time timestamp, event_id string, user_id bigint,
        event_type string, amount decimal(18,2), channel_type string, utm_source string,
        utm_medium string, utm_campaign string, variant_id string, campaign_name string,
        campaign_type string, start_date timestamp, end_date timestamp, budget decimal(18,2),
        target_audience string, variant_name string, variant_type string,
        content_details string""",
    "stock_feed": """
        product_id bigint, feed string, event_time timestamp, quantity int, customer_id string,
        warehouse_id bigint, stock_level int, reorder_point int, warehouse_location string,
        sale_id bigint""",
    "betting_feed": """
        position_id bigint, feed string, event_time timestamp, user_id bigint, league string,
        position_name string, stake_amount double, expected_return double, max_risk double,
        fair_value double, current_odds double, bookmaker string, market_price double, volume int,
        username string, preferred_league string, avg_bet_size double, risk_tolerance string,
        bet_amount double, bet_result string, profit_loss double""",
    "meter_readings": "meter_id bigint, feed string, event_time timestamp, energy double",
    "machine_readings": """
        machine_id string, winding_temperature int, ambient_temperature int,
        vibration_level double, current_draw double, voltage_level double, nominal_speed double,
        power_consumption double, efficiency double, ts timestamp""",
    "road_passages": """
        road_id string, feed string, event_time timestamp_ntz, device_id string,
        vehicle_speed_kph double, exit_time timestamp_ntz, vehicle_type string,
        license_plate string""",
    "topic_messages": "message_id bigint, topic string, ingested_at timestamp, payload string",
    "help_texts": "text_id bigint, feed string, text string",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# For tables that contain multiple feeds, the columns used by each `feed` value.
FEED_COLUMNS = {
    "help_texts": dict.fromkeys(("article", "question"), "text_id text"),
    "market_feed": {
        "tick": "asset_id event_time price bid_price ask_price volume",
        "enrichment": """asset_id event_time sector historical_volatility sector_performance
            sentiment_score""",
        "trade": "trade_id asset_id event_time price volume buyer_id seller_id",
        "quote": "asset_id event_time price bid_price ask_price rolling_volume",
    },
    "book_records": {
        "order": "ts_event symbol venue order_id order_action side price order_size",
        "quote": "ts_event symbol venue levels",
    },
    "marketing_feed": {
        "event": """event_id event_time user_id campaign_id variant_id event_type amount
            channel_type utm_source utm_medium utm_campaign""",
        "campaign": """campaign_id campaign_name campaign_type start_date end_date budget
            target_audience""",
        "variant": "variant_id campaign_id variant_name variant_type content_details",
    },
    "stock_feed": {
        "purchase": "product_id event_time quantity customer_id",
        "restock": "product_id event_time quantity",
        "inventory": """warehouse_id product_id event_time stock_level reorder_point
            warehouse_location""",
        "sale": "sale_id warehouse_id product_id event_time quantity",
    },
    "betting_feed": {
        "position": """position_id user_id event_time league position_name stake_amount
            expected_return max_risk fair_value current_odds""",
        "price": "position_id event_time bookmaker market_price volume",
        "profile": "user_id username preferred_league avg_bet_size risk_tolerance",
        "bet": "user_id position_id event_time bet_amount bet_result profit_loss",
    },
}

# Maps each database table in `db_changes` to its primary key and non-key columns.
DATABASE_TABLES = {
    "users": (
        "user_id",
        "username first_name last_name age city email registration_date last_login address",
    ),
    "products": (
        "product_id",
        "product_name brand category supplier_name base_price stock_level reorder_threshold",
    ),
    "sales": ("sale_id", "user_id product_id sale_timestamp quantity total_price"),
    "customers": ("customer_id", "meter_id address price_plan"),
}

_FLIGHT_FIELDS = (
    "flight_id string, flight_number string, carrier_code string, flight_date string"
)
_AIRPORT_FIELDS = "airport string, timezone string, iata string, icao string, terminal string, gate string"

# These timestamps are nested in an array, so they remain strings until the flights are flattened.
FLIGHT_TIME_FIELDS = (
    "scheduled",
    "estimated",
    "actual",
    "estimated_runway",
    "actual_runway",
)
_TIMETABLE_FIELDS = "delay int, " + ", ".join(
    f"{name} string" for name in FLIGHT_TIME_FIELDS
)

TOPIC_SCHEMAS = {
    "website_visits": "timestamp timestamp, user_id bigint, page_id bigint, action string",
    "user_risk": "id bigint, risk int, cost int, time timestamp",
    "machine_sensors": "sensor_id bigint, temperature double, reading_ts timestamp",
    "purchase_constant": """
        order_id string, customer_id string, prod string, quant_in int, tot_amnt_in double,
        ts timestamp""",
    "purchase_varying": """
        order_id string, customer_id string, prod string, quant_out int, tot_amnt_out double,
        ts timestamp""",
    "wiki_edits": """
        contributor string, title string, timestamp timestamp, registration timestamp,
        gender string, edit_count string""",
    "wiki_changes": "user string, title string, timestamp timestamp",
    "wiki_contributions": "user string, title string, timestamp timestamp",
    "wiki_users": "name string, gender string, registration timestamp, editcount bigint",
    "trucks": """
        truck_id bigint, truck_model string, capacity_tons int, manufacture_year int,
        current_location string""",
    "drivers": """
        driver_id bigint, driver_name string, license_number string, assigned_truck_id bigint""",
    "warehouses": "warehouse_id string, location string, capacity_tons int",
    "shipments": """
        shipment_id string, origin string, destination string, shipment_weight int,
        truck_id bigint""",
    "routes": """
        route_id string, truck_id bigint, driver_id bigint, estimated_departure_time timestamp,
        estimated_arrival_time timestamp, distance_km int""",
    "fuel": """
        fuel_log_id string, truck_id bigint, fuel_date timestamp, liters_filled int,
        fuel_station string""",
    "maintenance": """
        maintenance_id string, truck_id bigint, maintenance_date timestamp, cost_usd int""",
    "passengers": f"""
        {_FLIGHT_FIELDS}, origin string, passenger_ref_number string, departure_time timestamp,
        opted_in boolean, contact_info string""",
    "checkins": f"{_FLIGHT_FIELDS}, passenger_ref_number string, checkin_time timestamp, class string",
    "meals": f"{_FLIGHT_FIELDS}, class string, available_meals int, update_time timestamp",
    "flight_responses": f"""
        data array<struct<
            flight_date string,
            flight_status string,
            departure struct<{_AIRPORT_FIELDS}, {_TIMETABLE_FIELDS}>,
            arrival struct<{_AIRPORT_FIELDS}, baggage string, {_TIMETABLE_FIELDS}>,
            airline struct<name string, iata string, icao string>,
            flight struct<
                iata string,
                icao string,
                codeshared struct<
                    airline_name string, airline_iata string, airline_icao string,
                    flight_number string, flight_iata string>>>>""",
    "questions": "question string, embedding array<double>",
}


def topic_schemas(*topics: str) -> dict[str, StructType]:
    """Return the declared schemas of `topics`, keyed by topic name."""
    return {topic: StructType.fromDDL(TOPIC_SCHEMAS[topic]) for topic in topics}
