"""Synthetic edge-case rows concentrated on a few keys and on window and threshold boundaries.

Each value is sampled independently from a short list, so ties, nulls and near misses are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from freshet.functions.time import DAY, HOUR, MINUTE, ZERO_DURATION, SECOND
from freshet.sources.schemas import (
    DATABASE_TABLES,
    FEED_COLUMNS,
    TABLE_SCHEMAS,
    TOPIC_SCHEMAS,
    topic_schemas,
)

REFERENCE_TIME = datetime(2024, 3, 12, 10)
TIME_OFFSETS = (
    [ZERO_DURATION] * 8
    + [MINUTE * n for n in range(1, 11)]
    + [DAY * n for n in (2, 3, 4, 7)]
)
TIME_OFFSETS += [
    HOUR * 3,
    HOUR * 4,
    HOUR * 18,
    REFERENCE_TIME - datetime(2024, 3, 1),
    REFERENCE_TIME - datetime(1970, 1, 1),
]
JITTER = [
    ZERO_DURATION,
    ZERO_DURATION,
    timedelta.resolution,
    -timedelta.resolution,
    SECOND,
    SECOND * 3,
]

VALUES_BY_TYPE = {
    LongType: [1, 2, 3, -1, 2**40],
    IntegerType: [
        0,
        1,
        2,
        3,
        5,
        -1,
        19,
        20,
        21,
        35,
        50,
        400,
        1000,
        1001,
        2**31 - 1,
        -(2**31),
    ],
    DoubleType: [0.0, 0.5, 1.0, 2.0, 5.0, -1.0, -8.0, 200.0],
    DecimalType: [
        Decimal(cents) / 100 for cents in (0, 5, 100, 101, 105, 120, -101, 10**13)
    ],
    StringType: ["a", "A", "a ", "", "é", "é", "～", "\U0001f600"],
    BooleanType: [True, False],
    DateType: [date(2024, 2, 29)],
}
VALUES_BY_COLUMN = {
    "op": ["insert", "update", "update", "delete"],
    "table_name": list(DATABASE_TABLES),
    "row_id": [*VALUES_BY_TYPE[LongType], *range(4, 20)],
    "age": [0, 20, 21, 22, 24, 35],
    "price_plan": ["tier", "time of use", "Tier"],
    "user_action": [
        "login",
        "logout",
        "view_page",
        "scroll_page",
        "close_window",
        "Login",
        "",
    ],
    "order_action": ["A", "C", "C", "M", "c"],
    "order_size": [1000, 1001],
    "side": ["B", "A"],
    "symbol": ["a", "A"],
    "venue": ["a"],
    "bid_px": [1, 2, -1, 2**40 + 2**33],
    "event_type": ["impression", "click", "conversion", "Click"],
    "campaign_type": ["ab_test", "regular"],
    "bet_result": ["Win", "Loss", "win"],
    "profit_loss": [-2.0, 0.0, 1.0],
    "gender": ["unknown", "female", ""],
    "edit_count": ["999", " +1000", "-1", "", "1.5"],
    "asset_id": range(20),
    "truck_id": range(12),
    "scheduled": ["2024-03-12T09:00:00Z", "2024-03-12T10:59:59+01:00", "2024-03-12"],
}
FEED_NAMES = FEED_COLUMNS | {
    "meter_readings": ["consumed", "produced"],
    "road_passages": ["sensor", "camera"],
}
NON_NULL_COLUMNS = {
    "feed",
    "topic",
    "ingested_at",
    "committed_at",
    "op",
    "row_id",
    "table_name",
}
ID_COLUMNS = {"seq", "message_id", "doc_id", "vec_id", "text_id"}
MISTYPED_VALUES = ["7", 1.5, True, [], {}]


def generate_edge_case_rows(
    table: str, num_rows: int, rng: random.Random
) -> list[dict]:
    """Generate rows for a raw table, with negative IDs to avoid collisions with real ones."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    topics = list(topic_schemas(*TOPIC_SCHEMAS).items())
    rows = []
    for index in range(num_rows):
        row = {
            field.name: _random_value(field.name, field.dataType, rng)
            for field in schema
        }
        row |= dict.fromkeys(ID_COLUMNS & row.keys(), -1 - index)
        if "feed" in row:
            row["feed"] = rng.choice([*FEED_NAMES[table]] * 4 + ["unknown"])
        if "topic" in row:
            row["topic"], topic_schema = rng.choice(topics)
            row["payload"] = json.dumps(
                _random_value("", topic_schema, rng, in_json=True), default=str
            )
        rows.append(row)
    return rows


def _random_value(
    name: str, dtype: DataType, rng: random.Random, in_json: bool = False
) -> object:
    if name not in NON_NULL_COLUMNS and rng.random() < 0.1:
        return rng.choice([None, *MISTYPED_VALUES]) if in_json else None
    if name in VALUES_BY_COLUMN:
        return rng.choice(VALUES_BY_COLUMN[name])
    match dtype:
        case TimestampType():
            return REFERENCE_TIME - rng.choice(TIME_OFFSETS) - rng.choice(JITTER)
        case TimestampNTZType():
            return (
                REFERENCE_TIME
                + 8 * HOUR
                - rng.randrange(45) * MINUTE
                - rng.choice(JITTER)
            )
        case ArrayType():
            length = rng.randrange(3)
            return [
                _random_value(name, dtype.elementType, rng, in_json)
                for _ in range(length)
            ]
        case StructType():
            return {
                field.name: _random_value(field.name, field.dataType, rng, in_json)
                for field in dtype
            }
        case FloatType():
            return rng.uniform(-1, 1)
    return rng.choice(VALUES_BY_TYPE[type(dtype)])
