"""Check that a small batch reads and writes a similar number of rows regardless of history size."""

import inspect
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from freshet import registry
from freshet.plans import DEFAULT_AS_OF
from freshet.session import unique_name
from freshet.sources.schemas import TABLE_SCHEMAS
from tests.events import EventLog, recording
from tests.support import JobWorkspace

SMALL_HISTORY_SIZE = 20_000
NEW_ROW_COUNT = 10
TIMESTAMP_LITERAL = "timestamp'2024-03-12 09:00:00'"


@dataclass
class RowTemplate:
    """SQL expressions that generate one row of `table` per `id`; `seq` increases across batches."""

    table: str
    values: str

    def of(self, ids_df: DataFrame) -> DataFrame:
        partial_df = ids_df.sparkSession.sql(
            f"SELECT {self.values} FROM {{ids}}", ids=ids_df
        )
        schema = StructType.fromDDL(TABLE_SCHEMAS[self.table])
        padded_df = partial_df.withColumns(
            {f.name: lit(None) for f in schema if f.name not in partial_df.columns}
        )
        return padded_df.select(
            *(col(field.name).cast(field.dataType) for field in schema)
        )


def changes(table: str, select_exprs: str) -> RowTemplate:
    return RowTemplate(
        "db_changes",
        f"seq, '{table}' table_name, 'update' op, id row_id, {select_exprs}",
    )


def sent(topic: str, fields: str) -> RowTemplate:
    return RowTemplate(
        "topic_messages",
        f"seq message_id, '{topic}' topic, to_json(struct({fields})) payload",
    )


def feed_template(table: str, feed: str, select_exprs: str) -> RowTemplate:
    return RowTemplate(
        table, f"'{feed}' feed, {TIMESTAMP_LITERAL} event_time, {select_exprs}"
    )


VISITS = RowTemplate(
    "site_visits",
    f"id div 2 page_id, id user_id, {TIMESTAMP_LITERAL} action_time, 'view' user_action",
)
USERS = changes(
    "users",
    f"concat('city', id div 2) city, 20 + seq % 7 age, {TIMESTAMP_LITERAL} last_login",
)
PRODUCTS = changes(
    "products", "concat('name', id) product_name, 9 stock_level, 2 base_price"
)
SALES = changes(
    "sales",
    f"id user_id, id product_id, {TIMESTAMP_LITERAL} sale_timestamp, 1 quantity, seq total_price",
)
PURCHASES = feed_template("stock_feed", "purchase", "id product_id, 1 quantity")
METERS = [
    *(
        feed_template("meter_readings", feed, "id meter_id, 1 energy")
        for feed in ("consumed", "produced")
    ),
    changes("customers", "id meter_id, 'tier' price_plan"),
]
FLEET = [
    sent(
        topic,
        "id truck_id, id assigned_truck_id, id driver_id, id destination, id location",
    )
    for topic in (
        "trucks",
        "drivers",
        "shipments",
        "warehouses",
        "routes",
        "fuel",
        "maintenance",
    )
]
BETTING = [
    feed_template(
        "betting_feed",
        feed,
        "id position_id, id user_id, seq market_price, 1 stake_amount",
    )
    for feed in ("position", "price", "profile", "bet")
]
MARKETING = (
    "id campaign_id, id variant_id, id user_id, seq event_id, 'conversion' event_type"
)

ROW_TEMPLATES_BY_JOB = {
    "airline.MealShortageJob": [
        sent(
            topic, "id flight_id, 'Y' class, 'X' carrier_code, '2024-03-12' flight_date"
        )
        for topic in ("checkins", "meals")
    ],
    "betting.BettingBehaviorJob": BETTING,
    "betting.PositionRiskJob": BETTING,
    "energy.BillEstimateJob": METERS,
    "energy.EnergyBillingJob": METERS,
    "fleet.FleetJoinJob": FLEET,
    "fleet.FleetOverviewJob": FLEET,
    "marketing.MarketingJob": [
        feed_template("marketing_feed", feed, MARKETING)
        for feed in ("event", "campaign", "variant")
    ],
    "pricing.DynamicPricingJob": [PRODUCTS, PURCHASES],
    "pricing.PricingSalesJob": [PRODUCTS, PURCHASES],
    "purchases.PurchaseBalanceJob": [
        sent(topic, "concat('c', id) customer_id, 1 quant_in, 1 quant_out")
        for topic in ("purchase_constant", "purchase_varying")
    ],
    "shop.ShopJob": [USERS, PRODUCTS, SALES],
    "shop.TopSpendersJob": [USERS, SALES],
    "telemetry.MachineMonitoringJob": [
        RowTemplate("machine_readings", f"id machine_id, {TIMESTAMP_LITERAL} ts")
    ],
    "telemetry.SensorTableJob": [sent("machine_sensors", "id sensor_id")],
    "users.CityAgeJob": [USERS],
    "users.UserMirrorJob": [USERS],
    "visits.PageStatsJob": [VISITS],
    "visits.TopPagesJob": [VISITS, USERS],
    "visits.VisitActionsJob": [VISITS, USERS],
    "visits.VisitEnrichmentJob": [VISITS, USERS],
    "warehouse.WarehouseInventoryJob": [
        feed_template(
            "stock_feed",
            feed,
            "id % 9 warehouse_id, id product_id, 1 quantity, 5 stock_level",
        )
        for feed in ("sale", "inventory")
    ],
}


def profile_incremental_batch(
    job_name: str, workspace: JobWorkspace, history_size: int
) -> EventLog:
    """Backfill `history_size` keys, then profile a batch that updates a few widely spaced keys."""
    job_type = registry.jobs()[job_name]
    spark = workspace.spark
    settings = {"as_of": DEFAULT_AS_OF, "table_name": unique_name("table")}
    settings = {
        key: settings[key]
        for key in settings.keys() & inspect.signature(job_type).parameters
    }

    def append_input(ids_df: DataFrame, seq_offset: int) -> None:
        for template in ROW_TEMPLATES_BY_JOB[job_name]:
            input_df = template.of(ids_df.withColumn("seq", col("id") + seq_offset))
            input_df.write.mode("append").parquet(
                f"{workspace.input}/{template.table}.parquet"
            )

    append_input(spark.range(history_size, numPartitions=4), 0)
    workspace.job(job_type, **settings).run()
    append_input(
        spark.range(1001, history_size, history_size // NEW_ROW_COUNT, 1), history_size
    )
    with recording(spark, workspace.root) as event_log:
        workspace.job(job_type, **settings).run()
    return event_log


@pytest.fixture(scope="module")
def recordings(spark, tmp_path_factory, for_each_name):
    root = tmp_path_factory.mktemp("histories")

    def profile_history_sizes(job_name: str) -> list[EventLog]:
        sizes = SMALL_HISTORY_SIZE, 10 * SMALL_HISTORY_SIZE
        return [
            profile_incremental_batch(
                job_name, JobWorkspace(spark, root / job_name / str(size)), size
            )
            for size in sizes
        ]

    return for_each_name(profile_history_sizes)


@pytest.mark.parametrize("name", ROW_TEMPLATES_BY_JOB)
def test_batch_io_less_than_doubles_with_10x_history(recordings, name):
    small_history_log, large_history_log = recordings[name].result()
    assert 0 < large_history_log.rows_read() < 2 * small_history_log.rows_read()
    assert 0 < large_history_log.rows_written() < 2 * small_history_log.rows_written()
