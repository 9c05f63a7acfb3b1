"""Streaming jobs that compute current and estimated household bills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from freshet.operators.joins import without
from freshet.plans.energy import views
from freshet.sources.inputs import changes, table
from freshet.streaming.batch import Batch
from freshet.streaming.job import Job

METER_KEYS = ("meter_id",)


class _MeteringJob(Job):
    """Maintain each meter's net energy per window and customer count per price plan."""

    inputs = {"readings": table("meter_readings"), "customers": changes("customers")}
    mirrors = ("customers",)
    keyed_tables = {
        "window_totals": views.METER_WINDOW_KEYS,
        "net_energy": views.METER_WINDOW_KEYS,
        "plans": views.METER_PLAN_KEYS,
    }

    def update(self, batch: Batch) -> None:
        def compute_net_energy(totals: DataFrame) -> DataFrame:
            return views.with_month_and_day(views.net_energy(totals))

        batch.mirror("customers")
        batch.accumulate("window_totals", views.window_totals(batch["readings"]))
        batch.refresh("net_energy", compute_net_energy, "window_totals")
        plan_deltas = views.count_customers_per_plan(
            batch.delta("customers"), col("weight")
        )
        batch.accumulate(
            "plans", plan_deltas, finish=lambda plans: plans.filter("customers > 0")
        )


class EnergyBillingJob(_MeteringJob):
    """Maintain each household's month-to-date bill under its current price plan.

    A plan change recomputes all of the meter's monthly bills and deletes the previous plan's bills.
    """

    keyed_tables = {
        **_MeteringJob.keyed_tables,
        "monthly_usage": views.METER_MONTH_KEYS,
        "bills": METER_KEYS,
    }
    sorted_by = {
        "net_energy": views.METER_WINDOW_KEYS,
        "monthly_usage": views.METER_MONTH_KEYS,
    }

    def update(self, batch: Batch) -> None:
        super().update(batch)
        batch.refresh("monthly_usage", views.monthly_usage, "net_energy")
        batch.refresh("bills", views.current_bills, "monthly_usage", "plans")


class BillEstimateJob(_MeteringJob):
    """Maintain month-end energy and bill estimates for each household.

    The latest day across all meters is excluded as incomplete. When it advances, the previously
    excluded day is included for every meter with data on that day, even those with no new readings.
    """

    keyed_tables = {
        **_MeteringJob.keyed_tables,
        "daily_usage": views.METER_DAY_KEYS,
        "latest_day": ("_day",),
        "estimates": views.METER_MONTH_KEYS,
    }
    sorted_by = {
        "net_energy": views.METER_WINDOW_KEYS,
        "daily_usage": views.METER_DAY_KEYS,
    }

    def update(self, batch: Batch) -> None:
        super().update(batch)
        batch.refresh("daily_usage", views.daily_usage, "net_energy")
        days = batch.written("daily_usage").select("_day")
        if not batch.is_first:
            days = days.union(batch.previous("latest_day"))
        batch.overwrite("latest_day", days.agg(F.max("_day").alias("_day")))

        latest_day = batch.read("latest_day")
        completed_day_scope = batch.scope(
            ["_day"], without(batch.previous("latest_day"), latest_day)
        )
        refresh_scope = batch.scope(
            views.METER_MONTH_KEYS,
            batch.written("daily_usage"),
            batch.previous("daily_usage", completed_day_scope),
            batch.previous("daily_usage", batch.touched(METER_KEYS, "plans")),
        )
        usage = views.usage_for_complete_days(
            batch.read("daily_usage", refresh_scope), latest_day
        )
        plans = batch.read("plans", batch.scope(METER_KEYS, usage))
        batch.replace("estimates", refresh_scope, views.estimated_bills(usage, plans))
