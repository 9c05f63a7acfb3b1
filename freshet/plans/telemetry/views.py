"""Views of machine readings. All statistics exclude rows with a null machine ID or timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lag,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from freshet.functions.time import MINUTE, timestamp_literal, window_start
from freshet.operators.joins import drop_nulls
from freshet.operators.windows import WINDOW, group_by_window

METRICS = (
    "winding_temperature",
    "ambient_temperature",
    "vibration_level",
    "current_draw",
    "voltage_level",
    "nominal_speed",
    "power_consumption",
    "efficiency",
)

# Monitored metric -> (spike alert, rising-trend alert), in order of precedence.
ANOMALY_ALERTS = {
    "winding_temperature": (
        "Anomalous Winding Temperature",
        "Rising Winding Temperature",
    ),
    "vibration_level": ("Anomalous Vibration Level", "Increasing Vibration"),
    "current_draw": ("Anomalous Current Draw", "Rising Current Draw"),
    "voltage_level": ("Anomalous Voltage Level", "Rising Voltage Level"),
    "power_consumption": ("Anomalous Power Consumption", "Rising Power Consumption"),
}
SPIKE_DEVIATIONS, RISE_DEVIATIONS = 3, 2

# Metric -> (signed threshold relative to the baseline, alert), in order of precedence.
MAINTENANCE_ALERTS = {
    "winding_temperature": (5, "Potential Overheating"),
    "vibration_level": (0.1, "Increased Vibration"),
    "current_draw": (2, "Possible overcurrent condition"),
    "efficiency": (-5, "Efficiency Drop"),
}
BASELINE_AGE = 5 * MINUTE

# A threshold must be exceeded by this margin, so floating-point noise never raises an alert.
FLOAT_TOLERANCE = 1e-9


def minute_means(readings: DataFrame) -> DataFrame:
    """Return the mean of each metric per machine and minute."""
    return _group_by_machine_minute(readings).agg(
        *(avg(metric).alias(f"avg_{metric}") for metric in METRICS)
    )


def minute_stats(readings: DataFrame) -> DataFrame:
    """Return `minute_means` plus the standard deviations, maxima and counts needed for alerts."""
    return _group_by_machine_minute(readings).agg(
        *(avg(metric).alias(f"avg_{metric}") for metric in METRICS),
        *(stddev_pop(metric).alias(f"stddev_{metric}") for metric in ANOMALY_ALERTS),
        *(
            F.max(metric).cast("double").alias(f"max_{metric}")
            for metric in ANOMALY_ALERTS
        ),
        *(F.count(metric).alias(f"count_{metric}") for metric in MAINTENANCE_ALERTS),
    )


def anomaly_alerts(stats: DataFrame) -> DataFrame:
    """Return the windows in which a metric spikes or rises from the machine's previous window.

    Spikes take precedence over rises.
    """
    machine_window = Window.partitionBy("machine_id").orderBy("window_start")
    spikes, rises = [], []
    for metric, (spike_alert, rise_alert) in ANOMALY_ALERTS.items():
        mean, stddev, peak = (
            col(f"{stat}_{metric}") for stat in ("avg", "stddev", "max")
        )
        spike_excess = peak - mean - SPIKE_DEVIATIONS * stddev
        rise_excess = mean - lag(mean).over(machine_window) - RISE_DEVIATIONS * stddev
        spikes.append(
            when(
                spike_excess >= FLOAT_TOLERANCE,
                _build_alert_struct(spike_alert, metric),
            )
        )
        rises.append(
            when(
                rise_excess >= FLOAT_TOLERANCE, _build_alert_struct(rise_alert, metric)
            )
        )
    findings = stats.withColumn("finding", coalesce(*spikes, *rises))
    return drop_nulls(findings, "finding").select("machine_id", *WINDOW, "finding.*")


def minute_means_with_baselines(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Compute `minute_means` and each machine's `baselines` in a single pass over the readings."""
    is_before_cutoff = col("ts") < timestamp_literal(as_of - BASELINE_AGE)
    machine_window = Window.partitionBy("machine_id")

    def compute_baseline(metric: str) -> Column:
        historical_value = when(is_before_cutoff, col(metric))
        return try_divide(
            F.sum(F.sum(historical_value)).over(machine_window),
            F.sum(F.count(historical_value)).over(machine_window),
        )

    return _group_by_machine_minute(readings).agg(
        *(avg(metric).alias(f"avg_{metric}") for metric in METRICS),
        *(
            compute_baseline(metric).alias(f"baseline_{metric}")
            for metric in MAINTENANCE_ALERTS
        ),
    )


def maintenance_alerts(stats_with_baselines: DataFrame) -> DataFrame:
    """Return the windows in which a metric's mean deviates from its baseline beyond the threshold."""
    alerts = []
    for metric, (threshold, alert) in MAINTENANCE_ALERTS.items():
        excess = col(f"avg_{metric}") - col(f"baseline_{metric}") - threshold
        alerts.append(
            when((excess if threshold > 0 else -excess) >= FLOAT_TOLERANCE, alert)
        )
    stats_with_alerts = stats_with_baselines.select(
        "machine_id",
        *WINDOW,
        "avg_winding_temperature",
        "avg_vibration_level",
        "avg_current_draw",
        "avg_power_consumption",
        "avg_efficiency",
        coalesce(*alerts).alias("maintenance_alert"),
    )
    return drop_nulls(stats_with_alerts, "maintenance_alert")


def baselines(stats: DataFrame, readings: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each machine's metric means up to five minutes before `as_of`.

    If the cutoff falls mid-minute, the partial window is aggregated from `readings`.
    """
    cutoff = as_of - BASELINE_AGE
    cutoff_ts = timestamp_literal(cutoff)
    baseline_stats = stats.filter(col("window_end") <= cutoff_ts)
    if cutoff.second or cutoff.microsecond:
        in_partial_window = (col("ts") >= window_start(cutoff_ts, MINUTE)) & (
            col("ts") < cutoff_ts
        )
        baseline_stats = baseline_stats.unionByName(
            minute_stats(readings.filter(in_partial_window))
        )

    def compute_weighted_mean(metric: str) -> Column:
        count = col(f"count_{metric}")
        return try_divide(F.sum(col(f"avg_{metric}") * count), F.sum(count))

    means = (
        compute_weighted_mean(metric).alias(f"baseline_{metric}")
        for metric in MAINTENANCE_ALERTS
    )
    return baseline_stats.groupBy("machine_id").agg(*means)


def _group_by_machine_minute(readings: DataFrame) -> GroupedData:
    return group_by_window(
        drop_nulls(readings, "machine_id"), ["machine_id"], "ts", MINUTE
    )


def _build_alert_struct(alert: str, metric: str) -> Column:
    stat_cols = (
        col(f"{stat}_{metric}").alias(f"metric_{stat}")
        for stat in ("avg", "stddev", "max")
    )
    return struct(lit(alert).alias("anomaly_alert"), *stat_cols)
