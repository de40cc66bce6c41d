"""Operators over the stored report history, which reruns fill with copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.windows import revision_order

BUSINESS_COLUMNS = [
    "junction_name",
    "peak_hour",
    "peak_vehicle_count",
    "peak_avg_speed",
    "total_vehicles_day",
    "alert_count_day",
    "intervention_needed",
]


def latest_report_rows(history: DataFrame) -> DataFrame:
    """One current row per (report_date, sensor_id): greatest generated_at (null oldest), then id."""
    cols = history.columns
    return (
        history.groupBy("report_date", "sensor_id")
        .agg(F.max_by(F.struct(*cols), revision_order("generated_at", "id")).alias("row"))
        .select(*(F.col(f"row.{c}").alias(c) for c in cols))
    )


def report_duplicates(history: DataFrame) -> DataFrame:
    """Sensor-days stored more than once, and whether the copies disagree on any business column."""
    differs = None
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in BUSINESS_COLUMNS:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
        d = F.col(f"min_{c}") != F.col(f"max_{c}")
        differs = d if differs is None else differs | d
    return (
        history.groupBy("report_date", "sensor_id")
        .agg(*aggs)
        .where(F.col("copies") >= 2)
        .select("report_date", "sensor_id", "copies", differs.alias("conflicting"))
    )


def repeat_interventions(history: DataFrame) -> DataFrame:
    """Per sensor over current report rows: days reported, days flagged, last flagged day."""
    flag = F.col("intervention_needed")
    return (
        latest_report_rows(history)
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("days_reported"),
            F.count_if(flag).alias("days_flagged"),
            F.max(F.when(flag, F.col("report_date"))).alias("last_flagged"),
        )
    )
