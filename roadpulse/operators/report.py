"""The nightly report and the aggregates it is built from.

Plan shape for any number of days at once:

    readings --(partial agg)--> hourly groups  (day, sensor, junction, hour)
             --(agg)--------->  one row per (day, sensor): peak group + total
    alerts   --(partial agg)--> alert counts   (day, sensor)
    peaks LEFT JOIN counts on (day, sensor)

Both join sides come out of aggregates hash-partitioned on (day, sensor), so
the join reuses that partitioning.  The vehicle total is summed from the
hourly groups, so the readings are scanned once.  Every aggregate is
algebraic (count, sum, min_by), so a sensor sending a third of all readings
is pre-aggregated map-side and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions import hour_label, recommendation, yes_no
from roadpulse.functions.rounding import hundredths_to_decimal, ratio_half_even
from roadpulse.functions.scoring import speed_hundredths
from roadpulse.functions.time import local_date, local_hour, on_utc_days, utc_date

DAY_SENSOR = ["report_date", "sensor_id"]
HOUR_GROUP = ["report_date", "sensor_id", "junction_name", "hour"]


def hourly_groups(readings: DataFrame, alert_flag: Column | None = None, zone: str = "UTC") -> DataFrame:
    """Exact sums per (report_date, sensor_id, junction_name, hour), UTC.

    Columns: the group keys, ``n`` readings, ``vehicles`` and ``speed_h``
    (speed sum in hundredths), plus ``alerts`` when ``alert_flag`` marks the
    readings that raised an alert.  ``readings`` needs sensor_id,
    junction_name, event_time, vehicle_count and a two-decimal avg_speed.
    Days and hours are those of ``zone`` (UTC by default).
    """
    extra = [] if alert_flag is None else [alert_flag.alias("is_alert")]
    counts = [] if alert_flag is None else [F.count_if("is_alert").alias("alerts")]
    return (
        readings.select(
            local_date("event_time", zone).alias("report_date"),
            "sensor_id",
            "junction_name",
            local_hour("event_time", zone).alias("hour"),
            F.col("vehicle_count").cast("long").alias("vehicle_count"),
            speed_hundredths(F.col("avg_speed")).alias("speed_h"),
            *extra,
        )
        .groupBy(*HOUR_GROUP)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("vehicle_count").alias("vehicles"),
            F.sum("speed_h").alias("speed_h"),
            *counts,
        )
    )


def exact_mean_key(total: Column, n: Column) -> Column:
    """``total / n`` as a wide decimal: equal ratios compare equal, unequal ones apart."""
    return total.cast("decimal(38,18)") / n


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Readings, vehicle total and mean count and speed per sensor, junction name and UTC hour."""
    return hourly_groups(readings).select(
        *HOUR_GROUP,
        F.col("n").alias("readings"),
        F.col("vehicles").alias("total_vehicles"),
        (F.col("vehicles") / F.col("n")).alias("mean_vehicle_count"),
        (F.col("speed_h") / (F.col("n") * 100)).alias("mean_speed"),
    )


def ranked_hours(readings: DataFrame) -> DataFrame:
    """Each sensor-day's hourly groups ranked by mean count (desc), hour, junction name.

    Rank 1 is the peak the report uses.  The window partitions are one
    sensor-day each (at most 24 hours times its junction names).
    """
    g = hourly_groups(readings)
    w = Window.partitionBy(*DAY_SENSOR).orderBy(
        exact_mean_key(F.col("vehicles"), F.col("n")).desc(), F.col("hour"), F.col("junction_name")
    )
    return g.select(
        *HOUR_GROUP,
        (F.col("vehicles") / F.col("n")).alias("mean_vehicle_count"),
        F.row_number().over(w).alias("hour_rank"),
    )


def _peak_and_total(hourly: DataFrame) -> DataFrame:
    """One row per sensor-day: its peak hourly group and the day's vehicle (and alert) total."""
    order = F.struct(
        (-exact_mean_key(F.col("vehicles"), F.col("n"))).alias("neg_mean"),
        F.col("hour"),
        F.col("junction_name"),
    )
    peak = F.min_by(F.struct("hour", "junction_name", "n", "vehicles", "speed_h"), order)
    alerts = [F.sum("alerts").alias("alerts")] if "alerts" in hourly.columns else []
    return hourly.groupBy(*DAY_SENSOR).agg(
        peak.alias("peak"),
        F.sum("vehicles").alias("total_vehicles_day"),
        *alerts,
    )


def _rounded_peak_means() -> list[Column]:
    n = F.col("peak.n")
    return [
        hundredths_to_decimal(ratio_half_even(F.col("peak.vehicles") * 100, n), 8).alias("peak_vehicle_count"),
        hundredths_to_decimal(ratio_half_even(F.col("peak.speed_h"), n), 5).alias("peak_avg_speed"),
    ]


def peak_hours(readings: DataFrame) -> DataFrame:
    """Per sensor-day, the hourly group with the highest exact mean count.

    Ties go to the earliest hour, then the smallest junction name by code
    point.  Means are rounded half-even to two decimals (25.125 -> 25.12).
    """
    return _peak_and_total(hourly_groups(readings)).select(
        *DAY_SENSOR,
        F.col("peak.junction_name").alias("junction_name"),
        F.col("peak.hour").alias("peak_hour"),
        *_rounded_peak_means(),
        F.col("peak.n").alias("readings"),
    )


def daily_vehicle_totals(readings: DataFrame) -> DataFrame:
    """Vehicles and readings per sensor and UTC day, over all junction names."""
    return (
        readings.select(utc_date("event_time").alias("report_date"), "sensor_id", "vehicle_count")
        .groupBy(*DAY_SENSOR)
        .agg(F.sum(F.col("vehicle_count").cast("long")).alias("total_vehicles"), F.count(F.lit(1)).alias("readings"))
    )


def daily_alert_counts(alerts: DataFrame, zone: str = "UTC") -> DataFrame:
    """Alert rows per sensor and day of alert_time (UTC by default), replays included."""
    return (
        alerts.select(local_date("alert_time", zone).alias("alert_date"), "sensor_id")
        .groupBy("alert_date", "sensor_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


def daily_report(
    readings: DataFrame,
    alerts: DataFrame,
    intervention_alerts: int = config.INTERVENTION_ALERTS,
    zone: str = "UTC",
) -> DataFrame:
    """The nightly report for every day present in ``readings``.

    One row per (report_date, sensor_id) with readings; sensors with alerts
    but no readings get no row.  ``alerts`` needs sensor_id and alert_time.
    Report days and peak hours are those of ``zone`` (UTC by default).
    """
    peaks = _peak_and_total(hourly_groups(readings, zone=zone))
    counts = daily_alert_counts(alerts, zone).withColumnRenamed("alert_date", "report_date")
    return _report_columns(peaks.join(counts, DAY_SENSOR, "left"), intervention_alerts)


def daily_report_with_alert_flag(
    readings: DataFrame,
    alert_flag: Column,
    intervention_alerts: int = config.INTERVENTION_ALERTS,
) -> DataFrame:
    """The nightly report when alerts are a subset of the readings, marked by ``alert_flag``.

    One pass: the alert count is summed with the hourly groups, so there is
    no second scan and no join.
    """
    return _report_columns(_peak_and_total(hourly_groups(readings, alert_flag)), intervention_alerts)


def _report_columns(joined: DataFrame, intervention_alerts: int) -> DataFrame:
    alert_count = F.coalesce(F.col("alerts"), F.lit(0)).cast("int")
    return joined.select(
        *DAY_SENSOR,
        F.col("peak.junction_name").alias("junction_name"),
        F.col("peak.hour").alias("peak_hour"),
        *_rounded_peak_means(),
        F.col("total_vehicles_day"),
        alert_count.alias("alert_count_day"),
        (alert_count >= intervention_alerts).alias("intervention_needed"),
    )


def alert_only_sensors(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Sensor-days with alert rows but no reading rows, which the report leaves out."""
    reported = (
        readings.select(utc_date("event_time").alias("alert_date"), "sensor_id").distinct()
    )
    return daily_alert_counts(alerts).join(reported, ["alert_date", "sensor_id"], "left_anti")


def junction_renames(readings: DataFrame) -> DataFrame:
    """Sensor-days whose readings carry two or more distinct junction names (exact text)."""
    names = (
        readings.select(utc_date("event_time").alias("report_date"), "sensor_id", "junction_name")
        .groupBy(*DAY_SENSOR)
        .agg(F.array_sort(F.collect_set("junction_name")).alias("names"))
    )
    return names.select(*DAY_SENSOR, "names", F.size("names").alias("name_count")).where(
        F.col("name_count") >= 2
    )


def date_spine(spark, first: dt.date, last: dt.date, name: str = "day") -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name)
    )


def daily_availability(readings: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Readings per UTC day in [first, last], with a row for every day, including empty ones."""
    counts = (
        readings.where(on_utc_days("event_time", first, last))
        .select(utc_date("event_time").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    spine = date_spine(readings.sparkSession, first, last)
    n = F.coalesce(F.col("readings"), F.lit(0)).cast("long")
    return spine.join(counts, "day", "left").select("day", n.alias("readings"), (n > 0).alias("has_data"))


def peak_hour_distribution(report: DataFrame) -> DataFrame:
    """How many sensors peak in each hour of each day, and how many of them are flagged."""
    return report.groupBy("report_date", "peak_hour").agg(
        F.count(F.lit(1)).alias("sensors"),
        F.count_if(F.col("intervention_needed")).alias("flagged"),
    )


def format_report(report: DataFrame) -> DataFrame:
    """The ten export columns: hour label, means as doubles, YES/NO and recommendation."""
    flag = F.col("intervention_needed")
    return report.select(
        "report_date",
        "sensor_id",
        "junction_name",
        hour_label(F.col("peak_hour")).alias("peak_hour_label"),
        F.col("peak_vehicle_count").cast("double").alias("avg_vehicles_peak_hour"),
        F.col("peak_avg_speed").cast("double").alias("avg_speed_peak_hour_kmh"),
        "total_vehicles_day",
        F.col("alert_count_day").alias("critical_alerts_day"),
        yes_no(flag).alias("intervention_needed"),
        recommendation(flag).alias("recommendation"),
    )


EXPORT_COLUMNS = [
    "report_date",
    "sensor_id",
    "junction_name",
    "peak_hour_label",
    "avg_vehicles_peak_hour",
    "avg_speed_peak_hour_kmh",
    "total_vehicles_day",
    "critical_alerts_day",
    "intervention_needed",
    "recommendation",
]

REPORT_COLUMN_NAMES = [
    "report_date",
    "sensor_id",
    "junction_name",
    "peak_hour",
    "peak_vehicle_count",
    "peak_avg_speed",
    "total_vehicles_day",
    "alert_count_day",
    "intervention_needed",
]
