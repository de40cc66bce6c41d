"""Operators over the stored readings and alerts tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions import alert_message, congestion_index, congestion_level, utc_hour_start
from roadpulse.functions.time import utc_date, utc_hour, utc_iso_text

READING_IDENTITY = ["sensor_id", "junction_name", "event_time", "vehicle_count", "avg_speed"]


def critical_readings(readings: DataFrame, threshold: float = config.CRITICAL_SPEED_KMH) -> DataFrame:
    """Readings strictly slower than the critical speed (10.00 is not critical)."""
    return readings.where(F.col("avg_speed") < F.lit(threshold))


def congestion_scores(readings: DataFrame) -> DataFrame:
    """Single-reading index and level of every stored reading."""
    idx = congestion_index(F.col("avg_speed"), F.col("vehicle_count"))
    return readings.select("id", idx.alias("congestion_index")).withColumn(
        "congestion_level", congestion_level(F.col("congestion_index"))
    )


def alerts_from_readings(readings: DataFrame, threshold: float = config.CRITICAL_SPEED_KMH) -> DataFrame:
    """Alert rows rebuilt from slow stored readings: index and message, no debouncing."""
    return critical_readings(readings, threshold).select(
        "id",
        "sensor_id",
        "junction_name",
        F.col("event_time").alias("alert_time"),
        "vehicle_count",
        "avg_speed",
        congestion_index(F.col("avg_speed"), F.col("vehicle_count")).alias("congestion_index"),
        alert_message(F.col("junction_name"), F.col("avg_speed"), F.col("vehicle_count")).alias("alert_message"),
    )


def replayed_readings(readings: DataFrame) -> DataFrame:
    """Readings stored more than once under different ids, with copies and first id."""
    return (
        readings.groupBy(*READING_IDENTITY)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
        .where(F.col("copies") >= 2)
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading: the stored row with the smallest id, unchanged."""
    cols = readings.columns
    return (
        readings.groupBy(*READING_IDENTITY)
        .agg(F.min_by(F.struct(*cols), F.col("id")).alias("row"))
        .select("row.*")
    )


def newest(df: DataFrame, time_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the greatest ``time_col``, ties to the greater id (a top-k, not a sort)."""
    return df.orderBy(F.col(time_col).desc(), F.col("id").desc()).limit(n)


def hourly_network_load(readings: DataFrame) -> DataFrame:
    """Vehicles, readings and distinct reporting sensors per UTC hour."""
    return (
        readings.select(utc_hour_start("event_time").alias("hour_start"), "sensor_id", "vehicle_count")
        .groupBy("hour_start")
        .agg(
            F.sum(F.col("vehicle_count").cast("long")).alias("vehicles"),
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("sensor_id").alias("sensors"),
        )
    )


def speed_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 85th-percentile speed per sensor and UTC hour.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a very busy sensor costs memory proportional to
    ``accuracy``, not to its readings.  Rank error is at most n / accuracy.
    """
    q = F.percentile_approx(F.col("speed"), [0.5, 0.85], accuracy)
    return (
        readings.select("sensor_id", utc_hour_start("event_time").alias("hour_start"), F.col("avg_speed").cast("double").alias("speed"))
        .groupBy("sensor_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("sensor_id", "hour_start", "readings", F.col("q")[0].alias("p50_speed"), F.col("q")[1].alias("p85_speed"))
    )


def alert_reconciliation(readings: DataFrame, alerts: DataFrame, threshold: float = config.CRITICAL_SPEED_KMH) -> DataFrame:
    """Per sensor-day, slow stored readings against stored alerts (0 when absent).

    Both sides are aggregated on (day, sensor) before the full outer join,
    which then reuses their partitioning.
    """
    slow = (
        critical_readings(readings, threshold)
        .select(utc_date("event_time").alias("day"), "sensor_id")
        .groupBy("day", "sensor_id")
        .agg(F.count(F.lit(1)).alias("slow_readings"))
    )
    stored = (
        alerts.select(utc_date("alert_time").alias("day"), "sensor_id")
        .groupBy("day", "sensor_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    return slow.join(stored, ["day", "sensor_id"], "full").select(
        "day",
        "sensor_id",
        F.coalesce("slow_readings", F.lit(0)).alias("slow_readings"),
        F.coalesce("alerts", F.lit(0)).alias("alerts"),
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Stored readings as broker records keyed by sensor id.

    The value is the wire JSON the live job parses: sensor_id,
    junction_name, timestamp (UTC, six fraction digits, ``+00:00``),
    vehicle_count and avg_speed, in that order.
    """
    value = F.to_json(
        F.struct(
            F.col("sensor_id"),
            F.col("junction_name"),
            utc_iso_text("event_time").alias("timestamp"),
            F.col("vehicle_count"),
            F.col("avg_speed"),
        )
    )
    return readings.select(
        "id",
        F.col("sensor_id").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def reading_gaps(readings: DataFrame, min_gap_minutes: int = 30) -> DataFrame:
    """Per sensor, silences longer than ``min_gap_minutes`` between consecutive readings.

    A silence longer than G cannot fit inside one G-minute bucket, so every
    such gap runs from the last reading of one non-empty bucket to the first
    reading of the next.  The job therefore needs only each (sensor, bucket)
    minimum and maximum -- an algebraic aggregate that pre-aggregates before
    the shuffle -- and then orders at most one row per bucket per sensor, so a
    sensor sending a third of all readings costs no more than any other.
    """
    bucket_us = min_gap_minutes * 60 * 1_000_000
    micros = F.unix_micros("event_time")
    buckets = (
        readings.select("sensor_id", (micros - F.pmod(micros, F.lit(bucket_us))).alias("bucket"), micros.alias("t"))
        .groupBy("sensor_id", "bucket")
        .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    )
    w = Window.partitionBy("sensor_id").orderBy("bucket")
    nxt = F.lead("first_t").over(w)
    gaps = buckets.select("sensor_id", F.col("last_t").alias("gap_start_us"), nxt.alias("gap_end_us"))
    return gaps.where(F.col("gap_end_us") - F.col("gap_start_us") > F.lit(bucket_us)).select(
        "sensor_id",
        F.timestamp_micros("gap_start_us").alias("gap_start"),
        F.timestamp_micros("gap_end_us").alias("gap_end"),
        ((F.col("gap_end_us") - F.col("gap_start_us")) / 60_000_000).alias("gap_minutes"),
    )


def junction_hotspots(latest_windows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` (junction name, UTC hour of day) pairs with the highest mean latest-window index.

    Ties go to the junction name, then the hour.  critical_share is the
    fraction of those windows at the CRITICAL level.
    """
    per = (
        latest_windows.select("junction_name", utc_hour("window_start").alias("hour"), "congestion_index", "congestion_level")
        .groupBy("junction_name", "hour")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.avg(F.col("congestion_index").cast("double")).alias("mean_index"),
            (F.count_if(F.col("congestion_level") == "CRITICAL") / F.count(F.lit(1))).alias("critical_share"),
        )
    )
    return per.orderBy(F.col("mean_index").desc(), "junction_name", "hour").limit(n)


def junction_name_periods(readings: DataFrame) -> DataFrame:
    """Per sensor and junction name (exact text): first and last reading, readings and days seen.

    Shows when a sensor's junction was renamed, which a single-day view misses
    when the old and new names never share a day.
    """
    return (
        readings.select("sensor_id", "junction_name", "event_time", utc_date("event_time").alias("day"))
        .groupBy("sensor_id", "junction_name")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("day").alias("days"),
        )
    )
