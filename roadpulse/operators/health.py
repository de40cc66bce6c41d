"""Checks across tables: what was lost, doubled, late or silent, and which reports are out of date.

Two sides are compared by adding up counts over their union instead of
joining them.  That takes one shuffle, counts null keys like any other, and
adds up each side inside its tasks first, so a busy sensor stays spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.scoring import speed_hundredths
from roadpulse.functions.time import utc_date, utc_hour, utc_hour_start
from roadpulse.operators.feed import sensor_feed_quality
from roadpulse.operators.history import BUSINESS_COLUMNS, latest_report_rows
from roadpulse.operators.ingest import valid_records, with_stored_speed
from roadpulse.operators.readings import READING_IDENTITY, reading_gaps


def ingest_reconciliation(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per sensor and event day, valid broker records against stored rows of the same reading.

    ``missing`` rows were lost, ``surplus`` rows were stored too often and
    ``unmatched`` rows belong to no record that the topic still holds.
    """
    n, m = F.col("n"), F.col("m")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    sent = with_stored_speed(valid_records(messages)).select(*READING_IDENTITY, one.alias("n"), none.alias("m"))
    kept = stored.select(*READING_IDENTITY, none.alias("n"), one.alias("m"))
    per_reading = sent.unionByName(kept).groupBy(*READING_IDENTITY).agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    return per_reading.groupBy(utc_date("event_time").alias("event_date"), "sensor_id").agg(
        F.sum(n).alias("records"),
        F.sum(m).alias("stored"),
        F.sum(F.greatest(n - m, none)).alias("missing"),
        F.sum(F.when(n > 0, F.greatest(m - n, none)).otherwise(none)).alias("surplus"),
        F.sum(F.when(n == 0, m).otherwise(none)).alias("unmatched"),
    )


HEALTH_COUNTS = ["records", "rejected", "late", "readings", "replays", "silences"]


def sensor_health_daily(messages: DataFrame, stored: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """Per day and sensor: records, rejects and late ones by broker day, stored rows, replays and silences by event day."""

    def counts(df: DataFrame, day: str, sensor: str) -> DataFrame:
        found = [F.col(c) if c in df.columns else F.lit(0).cast("long").alias(c) for c in HEALTH_COUNTS]
        return df.select(F.col(day).alias("day"), F.col(sensor).alias("sensor_id"), *found)

    feed = sensor_feed_quality(messages)
    rows = (
        stored.groupBy(*READING_IDENTITY).agg(F.count("*").alias("copies"))
        .groupBy(utc_date("event_time").alias("day"), "sensor_id")
        .agg(F.sum("copies").alias("readings"), F.sum(F.col("copies") - 1).alias("replays"))
    )
    gaps = (
        reading_gaps(stored, silence_minutes)
        .groupBy(utc_date("gap_start").alias("day"), "sensor_id").agg(F.count("*").alias("silences"))
    )
    every = counts(feed, "broker_date", "sensor_key").unionByName(counts(rows, "day", "sensor_id"))
    every = every.unionByName(counts(gaps, "day", "sensor_id"))
    return every.groupBy("day", "sensor_id").agg(*(F.sum(c).alias(c) for c in HEALTH_COUNTS))


def hourly_speed_baseline(readings: DataFrame) -> DataFrame:
    """Each sensor's mean speed per hour beside its mean at that hour of day on all other dates.

    Windows run over one row per sensor and hour, never over readings.
    """
    hours = readings.groupBy("sensor_id", utc_hour_start("event_time").alias("hour_start")).agg(
        F.count("*").alias("readings"), F.sum(speed_hundredths(F.col("avg_speed"))).alias("speed_h")
    )
    same_hour = Window.partitionBy("sensor_id", utc_hour("hour_start"))
    others = F.sum("readings").over(same_hour) - F.col("readings")
    speed_of_others = F.sum("speed_h").over(same_hour) - F.col("speed_h")
    return hours.select(
        "sensor_id",
        "hour_start",
        "readings",
        (F.col("speed_h") / (F.col("readings") * 100)).alias("mean_speed"),
        F.when(others > 0, speed_of_others / (others * 100)).alias("usual_speed"),
        (F.count("*").over(same_hour) - 1).alias("other_days"),
    )


def police_deployment_plan(history: DataFrame) -> DataFrame:
    """Per weekday (1 is Monday) and sensor, the peak hour at which most flagged reports asked for police.

    Ties go to the earliest hour; the junction name is the latest flagged report's.
    """
    flagged = latest_report_rows(history).where("intervention_needed")
    hours = flagged.groupBy((F.weekday("report_date") + 1).alias("weekday"), "sensor_id", "peak_hour").agg(
        F.count("*").alias("days"), F.max(F.struct("report_date", "junction_name")).alias("latest")
    )
    best = F.max(F.struct(F.col("days"), (-F.col("peak_hour")).alias("earliest")))
    return (
        hours.groupBy("weekday", "sensor_id")
        .agg(best.alias("best"), F.max("latest").alias("latest"), F.sum("days").alias("flagged_days"))
        .select(
            "weekday",
            "sensor_id",
            F.col("latest.junction_name").alias("junction_name"),
            (-F.col("best.earliest")).alias("deploy_hour"),
            F.col("best.days").alias("hour_days"),
            "flagged_days",
        )
    )


def stale_reports(history: DataFrame, fresh: DataFrame, days: DataFrame) -> DataFrame:
    """Sensor-days on which the stored report and a ``fresh`` one disagree, on the dates in ``days``.

    ``days`` has distinct dates in its column ``report_date``.
    """

    def side(df: DataFrame, name: str, other: str) -> DataFrame:
        row = F.struct(*BUSINESS_COLUMNS)
        return df.select("report_date", "sensor_id", row.alias(name), F.when(F.lit(False), row).alias(other))

    both = side(latest_report_rows(history), "stored", "fresh").unionByName(side(fresh, "fresh", "stored"))
    stored, new = F.col("stored"), F.col("fresh")
    return (
        both.groupBy("report_date", "sensor_id").agg(F.max("stored").alias("stored"), F.max("fresh").alias("fresh"))
        .where(~stored.eqNullSafe(new))
        .join(days, "report_date", "left_semi")
        .select(
            "report_date",
            "sensor_id",
            F.when(stored.isNull(), "missing").when(new.isNull(), "obsolete").otherwise("changed").alias("reason"),
            F.col("stored.total_vehicles_day").alias("stored_vehicles"),
            F.col("fresh.total_vehicles_day").alias("fresh_vehicles"),
        )
    )
