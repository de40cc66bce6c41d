"""Congestion windows: batch rebuild and the stored revision changelog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions import window_scores
from roadpulse.functions.scoring import speed_hundredths
from roadpulse.functions.time import utc_date

WINDOW_KEY = ["sensor_id", "junction_name", "window_start"]
SCORE_COLUMNS = ["avg_vehicle_count", "avg_speed", "congestion_index", "congestion_level"]


def window_sums(readings: DataFrame, duration: str = config.WINDOW_DURATION) -> DataFrame:
    """Exact sums per (sensor, junction, epoch-aligned tumbling window).

    Works on batch and streaming frames alike.  Speeds are rounded half-up to
    two decimals first and summed as integer hundredths.
    """
    return readings.groupBy(
        "sensor_id", "junction_name", F.window("event_time", duration).alias("window")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("vehicle_count").cast("long")).alias("vehicles"),
        F.sum(speed_hundredths(F.col("avg_speed"))).alias("speed_h"),
    )


def score_windows(sums: DataFrame, with_readings: bool = False) -> DataFrame:
    """Flatten the window bounds and add rounded means, index and level."""
    s = window_scores(F.col("n"), F.col("vehicles"), F.col("speed_h"))
    extra = [F.col("n").alias("readings")] if with_readings else []
    return sums.select(
        "sensor_id",
        "junction_name",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *extra,
        *(s[c].alias(c) for c in SCORE_COLUMNS),
    )


def congestion_windows(readings: DataFrame, duration: str = config.WINDOW_DURATION) -> DataFrame:
    """Batch windows with readings count, rounded means, index and level."""
    return score_windows(window_sums(readings, duration), with_readings=True)


def revision_order(processed_at: str = "processed_at", tiebreak: str = "id") -> Column:
    """Order of revisions: later processed_at first (null oldest), then greater id."""
    return F.struct(F.col(processed_at).isNotNull(), F.col(processed_at), F.col(tiebreak))


def latest_revisions(changelog: DataFrame, order: Column | None = None) -> DataFrame:
    """The latest stored revision of each window, all columns unchanged.

    An aggregate (``max_by``) rather than a ranking window: it pre-aggregates
    map-side, so a sensor with many revisions is reduced before the shuffle.
    """
    order = revision_order() if order is None else order
    cols = changelog.columns
    return (
        changelog.groupBy(*WINDOW_KEY)
        .agg(F.max_by(F.struct(*cols), order).alias("row"))
        .select(*(F.col(f"row.{c}").alias(c) for c in cols))
    )


def level_distribution(latest: DataFrame) -> DataFrame:
    """Latest window revisions per UTC day and sensor, counted by congestion level."""
    lvl = F.col("congestion_level")
    return (
        latest.select(utc_date("window_start").alias("window_date"), "sensor_id", "congestion_level")
        .groupBy("window_date", "sensor_id")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.count_if(lvl == "LOW").alias("low"),
            F.count_if(lvl == "MODERATE").alias("moderate"),
            F.count_if(lvl == "HIGH").alias("high"),
            F.count_if(lvl == "CRITICAL").alias("critical"),
        )
    )


def congestion_episodes(latest: DataFrame, levels: tuple[str, ...] = ("HIGH", "CRITICAL"), minutes: int = 5) -> DataFrame:
    """Maximal runs of back-to-back windows at one of ``levels``, per sensor and junction name.

    Gaps-and-islands: windows are numbered by their epoch-aligned slot; in a
    run of consecutive slots, slot minus the row number within the run is
    constant.  Each (sensor, junction) partition holds at most one row per
    slot, so its size is bounded by the time span, not by the readings.
    """
    slot_us = minutes * 60 * 1_000_000
    hot = latest.where(F.col("congestion_level").isin(*levels)).select(
        "sensor_id",
        "junction_name",
        "window_start",
        "window_end",
        "congestion_index",
        (F.unix_micros("window_start") / slot_us).cast("long").alias("slot"),
    )
    w = Window.partitionBy("sensor_id", "junction_name").orderBy("slot")
    runs = hot.withColumn("run", F.col("slot") - F.row_number().over(w))
    return runs.groupBy("sensor_id", "junction_name", "run").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("congestion_index").alias("peak_index"),
        F.avg(F.col("congestion_index").cast("double")).alias("mean_index"),
    ).drop("run")
