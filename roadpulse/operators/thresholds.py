"""How far alerts can be trusted, and what other alert thresholds would bring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions import window_scores
from roadpulse.functions.scoring import speed_hundredths
from roadpulse.functions.time import utc_date
from roadpulse.operators.readings import READING_IDENTITY, critical_readings
from roadpulse.operators.windows import window_sums

LEVELS = ("LOW", "MODERATE", "HIGH", "CRITICAL")


def intervention_tuning(readings: DataFrame, speed_limits: Sequence[int], least_alerts: Sequence[int]) -> DataFrame:
    """Police calls for every pair of a speed limit and a least number of alerts.

    A sensor's day is flagged when at least that many of its readings are
    slower than the limit.  Readings are counted once for all limits; what is
    compared with the pairs is one row per sensor and day.
    """
    limits, alerts = (F.array(*(F.lit(n) for n in numbers)) for numbers in (speed_limits, least_alerts))
    slower = F.array(*(F.count_if(F.col("avg_speed") < F.lit(n)) for n in speed_limits))
    days = readings.groupBy("sensor_id", utc_date("event_time").alias("day")).agg(slower.alias("slower"))
    pair = ["speed_limit", "min_alerts"]
    judged = (
        days.select("sensor_id", "day", F.explode(F.arrays_zip(limits.alias("speed_limit"), F.col("slower"))).alias("x"))
        .select("sensor_id", "day", "x.speed_limit", F.explode(alerts).alias("min_alerts"), "x.slower")
        .withColumn("flagged", F.col("slower") >= F.col("min_alerts"))
    )
    by_day = (
        judged.groupBy(*pair, "day").agg(F.count_if("flagged").alias("calls"), F.count(F.lit(1)).alias("sensors"))
        .groupBy(*pair).agg(F.sum("calls").alias("flagged_days"), F.max("calls").alias("most_calls"), F.sum("sensors").alias("sensor_days"))
    )
    sensors = judged.where("flagged").groupBy(*pair).agg(F.count_distinct("sensor_id").alias("flagged_sensors"))
    pairs = readings.sparkSession.range(1).select(F.explode(limits).alias("speed_limit")).select("speed_limit", F.explode(alerts).alias("min_alerts"))
    counts = ["flagged_days", "flagged_sensors", "most_calls", "sensor_days"]
    return pairs.join(by_day, pair, "left").join(sensors, pair, "left").select(
        *pair, *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts)
    )


def alert_congestion_context(readings: DataFrame, threshold: float = config.CRITICAL_SPEED_KMH) -> DataFrame:
    """Per day and sensor, alerts by the congestion level that the other readings around them show.

    An alert's context is its five-minute window without the alert itself,
    worked out by taking the alert off the window's sums.  Readings stored
    several times count once.
    """
    distinct = readings.select(*READING_IDENTITY).distinct()
    key = ["sensor_id", "junction_name", "window"]
    alerts = critical_readings(distinct, threshold).withColumn("window", F.window("event_time", config.WINDOW_DURATION))
    around = alerts.join(window_sums(distinct), key).select(
        utc_date("event_time").alias("alert_date"), "sensor_id", (F.col("n") - 1).alias("others"),
        (F.col("vehicles") - F.col("vehicle_count")).alias("vehicles"), (F.col("speed_h") - speed_hundredths(F.col("avg_speed"))).alias("speed_h"),
    )
    level = window_scores(F.greatest("others", F.lit(1)), F.col("vehicles"), F.col("speed_h"))["congestion_level"]
    alone = F.col("others") == 0
    return (
        around.select("alert_date", "sensor_id", F.when(~alone, level).alias("level"))
        .groupBy("alert_date", "sensor_id")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            *(F.count_if(F.col("level") == name).alias(f"in_{name.lower()}") for name in LEVELS),
            F.count_if(F.col("level").isNull()).alias("alone"),
        )
    )
