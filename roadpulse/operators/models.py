"""Models learned from the stored tables with Spark ML.

* Sensor profiles: each sensor's mean vehicle count per UTC hour of day,
  scaled by its own daily mean so that shape, not volume, decides the
  group; clustered with k-means (Lloyd iterations until the centres stop
  moving).
* Congestion forecast: gradient-boosted trees predicting the next hour's
  mean congestion index from the current hour, the same hour a day earlier, the sensor's
  running mean overall and at that hour of day, the hour of day and the
  hour's traffic volume, trained on every sensor-hour with a known next hour.

Features are built with grouped aggregates and per-sensor ranking windows
over hourly rows (24 per sensor-day), so no group grows with the raw data.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.time import MICROS_PER_HOUR, utc_hour, utc_hour_start

HOURS = list(range(24))


def hourly_profiles(readings: DataFrame) -> DataFrame:
    """Per sensor: ``h00``..``h23`` mean vehicle count in each UTC hour, divided by the sensor's mean."""
    per_hour = (
        readings.select("sensor_id", utc_hour("event_time").alias("hour"), "vehicle_count")
        .groupBy("sensor_id")
        .pivot("hour", HOURS)
        .agg(F.avg("vehicle_count"))
    )
    overall = readings.groupBy("sensor_id").agg(
        F.avg("vehicle_count").alias("mean_count"), F.count(F.lit(1)).alias("readings")
    )
    scale = F.when(F.col("mean_count") > 0, F.col("mean_count")).otherwise(F.lit(1.0))
    cols = [F.coalesce(F.col(str(h)) / scale, F.lit(0.0)).alias(f"h{h:02d}") for h in HOURS]
    return per_hour.join(overall, "sensor_id").select("sensor_id", "readings", *cols)


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 1_000_000) -> DataFrame:
    """k-means over the 24-hour profiles.

    Returns sensor_id, cluster, readings, the profile's peak hour, the number
    of Lloyd iterations run and whether the assignments settled before
    ``max_iter``.
    """
    feats = [f"h{h:02d}" for h in HOURS]
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features", predictionCol="cluster").fit(assembled)
    peak = F.array_position(F.array(*(F.col(c) for c in feats)), F.array_max(F.array(*(F.col(c) for c in feats)))) - 1
    iterations = model.summary.numIter
    return model.transform(assembled).select(
        "sensor_id",
        F.col("cluster").cast("int").alias("cluster"),
        "readings",
        peak.cast("int").alias("peak_hour"),
        F.lit(iterations).alias("iterations"),
        F.lit(iterations < max_iter).alias("settled"),
    )


def hourly_index(latest_windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Mean congestion index of each sensor's windows per UTC hour, with that hour's vehicle volume."""
    idx = (
        latest_windows.select("sensor_id", utc_hour_start("window_start").alias("hour_start"), "congestion_index")
        .groupBy("sensor_id", "hour_start")
        .agg(F.avg(F.col("congestion_index").cast("double")).alias("congestion_index"))
    )
    vol = (
        readings.select("sensor_id", utc_hour_start("event_time").alias("hour_start"), "vehicle_count")
        .groupBy("sensor_id", "hour_start")
        .agg(F.sum("vehicle_count").cast("double").alias("vehicles"))
    )
    return idx.join(vol, ["sensor_id", "hour_start"], "left").fillna(0.0, ["vehicles"])


def forecast_features(hourly: DataFrame) -> DataFrame:
    """Per sensor-hour: current index, the index 24 hours earlier, running means, hour, volume; label = next hour.

    The running means (the sensor's, and the sensor's at this hour of day)
    use only hours up to the current one, so no feature looks ahead.
    """
    w = Window.partitionBy("sensor_id").orderBy("hour_start")
    to_date = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slot = Window.partitionBy("sensor_id", utc_hour("hour_start")).orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    micros = F.unix_micros("hour_start")
    hour = F.floor(micros / MICROS_PER_HOUR).cast("long")
    day_before = Window.partitionBy("sensor_id").orderBy(hour).rangeBetween(-24, -24)
    nxt = F.lead("congestion_index", 1).over(w)
    nxt_time = F.lead(micros, 1).over(w)
    return hourly.select(
        "sensor_id",
        "hour_start",
        "congestion_index",
        "vehicles",
        utc_hour("hour_start").cast("double").alias("hour_of_day"),
        F.max("congestion_index").over(day_before).alias("index_day_before"),
        F.avg("congestion_index").over(to_date).alias("sensor_mean"),
        F.avg("congestion_index").over(slot).alias("slot_mean"),
        F.when(nxt_time - micros == MICROS_PER_HOUR, nxt).alias("label"),
    ).withColumn("index_day_before", F.coalesce("index_day_before", "congestion_index"))


FEATURES = ["congestion_index", "index_day_before", "sensor_mean", "slot_mean", "hour_of_day", "vehicles"]


def fit_forecast(features: DataFrame):
    train = features.where(F.col("label").isNotNull())
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    return GBTRegressor(
        featuresCol="features", labelCol="label", maxDepth=3, maxIter=40, stepSize=0.05, seed=1
    ).fit(assembled)


def forecast_next_hour(features: DataFrame, model) -> DataFrame:
    """Forecast for the hour after each sensor's latest known hour."""
    latest = (
        features.groupBy("sensor_id")
        .agg(F.max_by(F.struct(*FEATURES, "hour_start"), F.col("hour_start")).alias("r"))
        .select("sensor_id", "r.*")
    )
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(latest))
    return scored.select(
        "sensor_id",
        F.timestamp_micros(F.unix_micros("hour_start") + MICROS_PER_HOUR).alias("forecast_hour"),
        F.col("congestion_index").alias("last_index"),
        F.col("prediction").alias("forecast_index"),
    )
