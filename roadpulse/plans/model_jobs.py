"""Model jobs: sensor profile clusters and the next-hour congestion forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import models, windows
from roadpulse.sources.tables import read_table


def sensor_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Group sensors whose 24-hour vehicle-count profiles look alike (k-means until settled)."""
    profiles = models.hourly_profiles(read_table(spark, tables_dir, "stored_readings"))
    return models.cluster_profiles(profiles, k=k)


def congestion_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each sensor's congestion index for the hour after its latest stored window (gradient-boosted trees)."""
    latest = windows.latest_revisions(read_table(spark, tables_dir, "window_changelog"))
    hourly = models.hourly_index(latest, read_table(spark, tables_dir, "stored_readings"))
    feats = models.forecast_features(hourly).persist()
    model = models.fit_forecast(feats)
    return models.forecast_next_hour(feats, model)
