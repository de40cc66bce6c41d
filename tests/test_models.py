"""Model jobs: clusters recover planted groups; the forecast beats a constant guess on held-out hours."""

import datetime as dt

from pyspark.sql import functions as F

from roadpulse.operators import models

UTC = dt.timezone.utc


def test_clusters_recover_planted_profiles(spark):
    # made-up sensors: morning-peak ones and evening-peak ones
    rows = []
    for s in range(12):
        peak = 8 if s < 6 else 18
        for h in range(24):
            count = 100 if h == peak else 10
            rows.append((f"S{s:02d}", dt.datetime(2026, 3, 1, h, tzinfo=UTC), count))
    df = spark.createDataFrame(rows, "sensor_id string, event_time timestamp, vehicle_count int")
    got = {r.sensor_id: (r.cluster, r.peak_hour) for r in models.cluster_profiles(models.hourly_profiles(df), k=2).collect()}
    morning = {got[f"S{s:02d}"][0] for s in range(6)}
    evening = {got[f"S{s:02d}"][0] for s in range(6, 12)}
    assert len(morning) == 1 and len(evening) == 1 and morning != evening
    assert got["S00"][1] == 8 and got["S11"][1] == 18


def test_forecast_beats_constant_and_persistence_on_held_out_hours(spark):
    import os

    from roadpulse.operators import windows
    from roadpulse.sources.tables import read_table

    # sf0.1: enough held-out sensor-hours (about a thousand) for the comparison to mean something.
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")

    latest = windows.latest_revisions(read_table(spark, sf001, "window_changelog"))
    hourly = models.hourly_index(latest, read_table(spark, sf001, "stored_readings"))
    feats = models.forecast_features(hourly).where(F.col("label").isNotNull())
    cut = feats.agg(F.percentile_approx(F.unix_micros("hour_start"), 0.8)).first()[0]
    train = feats.where(F.unix_micros("hour_start") <= cut)
    test = feats.where(F.unix_micros("hour_start") > cut)
    model = models.fit_forecast(train)
    from pyspark.ml.feature import VectorAssembler

    scored = model.transform(VectorAssembler(inputCols=models.FEATURES, outputCol="features").transform(test))
    mean = train.agg(F.avg("label")).first()[0]
    err = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("m"),
                     F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("b"),
                     F.avg(F.abs(F.col("congestion_index") - F.col("label"))).alias("p")).first()
    assert err.m < err.b and err.m < err.p
