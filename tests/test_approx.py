"""Approximate jobs against brute force on the sf0.01 tables."""

import math
from collections import defaultdict

from roadpulse.plans import message_jobs, table_jobs
from roadpulse.sources.tables import read_table


def test_speed_quantile_ranks_within_one_percent(spark, sf001):
    got = {(r.sensor_id, r.hour_start): r for r in table_jobs.approx_speed_quantiles(spark, sf001).collect()}
    groups = defaultdict(list)
    for r in read_table(spark, sf001, "stored_readings").select("sensor_id", "event_time", "avg_speed").collect():
        hour = r.event_time.replace(minute=0, second=0, microsecond=0)
        groups[(r.sensor_id, hour)].append(float(r.avg_speed))
    assert set(got) == set(groups)
    for key, speeds in groups.items():
        speeds.sort()
        n = len(speeds)
        row = got[key]
        assert row.readings == n
        slack = max(1, math.floor(0.01 * n))
        for p, value in ((0.5, row.p50_speed), (0.85, row.p85_speed)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, s in enumerate(speeds) if s == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (key, p, value)


def test_active_sensors_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F

    from roadpulse.functions.time import utc_date
    from roadpulse.operators import ingest

    approx = {r.event_date: r for r in message_jobs.approx_active_sensors(spark, sf001).collect()}
    valid = ingest.conform_readings(read_table(spark, sf001, "sensor_messages"))
    exact = {
        r.d: r
        for r in valid.groupBy(utc_date("event_time").alias("d"))
        .agg(F.count_distinct("sensor_id").alias("s"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for d, e in exact.items():
        assert approx[d].readings == e.n
        assert abs(approx[d].active_sensors - e.s) <= 0.05 * e.s
