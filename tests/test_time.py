"""UTC calendar functions against Python, and independence from the session time zone."""

import datetime as dt
import random

from pyspark.sql import functions as F

from roadpulse.functions.time import local_date, local_hour, utc_date, utc_hour, utc_hour_start, utc_iso_text

UTC = dt.timezone.utc


def test_utc_fields_match_python(spark):
    rnd = random.Random(9)
    base = dt.datetime(1970, 1, 1, tzinfo=UTC)
    instants = [base + dt.timedelta(microseconds=rnd.randint(-10**15, 3 * 10**15)) for _ in range(300)]
    instants += [dt.datetime(2026, 3, 4, 0, 0, tzinfo=UTC), dt.datetime(2026, 3, 3, 23, 59, 59, 999999, tzinfo=UTC),
                 dt.datetime(1969, 12, 31, 23, 30, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    rows = df.select("t", utc_date("t").alias("d"), utc_hour("t").alias("h"), F.unix_micros(utc_hour_start("t")).alias("hs"),
                     utc_iso_text("t").alias("iso")).collect()
    for t, r in zip(instants, rows):
        assert r.d == t.date()
        assert r.h == t.hour
        start = t.replace(minute=0, second=0, microsecond=0)
        assert r.hs == (start - base) // dt.timedelta(microseconds=1)
        assert r.iso == t.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


def test_local_fields_follow_the_zone(spark):
    t = dt.datetime(2026, 3, 9, 23, 30, tzinfo=UTC)
    r = spark.createDataFrame([(t,)], "t timestamp").select(
        local_date("t", "Asia/Kolkata").alias("d"), local_hour("t", "Asia/Kolkata").alias("h"),
        local_date("t", "America/New_York").alias("d2"), local_hour("t", "America/New_York").alias("h2")).first()
    assert (r.d, r.h) == (dt.date(2026, 3, 10), 5)
    assert (r.d2, r.h2) == (dt.date(2026, 3, 9), 19)


def test_session_time_zone_does_not_change_results(spark, sf001):
    from roadpulse.plans import report_jobs, table_jobs
    from tests.oracle import assert_same

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")  # +13:45 in March
        assert_same(report_jobs.report_rows(spark, sf001), sf001, report_jobs.REPORT_BACKFILL_SQL)
        assert_same(table_jobs.hourly_network_load(spark, sf001), sf001, table_jobs.HOURLY_NETWORK_LOAD_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
