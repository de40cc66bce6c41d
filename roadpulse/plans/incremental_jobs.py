"""The report table kept up to date by recomputing only the days that changed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.time import on_utc_days, utc_date
from roadpulse.operators import report
from roadpulse.plans.report_jobs import store_report
from roadpulse.sources import sinks

RUNS = "finished_at timestamp, readings_until timestamp, alerts_until timestamp"


def _instant(micros: int | None) -> dt.datetime | None:
    """Aware datetime, independent of the time zone of this machine."""
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _days_changed(rows: DataFrame, event: str, stored: str, first_run: bool, since: dt.datetime | None) -> tuple[set[dt.date], dt.datetime | None]:
    """Event dates of rows stored after ``since``, and the newest time at which one was stored."""
    if not first_run:
        rows = rows.where(F.col(stored).isNotNull() if since is None else F.col(stored) > F.lit(since))
    days = rows.groupBy(utc_date(event).alias("day")).agg(F.max(F.unix_micros(stored)).alias("newest")).collect()
    newest = max((r.newest for r in days if r.newest is not None), default=None)
    return {r.day for r in days if r.day is not None}, _instant(newest) or since


def _on_days(time: str, days: list[dt.date]) -> Column:
    """Rows of ``days``, as ranges of instants that reach the Parquet reader; adjoining days share a range."""
    ranges: list[list[dt.date]] = []
    for day in days:
        if ranges and day - ranges[-1][1] == dt.timedelta(days=1):
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    return reduce(Column.__or__, (on_utc_days(time, first, last) for first, last in ranges))


def update_reports(readings: DataFrame, alerts: DataFrame, report_table: str, runs_table: str) -> list[dt.date]:
    """Recompute the report of every day with readings or alerts stored since the last run; return these days.

    A row counts as new by its ``ingest_time`` or ``created_at``; rows without
    one are read by the first run and by every recomputation of their day, but
    start none.  Late rows of old days are new too.  Only the folders of
    recomputed days are written.

    How far a run has read is appended to ``runs_table`` after its reports are
    stored.  So a run that breaks off leaves its days to the next one, and a
    run without new rows writes nothing.
    """
    spark = readings.sparkSession
    runs = sinks.read_stored(spark, runs_table, RUNS)
    last = None if runs is None else runs.agg(
        F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("readings_until")).alias("r"), F.max(F.unix_micros("alerts_until")).alias("a")
    ).first()
    first_run = last is None or not last.n
    readings_since, alerts_since = (None, None) if first_run else (_instant(last.r), _instant(last.a))
    read, readings_until = _days_changed(readings, "event_time", "ingest_time", first_run, readings_since)
    alerted, alerts_until = _days_changed(alerts, "alert_time", "created_at", first_run, alerts_since)
    days = sorted(read | alerted)
    if days:
        rows = report.daily_report(readings.where(_on_days("event_time", days)), alerts.where(_on_days("alert_time", days)))
        store_report(rows, report_table)
    if days or first_run:
        run = spark.range(1).select(F.current_timestamp().alias("finished_at"), F.lit(readings_until).cast("timestamp").alias("readings_until"),
                                    F.lit(alerts_until).cast("timestamp").alias("alerts_until"))
        run.write.mode("append").parquet(runs_table)
    return days
