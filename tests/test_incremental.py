"""Reports recomputed only for days that changed (made-up readings and alerts)."""

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.report import daily_report
from roadpulse.plans import incremental_jobs
from roadpulse.plans.report_jobs import read_report_table
from roadpulse.sources.tables import SCHEMAS
from tests.streamdata import UTC


def at(day, hour=8):
    return dt.datetime(2026, 3, day, hour, tzinfo=UTC)


def tables(spark, readings, alerts):
    rows = [(i, "SNR-TEST-0001", "Test Junction", event, stored, count, None) for i, (event, stored, count) in enumerate(readings)]
    slow = [(i, "SNR-TEST-0001", "Test Junction", event, 1, None, None, "", stored) for i, (event, stored) in enumerate(alerts)]
    speed = F.lit(5).cast("decimal(5,2)")
    return (spark.createDataFrame(rows, SCHEMAS["stored_readings"]).withColumn("avg_speed", speed),
            spark.createDataFrame(slow, SCHEMAS["stored_alerts"]).withColumn("avg_speed", speed))


def test_only_changed_days_are_recomputed(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="incremental-")
    where = f"{work}/reports", f"{work}/runs"

    def stored():
        return sorted(map(tuple, read_report_table(spark, where[0]).collect()))

    def files(day):
        return sorted(glob.glob(f"{where[0]}/report_date=2026-03-0{day}/*"))

    readings = [(at(1), at(1, 9), 10), (at(2), None, 10), (at(3), at(3, 9), 10)]
    alerts = [(at(1), at(1, 9))]
    old = tables(spark, readings, alerts)
    assert incremental_jobs.update_reports(*old, *where) == [dt.date(2026, 3, d) for d in (1, 2, 3)]
    assert incremental_jobs.update_reports(*old, *where) == []

    # A late reading of the first day, and an alert of the third one.
    new = tables(spark, readings + [(at(1, 9), at(4), 30)], alerts + [(at(3), at(4))])
    kept = files(2)
    with monkeypatch.context() as broken:
        broken.setattr(incremental_jobs, "store_report", lambda *_: (_ for _ in ()).throw(OSError("made-up failure")))
        with pytest.raises(OSError):
            incremental_jobs.update_reports(*new, *where)
    assert incremental_jobs.update_reports(*new, *where) == [dt.date(2026, 3, 1), dt.date(2026, 3, 3)]
    assert files(2) == kept
    assert stored() == sorted(map(tuple, daily_report(*new).select(*read_report_table(spark, where[0]).columns).collect()))
    assert incremental_jobs.update_reports(*new, *where) == []


def test_without_rows_nothing_is_stored(spark):
    work = tempfile.mkdtemp(prefix="incremental-")
    assert incremental_jobs.update_reports(*tables(spark, [], []), f"{work}/reports", f"{work}/runs") == []
    assert not glob.glob(f"{work}/reports/*")
