"""Jobs over tables without rows."""

import datetime as dt

import pytest

from roadpulse.plans import health_jobs, report_jobs
from roadpulse.sources.tables import SCHEMAS
from roadpulse.sources.workspace import run_folder


@pytest.fixture(scope="module")
def empty(spark):
    folder = run_folder(spark, "empty_tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    report_jobs.report_backfill, report_jobs.daily_availability, report_jobs.readings_on_day, report_jobs.export_retention_run,
    health_jobs.ingest_reconciliation, health_jobs.sensor_health_daily, health_jobs.hourly_speed_baseline,
    health_jobs.police_deployment_plan, health_jobs.stale_reports,
    
    
])
def test_no_rows_in_no_rows_out(spark, empty, job):
    assert job(spark, empty).count() == 0


@pytest.mark.parametrize("day", [None, dt.date(2026, 3, 1)])
def test_nightly_run_stops_without_readings(spark, empty, day):
    with pytest.raises(report_jobs.NoReadingsError):
        report_jobs.nightly_report_run(spark, empty, day)
