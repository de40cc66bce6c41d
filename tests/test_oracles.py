"""Each job against the same result stated in SQL and run by DuckDB."""

import pytest

from roadpulse.plans import  report_jobs
from tests.oracle import assert_same

REPORT = [
    "hourly_profile", "ranked_hours", "peak_hours", "daily_alert_counts", "daily_vehicle_totals",
    "alert_only_sensors", "junction_renames", "peak_hour_distribution", "format_report",
    "daily_availability", "readings_on_day", "export_retention_run",
]
TABLES = [
    "critical_readings", "congestion_index_scores", "alerts_from_stored_readings", "replayed_readings",
    "deduplicate_readings", "latest_readings", "latest_windows", "hourly_network_load", "alert_reconciliation",
    "latest_window_revisions", "level_distribution", "report_history_view", "latest_report_rows",
    "report_duplicates", "repeat_interventions", "congestion_windows_batch", "alerts_on_day", "expire_old_exports",
    "reading_gaps", "junction_hotspots", "congestion_episodes", "junction_name_periods",
]
MESSAGES = [
    "read_sensor_messages", "parse_messages", "conform_readings", "rejected_messages", "ingest_counts",
    "reject_reason_counts", "duplicate_deliveries", "producer_retries", "late_arrivals", "key_value_mismatch",
    "sensor_feed_quality", "busiest_sensors", "end_to_end_daily_report", "load_readings_batch",
]
HEALTH = [
    "ingest_reconciliation", "sensor_health_daily", "hourly_speed_baseline", "police_deployment_plan", "stale_reports",
]


def test_report_backfill_written_by_day(spark, sf001):
    from roadpulse.sources.workspace import run_folder

    target = run_folder(spark, "test_backfill")
    df = report_jobs.report_backfill(spark, sf001, target=target)
    assert_same(df, sf001, report_jobs.REPORT_BACKFILL_SQL)
    import glob

    assert glob.glob(target.replace("file:", "") + "/report_date=2026-03-0*")
