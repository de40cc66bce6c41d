"""Report, window and scoring jobs on randomised stored tables, against their SQL statements."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from roadpulse.plans import report_jobs, table_jobs
from tests.oracle import assert_same

UTC = dt.timezone.utc

READINGS = pa.schema([
    ("id", pa.int64()), ("sensor_id", pa.string()), ("junction_name", pa.string()),
    ("event_time", pa.timestamp("us", tz="UTC")), ("ingest_time", pa.timestamp("us", tz="UTC")),
    ("vehicle_count", pa.int32()), ("avg_speed", pa.decimal128(5, 2)),
])
ALERTS = pa.schema([
    ("id", pa.int64()), ("sensor_id", pa.string()), ("junction_name", pa.string()),
    ("alert_time", pa.timestamp("us", tz="UTC")), ("vehicle_count", pa.int32()), ("avg_speed", pa.decimal128(5, 2)),
    ("congestion_index", pa.decimal128(5, 2)), ("alert_message", pa.string()), ("created_at", pa.timestamp("us", tz="UTC")),
])


def test_jobs_match_sql_on_random_tables(spark):
    # made-up readings: few sensors and names so that groups, ties and windows collide often
    rnd = random.Random(77)
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    readings, alerts = [], []
    for i in range(2500):
        t = start + dt.timedelta(seconds=rnd.choice([0, 86400, rnd.randint(0, 2 * 86400)]) + rnd.choice([0, 300, 3600]))
        speed = Decimal(rnd.choice([rnd.randint(-99999, 99999), rnd.randint(0, 7000), 1000, 999, 0])) / 100
        sensor = rnd.choice(["A", "B", "C", "snr c", "Ø"])
        row = {"id": i, "sensor_id": sensor, "junction_name": rnd.choice(["Gate", "Gate (Link)", "gate"]),
               "event_time": t, "ingest_time": None if rnd.random() < 0.1 else t,
               "vehicle_count": rnd.choice([0, 1, 199, 200, 201, rnd.randint(0, 400)]), "avg_speed": speed}
        readings.append(row)
        if speed < 10 or rnd.random() < 0.02:
            alerts.append({"id": i, "sensor_id": sensor if rnd.random() < 0.95 else "D", "junction_name": row["junction_name"],
                           "alert_time": t, "vehicle_count": row["vehicle_count"], "avg_speed": speed,
                           "congestion_index": Decimal("0.00"), "alert_message": "m", "created_at": None})
    folder = tempfile.mkdtemp(prefix="rp-report-fuzz-")
    pq.write_table(pa.Table.from_pylist(readings, schema=READINGS), os.path.join(folder, "stored_readings.parquet"))
    pq.write_table(pa.Table.from_pylist(alerts, schema=ALERTS), os.path.join(folder, "stored_alerts.parquet"))
    assert_same(report_jobs.report_rows(spark, folder), folder, report_jobs.REPORT_BACKFILL_SQL)
    for name in ("peak_hours", "ranked_hours", "hourly_profile", "alert_only_sensors"):
        assert_same(getattr(report_jobs, name)(spark, folder), folder, getattr(report_jobs, name.upper() + "_SQL"))
    for name in ("congestion_windows_batch", "congestion_index_scores", "alerts_from_stored_readings", "reading_gaps",
                 "alert_reconciliation", "replayed_readings", "deduplicate_readings"):
        assert_same(getattr(table_jobs, name)(spark, folder), folder, getattr(table_jobs, name.upper() + "_SQL"))
