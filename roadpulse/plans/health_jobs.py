"""Jobs that compare tables with each other to find lost data, failing sensors and stale reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.time import utc_date
from roadpulse.operators import health
from roadpulse.plans.message_jobs import _CLASSIFY_SQL
from roadpulse.plans.report_jobs import REPORT_BACKFILL_SQL, report_rows
from roadpulse.plans.table_jobs import LATEST_REPORT_ROWS_SQL
from roadpulse.sources.tables import read_table

INGEST_RECONCILIATION_SQL = _CLASSIFY_SQL + """,
b AS (SELECT sensor_id, junction_name, event_time, vehicle_count,
             CAST(CAST(avg_speed AS VARCHAR) AS DECIMAL(5,2)) AS avg_speed, count(*) AS n FROM valid GROUP BY ALL),
s AS (SELECT sensor_id, junction_name, event_time, vehicle_count, avg_speed, count(*) AS m FROM ingested_readings GROUP BY ALL),
x AS (SELECT sensor_id, event_time, coalesce(n, 0) AS n, coalesce(m, 0) AS m
      FROM b FULL JOIN s USING (sensor_id, junction_name, event_time, vehicle_count, avg_speed))
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, sensor_id,
       CAST(sum(n) AS BIGINT) AS records, CAST(sum(m) AS BIGINT) AS stored,
       CAST(sum(greatest(n - m, 0)) AS BIGINT) AS missing,
       CAST(sum(CASE WHEN n > 0 THEN greatest(m - n, 0) ELSE 0 END) AS BIGINT) AS surplus,
       CAST(sum(CASE WHEN n = 0 THEN m ELSE 0 END) AS BIGINT) AS unmatched
FROM x GROUP BY ALL
"""

SENSOR_HEALTH_DAILY_SQL = _CLASSIFY_SQL + """,
b AS (SELECT CAST(timezone('UTC', broker_time) AS DATE) AS day, msg_key AS sensor_id, count(*) AS records,
             count_if(reason IS NOT NULL) AS rejected,
             count_if(reason IS NULL AND epoch_us(broker_time) - epoch_us(event_time) > 600000000) AS late
      FROM rec GROUP BY ALL),
o AS (SELECT *, lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS following FROM ingested_readings),
s AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, sensor_id, count(*) AS readings,
             count(*) - count(DISTINCT (junction_name, event_time, vehicle_count, avg_speed)) AS replays,
             count_if(epoch_us(following) - epoch_us(event_time) > 1800000000) AS silences
      FROM o GROUP BY ALL)
SELECT coalesce(b.day, s.day) AS day, coalesce(b.sensor_id, s.sensor_id) AS sensor_id,
       coalesce(records, 0) AS records, coalesce(rejected, 0) AS rejected, coalesce(late, 0) AS late,
       coalesce(readings, 0) AS readings, coalesce(replays, 0) AS replays, coalesce(silences, 0) AS silences
FROM b FULL JOIN s ON b.day = s.day AND b.sensor_id = s.sensor_id
"""

HOURLY_SPEED_BASELINE_SQL = """
WITH h AS (SELECT sensor_id, to_timestamp(epoch_us(event_time) // 3600000000 * 3600) AS hour_start, count(*) AS n,
                  CAST(sum(CAST(round(avg_speed * 100) AS BIGINT)) AS BIGINT) AS s
           FROM stored_readings GROUP BY ALL)
SELECT a.sensor_id, a.hour_start, a.n AS readings, a.s / (100 * a.n) AS mean_speed,
       CAST(sum(b.s) AS BIGINT) / (100 * CAST(sum(b.n) AS BIGINT)) AS usual_speed, count(b.n) AS other_days
FROM h a LEFT JOIN h b ON b.sensor_id = a.sensor_id AND b.hour_start <> a.hour_start
     AND (epoch_us(b.hour_start) - epoch_us(a.hour_start)) % 86400000000 = 0
GROUP BY a.sensor_id, a.hour_start, a.n, a.s
"""

POLICE_DEPLOYMENT_PLAN_SQL = f"""
WITH f AS (SELECT *, CAST(isodow(report_date) AS INTEGER) AS weekday FROM ({LATEST_REPORT_ROWS_SQL}) WHERE intervention_needed),
h AS (SELECT weekday, sensor_id, peak_hour, count(*) AS days FROM f GROUP BY ALL),
best AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY weekday, sensor_id ORDER BY days DESC, peak_hour) = 1),
t AS (SELECT weekday, sensor_id, arg_max(junction_name, report_date) AS junction_name, count(*) AS flagged_days FROM f GROUP BY ALL)
SELECT weekday, sensor_id, junction_name, peak_hour AS deploy_hour, days AS hour_days, flagged_days
FROM best JOIN t USING (weekday, sensor_id)
"""

_COMPARED = "junction_name, peak_hour, peak_vehicle_count, peak_avg_speed, total_vehicles_day, alert_count_day, intervention_needed"

STALE_REPORTS_SQL = f"""
WITH old AS (SELECT report_date, sensor_id, total_vehicles_day AS v, ({_COMPARED}) AS r FROM ({LATEST_REPORT_ROWS_SQL})),
new AS (SELECT report_date, sensor_id, total_vehicles_day AS v, ({_COMPARED}) AS r FROM ({REPORT_BACKFILL_SQL}))
SELECT report_date, sensor_id,
       CASE WHEN old.r IS NULL THEN 'missing' WHEN new.r IS NULL THEN 'obsolete' ELSE 'changed' END AS reason,
       old.v AS stored_vehicles, new.v AS fresh_vehicles
FROM old FULL JOIN new USING (report_date, sensor_id)
WHERE old.r IS DISTINCT FROM new.r
  AND report_date IN (SELECT CAST(timezone('UTC', event_time) AS DATE) FROM stored_readings)
"""


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost, doubled and unexplained rows of the readings table, per sensor and day."""
    return health.ingest_reconciliation(
        read_table(spark, tables_dir, "sensor_messages"), read_table(spark, tables_dir, "ingested_readings")
    )


def sensor_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, rejects, late arrivals, stored rows, replays and silences per sensor and day."""
    return health.sensor_health_daily(
        read_table(spark, tables_dir, "sensor_messages"), read_table(spark, tables_dir, "ingested_readings")
    )


def hourly_speed_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's hourly mean speed and its usual speed at that hour on other days."""
    return health.hourly_speed_baseline(read_table(spark, tables_dir, "stored_readings"))


def police_deployment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour at which each sensor most often needed police, per weekday."""
    return health.police_deployment_plan(read_table(spark, tables_dir, "report_history"))


def stale_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows that are missing or disagree with the stored readings and alerts."""
    days = read_table(spark, tables_dir, "stored_readings").select(utc_date("event_time").alias("report_date")).distinct()
    return health.stale_reports(read_table(spark, tables_dir, "report_history"), report_rows(spark, tables_dir), days)
