"""Jobs over the stored readings, alerts, window changelog, report history and export listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.time import on_utc_days, utc_date
from roadpulse.operators import exports, history, readings, windows
from roadpulse.sources import sinks
from roadpulse.sources.tables import read_table
from roadpulse.sources.workspace import run_folder


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Exact single-reading index, rounded half away from zero, in SQL.
_INDEX_SQL = "round(greatest(0, 70 - avg_speed) + least(30, 0.15 * vehicle_count), 2)"
_LEVEL_SQL = """CASE WHEN ci >= 75 THEN 'CRITICAL' WHEN ci >= 50 THEN 'HIGH'
                     WHEN ci >= 25 THEN 'MODERATE' ELSE 'LOW' END"""

CRITICAL_READINGS_SQL = "SELECT * FROM stored_readings WHERE avg_speed < 10.00"

CONGESTION_INDEX_SCORES_SQL = f"""
SELECT id, CAST(ci AS DECIMAL(5,2)) AS congestion_index, {_LEVEL_SQL} AS congestion_level
FROM (SELECT id, CASE WHEN abs({_INDEX_SQL}) <= 999.99 THEN {_INDEX_SQL} END AS ci FROM stored_readings)
"""

ALERTS_FROM_STORED_READINGS_SQL = f"""
SELECT id, sensor_id, junction_name, event_time AS alert_time, vehicle_count, avg_speed,
       CAST(CASE WHEN abs({_INDEX_SQL}) <= 999.99 THEN {_INDEX_SQL} END AS DECIMAL(5,2)) AS congestion_index,
       'CRITICAL CONGESTION at ' || junction_name || ': speed=' ||
         regexp_replace(regexp_replace(CAST(avg_speed AS VARCHAR), '0$', ''), '\\.$', '.0') ||
         ' km/h, vehicles=' || CAST(vehicle_count AS VARCHAR) AS alert_message
FROM stored_readings WHERE avg_speed < 10.00
"""

REPLAYED_READINGS_SQL = """
SELECT sensor_id, junction_name, event_time, vehicle_count, avg_speed, count(*) AS copies, min(id) AS first_id
FROM stored_readings GROUP BY ALL HAVING count(*) >= 2
"""

DEDUPLICATE_READINGS_SQL = """
SELECT id, sensor_id, junction_name, event_time, ingest_time, vehicle_count, avg_speed
FROM stored_readings
QUALIFY row_number() OVER (PARTITION BY sensor_id, junction_name, event_time, vehicle_count, avg_speed ORDER BY id) = 1
"""

LATEST_READINGS_SQL = "SELECT * FROM stored_readings ORDER BY event_time DESC, id DESC LIMIT 20"

LATEST_WINDOWS_SQL = "SELECT * FROM window_changelog ORDER BY window_start DESC, id DESC LIMIT 10"

HOURLY_NETWORK_LOAD_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start,
       CAST(sum(vehicle_count) AS BIGINT) AS vehicles, count(*) AS readings, count(DISTINCT sensor_id) AS sensors
FROM stored_readings GROUP BY ALL
"""

ALERT_RECONCILIATION_SQL = """
WITH s AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, sensor_id, count(*) AS slow_readings
           FROM stored_readings WHERE avg_speed < 10.00 GROUP BY ALL),
     a AS (SELECT CAST(timezone('UTC', alert_time) AS DATE) AS day, sensor_id, count(*) AS alerts
           FROM stored_alerts GROUP BY ALL)
SELECT coalesce(s.day, a.day) AS day, coalesce(s.sensor_id, a.sensor_id) AS sensor_id,
       coalesce(slow_readings, 0) AS slow_readings, coalesce(alerts, 0) AS alerts
FROM s FULL JOIN a ON s.day = a.day AND s.sensor_id = a.sensor_id
"""

_LATEST_REVISION_SQL = """
SELECT * FROM window_changelog
QUALIFY row_number() OVER (PARTITION BY sensor_id, junction_name, window_start
                           ORDER BY processed_at DESC NULLS LAST, id DESC) = 1
"""

LATEST_WINDOW_REVISIONS_SQL = _LATEST_REVISION_SQL

LEVEL_DISTRIBUTION_SQL = f"""
SELECT CAST(timezone('UTC', window_start) AS DATE) AS window_date, sensor_id, count(*) AS windows,
       count_if(congestion_level = 'LOW') AS low, count_if(congestion_level = 'MODERATE') AS moderate,
       count_if(congestion_level = 'HIGH') AS high, count_if(congestion_level = 'CRITICAL') AS critical
FROM ({_LATEST_REVISION_SQL}) GROUP BY ALL
"""

REPORT_HISTORY_VIEW_SQL = "SELECT * FROM report_history"

_CURRENT_REPORT_SQL = """
SELECT * FROM report_history
QUALIFY row_number() OVER (PARTITION BY report_date, sensor_id ORDER BY generated_at DESC NULLS LAST, id DESC) = 1
"""

LATEST_REPORT_ROWS_SQL = _CURRENT_REPORT_SQL

REPORT_DUPLICATES_SQL = """
SELECT report_date, sensor_id, count(*) AS copies,
       count(DISTINCT (junction_name, peak_hour, peak_vehicle_count, peak_avg_speed,
                       total_vehicles_day, alert_count_day, intervention_needed)) > 1 AS conflicting
FROM report_history GROUP BY ALL HAVING count(*) >= 2
"""

REPEAT_INTERVENTIONS_SQL = f"""
SELECT sensor_id, count(*) AS days_reported, count_if(intervention_needed) AS days_flagged,
       max(CASE WHEN intervention_needed THEN report_date END) AS last_flagged
FROM ({_CURRENT_REPORT_SQL}) GROUP BY ALL
"""

def congestion_windows_sql(minutes: int = 5, with_readings: bool = True) -> str:
    """Windows over a ``stored_readings`` relation in SQL, from exact integer sums.

    The caller prefixes it with ``WITH`` (or a CTE list ending in a comma).
    """
    us = minutes * 60_000_000
    readings = "n AS readings," if with_readings else ""
    return f"""
w AS (
  SELECT sensor_id, junction_name,
         to_timestamp((epoch_us(event_time) // {us}) * {us // 1_000_000}) AS window_start,
         count(*) AS n, CAST(sum(vehicle_count) AS BIGINT) AS v,
         CAST(sum(CAST(round(avg_speed * 100) AS BIGINT)) AS BIGINT) AS s
  FROM stored_readings GROUP BY ALL),
k AS (SELECT *, greatest(0, 7000 * n - s) + least(3000 * n, 15 * v) AS big_n FROM w),
r AS (
  SELECT *,
    (2 * big_n + n) // (2 * n) AS ci_h,
    (200 * v + n) // (2 * n) AS vc_h,
    sign(s) * ((2 * abs(s) + n) // (2 * n)) AS sp_h
  FROM k)
SELECT sensor_id, junction_name, window_start, window_start + INTERVAL {minutes} MINUTE AS window_end, {readings}
       TRY_CAST(vc_h / 100 AS DECIMAL(8,2)) AS avg_vehicle_count,
       TRY_CAST(sp_h / 100 AS DECIMAL(5,2)) AS avg_speed,
       TRY_CAST(ci_h / 100 AS DECIMAL(5,2)) AS congestion_index,
       CASE WHEN ci_h >= 7500 THEN 'CRITICAL' WHEN ci_h >= 5000 THEN 'HIGH'
            WHEN ci_h >= 2500 THEN 'MODERATE' ELSE 'LOW' END AS congestion_level
FROM r
"""


CONGESTION_WINDOWS_BATCH_SQL = "WITH " + congestion_windows_sql()


def critical_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings slower than 10 km/h."""
    return readings.critical_readings(_t(spark, tables_dir, "stored_readings"))


def congestion_index_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index and level of every stored reading."""
    return readings.congestion_scores(_t(spark, tables_dir, "stored_readings"))


def alerts_from_stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows rebuilt from slow stored readings."""
    return readings.alerts_from_readings(_t(spark, tables_dir, "stored_readings"))


def replayed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored more than once."""
    return readings.replayed_readings(_t(spark, tables_dir, "stored_readings"))


def deduplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings table without replayed copies (first stored row kept)."""
    return readings.deduplicate_readings(_t(spark, tables_dir, "stored_readings"))


def latest_readings(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The newest stored readings."""
    return readings.newest(_t(spark, tables_dir, "stored_readings"), "event_time", n)


def latest_windows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The newest stored window rows by window start."""
    return readings.newest(_t(spark, tables_dir, "window_changelog"), "window_start", n)


def hourly_network_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide vehicles, readings and sensors per UTC hour."""
    return readings.hourly_network_load(_t(spark, tables_dir, "stored_readings"))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 85th-percentile speed per sensor and hour."""
    return readings.speed_quantiles(_t(spark, tables_dir, "stored_readings"))


def alert_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow readings against stored alerts per sensor-day."""
    return readings.alert_reconciliation(
        _t(spark, tables_dir, "stored_readings"), _t(spark, tables_dir, "stored_alerts")
    )


def alerts_on_day(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """All stored alerts of one UTC day, by default today."""
    day = day or dt.datetime.now(dt.timezone.utc).date()
    return _t(spark, tables_dir, "stored_alerts").where(on_utc_days("alert_time", day))


def latest_window_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest revision of each stored window."""
    return windows.latest_revisions(_t(spark, tables_dir, "window_changelog"))


def level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest windows per sensor-day counted by congestion level."""
    changelog = _t(spark, tables_dir, "window_changelog").select(
        *windows.WINDOW_KEY, "processed_at", "id", "congestion_level"
    )
    return windows.level_distribution(windows.latest_revisions(changelog))


def congestion_windows_rows(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Windows rebuilt from the stored readings (not written)."""
    if (24 * 60) % minutes:
        raise ValueError("window duration must divide a day")
    return windows.congestion_windows(_t(spark, tables_dir, "stored_readings"), f"{minutes} minutes")


def congestion_windows_batch(
    spark: SparkSession, tables_dir: str, minutes: int = 5, target: str | None = None
) -> DataFrame:
    """Rebuild windows from stored readings and write them partitioned by window date."""
    target = target or run_folder(spark, "congestion_windows")
    rows = congestion_windows_rows(spark, tables_dir, minutes)
    sinks.replace_partitions(rows.withColumn("window_date", utc_date("window_start")), target, ["window_date"])
    return spark.read.parquet(target).select(*rows.columns)


def report_history_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored report row, newest report date first, no limit."""
    return _t(spark, tables_dir, "report_history").orderBy(F.col("report_date").desc())


def latest_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per report day and sensor."""
    return history.latest_report_rows(_t(spark, tables_dir, "report_history"))


def report_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report days and sensors stored more than once, and whether copies conflict."""
    return history.report_duplicates(_t(spark, tables_dir, "report_history"))


def repeat_interventions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, days reported and days flagged over current report rows."""
    return history.repeat_interventions(_t(spark, tables_dir, "report_history"))


def expire_old_exports(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Dated exports past the 30-day retention counted from ``as_of`` (default today, UTC)."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    return exports.expired_exports(_t(spark, tables_dir, "report_exports"), as_of, config.EXPORT_RETENTION_DAYS)


def expired_exports_sql(as_of: dt.date) -> str:
    return f"""
SELECT file_name, CAST(substr(file_name, 16, 10) AS DATE) AS report_date FROM report_exports
WHERE regexp_full_match(file_name, 'traffic_report_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.csv')
  AND try_cast(substr(file_name, 16, 10) AS DATE) IS NOT NULL
  AND try_cast(substr(file_name, 16, 10) AS DATE) < DATE '{as_of.isoformat()}' - INTERVAL 30 DAY
"""


def publish_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings encoded as broker records keyed by sensor id."""
    return readings.encode_readings(_t(spark, tables_dir, "stored_readings"))


ALERTS_ON_DAY_SQL = """
SELECT * FROM stored_alerts
WHERE CAST(timezone('UTC', alert_time) AS DATE) = CAST(timezone('UTC', now()) AS DATE)
"""

EXPIRE_OLD_EXPORTS_SQL = """
SELECT file_name, CAST(substr(file_name, 16, 10) AS DATE) AS report_date FROM report_exports
WHERE regexp_full_match(file_name, 'traffic_report_[0-9]{4}-[0-9]{2}-[0-9]{2}\\.csv')
  AND try_cast(substr(file_name, 16, 10) AS DATE) IS NOT NULL
  AND try_cast(substr(file_name, 16, 10) AS DATE) < CAST(timezone('UTC', now()) AS DATE) - INTERVAL 30 DAY
"""


READING_GAPS_SQL = """
WITH o AS (
  SELECT sensor_id, event_time AS gap_start,
         lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap_end
  FROM stored_readings)
SELECT sensor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM o WHERE epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
"""

JUNCTION_HOTSPOTS_SQL = """
WITH l AS (""" + _LATEST_REVISION_SQL + """)
SELECT junction_name, CAST(hour(timezone('UTC', window_start)) AS INTEGER) AS hour, count(*) AS windows,
       avg(CAST(congestion_index AS DOUBLE)) AS mean_index, count_if(congestion_level = 'CRITICAL') / count(*) AS critical_share
FROM l GROUP BY ALL ORDER BY mean_index DESC, junction_name, hour LIMIT 20
"""


def reading_gaps(spark: SparkSession, tables_dir: str, min_gap_minutes: int = 30) -> DataFrame:
    """Sensor silences longer than 30 minutes between consecutive stored readings."""
    return readings.reading_gaps(_t(spark, tables_dir, "stored_readings"), min_gap_minutes)


def junction_hotspots(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The junction-hours with the highest mean congestion over the latest window revisions."""
    changelog = _t(spark, tables_dir, "window_changelog").select(
        *windows.WINDOW_KEY, "processed_at", "id", "congestion_index", "congestion_level"
    )
    return readings.junction_hotspots(windows.latest_revisions(changelog), n)


CONGESTION_EPISODES_SQL = """
WITH l AS (""" + _LATEST_REVISION_SQL + """),
h AS (SELECT *, epoch_us(window_start) // 300000000 AS slot FROM l WHERE congestion_level IN ('HIGH', 'CRITICAL')),
r AS (SELECT *, slot - row_number() OVER (PARTITION BY sensor_id, junction_name ORDER BY slot) AS run FROM h)
SELECT sensor_id, junction_name, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS windows, max(congestion_index) AS peak_index, avg(CAST(congestion_index AS DOUBLE)) AS mean_index
FROM r GROUP BY sensor_id, junction_name, run
"""


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sustained congestion: runs of consecutive HIGH or CRITICAL windows per sensor and junction."""
    changelog = _t(spark, tables_dir, "window_changelog").select(
        *windows.WINDOW_KEY, "window_end", "processed_at", "id", "congestion_index", "congestion_level"
    )
    return windows.congestion_episodes(windows.latest_revisions(changelog))


JUNCTION_NAME_PERIODS_SQL = """
SELECT sensor_id, junction_name, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS readings,
       count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS days
FROM stored_readings GROUP BY ALL
"""


def junction_name_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each junction name of each sensor was in use."""
    return readings.junction_name_periods(_t(spark, tables_dir, "stored_readings"))
