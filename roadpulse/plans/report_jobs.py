"""The nightly report: its building blocks, the backfill and the daily run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.time import on_utc_days, utc_date
from roadpulse.operators import exports, report
from roadpulse.sources import sinks
from roadpulse.sources.tables import REPORT_COLUMNS, read_table
from roadpulse.sources.workspace import run_folder


class NoReadingsError(RuntimeError):
    """The report day has no stored readings; nothing was written."""


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_readings")


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_alerts")


def latest_reading_day(spark: SparkSession, tables_dir: str) -> dt.date | None:
    """UTC date of the newest stored reading; None where there is none.  Reads one column of the table."""
    row = _readings(spark, tables_dir).agg(F.max("event_time").alias("t")).select(utc_date("t")).first()
    return row[0]


# Shared SQL pieces over the stored tables.  Days and hours are taken in UTC.
_HOURLY_SQL = """
WITH r AS (
  SELECT sensor_id, junction_name,
         CAST(timezone('UTC', event_time) AS DATE) AS report_date,
         CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour,
         CAST(vehicle_count AS BIGINT) AS vehicle_count,
         CAST(round(avg_speed * 100) AS BIGINT) AS speed_h
  FROM stored_readings),
h AS (
  SELECT report_date, sensor_id, junction_name, hour,
         count(*) AS n, CAST(sum(vehicle_count) AS BIGINT) AS v, CAST(sum(speed_h) AS BIGINT) AS s
  FROM r GROUP BY ALL)
"""

HOURLY_PROFILE_SQL = _HOURLY_SQL + """
SELECT report_date, sensor_id, junction_name, hour, n AS readings, v AS total_vehicles,
       v / n AS mean_vehicle_count, s / (100.0 * n) AS mean_speed
FROM h
"""

RANKED_HOURS_SQL = _HOURLY_SQL + """
SELECT report_date, sensor_id, junction_name, hour, v / n AS mean_vehicle_count,
       CAST(row_number() OVER (PARTITION BY report_date, sensor_id
                               ORDER BY v / n DESC, hour, junction_name) AS INTEGER) AS hour_rank
FROM h
"""

# Half-even rounding of x / n to hundredths, in integers: q + bump, sign restored.
_PEAK_SQL = _HOURLY_SQL + """,
p AS (
  SELECT *, row_number() OVER (PARTITION BY report_date, sensor_id
                               ORDER BY v / n DESC, hour, junction_name) AS rk,
         sum(v) OVER (PARTITION BY report_date, sensor_id) AS total
  FROM h),
peak AS (
  SELECT report_date, sensor_id, junction_name, hour AS peak_hour, n, total,
         100 * v AS cn, abs(s) AS sm, sign(s) AS ss
  FROM p WHERE rk = 1),
rounded AS (
  SELECT *,
    cn // n + CASE WHEN 2 * (cn % n) > n OR (2 * (cn % n) = n AND (cn // n) % 2 = 1) THEN 1 ELSE 0 END AS c_h,
    ss * (sm // n + CASE WHEN 2 * (sm % n) > n OR (2 * (sm % n) = n AND (sm // n) % 2 = 1) THEN 1 ELSE 0 END) AS s_h
  FROM peak)
"""

PEAK_HOURS_SQL = _PEAK_SQL + """
SELECT report_date, sensor_id, junction_name, peak_hour,
       TRY_CAST(c_h / 100 AS DECIMAL(8,2)) AS peak_vehicle_count,
       TRY_CAST(s_h / 100 AS DECIMAL(5,2)) AS peak_avg_speed,
       n AS readings
FROM rounded
"""

REPORT_BACKFILL_SQL = _PEAK_SQL + """,
a AS (
  SELECT CAST(timezone('UTC', alert_time) AS DATE) AS report_date, sensor_id, count(*) AS alerts
  FROM stored_alerts GROUP BY ALL)
SELECT x.report_date, x.sensor_id, x.junction_name, x.peak_hour,
       TRY_CAST(c_h / 100 AS DECIMAL(8,2)) AS peak_vehicle_count,
       TRY_CAST(s_h / 100 AS DECIMAL(5,2)) AS peak_avg_speed,
       CAST(total AS BIGINT) AS total_vehicles_day,
       CAST(coalesce(a.alerts, 0) AS INTEGER) AS alert_count_day,
       coalesce(a.alerts, 0) >= 5 AS intervention_needed
FROM rounded x LEFT JOIN a ON a.report_date = x.report_date AND a.sensor_id = x.sensor_id
"""

DAILY_ALERT_COUNTS_SQL = """
SELECT CAST(timezone('UTC', alert_time) AS DATE) AS alert_date, sensor_id, count(*) AS alerts
FROM stored_alerts GROUP BY ALL
"""

DAILY_VEHICLE_TOTALS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS report_date, sensor_id,
       CAST(sum(vehicle_count) AS BIGINT) AS total_vehicles, count(*) AS readings
FROM stored_readings GROUP BY ALL
"""

ALERT_ONLY_SENSORS_SQL = """
SELECT CAST(timezone('UTC', alert_time) AS DATE) AS alert_date, sensor_id, count(*) AS alerts
FROM stored_alerts a
WHERE NOT EXISTS (SELECT 1 FROM stored_readings r
                  WHERE r.sensor_id = a.sensor_id
                    AND CAST(timezone('UTC', r.event_time) AS DATE) = CAST(timezone('UTC', a.alert_time) AS DATE))
GROUP BY ALL
"""

JUNCTION_RENAMES_SQL = """
SELECT report_date, sensor_id, list_sort(list(junction_name)) AS names, CAST(count(*) AS INTEGER) AS name_count
FROM (SELECT DISTINCT CAST(timezone('UTC', event_time) AS DATE) AS report_date, sensor_id, junction_name
      FROM stored_readings)
GROUP BY ALL HAVING count(*) >= 2
"""

PEAK_HOUR_DISTRIBUTION_SQL = "SELECT report_date, peak_hour, count(*) AS sensors, count_if(intervention_needed) AS flagged FROM (" + REPORT_BACKFILL_SQL + ") GROUP BY ALL"

FORMAT_REPORT_SQL = """
SELECT report_date, sensor_id, junction_name,
       printf('%02d:00 - %02d:00', peak_hour, peak_hour + 1) AS peak_hour_label,
       CAST(peak_vehicle_count AS DOUBLE) AS avg_vehicles_peak_hour,
       CAST(peak_avg_speed AS DOUBLE) AS avg_speed_peak_hour_kmh,
       total_vehicles_day, alert_count_day AS critical_alerts_day,
       CASE WHEN intervention_needed THEN 'YES' ELSE 'NO' END AS intervention_needed,
       CASE WHEN intervention_needed THEN 'Deploy traffic police at peak hour'
            ELSE 'Standard monitoring sufficient' END AS recommendation
FROM (""" + REPORT_BACKFILL_SQL + ")"


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and mean count and speed per sensor, junction name and UTC hour of each day."""
    return report.hourly_profile(_readings(spark, tables_dir))


def ranked_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor-day's hourly groups ranked the way the report picks its peak."""
    return report.ranked_hours(_readings(spark, tables_dir))


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor-day, the peak hour and junction with half-even rounded means."""
    return report.peak_hours(_readings(spark, tables_dir))


def daily_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored alerts per sensor and UTC day."""
    return report.daily_alert_counts(_alerts(spark, tables_dir))


def daily_vehicle_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and readings per sensor and UTC day."""
    return report.daily_vehicle_totals(_readings(spark, tables_dir))


def alert_only_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor-days with alerts but no readings, which the report cannot cover."""
    return report.alert_only_sensors(_readings(spark, tables_dir), _alerts(spark, tables_dir))


def junction_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor-days reporting under more than one junction name."""
    return report.junction_renames(_readings(spark, tables_dir))


def report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly report for every stored day (not written)."""
    return report.daily_report(_readings(spark, tables_dir), _alerts(spark, tables_dir))


def report_backfill(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Compute the report for every stored day and write it partitioned by report_date.

    Returns the written table read back.  ``target`` defaults to a fresh
    folder under the checkpoint root.
    """
    target = target or run_folder(spark, "report_backfill")
    sinks.replace_partitions(report_rows(spark, tables_dir), target, ["report_date"])
    return read_report_table(spark, target)


def peak_hour_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many sensors peak in each hour and how many are flagged."""
    return report.peak_hour_distribution(report_rows(spark, tables_dir))


def format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as the ten export columns."""
    return report.format_report(report_rows(spark, tables_dir))


def export_report_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export one CSV per report date and return the exported data lines read back."""
    folder = folder or run_folder(spark, "report_exports")
    sinks.write_csv_by_date(format_report(spark, tables_dir), folder, "report_date", "sensor_id")
    return sinks.read_csv_export(spark, folder, report.EXPORT_COLUMNS, ["sensor_id", "junction_name"])


def daily_availability(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Readings per day over [first, last]; defaults to the stored range, no rows if nothing is stored."""
    if first is None or last is None:
        span = _readings(spark, tables_dir).agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi"))
        lo, hi = span.select(utc_date("lo"), utc_date("hi")).first()
        first, last = first or lo, last or hi
        if first is None or last is None:
            return spark.createDataFrame([], "day date, readings long, has_data boolean")
    return report.daily_availability(_readings(spark, tables_dir), first, last)


def readings_on_day(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Stored readings of one UTC day (default: the newest day with readings)."""
    day = day or latest_reading_day(spark, tables_dir)
    return _readings(spark, tables_dir).where(F.lit(False) if day is None else on_utc_days("event_time", day))


def require_data(readings_of_day: DataFrame, day: dt.date) -> None:
    """Stop the run before any write when the day has no readings."""
    if readings_of_day.isEmpty():
        raise NoReadingsError(f"no stored readings on {day.isoformat()}")


def nightly_report_run(
    spark: SparkSession,
    tables_dir: str,
    day: dt.date | None = None,
    report_table: str | None = None,
    export_folder: str | None = None,
    expiry_list: str | None = None,
) -> DataFrame:
    """The nightly job for one UTC day.

    1. gate: fail, writing nothing, when the day has no readings;
    2. report: peaks, totals and alert counts of that day;
    3. store: replace the day's rows in the report table;
    4. export: replace the day's CSV file;
    5. expire: write the list of exports past retention (counted from the
       report day) to ``expiry_list``, replacing that day's list, for the
       storage tooling that deletes them.

    Returns the day's stored report rows, read back.
    """
    day = day or latest_reading_day(spark, tables_dir)
    if day is None:
        raise NoReadingsError("no stored readings")
    readings = _readings(spark, tables_dir).where(on_utc_days("event_time", day))
    require_data(readings, day)
    alerts = _alerts(spark, tables_dir).where(on_utc_days("alert_time", day))
    rows = report.daily_report(readings, alerts).withColumn("generated_at", F.current_timestamp())
    report_table = report_table or run_folder(spark, "nightly_report")
    export_folder = export_folder or run_folder(spark, "nightly_exports")
    sinks.replace_partitions(rows, report_table, ["report_date"])
    stored = spark.read.parquet(report_table).where(F.col("report_date") == F.lit(day))
    sinks.write_csv_by_date(report.format_report(stored), export_folder, "report_date", "sensor_id")
    expiry_list = expiry_list or run_folder(spark, "expired_exports")
    expired = expired_exports_for_run(spark, tables_dir, day).withColumn("as_of", F.lit(day))
    sinks.replace_partitions(expired, expiry_list, ["as_of"])
    return stored.select(*report.REPORT_COLUMN_NAMES)


def expired_exports_for_run(spark: SparkSession, tables_dir: str, day: dt.date) -> DataFrame:
    """Exports of the listing that the run of ``day`` expires."""
    return exports.expired_exports(read_table(spark, tables_dir, "report_exports"), day, config.EXPORT_RETENTION_DAYS)


def export_retention_run(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Export every report day into a new folder, then delete the exports past retention from it.

    Retention counts from ``as_of``, by default 27 days after the newest
    report date.  Returns each exported date with its number of data lines and
    whether its export is gone.
    """
    folder = run_folder(spark, "retained_exports")
    lines = export_report_csv(spark, tables_dir, folder).groupBy(F.col("report_date").cast("date").alias("report_date"))
    written = lines.agg(F.count(F.lit(1)).alias("data_lines")).checkpoint()
    newest = written.agg(F.max("report_date")).first()[0]
    if newest is None:
        return written.withColumn("expired", F.lit(False))
    as_of = as_of or newest + dt.timedelta(days=27)
    for file in exports.expired_exports(exports.export_listing(spark, folder), as_of).select("file_name").toLocalIterator():
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{file.file_name}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
    kept = exports.export_listing(spark, folder).select(exports.export_date(F.col("file_name")).alias("report_date"))
    marked = kept.distinct().withColumn("kept", F.lit(True))
    return written.join(marked, "report_date", "left").select("report_date", "data_lines", F.col("kept").isNull().alias("expired"))


EXPORT_RETENTION_RUN_SQL = f"""
WITH report AS ({REPORT_BACKFILL_SQL})
SELECT report_date, count(*) AS data_lines, report_date < (SELECT max(report_date) FROM report) + 27 - 30 AS expired
FROM report GROUP BY report_date
"""


# Defaults of the parametrised jobs, stated in SQL: the stored range, its newest day.
DAILY_AVAILABILITY_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day FROM stored_readings),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
c AS (SELECT day, count(*) AS n FROM d GROUP BY ALL)
SELECT days.day, coalesce(c.n, 0) AS readings, coalesce(c.n, 0) > 0 AS has_data
FROM days LEFT JOIN c USING (day)
"""

READINGS_ON_DAY_SQL = """
SELECT * FROM stored_readings
WHERE CAST(timezone('UTC', event_time) AS DATE) =
      (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) FROM stored_readings)
"""


def store_report(report_rows_df: DataFrame, table: str, if_exists: str = "replace") -> None:
    """Store report rows in the report table (partitioned by report_date), stamped with generated_at.

    ``if_exists="replace"``: every stored row of a date the new rows cover is
    replaced, other dates stay untouched.  ``if_exists="ignore"``: a row is
    added only where its (report_date, sensor_id) is not stored yet.  Both
    are idempotent: repeating the write leaves the business columns unchanged.
    """
    rows = report_rows_df.select(*report.REPORT_COLUMN_NAMES).withColumn("generated_at", F.current_timestamp())
    if if_exists == "replace":
        sinks.replace_partitions(rows, table, ["report_date"])
    elif if_exists == "ignore":
        # Read twice: for its dates, then for its rows.
        rows = rows.persist()
        try:
            sinks.append_new(rows, table, ["report_date", "sensor_id"], ["report_date"])
        finally:
            rows.unpersist()
    else:
        raise ValueError("if_exists must be 'replace' or 'ignore'")


def read_report_table(spark: SparkSession, table: str) -> DataFrame:
    """The nine business columns of a report table."""
    return spark.read.schema(REPORT_COLUMNS).parquet(table).select(*report.REPORT_COLUMN_NAMES)
