"""Jobs over the broker records: decoding, validation, quarantine and feed quality."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.time import utc_date
from roadpulse.operators import feed, ingest, report
from roadpulse.plans.report_jobs import REPORT_BACKFILL_SQL
from roadpulse.sources import sinks
from roadpulse.sources.tables import read_table
from roadpulse.sources.workspace import run_folder


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_messages")


# Record classification in SQL: decoded text, JSON types of the five fields,
# typed values and the first failing rule.
_CLASSIFY_SQL = r"""
WITH m AS (
  SELECT topic, topic_partition, topic_offset, broker_time,
         try(decode(msg_key)) AS msg_key, try(decode(msg_value)) AS txt
  FROM sensor_messages),
j AS (
  SELECT *, CASE WHEN txt <> '' AND json_valid(txt) THEN
              CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS js
  FROM m),
f AS (
  SELECT *,
    json_type(js, '$.sensor_id') AS t_sid, json_type(js, '$.junction_name') AS t_jn,
    json_type(js, '$.timestamp') AS t_ts, json_type(js, '$.vehicle_count') AS t_vc,
    json_type(js, '$.avg_speed') AS t_sp,
    json_extract_string(js, '$.sensor_id') AS s_sid, json_extract_string(js, '$.junction_name') AS s_jn,
    json_extract_string(js, '$.timestamp') AS s_ts, json_extract_string(js, '$.vehicle_count') AS s_vc,
    json_extract_string(js, '$.avg_speed') AS s_sp
  FROM j),
t AS (
  SELECT *,
    CASE WHEN t_sid IN ('VARCHAR', 'UBIGINT', 'BIGINT') THEN s_sid
         WHEN t_sid IN ('HUGEINT', 'UHUGEINT', 'DOUBLE') AND regexp_full_match(json_extract(js, '$.sensor_id')::VARCHAR, '-?[0-9]+')
         THEN json_extract(js, '$.sensor_id')::VARCHAR END AS sensor_id,
    CASE WHEN t_jn = 'VARCHAR' THEN s_jn END AS junction_name,
    CASE WHEN t_ts = 'VARCHAR' AND regexp_full_match(s_ts,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN try_cast(s_ts AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN t_vc IN ('UBIGINT', 'BIGINT') THEN try_cast(s_vc AS INTEGER) END AS vehicle_count,
    CASE WHEN t_sp IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(s_sp AS DOUBLE)
         WHEN t_sp = 'VARCHAR' AND s_sp = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS avg_speed,
    t_sp IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND try_cast(s_sp AS DECIMAL(5,2)) IS NOT NULL AS speed_ok
  FROM f),
c AS (
  SELECT *,
    CASE
      WHEN js IS NULL THEN 'unparseable'
      WHEN coalesce(t_sid, 'NULL') = 'NULL' OR coalesce(t_jn, 'NULL') = 'NULL' OR coalesce(t_ts, 'NULL') = 'NULL'
        OR coalesce(t_vc, 'NULL') = 'NULL' OR coalesce(t_sp, 'NULL') = 'NULL' THEN 'missing_field'
      WHEN sensor_id IS NULL OR junction_name IS NULL OR t_ts <> 'VARCHAR' OR vehicle_count IS NULL
        OR NOT (t_sp IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (t_sp = 'VARCHAR' AND s_sp = 'NaN')) THEN 'bad_type'
      WHEN event_time IS NULL THEN 'bad_timestamp'
      WHEN NOT speed_ok THEN 'bad_speed'
      WHEN length(sensor_id) > 20 OR length(junction_name) > 50 THEN 'too_long'
    END AS reason
  FROM t),
rec AS (SELECT DISTINCT ON (topic, topic_partition, topic_offset) * FROM c),
valid AS (SELECT * FROM rec WHERE reason IS NULL)
"""

READ_SENSOR_MESSAGES_SQL = """
SELECT topic, topic_partition, topic_offset, broker_time, try(decode(msg_key)) AS msg_key, try(decode(msg_value)) AS msg_value
FROM sensor_messages
"""

PARSE_MESSAGES_SQL = _CLASSIFY_SQL + """
SELECT topic, topic_partition, topic_offset, sensor_id, junction_name, event_time, vehicle_count, avg_speed FROM c
"""

CONFORM_READINGS_SQL = _CLASSIFY_SQL + """
SELECT topic, topic_partition, topic_offset, sensor_id, junction_name, event_time, vehicle_count, avg_speed FROM valid
"""

REJECTED_MESSAGES_SQL = _CLASSIFY_SQL + """
SELECT topic, topic_partition, topic_offset, broker_time, txt AS msg_value, reason FROM rec WHERE reason IS NOT NULL
"""

INGEST_COUNTS_SQL = _CLASSIFY_SQL + """
SELECT (SELECT count(*) FROM sensor_messages) AS rows_read, count(*) AS records,
       count_if(reason IS NULL) AS valid_readings, count_if(reason IS NOT NULL) AS rejected,
       count_if(reason IS NULL AND avg_speed < 10.0) AS critical_readings
FROM rec
"""

REJECT_REASON_COUNTS_SQL = _CLASSIFY_SQL + """
SELECT CAST(timezone('UTC', broker_time) AS DATE) AS broker_date, reason, count(*) AS records
FROM rec WHERE reason IS NOT NULL GROUP BY ALL
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, topic_partition, topic_offset, count(*) AS copies FROM sensor_messages GROUP BY ALL HAVING count(*) >= 2
"""

PRODUCER_RETRIES_SQL = """
SELECT decode(msg_value) AS msg_value, count(*) AS records, min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM (SELECT DISTINCT ON (topic, topic_partition, topic_offset) * FROM sensor_messages)
WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0
GROUP BY msg_value HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = _CLASSIFY_SQL + """
SELECT sensor_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS late_readings,
       max(epoch_us(broker_time) - epoch_us(event_time)) AS max_delay_us
FROM valid WHERE epoch_us(broker_time) - epoch_us(event_time) > 600000000 GROUP BY ALL
"""

KEY_VALUE_MISMATCH_SQL = _CLASSIFY_SQL + """
SELECT topic, topic_partition, topic_offset, msg_key, sensor_id FROM valid WHERE msg_key IS DISTINCT FROM sensor_id
"""

SENSOR_FEED_QUALITY_SQL = _CLASSIFY_SQL + """,
copies AS (SELECT topic, topic_partition, topic_offset, count(*) AS n FROM sensor_messages GROUP BY ALL)
SELECT msg_key AS sensor_key, CAST(timezone('UTC', broker_time) AS DATE) AS broker_date,
       CAST(sum(n) AS BIGINT) AS rows, count(*) AS records, count_if(reason IS NOT NULL) AS rejected,
       count_if(reason IS NULL AND epoch_us(broker_time) - epoch_us(event_time) > 600000000) AS late
FROM rec JOIN copies USING (topic, topic_partition, topic_offset) GROUP BY ALL
"""

BUSIEST_SENSORS_SQL = _CLASSIFY_SQL + """
SELECT sensor_id, count(*) AS readings, count(*) / (SELECT count(*) FROM valid) AS share
FROM valid GROUP BY ALL ORDER BY readings DESC, sensor_id LIMIT 10
"""

LOAD_READINGS_BATCH_SQL = _CLASSIFY_SQL + """
SELECT topic, topic_partition, topic_offset, sensor_id, junction_name, event_time, vehicle_count,
       CAST(CAST(avg_speed AS VARCHAR) AS DECIMAL(5,2)) AS avg_speed
FROM valid
"""

_E2E_READINGS = """,
stored_readings AS (
  SELECT sensor_id, junction_name, event_time, vehicle_count,
         CAST(CAST(avg_speed AS VARCHAR) AS DECIMAL(5,2)) AS avg_speed FROM valid),
stored_alerts AS (SELECT sensor_id, event_time AS alert_time FROM valid WHERE avg_speed < 10.0)
"""


def read_sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records with key and value decoded as UTF-8 text, nothing parsed or dropped."""
    return ingest.decode_records(_messages(spark, tables_dir))


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five reading fields of every broker row; unreadable parts are null."""
    return ingest.parse_messages(_messages(spark, tables_dir))


def conform_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings, once per record."""
    return ingest.conform_readings(_messages(spark, tables_dir))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records, once each, with the first rule they break."""
    return ingest.rejected_messages(_messages(spark, tables_dir))


def audit_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable reading ids and ingest times of the valid records."""
    valid = ingest.with_audit(ingest.conform_readings(_messages(spark, tables_dir)))
    return valid.select(*ingest.RECORD_KEY, "reading_id", "ingest_time")


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of one run over the broker records."""
    return feed.ingest_counts(_messages(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per broker day and reason."""
    return feed.reject_reason_counts(ingest.rejected_messages(_messages(spark, tables_dir)))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records received more than once."""
    return feed.duplicate_deliveries(_messages(spark, tables_dir))


def producer_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values carried by several distinct records."""
    return feed.producer_retries(_messages(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late valid readings per sensor and event day."""
    return feed.late_arrivals(ingest.valid_records(_messages(spark, tables_dir)))


def key_value_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings whose broker key disagrees with their sensor id."""
    return feed.key_value_mismatch(ingest.valid_records(_messages(spark, tables_dir)))


def sensor_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, records, rejects and late readings per broker key and day."""
    return feed.sensor_feed_quality(_messages(spark, tables_dir))


def busiest_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sensors with the most valid readings."""
    return feed.busiest_sensors(ingest.conform_readings(_messages(spark, tables_dir)))


def approx_active_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active sensors per day."""
    return feed.approx_active_sensors(ingest.conform_readings(_messages(spark, tables_dir)))


def end_to_end_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly report computed straight from the broker records."""
    valid = ingest.conform_readings(_messages(spark, tables_dir))
    # Alerts test the parsed speed before it is rounded for storage (9.995 alerts, stores 10.00).
    readings = valid.withColumn("is_alert", ingest.is_critical(F.col("avg_speed")))
    return report.daily_report_with_alert_flag(ingest.with_stored_speed(readings), F.col("is_alert"))


def load_readings(
    messages: DataFrame, readings_table: str, quarantine_table: str | None = None
) -> None:
    """Backfill: append valid records not stored yet to the readings table; rerun adds nothing.

    The readings table is partitioned by UTC event date; rejects go to the
    quarantine table, partitioned by UTC broker date, with their reason.
    Records are parsed once: both outputs come from one persisted summary
    (memory and disk, rebuilt from the source if an executor is lost).
    """
    summary = ingest.record_summary(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = summary.where(F.col("reason").isNull()).select(
            *ingest.RECORD_KEY,
            *ingest.READING_COLUMNS[:-1],
            F.col("avg_speed").try_cast("decimal(5,2)").alias("avg_speed"),
            utc_date("event_time").alias("event_date"),
        )
        sinks.append_new(valid, readings_table, ["event_date", *ingest.RECORD_KEY], ["event_date"], unique=True)
        if quarantine_table:
            rejects = summary.where(F.col("reason").isNotNull()).select(
                *ingest.RECORD_KEY,
                "broker_time",
                F.col("rejected_value").alias("msg_value"),
                "reason",
                utc_date("broker_time").alias("broker_date"),
            )
            sinks.append_new(rejects, quarantine_table, ["broker_date", *ingest.RECORD_KEY], ["broker_date"], unique=True)
    finally:
        summary.unpersist()


def load_readings_batch(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the broker records into a readings table and return the table read back."""
    target = target or run_folder(spark, "readings")
    load_readings(_messages(spark, tables_dir), target, f"{target}_quarantine")
    return spark.read.parquet(target).select(*ingest.RECORD_KEY, *ingest.READING_COLUMNS)


def _e2e_sql() -> str:
    body = REPORT_BACKFILL_SQL.strip()
    assert body.startswith("WITH ")
    return _CLASSIFY_SQL + _E2E_READINGS + ",\n" + body[len("WITH "):]


END_TO_END_DAILY_REPORT_SQL = _e2e_sql()
