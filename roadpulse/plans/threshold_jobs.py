"""Jobs that judge alerts and the thresholds that raise them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import thresholds
from roadpulse.plans.table_jobs import DEDUPLICATE_READINGS_SQL
from roadpulse.sources.tables import read_table

SPEED_LIMITS = (5, 10, 15, 20)
LEAST_ALERTS = (1, 2, 5, 10, 20, 50, 100)


def intervention_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many police calls other speed and alert thresholds would bring."""
    return thresholds.intervention_tuning(read_table(spark, tables_dir, "stored_readings"), SPEED_LIMITS, LEAST_ALERTS)


INTERVENTION_TUNING_SQL = f"""
WITH pairs AS (
  SELECT CAST(l AS INTEGER) AS speed_limit, CAST(m AS INTEGER) AS min_alerts
  FROM unnest({list(SPEED_LIMITS)}) AS a(l), unnest({list(LEAST_ALERTS)}) AS b(m)),
days AS (SELECT DISTINCT sensor_id, CAST(timezone('UTC', event_time) AS DATE) AS day FROM stored_readings),
flagged AS (
  SELECT speed_limit, min_alerts, sensor_id, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM stored_readings JOIN pairs ON avg_speed < speed_limit
  GROUP BY speed_limit, min_alerts, sensor_id, day HAVING count(*) >= min_alerts),
calls AS (SELECT speed_limit, min_alerts, day, count(*) AS calls FROM flagged GROUP BY ALL)
SELECT speed_limit, min_alerts,
       (SELECT count(*) FROM flagged f WHERE f.speed_limit = p.speed_limit AND f.min_alerts = p.min_alerts) AS flagged_days,
       (SELECT count(DISTINCT sensor_id) FROM flagged f WHERE f.speed_limit = p.speed_limit AND f.min_alerts = p.min_alerts) AS flagged_sensors,
       coalesce((SELECT max(calls) FROM calls c WHERE c.speed_limit = p.speed_limit AND c.min_alerts = p.min_alerts), 0) AS most_calls,
       (SELECT count(*) FROM days) AS sensor_days
FROM pairs p
"""


def alert_congestion_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether alerts stand in real congestion or come from single slow vehicles."""
    return thresholds.alert_congestion_context(read_table(spark, tables_dir, "stored_readings"))


ALERT_CONGESTION_CONTEXT_SQL = f"""
WITH d AS (SELECT *, epoch_us(event_time) // 300000000 AS slot FROM ({DEDUPLICATE_READINGS_SQL})),
c AS (
  SELECT a.id, a.sensor_id, CAST(timezone('UTC', a.event_time) AS DATE) AS alert_date, count(b.id) AS n,
         CAST(sum(b.vehicle_count) AS BIGINT) AS v, CAST(sum(round(b.avg_speed * 100)) AS BIGINT) AS s
  FROM d a LEFT JOIN d b
    ON a.sensor_id = b.sensor_id AND a.junction_name = b.junction_name AND a.slot = b.slot AND a.id <> b.id
  WHERE a.avg_speed < 10.00 GROUP BY ALL),
i AS (
  SELECT *, CASE WHEN n > 0 THEN (2 * (greatest(0, 7000 * n - s) + least(3000 * n, 15 * v)) + n) // (2 * n) END AS ci_h FROM c)
SELECT alert_date, sensor_id, count(*) AS alerts, count(*) FILTER (ci_h < 2500) AS in_low,
       count(*) FILTER (ci_h >= 2500 AND ci_h < 5000) AS in_moderate, count(*) FILTER (ci_h >= 5000 AND ci_h < 7500) AS in_high,
       count(*) FILTER (ci_h >= 7500) AS in_critical, count(*) FILTER (n = 0) AS alone
FROM i GROUP BY ALL
"""
