"""Declared schemas of the stored tables and their readers.

Tables are read with a declared schema, never inferred, so a drifted file
fails loudly instead of changing types downstream.  Parquet is the storage
format; filters and projections written against these frames reach the
scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Broker records as the stream reader receives them.
    "sensor_messages": (
        "msg_key binary, msg_value binary, topic string, topic_partition int, "
        "topic_offset bigint, broker_time timestamp"
    ),
    # Raw readings table.
    "stored_readings": (
        "id bigint, sensor_id string, junction_name string, event_time timestamp, "
        "ingest_time timestamp, vehicle_count int, avg_speed decimal(5,2)"
    ),
    # Readings table as the live job stores the broker records.
    "ingested_readings": (
        "id bigint, sensor_id string, junction_name string, event_time timestamp, "
        "ingest_time timestamp, vehicle_count int, avg_speed decimal(5,2)"
    ),
    # Critical-traffic alerts table.
    "stored_alerts": (
        "id bigint, sensor_id string, junction_name string, alert_time timestamp, "
        "vehicle_count int, avg_speed decimal(5,2), congestion_index decimal(5,2), "
        "alert_message string, created_at timestamp"
    ),
    # Every stored revision of every congestion window.
    "window_changelog": (
        "id bigint, sensor_id string, junction_name string, window_start timestamp, "
        "window_end timestamp, avg_vehicle_count decimal(8,2), avg_speed decimal(5,2), "
        "congestion_index decimal(5,2), congestion_level string, processed_at timestamp"
    ),
    # Stored nightly report rows.
    "report_history": (
        "id bigint, report_date date, sensor_id string, junction_name string, peak_hour int, "
        "peak_vehicle_count decimal(8,2), peak_avg_speed decimal(5,2), total_vehicles_day bigint, "
        "alert_count_day int, intervention_needed boolean, generated_at timestamp"
    ),
    # Listing of the CSV export folder.
    "report_exports": "file_name string, size_bytes bigint, modified_at timestamp",
}

REPORT_COLUMNS = (
    "report_date date, sensor_id string, junction_name string, peak_hour int, "
    "peak_vehicle_count decimal(8,2), peak_avg_speed decimal(5,2), total_vehicles_day bigint, "
    "alert_count_day int, intervention_needed boolean"
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``tables_dir/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Temporary views under the table names, for ad-hoc ``spark.sql`` over the stored tables."""
    names = []
    for name in SCHEMAS:
        if os.path.exists(table_path(tables_dir, name)) or "://" in tables_dir:
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
            names.append(name)
    return names
