"""From broker records to valid readings and quarantined rejects.

A *record* is one (topic, topic_partition, topic_offset).  A reader may
receive the same record more than once (replays); such copies are identical
rows and count once.  Producer retries are different records carrying the
same value and are kept.

Every function here is a narrow, stateless projection except the
record de-duplication, which hash-partitions on the record key.  That key is
unique per record, so a hot sensor cannot skew it, and partial aggregation
removes copies inside each input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions import messages as M

RECORD_KEY = ["topic", "topic_partition", "topic_offset"]

READING_COLUMNS = ["sensor_id", "junction_name", "event_time", "vehicle_count", "avg_speed"]


def decode_records(messages: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; topic, partition, offset and broker time unchanged."""
    return messages.select(
        "topic",
        "topic_partition",
        "topic_offset",
        "broker_time",
        F.col("msg_key").cast("string").alias("msg_key"),
        F.col("msg_value").cast("string").alias("msg_value"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """The five reading fields of every input row; unreadable parts become null."""
    fields = M.with_payload_fields(decode_records(messages))
    return fields.select("topic", "topic_partition", "topic_offset", *M.typed_fields())


def classify(messages: DataFrame) -> DataFrame:
    """Every input row with its parsed fields and ``reason`` (null when valid).

    Columns: record key, broker_time, msg_key, msg_value (text), the five
    reading fields and reason.
    """
    fields = M.with_payload_fields(decode_records(messages))
    typed = fields.select(
        *RECORD_KEY, "broker_time", "msg_key", "msg_value", *M.PAYLOAD_COLUMNS, *M.typed_fields()
    )
    return typed.select(
        *RECORD_KEY,
        "broker_time",
        "msg_key",
        "msg_value",
        *READING_COLUMNS,
        M.reject_reason(F.col("msg_value")).alias("reason"),
    )


def record_summary(messages: DataFrame) -> DataFrame:
    """One row per record: copies received, broker time, key, parsed fields and reason.

    ``rejected_value`` holds the value text of rejected records only, so the
    shuffle does not carry the payload of valid ones.  Filters on ``reason``
    are applied to this aggregate's output, which keeps the JSON parse in a
    single projection below it instead of being inlined into a pushed-down
    predicate.

    Records are dealt out by key before they are parsed, so parsing is spread
    over the cluster and the aggregate needs no shuffle of its own.
    """
    c = classify(messages.repartition(*RECORD_KEY))
    rejected_value = F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    carried = ["broker_time", "msg_key", "reason", *READING_COLUMNS]
    return c.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        *(F.first(x).alias(x) for x in carried),
        F.first(rejected_value).alias("rejected_value"),
    )


def valid_records(messages: DataFrame) -> DataFrame:
    """Valid readings once per record, with broker time and decoded key."""
    return (
        record_summary(messages)
        .where(F.col("reason").isNull())
        .select(*RECORD_KEY, "broker_time", "msg_key", *READING_COLUMNS)
    )


def conform_readings(messages: DataFrame) -> DataFrame:
    """Valid readings, once per record, speeds as parsed (unrounded doubles)."""
    return valid_records(messages).select(*RECORD_KEY, *READING_COLUMNS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Invalid records, once each, with broker time, value text and the first failing rule."""
    return (
        record_summary(messages)
        .where(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "broker_time", F.col("rejected_value").alias("msg_value"), "reason")
    )


def with_stored_speed(readings: DataFrame) -> DataFrame:
    """Speed as the readings table stores it: half-up to two decimals of its shortest text."""
    return readings.withColumn("avg_speed", F.col("avg_speed").try_cast("decimal(5,2)"))


def is_critical(speed: Column, threshold: float = config.CRITICAL_SPEED_KMH) -> Column:
    """Strictly below the critical speed; negative speeds are critical too."""
    return speed < F.lit(threshold)


def reading_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Stable row id of a record: SHA-256 of its (topic, partition, offset).

    It depends on the record only, so a rerun or a replay reproduces it, and
    two records with identical readings still get different ids.
    """
    return F.sha2(F.to_json(F.struct(topic.alias("t"), partition.alias("p"), offset.alias("o"))), 256)


def with_audit(readings: DataFrame, now: Column | None = None) -> DataFrame:
    """Adds ``reading_id`` and ``ingest_time`` (the store time, or an injected one)."""
    now = F.current_timestamp() if now is None else now
    return readings.withColumn(
        "reading_id", reading_id(F.col("topic"), F.col("topic_partition"), F.col("topic_offset"))
    ).withColumn("ingest_time", now)


def is_late(allowance_minutes: int = config.LATENESS_ALLOWANCE_MINUTES) -> Column:
    """Reached the broker more than the allowance after its event time (exactly the allowance is on time)."""
    return (F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("event_time"))) > F.lit(
        allowance_minutes * 60 * 1_000_000
    )


__all__ = [
    "RECORD_KEY",
    "READING_COLUMNS",
    "classify",
    "conform_readings",
    "decode_records",
    "is_critical",
    "is_late",
    "parse_messages",
    "reading_id",
    "record_summary",
    "rejected_messages",
    "valid_records",
    "with_audit",
    "with_stored_speed",
]
