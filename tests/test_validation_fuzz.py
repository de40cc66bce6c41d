"""Validation rules on randomised payloads: Spark against the independent SQL classification."""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from roadpulse.plans import message_jobs
from tests.oracle import assert_same
from tests.streamdata import SCHEMA

UTC = dt.timezone.utc

# made-up payload fragments: each field drawn from valid and broken variants
SENSOR_IDS = ['"SNR-001-0001"', '" snr-001-0001 "', "61768", "12345678901234567890", "1.5", "true", "null",
              '"' + "X" * 21 + '"', '"Ø' + "x" * 19 + '"']
JUNCTIONS = ['"North Gate"', '"Brøndal Cross"', '"\\u00cele Verte"', "5", "null", '"' + "J" * 51 + '"', '""']
TIMESTAMPS = ['"2026-03-10T08:10:00.123456+00:00"', '"2026-03-10T08:10:00Z"', '"2026-04-30T00:30:00+05:30"',
              '"2026-03-10T08:10:00-04:00"', '"nope"', '""', '"2026-02-30T08:00:00Z"', '"2026-03-10 08:10:00"', "17"]
COUNTS = ["0", "150", "250", '"7"', "1.5", "3000000000", "-3", "null"]
SPEEDS = ["5.0", "9.995", "10", "-3.5", "999.99", "999.995", "1000", '"NaN"', '"2.5"', "0", "70.004", "null", "1e2"]


def payload(rnd: random.Random) -> str | None:
    roll = rnd.random()
    if roll < 0.03:
        return None
    if roll < 0.06:
        return rnd.choice(["", "{oops", "[1, 2]", '"text"'])
    parts = []
    for name, choices in (("sensor_id", SENSOR_IDS), ("junction_name", JUNCTIONS), ("timestamp", TIMESTAMPS),
                          ("vehicle_count", COUNTS), ("avg_speed", SPEEDS)):
        if rnd.random() < 0.05:
            continue  # field missing
        parts.append(f'"{name}": {rnd.choice(choices)}')
    if rnd.random() < 0.1:
        parts.append('"firmware": "v1.0"')
    return "{" + ", ".join(parts) + "}"


def test_validation_matches_sql_on_random_payloads(spark):
    rnd = random.Random(2024)
    rows = []
    for i in range(600):
        value = payload(rnd)
        rows.append({
            "msg_key": b"SNR-001-0001" if rnd.random() < 0.9 else None,
            "msg_value": None if value is None else value.encode("utf-8"),
            "topic": "road-sensor-readings",
            "topic_partition": i % 4,
            "topic_offset": i,
            "broker_time": dt.datetime(2026, 3, 10, 9, 0, tzinfo=UTC) + dt.timedelta(seconds=i),
        })
    rows += rows[:20]  # re-delivered copies
    folder = tempfile.mkdtemp(prefix="rp-fuzz-")
    pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), os.path.join(folder, "sensor_messages.parquet"))
    for name in ("conform_readings", "rejected_messages", "parse_messages", "ingest_counts"):
        job = getattr(message_jobs, name)
        assert_same(job(spark, folder), folder, getattr(message_jobs, name.upper() + "_SQL"))
    reasons = {r.reason for r in message_jobs.rejected_messages(spark, folder).collect()}
    assert reasons == {"unparseable", "missing_field", "bad_type", "bad_timestamp", "bad_speed", "too_long"}
