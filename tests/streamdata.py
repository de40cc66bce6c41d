"""Small broker-record files for streaming tests (made-up readings)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc


def record(offset: int, when: dt.datetime, count: int, speed: float, sensor: str = "SNR-TEST-0001",
           junction: str = "Test Junction", broker_time: dt.datetime | None = None, raw: str | None = None,
           partition: int = 0, key: str | None = "") -> dict:
    value = raw if raw is not None else json.dumps(
        {"sensor_id": sensor, "junction_name": junction, "timestamp": when.isoformat(),
         "vehicle_count": count, "avg_speed": speed})
    return {
        "msg_key": (sensor if key == "" else key).encode() if (key is not None) else None,
        "msg_value": value.encode() if value is not None else None,
        "topic": "road-sensor-readings",
        "topic_partition": partition,
        "topic_offset": offset,
        "broker_time": broker_time or when,
    }


SCHEMA = pa.schema([
    ("msg_key", pa.binary()), ("msg_value", pa.binary()), ("topic", pa.string()),
    ("topic_partition", pa.int32()), ("topic_offset", pa.int64()), ("broker_time", pa.timestamp("us", tz="UTC")),
])


def write_batches(folder: str, batches: list[list[dict]]) -> None:
    """One Parquet file per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"batch-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
