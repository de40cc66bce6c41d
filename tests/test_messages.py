"""Parsing and validation of broker records built by hand (made-up payloads, some deliberately broken)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import ingest
from roadpulse.operators.readings import encode_readings
from roadpulse.sources.tables import SCHEMAS

BASE = {"sensor_id": "S01", "junction_name": "North Gate", "timestamp": "2026-03-10T08:10:00.123456+00:00",
        "vehicle_count": 150, "avg_speed": 5.0}


def msgs(spark, values):
    rows = [(b"S01", None if v is None else v.encode(), "t", 0, i, dt.datetime(2026, 3, 10, 9, tzinfo=dt.timezone.utc))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["sensor_messages"])


def change(**kw):
    d = dict(BASE)
    for k, v in kw.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d, ensure_ascii=False)


CASES = [
    (change(firmware="v1"), None),
    (change(sensor_id=61768), None),
    (change(sensor_id=12345678901234567890), None),
    (change(sensor_id=123456789012345678901234), "too_long"),
    (change(sensor_id=7.0), "bad_type"),
    (change(timestamp="2026-04-30T00:30:00+05:30"), None),
    (change(timestamp="2026-03-10T08:10:00Z"), None),
    (change(avg_speed=9.995), None),
    (change(avg_speed=-3.5), None),
    (change(vehicle_count=0), None),
    (change(avg_speed=...), "missing_field"),
    (change(junction_name=None), "missing_field"),
    (change(vehicle_count="7"), "bad_type"),
    (change(vehicle_count=1.5), "bad_type"),
    (change(vehicle_count=3000000000), "bad_type"),
    (change(avg_speed="2.5"), "bad_type"),
    (change(sensor_id=True), "bad_type"),
    (change(junction_name=5), "bad_type"),
    ("{oops", "unparseable"),
    ("", "unparseable"),
    (None, "unparseable"),
    ("[1, 2]", "unparseable"),
    (change(timestamp="nope"), "bad_timestamp"),
    (change(timestamp="2026-02-30T08:00:00Z"), "bad_timestamp"),
    (change(timestamp="2026-03-10 08:00:00"), "bad_timestamp"),
    (change(avg_speed="NaN"), "bad_speed"),
    (change(avg_speed=999.995), "bad_speed"),
    (change(avg_speed=1000), "bad_speed"),
    (change(avg_speed=-1000), "bad_speed"),
    (change(sensor_id="X" * 21), "too_long"),
    (change(junction_name="J" * 51), "too_long"),
    (change(junction_name="Ø" * 50), None),
]


def test_reject_reasons(spark):
    df = msgs(spark, [v for v, _ in CASES])
    got = {r.topic_offset: r.reason for r in ingest.classify(df).select("topic_offset", "reason").collect()}
    for i, (value, reason) in enumerate(CASES):
        assert got[i] == reason, value


def test_parsed_fields(spark):
    df = msgs(spark, [change(sensor_id=61768, timestamp="2026-04-30T00:30:00+05:30", avg_speed=9.995),
                      change(avg_speed="NaN"), change(vehicle_count="7", junction_name="Île")])
    rows = {r.topic_offset: r for r in ingest.parse_messages(df).collect()}
    assert rows[0].sensor_id == "61768"
    assert rows[0].event_time.astimezone(dt.timezone.utc) == dt.datetime(2026, 4, 29, 19, 0, tzinfo=dt.timezone.utc)
    assert rows[0].avg_speed == 9.995
    assert rows[1].avg_speed != rows[1].avg_speed  # NaN
    assert rows[2].vehicle_count is None and rows[2].junction_name == "Île"


def test_valid_and_rejected_partition_the_records(spark, odd):
    from roadpulse.sources.tables import read_table

    m = read_table(spark, odd, "sensor_messages")
    keys = ingest.RECORD_KEY
    valid = ingest.conform_readings(m).select(*keys)
    bad = ingest.rejected_messages(m).select(*keys)
    records = m.select(*keys).distinct()
    assert valid.intersect(bad).count() == 0
    assert valid.union(bad).exceptAll(records).count() == 0
    assert records.exceptAll(valid.union(bad)).count() == 0


def test_audit_ids_are_stable_and_distinct(spark):
    df = msgs(spark, [change(), change(), change()])
    a = ingest.with_audit(ingest.conform_readings(df)).select("topic_offset", "reading_id").collect()
    b = ingest.with_audit(ingest.conform_readings(df)).select("topic_offset", "reading_id").collect()
    assert sorted(a) == sorted(b)
    assert len({r.reading_id for r in a}) == 3


def test_publish_round_trip(spark, sf001):
    from roadpulse.sources.tables import read_table

    stored = read_table(spark, sf001, "stored_readings")
    enc = encode_readings(stored)
    as_msgs = enc.select(
        F.col("msg_key"), F.col("msg_value"), F.lit("t").alias("topic"), F.lit(0).alias("topic_partition"),
        F.col("id").alias("topic_offset"), F.current_timestamp().alias("broker_time"))
    parsed = ingest.classify(as_msgs).select(
        F.col("topic_offset").alias("id"), "reason", "sensor_id", "junction_name", "event_time", "vehicle_count",
        F.col("avg_speed").cast("decimal(5,2)").alias("avg_speed"))
    assert parsed.where("reason is not null").count() == 0
    back = parsed.drop("reason")
    orig = stored.select("id", "sensor_id", "junction_name", "event_time", "vehicle_count", "avg_speed")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    one = enc.where("id = (select min(id) from values (1))" if False else F.lit(True)).first()
    text = one.msg_value.decode("utf-8")
    assert list(json.loads(text).keys()) == ["sensor_id", "junction_name", "timestamp", "vehicle_count", "avg_speed"]
    assert json.loads(text)["timestamp"].endswith("+00:00") and len(json.loads(text)["timestamp"]) == 32


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_load_is_idempotent(spark, folder):
    import os

    from roadpulse.plans import message_jobs
    from roadpulse.sources.tables import read_table
    from roadpulse.sources.workspace import run_folder

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    target = run_folder(spark, "load_twice")
    m = read_table(spark, tables, "sensor_messages")
    message_jobs.load_readings(m, target, target + "_q")
    first = spark.read.parquet(target).count()
    message_jobs.load_readings(m, target, target + "_q")
    assert spark.read.parquet(target).count() == first
    assert spark.read.parquet(target + "_q").count() == ingest.rejected_messages(m).count()


def test_stored_table_contract(spark):
    from decimal import Decimal

    from roadpulse.operators.contracts import CONTRACTS, conform

    rows = [
        ("S1", "Gate", dt.datetime(2026, 3, 1), 3, 5.0),
        (None, "Gate", dt.datetime(2026, 3, 1), 3, 5.0),
        ("S" * 21, "Gate", dt.datetime(2026, 3, 1), 3, 5.0),
        ("S1", "Gate", dt.datetime(2026, 3, 1), 3, 1000.0),
        ("S1", "Gate", dt.datetime(2026, 3, 1), 3, float("nan")),
        ("S1", "Gate", dt.datetime(2026, 3, 1), 3, 9.995),
    ]
    df = spark.createDataFrame(rows, "sensor_id string, junction_name string, event_time timestamp, vehicle_count int, avg_speed double")
    valid, rejected = conform(df, CONTRACTS["stored_readings"])
    assert sorted(r.avg_speed for r in valid.collect()) == [5.0, 9.995]
    assert sorted(r.violation for r in rejected.collect()) == ["length:sensor_id", "null:sensor_id", "range:avg_speed", "range:avg_speed"]
    assert Decimal("10.00") == valid.where("avg_speed > 9").select(valid.avg_speed.cast("decimal(5,2)")).first()[0]


def test_views_for_sql(spark, sf001):
    from roadpulse.sources.tables import register_views

    names = register_views(spark, sf001)
    assert "stored_readings" in names
    assert spark.sql("SELECT count(*) FROM stored_readings").first()[0] > 0
