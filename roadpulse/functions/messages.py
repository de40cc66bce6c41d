"""Typed access to the JSON payload of a broker record.

The payload is parsed once into a VARIANT.  Unlike a struct schema, a
variant keeps each value's JSON type, which tells apart a quoted count
("7") from a bare one (7), a fractional count (1.5) from an integer, and a
JSON null from a missing field -- the distinctions the reject reasons need.
All of it runs in the JVM; no Python touches a row.

Parsing is expensive, so it happens in stages: :func:`with_payload_fields`
adds one column per field (its variant value ``v_<field>`` and JSON type
``t_<field>``); the typed values and the reject reason then read those
columns instead of re-parsing the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

from roadpulse import config

FIELDS = ("sensor_id", "junction_name", "timestamp", "vehicle_count", "avg_speed")

# Declared schema of a parsed reading: the wire fields with their stored
# types (the wire timestamp text becomes the instant ``event_time``).
VALUE_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("junction_name", StringType()),
        StructField("event_time", TimestampType()),
        StructField("vehicle_count", IntegerType()),
        StructField("avg_speed", DoubleType()),
    ]
)

# ISO-8601 date-time with seconds, optional fraction and a Z or +-HH:MM offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"

_NUMBER = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

PAYLOAD_COLUMNS = ["payload_is_object", *(f"v_{f}" for f in FIELDS), *(f"t_{f}" for f in FIELDS)]


def with_payload_fields(df: DataFrame, text_col: str = "msg_value") -> DataFrame:
    """Adds ``payload_is_object`` and, per field, ``v_<field>`` (variant) and ``t_<field>`` (JSON type).

    A missing field has a null type; a JSON null has type VOID.
    """
    parsed = df.withColumn("_payload", F.try_parse_json(F.col(text_col)))
    with_values = parsed.select(
        "*",
        # Valid JSON whose first non-blank character opens an object.
        (F.col("_payload").isNotNull() & F.col(text_col).rlike(r"^\s*\{")).alias("payload_is_object"),
        *(F.variant_get(F.col("_payload"), f"$.{f}", "variant").alias(f"v_{f}") for f in FIELDS),
    ).drop("_payload")
    return with_values.select("*", *(F.schema_of_variant(F.col(f"v_{f}")).alias(f"t_{f}") for f in FIELDS))


def _v(name: str) -> Column:
    return F.col(f"v_{name}")


def _t(name: str) -> Column:
    return F.col(f"t_{name}")


def is_missing(name: str) -> Column:
    t = _t(name)
    return t.isNull() | (t == "VOID")


def as_string(name: str) -> Column:
    """A JSON string's text, else null."""
    return F.when(_t(name) == "STRING", F.try_variant_get(_v(name), "$", "string"))


def as_sensor_id(name: str = "sensor_id", text_col: str = "msg_value") -> Column:
    """A JSON string, or a JSON integer as its decimal text, else null.

    Integers wider than 64 bits come back from the variant as DECIMAL(p,0),
    as does a number written ``7.0``; for that rare type the field's raw JSON
    text decides whether it was written as an integer.
    """
    t = _t(name)
    raw = F.get_json_object(F.col(text_col), f"$.{name}")
    wide_integer = t.startswith("DECIMAL(") & t.endswith(",0)") & raw.rlike(r"^-?[0-9]+$")
    return F.when(t.isin("STRING", "BIGINT"), F.try_variant_get(_v(name), "$", "string")).when(wide_integer, raw)


def as_int(name: str = "vehicle_count") -> Column:
    """A JSON integer that fits 32 bits, else null."""
    return F.when(_t(name) == "BIGINT", F.try_variant_get(_v(name), "$", "int"))


def is_number(name: str) -> Column:
    return F.coalesce(_t(name).rlike(_NUMBER), F.lit(False))


def is_quoted_nan(name: str) -> Column:
    return F.coalesce(
        (_t(name) == "STRING") & (F.try_variant_get(_v(name), "$", "string") == "NaN"), F.lit(False)
    )


def as_speed(name: str = "avg_speed") -> Column:
    """A JSON number as a double; the quoted text "NaN" gives NaN; anything else null."""
    return F.when(is_number(name), F.try_variant_get(_v(name), "$", "double")).when(
        is_quoted_nan(name), F.lit(float("nan"))
    )


def as_instant(text: Column) -> Column:
    """ISO-8601 text with an offset or Z as a UTC instant; null when malformed or impossible."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def speed_in_range(name: str = "avg_speed") -> Column:
    """An unquoted finite number whose half-up two-decimal rounding lies within +-999.99."""
    return is_number(name) & F.try_variant_get(_v(name), "$", "double").try_cast("decimal(5,2)").isNotNull()


def typed_fields() -> list[Column]:
    """The five reading fields as :data:`VALUE_SCHEMA`; needs the columns of :func:`with_payload_fields`."""
    values = {
        "sensor_id": as_sensor_id("sensor_id"),
        "junction_name": as_string("junction_name"),
        "event_time": as_instant(as_string("timestamp")),
        "vehicle_count": as_int("vehicle_count"),
        "avg_speed": as_speed("avg_speed"),
    }
    return [values[f.name].cast(f.dataType).alias(f.name) for f in VALUE_SCHEMA.fields]


def reject_reason(text: Column) -> Column:
    """The first rule a record breaks, or null for a valid reading.

    Order: unparseable, missing_field, bad_type, bad_timestamp, bad_speed,
    too_long.  Needs the columns of :func:`with_payload_fields` and the
    typed fields of :func:`typed_fields` (sensor_id, junction_name, event_time).
    """
    missing = None
    for f in FIELDS:
        missing = is_missing(f) if missing is None else missing | is_missing(f)
    bad_type = (
        F.col("sensor_id").isNull()
        | F.col("junction_name").isNull()
        | (_t("timestamp") != "STRING")
        | F.col("vehicle_count").isNull()
        | ~(is_number("avg_speed") | is_quoted_nan("avg_speed"))
    )
    too_long = (F.char_length("sensor_id") > config.SENSOR_ID_MAX_CHARS) | (
        F.char_length("junction_name") > config.JUNCTION_NAME_MAX_CHARS
    )
    return (
        F.when(text.isNull() | (text == "") | ~F.col("payload_is_object"), F.lit("unparseable"))
        .when(missing, F.lit("missing_field"))
        .when(bad_type, F.lit("bad_type"))
        .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
        .when(~speed_in_range("avg_speed"), F.lit("bad_speed"))
        .when(too_long, F.lit("too_long"))
    )
