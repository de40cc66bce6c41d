"""Storage contracts of the stored tables, checked before a write.

A contract lists the columns that must be present, the maximum length of
string columns and the precision of decimal columns.  :func:`conform`
splits a frame into rows that satisfy it and rejected rows with the first
rule they break, in one projection and two filters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Contract:
    required: tuple[str, ...]
    max_chars: dict[str, int] = field(default_factory=dict)
    decimals: dict[str, tuple[int, int]] = field(default_factory=dict)


# Column rules of the stored tables: non-null business columns, VARCHAR
# limits (sensor id and level 20, junction name 50) and NUMERIC sizes.
CONTRACTS = {
    "stored_readings": Contract(
        ("sensor_id", "junction_name", "event_time", "vehicle_count", "avg_speed"),
        {"sensor_id": 20, "junction_name": 50},
        {"avg_speed": (5, 2)},
    ),
    "stored_alerts": Contract(
        ("sensor_id", "junction_name", "alert_time", "vehicle_count", "avg_speed", "congestion_index", "alert_message"),
        {"sensor_id": 20, "junction_name": 50},
        {"avg_speed": (5, 2), "congestion_index": (5, 2)},
    ),
    "window_changelog": Contract(
        ("sensor_id", "junction_name", "window_start", "window_end", "avg_vehicle_count", "avg_speed",
         "congestion_index", "congestion_level"),
        {"sensor_id": 20, "junction_name": 50, "congestion_level": 20},
        {"avg_vehicle_count": (8, 2), "avg_speed": (5, 2), "congestion_index": (5, 2)},
    ),
    "report_history": Contract(
        ("report_date", "sensor_id", "junction_name", "peak_hour", "peak_vehicle_count", "peak_avg_speed",
         "total_vehicles_day", "alert_count_day", "intervention_needed"),
        {"sensor_id": 20, "junction_name": 50},
        {"peak_vehicle_count": (8, 2), "peak_avg_speed": (5, 2)},
    ),
}


def _is_bad_number(c: Column) -> Column:
    return F.isnan(c.cast("double"))


def violation(contract: Contract) -> Column:
    """The first broken rule of a row as text (``null:<col>``, ``length:<col>``, ``range:<col>``), or null."""
    expr = None
    checks: list[tuple[Column, str]] = []
    for c in contract.required:
        checks.append((F.col(c).isNull(), f"null:{c}"))
    for c, n in contract.max_chars.items():
        checks.append((F.char_length(F.col(c)) > n, f"length:{c}"))
    for c, (p, s) in contract.decimals.items():
        col = F.col(c)
        bad = col.isNotNull() & (_is_bad_number(col) | col.try_cast(f"decimal({p},{s})").isNull())
        checks.append((bad, f"range:{c}"))
    for cond, label in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def conform(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with a ``violation`` column)."""
    checked = df.withColumn("violation", violation(contract))
    return checked.where(F.col("violation").isNull()).drop("violation"), checked.where(F.col("violation").isNotNull())
