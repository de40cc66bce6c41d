"""Congestion scoring.

The congestion index of a speed ``v`` (km/h) and a vehicle count ``c`` is

    max(0, 70 - v) + min(30, 0.15 * c)

i.e. 70 points for how far the speed is below free flow and 30 points for
volume, saturating at 200 vehicles.  It is rounded half-up (away from zero)
to two decimals; the level is read from the rounded index.

Single readings are scored in exact decimal arithmetic.  Windows are scored
from exact integer sums (readings ``n``, vehicles ``V``, speed hundredths
``S``), so that no floating-point mean decides a rounding tie.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.rounding import hundredths_to_decimal, ratio_half_up

_VOLUME_RATE = Decimal(config.VOLUME_POINTS) / Decimal(config.SATURATION_VEHICLES)  # 0.15
_EXACT = "decimal(36,18)"


def speed_hundredths(speed: Column) -> Column:
    """A speed rounded half-up to two decimals, as an integer count of hundredths."""
    return (speed.try_cast("decimal(5,2)") * 100).cast("long")


def congestion_index(speed: Column, count: Column) -> Column:
    """Index of one reading as ``decimal(5,2)``; null when beyond +-999.99.

    ``speed`` may be a decimal or a double; a double is taken at its shortest
    decimal text (9.995 is 9.995, not 9.99499...).
    """
    v = speed.try_cast(_EXACT)
    speed_part = F.greatest(F.lit(0).cast(_EXACT), F.lit(config.FREE_FLOW_SPEED_KMH).cast(_EXACT) - v)
    volume_part = F.least(
        F.lit(config.VOLUME_POINTS).cast(_EXACT),
        F.lit(_VOLUME_RATE).cast("decimal(4,2)") * count.cast("decimal(12,0)"),
    )
    # Nulls are skipped by greatest/least, as in the live job: a missing
    # count scores the full 30 points and a missing speed scores nothing.
    return F.round(speed_part + volume_part, 2).try_cast("decimal(5,2)")


def congestion_level(index: Column) -> Column:
    """CRITICAL from 75, HIGH from 50, MODERATE from 25, otherwise LOW (null is LOW)."""
    expr = None
    for name, bound in config.LEVEL_BOUNDS:
        expr = F.when(index >= bound, F.lit(name)) if expr is None else expr.when(index >= bound, F.lit(name))
    return expr.otherwise(F.lit(config.LOWEST_LEVEL))


def window_scores(n: Column, vehicles: Column, speed_hundredths_sum: Column) -> dict[str, Column]:
    """Rounded means, index and level of a window from its exact sums.

    With ``n`` readings, ``V`` vehicles and ``S`` speed hundredths, the index
    in hundredths is ``N / n`` with
    ``N = max(0, 7000 n - S) + min(3000 n, 15 V)``.
    """
    free = config.FREE_FLOW_SPEED_KMH * 100
    cap = config.VOLUME_POINTS * 100
    rate = int(_VOLUME_RATE * 100)
    numerator = F.greatest(F.lit(0).cast("long"), n * free - speed_hundredths_sum) + F.least(
        n * cap, vehicles * rate
    )
    index_h = ratio_half_up(numerator, n)
    return {
        "avg_vehicle_count": hundredths_to_decimal(ratio_half_up(vehicles * 100, n), 8),
        "avg_speed": hundredths_to_decimal(ratio_half_up(speed_hundredths_sum, n), 5),
        # Stored as decimal(5,2), null when it does not fit; the level reads the
        # rounded index itself, which always exists for a window.
        "congestion_index": hundredths_to_decimal(index_h, 5),
        "congestion_level": congestion_level(index_h / 100),
    }


def speed_text(speed: Column) -> Column:
    """Shortest decimal text of a speed with at least one fraction digit: 5.0, 9.08, 9.995."""
    text = speed.cast("double").cast("string")
    digits = F.regexp_replace(speed.try_cast(_EXACT).cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), digits).otherwise(text)


def alert_message(junction: Column, speed: Column, count: Column) -> Column:
    return F.concat(
        F.lit("CRITICAL CONGESTION at "),
        junction,
        F.lit(": speed="),
        speed_text(speed),
        F.lit(" km/h, vehicles="),
        count.cast("string"),
    )
