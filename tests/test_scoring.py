"""Scoring, rounding and formatting rules on small hand-built rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadpulse.functions import (
    alert_message,
    congestion_index,
    congestion_level,
    hour_label,
    ratio_half_even,
    ratio_half_up,
    window_scores,
)

BOUNDARIES = [
    # speed, count, index, level
    ("70", 0, "0.00", "LOW"),
    ("0", 200, "100.00", "CRITICAL"),
    ("90", 300, "30.00", "MODERATE"),
    ("45.01", 0, "24.99", "LOW"),
    ("45", 0, "25.00", "MODERATE"),
    ("45.004", 0, "25.00", "MODERATE"),
    ("20.01", 0, "49.99", "MODERATE"),
    ("20", 0, "50.00", "HIGH"),
    ("10.01", 100, "74.99", "HIGH"),
    ("10", 100, "75.00", "CRITICAL"),
    ("9.99", 0, "60.01", "HIGH"),
    ("5", None, "95.00", "CRITICAL"),
    (None, 100, "15.00", "LOW"),
    ("-10", 200, "110.00", "CRITICAL"),
    ("9.995", 0, "60.01", "HIGH"),
    ("-999.99", 200, None, "LOW"),
]


@pytest.mark.parametrize("speed,count,index,level", BOUNDARIES)
def test_single_reading_index_and_level(spark, speed, count, index, level):
    df = spark.createDataFrame([(speed, count)], "speed string, count int").select(
        F.col("speed").cast("double").alias("speed"), "count"
    )
    row = df.select(congestion_index(F.col("speed"), F.col("count")).alias("i")).select(
        "i", congestion_level(F.col("i")).alias("l")
    ).first()
    assert (str(row.i) if row.i is not None else None) == index
    assert row.l == level


def test_index_is_monotone_and_bounded(spark):
    rows = [(float(s), c) for s in range(0, 71, 7) for c in range(0, 201, 25)]
    df = spark.createDataFrame(rows, "speed double, cnt int").select(
        "speed", "cnt", congestion_index(F.col("speed"), F.col("cnt")).alias("i")
    )
    got = {(r.speed, r.cnt): r.i for r in df.collect()}
    for (s, c), i in got.items():
        assert Decimal(0) <= i <= Decimal(100)
        if (s + 7, c) in got:
            assert got[(s + 7, c)] <= i
        if (s, c + 25) in got:
            assert got[(s, c + 25)] >= i


def test_exact_ratio_rounding(spark):
    cases = [(25125, 1000), (25135, 1000), (-25125, 1000), (5, 2), (7, 2), (-5, 2), (1, 3), (2, 3)]
    df = spark.createDataFrame(cases, "num long, den long")
    got = df.select(ratio_half_even(F.col("num"), F.col("den")).alias("e"), ratio_half_up(F.col("num"), F.col("den")).alias("u")).collect()
    assert [r.e for r in got] == [25, 25, -25, 2, 4, -2, 0, 1]
    assert [r.u for r in got] == [25, 25, -25, 3, 4, -3, 0, 1]


def test_window_scores_use_unrounded_means(spark):
    # two readings: speeds 45.00 and 45.01 (sum 9001 hundredths), counts 0 -> mean 45.005
    df = spark.createDataFrame([(2, 0, 9001)], "n long, v long, s long")
    s = window_scores(F.col("n"), F.col("v"), F.col("s"))
    row = df.select(*(s[c].alias(c) for c in s)).first()
    assert str(row.avg_speed) == "45.01"
    assert str(row.congestion_index) == "25.00"  # 70 - 45.005 = 24.995 -> 25.00 half-up
    assert row.congestion_level == "MODERATE"


def test_alert_message_and_hour_label(spark):
    df = spark.createDataFrame([("North Gate", 5.0, 150, 8), ("Île", 9.08, 3, 23)], "j string, v double, c int, h int")
    got = df.select(alert_message(F.col("j"), F.col("v"), F.col("c")).alias("m"), hour_label(F.col("h")).alias("l")).collect()
    assert got[0].m == "CRITICAL CONGESTION at North Gate: speed=5.0 km/h, vehicles=150"
    assert got[1].m == "CRITICAL CONGESTION at Île: speed=9.08 km/h, vehicles=3"
    assert [r.l for r in got] == ["08:00 - 09:00", "23:00 - 24:00"]


def test_ratio_rounding_matches_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP

    rnd = random.Random(11)
    pairs = [(rnd.randint(-10**9, 10**9), rnd.randint(1, 10**4)) for _ in range(400)]
    pairs += [(k * d + d // 2, d) for k, d in [(3, 2), (4, 2), (-3, 2), (7, 10), (-8, 10)]]  # exact halves
    df = spark.createDataFrame(pairs, "num long, den long")
    got = df.select("num", "den", ratio_half_even(F.col("num"), F.col("den")).alias("e"),
                    ratio_half_up(F.col("num"), F.col("den")).alias("u")).collect()
    for r in got:
        q = Decimal(r.num) / Decimal(r.den)
        assert r.e == int(q.quantize(Decimal(1), rounding=ROUND_HALF_EVEN)), (r.num, r.den)
        assert r.u == int(q.quantize(Decimal(1), rounding=ROUND_HALF_UP)), (r.num, r.den)


def test_window_index_matches_decimal_arithmetic(spark):
    import random
    from fractions import Fraction

    def half_up_hundredths(x: Fraction) -> Decimal:
        sign = -1 if x < 0 else 1
        q = (abs(x) * 200 + 1) // 2  # floor(|x| * 100 + 1/2)
        return Decimal(sign * int(q)) / 100

    rnd = random.Random(5)
    rows = []
    for _ in range(300):
        n = rnd.randint(1, 40)
        speeds = [rnd.randint(-2000, 9000) for _ in range(n)]  # hundredths
        counts = [rnd.randint(0, 260) for _ in range(n)]
        rows.append((n, sum(counts), sum(speeds)))
    df = spark.createDataFrame(rows, "n long, v long, s long")
    sc = window_scores(F.col("n"), F.col("v"), F.col("s"))
    got = df.select("n", "v", "s", sc["congestion_index"].alias("i"), sc["avg_speed"].alias("a")).collect()
    for r in got:
        mean_speed = Fraction(r.s, 100 * r.n)
        mean_count = Fraction(r.v, r.n)
        exact = max(Fraction(0), 70 - mean_speed) + min(Fraction(30), Fraction(15, 100) * mean_count)
        assert r.i == half_up_hundredths(exact), (r.n, r.v, r.s)
        assert r.a == half_up_hundredths(mean_speed)


def test_doubles_are_scored_and_printed_exactly(spark):
    from roadpulse.functions import alert_message, congestion_index

    rows = spark.createDataFrame([(9.9950000000001,), (0.0005,), (9.0,)], "v double")
    found = rows.select(
        congestion_index(F.col("v"), F.lit(0)).cast("string").alias("i"),
        alert_message(F.lit("X"), F.col("v"), F.lit(1)).alias("m"),
    ).collect()
    assert [r.i for r in found] == ["60.00", "70.00", "61.00"]
    assert [r.m.split("speed=")[1].split(" ")[0] for r in found] == ["9.9950000000001", "0.0005", "9.0"]
