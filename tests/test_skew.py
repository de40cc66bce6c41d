"""A sensor sending a third of all readings: exact results and pre-aggregated shuffles."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from roadpulse.operators import report

UTC = dt.timezone.utc
READINGS = "sensor_id string, junction_name string, event_time timestamp, vehicle_count int, avg_speed decimal(5,2)"
ALERTS = "sensor_id string, alert_time timestamp"


def half_even_hundredths(x: Fraction) -> Decimal:
    sign = -1 if x < 0 else 1
    scaled = abs(x) * 100
    q, r = divmod(scaled.numerator, scaled.denominator)
    if 2 * r > scaled.denominator or (2 * r == scaled.denominator and q % 2 == 1):
        q += 1
    return Decimal(sign * q) / 100


def brute_force_report(rows, alerts):
    groups = defaultdict(list)
    for s, j, t, c, v in rows:
        groups[(t.date(), s, j, t.hour)].append((c, v))
    per_day = defaultdict(list)
    for (d, s, j, h), vals in groups.items():
        n = len(vals)
        per_day[(d, s)].append((Fraction(sum(c for c, _ in vals), n), h, j, vals))
    counts = defaultdict(int)
    for s, t in alerts:
        counts[(t.date(), s)] += 1
    out = {}
    for (d, s), cands in per_day.items():
        mean, h, j, vals = sorted(cands, key=lambda x: (-x[0], x[1], x[2].encode("utf-8")))[0]
        n = len(vals)
        total = sum(c for _, _, _, vs in cands for c, _ in vs)
        a = counts[(d, s)]
        out[(d, s)] = (j, h, half_even_hundredths(mean),
                       half_even_hundredths(Fraction(sum(Decimal(v) for _, v in vals)) / n), total, a, a >= 5)
    return out


def test_hot_sensor_report_matches_brute_force(spark):
    # made-up readings: one sensor sends a third of them
    rnd = random.Random(3)
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = []
    for i in range(3000):
        sensor = "HOT" if i % 3 == 0 else f"S{rnd.randint(0, 40):02d}"
        junction = rnd.choice(["Gate", "Gate (Link)", "Brøndal Cross"]) if sensor == "HOT" else "Gate"
        t = start + dt.timedelta(seconds=rnd.randint(0, 3 * 86400 - 1))
        rows.append((sensor, junction, t, rnd.randint(0, 250), Decimal(rnd.randint(-500, 9000)) / 100))
    # odd rows: exact ties between hours, a reading at midnight, duplicates
    rows += [("TIE", "B", start.replace(hour=9), 10, Decimal("1.00")), ("TIE", "A", start.replace(hour=9), 10, Decimal("2.00")),
             ("TIE", "A", start.replace(hour=3), 10, Decimal("3.00")), ("TIE", "A", start + dt.timedelta(days=1), 99, Decimal("0.00"))]
    rows += rows[:5]
    alerts = [(s, t) for s, _, t, _, v in rows if v < 10]
    got = report.daily_report(spark.createDataFrame(rows, READINGS), spark.createDataFrame(alerts, ALERTS)).collect()
    want = brute_force_report(rows, alerts)
    assert len(got) == len(want)
    for r in got:
        assert (r.junction_name, r.peak_hour, r.peak_vehicle_count, r.peak_avg_speed, r.total_vehicles_day,
                r.alert_count_day, r.intervention_needed) == want[(r.report_date, r.sensor_id)], r


def test_every_report_shuffle_is_pre_aggregated(spark, sf001):
    from roadpulse.plans import report_jobs

    df = report_jobs.report_rows(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1:i + 4])
            assert "partial_" in below, line
