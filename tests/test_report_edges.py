"""Nightly report edge cases on small hand-built readings and alerts."""

import datetime as dt
from decimal import Decimal

import pytest

from roadpulse.operators import report

UTC = dt.timezone.utc
READINGS = "sensor_id string, junction_name string, event_time timestamp, vehicle_count int, avg_speed decimal(5,2)"
ALERTS = "sensor_id string, alert_time timestamp"


def t(day, hh, mm=0):
    return dt.datetime(2026, 3, day, hh, mm, tzinfo=UTC)


def test_peaks_ties_rounding_and_day_edges(spark):
    # made-up readings and alerts for four sensors
    rows = [
        ("A", "Gate A", t(10, 8, 10), 100, Decimal("20.00")),
        ("A", "Gate A", t(10, 8, 20), 50, Decimal("30.25")),
        ("A", "Gate A", t(10, 17, 5), 75, Decimal("40.00")),
        *[("B", "Gate B", t(10, 23), 150, Decimal("5.00")) for _ in range(5)],
        *[("C", "Gate C", t(10, 0), 120, Decimal("9.99")) for _ in range(4)],
        ("C", "Gate C", t(10, 0, 4), 120, Decimal("10.00")),
        ("C", "Gate C", t(11, 0), 200, Decimal("2.00")),
    ]
    alerts = [("B", t(10, 23)) for _ in range(5)] + [("C", t(10, 0)) for _ in range(4)] + [("D", t(10, 12))]
    r = report.daily_report(spark.createDataFrame(rows, READINGS), spark.createDataFrame(alerts, ALERTS))
    got = {(x.report_date.isoformat(), x.sensor_id): x for x in r.collect()}
    a = got[("2026-03-10", "A")]
    assert (a.peak_hour, str(a.peak_vehicle_count), str(a.peak_avg_speed)) == (8, "75.00", "25.12")
    assert (a.total_vehicles_day, a.alert_count_day, a.intervention_needed) == (225, 0, False)
    b = got[("2026-03-10", "B")]
    assert (b.peak_hour, b.total_vehicles_day, b.alert_count_day, b.intervention_needed) == (23, 750, 5, True)
    c = got[("2026-03-10", "C")]
    assert (c.peak_hour, str(c.peak_avg_speed), c.total_vehicles_day, c.alert_count_day, c.intervention_needed) == (
        0, "9.99", 600, 4, False)
    assert ("2026-03-11", "C") in got
    assert not any(k[1] == "D" for k in got)


def test_tie_on_hour_goes_to_smallest_junction_name(spark):
    rows = [
        ("S", "b-name", t(10, 9), 10, Decimal("1.00")),
        ("S", "B-name", t(10, 9, 30), 10, Decimal("3.00")),
        ("S", "a-name", t(10, 10), 10, Decimal("5.00")),
    ]
    p = report.peak_hours(spark.createDataFrame(rows, READINGS)).first()
    assert (p.peak_hour, p.junction_name) == (9, "B-name")


@pytest.mark.parametrize(
    "day,sensor,hour,mean_count,mean_speed,total,alerts,n",
    [
        ("2026-04-29", "SENSOR-JA", 19, "64.63", "37.58", 36579, 28, 566),
        ("2026-04-29", "SENSOR-JB", 19, "64.65", "37.37", 36594, 28, 566),
        ("2026-04-29", "SENSOR-JC", 19, "65.73", "37.40", 37203, 24, 566),
        ("2026-04-29", "SENSOR-JD", 19, "67.63", "36.65", 38280, 33, 566),
        ("2026-05-01", "SENSOR-JA", 3, "66.82", "36.93", 121940, 97, 1825),
        ("2026-05-01", "SENSOR-JB", 3, "66.89", "36.13", 122077, 98, 1825),
        ("2026-05-01", "SENSOR-JC", 3, "66.71", "36.61", 121740, 98, 1825),
        ("2026-05-01", "SENSOR-JD", 3, "64.06", "37.67", 116910, 77, 1825),
    ],
)
def test_golden_report_rows(spark, day, sensor, hour, mean_count, mean_speed, total, alerts, n):
    # made-up readings that reproduce one row of a sample report
    d = dt.date.fromisoformat(day)
    start = dt.datetime.combine(d, dt.time(hour), tzinfo=UTC)
    counts = [total // n + (1 if i < total % n else 0) for i in range(n)]
    speed_h_total = round(Decimal(mean_speed) * n * 100) - 500 * alerts
    others = n - alerts
    speeds = [Decimal(500)] * alerts + [Decimal(speed_h_total // others + (1 if i < speed_h_total % others else 0)) for i in range(others)]
    rows = [(sensor, "Junction", start + dt.timedelta(seconds=i), counts[i], speeds[i] / 100) for i in range(n)]
    al = [(sensor, start) for _ in range(alerts)]
    r = report.format_report(report.daily_report(spark.createDataFrame(rows, READINGS), spark.createDataFrame(al, ALERTS))).first()
    assert r.avg_vehicles_peak_hour == float(mean_count)
    assert r.avg_speed_peak_hour_kmh == float(mean_speed)
    assert (r.total_vehicles_day, r.critical_alerts_day, r.intervention_needed) == (total, alerts, "YES")
    assert r.recommendation == "Deploy traffic police at peak hour"
    assert r.peak_hour_label == f"{hour:02d}:00 - {hour + 1:02d}:00"


def test_nightly_run_gate_writes_nothing(spark, sf001):
    from roadpulse.plans import report_jobs
    from roadpulse.sources.sinks import table_exists
    from roadpulse.sources.workspace import run_folder

    table = run_folder(spark, "gate_table")
    with pytest.raises(report_jobs.NoReadingsError):
        report_jobs.nightly_report_run(spark, sf001, dt.date(2025, 1, 1), report_table=table)
    assert not table_exists(spark, table)


def test_nightly_run_is_idempotent(spark, sf001):
    from roadpulse.plans import report_jobs
    from roadpulse.sources.sinks import read_csv_export
    from roadpulse.sources.workspace import run_folder

    table, exports = run_folder(spark, "night_table"), run_folder(spark, "night_csv")
    day = dt.date(2026, 3, 5)
    first = sorted(map(tuple, report_jobs.nightly_report_run(spark, sf001, day, table, exports).collect()))
    csv1 = sorted(map(tuple, read_csv_export(spark, exports, report.EXPORT_COLUMNS).collect()))
    second = sorted(map(tuple, report_jobs.nightly_report_run(spark, sf001, day, table, exports).collect()))
    csv2 = sorted(map(tuple, read_csv_export(spark, exports, report.EXPORT_COLUMNS).collect()))
    assert first == second and csv1 == csv2 and len(first) > 0
    expected = sorted(
        map(tuple, report.daily_report(
            report_jobs._readings(spark, sf001), report_jobs._alerts(spark, sf001)
        ).where(f"report_date = date'{day}'").collect())
    )
    assert first == expected


def test_report_zone_parameter(spark):
    # 23:30 UTC on the 9th is 05:00 on the 10th in Kolkata (+05:30)
    rows = [("Z", "Gate", dt.datetime(2026, 3, 9, 23, 30, tzinfo=UTC), 10, Decimal("30.00"))]
    df = spark.createDataFrame(rows, READINGS)
    none = spark.createDataFrame([], ALERTS)
    utc = report.daily_report(df, none).first()
    local = report.daily_report(df, none, zone="Asia/Kolkata").first()
    assert (utc.report_date.isoformat(), utc.peak_hour) == ("2026-03-09", 23)
    assert (local.report_date.isoformat(), local.peak_hour) == ("2026-03-10", 5)


def test_store_replace_and_skip_are_idempotent(spark, sf001):
    from roadpulse.plans import report_jobs
    from roadpulse.sources.tables import read_table
    from roadpulse.sources.workspace import run_folder

    new = report_jobs.report_rows(spark, sf001)
    history = read_table(spark, sf001, "report_history").select(*report.REPORT_COLUMN_NAMES, "generated_at")
    for mode in ("replace", "ignore"):
        table = run_folder(spark, f"store_{mode}")
        history.write.partitionBy("report_date").parquet(table)
        report_jobs.store_report(new, table, mode)
        once = sorted(map(tuple, report_jobs.read_report_table(spark, table).collect()))
        report_jobs.store_report(new, table, mode)
        twice = sorted(map(tuple, report_jobs.read_report_table(spark, table).collect()))
        assert once == twice
        stored_days = {r[0] for r in once}
        new_days = {r.report_date for r in new.select("report_date").distinct().collect()}
        assert new_days <= stored_days
