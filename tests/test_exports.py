"""CSV export format and export retention."""

import datetime as dt
import glob
import os

from roadpulse.operators.exports import expired_exports
from roadpulse.plans import report_jobs
from roadpulse.sources.workspace import run_folder


def test_expiry_is_strict_and_ignores_other_names(spark):
    names = [
        "traffic_report_2026-04-30.csv", "traffic_report_2026-05-01.csv", "traffic_report_latest.csv",
        "notes.txt", "traffic_report_2026-02-30.csv", "TRAFFIC_REPORT_2026-01-01.csv",
        "traffic_report_2026-01-01.csv.bak", "traffic_report_2026-01-01.CSV", "traffic_report_ 2026-01-01.csv",
        "old_traffic_report_2026-01-01.csv",
    ]
    listing = spark.createDataFrame([(n, 1, dt.datetime(2026, 5, 1)) for n in names], "file_name string, size_bytes bigint, modified_at timestamp")
    got = [(r.file_name, r.report_date.isoformat()) for r in expired_exports(listing, dt.date(2026, 5, 31)).collect()]
    assert got == [("traffic_report_2026-04-30.csv", "2026-04-30")]


def test_csv_files_one_per_date_with_header_and_lf(spark, sf001):
    folder = run_folder(spark, "csv_test")
    report_jobs.export_report_csv(spark, sf001, folder=folder)
    local = folder.replace("file:", "")
    dirs = sorted(glob.glob(os.path.join(local, "report_date_export=*")))
    assert dirs
    for d in dirs:
        files = [f for f in os.listdir(d) if f.endswith(".csv")]
        assert len(files) == 1
        data = open(os.path.join(d, files[0]), "rb").read()
        assert b"\r\n" not in data
        lines = data.decode("utf-8").split("\n")
        assert lines[0] == ("report_date,sensor_id,junction_name,peak_hour_label,avg_vehicles_peak_hour,"
                            "avg_speed_peak_hour_kmh,total_vehicles_day,critical_alerts_day,intervention_needed,recommendation")
        body = [ln for ln in lines[1:] if ln]
        sensors = [ln.split(",")[1] for ln in body]
        assert sensors == sorted(sensors)
        assert all(ln.startswith(d.rsplit("=", 1)[1]) for ln in body)
    # a rerun replaces each date's file instead of adding one
    report_jobs.export_report_csv(spark, sf001, folder=folder)
    for d in dirs:
        assert len([f for f in os.listdir(d) if f.endswith(".csv")]) == 1


def test_csv_quotes_only_when_needed(spark):
    from roadpulse.sources.sinks import read_csv_export, write_csv_by_date

    rows = [(dt.date(2026, 3, 1), "S1", 'Gate "A", North', 37.4), (dt.date(2026, 3, 1), "S2", " Spaced ", 150.0)]
    df = spark.createDataFrame(rows, "report_date date, sensor_id string, junction_name string, v double")
    folder = run_folder(spark, "csv_quote")
    write_csv_by_date(df, folder, "report_date", "sensor_id")
    text = open(glob.glob(folder.replace("file:", "") + "/*/*.csv")[0], encoding="utf-8").read()
    assert text.splitlines()[1] == '2026-03-01,S1,"Gate ""A"", North",37.4'
    assert text.splitlines()[2] == "2026-03-01,S2, Spaced ,150.0"
    back = read_csv_export(spark, folder, ["report_date", "sensor_id", "junction_name", "v"]).collect()
    assert [r.junction_name for r in back] == ['Gate "A", North', " Spaced "]


def test_empty_text_survives_the_csv(spark):
    from roadpulse.sources.sinks import read_csv_export, write_csv_by_date

    rows = [(dt.date(2026, 3, 1), "S1", "", None)]
    folder = run_folder(spark, "csv_empty")
    write_csv_by_date(spark.createDataFrame(rows, "report_date date, sensor_id string, junction_name string, v double"), folder, "report_date", "sensor_id")
    text = open(glob.glob(folder.replace("file:", "") + "/*/*.csv")[0], encoding="utf-8").read()
    assert text.splitlines()[1] == "2026-03-01,S1,,"
    back = read_csv_export(spark, folder, ["report_date", "sensor_id", "junction_name", "v"], ["junction_name"]).first()
    assert back.junction_name == "" and back.v is None


def test_retention_finds_the_exports_of_this_library(spark):
    from roadpulse.operators.exports import export_listing
    from roadpulse.sources.sinks import write_csv_by_date

    days = [dt.date(2026, 4, 29), dt.date(2026, 4, 30), dt.date(2026, 5, 1), dt.date(2026, 5, 2)]
    folder = run_folder(spark, "csv_retention")
    write_csv_by_date(spark.createDataFrame([(d, "S1") for d in days], "report_date date, sensor_id string"), folder, "report_date", "sensor_id")
    expired = expired_exports(export_listing(spark, folder), dt.date(2026, 5, 31)).collect()
    assert sorted(r.report_date for r in expired) == days[:2]


def test_listing_a_real_export_folder(spark):
    import tempfile

    from roadpulse.operators.exports import export_listing

    folder = tempfile.mkdtemp(prefix="rp-exports-")
    for name in ["traffic_report_2026-04-30.csv", "traffic_report_2026-05-01.csv", "notes.txt"]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("report_date\n")
    listing = export_listing(spark, folder)
    assert sorted(r.file_name for r in listing.collect()) == [
        "notes.txt", "traffic_report_2026-04-30.csv", "traffic_report_2026-05-01.csv"]
    got = [r.file_name for r in expired_exports(listing, dt.date(2026, 5, 31)).collect()]
    assert got == ["traffic_report_2026-04-30.csv"]


def test_retention_run_deletes_only_expired_exports(spark, sf001):
    from roadpulse.plans import report_jobs

    rows = report_jobs.export_retention_run(spark, sf001).collect()
    newest = max(r.report_date for r in rows)
    assert {r.report_date for r in rows if r.expired} == {r.report_date for r in rows if r.report_date < newest - dt.timedelta(days=3)}
    assert any(r.expired for r in rows) and all(r.data_lines > 0 for r in rows)
    on_edge = report_jobs.export_retention_run(spark, sf001, newest + dt.timedelta(days=30)).where("not expired").collect()
    assert [r.report_date for r in on_edge] == [newest]
