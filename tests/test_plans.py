"""Physical-plan properties: pushed-down day filters, pruned reads, no Python in the plans."""

import datetime as dt

from roadpulse.plans import message_jobs, report_jobs, table_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, sf001):
    df = report_jobs.readings_on_day(spark, sf001, dt.date(2026, 3, 4))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in text


def test_projection_is_pruned(spark, sf001):
    text = plan_text(report_jobs.daily_vehicle_totals(spark, sf001))
    assert "ReadSchema: struct<sensor_id:string,event_time:timestamp,vehicle_count:int>" in text


def test_no_python_udfs(spark, sf001):
    for df in [
        report_jobs.report_rows(spark, sf001),
        message_jobs.conform_readings(spark, sf001),
        message_jobs.sensor_feed_quality(spark, sf001),
        table_jobs.congestion_windows_rows(spark, sf001),
    ]:
        text = plan_text(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_results_ignore_partitioning(spark, sf001):
    from roadpulse.operators import report
    from roadpulse.sources.tables import read_table

    r = read_table(spark, sf001, "stored_readings")
    a = report.peak_hours(r)
    b = report.peak_hours(r.repartition(7, "id").sortWithinPartitions("event_time"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_narrow_and_wide_input_shuffle_and_sort_once(spark, sf001):
    from roadpulse.operators import ingest
    from roadpulse.sources.tables import read_table

    messages = read_table(spark, sf001, "sensor_messages")
    for given in (messages.coalesce(1), messages, messages.repartition(spark.sparkContext.defaultParallelism * 2)):
        steps = plan_text(ingest.conform_readings(given)).split("\n")
        exchanges = [s for s in steps if "Exchange hashpartitioning" in s]
        assert len(exchanges) == 1 and "topic_offset" in exchanges[0]
        assert sum("- Sort " in s or "Sort [" in s for s in steps) == 1



def test_skip_existing_reads_only_touched_partitions(spark, tmp_path):
    from roadpulse.sources import sinks

    rows = lambda *days: spark.createDataFrame([(dt.date(2026, 3, d), f"s{d}") for d in days], "report_date date, sensor_id string")
    table, key = f"{tmp_path}/report", ["report_date", "sensor_id"]
    sinks.append_new(rows(1, 2, 3), table, key, ["report_date"])
    part = sinks.in_partitions_of(spark.read.parquet(table), rows(3, 4), ["report_date"])
    assert "PartitionFilters: [report_date" in plan_text(part).replace("isnotnull(report_date", "report_date")
    assert [r.sensor_id for r in part.collect()] == ["s3"]
    sinks.append_new(rows(3, 4), table, key, ["report_date"])
    assert sorted(r.sensor_id for r in spark.read.parquet(table).collect()) == ["s1", "s2", "s3", "s4"]
