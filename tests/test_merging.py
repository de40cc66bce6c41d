"""Merging closed dates of a live table, broken off and repeated (made-up readings)."""

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roadpulse.sources import merging, sinks

MARCH = [dt.date(2026, 3, d) for d in (1, 2, 3)]


def store(spark, table, batch, rows):
    rows = spark.createDataFrame([(i, MARCH[day], batch) for i, day in rows], "id long, event_date date, batch string")
    sinks.replace_partitions(rows, table, ["event_date", "batch"])


@pytest.fixture
def table(spark):
    table = tempfile.mkdtemp(prefix="merge-") + "/readings"
    for b in range(5):
        store(spark, table, f"t-{b}", [(10 * b + day, day) for day in range(3)])
    return table


def ids(spark, table):
    return sorted(r.id for r in merging.read_live_table(spark, table).collect())


def files(spark, table):
    """How many files the rows of each date come from."""
    rows = merging.read_live_table(spark, table).select("event_date", F.input_file_name().alias("file"))
    return {r.event_date: r.n for r in rows.groupBy("event_date").agg(F.countDistinct("file").alias("n")).collect()}


def test_closed_dates_end_in_few_files(spark, table):
    before = ids(spark, table)
    open_files = sorted(glob.glob(f"{table}/event_date=2026-03-03/**/*.parquet", recursive=True))
    assert merging.merge_closed_dates(spark, table, MARCH[2]) == MARCH[:2]
    assert ids(spark, table) == before
    assert files(spark, table) == dict(zip(MARCH, (1, 1, 5)))
    assert sorted(glob.glob(f"{table}/event_date=2026-03-03/**/*.parquet", recursive=True)) == open_files
    assert merging.merge_closed_dates(spark, table, MARCH[2]) == []
    assert len(merging.replaced_folders(spark, table)) == 10


def test_replayed_and_late_batches_after_a_merge(spark, table):
    before = ids(spark, table)
    merging.merge_closed_dates(spark, table, MARCH[2])
    store(spark, table, "t-4", [(40, 0), (41, 1), (42, 2)])  # the same micro-batch again
    assert ids(spark, table) == before
    store(spark, table, "t-5", [(50, 0)])  # a late reading
    assert ids(spark, table) == [*before, 50]
    assert merging.merge_closed_dates(spark, table, MARCH[2]) == MARCH[:1]
    assert ids(spark, table) == [*before, 50]
    assert files(spark, table)[MARCH[0]] == 1


@pytest.mark.parametrize("step", [1, 2])
def test_a_merge_that_breaks_off_changes_nothing(spark, table, monkeypatch, step):
    before, write, calls = ids(spark, table), DataFrameWriter.parquet, []

    def failing(self, path, *args, **kwargs):
        calls.append(path)
        if len(calls) == step:
            raise OSError("storage went away")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(1).write), "parquet", failing)
        with pytest.raises(OSError):
            merging.merge_closed_dates(spark, table, MARCH[2])
    assert ids(spark, table) == before
    assert merging.merge_closed_dates(spark, table, MARCH[2]) == MARCH[:2]
    assert ids(spark, table) == before
    assert merging.read_live_table(spark, table).where(F.col("event_date") == MARCH[0]).count() == 5
