"""Merges the many small files that a live query leaves in past dates.

A live table holds one folder for each date and micro-batch.  Merging writes
the rows of a closed date anew, into few files beside the table, and then
enters the merge in a log: which date, which folder holds its rows now, and
which batches went into it.  The entry is a single file that appears at once,
so a reader sees either the small files or the merged ones:

* a merge that breaks off has no entry, and its files are never read;
* a batch stored again after the merge replaces its own small folder, which
  stays hidden, as the merged files hold its rows;
* a batch that reaches a merged date later is read beside the merged files,
  until the next merge takes it in.

Small folders that a merge has replaced are listed by
:func:`replaced_folders` for the storage tooling that deletes them.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.sinks import read_stored

LOG = "event_date date, merge string, batches array<string>"


def _merges(spark: SparkSession, table: str) -> dict[dt.date, tuple[str, set[str]]]:
    """The newest merge of each date: its name and the batches it holds."""
    log = read_stored(spark, f"{table}_merges", LOG)
    if log is None:
        return {}
    newest = log.groupBy("event_date").agg(F.max(F.struct("merge", "batches")).alias("m"))
    return {r.event_date: (r.m.merge, set(r.m.batches)) for r in newest.collect()}


def _folders(stored: DataFrame) -> dict[dt.date, set[str]]:
    """Dates and batches of a live table's folders, from Spark's file listing; no file is opened."""
    found: dict[dt.date, set[str]] = {}
    for date, batch in {re.search("/event_date=([^/]+)/batch=([^/]+)/[^/]+$", f).groups() for f in stored.inputFiles()}:
        found.setdefault(dt.date.fromisoformat(date), set()).add(unquote(batch))
    return found


def _current(spark: SparkSession, table: str, stored: DataFrame, merges: dict) -> DataFrame:
    if not merges:
        return stored
    late = [
        f"{date}/{batch}" for date, batches in _folders(stored).items() if date in merges for batch in batches - merges[date][1]
    ]
    folder = F.concat_ws("/", F.col("event_date").cast("string"), "batch")
    unmerged = stored.where(~F.col("event_date").isin(list(merges)) | folder.isin(late))
    merged = spark.read.parquet(f"{table}_merged").where(F.col("merge").isin([merge for merge, _ in merges.values()]))
    return unmerged.unionByName(merged.select(*stored.columns))


def read_live_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a table that a live query writes by ``event_date`` and ``batch``, merged or not."""
    return _current(spark, table, spark.read.parquet(table), _merges(spark, table))


def merge_closed_dates(spark: SparkSession, table: str, as_of: dt.date, order: tuple[str, ...] = ()) -> list[dt.date]:
    """Merge the small files of all dates before ``as_of``; return the dates that had any.

    Each date ends with as few files as its size calls for.  Later dates are
    not touched.  With ``order`` rows are sorted by these columns within each
    file.  Merging again, also after a merge that broke off, changes no row.
    """
    stored, merges = spark.read.parquet(table), _merges(spark, table)
    batches = {date: found for date, found in _folders(stored).items() if date < as_of}
    dates = sorted(date for date, found in batches.items() if found - merges.get(date, ("", set()))[1])
    if not dates:
        return []
    # Names of merges grow with time; each belongs to one date.
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    name = F.concat(F.lit(f"{run}-"), F.col("event_date").cast("string"))
    rows = _current(spark, table, stored, merges).where(F.col("event_date").isin(dates)).withColumn("merge", name)
    rows = rows.hint("rebalance", "event_date")
    if order:
        rows = rows.sortWithinPartitions("event_date", *order)
    rows.write.mode("append").partitionBy("event_date", "merge").parquet(f"{table}_merged")
    entries = [(date, f"{run}-{date}", sorted(batches[date] | merges.get(date, ("", set()))[1])) for date in dates]
    spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{table}_merges")
    return dates


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """The small folders whose rows merged files hold, which storage tooling can delete."""
    merges = _merges(spark, table)
    return sorted(
        f"{table}/event_date={date}/batch={batch}"
        for date, batches in _folders(spark.read.parquet(table)).items() for batch in batches & merges.get(date, ("", set()))[1]
    )
