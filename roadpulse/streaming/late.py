"""Which readings the windowed stream drops as too late.

Spark reports only a count of rows dropped by the watermark.  This companion
query lists them: it reads the same source with the same trigger, so its
micro-batches hold the same readings, and applies the same rule.  A reading
of micro-batch N is dropped when its window ends at or before the watermark
of batch N-1, the watermark of batch k being the greatest event time seen
before batch k minus the delay (epoch before any data).

The greatest event time seen so far is kept in a small log table, one row
per batch holding the running maximum through that batch.  Batch N reads
only the row of batch N-2, by its partition path, so the cost per batch
does not grow with the stream's age; the query resumes from its checkpoint
and a replayed batch rewrites its own row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse import config
from roadpulse.operators.ingest import RECORD_KEY, READING_COLUMNS
from roadpulse.sources import sinks
from roadpulse.streaming.live import BATCH_COLUMN, batch_label, _start, classified, stream_tag

def _delay(delay: str) -> dt.timedelta:
    amount, unit = delay.split()
    unit = unit.rstrip("s")
    return dt.timedelta(**{f"{unit}s": int(amount)})


@dataclass
class LateReadingsSink:
    table: str
    log_table: str
    tag: str
    duration: str
    delay: str

    def _running_max(self, spark, batch_id: int) -> int | None:
        """Greatest event time (epoch microseconds) seen through ``batch_id``; None before any data."""
        if batch_id < 0 or not sinks.table_exists(spark, self.log_table):
            return None
        path = f"{self.log_table}/{BATCH_COLUMN}={self.tag}-{batch_id:012d}"
        own = sinks.read_stored(spark, path)
        if own is not None:
            row = own.select("max_event_us").first()
        else:
            # The batch's row is missing (e.g. written by an older checkpoint): fall back to the whole log.
            row = spark.read.parquet(self.log_table).where(F.col("batch_id") <= batch_id).agg(F.max("max_event_us")).first()
        return None if row is None else row[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            seen = self._running_max(spark, batch_id - 2)
            watermark_us = 0 if seen is None else max(0, seen - self.delay_us)
            watermark = F.timestamp_micros(F.lit(watermark_us))
            late = batch.select(
                *RECORD_KEY,
                *READING_COLUMNS,
                F.window("event_time", self.duration).alias("window"),
            ).where(F.col("window.end") <= watermark)
            rows = late.select(
                *RECORD_KEY,
                *READING_COLUMNS,
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                watermark.alias("watermark"),
                F.lit(batch_id).cast("long").alias("batch_id"),
                F.lit(batch_label(self.tag, batch_id)).alias(BATCH_COLUMN),
            )
            sinks.replace_partitions(rows, self.table, [BATCH_COLUMN])
            before = self._running_max(spark, batch_id - 1)
            log = batch.agg(F.max(F.unix_micros("event_time")).alias("m")).select(
                F.lit(batch_id).cast("long").alias("batch_id"),
                F.greatest(F.col("m"), F.lit(before).cast("long")).alias("max_event_us"),
                F.lit(batch_label(self.tag, batch_id)).alias(BATCH_COLUMN),
            )
            sinks.replace_partitions(log, self.log_table, [BATCH_COLUMN])
        finally:
            batch.unpersist()

    @property
    def delay_us(self) -> int:
        return int(_delay(self.delay).total_seconds()) * 1_000_000


def start_late_window_drops(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = config.WINDOW_TRIGGER,
    available_now: bool = False,
    duration: str = config.WINDOW_DURATION,
    delay: str = config.WATERMARK_DELAY,
) -> StreamingQuery:
    """List, per micro-batch, the valid readings the window query drops as late."""
    valid = classified(messages, "late_readings").where(F.col("reason").isNull())
    sink = LateReadingsSink(table, f"{table}_watermarks", stream_tag(checkpoint), duration, delay)
    return _start(valid.select(*RECORD_KEY, *READING_COLUMNS), sink, checkpoint, "late_window_drops", trigger, available_now)
