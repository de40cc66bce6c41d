"""Alert incidents: the live alerts of a sensor that follow each other closely.

An alert at most ``gap`` after the one before continues its incident, and one
that comes late between two incidents joins them.  Session windows of Spark
would report an incident only once it has closed; here each micro-batch stores
the incidents it changed.  A row with no alerts takes back an incident that has
become part of an earlier one.

Kept as state are a sensor's incidents that a reading can still join, which
the event-time watermark bounds.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpulse import config
from roadpulse.functions.time import utc_date
from roadpulse.operators.ingest import RECORD_KEY, is_critical
from roadpulse.sources import sinks
from roadpulse.streaming.live import BATCH_COLUMN, _start, batch_label, classified, stream_tag

GAP_MINUTES = 5
CHANGED = "sensor_id string, first_us long, last_us long, junction_name string, alerts long, lowest_speed double"
COLUMNS = ["sensor_id", "first_alert", "last_alert", "junction_name", "alerts", "lowest_speed"]


def join_incidents(incidents: Iterable[list], gap_us: int) -> list[list]:
    """Incidents [first, last, junction name, alerts, lowest speed] with those joined that lie at most ``gap_us`` apart.

    The junction name is that of the first alert, the smallest of several at that time.
    """
    joined: list[list] = []
    for first, last, junction, alerts, lowest in sorted(incidents, key=lambda i: (i[0], i[2])):
        if joined and first - joined[-1][1] <= gap_us:
            before = joined[-1]
            before[1], before[3], before[4] = max(before[1], last), before[3] + alerts, min(before[4], lowest)
        else:
            joined.append([first, last, junction, alerts, lowest])
    return joined


def _update(gap_us: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else []
        found = [list(i) for i in known]
        for rows in batches:
            alerts = zip(rows["at"].tolist(), rows["at"].tolist(), rows["junction_name"], [1] * len(rows), rows["avg_speed"].tolist())
            found = join_incidents([*found, *alerts], gap_us)
        changed = [i for i in found if i not in known]
        taken_back = {i[0] for i in known} - {i[0] for i in found}
        changed += [[i[0], i[1], i[2], 0, i[4]] for i in known if i[0] in taken_back]
        watermark_ms = state.getCurrentWatermarkMs()
        still_open = [i for i in found if i[1] + gap_us >= watermark_ms * 1000]
        if still_open:
            state.update((json.dumps(still_open),))
            state.setTimeoutTimestamp(max(watermark_ms, (still_open[-1][1] + gap_us) // 1000) + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame([[key[0], *i] for i in changed], columns=[c.split()[0] for c in CHANGED.split(", ")])

    return update


def incident_stream(
    messages: DataFrame,
    gap_minutes: int = GAP_MINUTES,
    delay: str = config.WATERMARK_DELAY,
    threshold: float = config.CRITICAL_SPEED_KMH,
) -> DataFrame:
    """The incidents that each micro-batch changes, from broker records; each record counts once."""
    valid = classified(messages, "incident_ingest").where(F.col("reason").isNull())
    alerts = (
        valid.where(is_critical(F.col("avg_speed"), threshold))
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(RECORD_KEY)
        .select("sensor_id", "junction_name", "avg_speed", "event_time", F.unix_micros("event_time").alias("at"))
    )
    changed = alerts.groupBy("sensor_id").applyInPandasWithState(
        _update(gap_minutes * 60_000_000), CHANGED, "incidents string", "update", GroupStateTimeout.EventTimeTimeout
    )
    times = {"first_alert": F.timestamp_micros("first_us"), "last_alert": F.timestamp_micros("last_us")}
    return changed.withColumns(times).select(*COLUMNS)


@dataclass
class IncidentSink:
    """Stores the incidents changed in a micro-batch; a replayed batch replaces its own rows."""

    table: str
    tag: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *COLUMNS,
            F.lit(batch_id).cast("long").alias("batch_id"),
            utc_date("first_alert").alias("alert_date"),
            F.lit(batch_label(self.tag, batch_id)).alias(BATCH_COLUMN),
        )
        sinks.replace_partitions(rows, self.table, ["alert_date", BATCH_COLUMN])


def start_alert_incidents(
    messages: DataFrame,
    incidents_table: str,
    checkpoint: str,
    trigger: str = config.ALERT_TRIGGER,
    available_now: bool = False,
    gap_minutes: int = GAP_MINUTES,
) -> StreamingQuery:
    df = incident_stream(messages, gap_minutes)
    return _start(df, IncidentSink(incidents_table, stream_tag(checkpoint)), checkpoint, "alert_incidents", trigger, available_now, "update")


def latest_incidents(stored: DataFrame) -> DataFrame:
    """The newest state of every incident that has not become part of another one."""
    newest = stored.groupBy("sensor_id", "first_alert").agg(F.max_by(F.struct(*COLUMNS), "batch_id").alias("i"))
    return newest.select("i.*").where("alerts > 0")
