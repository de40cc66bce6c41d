"""Column-level building blocks shared by batch and streaming plans."""

from roadpulse.functions.time import (
    day_start,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_iso_text,
)
from roadpulse.functions.scoring import (
    alert_message,
    congestion_index,
    congestion_level,
    speed_hundredths,
    speed_text,
    window_scores,
)
from roadpulse.functions.rounding import ratio_half_even, ratio_half_up
from roadpulse.functions.report import hour_label, recommendation, yes_no

__all__ = [
    "alert_message",
    "congestion_index",
    "congestion_level",
    "day_start",
    "hour_label",
    "ratio_half_even",
    "ratio_half_up",
    "recommendation",
    "speed_hundredths",
    "speed_text",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "utc_iso_text",
    "window_scores",
    "yes_no",
]
