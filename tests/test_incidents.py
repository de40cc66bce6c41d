"""Alert incidents over many micro-batches in any order (made-up records)."""

import datetime as dt
import random
import tempfile

import pytest

from roadpulse.streaming import incidents
from tests.streamdata import UTC

START = dt.datetime(2026, 3, 10, 8, tzinfo=UTC)


def expected(alerts):
    """(first, last, junction, alerts, lowest) in minutes, one alert after the other."""
    out = []
    for minute, junction, speed in sorted(alerts):
        if out and minute - out[-1][1] <= 5:
            out[-1] = (out[-1][0], minute, out[-1][2], out[-1][3] + 1, min(out[-1][4], speed))
        else:
            out.append((minute, minute, junction, 1, speed))
    return out


def test_an_alert_between_two_incidents_joins_them():
    gap = 5
    two = incidents.join_incidents([[0, 0, "b", 1, 4.0], [0, 0, "a", 1, 5.0], [10, 12, "c", 3, 1.0]], gap)
    assert two == [[0, 0, "a", 2, 4.0], [10, 12, "c", 3, 1.0]]
    assert incidents.join_incidents([*two, [5, 5, "d", 1, 9.0]], gap) == [[0, 12, "a", 6, 1.0]]
    assert len(incidents.join_incidents([[0, 0, "a", 1, 1.0], [6, 6, "a", 1, 1.0]], gap)) == 2
