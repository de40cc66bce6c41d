"""Presentation columns of the nightly report export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recommendation texts printed in the export, for flagged and unflagged sensors.
DEPLOY_POLICE = "Deploy traffic police at peak hour"
STANDARD_MONITORING = "Standard monitoring sufficient"


def hour_label(hour: Column) -> Column:
    """``08:00 - 09:00``; hour 23 reads ``23:00 - 24:00``."""
    return F.format_string("%02d:00 - %02d:00", hour, hour + 1)


def yes_no(flag: Column) -> Column:
    return F.when(flag, F.lit("YES")).otherwise(F.lit("NO"))


def recommendation(flag: Column) -> Column:
    return F.when(flag, F.lit(DEPLOY_POLICE)).otherwise(F.lit(STANDARD_MONITORING))
