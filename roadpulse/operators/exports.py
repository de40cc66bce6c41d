"""Retention of the dated CSV exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import config

# Names of dated exports (case-sensitive): a single file, or a file in its date's folder.
DATED_EXPORTS = (
    r"^traffic_report_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$",
    r"^report_date_export=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+\.csv$",
)


def export_date(file_name) -> F.Column:
    """The date in a dated export's name; null for other names and impossible dates."""
    dates = [F.regexp_extract(file_name, name, 1) for name in DATED_EXPORTS]
    return F.try_to_date(F.concat(*dates), "yyyy-MM-dd")


def export_listing(spark, folder: str) -> DataFrame:
    """The files of an export folder as (file_name, size_bytes, modified_at), listed by Spark.

    Files in a sub-folder carry its name before theirs.  Only file metadata is
    selected, so file contents are never read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    own = folder.rstrip("/").rsplit("/", 1)[-1]
    return files.select(
        F.substring_index(F.col("path"), f"/{own}/", -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def expired_exports(
    listing: DataFrame,
    as_of: dt.date,
    retention_days: int = config.EXPORT_RETENTION_DAYS,
) -> DataFrame:
    """Dated exports strictly older than ``as_of - retention_days``; other files never appear."""
    cutoff = F.date_sub(F.lit(as_of), retention_days)
    return (
        listing.select("file_name", export_date(F.col("file_name")).alias("report_date"))
        .where(F.col("report_date").isNotNull() & (F.col("report_date") < cutoff))
    )
