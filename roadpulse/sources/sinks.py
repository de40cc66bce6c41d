"""Idempotent writes to Parquet tables and CSV exports.

Plain Parquet has no MERGE, so idempotency comes from the layout:

* *replace*: dynamic partition overwrite replaces exactly the partitions the
  new rows touch (report days, stream batches) and leaves the rest alone;
* *skip existing*: rows whose key is already stored are removed with a
  left-anti join before an append, which reads only the partitions that the
  new rows fall in.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The stored table, or None where nothing has been stored; any other failure is raised.

    With a ``schema`` no data file is opened to find out the columns.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") and not _has_data_files(spark, path):
            return None
        raise


def _has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds Parquet files, readable or not."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
        return not files.load(path).select("path").isEmpty()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    return read_stored(spark, path) is not None


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` so that every partition it touches is replaced and no other is changed.

    Rows are rebalanced by partition value: small ones become one file, while
    adaptive execution splits large ones over many tasks.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_new(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    partition_cols: Sequence[str],
    unique: bool = False,
) -> None:
    """Append the rows of ``df`` whose ``key`` is not stored yet.

    ``partition_cols`` must be part of ``key``.  The partitions that the new
    rows fall in are looked up first, and the stored table is cut down to them
    before the join; Spark does not do that for an anti join by itself.
    ``unique=True`` states that ``df`` already holds one row per key.
    """
    new = df if unique else df.dropDuplicates(list(key))
    stored = read_stored(df.sparkSession, path)
    if stored is not None:
        new = new.join(in_partitions_of(stored, df, partition_cols).select(*key), list(key), "left_anti")
    new.hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(path)


def in_partitions_of(stored: DataFrame, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """The rows of a partitioned table in partitions that ``df`` has rows for; others are not read.

    Partition values, such as dates, are few enough to list.
    """
    values = [[r[0] for r in df.select(c).distinct().collect()] for c in partition_cols]
    return stored.where(reduce(Column.__and__, (F.col(c).isin(found) for c, found in zip(partition_cols, values))))


def write_csv_by_date(df: DataFrame, folder: str, date_col: str, order_col: str) -> None:
    """One CSV file per date under ``folder/<date_col>_export=YYYY-MM-DD/``.

    Header line, LF endings, fields quoted only when they hold a comma, quote
    or line break, quotes doubled, no whitespace trimming.  Each date is
    written by one task (hash-partitioned on the date) in ``order_col``
    order; a rerun replaces that date's file and nothing else.
    """
    part = f"{date_col}_export"
    (
        df.withColumn(part, F.col(date_col))
        .repartition(F.col(part))
        .sortWithinPartitions(part, order_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part)
        .option("header", True)
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .csv(folder)
    )


def read_csv_export(spark: SparkSession, folder: str, columns: Sequence[str], texts: Sequence[str] = ()) -> DataFrame:
    """Read exported CSV data lines back as text columns, in file order.

    CSV writes empty text and null alike: an empty field is empty text in the
    columns ``texts`` and null in the others.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("basePath", folder)
        .schema(schema)
        .csv(folder)
        .select(*(F.coalesce(c, F.lit("")).alias(c) if c in texts else c for c in columns))
    )
