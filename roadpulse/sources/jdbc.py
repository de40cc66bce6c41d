"""Tables kept in a relational database, read and written over JDBC.

The monitoring tables can live in a database instead of Parquet.  Reads are
split into ``num_partitions`` range queries on a numeric or time column so
executors fetch in parallel; writes batch inserts and cap the number of
concurrent connections.  The caller supplies the URL and credentials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "append",
    batch_size: int = 10_000,
    num_partitions: int = 8,
) -> None:
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .options(**properties)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(num_partitions))
        .mode(mode)
        .save()
    )
