"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from roadpulse.sources.workspace import checkpoint_root


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows, else as it is.

    ``df`` should be checkpointed, as it is counted first.  Without the hint
    Spark shuffles both sides of the join.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def hash_remainder(key: Column, divisor: int) -> Column:
    """CRC-32 of ``key`` as text, modulo ``divisor``: splits rows into repeatable folds."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def content_hashes(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes over all hashable columns of a row."""
    columns = [F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, (MapType, VariantType))]
    return [F.xxhash64(F.lit(seed), *columns) for seed in (1, 2)]


def number_rows(df: DataFrame, name: str, within: str | None = None, bucket_rows: int = 50_000) -> DataFrame:
    """Add column ``name``: the row's number from 0 in a shuffled, repeatable order.

    The order comes from hashes of the row's content, so it depends on neither
    files nor partitions; only rows equal in every column can change places.
    With ``within`` (a column without nulls) each of its values is numbered on
    its own.  Rows are dealt into buckets of about ``bucket_rows`` rows, each
    bucket is numbered by itself and starts where the ones before it end, so
    no task sorts a whole source or table.
    """
    first, second, bucket, start = (free_name(df, n) for n in ("hash_a", "hash_b", "bucket", "bucket_start"))
    buckets = max(1, math.ceil(df.count() / bucket_rows))
    a, b = content_hashes(df)
    keys = [within] if within else []
    hashed = df.withColumns({first: a, second: b}).withColumn(bucket, F.pmod(F.col(first), F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        hashed.groupBy(*keys, bucket)
        .agg(F.count("*").alias(start))
        .withColumn(start, F.coalesce(F.sum(start).over(before), F.lit(0)))
    )
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(first, second)
    return (
        hashed.withColumn(name, F.row_number().over(in_bucket).cast("long") - 1)
        .join(starts, [*keys, bucket])
        .withColumn(name, F.col(name) + F.col(start))
        .select(*(F.col(f"`{c}`") for c in df.columns), name)
    )
