"""Reproducible shuffle into shards by a Feistel permutation of row numbers.

Rows get global numbers that depend only on their content; a keyed
permutation of 0 .. rows - 1 then gives each row its place in the shuffled
order.  Place ``p`` is slot ``p // shards`` of shard ``p % shards``, so shard
sizes differ by one row at most and slots have no gaps.  Both directions can
be computed for any single row, without the table.

Rows that already have an order worth keeping, such as a mix of sources, are
shuffled only within stretches of it, so every shard keeps that mix.

The permutation works on the smallest even number of bits that holds all row
numbers.  Where it leaves the range, it is applied again until it is back
(cycle walking): at most four steps on average.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roadpulse.llm.common import free_name, number_rows

ROUNDS = 6


def _mix(half: np.ndarray, key: int | np.ndarray, round_number: int, mask: np.uint64) -> np.ndarray:
    """Round function: 64-bit multiply-and-shift hash of one half."""
    x = half + np.uint64(0x9E3779B97F4A7C15 * (round_number + 1) & 0xFFFFFFFFFFFFFFFF) + np.asarray(key).astype(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) & mask


def permute(numbers: np.ndarray, rows: int, key: int | np.ndarray, inverse: bool = False) -> np.ndarray:
    """Places of row numbers in 0 .. rows - 1, or with ``inverse`` the row numbers at places.

    ``key`` may be an array with a key for each number.
    """
    half = np.uint64(max(1, ((rows - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    keys = np.broadcast_to(key, out.shape)
    while len(todo):
        own = keys[todo]
        left, right = out[todo] >> half, out[todo] & mask
        for r in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                left, right = right ^ _mix(left, own, r, mask), left
            else:
                left, right = right, left ^ _mix(right, own, r, mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= rows]
    return out.astype(np.int64)


def place(number: Column, rows: int, key: int, inverse: bool = False) -> Column:
    """:func:`permute` of a column of row numbers."""

    @F.pandas_udf(LongType())
    def placed(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), rows, key, inverse))

    return placed(number)


def place_in_stretch(number: Column, rows: int, key: int, stretch: int) -> Column:
    """Places of row numbers that are shuffled only within each ``stretch`` rows, the last one with the rest."""
    last = max(rows // stretch - 1, 0)

    @F.pandas_udf(LongType())
    def placed(numbers: pd.Series) -> pd.Series:
        n = numbers.to_numpy()
        part = np.minimum(n // stretch, last)
        out = part * stretch
        for own, size in ((part < last, stretch), (part == last, rows - last * stretch)):
            if own.any():
                out[own] += permute(n[own] - out[own], size, key + part[own])
        return pd.Series(out)

    return placed(number)


def _dealt(df: DataFrame, number: str, shards: int) -> DataFrame:
    """``df`` with shard and slot instead of the place ``number``."""
    names = [c for c in df.columns if c != number]
    target, slot = (free_name(df.select(*(f"`{c}`" for c in names)), n) for n in ("shard", "slot"))
    return df.withColumns({
        target: (F.col(number) % shards).cast("int"), slot: F.expr(f"{number} div {shards}"),
    }).drop(number)


def shard(df: DataFrame, shards: int = 24, key: int = 0) -> DataFrame:
    """``df`` with columns ``shard`` (0 .. shards - 1) and ``slot`` (from 0 in each shard).

    If ``df`` has such columns, the new ones get underscores at their end.  An
    empty table stays empty.
    """
    number = free_name(df, "row_number")
    return _dealt(number_rows(df, number).withColumn(number, place(F.col(number), max(df.count(), 1), key)), number, shards)


def shard_in_order(df: DataFrame, position: str, shards: int = 24, key: int = 0, stretch: int = 16_000) -> DataFrame:
    """As :func:`shard`, but rows stay within ``stretch`` places of the order of column ``position``, which is dropped.

    Positions are distinct whole numbers from 0; gaps are closed.
    """
    bucket, start, number = (free_name(df, n) for n in ("bucket", "bucket_start", "row_number"))
    cut = df.withColumn(bucket, F.expr(f"`{position}` div 50000"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(bucket).agg(F.count("*").alias(start)).withColumn(start, F.coalesce(F.sum(start).over(before), F.lit(0)))
    in_bucket = F.row_number().over(Window.partitionBy(bucket).orderBy(position)) - 1
    numbered = cut.withColumn(number, in_bucket.cast("long")).join(starts, bucket).withColumn(number, F.col(number) + F.col(start))
    placed = numbered.withColumn(number, place_in_stretch(F.col(number), max(df.count(), 1), key, stretch))
    return _dealt(placed.drop(bucket, start, position), number, shards)
