"""Draws the documents that most resemble a target text collection.

A document's features are its runs of one to three words, hashed into
buckets.  Each bucket has a gain: how much likelier it is in the target than
in the documents, as a whole number of thousandths of a natural logarithm.  A
document's weight is the sum of the gains of its features.

Weights are summed up in slices of bits.  A document's bucket counts are held
as planes, plane j having one bit a bucket, the count's bit j; the gains are
held alike, positive ones apart from negative ones.  Two planes joined by AND
hold a bit for each bucket that adds 2^(j+k), so popcounts times powers of two
give the exact weight::

    weight = sum over j, k of 2^(j+k) * (|count_j & gain_k| - |count_j & loss_k|)

Words are runs of ASCII letters and digits and of all characters beyond
ASCII, with A-Z in lower case.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import checkpointed, free_name

BUCKETS = 10_000
LONGEST_RUN = 3
# Documents whose planes are held at a time.
PLANE_ROWS = 64
WEIGHTED = "n_words long, n_features long, weight long"

_LOWERED = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in _LOWERED)


def feature_buckets(text: bytes, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words in a text, and the bucket of each of its features.

    The hash of a run of words goes on from that of the run without its last word.
    """
    words = text.translate(WORD_BYTES).split()
    hashes = run = list(map(crc32, words))
    following = [b" " + w for w in words]
    for length in range(1, LONGEST_RUN):
        run = list(map(crc32, following[length:], run))
        hashes = hashes + run
    return len(words), np.fromiter(hashes, np.uint32, len(hashes)) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data in batch.column(0).cast(pa.large_binary()).drop_null():
                total += np.bincount(feature_buckets(data.as_py(), buckets)[1], minlength=buckets)
        (found,) = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    sums = texts.select(F.col(text)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket, from its counts in the documents and in the target; one is added to every count."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())
    ], np.int64)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Planes of the rows of ``numbers``, lowest bits first, each packed into 64-bit words."""
    highest = int(numbers.max(initial=0))
    depth, numbers = highest.bit_length(), numbers.astype(np.min_scalar_type(highest))
    width = -(-numbers.shape[1] // 64) * 8
    planes = np.zeros((depth, len(numbers), width), np.uint8)
    for j in range(depth):
        packed = np.packbits((numbers & numbers.dtype.type(1 << j)).astype(bool), axis=1)
        planes[j, :, :packed.shape[1]] = packed
    return planes.view(np.uint64)


class BitSlicedGains:
    """Gains as bit planes, ready to weigh rows of bucket counts."""

    def __init__(self, gains: np.ndarray):
        signed = [bit_planes(np.maximum(sign * gains, 0)[None, :])[:, 0] for sign in (1, -1)]
        self.planes = np.concatenate(signed)
        self.values = np.concatenate([sign << np.arange(len(p)) for sign, p in zip((1, -1), signed)]).astype(np.int64)

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(counts), np.int64)
        for j, plane in enumerate(bit_planes(counts)):
            common = np.bitwise_count(plane[:, None] & self.planes).sum(axis=2, dtype=np.int64)
            weights += common @ self.values << j
        return weights


def importance(gains: np.ndarray, text: Column) -> Column:
    """Struct of a text's number of words, of features, and its weight; all zero for a null text."""
    sliced = BitSlicedGains(gains)

    @F.arrow_udf(WEIGHTED)
    def weigh(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        words, features, weights = (np.zeros(len(texts), np.int64) for _ in range(3))
        for start in range(0, len(texts), PLANE_ROWS):
            part = texts[start:start + PLANE_ROWS]
            counts = np.zeros((len(part), len(gains)), np.int64)
            for i, data in enumerate(part, start):
                words[i], found = feature_buckets(data.as_py() or b"", len(gains))
                features[i] = len(found)
                counts[i - start] = np.bincount(found, minlength=len(gains))
            weights[start:start + len(part)] = sliced.weigh(counts)
        return pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(weights)], ["n_words", "n_features", "weight"])

    return weigh(text)


def weigh_documents(documents: DataFrame, target: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``documents`` with their number of words and features and their weight towards the texts of ``target``.

    The three columns are the last ones; they are called n_words, n_features
    and weight, with underscores added where ``documents`` has such names.
    Tables without rows or words are fine: all gains are then near zero.
    """
    gains = bucket_gains(bucket_counts(documents, text, buckets), bucket_counts(target, text, buckets))
    weighed = free_name(documents, "weighed")
    names = [free_name(documents, n) for n in ("n_words", "n_features", "weight")]
    found = documents.withColumn(weighed, importance(gains, F.col(f"`{text}`")))
    fields = [F.col(weighed)[n.split()[0]].alias(name) for n, name in zip(WEIGHTED.split(", "), names)]
    return found.select(*(F.col(f"`{c}`") for c in documents.columns), *fields)


def draw(
    weighed: DataFrame,
    percent: int,
    key: str = "doc_id",
    weight: str = "weight",
    words: str = "n_words",
    least_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Ranks a repeatable weighted draw without replacement of ``percent`` of all rows with enough words.

    Adds score, the weight plus Gumbel noise that ``seed`` and ``key`` decide,
    and rank: 1, 2, 3 ... from the highest score, ties to the smaller key,
    null for rows that are not drawn.  Rows with too few words or a null key
    are never drawn.  Rows that share a key share its noise, and count singly.
    The rows are written twice to the checkpoint folder: select only what the
    result needs.  No task sorts the whole table.
    """
    score, rank, place, part, start = (free_name(weighed, n) for n in ("score", "rank", "place", "part", "part_start"))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    fits = (F.col(words) >= least_words) & F.col(key).isNotNull()
    # Sorting reads its input twice, and weights are dear.
    scored = checkpointed(weighed.withColumn(score, F.col(weight) + F.floor(-1000 * F.log(-F.log(uniform)))))
    placed = checkpointed(
        scored.orderBy(fits.desc(), F.col(score).desc(), key)
        .withColumn(place, F.monotonically_increasing_id())
    )
    # The id holds the sorted partition's number above its lower 33 bits, and the place in it below.
    placed = placed.withColumns({part: F.shiftright(place, 33), place: F.col(place).bitwiseAND((1 << 33) - 1)})
    starts, before = [], 0
    for number, rows in sorted(placed.groupBy(part).count().collect()):
        starts.append((number, before))
        before += rows
    drawn = placed.where(fits).count() * percent // 100
    starts = weighed.sparkSession.createDataFrame(starts, f"`{part}` long, `{start}` long")
    number = F.col(start) + F.col(place) + 1
    return placed.join(F.broadcast(starts), part).select(
        *(F.col(f"`{c}`") for c in weighed.columns), score, F.when(number <= drawn, number).alias(rank)
    )
