"""Approximate nearest neighbours by cross-polytope hashing.

Every table of the index turns all vectors by its own pseudo-random rotation
(random signs and a fast Hadamard transform, three times) and files each
vector under the signed axis it then lies nearest to.  A query looks into the
cells of the axes nearest to it, several per table, and the vectors found
there are ranked by their exact inner products.

Axes compare directions.  If lengths differ, vectors are filed in bands of
similar length, and within a band get one more coordinate that makes them
equally long, so the nearest direction is the largest inner product.  A query
looks into every band.  Large cells are searched in blocks of bounded size, and
a query that met too few vectors is compared with all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import broadcast_if_small, checkpointed

FOUND = "query_id long, vec_id long, score double"

# The longest vector of a band is at most this many times as long as the shortest.
BAND = 1.1

CELL = ["width", "band", "cell"]


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, up to a factor; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        pair = x.reshape(rows, width // (2 * step), 2, step)
        x = np.stack((pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]), axis=2).reshape(rows, width)
        step *= 2
    return x


def nearest_axes(vectors: np.ndarray, table: int, cells: int) -> np.ndarray:
    """The ``cells`` signed axes nearest to each row under the rotation of ``table``, nearest first.

    Axis ``2 * i`` points along coordinate ``i``, axis ``2 * i + 1`` against it.
    """
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    for s in signs:
        turned = hadamard(turned * s)
    along = np.stack((turned, -turned), axis=2).reshape(len(vectors), 2 * width)
    if cells == 1:
        return along.argmax(axis=1)[:, None]
    return np.argsort(-along, axis=1, kind="stable")[:, :cells]


def _axes_of(tables: int, cells: int):
    """Cells (table, axis) of a vector column."""

    @F.pandas_udf("array<int>")
    def axes(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for _, part in vectors.groupby(vectors.map(len)):
            x = np.stack(part.to_numpy())
            found = [nearest_axes(x, t, cells) for t in range(tables)]
            coded = np.concatenate([f * tables + t for t, f in enumerate(found)], axis=1)
            out.loc[part.index] = pd.Series(list(coded), index=part.index)
        return out

    return axes


def _search(neighbours: int, rows: int = 128):
    """Best ``neighbours`` of a block of vectors for each of a block of queries."""

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = vectors.sort_values("vec_id")
        ids, x = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"].to_numpy()).astype(np.float64).T.copy()
        query_ids, q = queries["query_id"].to_numpy(), np.stack(queries["query"].to_numpy()).astype(np.float64)
        parts = []
        for at in range(0, len(q), rows):
            own = query_ids[at : at + rows]
            # Summed in one fixed order, so that equal vectors score equally in every block.
            score = np.zeros((len(own), len(ids)))
            for d in range(len(x)):
                score += q[at : at + rows, d, None] * x[d]
            score[own[:, None] == ids[None, :]] = -np.inf
            best = np.argsort(-score, axis=1, kind="stable")[:, :neighbours]
            found = np.take_along_axis(score, best, axis=1)
            parts.append(pd.DataFrame({"query_id": np.repeat(own, best.shape[1]), "vec_id": ids[best].ravel(), "score": found.ravel()}))
        out = pd.concat(parts)
        return out[out["score"] > -np.inf]

    return search


def _best(stored: DataFrame, asked: DataFrame, neighbours: int, block: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's best vectors among those that share a cell with it.

    ``stored`` and ``asked`` hold an id, a vector and the columns of CELL.
    """

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*CELL).agg(F.ceil(F.count("*") / block).alias(name))

    cuts = broadcast_if_small(checkpointed(parts(stored, "v_parts").join(parts(asked, "q_parts"), CELL)))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Rows with the blocks they belong to: one part of their own side, every part of the other."""
        mine = F.pmod(F.xxhash64(df.columns[0]), F.col(own)).alias(own[0])
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other[0])
        return df.join(cuts, CELL).select(*CELL, *df.columns[:2], mine, every)

    at = [*CELL, "q", "v"]
    found = (
        dealt(asked, "q_parts", "v_parts").groupBy(*at)
        .cogroup(dealt(stored, "v_parts", "q_parts").groupBy(*at))
        .applyInPandas(_search(neighbours), FOUND)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest(
    vectors: DataFrame,
    is_query,
    neighbours: int = 20,
    tables: int = 10,
    probes: int = 10,
    block: int = 4096,
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest other rows of ``vectors`` (vec_id, embedding).

    ``is_query`` is the condition that makes a row a query.  Nearest means the
    largest inner product; equal ones go by the smaller ``vec_id``.  Each
    query looks into ``probes`` cells of each table, however many rows there
    are; one that finds fewer than ``neighbours`` vectors that way is compared
    with all.  Vectors that are null, zero or
    hold null or non-finite numbers take no part, nor do rows without
    ``vec_id``.  Of rows that share a ``vec_id`` the smallest vector counts.
    Only vectors of equal length are compared.
    """
    finite = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    length = F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + double(x) * double(x)))")
    rows = checkpointed(
        vectors.where("vec_id is not null and embedding is not null").where(finite)
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        .withColumn("length", length)
    )
    shortest, longest = rows.agg(F.min("length"), F.max("length")).first()
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    numbers = F.col("embedding").cast("array<double>")
    if longest <= shortest * (1 + 1e-5):
        banded = rows.withColumns({"band": F.lit(0.0), "padded": numbers, "direction": numbers})
    else:
        # Lengths too small or large for a double have no band of their own.
        band = F.coalesce(F.floor((F.log(F.lit(longest)) - F.log("length")) / F.log(F.lit(BAND))).cast("double"), F.lit(0.0))
        rest = F.sqrt(F.greatest(F.pow(longest * F.pow(F.lit(BAND), -F.col("band")), F.lit(2.0)) - F.pow("length", F.lit(2.0)), F.lit(0.0)))
        banded = rows.withColumn("band", band).withColumns({
            "padded": F.concat(numbers, F.array(rest)), "direction": F.concat(numbers, F.array(F.lit(0.0))),
        })
    # The range of a double has room for a few thousand bands.
    bands = F.array(*(F.lit(r.band) for r in banded.select("band").distinct().collect()))
    width = F.size("embedding").alias("width")
    queries = banded.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), width, "direction")
    stored = banded.select("vec_id", "embedding", width, "band", F.explode(_axes_of(tables, 1)("padded")).alias("cell"))
    asked = (
        queries.withColumn("cells", _axes_of(tables, probes)("direction"))
        .select("query_id", "query", "width", F.explode(bands).alias("band"), "cells")
        .select("query_id", "query", "width", "band", F.explode("cells").alias("cell"))
    )
    best = checkpointed(_best(stored, asked, neighbours, block))
    enough = best.where(F.col("rank") == neighbours).select("query_id")
    everywhere = [F.lit(0.0).alias("band"), F.lit(0).alias("cell")]
    short = checkpointed(queries.join(enough, "query_id", "left_anti").select("query_id", "query", "width", *everywhere))
    if short.isEmpty():
        return best
    rest = _best(rows.select("vec_id", "embedding", width, *everywhere), short, neighbours, block)
    return best.join(short.select("query_id"), "query_id", "left_anti").unionByName(rest)
