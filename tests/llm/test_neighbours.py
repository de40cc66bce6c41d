"""Recall of the neighbour search against brute force, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import neighbours


@pytest.mark.parametrize("lengths", ["equal", "spread", "one very long"])
def test_recall_on_many_vectors(spark, lengths):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(16_000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if lengths == "spread":
        x *= rng.lognormal(0, 0.4, len(x))[:, None]
    elif lengths == "one very long":
        x[7] *= 100
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 200 == 0).toPandas()
    queries = np.arange(0, len(x), 200)
    assert (found.groupby("query_id").size() == 20).all() and found.query_id.nunique() == len(queries)
    scores = x[queries] @ x.T
    scores[np.arange(len(queries)), queries] = -np.inf
    best = {(q, v) for q, row in zip(queries, np.argsort(-scores, axis=1)[:, :20]) for v in row}
    assert len(best & set(zip(found.query_id, found.vec_id))) >= 0.9 * len(best)


def test_rare_widths_are_searched_whole(spark):
    rows = [(i, [1.0 + i, -1.0]) for i in range(5)] + [(10 + i, [float(i + 1)]) for i in range(3)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0).collect()
    assert [(r.query_id, r.vec_id) for r in sorted(found, key=lambda r: (r.query_id, r["rank"]))] == [
        (0, 4), (0, 3), (0, 2), (0, 1), (10, 12), (10, 11),
    ]
