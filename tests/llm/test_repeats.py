"""Repeated passages against a brute-force version, on small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import repeats


def expected(rows, length=50):
    out = []
    for key, text in rows:
        data = (text or "").encode()
        earlier = {
            other[i:i + length] for k, t in rows if k is not None and (key is None or k < key)
            for other in [(t or "").encode()] for i in range(len(other) - length + 1)
        }
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in earlier:
                gone[i:i + length] = [True] * length
        edges = [i for i in range(len(data) + 1) if (i > 0 and gone[i - 1]) != (i < len(data) and gone[i])]
        spans = list(zip(edges[::2], edges[1::2]))
        out.append((key, len(data), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def rows_with_repeats(seed):
    """Random texts that share passages around the least length, with copies, runs and other odd rows."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choices("ab é日\0", k=n))
    shared = [text(rng.randint(20, 90)) for _ in range(6)]
    rows = [(i, text(rng.randint(0, 40)) + rng.choice(shared) + rng.choice(["", text(9), rng.choice(shared)])) for i in range(60)]
    rows += [(100, None), (101, ""), (None, rows[3][1]), (None, "x" + rows[3][1]), (102, "a" * 9000), (103, "b" + "a" * 6000), (104, "a" * 49)]
    rows += [(5, shared[0] + shared[1]), (5, shared[0] + shared[1]), (-7, shared[2]), (1 << 60, rows[7][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 700, "shard_triggers": 3, "shard_phrases": 20}])
def test_repeats_match_brute_force(spark, sizes):
    rows = rows_with_repeats(len(sizes))
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit("x"), "block": F.lit(1)})
    cleaned = repeats.remove_repeats(table, **sizes)
    assert cleaned.columns == ["doc_id", "n_bytes", "spans", "kept"]
    found = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in cleaned.collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)


def test_tables_without_long_texts(spark):
    for rows in ([], [(1, None)], [(1, "short"), (2, "short")]):
        found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert [bytes(r.kept) for r in found] == [(t or "").encode() for _, t in rows]
