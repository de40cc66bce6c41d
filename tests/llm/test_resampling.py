"""Weights and draws against a brute-force version, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm import resampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


def expected(rows, target, percent):
    """Rows (id, features, weight, score) and the drawn ids in order, one feature at a time."""
    found = [(i, *features(text)) for i, text in rows]
    source, wanted = Counter(), Counter()
    for _, _, counts in found:
        source.update(counts)
    for text in target:
        wanted.update(features(text)[1])
    s, t = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000))))
    out = []
    for i, words, counts in found:
        weight, score = sum(n * gain(b) for b, n in counts.items()), None
        if i is not None:
            h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append((i, words, sum(counts.values()), weight, score))
    fits = sorted((r for r in out if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[4], r[0]))
    return [(i, n, w, s) for i, _, n, w, s in out], [r[0] for r in fits[:len(fits) * percent // 100]]


def test_draw_matches_brute_force(spark):
    rng = random.Random(4)
    words = ["Zé", "ABC", "abc", "x1", "naïve", "ÉA", "the", "of", "a_b", "日本", " "]
    rows = [(i, " ,"[i % 2].join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(150)]
    rows += [(200, None), (201, ""), (None, "the of " * 30), (202, "the " * 70_000), (203, "the of " * 30), (203, "the of " * 30)]
    target = ["ABC abc Zé", None, "the the the of"]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"rank": F.lit("x"), "weighed": F.lit(1)})
    weighed = resampling.weigh_documents(table, spark.createDataFrame([(t,) for t in target], "text string"))
    drawn = resampling.draw(weighed, 30)
    assert drawn.columns == ["doc_id", "text", "rank", "weighed", "n_words", "n_features", "weight", "score", "rank_"]
    found = drawn.collect()
    all_rows, order = expected(rows, target, 30)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted([(r.doc_id, r.n_features, r.weight, r.score) for r in found], key=key) == sorted(all_rows, key=key)
    ranked = sorted((r.rank_, r.doc_id) for r in found if r.rank_ is not None)
    assert ranked == list(enumerate(order, 1))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resampling.draw(resampling.weigh_documents(empty, some), 50).count() == 0
    assert resampling.draw(resampling.weigh_documents(some, empty), 50).first().rank is None


def test_planes_give_exact_sums():
    rng = np.random.default_rng(5)
    for width in (1, 64, 100):
        gains = rng.integers(-40_000, 40_000, width)
        counts = rng.integers(0, 3, (7, width)) * rng.integers(0, 1 << 40, (7, width))
        assert (resampling.BitSlicedGains(gains).weigh(counts) == counts @ gains).all()
