"""Maximal scoring segments against their recursive definition."""

import random
import time

from roadpulse.llm.toxicity import ToxicityModel, segments


def by_definition(weights, low, high):
    """The best stretch of the words from ``low`` to ``high``, and those to its left and right."""
    best = max(((sum(weights[a:b]), a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    return by_definition(weights, low, best[1]) + [best] + by_definition(weights, best[2], high)


def test_segments_match_their_definition():
    rng = random.Random(5)
    for _ in range(300):
        # Single letters as words; sums of such weights never tie.
        weights = [rng.uniform(-3, 3) for _ in range(rng.randint(1, 14))]
        words = [chr(97 + i) for i in range(len(weights))]
        count, found = segments(ToxicityModel(dict(zip(words, weights)), {}, 4, 0.1), " ".join(words))
        assert count == len(words)
        expected = by_definition(weights, 0, len(weights))
        assert [(s // 2, (e + 1) // 2) for s, e, _ in found] == [(a, b) for _, a, b in expected]
        assert all(abs(x[2] - y[0]) < 1e-9 for x, y in zip(found, expected))


def test_time_grows_with_the_text():
    # Each bad word is outweighed by what follows it, so all segments stay apart and start ever lower.
    model = ToxicityModel({"bad": 2.0, "good": -3.0}, {}, 4, 0.1)
    started = time.process_time()
    assert len(segments(model, "bad good " * 200_000)[1]) == 200_000
    assert time.process_time() - started < 20
