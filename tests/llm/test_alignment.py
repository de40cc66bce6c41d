"""Aligned tokens against a brute-force version, on small made-up texts."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import alignment


@pytest.fixture(scope="module")
def pair():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{alignment.A_FILE}", encoding="utf-8") as a, open(f"{folder}/{alignment.B_FILE}", "rb") as b:
        return alignment.TokenizerPair(a.read(), b.read())


def spans(names, ids):
    """(start, end, id) of each token, and the bytes they spell out."""
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(names[i]), i))
        at += len(names[i])
    return out, b"".join(names[i] for i in ids)


def expected(pair, rows):
    links, facts = [], []
    for key, text in rows:
        a, b = [], []
        if text:
            a, a_text = spans(pair.a_bytes, pair.a.encode(" " + text, add_special_tokens=False).ids)
            b, b_text = spans(pair.b_bytes, pair.b.encode(text))
            if not a_text == b_text == (" " + text).encode():
                a, b = [], []
        links.append(Counter((x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]))
        ends = sorted({x[1] for x in a} & {y[1] for y in b})
        group = lambda side, start, end: ",".join(str(x[2]) for x in side if start < x[1] <= end)
        groups = ";".join(f"{group(a, s, e)}|{group(b, s, e)}" for s, e in zip([0, *ends], ends))
        facts.append((key, len(a), len(b), len(ends), sum(links[-1].values()), groups))
    counts, best = Counter(p for found in links for p in found), defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [
        (*f[:5], sum(n for p, n in found.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in found.items()), f[5])
        for f, found in zip(facts, links)
    ]


@pytest.mark.parametrize("block_bytes", [1, 300, 1 << 20])
def test_alignment_matches_brute_force(spark, pair, block_bytes):
    rng = random.Random(6)
    words = ["the", "tokenization", "naïve", "日本語", "don't", "<|endoftext|>", "</s>", "\n\n", "  ", "x9", "ﬁ", "🙂", "▁", "the the the"]
    rows = [(i, rng.choice([" ", ""]).join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(60)]
    rows += [(None, "no id"), (70, None), (71, ""), (72, " "), (73, "the " * 3000), (60, "twice"), (60, "twice"), (1 << 62, "a large id")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit("x"), "block": F.lit(1)})
    found = [tuple(r) for r in alignment.align_tokenizers(table, block_bytes=block_bytes).collect()]
    assert sorted(found, key=str) == sorted(expected(pair, rows), key=str)


def test_texts_that_a_tokenizer_changes_have_no_tokens(spark):
    found = alignment.align_tokenizers(spark.createDataFrame([(1, "a▁b"), (2, "ab")], "doc_id long, text string"), hashed=True)
    assert {(r.doc_id, r.n_a > 0, len(r.groups)) for r in found.collect()} == {(1, False, 0), (2, True, 64)}
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_words_give_the_ids_of_the_whole_text(pair, monkeypatch):
    rng = random.Random(7)
    # Made up for the test: white space of all kinds, controls and marks next to each other.
    signs = [*map(chr, (*range(33), 0x85, 0xA0, 0x180E, 0x2003, 0x200B, 0x2028, 0x3000, 0x301)), *" a9!é日'" * 3, "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(3000)]
    whole = [pair.a.encode(t, add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(alignment, "KNOWN_WORDS", 1000)
    assert pair.by_words and [ids for i in range(0, 3000, 500) for ids in pair.encode_a(texts[i:i + 500])] == whole
