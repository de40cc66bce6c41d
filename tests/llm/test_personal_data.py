"""Positions and replacements of personal data against plain Python, on made-up texts."""

import random
import re
import time

from pyspark.sql import functions as F

from roadpulse.llm import privacy

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PIECES = ["a.b@mail.example", "10.0.0.255", "+1 (555) 555-0123", "4111 1111 1111 1111", "été", " ", ", ", "x", "@", "10.1.1.1@mail.example", "\U0001f600", "7"]


def masked(text, spans):
    at, done = 0, ""
    for s in sorted(spans, key=lambda s: (s.start, s.end, s.kind)):
        if s.start >= at:
            done += text[at : s.start] + f"[{s.kind.upper()}]"
        at = max(at, s.end)
    return done + text[at:]


def test_positions_and_replacements(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(400)] + ["", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in privacy.find_personal_data(docs, "spans").withColumn("clean", privacy.redacted("text", "spans")).collect():
        text = row.text or ""
        assert [(s.start, s.end) for s in row.spans if s.kind == "email"] == [m.span() for m in EMAIL.finditer(text)]
        assert all(text[s.start : s.end] == s.value for s in row.spans)
        assert row.clean == (None if row.text is None else masked(text, row.spans))


def test_many_matches_in_one_text(spark):
    text = "".join(f"write to user{i}@mail.example or call, " for i in range(40_000))
    started = time.time()
    docs = spark.createDataFrame([(text,)], "text string")
    row = privacy.find_personal_data(docs, "spans").withColumn("clean", privacy.redacted("text", "spans")).select(F.size("spans").alias("n"), "clean").first()
    assert row.n == 40_000 and row.clean == re.sub(r"user\d+@mail.example", "[EMAIL]", text)
    assert time.time() - started < 60
