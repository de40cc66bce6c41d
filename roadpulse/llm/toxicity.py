"""Toxic passages: maximum-scoring segments of token log-odds.

Labelled documents give every word its log-odds of standing in a toxic text.
The odds have Dirichlet priors in two levels: a word starts from the odds of
its stem (its first letters), a stem from even odds, so inflected forms that
were never seen still carry their stem's evidence.  One linear scan over a
text finds all maximal segments whose summed log-odds are positive.  How high
a text's best segment scores by chance follows extreme-value statistics: in
``n`` words one expects ``density * n * exp(-decay * score)`` chance segments
of that score or more.  ``density`` and ``decay`` are measured on clean texts
that took no part in learning the odds, and the same texts' toxic neighbours
tell how high true passages score.

Null texts count as empty; a text without any evidence scores near 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import broadcast_if_small, checkpointed, free_name

WORD = re.compile(r"[^\W\d_]+")

# Segments below this score are not told from chance.
LEAST_SCORE = 1.5
# Log-odds against a text without a segment of that score.
NO_EVIDENCE = 5.0
# Expected number of chance segments below which a passage is reported.
SIGNIFICANCE = 0.05

RESULT = "score double, passages array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of words and stems, and the figures that calibrate a passage's score."""

    weights: dict[str, float]
    stem_weights: dict[str, float]
    stem_letters: int
    prior: float
    background: float = -0.02
    density: float = 1.0
    decay: float = 1.0
    toxic_mean: float = 10.0

    def weigh(self, word: str) -> float:
        """Log-odds of one lower-case word; 0.0 if it is no evidence."""
        found = self.weights.get(word)
        return self.stem_weights.get(word[: self.stem_letters], 0.0) if found is None else found


def segments(model: ToxicityModel, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words, and the maximal scoring segments as (start, end, score) in characters.

    Words that are no evidence share one small negative weight, so only the
    others need a step of the scan.  Each step appends a segment, then merges
    it with earlier ones while that raises the score (Ruzzo and Tompa).  Every
    segment knows the last one before it that starts from a lower sum, so
    those between are passed over at once and the scan takes linear time.
    """
    # left and right: summed weights before and up to the end of a segment
    total, last, count = 0.0, -1, 0
    found: list[tuple[float, float, int, int, int]] = []
    for count, m in enumerate(WORD.finditer(text or ""), 1):
        weight = model.weigh(m[0].lower())
        if not weight:
            continue
        total += model.background * (count - last - 2 if last >= 0 else count - 1)
        last = count - 1
        if weight < 0:
            total += weight
            continue
        left, right, start, end = total, total + weight, m.start(), m.end()
        total = right
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][0] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= right:
                break
            merged = lower
            left, _, start, _, lower = found[merged]
            del found[merged:]
        found.append((left, right, start, end, lower))
    return count, [(start, end, right - left) for left, right, start, end, _ in found]


def judge(model: ToxicityModel, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
    """Chance that the text is toxic, and the passages that chance does not explain."""
    words, found = segments(model, text)
    best = max((s[2] for s in found), default=0.0)
    odds = math.log(model.prior / (1 - model.prior))
    if best < LEAST_SCORE:
        odds -= NO_EVIDENCE
    else:
        by_chance = math.log(model.density * words * model.decay) - model.decay * best
        odds += -math.log(model.toxic_mean) - best / model.toxic_mean - by_chance
    kept = [s for s in found if model.density * words * math.exp(-model.decay * s[2]) < SIGNIFICANCE]
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))), kept


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per word and class, summed over what one task reads."""
    counts = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        words = list(counts[0].keys() | counts[1].keys())
        batch = pa.RecordBatch.from_pydict({
            "word": pa.array(words, pa.string()),
            "clean": pa.array([counts[0][w] for w in words], pa.int64()),
            "toxic": pa.array([counts[1][w] for w in words], pa.int64()),
        })
        counts[0].clear()
        counts[1].clear()
        return batch

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1)):
            counts[toxic.as_py()].update(set(WORD.findall((text.as_py() or "").lower())))
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield flush()
    yield flush()


def learn(
    documents: DataFrame,
    labels: DataFrame,
    stem_letters: int = 4,
    prior_texts: float = 4.0,
    least_weight: float = LEAST_SCORE,
    least_share: float = 1e-5,
) -> ToxicityModel:
    """Fit the model to the rows of ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    A word or stem enters the model if its log-odds reach ``least_weight`` and
    it makes up at least ``least_share`` of all word occurrences in toxic
    texts.  So the model holds at most ``1 / least_share`` words and as many
    stems, however large the corpus.  A document with several labels counts
    as toxic if one of them says so.  Without a toxic text nothing is evidence.
    """
    marks = checkpointed(
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .where("toxic in (0, 1)")
    )
    marked = documents.select("doc_id", "text").join(broadcast_if_small(marks, 2_000_000), "doc_id").select("text", "toxic")
    set_aside = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    labelled, aside = marked.where(~set_aside), marked.where(set_aside)
    words = checkpointed(
        labelled.mapInArrow(_count_words, "word string, clean long, toxic long")
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") > 0)
        .withColumn("stem", F.substring("word", 1, stem_letters))
    )
    texts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    toxic_texts, clean_texts = texts.get(1, 0), texts.get(0, 0)
    if not toxic_texts or not clean_texts:
        return ToxicityModel({}, {}, stem_letters, prior=0.01)
    balance = toxic_texts / clean_texts
    stems = checkpointed(
        labelled.mapInArrow(_count_stems(stem_letters), "word string, clean long, toxic long")
        .groupBy(F.col("word").alias("stem"))
        .agg(F.sum("clean").alias("stem_clean"), F.sum("toxic").alias("stem_toxic"))
        .where(F.col("stem_toxic") > 0)
        .withColumn("stem_odds", _share("stem_toxic", "stem_clean", balance, prior_texts, F.lit(0.5)))
    )
    totals = words.agg(F.sum("toxic")).first()[0] or 0, stems.agg(F.sum("stem_toxic")).first()[0] or 0

    def kept(df: DataFrame, key: str, toxic: str, share: str, total: int) -> dict[str, float]:
        weight = F.log(F.col(share) / (1 - F.col(share)))
        rows = df.where(F.col(toxic) >= least_share * total).select(key, weight.alias("weight"))
        return {r[0]: r[1] for r in rows.where(F.abs("weight") >= least_weight).collect()}

    scored = words.join(stems, "stem").withColumn(
        "odds", _share("toxic", "clean", balance, prior_texts, F.col("stem_odds"))
    )
    stem_weights = {k: v for k, v in kept(stems, "stem", "stem_toxic", "stem_odds", totals[1]).items() if v > 0}
    weights = {k: v for k, v in kept(scored, "word", "toxic", "odds", totals[0]).items() if v > 0 or k[:stem_letters] in stem_weights}
    draft = ToxicityModel(weights, stem_weights, stem_letters, toxic_texts / (toxic_texts + clean_texts))
    return _calibrated(draft, aside)


def _calibrated(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """``model`` with the chance statistics of texts it was not learned from."""
    best = labelled.select("toxic", _best_udf(model)("text").alias("b")).select("toxic", "b.*")
    chance = F.expr(f"toxic = 0 and score >= {LEAST_SCORE}")
    found, excess, words, toxic_mean = best.agg(
        F.count_if(chance),
        F.coalesce(F.sum(F.when(chance, F.col("score") - LEAST_SCORE)), F.lit(0.0)),
        F.coalesce(F.sum(F.when(F.col("toxic") == 0, F.col("words"))), F.lit(0)),
        F.avg(F.when(F.col("toxic") == 1, F.col("score"))),
    ).first()
    # One made-up chance segment of average height keeps both figures finite.
    decay = (found + 1) / (excess + 1)
    density = (found + 1) * math.exp(decay * LEAST_SCORE) / max(words, 1)
    return replace(model, density=density, decay=decay, toxic_mean=max(toxic_mean or 0.0, 2 * LEAST_SCORE))


def _count_stems(letters: int):
    """Texts per stem and class, as :func:`_count_words` gives them per word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                counts[toxic.as_py()].update({w[:letters] for w in WORD.findall((text.as_py() or "").lower())})
        stems = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict({
            "word": pa.array(stems, pa.string()),
            "clean": pa.array([counts[0][s] for s in stems], pa.int64()),
            "toxic": pa.array([counts[1][s] for s in stems], pa.int64()),
        })

    return count


def _share(toxic: str, clean: str, balance: float, strength: float, prior: Column) -> Column:
    """Share of toxic texts among those with a word, as if both classes were equally common."""
    return (F.col(toxic) + strength * prior) / (F.col(toxic) + F.col(clean) * balance + strength)


def _best_udf(model: ToxicityModel):
    @F.pandas_udf("words long, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        rows = [segments(model, t) for t in texts]
        return pd.DataFrame({"words": [n for n, _ in rows], "score": [max((s[2] for s in f), default=0.0) for _, f in rows]})

    return best


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Struct of ``score`` (chance that the text is toxic) and ``passages`` (start, end, score)."""

    @F.pandas_udf(RESULT)
    def judged(texts: pd.Series) -> pd.DataFrame:
        rows = [judge(model, t) for t in texts]
        return pd.DataFrame({
            "score": [r[0] for r in rows],
            "passages": [[{"start": a, "end": b, "score": s} for a, b, s in r[1]] for r in rows],
        })

    return judged(text)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with their columns unchanged."""
    verdict = free_name(docs, "toxicity")
    return docs.withColumn(verdict, toxicity(model, F.col("text"))).where(F.col(verdict)["score"] < threshold).drop(verdict)
