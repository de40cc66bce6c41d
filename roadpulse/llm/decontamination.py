"""Benchmark passages in training documents, found with a positional inverted index.

A benchmark item is searched as all its windows of ``window`` consecutive
words (an item with fewer words is one window).  The index stores where each
search term stands in the documents.  Common words have very long lists, so
each window is looked up by its rarest terms only: their lists, each moved
back by the term's offset in the window, are intersected, and what is left
are the few places where the whole window can stand.  Those places are then
compared with the document word by word.

Everything runs as Spark joins and built-in functions.  Words are runs of
letters, digits and non-ASCII characters, with A-Z in lower case.  Null texts
have no words.  Equal texts are searched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import ascii_lower, broadcast_if_small, checkpointed, free_name

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text, in order; an empty array for null."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), NOT_A_WORD), ""), F.array().cast("array<string>"))


def text_key(text: Column) -> Column:
    """Identifies a text: two independent 64-bit hashes and the length."""
    return F.struct(
        F.xxhash64(F.lit(1), text).alias("a"), F.xxhash64(F.lit(2), text).alias("b"), F.octet_length(text).alias("n")
    )


def windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(window_id, phrase, items): each distinct window, its words and the ids of the items that hold it."""
    starts = F.expr(f"sequence(0, greatest(size(words) - {window}, 0))")
    return (
        benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.expr(f"slice(words, start + 1, {window})").alias("phrase"))
        .groupBy("phrase").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
        .withColumn("window_id", F.xxhash64("phrase"))
    )


def postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, text, position) for every place in ``documents`` where one of ``terms`` stands."""
    placed = documents.select(text_key(F.col("text")).alias("text_key"), F.posexplode(words(F.col("text"))).alias("position", "term"))
    return placed.join(terms, "term").select("term", "text_key", "position")


def rarest_terms(documents: DataFrame, searched: DataFrame, lists: int, whole: bool = True) -> DataFrame:
    """(window_id, term, offset) of the ``lists`` terms of each window that are rarest in ``documents``.

    Windows with a term that no document holds are left out, or if not
    ``whole`` looked up by their other terms.
    """
    placed = searched.select("window_id", F.posexplode("phrase").alias("offset", "term"))
    terms = broadcast_if_small(checkpointed(placed.select("term").distinct()))
    counts = (
        documents.select(F.explode(words(F.col("text"))).alias("term")).join(terms, "term")
        .groupBy("term").agg(F.count("*").alias("places"))
    )
    order = Window.partitionBy("window_id").orderBy("places", "offset")
    return (
        placed.join(counts, "term", "left" if whole else "inner").withColumn("places", F.coalesce("places", F.lit(0)))
        .withColumn("rarest", F.min("places").over(Window.partitionBy("window_id")))
        .withColumn("rank", F.row_number().over(order))
        .where((F.col("rank") <= lists) & (F.col("rarest") > 0))
        .select("window_id", "term", "offset")
    )


def candidates(documents: DataFrame, searched: DataFrame, lists: int = 2) -> DataFrame:
    """(text_key, window_id, start): places where the rarest terms of a window stand at their offsets."""
    rarest = checkpointed(rarest_terms(documents, searched, lists))
    terms = broadcast_if_small(checkpointed(rarest.select("term").distinct()))
    needed = rarest.groupBy("window_id").agg(F.count("*").alias("needed"))
    # Equal texts have equal postings; a set of offsets counts them once.
    return (
        postings(documents, terms).join(broadcast_if_small(rarest), "term")
        .select("text_key", "window_id", (F.col("position") - F.col("offset")).alias("start"), "offset")
        .where("start >= 0")
        .groupBy("text_key", "window_id", "start").agg(F.size(F.collect_set("offset")).alias("met"))
        .join(broadcast_if_small(needed), "window_id").where("met = needed")
        .select("text_key", "window_id", "start")
    )


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` with a struct column ``overlap`` about the benchmark windows in each text.

    ``overlap`` has ``n_words``, ``n_hit`` (words inside a window that occurs)
    and ``items`` (ids of the items with such windows, sorted as strings).
    If ``documents`` has a column of that name, the new one gets an underscore.
    """
    key, places, tokens, found, overlap = (free_name(documents, n) for n in ("text_key", "places", "tokens", "found", "overlap"))
    searched = checkpointed(windows(benchmark, window))
    at = (
        candidates(documents, searched).join(broadcast_if_small(searched, 50_000), "window_id")
        .groupBy("text_key").agg(F.collect_list(F.struct("start", "phrase", "items")).alias(places))
        .withColumnRenamed("text_key", key)
    )
    exact = F.expr(f"filter({places}, p -> slice({tokens}, p.start + 1, size(p.phrase)) = p.phrase)")
    hit = F.expr(f"size(array_distinct(flatten(transform({found}, p -> sequence(p.start, p.start + size(p.phrase) - 1)))))")
    items = F.expr(f"array_sort(array_distinct(flatten(transform({found}, p -> p.items))))")
    none = F.array().cast("array<string>")
    return (
        documents.withColumn(key, text_key(F.col("text")))
        .join(at, key, "left")
        .withColumn(tokens, words(F.col("text")))
        .withColumn(found, F.when(F.col(places).isNotNull(), exact))
        .withColumn(overlap, F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.when(F.col(found).isNotNull(), hit).otherwise(0).cast("long").alias("n_hit"),
            F.when(F.col(found).isNotNull(), items).otherwise(none).alias("items"),
        ))
        .drop(key, places, tokens, found)
    )


def is_contaminated(overlap: Column, share: int = 20) -> Column:
    """Whether at least one in ``share`` words of a text stands in a benchmark window."""
    return (overlap["n_hit"] > 0) & (overlap["n_hit"] * share >= overlap["n_words"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, columns unchanged."""
    marked = find_passages(docs, benchmark, window)
    overlap = marked.columns[-1]
    return marked.where(~is_contaminated(F.col(overlap))).drop(overlap)


def near_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13, slack: int = 5, lists: int = 3) -> DataFrame:
    """(text_key, window_id, start): proximity matches, for passages that were edited.

    A match is a place where the rarest terms of a window stand in any order
    within ``window + slack`` words, the rarest of them at ``start``.
    """
    searched = checkpointed(windows(benchmark, window))
    rarest = checkpointed(rarest_terms(documents, searched, lists, whole=False))
    terms = broadcast_if_small(checkpointed(rarest.select("term").distinct()))
    placed = checkpointed(postings(documents, terms).distinct().join(rarest.drop("offset").distinct(), "term"))
    # Neighbouring stretches overlap, so each pair of near places shares one.
    reach = window + slack
    stretch = F.explode(F.array(F.expr(f"position div {reach}"), F.expr(f"position div {reach} + 1"))).alias("stretch")
    needed = rarest.groupBy("window_id").agg(F.countDistinct("term").alias("needed"))
    return (
        placed.select("text_key", "window_id", "term", "position", stretch)
        .groupBy("text_key", "window_id", "stretch")
        .agg(F.countDistinct("term").alias("met"), F.min("position").alias("start"), F.max("position").alias("last"))
        .join(needed, "window_id").where((F.col("met") == F.col("needed")) & (F.col("last") - F.col("start") < 2 * reach))
        .select("text_key", "window_id", "start").distinct()
    )
