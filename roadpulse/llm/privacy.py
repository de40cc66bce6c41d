"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  Removing them is not enough if a word appears nearly only in texts
that hold them: it still points at the person.  How much a term discloses about a
value is measured over the corpus as pointwise mutual information, relative
to the most that any term could tell (1.0: the term never stands in a text
without the value).  Terms at or above a threshold are reported as well,
wherever they stand, also in texts without the value.

Everything runs as Spark joins and built-in functions.  Positions count code
points.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import broadcast_if_small, checkpointed, free_name
from roadpulse.llm.decontamination import text_key

# Kind, pattern, and the condition that a match must meet.  Possessive
# quantifiers and look-behinds only keep long runs of such characters from
# being scanned again from each position; they match the same strings.
KINDS = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"v rlike r'^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$'"),
    ("card", r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}+",
     "char_length(translate(v, ' -', '')) between 13 and 19 and luhn_check(translate(v, ' -', ''))"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", "char_length(translate(v, '+ ().-', '')) between 9 and 15"),
)
TERM_KIND = "term"

SPANS = "array<struct<start: int, end: int, value: string>>"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is worked out once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _chunks(items: str) -> str:
    """SQL for an array cut into as many chunks as each has items.

    Adding to an array or text copies it.  Chunks keep what is copied short, so
    that texts with very many matches do not take quadratic time.
    """
    step = f"cast(ceil(sqrt(size({items}))) as int)"
    return f"transform(sequence(0, size({items}) - 1, {step}), i -> slice({items}, i + 1, {step}))"


def matches(text: str, pattern: str, column: bool = False) -> Column:
    """All matches of ``pattern`` (with ``column``: the pattern in that column) in column ``text`` with their positions.

    The pieces between matches have known lengths, so positions are running sums.
    """
    p = pattern if column else "r'" + pattern.replace("'", "\\'") + "'"
    pieces = f"""transform(arrays_zip(split({text}, {p}, -1), regexp_extract_all({text}, {p}, 0)),
        x -> struct(char_length(x.`0`) as gap, coalesce(char_length(x.`1`), 0) as size, x.`1` as value))"""
    starts = """aggregate(chunks, array(0), (starts, chunk) -> concat(starts, array(
        element_at(starts, -1) + aggregate(chunk, 0, (n, x) -> n + x.gap + x.size))))"""
    found = f"""flatten(zip_with(chunks, slice({starts}, 1, size(chunks)), (chunk, start) -> aggregate(
        chunk,
        struct(start as at, cast(array() as {SPANS}) as found),
        (acc, x) -> struct(
            acc.at + x.gap + x.size as at,
            case when x.value is null then acc.found else concat(acc.found, array(struct(
                acc.at + x.gap as start, acc.at + x.gap + x.size as end, x.value as value))) end as found),
        acc -> acc.found)))"""
    return F.expr(f"""
        case when {text} rlike {p} then {_let("pieces", pieces, _let("chunks", _chunks("pieces"), found))}
        else cast(array() as {SPANS}) end""")


def find_personal_data(documents: DataFrame, name: str) -> DataFrame:
    """``documents`` with column ``name``: array of (kind, start, end, value), by kind, then start."""
    text, *found = (free_name(documents, n) for n in ("text_or_empty", *(f"found_{k}" for k, _, _ in KINDS)))
    out = documents.withColumn(text, F.coalesce("text", F.lit("")))
    out = out.withColumns({f: matches(text, p) for f, (_, p, _) in zip(found, KINDS)})
    spans = [
        F.expr(f"transform(filter({f}, s -> exists(array(s.value), v -> {valid})),"
               f" s -> struct('{kind}' as kind, s.start as start, s.end as end, s.value as value))")
        for f, (kind, _, valid) in zip(found, KINDS)
    ]
    return out.withColumn(name, F.concat(*spans)).drop(text, *found)


def revealing_terms(documents: DataFrame, threshold: float, least_texts: int) -> DataFrame:
    """(entity, term, disclosure) of terms that give an entity away.

    A pair must stand in ``least_texts`` different texts, as any word is unique
    at first.  As a pair has no more rows than its entity, terms in more than
    ``rows ** (1 - threshold) * entity_rows ** threshold`` rows cannot reach
    the threshold and are left out before pairs are counted.
    """
    rows = float(documents.count())
    found = find_personal_data(documents.select("text"), "spans").where(F.size("spans") > 0).withColumn("text_key", text_key(F.col("text")))
    named = F.expr("array_distinct(transform(spans, s -> concat_ws(':', s.kind, s.value)))")
    entities = checkpointed(
        found.select("text_key", F.explode(named).alias("entity"))
        .groupBy("entity", "text_key").agg(F.count("*").alias("n"))
        .groupBy("entity").agg(F.count("*").alias("texts"), F.sum("n").alias("entity_rows"))
        .where((F.col("texts") >= least_texts) & (F.col("entity_rows") < rows))
        .withColumn("most", F.pow(F.lit(rows), F.lit(1 - threshold)) * F.pow("entity_rows", F.lit(threshold)) * (1 + 1e-9))
        .select("entity", "entity_rows", "most")
    )
    most = entities.agg(F.max("most")).first()[0] or 0.0
    terms = checkpointed(
        documents.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("term")).where("term != ''")
        .groupBy("term").agg(F.count("*").alias("term_rows"))
        .where((F.col("term_rows") >= least_texts) & (F.col("term_rows") <= most))
    )
    # Words inside the personal data itself do not count.
    words = F.array_distinct(F.split(F.lower(replaced("text", "spans", "' '")), r"\P{L}+"))
    pairs = (
        found.select("text_key", named.alias("entities"), F.explode(words).alias("term"))
        .join(broadcast_if_small(terms), "term")
        .select("text_key", "term", "term_rows", F.explode("entities").alias("entity"))
        .join(broadcast_if_small(entities), "entity").where(F.col("term_rows") <= F.col("most"))
        .groupBy("entity", "term", "text_key", "term_rows", "entity_rows").agg(F.count("*").alias("n"))
        .groupBy("entity", "term", "term_rows", "entity_rows").agg(F.count("*").alias("texts"), F.sum("n").alias("together"))
        .where(F.col("texts") >= least_texts)
    )
    told = F.log(F.col("together") * rows / (F.col("term_rows") * F.col("entity_rows")))
    return (
        pairs.withColumn("disclosure", told / F.log(rows / F.col("entity_rows")))
        .where(F.col("disclosure") >= threshold).select("entity", "term", "disclosure")
    )


def sanitise(documents: DataFrame, threshold: float = 0.8, least_texts: int = 3) -> DataFrame:
    """``documents`` with ``spans`` and ``clean_text``.

    ``spans`` is an array of (kind, start, end, value): personal data by kind,
    then revealing terms, each by start.  ``clean_text`` has each of them
    replaced by its kind in brackets.  Clashing names get underscores.
    """
    revealing = checkpointed(revealing_terms(documents, threshold, least_texts).select("term").distinct())
    key, pattern, extra, spans, clean = (free_name(documents, n) for n in ("text_key", "pattern", "terms", "spans", "clean_text"))
    # One pattern for each text, of the revealing terms as they are written in it.
    written = (
        documents.select(text_key(F.col("text")).alias(key), F.explode(F.array_distinct(F.split("text", r"\P{L}+"))).alias("word"))
        .withColumn("term", F.lower("word")).join(broadcast_if_small(revealing), "term")
        .groupBy(key).agg(F.concat_ws("|", F.sort_array(F.collect_set("word"))).alias("words"))
        .select(key, F.concat(F.lit(r"(?<!\p{L})(?:"), "words", F.lit(r")(?!\p{L})")).alias(pattern))
    )
    found = find_personal_data(documents, spans).withColumn(key, text_key(F.col("text"))).join(written, key, "left")
    apart = F.expr(f"""
        transform(filter({extra}, t -> not exists({spans}, p -> p.start < t.end and t.start < p.end)),
            t -> struct('{TERM_KIND}' as kind, t.start as start, t.end as end, lower(t.value) as value))""")
    found = found.withColumn(extra, F.when(F.col(pattern).isNotNull(), matches("text", pattern, column=True)))
    found = found.withColumn(spans, F.when(F.col(extra).isNull(), F.col(spans)).otherwise(F.concat(spans, apart)))
    return found.withColumn(clean, redacted("text", spans)).drop(key, pattern, extra)


def redacted(text: str, spans: str) -> Column:
    """``text`` with every span replaced by its kind, as in ``[EMAIL]``; overlapping spans leave one mark."""
    return replaced(text, spans, "concat('[', upper(s.kind), ']')")


def replaced(text: str, spans: str, mark: str) -> Column:
    """``text`` with every span ``s`` replaced by the SQL expression ``mark``."""
    ordered = f"array_sort(transform({spans}, s -> struct(s.start as start, s.end as end, s.kind as kind)))"
    # Where the spans up to each chunk end; the first value stands before all of them.
    ends = """aggregate(chunks, array(0), (ends, chunk) -> concat(ends, array(
        greatest(element_at(ends, -1), array_max(transform(chunk, s -> s.end))))))"""
    piece = f"substring({text}, bounds.first + 1, bounds.last - bounds.first)"
    chunk = f"""aggregate(
        chunk,
        struct(bounds.first as at, '' as done),
        (acc, s) -> struct(
            greatest(acc.at, s.end) as at,
            case when s.start < acc.at then acc.done
                 else concat(acc.done, substring(piece, acc.at - bounds.first + 1, s.start - acc.at), {mark}) end as done),
        acc -> acc.done)"""
    bounds = "zip_with(slice(ends, 1, size(chunks)), slice(ends, 2, size(chunks)), (a, b) -> struct(a as first, b as last))"
    done = f"""concat(
        array_join(zip_with(chunks, {bounds}, (chunk, bounds) -> {_let("piece", piece, chunk)}), ''),
        substring({text}, element_at(ends, -1) + 1))"""
    return F.expr(f"""
        case when size({spans}) > 0 then {_let("ordered", ordered, _let("chunks", _chunks("ordered"), _let("ends", ends, done)))}
        else {text} end""")
