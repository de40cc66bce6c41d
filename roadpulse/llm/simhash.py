"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

A document's fingerprint has 64 bits, each the majority vote of its shingles'
hashes.  Documents whose fingerprints differ in few bits are linked; groups
are the connected components of these links.

Every link is found: cut 64 bits into ``max_distance + 2`` blocks, and two
fingerprints within ``max_distance`` bits agree on at least two blocks.  For
each pair of blocks there is one trie whose topmost levels are those blocks;
only equal paths can hold a link there, so each subtree below them is joined
with itself in one task.  The join walks pairs of trie nodes, adds up the
bits in which their paths differ and drops a pair once the budget is spent.
A subtree with very many fingerprints is cut into chunks that are joined pair
by pair, so a task's memory is bounded.  Of links inside one subtree only as
many are returned as connect the same documents.

Null texts count as empty.  Texts without words have fingerprint 0 and are
linked like any other.  Equal texts share one fingerprint row in the search.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roadpulse.llm.common import checkpointed, content_hashes, free_name
from roadpulse.llm.components import connected_components

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Unsigned 64-bit SimHash of one text.

    Lower-cases A-Z; words are runs without ASCII white space; a text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashed = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), dtype=">u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashed), 65536):
        part = hashed[at : at + 65536]
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashed)).view(">u8")[0])


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """:func:`fingerprint` of a text column, as a signed 64-bit integer."""

    @F.pandas_udf(LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash(text)


def trie_links(prints: list[int], max_distance: int, block: int = 64) -> list[tuple[int, int]]:
    """Links that connect all of ``prints`` (distinct, sorted, unsigned) within ``max_distance`` bits.

    A trie node is a range of the sorted list whose members share a path.
    Pairs of nodes whose members are all connected already are skipped.
    """
    links: list[tuple[int, int]] = []
    group = np.arange(len(prints))
    array = np.array(prints, dtype=np.uint64)

    def link(i: int, j: int) -> None:
        if group[i] != group[j]:
            group[group == group[j]] = group[i]
            links.append((prints[i], prints[j]))

    def below(lo: int, hi: int) -> int:
        """Number of low bits in which members of a node differ."""
        return (prints[lo] ^ prints[hi - 1]).bit_length()

    def middle(lo: int, hi: int, bits: int) -> int:
        return bisect_left(prints, prints[lo] >> bits << bits | 1 << bits - 1, lo, hi)

    stack = [(0, len(prints), 0, len(prints))]
    while stack:
        a, b, c, d = stack.pop()
        bits, other = below(a, b), below(c, d)
        deepest = max(bits, other)
        if (prints[a] >> deepest ^ prints[c] >> deepest).bit_count() > max_distance:
            continue
        if deepest == 0:
            link(a, c)
        elif max(b - a, d - c) > 8 and (group[a:b] == group[c]).all() and (group[c:d] == group[c]).all():
            continue
        elif 8 < (b - a) * (d - c) and max(b - a, d - c) <= block:
            near = np.bitwise_count(array[a:b, None] ^ array[None, c:d]) <= max_distance
            near &= group[a:b, None] != group[None, c:d]
            for i, j in np.argwhere(near).tolist():
                link(a + i, c + j)
        elif (a, b) == (c, d):
            m = middle(a, b, bits)
            stack += [(a, m, m, b), (a, m, a, m), (m, b, m, b)]
        elif bits >= other:
            m = middle(a, b, bits)
            stack += [(a, m, c, d), (m, b, c, d)]
        else:
            m = middle(c, d, other)
            stack += [(a, b, c, m), (a, b, m, d)]
    return links


def _block_masks(max_distance: int) -> list[int]:
    """For every pair of blocks the mask of its bits, as signed integers."""
    blocks = max_distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >> BITS - 1 else m for m in (x | y for x, y in combinations(masks, 2))]


def fingerprint_links(prints: DataFrame, max_distance: int = 4, chunk: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct, non-null signed integers in its column
    ``fingerprint``.
    """
    tries = F.array(*(
        F.struct(F.lit(i).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("path"))
        for i, m in enumerate(_block_masks(max_distance))
    ))
    placed = prints.select("fingerprint", F.explode(tries).alias("t")).select("fingerprint", "t.*")
    shared = placed.groupBy("trie", "path").agg(F.count("*").alias("size")).where("size > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    every = F.expr("transform(sequence(0L, chunks - 1), c -> struct(least(c, own) AS x, greatest(c, own) AS y))")
    apart = F.expr("filter(pairs, p -> p.x != p.y)")
    tasks = (
        placed.join(shared, ["trie", "path"])
        .withColumn("chunks", F.ceil(F.col("size") / chunk))
        .withColumn("own", own)
        .withColumn("pairs", every)
        .withColumn("pair", F.explode(F.when(F.col("chunks") > 1, apart).otherwise(F.col("pairs"))))
    )
    subtrees = tasks.groupBy("trie", "path", "pair").agg(F.collect_list("fingerprint").alias("prints"))

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def joined(nodes: pd.Series) -> pd.Series:
        out = []
        for node in nodes:
            found = trie_links(sorted(np.asarray(node, dtype=np.int64).view(np.uint64).tolist()), max_distance)
            signed = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64).tolist()
            out.append([{"a": a, "b": b} for a, b in signed])
        return pd.Series(out)

    return subtrees.select(F.explode(joined("prints")).alias("l")).select("l.*")


def _groups(rows: DataFrame, best: Column, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """(fingerprint, group) of all fingerprints in ``rows``, and (group, best) with the smallest ``best``."""
    prints = checkpointed(rows.groupBy("fingerprint").agg(F.min(best).alias("best")))
    roots = connected_components(fingerprint_links(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(roots, "fingerprint", "left").withColumn("group", F.coalesce("root", "fingerprint"))
    return grouped.select("fingerprint", "group"), grouped.groupBy("group").agg(F.min("best").alias("best"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` in the row's group, null if
    none of its rows has one.
    """
    rows = checkpointed(documents.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")))
    members, least = _groups(rows, F.struct(F.col("doc_id").isNull(), "doc_id"), max_distance)
    ids = members.join(least, "group").select("fingerprint", F.col("best.doc_id").alias("component_id"))
    return rows.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, columns unchanged.

    That is the row with the smallest ``doc_id`` (null ids last); rows that
    share it are told apart by their content, and equal rows count as one.
    """
    first, second = free_name(docs, "hash_a"), free_name(docs, "hash_b")
    hash_a, hash_b = content_hashes(docs)
    print_of = fingerprints(F.col("text"), shingle_words).alias("fingerprint")
    rows = docs.select("doc_id", hash_a.alias("hash_a"), hash_b.alias("hash_b"), print_of)
    _, least = _groups(rows, F.struct(F.col("doc_id").isNull(), "doc_id", "hash_a", "hash_b"), max_distance)
    kept = least.select(F.col("best.hash_a").alias(first), F.col("best.hash_b").alias(second))
    hashed = docs.withColumns({first: hash_a, second: hash_b})
    return hashed.join(kept, [first, second]).dropDuplicates([first, second]).select(*(f"`{c}`" for c in docs.columns))
