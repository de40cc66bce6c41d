"""Aligns the tokens of two tokenizers over a corpus and counts which ones go together.

Tokenizer A is byte-level BPE (a ``tokenizers`` JSON file), B a SentencePiece
model.  Both encode each text, and their tokens are laid over its bytes.  Two
tokens are linked where their byte ranges overlap; bytes at which tokens of
both end cut the text into groups.

Which documents link a pair of ids is kept in an inverted index.  Texts are
indexed in blocks of bounded size.  For each pair that a block links, the
index holds a bitmap of the block's documents in planes: plane k has a
document's bit if bit k of its number of links is set.  A bitmap is stored as
its bytes that are not zero (``cells``, eight documents each) with their
places.  The planes joined by OR tell which documents hold the pair, their
popcount how many; the sums over all blocks are the corpus-wide counts.  They
go back to every block, whose planes deal them out to the documents.

Only counts travel: one row for each pair and block, however often a pair
occurs, so that the most frequent ones weigh no more than others.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadpulse.sources.workspace import run_folder

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Text that is encoded at a time.
PART_BYTES = 1 << 20
# Words whose ids a worker remembers before it starts anew, and how long they may be.
KNOWN_WORDS, KNOWN_CHARACTERS = 200_000, 40
FACTS = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string()}
POSTINGS = {"a": pa.int32(), "b": pa.int32(), "holders": pa.int64(), "cells": pa.binary(), "planes": pa.binary()}
INDEX = "block long, document long, id {}, n_a long, n_b long, n_groups long, n_links long, groups string, a int, b int, holders long, cells binary, planes binary"


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes.

    Printable Latin-1 characters stand for themselves, the others for bytes in
    order are those from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a SentencePiece token, one byte for a byte piece, U+2581 as a space."""
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


# White space and the word after it.  No byte-level token goes on from a word into white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def splits_at_words(a: dict) -> bool:
    """Whether a tokenizer, given as its JSON, encodes a text as it encodes the text's words one by one."""
    split = a["pre_tokenizer"] or {}
    plain = not any(a[step] for step in ("normalizer", "post_processor", "truncation", "padding")) and not a["model"].get("dropout")
    by_words = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    return plain and by_words and all(t["special"] for t in a["added_tokens"])


class TokenizerPair:
    def __init__(self, a_json: str, b_model: bytes):
        self.a = Tokenizer.from_str(a_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b_model)
        values = byte_characters()
        a_parts = json.loads(a_json)
        self.by_words, self.known = splits_at_words(a_parts), {}
        added = {t["content"]: t["content"].encode() for t in a_parts["added_tokens"]}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = added[token] if token in added else bytes(map(values.__getitem__, token))
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # Each id as text, followed by what may follow it in a list of groups.
        self.ids = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]

    def encode_a(self, texts: list[str]) -> list[list[int]]:
        """Ids of A for each text; where A allows it, words are encoded once and then known."""
        if not self.by_words:
            return [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        parts = [WORD.findall(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list(set(chain.from_iterable(parts)).difference(self.known))
        self.known.update(zip(new, (e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False))))
        ids = [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in parts]
        for word in new:
            if len(word) > KNOWN_CHARACTERS:
                del self.known[word]
        return ids

    def encode(self, texts: list[str]) -> tuple[list, list]:
        """Ids of A and B for each text; none where either one's tokens do not spell out the text."""
        a = self.encode_a([" " + t for t in texts])
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            data = (" " + text).encode() if text else b""
            spelt = (b"".join(map(names.__getitem__, ids)) for names, ids in ((self.a_bytes, a[i]), (self.b_bytes, b[i])))
            if not text or any(s != data for s in spelt):
                a[i] = b[i] = []
        return a, b


@lru_cache(maxsize=1)
def tokenizer_pair(a_json: str, b_model: bytes) -> TokenizerPair:
    """The two tokenizers, loaded once by each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenizerPair(a_json, b_model)


def align(pair: TokenizerPair, texts: list[str], hashed: bool) -> tuple[dict, np.ndarray, np.ndarray]:
    """Facts of each text, and its links: keys of (a, b, text) in ascending order with their numbers.

    A key is the place of the pair in the table of all pairs, shifted by 32 bits, plus the text's number.
    """
    encoded = pair.encode(texts)
    n_a, n_b = ([len(ids) for ids in side] for side in encoded)
    a, b = (np.fromiter(chain.from_iterable(side), np.int64, sum(n)) for side, n in zip(encoded, (n_a, n_b)))
    # Texts stand one after the other; where one ends, tokens of both end.
    a_ends, b_ends = np.cumsum(pair.a_lengths[a]), np.cumsum(pair.b_lengths[b])
    last = np.cumsum(n_a)
    text_ends = np.concatenate(([0], a_ends))[last]
    # Both lists ascend, which a stable sort merges; an end in both stands there twice.
    ends = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")
    again = np.diff(ends, prepend=-1) == 0
    link_ends, group_ends = ends[~again], ends[again]

    def per_text(ends: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(ends, text_ends, "right"), prepend=0)

    # Tokens in the order in which groups list them: a group's A tokens, then its B tokens.
    a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
    order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
    written = np.concatenate((a + pair.ids * (group_ends[a_group] == a_ends), b + 2 * pair.ids * (group_ends[b_group] == b_ends)))[order]
    groups, start = [], 0
    for tokens in np.add(n_a, n_b).tolist():
        listed = "".join(map(pair.written.__getitem__, written[start:start + tokens].tolist()))[:-1]
        groups.append(hashlib.sha256(listed.encode()).hexdigest() if hashed and listed else listed)
        start += tokens
    facts = {"n_a": n_a, "n_b": n_b, "n_groups": per_text(group_ends), "n_links": per_text(link_ends), "groups": groups}
    linked = a[np.searchsorted(a_ends, link_ends)] * len(pair.b_bytes) + b[np.searchsorted(b_ends, link_ends)]
    keys, links = np.unique(linked << 32 | np.searchsorted(text_ends, link_ends), return_counts=True)
    return facts, keys, links


def postings(keys: np.ndarray, links: np.ndarray, b_size: int) -> dict:
    """The index rows of a block, from the keys of :func:`align` in ascending order."""
    pairs, documents = keys >> 32, keys & 0xFFFFFFFF
    cell_keys = keys >> 3
    starts = np.flatnonzero(np.diff(cell_keys, prepend=-1))
    planes = [
        np.bitwise_or.reduceat((links >> k & 1).astype(np.uint8) << (documents & 7).astype(np.uint8), starts)
        for k in range(int(links.max()).bit_length())
    ]
    holders = np.bitwise_count(np.bitwise_or.reduce(planes))
    # Rows of cells that belong to one pair, and how many planes it needs.
    first = np.flatnonzero(np.diff(pairs[starts], prepend=-1))
    sizes = np.diff(first, append=len(starts))
    depths = np.max([(np.bitwise_or.reduceat(p, first) > 0) * (k + 1) for k, p in enumerate(planes)], axis=0)
    ends = np.cumsum(sizes * depths)
    data = np.empty(ends[-1], np.uint8)
    pair_of_cell = np.repeat(np.arange(len(first)), sizes)
    place = (ends - sizes * depths)[pair_of_cell] + np.arange(len(starts)) - first[pair_of_cell]
    for k, plane in enumerate(planes):
        used = depths[pair_of_cell] > k
        data[(place + k * sizes[pair_of_cell])[used]] = plane[used]
    found = pairs[starts][first]
    return {
        "a": found // b_size, "b": found % b_size, "holders": np.add.reduceat(holders, first, dtype=np.int64),
        "cells": _binaries((documents[starts] >> 3).astype(np.uint32).view(np.uint8), 4 * sizes), "planes": _binaries(data, sizes * depths),
    }


def _binaries(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _indexer(a_json: str, b_model: bytes, id_type: pa.DataType, hashed: bool, block_bytes: int):
    """Turns documents (id, text) into rows of ``INDEX``: one for each document, and one for each pair of a block."""

    def rows(n: int, columns: dict) -> pa.RecordBatch:
        kinds = {"block": pa.int64(), "document": pa.int64(), "id": id_type} | FACTS | POSTINGS
        arrays = [pa.nulls(n, k) if columns.get(c) is None else pa.array(columns[c], k) for c, k in kinds.items()]
        return pa.RecordBatch.from_arrays(arrays, list(kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_json, b_model)
        block, document, size, found = TaskContext.get().partitionId() << 32, 0, 0, []

        def close() -> Iterator[pa.RecordBatch]:
            keys, links = (np.concatenate(x) for x in zip(*found))
            if len(keys):
                order = np.argsort(keys)
                columns = postings(keys[order], links[order], len(pair.b_bytes))
                yield rows(len(columns["a"]), columns | {"block": np.full(len(columns["a"]), block)})

        for batch in batches:
            texts, part, start = [], 0, 0
            for i, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or "")
                part += len(texts[-1])
                if part < PART_BYTES and i < len(batch):
                    continue
                facts, keys, links = align(pair, texts, hashed)
                numbers = np.arange(document, document + len(texts))
                yield rows(len(texts), facts | {"block": np.full(len(texts), block), "document": numbers, "id": batch.column(0)[start:i]})
                found.append((keys + document, links))
                document, size = document + len(texts), size + part
                texts, part, start = [], 0, i
                if size >= block_bytes:
                    yield from close()
                    block, document, size, found = block + 1, 0, 0, []
        if found:
            yield from close()

    return run


def _deal_out(postings: pa.Table) -> pa.Table:
    """Gives the corpus-wide counts of a block's pairs to the documents in their bitmaps."""
    counts, best = postings["count"].to_numpy(), postings["is_best"].to_numpy().astype(np.int64)
    cells, planes = (b"".join(postings[c].to_pylist()) for c in ("cells", "planes"))
    cells, planes = np.frombuffer(cells, np.uint32).astype(np.int64), np.frombuffer(planes, np.uint8)
    sizes, lengths = (np.fromiter(map(len, postings[c].to_pylist()), np.int64, len(counts)) for c in ("cells", "planes"))
    sizes //= 4
    pair = np.repeat(np.arange(len(counts)), sizes)
    place = (np.cumsum(lengths) - lengths - np.cumsum(sizes) + sizes)[pair] + np.arange(len(cells))
    sums = np.zeros((2, 8 * (cells.max() + 1)), np.int64)
    depths = lengths // sizes
    for k in range(depths.max()):
        used = np.flatnonzero(depths[pair] > k)
        bits = planes[place[used] + k * sizes[pair[used]]]
        for bit in range(8):
            at = used[bits >> bit & 1 == 1]
            for row, values in zip(sums, (best, counts)):
                np.add.at(row, 8 * cells[at] + bit, values[pair[at]] << k)
    (documents,) = np.nonzero(sums[1])
    block = np.full(len(documents), postings["block"][0].as_py())
    return pa.table({"block": block, "document": documents, "n_best": sums[0][documents], "count_sum": sums[1][documents]})


def align_tokenizers(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    hashed: bool = False,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """One row for each document: how its tokens align, and how usual its links are in the corpus.

    Returns ``key``; n_a and n_b, its tokens; n_groups; n_links; n_best, the
    links whose pair is in at least as many documents as any other pair of its
    A id; count_sum, the number of documents that hold a link's pair, summed
    up over its links; and groups, ``a1,a2|b1;a3|b2,b3`` with the ids of each
    group, or with ``hashed`` its SHA-256, which is much shorter.

    A text without tokens has zeros and empty groups.  That is one that is
    null or empty, or that a tokenizer does not give back byte for byte.
    Nothing depends on ``key``: it may be null or repeated.  ``tokenizer_dir``
    (by default the folder that TOKENIZER_DIR names) is read by Spark's
    driver only; the files are a few megabytes.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, A_FILE), encoding="utf-8") as a, open(os.path.join(folder, B_FILE), "rb") as b:
        a_json, b_model = a.read(), b.read()
    spark = documents.sparkSession
    rows = documents.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    id_type = rows.limit(0).select("id").toArrow().schema.field(0).type
    index = run_folder(spark, "alignment")
    run = _indexer(a_json, b_model, id_type, hashed, block_bytes)
    rows.mapInArrow(run, INDEX.format(rows.schema["id"].dataType.simpleString())).write.parquet(index)
    facts = spark.read.parquet(index).where("document IS NOT NULL")
    pairs = spark.read.parquet(index).where("document IS NULL").select("block", *POSTINGS)
    counts = pairs.groupBy("a", "b").agg(F.sum("holders").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("is_best"))
    sums = (
        pairs.join(known, ["a", "b"]).select("block", "cells", "planes", "count", "is_best")
        .groupBy("block").applyInArrow(_deal_out, "block long, document long, n_best long, count_sum long")
    )
    zero = F.lit(0).cast("long")
    return facts.join(sums, ["block", "document"], "left").select(
        F.col("id").alias(key), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups",
    )
