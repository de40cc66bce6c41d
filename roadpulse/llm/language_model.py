"""Log-probabilities of whole texts under a smoothed n-gram model.

The model is a weighted automaton.  Its states are the words that a text can
stand at; an arc leads from one word to the next if training texts hold that
pair, and every state has a failure arc to the root, from where each word has
an arc of its own.  A text is scored in one traversal from left to right that
adds up the arcs' log-probabilities::

    P(word | previous) = share * pairs / count(previous) + (1 - share) * P(word)

The first term is missing on failure arcs.  Words that no training text holds
count as one unknown word, whose probability is the share of training tokens
seen only once.  ``share`` is the value under which training texts, each
token left out in turn, are likeliest.

No task holds the whole model.  Documents are packed into blocks of bounded
text size, with words as numbers.  Each block sends the keys of its words and
pairs to the tasks that add them up, gets their corpus counts back, and so
builds just the part of the automaton that its own texts can reach.

Words are runs without ASCII white space, with A-Z in lower case; one end
token closes every text and also stands before its first word.  Null texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import checkpointed

SHARES = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7)
# No word can hold a line feed.
END = b"\n"
# Stands for a null id, as arrays with nulls would turn all their ids into floating-point numbers.
NO_ID = -(1 << 63)

BLOCK = "block long, ids array<long>, held_out array<boolean>, lengths array<long>, tokens binary, vocabulary binary, n_words long"
SENT = "shard int, block long, keys binary, counts binary"
COUNTED = "block long, shard int, totals binary, tokens long, distinct long, single long"
SCORED = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double,"
    " scores array<double>, left_out array<double>"
)


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of non-negative integers, in the narrowest type that holds them."""
    kind = np.min_scalar_type(values.max(initial=0))
    return bytes([kind.itemsize]) + zstandard.compress(values.astype(kind).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed[1:]), f"<u{packed[0]}")


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as the first one and the packed steps between them."""
    return keys[:1].tobytes() + _pack(np.diff(keys))


def _unpack_keys(packed: bytes) -> np.ndarray:
    steps = _unpack(packed[8:]).astype(np.uint64)
    return np.cumsum(np.concatenate((np.frombuffer(packed, np.uint64, 1), steps)), dtype=np.uint64)


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _blocks(block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs documents (doc_id, held_out, text) into rows of ``BLOCK``."""

    def block(number: int, ids: list, held_out: list, lengths: list, tokens: list, words: _Numbers) -> pa.RecordBatch:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
        vocabulary, renumbered = np.unique(hashes, return_inverse=True)
        row = [number, ids, held_out, lengths, _pack(renumbered[np.concatenate(tokens)]), vocabulary.tobytes(), len(vocabulary)]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64()]
        names = [c.split()[0] for c in BLOCK.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, 0
        ids, held_out, lengths, tokens, words = [], [], [], [], _Numbers()
        for batch in batches:
            for doc_id, held, text in zip(*batch.columns):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass").lower()
                found = [*map(words.__getitem__, data.split()), words[END]]
                ids.append(NO_ID if doc_id.as_py() is None else doc_id.as_py())
                held_out.append(held.as_py())
                lengths.append(len(found))
                tokens.append(np.array(found, np.int32))
                size += len(data)
                if size >= block_bytes:
                    yield block(number, ids, held_out, lengths, tokens, words)
                    number, size = number + 1, 0
                    ids, held_out, lengths, tokens, words = [], [], [], [], _Numbers()
        if ids:
            yield block(number, ids, held_out, lengths, tokens, words)

    return run


class _Block:
    """One row of ``BLOCK``, with what follows from it."""

    def __init__(self, row):
        self.lengths = np.asarray(row.lengths, np.int64)
        self.held_out = np.asarray(row.held_out, bool)
        self.vocabulary = np.frombuffer(row.vocabulary, np.uint64)
        self.tokens = _unpack(row.tokens)
        self.trained = np.repeat(~self.held_out, self.lengths)
        self.previous = np.concatenate((self.tokens[-1:], self.tokens[:-1]))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of words in ascending order, and the place of each token's key."""
        return self.vocabulary, self.tokens

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The same for pairs of a word and the one before it, whose keys have 48 bits.

        In a corpus of a billion pairs one in 300,000 shares its key with another.
        """
        before = self.vocabulary * np.uint64(0x9E3779B97F4A7C15)
        before ^= before >> np.uint64(29)
        keys = before[self.previous] * np.uint64(0xBF58476D1CE4E5B9) + self.vocabulary[self.tokens]
        return np.unique(keys >> np.uint64(16), return_inverse=True)


def _corpus_counts(blocks: DataFrame, what: Callable, key_bits: int, shards: int) -> DataFrame:
    """Rows of ``COUNTED``: for each block its keys' counts over all training texts, by key range."""
    top = np.uint64(key_bits - 32)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pandas().itertuples():
                block = _Block(row)
                keys, places = what(block)
                counts = np.bincount(places[block.trained], minlength=len(keys))
                cuts = np.searchsorted((keys >> top) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))
                rows = [(s, row.block, _pack_keys(keys[a:b]), _pack(counts[a:b])) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["shard", "block", "keys", "counts"])

    def add(sent: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpack_keys(k) for k in sent["keys"]]
        _, places = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(places, np.concatenate([_unpack(c) for c in sent["counts"]])).astype(np.int64)
        parts = np.split(totals[places], np.cumsum([len(k) for k in keys])[:-1])
        out = pd.DataFrame({"block": sent["block"], "shard": sent["shard"], "totals": [_pack(p) for p in parts]})
        # The figures of the whole shard stand in its first row.
        for name, n in (("tokens", totals.sum()), ("distinct", (totals > 0).sum()), ("single", (totals == 1).sum())):
            out[name] = [int(n)] + [0] * (len(out) - 1)
        return out

    return checkpointed(blocks.mapInArrow(send, SENT).groupBy("shard").applyInPandas(add, COUNTED))


def _scorer(tokens: int, distinct: int, single: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Scores a block's texts, given the corpus counts of its words and pairs."""
    unknown = (single + 1) / (tokens + 2) if tokens else 1.0

    def root(counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, (1 - unknown) * counts / max(tokens, 1), unknown)

    def score(blocks: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        row = next(blocks.itertuples())
        block = _Block(row)
        word_counts, pair_counts = (
            np.concatenate([_unpack(t) for t in counted[counted["pairs"] == p].sort_values("shard")["totals"]]).astype(np.float64)
            for p in (False, True)
        )
        count = word_counts[block.tokens]
        before = word_counts[block.previous]
        pair = pair_counts[block.pairs()[1]]
        starts = np.cumsum(block.lengths) - block.lengths

        def traverse(pair: np.ndarray, before: np.ndarray, from_root: np.ndarray) -> np.ndarray:
            """Sum of each text's arcs, for every share."""
            arc, known = pair / np.maximum(before, 1), before > 0
            return np.stack([
                np.add.reduceat(np.log10(np.where(known, s * arc + (1 - s) * from_root, from_root)), starts) for s in SHARES
            ], axis=1)

        scores = traverse(pair, before, root(count))
        seen = block.trained.astype(np.float64)
        left_out = traverse(np.maximum(pair - seen, 0), np.maximum(before - seen, 0), root(np.maximum(count - seen, 0)))
        return pd.DataFrame({
            "doc_id": pd.array([None if i == NO_ID else i for i in row.ids.tolist()], "Int64"),
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10((count + 1) / (tokens + distinct + 1)), starts),
            "scores": list(scores),
            "left_out": list(left_out),
        })

    return score


def score_texts(documents: DataFrame, block_bytes: int = 16 << 20, shard_keys: int = 1_000_000) -> DataFrame:
    """Scores of all ``documents`` (doc_id, held_out, text), learned from those not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training texts
    hold), train_tokens, base_score (single words with one added to each
    count) and score (the automaton), both as log10 probabilities of the text.
    """
    rows = documents.select("doc_id", "held_out", "text")
    blocks = checkpointed(rows.mapInArrow(_blocks(block_bytes), BLOCK))
    keys = blocks.agg(F.sum("n_words")).first()[0] or 0
    shards = 1 + keys // shard_keys
    words = _corpus_counts(blocks, _Block.words, 64, shards)
    # Blocks hold several times as many pairs as words.
    pairs = _corpus_counts(blocks, _Block.pairs, 48, 4 * shards)
    tokens, distinct, single = (n or 0 for n in words.agg(F.sum("tokens"), F.sum("distinct"), F.sum("single")).first())
    counted = words.withColumn("pairs", F.lit(False)).unionByName(pairs.withColumn("pairs", F.lit(True)))
    scored = checkpointed(
        blocks.groupBy("block").cogroup(counted.select("block", "shard", "pairs", "totals").groupBy("block"))
        .applyInPandas(_scorer(tokens, distinct, single), SCORED)
    )
    fits = scored.where("not held_out").agg(*(F.sum(F.col("left_out")[i]) for i in range(len(SHARES)))).first()
    best = max(range(len(SHARES)), key=lambda i: fits[i] if fits[i] is not None else 0.0)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score", F.col("scores")[best].alias("score"),
    )
