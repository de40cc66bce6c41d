"""Removes passages that an earlier document holds already, to the byte.

Every string of ``LENGTH`` bytes that also starts in a document with a smaller
id counts as repeated.  Texts are parsed into phrases by triggers: the
rolling hashes of short byte strings.  Neighbouring positions belong to one
phrase as long as the least hash within their ``LENGTH`` bytes, the trigger,
is the same, and a phrase's text goes on to the end of its last string.  So
each string lies whole in one phrase, and equal strings lie in phrases of the
same trigger, whatever stands around them.

1. Blocks of documents tell which triggers they hold; those of one document
   only are settled, as nothing in their phrases repeats.
2. The other phrases form the dictionary, each different one once for a block.
   It is dealt out by trigger, and each part's suffixes are sorted by their
   first ``LENGTH`` bytes.  Equal ones stand together and share the smallest
   id that holds them.
3. Each block is parsed again, its phrases take over what was found for their
   suffixes, and the bytes of all repeated strings are cut out.

However often a passage repeats, it is sorted once for each block at most.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import checkpointed
from roadpulse.sources.workspace import run_folder

LENGTH = 50
TRIGGER_BYTES = 24
# Longer phrases, as of texts that repeat one short string, are cut.
LONGEST_PHRASE = 1 << 12
NO_ID = np.iinfo(np.int64).max
# Triggers are told apart by so many bits; if two are taken for one, a phrase is looked at in vain.
TRIGGER_BITS = 40

BLOCK = "block long, ids binary, lengths binary, text binary, size long"
ASKED = "shard int, block long, triggers binary, several binary"
SHARED = "block long, shard int, shared binary, phrases long"
DICTIONARY = "shard int, block long, lengths binary, ids binary, text binary"
FIRST = "block long, shard int, first_ids binary"
CLEANED = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _pack(data: np.ndarray | bytes) -> bytes:
    return zstandard.compress(data if isinstance(data, bytes) else np.ascontiguousarray(data).tobytes())


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [column.split() for column in schema.split(", ")]
    return pa.table({name: pa.array([r[i] for r in rows], kinds[kind]) for i, (name, kind) in enumerate(fields)})


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` bytes, put together from hashes of half as many."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size = 1
    while size < width:
        step = min(size, width - size)
        hashes = hashes[:-step] * np.uint64(0xC2B2AE3D27D4EB4F + 2 * size) + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        size += step
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _least_of(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        size += step
    return hashes


class _Block:
    """Texts of a block one after the other, parsed into phrases."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.ids, self.lengths = _unpack(row["ids"]), _unpack(row["lengths"])
        self.bytes = zstandard.decompress(row["text"])
        self.data = np.frombuffer(self.bytes, np.uint8)
        self.ends = np.cumsum(self.lengths)
        self.parse()

    def parse(self) -> None:
        """``starts`` and ``stops``: first string and the one past the last of each phrase; ``triggers``; ``documents``."""
        long_enough = self.lengths >= LENGTH
        if not long_enough.any():
            self.starts = self.stops = self.documents = np.empty(0, np.int64)
            self.triggers = np.empty(0, np.uint64)
            return
        least = _least_of(rolling_hashes(self.data, TRIGGER_BYTES), LENGTH - TRIGGER_BYTES + 1)
        first, past = (self.ends - self.lengths)[long_enough], self.ends[long_enough] - LENGTH + 1
        cuts = np.unique(np.concatenate((np.flatnonzero(least[1:] != least[:-1]) + 1, first, past)))
        starts, stops = cuts[:-1], cuts[1:]
        # Between a text's last string and the next text's first one lie strings of two texts.
        documents = np.searchsorted(first, starts, "right") - 1
        inside = (documents >= 0) & (starts < past[documents])
        starts, stops, documents = starts[inside], stops[inside], documents[inside]
        pieces = -(-(stops - starts) // LONGEST_PHRASE)
        part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.starts = np.repeat(starts, pieces) + part * LONGEST_PHRASE
        self.stops = np.minimum(self.starts + LONGEST_PHRASE, np.repeat(stops, pieces))
        self.documents = np.repeat(np.flatnonzero(long_enough)[documents], pieces)
        # Least hashes are small numbers; spread them again, as shards are ranges of triggers.
        triggers = least[self.starts] * np.uint64(0x9E3779B97F4A7C15)
        triggers ^= triggers >> np.uint64(29)
        self.triggers = triggers * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - TRIGGER_BITS)

    def keep_shared(self, shared: pa.Table) -> None:
        """Forget the phrases whose triggers no other document holds."""
        rows = sorted(zip(shared["shard"].to_pylist(), shared["shared"].to_pylist()))
        known, places = np.unique(self.triggers, return_inverse=True)
        is_shared = np.concatenate([np.empty(0, np.uint8), *(_unpack(s, np.uint8) for _, s in rows)]).astype(bool)
        kept = is_shared[places]
        for name in ("starts", "stops", "documents", "triggers"):
            setattr(self, name, getattr(self, name)[kept])

    def dictionary(self) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Texts of the different phrases, their triggers, and the entry of each phrase; ordered by trigger."""
        entries: dict[bytes, int] = {}
        order = np.argsort(self.triggers, kind="stable")
        bounds = zip(self.starts[order].tolist(), (self.stops[order] + LENGTH - 1).tolist())
        found = np.fromiter((entries.setdefault(self.bytes[a:b], len(entries)) for a, b in bounds), np.int64, len(order))
        numbers = np.empty(len(order), np.int64)
        numbers[order] = found
        triggers = np.empty(len(entries), np.uint64)
        triggers[found] = self.triggers[order]
        return list(entries), triggers, numbers


def _cut(triggers: np.ndarray, shards: int) -> Iterator[tuple[int, int, int]]:
    """(shard, start, end) of the shards that ascending triggers fall in."""
    cuts = np.searchsorted(triggers, [(s << TRIGGER_BITS) // shards for s in range(shards + 1)]).tolist()
    return ((s, a, b) for s, (a, b) in enumerate(itertools.pairwise(cuts)) if a < b)


def _blocks(block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs documents (id, text) into rows of ``BLOCK``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, ids, texts = TaskContext.get().partitionId() << 32, 0, [], []
        rows = ((i, t) for b in batches for i, t in zip(b.column(0).fill_null(NO_ID).to_pylist(), b.column(1)))
        for i, text in itertools.chain(rows, [(None, None)]):
            if ids and (size >= block_bytes or i is None):
                lengths = np.array([len(t) for t in texts])
                row = (number, _pack(np.array(ids)), _pack(lengths), _pack(b"".join(texts)), size)
                yield from _table(BLOCK, [row]).to_batches()
                number, size, ids, texts = number + 1, 0, [], []
            if i is not None:
                ids.append(i)
                texts.append(text.as_py() or b"")
                size += len(texts[-1])

    return run


def _ask(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The triggers of each block, and which of them several of its documents hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block = _Block(row)
            triggers, places = np.unique(block.triggers, return_inverse=True)
            least, most = np.full(len(triggers), len(block.ids)), np.zeros(len(triggers), np.int64)
            np.minimum.at(least, places, block.documents)
            np.maximum.at(most, places, block.documents)
            several = least < most
            rows = [
                (s, block.number, _pack(np.diff(triggers[a:b], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T), _pack(several[a:b]))
                for s, a, b in _cut(triggers, shards)
            ]
            yield from _table(ASKED, rows).to_batches()

    return run


def _find_shared(asked: pa.Table) -> pa.Table:
    """Which triggers of each block other documents hold, too."""
    triggers = [
        np.cumsum(np.ascontiguousarray(_unpack(t, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)
        for t in asked["triggers"].to_pylist()
    ]
    _, places, blocks = np.unique(np.concatenate(triggers), return_inverse=True, return_counts=True)
    shared = blocks > 1
    shared[places[np.concatenate([_unpack(s, bool) for s in asked["several"].to_pylist()])]] = True
    parts = np.split(shared[places], np.cumsum([len(t) for t in triggers])[:-1])
    rows = zip(asked["block"].to_pylist(), asked["shard"].to_pylist(), map(_pack, parts), (int(p.sum()) for p in parts))
    return _table(SHARED, list(rows))


def _send_phrases(shards: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The dictionary of a block's shared phrases, each with the smallest id that holds it there."""

    def run(blocks: pa.Table, shared: pa.Table) -> pa.Table:
        block = _Block(blocks.to_pylist()[0])
        block.keep_shared(shared)
        texts, triggers, numbers = block.dictionary()
        ids = np.full(len(texts), NO_ID)
        np.minimum.at(ids, numbers, block.ids[block.documents])
        lengths = np.array([len(t) for t in texts], np.int64)
        return _table(DICTIONARY, [
            (s, block.number, _pack(lengths[a:b]), _pack(ids[a:b]), _pack(b"".join(texts[a:b]))) for s, a, b in _cut(triggers, shards)
        ])

    return run


def first_holders(texts: list[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """For each string of ``LENGTH`` bytes of each text the smallest of the texts' ids that holds it.

    Works on the sorted suffixes of all different texts.
    """
    entries: dict[bytes, int] = {}
    numbers = np.fromiter((entries.setdefault(t, len(entries)) for t in texts), np.int64, len(texts))
    least = np.full(len(entries), NO_ID)
    np.minimum.at(least, numbers, ids)
    lengths = np.fromiter(map(len, entries), np.int64, len(entries))
    strings = lengths - LENGTH + 1
    owner = np.repeat(np.arange(len(entries)), strings)
    places = np.arange(len(owner)) + (LENGTH - 1) * owner
    data = np.frombuffer(b"".join(entries), np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[places].view(f"S{LENGTH}").ravel()
    order = np.argsort(suffixes)
    ordered = suffixes[order]
    groups = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    first = np.empty(len(owner), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(least[owner[order]], groups), np.diff(groups, append=len(owner)))
    of_entry = np.split(first, np.cumsum(strings)[:-1])
    return [of_entry[n] for n in numbers.tolist()]


def _sort_suffixes(dictionary: pa.Table) -> pa.Table:
    """For each block's phrases the smallest ids that hold their strings."""
    texts, counts = [], []
    for lengths, data in zip(dictionary["lengths"].to_pylist(), dictionary["text"].to_pylist()):
        data, ends = zstandard.decompress(data), np.cumsum(_unpack(lengths)).tolist()
        texts += [data[a:b] for a, b in itertools.pairwise([0, *ends])]
        counts.append(len(ends))
    found = iter(first_holders(texts, np.concatenate([_unpack(i) for i in dictionary["ids"].to_pylist()])))
    first = [_pack(np.concatenate(list(itertools.islice(found, n)))) for n in counts]
    return _table(FIRST, list(zip(dictionary["block"].to_pylist(), dictionary["shard"].to_pylist(), first)))


def _clean(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Each document of a block without the bytes of its repeated strings."""
    block = _Block(blocks.to_pylist()[0])
    is_first = answers["first_ids"].is_valid()
    block.keep_shared(answers.filter(answers["shared"].is_valid()))
    covered = np.zeros(len(block.data) + 1, np.int32)
    if len(block.starts):
        texts, _, numbers = block.dictionary()
        rows = answers.filter(is_first)
        first = np.concatenate([_unpack(f) for _, f in sorted(zip(rows["shard"].to_pylist(), rows["first_ids"].to_pylist()))])
        strings = np.array([len(t) - LENGTH + 1 for t in texts])
        sizes = block.stops - block.starts
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        repeated = first[np.repeat((np.cumsum(strings) - strings)[numbers], sizes) + place] < np.repeat(block.ids[block.documents], sizes)
        starts = (np.repeat(block.starts, sizes) + place)[repeated]
        covered[starts] += 1
        covered[starts + LENGTH] -= 1
    covered = np.cumsum(covered[:-1]) > 0
    spans, kept = [], []
    for start, end in zip((block.ends - block.lengths).tolist(), block.ends.tolist()):
        own = covered[start:end]
        edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist() if own.any() else []
        spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
        kept.append(block.data[start:end][~own].tobytes() if edges else block.bytes[start:end])
    ids = pa.array(block.ids, mask=block.ids == NO_ID)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({"id": ids, "n_bytes": block.lengths, "spans": pa.array(spans, span), "kept": pa.array(kept, pa.binary())})


def remove_repeats(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = 4 << 20,
    shard_triggers: int = 1_000_000,
    shard_phrases: int = 50_000,
) -> DataFrame:
    """Each document without the passages of 50 bytes or more that stand in documents with smaller ids.

    Returns ``key``; n_bytes, the length of the text in UTF-8; spans, the
    removed runs of bytes (end exclusive); and kept, the bytes that are left.
    What repeats is judged on whole texts as given, not on what is left of them.

    ``key`` is an integer column.  Rows with equal keys take nothing from each
    other; a null key counts as larger than all others.  Null texts are empty.
    The last three arguments bound how much text or how many triggers and
    phrases a task holds at a time; results don't depend on them.
    """
    folder = run_folder(documents.sparkSession, "repeats")
    rows = documents.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").cast("binary").alias("text"))
    rows.mapInArrow(_blocks(block_bytes), BLOCK).write.parquet(folder)
    blocks = documents.sparkSession.read.parquet(folder)
    # A trigger holds for about (LENGTH - TRIGGER_BYTES + 2) / 2 bytes.
    size = blocks.agg(F.sum("size")).first()[0] or 0
    asked = blocks.mapInArrow(_ask(1 + size // (14 * shard_triggers)), ASKED)
    shared = checkpointed(asked.groupBy("shard").applyInArrow(_find_shared, SHARED))
    phrases = shared.agg(F.sum("phrases")).first()[0] or 0
    sent = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_send_phrases(1 + phrases // shard_phrases), DICTIONARY)
    first = sent.groupBy("shard").applyInArrow(_sort_suffixes, FIRST)
    answers = shared.select("block", "shard", "shared").unionByName(first, allowMissingColumns=True)
    cleaned = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_clean, CLEANED)
    return cleaned.withColumnRenamed("id", key)
