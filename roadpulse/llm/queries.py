"""The corpus operators applied to a folder of tables.

Every function takes the session and the folder, reads whole tables and
returns a DataFrame with one row per document, conversation or neighbour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (
    alignment, chat, decontamination, language_model, licences, mixing, neighbours, privacy, repeats, resampling, sharding, simhash,
    toxicity,
)
from roadpulse.llm.common import hash_remainder

TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
LANGUAGE_MODEL_FOLDS, LANGUAGE_MODEL_HELD_OUT = 7, 2
QUERY_EVERY = 20
SHARDS = 24
DRAWN_PERCENT = 5


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document is held out; never null."""
    return F.coalesce(hash_remainder(F.col("doc_id"), folds) == fold, F.lit(False))


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents that are not held out."""
    documents = read(spark, tables, "documents").where(~in_fold(TOXICITY_FOLDS, TOXICITY_HELD_OUT))
    return toxicity.learn(documents, read(spark, tables, "labels"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is to be toxic, and its toxic passages."""
    model = toxicity_model(spark, tables)
    judged = read(spark, tables, "documents").select(
        "doc_id", in_fold(TOXICITY_FOLDS, TOXICITY_HELD_OUT).alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("t")
    )
    return judged.select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.passages"
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(read(spark, tables, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id in its group of near-duplicates."""
    return simhash.near_duplicates(read(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of personal data in each document, and of terms that reveal it."""
    found = privacy.sanitise(read(spark, tables, "documents").select("doc_id", "text"))
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k, _, _ in privacy.KINDS]
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = listed.format(f"filter(spans, s -> s.kind != '{privacy.TERM_KIND}')")
    return found.select("doc_id", *counts, F.sha2(F.expr(base), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of each document when sources are interleaved by target weights."""
    mixed = mixing.mix(read(spark, tables, "documents"))
    slot, position = mixed.columns[-2:]
    return mixed.select("doc_id", "source", F.col(slot).alias("slot"), F.col(position).alias("position"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document stands in benchmark items, and which items these are."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, read(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("overlap")).alias("contaminated"),
    )


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices in each document."""
    return licences.scan_licences(read(spark, tables, "documents").select("doc_id", "text")).select("doc_id", "licences")


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle with equal row counts."""
    documents = read(spark, tables, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.shard(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of each document under the corpus's own language model."""
    held_out = in_fold(LANGUAGE_MODEL_FOLDS, LANGUAGE_MODEL_HELD_OUT).alias("held_out")
    return language_model.score_texts(read(spark, tables, "documents").select("doc_id", held_out, "text"))


def aligned_tokenizers(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how usual their links are."""
    aligned = alignment.align_tokenizers(read(spark, tables, "documents").select("doc_id", "text"), hashed=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much each document resembles the benchmark, and the order of a weighted draw of the closest ones."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    weighed = resampling.weigh_documents(documents, read(spark, tables, "benchmark")).drop("text")
    return resampling.draw(weighed, DRAWN_PERCENT).select("doc_id", "n_features", "weight", "score", "rank")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document earlier ones hold already, and a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return repeats.remove_repeats(read(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads formatted turns back, sorted by conversation, holding one turn at a time."""
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    done, current = [], None

    def close() -> None:
        if current:
            conversation, turns, all_turns, characters, learned, size = current
            done.append((conversation, turns, all_turns.hexdigest(), characters, learned.hexdigest(), size))

    def batch_of(rows: list) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    for batch in batches:
        for conversation, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current[0] != conversation:
                close()
                current = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            data = formatted.encode()
            for role, text in chat.read_turns(data):
                current[1] += 1
                current[2].update(role + b"\n" + text + b"\n")
            learned = chat.unescape(data[start:end])
            current[3] += len(learned.decode())
            current[4].update(learned)
            current[5] += len(formatted)
        if done:
            yield batch_of(done)
            done.clear()
    close()
    yield batch_of(done)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What each conversation holds when its chat-formatted text is read back.

    Turns come in the order of ``turn``; of equal ones by role, then text.
    """
    formatted = chat.format_turns(conversations.select("conv_id", "turn", "role", "text"))
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(_digest, DIGESTS)
