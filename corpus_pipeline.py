"""From raw documents to shuffled training shards, stage by stage.

Each stage takes (spark, docs, tables), works on all that the one before it
kept, and returns documents with unchanged columns; the last one adds each
document's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from roadpulse.sources.workspace import run_folder

# Target weight of each source; None: by its number of documents, see mixing.mix.
SOURCE_WEIGHTS = None


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a model of the labelled ones judges toxic go."""
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, tables))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a twentieth or more of their words in benchmark passages go."""
    return decontamination.without_contaminated(docs, queries.read(spark, tables, "benchmark"))


def interleave_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, in an order in which every stretch holds sources by their target weights."""
    return mixing.in_mixed_order(docs, SOURCE_WEIGHTS)


def assign_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Shard and slot of every document; each shard holds sources by their target weights throughout.

    Files keep no order that Spark could rely on, so the mixed order, which is repeatable, is worked out again.
    """
    mixed = mixing.mix(docs, SOURCE_WEIGHTS)
    slot, position = mixed.columns[-2:]
    return sharding.shard_in_order(mixed.drop(slot), position, queries.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", interleave_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written and read again."""
    folder = run_folder(spark, "corpus")
    docs = queries.read(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
