"""Documents with extra columns named like those that the operators use themselves (made-up rows)."""

import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadpulse.llm import queries

EXTRA = ["part", "places", "overlap", "source_key", "position", "slot", "text_key", "spans", "bucket", "score", "toxicity", "cell"]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="names-")
    rows = [(i, f"text number {i} has words of its own like w{i} and v{i * 7}", "en", "ab"[i % 2], 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.lit("x") for c in EXTRA}).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("i1", "text number 3 has words of its own like w3 and v21")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("job", ["toxic_documents", "duplicate_groups", "personal_data", "mixed_documents", "benchmark_overlap",
                                 "document_licences", "sharded_documents", "text_likelihoods", "resampled_documents", "documents_without_repeats"])
def test_jobs_return_every_document(spark, tables, job):
    assert getattr(queries, job)(spark, tables).count() == 40


def test_pipeline_runs(spark, tables):
    assert corpus_pipeline.run(spark, tables).count() > 0
