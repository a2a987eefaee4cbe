"""Text jobs over tables without rows, and over documents without labels or languages."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from scorewright.llm import queries

JOBS = [
    queries.license_notices, queries.repeated_bytes, queries.document_shards, queries.benchmark_leaks, queries.languages, queries.token_ids,
    queries.text_quality, queries.rule_verdicts, queries.near_duplicates, queries.repeated_passages, corpus_pipeline.run]


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    """Folders of the text tables: one without rows, one with a few documents but no labels."""
    source, out = os.path.join(data_root, "sf0.001"), tmp_path_factory.mktemp("tables")
    for name in ("documents", "labels", "benchmark"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        rows.limit(0).write.parquet(f"{out}/empty/{name}.parquet")
        rows.limit(0 if name == "labels" else 30).write.parquet(f"{out}/unlabelled/{name}.parquet")
    return out


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_documents_give_no_rows(spark, tables, job):
    assert job(spark, f"{tables}/empty").count() == 0


def test_documents_without_labels_are_undecided(spark, tables):
    got = queries.text_quality(spark, f"{tables}/unlabelled").collect()
    assert len(got) == 30 and {(r["score"], r["predicted"]) for r in got} == {(0.5, 1)}


def test_unknown_languages(spark):
    from pyspark.sql import functions as F

    from scorewright.llm.language import fit_languages, identify

    docs = spark.createDataFrame([("some text", None), (None, "en")], "text string, lang string")
    got = identify(docs, fit_languages(docs, F.col("lang"), F.col("text"))).collect()
    assert [(r["language"], r["score"], r["accepted"]) for r in got] == [("und", 0.0, False)] * 2
