"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

import os
from glob import glob

import corpus_pipeline
from scorewright.workspace import shared_root


def test_only_the_last_result_stays(spark, data_root):
    root = shared_root(spark).removeprefix("file:")
    results = lambda: set(glob(f"{root}/scorewright/result-*"))
    before, source = results(), os.path.join(data_root, "sf0.001")
    out = corpus_pipeline.run(spark, source)
    documents = {r["doc_id"] for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id").collect()}
    kept = [r["doc_id"] for r in out.select("doc_id").collect()]
    assert os.path.isdir(f"{root}/scorewright") and results() == before
    assert 0 < len(kept) == len(set(kept)) and set(kept) < documents
