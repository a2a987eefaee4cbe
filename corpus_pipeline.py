"""Preparing a training corpus: each stage reads the documents the one before it kept."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.decontamination import without_benchmarks
from scorewright.llm.order_minhash import keep_one_of_each_class
from scorewright.llm.passages import remove_repeated_passages
from scorewright.llm.quality_cnn import quality_scores
from scorewright.llm.queries import quality_model, table, token_digests
from scorewright.workspace import shared_root, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    scored = quality_scores(docs, quality_model(spark, sf_dir)).where("score >= 0.3")
    return scored.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return keep_one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 and more words that an earlier document has. Other texts stay
    as they are; documents of which nothing is left go."""
    cut = F.col("removed") > 0
    values = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"} | {"text": F.when(cut, F.col("kept")).otherwise(F.col("text"))}
    values["n_chars"] = F.when(cut, F.length("kept").cast("bigint")).otherwise(F.col("row.n_chars"))
    return remove_repeated_passages(docs).where("removed = 0 or removed < words").select(*(values[c].alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return without_benchmarks(docs, table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of them and of the text they decode to."""
    return token_digests(docs, keep_ids=True)


STAGES: list[tuple[str, Stage]] = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmarks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is written to the shared folder
    and read again; only the last one stays there."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-{uuid4().hex}"
    *first, (_, last) = STAGES
    with ExitStack() as results:
        for _, stage in first:
            docs = results.enter_context(stored(stage(spark, docs, sf_dir)))
        last(spark, docs, sf_dir).write.parquet(folder)
    return spark.read.parquet(folder)
