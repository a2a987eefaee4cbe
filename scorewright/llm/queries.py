"""The text operators applied to a folder of Parquet tables, one function per job.

Each function reads its whole tables and returns one row per document; texts and spans
are reduced to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.bpe import encode
from scorewright.llm.decontamination import benchmark_hits
from scorewright.llm.language import fit_languages, identify
from scorewright.llm.licenses import license_scan
from scorewright.llm.order_minhash import near_duplicate_classes
from scorewright.llm.passages import remove_repeated_passages
from scorewright.llm.quality_cnn import ByteNetwork, fit_quality, quality_scores
from scorewright.llm.quality_rules import quality_rules
from scorewright.llm.repeats import LAST
from scorewright.llm.sharding import curve_shards, leading_number
from scorewright.llm.suffixes import remove_repeated_bytes


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence names and notices in each document."""
    found = license_scan(table(spark, sf_dir, "documents").select("doc_id", "text"))
    names = F.filter("found", lambda x: x["name"])
    starts = F.transform(names, lambda x: x["start"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    return found.select(
        F.col("id").alias("doc_id"), F.col("words").alias("n_words"), F.size(names).cast("bigint").alias("n_base"), F.array_min(starts).cast("bigint").alias("first_word"),
        F.array_max(starts).cast("bigint").alias("last_word"), joined(names).alias("base_labels"), joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)).alias("score"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document under 100-byte strings that start earlier, and what is left."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    out = remove_repeated_bytes(documents, 100)
    return out.select(
        "row.doc_id", (F.octet_length("kept") + F.col("removed")).cast("bigint").alias("n_bytes"), F.col("removed").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards along a Hilbert curve over size, source and language."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, sf_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source")
    placed = curve_shards(documents, {"size": F.col("size"), "source": leading_number(F.col("source")), "lang": leading_number(F.col("lang"))}, 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document under ten-word windows of benchmark items."""
    found = benchmark_hits(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"), 10)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        F.col("id").alias("doc_id"), F.col("words").alias("n_words"), hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def fold(folds: int) -> F.Column:
    """Fold of a document, from its id alone."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three of four folds."""
    documents = table(spark, sf_dir, "documents")
    model = fit_languages(documents.where(fold(4) != 2), F.col("lang"), F.col("text"))
    found = identify(documents.select("doc_id", (fold(4) == 2).alias("held_out"), "text"), model)
    return found.select("row.*", F.col("language").alias("lang_pred"), "score", "accepted")


def quality_model(spark: SparkSession, sf_dir: str) -> ByteNetwork:
    """The quality network, learned from four of five folds."""
    documents, labels = table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "labels")
    return fit_quality(documents, labels.where(fold(5) != 0))


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is good text."""
    documents = table(spark, sf_dir, "documents").select("doc_id", (fold(5) == 0).alias("held_out"), "text")
    scored = quality_scores(documents, quality_model(spark, sf_dir))
    return scored.select("row.*", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def vocabulary(folder: str | None = None) -> bytes:
    """The multilingual rank file of a folder of tokenizers, by default that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Token count of each document, digests of its ids and of what they decode to, and the ids if wanted."""
    coded = encode(docs.select("doc_id", "text"), vocabulary())
    return coded.select(
        "row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *["ids"][: int(keep_ids)])


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as byte-level BPE tokens and back."""
    return token_digests(table(spark, sf_dir, "documents"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality_rules(table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, named by its smallest doc_id."""
    found = near_duplicate_classes(table(spark, sf_dir, "documents").select("doc_id", "text"), 0.8)
    return found.select(F.nullif("doc", F.lit(LAST)).alias("doc_id"), F.nullif("class_id", F.lit(LAST)).alias("class_id"), F.col("first").alias("is_kept"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document under 50-word passages that an earlier document has, and what is left."""
    out = remove_repeated_passages(table(spark, sf_dir, "documents").select("doc_id", "text"), 50)
    return out.select("row.doc_id", F.col("words").alias("n_words"), F.col("removed").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
