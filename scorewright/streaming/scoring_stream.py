"""Incremental scoring: score feature files as they land in a folder.

Scoring is a projection, so the batch plan applies unchanged to a streaming
DataFrame: each micro-batch reads only the new files, scores them and appends
key-and-score rows to the output -- CSV files with a header in every part file
(``start_csv_scoring``) or a catalog table (``start_table_scoring``).
Spark's file sink and the checkpoint make every input row land exactly once,
also when the query is stopped and restarted or an executor is lost.

Reading the output folder as a batch table returns exactly the committed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scorewright.operators.scoring import score, select_scores


def scored_stream(stream: DataFrame, model: Transformer, keys: Sequence[str], scores: Sequence[str]) -> DataFrame:
    """Keys and scores of a streaming feature table."""
    return select_scores(score(stream, model), keys, scores)


def start_csv_scoring(
    spark: SparkSession,
    source_path: str,
    source_schema: StructType | str,
    model: Transformer,
    output_path: str,
    checkpoint_path: str,
    keys: Sequence[str] = ("PASSENGERID",),
    scores: Sequence[str] = ("target_1_PREDICTION",),
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start scoring Parquet feature files under ``source_path`` into CSV files.

    ``available_now`` processes what is there and stops (a scheduled catch-up
    run); otherwise the query keeps running and looks for new files every
    ``interval``.
    """
    reader = spark.readStream.schema(source_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    result = scored_stream(reader.parquet(source_path), model, keys, scores)
    writer = (
        result.writeStream.format("csv")
        .option("header", True)
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_table_scoring(
    spark: SparkSession,
    source_path: str,
    source_schema: StructType | str,
    model: Transformer,
    table: str,
    checkpoint_path: str,
    keys: Sequence[str] = ("PASSENGERID",),
    scores: Sequence[str] = ("target_1_PREDICTION",),
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start scoring Parquet feature files under ``source_path`` into a catalog table."""
    result = scored_stream(spark.readStream.schema(source_schema).parquet(source_path), model, keys, scores)
    writer = result.writeStream.option("checkpointLocation", checkpoint_path).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.toTable(table)

