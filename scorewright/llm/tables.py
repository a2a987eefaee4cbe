"""Intermediate results as compressed tables in the shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from scorewright.workspace import shared_root


def written(frame: DataFrame) -> DataFrame:
    """Write a result once and read it back: it survives lost executors, cuts the plan
    behind it, and takes less space than a checkpoint, which is not compressed."""
    path = f"{shared_root(frame.sparkSession)}/step-{uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
