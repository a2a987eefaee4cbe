"""Looking at and reusing a result: previews, top rows and a scoped cache."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Materialize ``df`` once for several actions inside the block, then release it.

    Blocks lost with an executor are recomputed from the plan, so the cache is a
    speed-up, never the only copy.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Up to ``n`` rows of ``df``.

    Without an order this is a plain limit, which Spark answers by reading only
    as many partitions as it needs. With an order it is a top-n: each task keeps
    its own n best rows and one task merges them.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def top_rows(df: DataFrame, n: int, order_by: Sequence[Column], place: str = "place") -> DataFrame:
    """The first ``n`` rows in the given order, with their place 1..n first."""
    top = df.orderBy(*order_by).limit(n)
    # At most n rows remain, so numbering them in one task is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order_by)).alias(place), *top.columns)
