"""Laying documents out along a Hilbert curve, so that files can be skipped by several columns.

Each of several metadata columns is cut into ranges of about equal counts. A document's
cell in that grid has a place on the Hilbert curve, whose neighbours are close in every
column; runs of the curve become shards, each with narrow ranges of all columns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from scorewright.workspace import shared_root

BITS = 4


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each column of ``axes`` (dimensions x points), whose
    coordinates have ``bits`` bits: Skilling's transform, all points at once."""
    x = axes.astype(np.int64).copy()
    n = len(x)
    for b in range(bits - 1, 0, -1):
        q, below = 1 << b, (1 << b) - 1
        for i in range(n):
            turn = (x[i] & q) != 0
            swap = np.where(turn, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turn, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << b), (1 << b) - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            out = (out << 1) | ((x[i] >> b) & 1)
    return out


@F.pandas_udf(LongType())
def curve_place(cells: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.stack(cells.to_numpy()).T, BITS)) if len(cells) else pd.Series([], dtype="int64")


def leading_number(text: Column) -> Column:
    """A number that orders strings by their first six bytes and their length."""
    start = F.rpad(F.substring(F.hex(F.encode(text, "UTF-8")), 1, 12), 12, "0")
    return F.conv(start, 16, 10).cast("double") * 64 + F.least(F.length(text), F.lit(63))


def curve_shards(docs: DataFrame, columns: dict[str, Column], shards: int = 8) -> DataFrame:
    """Put rows into ``shards`` runs of the Hilbert curve over ``columns`` (numbers; nulls
    count as the smallest), whose row counts differ by one at most.

    Returns docs with ``curve`` (place on the curve), ``shard`` and ``slot`` (place in the
    shard, from 0). Rows in the same cell are ordered by all their columns, so equal rows
    stand side by side. Numbering takes no global sort in one task: rows are range
    partitioned, written to the shared folder once, and numbered by each partition's offset."""
    shared_root(docs.sparkSession)
    names = list(docs.columns)
    values = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), *(F.coalesce(c.cast("double"), F.lit(float("-inf"))).alias(k) for k, c in columns.items()))
    cuts = values.agg(*(F.percentile_approx(k, [i / 2**BITS for i in range(1, 2**BITS)], 1000).alias(k) for k in columns)).first()
    cells = F.array(*(sum(((F.col(k) > F.lit(c)).cast("int") for c in sorted(set(cuts[k] or []))), F.lit(0)) for k in columns))
    placed = values.select("row", curve_place(cells).alias("curve"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each row number is (partition << 33) + place in the partition.
    placed = placed.repartitionByRange(parts, "curve", "row").sortWithinPartitions("curve", "row").withColumn("number", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("number", 33)
    sizes = {r.part: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}  # one row per partition
    before = np.cumsum([0, *(sizes.get(p, 0) for p in range(max(sizes, default=-1) + 1))]).tolist()
    total = before[-1]
    place = F.get(F.lit(before).cast("array<bigint>"), part.cast("int")) + F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
    starts = [-(-total * s // shards) for s in range(shards)]
    shard = sum(((F.col("place") >= s).cast("int") for s in starts[1:]), F.lit(0))
    return placed.select("row", "curve", place.alias("place")).withColumn("shard", shard).select(
        *(F.col(f"row.`{c}`") for c in names), "curve", "shard", (F.col("place") - F.get(F.lit(starts).cast("array<bigint>"), F.col("shard"))).alias("slot"))
