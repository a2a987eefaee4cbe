"""Checks a scoring team runs on a result before or after replacing the old one.

* ``score_changes`` -- per key, how the new scores differ from the rows the
  destination held before (new keys, removed keys, changed or equal scores).
* ``calibration`` -- for rows with a known outcome, the mean predicted
  probability against the observed rate, per equal-width score bin.
* ``run_summary`` -- one row describing a result: rows, distinct and null
  keys, and the smallest, mean and largest score.
* ``fingerprints`` -- per table, its row count and an order-independent hash
  sum, to tell whether a table still holds exactly the same rows.
* ``files_read`` -- the files behind a table, to tell without reading its rows
  that they cannot have changed.

Both aggregate before they shuffle: each task first reduces its rows to one row
per key (or per bin), so a key that holds a large share of the rows still
arrives at the final aggregate as a handful of partial rows.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def score_changes(previous: DataFrame, current: DataFrame, key: str, score: str, tolerance: float = 0.0) -> DataFrame:
    """One row per key of either side (null keys form one key).

    Columns: key, previous_rows, current_rows, previous_mean, current_mean,
    delta (current_mean - previous_mean) and status: 'new', 'removed',
    'changed' (means differ by more than ``tolerance``) or 'unchanged'.

    Both sides go through one aggregation (no join): rows are tagged with
    their side, and each task sums its rows per key before the shuffle.
    """
    tagged = previous.select(F.col(key).alias(key), F.col(score).alias("_s"), F.lit(True).alias("_prev")).unionByName(
        current.select(F.col(key).alias(key), F.col(score).alias("_s"), F.lit(False).alias("_prev"))
    )
    exact = F.col("_s").try_cast("decimal(38,18)")  # sums of doubles would depend on the order of rows
    per_key = tagged.groupBy(key).agg(
        F.count(F.when(F.col("_prev"), F.lit(1))).alias("previous_rows"),
        F.count(F.when(~F.col("_prev"), F.lit(1))).alias("current_rows"),
        F.avg(F.when(F.col("_prev"), exact)).alias("previous_exact"),
        F.avg(F.when(~F.col("_prev"), exact)).alias("current_exact"),
    )
    delta = (F.col("current_exact") - F.col("previous_exact")).cast("double")
    status = (
        F.when(F.col("previous_rows") == 0, F.lit("new"))
        .when(F.col("current_rows") == 0, F.lit("removed"))
        .when(F.abs(delta) > F.lit(tolerance), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return per_key.select(
        key, "previous_rows", "current_rows", F.col("previous_exact").cast("double").alias("previous_mean"), F.col("current_exact").cast("double").alias("current_mean"), delta.alias("delta"), status.alias("status")
    )


def calibration(scored: DataFrame, score: str, outcome: Column, bins: int = 10) -> DataFrame:
    """Per score bin [i/bins, (i+1)/bins): rows, mean predicted, observed rate.

    Only rows where ``outcome`` (a 0/1 expression) is not null count; the top
    bin includes a probability of exactly 1.
    """
    labeled = scored.select(F.col(score).alias("p"), outcome.cast("double").alias("y")).where(
        F.col("y").isNotNull() & F.col("p").isNotNull()
    )
    bin_id = F.least(F.floor(F.col("p") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return labeled.groupBy(bin_id.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p").alias("mean_predicted"),
        F.avg("y").alias("observed_rate"),
    ).select(
        "bin",
        (F.col("bin") / F.lit(bins)).alias("lower"),
        ((F.col("bin") + 1) / F.lit(bins)).alias("upper"),
        "rows",
        "mean_predicted",
        "observed_rate",
    )


def run_summary(result: DataFrame, key: str, score: str) -> DataFrame:
    """Rows, distinct non-null keys, null keys and min / mean / max score of a result."""
    return result.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.col(key)).alias("distinct_keys"),
        F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("null_keys"),
        F.min(score).alias("min_score"),
        F.avg(score).alias("mean_score"),
        F.max(score).alias("max_score"),
    )


def fingerprints(frames: Mapping[str, DataFrame]) -> dict[str, tuple]:
    """Per named frame, (row count, sum of a 64-bit hash of each row), in one job.

    Equal multisets of rows give equal prints whatever their order or layout;
    each frame is reduced by partial aggregation, so no rows are moved.
    """
    if not frames:
        return {}
    prints = [
        df.agg(
            F.lit(name).alias("name"),
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h"),
        )
        for name, df in frames.items()
    ]
    combined = prints[0]
    for p in prints[1:]:
        combined = combined.unionByName(p)
    return {r["name"]: (r["n"], r["h"]) for r in combined.collect()}


def files_read(df: DataFrame) -> DataFrame | None:
    """Path, length and modification time of each file in the folders that ``df`` reads, as
    they are now; file contents are not read. None when the rows of ``df`` may come from
    anything else, such as a database, a subquery or a catalog's list of partitions."""
    plan = df._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    folders = set()
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() != "LogicalRelation" or leaf.relation().getClass().getSimpleName() != "HadoopFsRelation":
            return None
        files = leaf.relation().location()
        if files.getClass().getSimpleName() != "InMemoryFileIndex":
            return None
        folders |= {files.rootPaths().apply(k).toString() for k in range(files.rootPaths().size())}
    if not folders or not plan.subqueriesAll().isEmpty():
        return None
    literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", folder) for folder in sorted(folders)]  # else read as patterns
    return df.sparkSession.read.format("binaryFile").option("recursiveFileLookup", True).load(literal).select("path", "length", "modificationTime")
