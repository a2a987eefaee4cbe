"""Connected components of links between documents, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.tables import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One star step over links (a, b) with b < a: each node's larger neighbours (or its
    smaller ones and itself) are linked to the smallest node it knows."""
    ways = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        ways = ways.union(links.select("b", "a"))
    least = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    met = ways.join(least, "u")
    out = met.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")) if larger else (
        met.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m")))
    return out.where("a != b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Columns a and b: the smallest node b of its component for every node a but the
    smallest ones themselves.

    links: columns a and b, of any one orderable type; an earlier result is good input
    too. Large and small star steps take turns until each component is one star; each
    round is written to the shared folder."""
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while True:
        now = written(_star(_star(now, larger=True), larger=False))
        if _settled(now):
            return now
