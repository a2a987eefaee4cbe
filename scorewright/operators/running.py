"""Running totals over a table of any size, without gathering a group in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.workspace import kept


def in_parts(rows: DataFrame, order: str, part: str) -> DataFrame:
    """The same rows with a number ``part`` that never falls as the double ``order`` rises, in
    Spark's order: nulls first, NaN last. Parts hold about equally many rows, and there are as
    many as the session has shuffle partitions, but equal values stay together."""
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx(order, [i / count for i in range(1, count)] or [0.5], 10 * count)).first()[0]
    splits = [-math.inf, *sorted({0.0, *filter(math.isfinite, cuts or [])}), math.inf]
    found = Bucketizer(splits=splits, inputCol=order, outputCol=part, handleInvalid="keep").transform(rows)
    return found.withColumn(part, F.when(F.col(order).isNotNull(), F.col(part).cast("int")).otherwise(-1))


def running_totals(rows: DataFrame, groups: Sequence[str], order: str, sums: Sequence[str]) -> DataFrame:
    """Each row with ``<sum>_before`` for each of ``sums``: the total over the rows of its group
    that come earlier in ``order``.

    ``order`` is unique within a group; groups are not null. Rows are sorted into ranges of
    (groups, order), one a task. Each range is summed up within itself; what lies before it
    comes from the ranges' totals, of which there are no more than ranges and groups."""
    ranges = kept(rows.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    across = earlier.partitionBy(*groups).orderBy("_range")
    totals = ranges.groupBy(*groups, "_range").agg(*(F.sum(s).alias(s) for s in sums))
    offsets = totals.select(*groups, "_range", *(total(s, across).alias(f"_{s}") for s in sums))
    within = earlier.partitionBy(*groups, "_range").orderBy(order)
    return ranges.join(offsets, [*groups, "_range"]).select(*rows.columns, *((total(s, within) + F.col(f"_{s}")).alias(f"{s}_before") for s in sums))
