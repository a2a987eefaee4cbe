"""Preparing features: repairing known faults, and adding what was known at the time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.coefficients import quoted, resolved_features
from scorewright.operators.models import CoefficientModel
from scorewright.operators.running import running_totals


def plain(text: Column) -> Column:
    """A text as compared without regard to case and outer spaces."""
    return F.lower(F.trim(text))


def repaired(rows: DataFrame, model: CoefficientModel, ranges: Mapping[str, tuple[float, float]], synonyms: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """The same rows with features that the model understands.

    Texts that differ from one of the model's levels in case or outer spaces only, or that
    ``synonyms`` (column -> plain text -> level) names, become that level. Numbers outside
    ``ranges`` (column -> smallest, largest) become null. All other values stay."""
    columns = resolved_features(model.get_terms(), rows.columns)
    spellings: dict[str, dict[str, str]] = {column: dict(known) for column, known in synonyms.items()}
    for term in model.get_terms():
        if term.is_category:
            spellings.setdefault(columns[term.term], {})[term.level.strip(" ").lower()] = term.level
    values = {}
    for column, levels in spellings.items():
        value = quoted(column)
        for known, level in levels.items():
            value = F.when(plain(quoted(column).cast("string")) == known, F.lit(level)).otherwise(value)
        values[column] = value
    values |= {column: F.when(quoted(column).between(low, high), quoted(column)) for column, (low, high) in ranges.items()}
    return rows.withColumns(values)


def known_outcomes(rows: DataFrame, group: Column, moment: str, known_from: Column, outcome: Column, names: tuple[str, str]) -> DataFrame:
    """Each row with the record of its group as known at its ``moment``: how many outcomes
    (first name) and the share of true ones (second name, null when there are none).

    A row's outcome counts for all rows of the group with a moment after ``known_from``; rows
    with a null outcome count for none. Rows of the null group have no record. Moments are
    dates or timestamps. Outcomes are first summed up per group and day, for what was known
    when a day began. Then each row meets only the outcomes of its own group and day: whole
    rows move once, and a group with most of the rows is spread over as many tasks as it has days."""
    marked, at, none = rows.withColumn("_group", group), F.col(f"`{moment}`"), F.lit(0).cast("bigint")
    learnt = F.struct(known_from.alias("_at"), F.coalesce(outcome, F.lit(False)).cast("bigint").alias("_true"), outcome.isNotNull().cast("bigint").alias("_n"))
    asked = F.struct(at.alias("_at"), none.alias("_true"), none.alias("_n"))
    events = lambda *kinds: marked.where("_group is not null").select("_group", F.inline(F.array(*kinds))).where("_at is not null")
    sums = [F.sum("_true").alias("_true"), F.sum("_n").alias("_n")]
    days = events(learnt, asked).groupBy("_group", F.to_date("_at").alias("_day")).agg(*sums)
    earlier = running_totals(days, ["_group"], "_day", ["_true", "_n"]).drop("_true", "_n")
    outcomes = events(learnt).where("_n > 0").groupBy("_group", "_at").agg(*sums)
    # Outcomes join the rows by time. At equal moments they come after the rows, which do not know them yet.
    outcomes = outcomes.select("_group", F.col("_at").cast(rows.schema[moment].dataType).alias(moment), "_true", "_n", F.lit(True).alias("_learnt"))
    both = marked.withColumns({"_true": none, "_n": none, "_learnt": F.lit(False)}).unionByName(outcomes, allowMissingColumns=True).withColumn("_day", F.to_date(at))
    so_far = Window.partitionBy("_group", "_day").orderBy(at, "_learnt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumns({c: F.sum(c).over(so_far) for c in ("_true", "_n")}).where("not _learnt").join(earlier, ["_group", "_day"], "left")
    true, count = (F.col(c) + F.coalesce(f"{c}_before", none) for c in ("_true", "_n"))
    return found.select(*(f"`{c}`" for c in rows.columns), count.alias(names[0]), F.when(count > 0, true / count).alias(names[1]))
