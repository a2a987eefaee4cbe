"""Judging saved model versions: how well they rank known outcomes, and which one was in
service when a row arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.literals import literal_rows
from scorewright.operators.models import ModelVersion
from scorewright.operators.running import in_parts, running_totals
from scorewright.operators.scoring import missing_features
from scorewright.workspace import kept


def usable(versions: Sequence[ModelVersion], columns: Sequence[str]) -> list[ModelVersion]:
    """The versions whose features are all among the columns."""
    return [v for v in versions if not missing_features(v.model, columns)]


def ranking_quality(scored: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """Per group: rows, auc and brier_score of the scores against a boolean label.

    The area under the ROC curve is exact: over all pairs of a true and a false row, the
    share in which the true one has the higher score, ties counting half. It is null when
    either kind is missing. Rows are first reduced to one per group and distinct score. These
    are ranked within parts of neighbouring scores; the totals of the parts rank the parts."""
    true = F.count_if(F.col(label))
    tallies = kept(scored.groupBy(*groups, F.col(score).alias("_s")).agg(true.alias("pos"), (F.count(F.lit(1)) - true).alias("neg")))
    wide = lambda c: c.cast("decimal(19,0)")  # pairs outgrow a bigint
    wins = lambda below: wide(F.col("pos")) * wide(below)  # twice the pairs won, as ties count half
    lower = F.sum("neg").over(Window.partitionBy(*groups, "_part").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1))
    squares = F.col("pos") * F.pow(1 - F.col("_s"), F.lit(2)) + F.col("neg") * F.pow(F.col("_s"), F.lit(2))
    within = in_parts(tallies, "_s", "_part").withColumn("_lower", F.coalesce(lower, F.lit(0)))
    parts = within.groupBy(*groups, "_part").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum(wins(2 * F.col("_lower") + F.col("neg"))).alias("wins"), F.sum(squares).alias("squares"))
    ranked = running_totals(kept(parts), groups, "_part", ["neg"])
    won = F.sum(F.col("wins") + wins(2 * F.col("neg_before")))
    pairs = 2 * F.sum("pos").cast("double") * F.sum("neg").cast("double")
    count = F.sum(F.col("pos") + F.col("neg"))
    return ranked.groupBy(*groups).agg(count.alias("rows"), F.when(pairs > 0, won.cast("double") / pairs).alias("auc"), (F.sum("squares") / count).alias("brier_score"))


def evaluate_versions(rows: DataFrame, outcome: Column, versions: Sequence[ModelVersion], label: str = "1") -> DataFrame:
    """Every version of a model on the same rows: those where ``outcome`` (a boolean) is not null.

    Returns one row per version: model_id, can_score (false when a feature is missing from
    the rows; the other columns are then null), labelled_rows, auc and brier_score (see
    ``ranking_quality``; both null without labelled rows). All versions score in one scan."""
    able = usable(versions, rows.columns)
    listed = literal_rows(rows.sparkSession, [(v.model_id, v in able) for v in versions], "model_id string, can_score boolean")
    if not able:
        return listed.select("*", *(F.lit(None).cast(t).alias(c) for c, t in (("labelled_rows", "bigint"), ("auc", "double"), ("brier_score", "double"))))
    scores = F.explode(F.array(*(F.struct(F.lit(v.model_id).alias("model_id"), v.model.class_scores(rows.columns)[label].alias("score")) for v in able)))
    scored = rows.where(outcome.isNotNull()).select(outcome.alias("label"), scores.alias("s")).select("label", "s.*")
    found = ranking_quality(scored, ["model_id"], "score", "label")
    count = F.when(F.col("can_score"), F.coalesce("rows", F.lit(0)))
    return listed.join(found, "model_id", "left").select("model_id", "can_score", count.alias("labelled_rows"), "auc", "brier_score")


def score_as_of(rows: DataFrame, moment: str, versions: Sequence[ModelVersion], output: str, label: str = "1") -> DataFrame:
    """Each row with the score it had at its ``moment``: columns model_id and ``output`` are added.

    The version in service is the last one saved at or before the moment; of several saved
    together, the one whose id sorts last. Versions that read a missing feature never were
    in service. Rows from before the first version, or without a moment, get nulls. Versions
    are few, so choosing one is part of the projection: no join and no shuffle."""
    model_id, score = F.lit(None).cast("string"), F.lit(None).cast("double")
    for v in sorted(usable(versions, rows.columns), key=lambda v: (v.saved_at, v.model_id)):
        serving = F.col(moment) >= F.lit(v.saved_at).cast(rows.schema[moment].dataType)
        model_id = F.when(serving, F.lit(v.model_id)).otherwise(model_id)
        score = F.when(serving, v.model.class_scores(rows.columns)[label]).otherwise(score)
    return rows.select("*", model_id.alias("model_id"), score.alias(output))
