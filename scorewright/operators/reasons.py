"""Reasons for a score: the features that moved it most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.coefficients import feature_parts
from scorewright.operators.models import CoefficientModel
from scorewright.operators.scoring import score


def score_reasons(rows: DataFrame, model: CoefficientModel, label: str = "1", top: int = 3) -> DataFrame:
    """Every row scored, with the ``top`` features that moved its score most.

    A feature's part in a row is what all its terms add to the model's sum there; its effect
    is that part less the part's mean over all rows, so effects of a feature average 0. The
    columns reason_1, effect_1, reason_2... hold the features with the largest absolute
    effects and these effects; a positive one raises the score. Effects that agree to twelve
    decimals tie, and ties go by name. A model with fewer features leaves the last reasons
    null. One pass takes the means, a second scores: neither shuffles rows."""
    parts = feature_parts(model.get_terms(), rows.columns, label)
    means = rows.agg(*(F.avg(p).alias(str(i)) for i, p in enumerate(parts.values())), F.lit(0)).first()
    effects = [(name, part - F.lit(means[i] or 0.0)) for i, (name, part) in enumerate(parts.items())]
    ranked = F.array_sort(F.array(*(F.struct((-F.round(F.abs(e), 12)).alias("size"), F.lit(name).alias("name"), e.alias("effect")) for name, e in effects)))
    reasons = score(rows, model).withColumn("_ranked", ranked)
    columns = [F.get("_ranked", F.lit(i))[field].alias(f"{column}_{i + 1}") for i in range(top) for column, field in (("reason", "name"), ("effect", "effect"))]
    return reasons.select("*", *columns).drop("_ranked")
