"""Correcting scores against known outcomes without changing their order."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.coefficients import quoted
from scorewright.workspace import kept


def recalibrated(scored: DataFrame, score: str, outcome: Column, output: str = "calibrated_score", digits: int = 9) -> DataFrame:
    """Every row with ``output``: the rate of the outcome to expect at its score.

    Learned from the rows where ``outcome`` (a boolean) is not null by isotonic regression:
    of all functions that never fall as the score rises, the one closest to the outcomes in
    squared error. Scores count as equal when they agree to ``digits`` decimals. Between the
    learned scores the result follows a straight line, beyond them it stays level. Without
    a known outcome it is null.

    Rows are first reduced to one per score, so the fit sorts distinct scores only."""
    x = F.round(quoted(score), digits)
    rates = scored.where(outcome.isNotNull() & x.isNotNull()).groupBy(x.alias("_score")).agg(F.avg(outcome.cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("rows"))
    rates = kept(rates)
    if rates.isEmpty():
        return scored.withColumn(output, F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="_score", labelCol="rate", weightCol="rows", predictionCol=output).fit(rates)
    return curve.transform(scored.withColumn("_score", x)).drop("_score")
