"""Scoring: apply a model to every row and keep the columns the result needs.

``score`` keeps every input row and column and appends one probability column
per class, named ``target_<label>_PREDICTION``, or for a model that predicts an
amount the one column ``target_PREDICTION``. Scoring is a projection: no row
is dropped, de-duplicated or reordered, and no shuffle is added, so the scored
table keeps the partitioning of its source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.coefficients import MissingFeatureError, quoted, resolve_features
from scorewright.functions.literals import literal_rows
from scorewright.operators.models import (
    DEFAULT_PATTERN,
    CoefficientModel,
    ModelStore,
    SavedModelStore,
    check_no_clash,
)

#: Score column of a model that predicts an amount.
AMOUNT = "target_PREDICTION"


def coefficient_stages(model: Transformer) -> list[CoefficientModel] | None:
    """The CoefficientModel stages of a model, or None if it is something else."""
    if isinstance(model, CoefficientModel):
        return [model]
    if isinstance(model, PipelineModel) and model.stages and all(isinstance(s, CoefficientModel) for s in model.stages):
        return list(model.stages)
    return None


def model_features(model: Transformer) -> list[str] | None:
    """Feature names a coefficient model reads (None when not known up front)."""
    stages = coefficient_stages(model)
    if stages is None:
        return None
    names: dict[str, None] = {}
    for s in stages:
        for f in s.features():
            names.setdefault(f, None)
    return list(names)


def output_columns(model: Transformer, pattern: str = DEFAULT_PATTERN) -> list[str]:
    """Names of the score columns the model appends."""
    stages = coefficient_stages(model)
    if stages is not None:
        return [c for s in stages for c in s.output_columns().values()]
    predictor = _predictor(model)
    if isinstance(predictor, RegressionModel):
        return [AMOUNT]
    return [pattern.format(label=str(i)) for i in range(int(predictor.numClasses))]


def _predictor(model: Transformer):
    """The stage of a fitted model that gives probabilities or an amount."""
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    for stage in reversed(stages):
        classifies = getattr(stage, "numClasses", None) is not None and hasattr(stage, "getProbabilityCol")
        if classifies or isinstance(stage, RegressionModel):
            return stage
    raise ValueError("model has no probability or amount as output")


def missing_features(model: Transformer, columns: Sequence[str]) -> list[str]:
    """Model features with no input column of the same name (ignoring case)."""
    features = model_features(model)
    if features is None:
        return []
    return [f for f, c in resolve_features(features, columns).items() if c is None]


def score(df: DataFrame, model: Transformer, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Every input row and column, plus one probability column per class, or the predicted amount."""
    stages = coefficient_stages(model)
    if stages is not None:
        missing = missing_features(model, df.columns)
        if missing:
            raise MissingFeatureError(missing)
        for stage in stages:
            df = stage.transform(df)
        return df
    outputs = output_columns(model, pattern)
    check_no_clash(df.columns, outputs)
    predictor = _predictor(model)
    if isinstance(predictor, RegressionModel):
        values = [quoted(predictor.getPredictionCol())]
    else:
        probability = vector_to_array(F.col(predictor.getProbabilityCol()))
        values = [probability[i] for i in range(len(outputs))]
    return model.transform(df).select(*[quoted(c) for c in df.columns], *[v.alias(o) for v, o in zip(values, outputs)])


def score_stored(df: DataFrame, store: ModelStore | str, project_id: str, model_id: str) -> DataFrame:
    """Score with the saved model named by project id and model id.

    ``store`` is a model store, or the root path of saved PipelineModel
    directories (``<root>/<project_id>/<model_id>``).
    """
    models = SavedModelStore(store) if isinstance(store, str) else store
    return score(df, models.load(project_id, model_id))


def select_scores(df: DataFrame, keys: Sequence[str], scores: Sequence[str]) -> DataFrame:
    """Exactly the key columns then the score columns, values unchanged."""
    wanted = list(keys) + list(scores)
    resolved = resolve_features(wanted, df.columns)
    missing = [c for c, r in resolved.items() if r is None]
    if missing:
        raise ValueError(f"scored table has no column(s): {', '.join(missing)}")
    return df.select(*[quoted(resolved[c]).alias(c) for c in wanted])


def feature_check(spark: SparkSession, terms: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each (project_id, model_id, term) of a term table, the source column it names.

    ``column_name`` is the column equal to the term ignoring case (null when
    none), ``present`` says whether there is one. Intercepts are not features.
    """
    by_lower: dict[str, str] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    # The schema of one table: its size is bounded by the column count.
    names = literal_rows(spark, list(by_lower.items()), "lower_name string, column_name string")
    model_terms = (
        terms.where(F.col("term") != F.lit("(intercept)"))
        .select("project_id", "model_id", "term")
        .distinct()
    )
    return (
        model_terms.join(F.broadcast(names), F.lower(F.col("term")) == F.col("lower_name"), "left")
        .select("project_id", "model_id", "term", "column_name", F.col("column_name").isNotNull().alias("present"))
    )
