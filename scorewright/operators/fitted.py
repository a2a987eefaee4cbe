"""Fit MLlib models that the scoring job can serve: classifiers and models of an amount.

The fitted ``PipelineModel`` carries its own preprocessing, so the job needs
nothing but the saved model:

* numeric features are cast to double (unparsable text becomes null) and
  imputed with their training median, null and NaN alike;
* categorical features are indexed with null and unseen texts kept as their
  own category, then one-hot encoded (texts get a prefix, so an empty text is
  a category like any other);
* a logistic regression is trained on the assembled vector, or for an amount a
  regression tree.

No row is dropped at scoring time. Training uses every row with a known label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame

_PREFIX = "__sw_"


def model_pipeline(numeric: Sequence[str], categorical: Sequence[str], last: Estimator) -> Pipeline:
    """An unfitted pipeline: cast, impute, index, encode, assemble, then the given estimator."""
    as_double = [f"{_PREFIX}num_{c}" for c in numeric]
    as_text = [f"{_PREFIX}txt_{c}" for c in categorical]
    imputed = [f"{_PREFIX}imp_{c}" for c in numeric]
    indexed = [f"{_PREFIX}idx_{c}" for c in categorical]
    encoded = [f"{_PREFIX}ohe_{c}" for c in categorical]
    casts = ", ".join(
        [f"try_cast(`{c}` AS DOUBLE) AS `{o}`" for c, o in zip(numeric, as_double)]
        + [f"concat('v:', CAST(`{c}` AS STRING)) AS `{o}`" for c, o in zip(categorical, as_text)]
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"),
            Imputer(inputCols=as_double, outputCols=imputed, strategy="median"),
            StringIndexer(inputCols=as_text, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=imputed + encoded, outputCol=f"{_PREFIX}features"),
            last,
        ]
    )


def outcome_pipeline(
    numeric: Sequence[str],
    categorical: Sequence[str],
    label_col: str,
    max_iter: int = 100,
    reg_param: float = 0.0,
) -> Pipeline:
    """An unfitted pipeline that ends in a logistic regression."""
    return model_pipeline(
        numeric,
        categorical,
        LogisticRegression(
            featuresCol=f"{_PREFIX}features",
            labelCol=label_col,
            predictionCol=f"{_PREFIX}prediction",
            rawPredictionCol=f"{_PREFIX}raw",
            probabilityCol="probability",
            maxIter=max_iter,
            regParam=reg_param,
        ),
    )


def fit_classifier(
    labeled: DataFrame,
    label: Column,
    numeric: Sequence[str],
    categorical: Sequence[str],
    max_iter: int = 100,
) -> PipelineModel:
    """Fit on the rows where ``label`` (a 0/1 expression) is not null."""
    label_col = f"{_PREFIX}label"
    train = labeled.withColumn(label_col, label.cast("double")).where(f"`{label_col}` IS NOT NULL")
    return outcome_pipeline(numeric, categorical, label_col, max_iter).fit(train)


def fit_amount(rows: DataFrame, amount: Column, numeric: Sequence[str], categorical: Sequence[str], depth: int = 6) -> PipelineModel:
    """Fit a model of an amount on the rows where ``amount`` is a number (not null or NaN)."""
    label_col = f"{_PREFIX}label"
    train = rows.withColumn(label_col, amount.cast("double")).where(f"`{label_col}` IS NOT NULL AND NOT isnan(`{label_col}`)")
    tree = DecisionTreeRegressor(featuresCol=f"{_PREFIX}features", labelCol=label_col, predictionCol=f"{_PREFIX}prediction", maxDepth=depth, seed=1)
    return model_pipeline(numeric, categorical, tree).fit(train)
