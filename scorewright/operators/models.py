"""Models and model stores.

A model is any ``pyspark.ml.Transformer``. Two kinds are scored:

* ``CoefficientModel`` -- a linear-logistic (or softmax) model given by its
  terms. It compiles to Column expressions, so scoring stays in the JVM, and it
  saves and loads like any MLlib stage (alone or inside a ``PipelineModel``).
* a fitted MLlib classifier or ``PipelineModel`` with a ``probability`` column.

A store finds a model by project id and model id:

* ``TermTableStore`` -- a table of terms, one row per term (``project_id``,
  ``model_id``, ``class_label``, ``term``, ``level``, ``weight``,
  ``fill_value``); a model is all rows of one (project_id, model_id).
* ``SavedModelStore`` -- saved ``PipelineModel`` directories at
  ``<root>/<project_id>/<model_id>``.

Either way the model is read once per run, on the driver, like any model file;
an unknown id raises ``ModelNotFoundError`` before any data is scored.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.coefficients import (
    Term,
    class_labels,
    feature_names,
    linear_sums,
    output_column,
    probabilities,
)

DEFAULT_PATTERN = "target_{label}_PREDICTION"


class ModelNotFoundError(LookupError):
    """No model under the given project id and model id."""


class OutputClashError(ValueError):
    """The input already has a column named like a score column."""


class CoefficientModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Linear-logistic / softmax classifier given by its coefficient terms."""

    terms = Param(Params._dummy(), "terms", "model terms as a JSON list", typeConverter=TypeConverters.toString)
    outputPattern = Param(
        Params._dummy(),
        "outputPattern",
        "score column name, with {label} for the class label",
        typeConverter=TypeConverters.toString,
    )

    @keyword_only
    def __init__(self, terms: str | None = None, outputPattern: str = DEFAULT_PATTERN):
        super().__init__()
        self._setDefault(outputPattern=DEFAULT_PATTERN, terms="[]")
        self._set(**self._input_kwargs)

    @classmethod
    def from_terms(cls, terms: list[Term], output_pattern: str = DEFAULT_PATTERN) -> CoefficientModel:
        if not terms:
            raise ValueError("a coefficient model needs at least one term")
        payload = json.dumps([t.__dict__ for t in terms])
        return cls(terms=payload, outputPattern=output_pattern)

    def get_terms(self) -> list[Term]:
        return [Term(**d) for d in json.loads(self.getOrDefault(self.terms))]

    def labels(self) -> list[str]:
        return class_labels(self.get_terms())

    def features(self) -> list[str]:
        return feature_names(self.get_terms())

    def output_columns(self) -> dict[str, str]:
        pattern = self.getOrDefault(self.outputPattern)
        return {label: output_column(label, pattern) for label in self.labels()}

    def class_scores(self, columns: Sequence[str]) -> dict[str, Column]:
        """The probability of each class as an expression over the given input columns."""
        return probabilities(linear_sums(self.get_terms(), columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = self.output_columns()
        check_no_clash(dataset.columns, outputs.values())
        return dataset.withColumns({outputs[label]: p for label, p in self.class_scores(dataset.columns).items()})


def check_no_clash(columns, outputs) -> None:
    """Raise OutputClashError when an input column is named like an output (any case)."""
    existing = {c.lower() for c in columns}
    clash = [o for o in outputs if o.lower() in existing]
    if clash:
        raise OutputClashError(f"input already has score column(s): {', '.join(clash)}")


class ModelStore(Protocol):
    def load(self, project_id: str, model_id: str) -> Transformer: ...


@dataclass(frozen=True)
class ModelVersion:
    """One saved version of a coefficient model."""

    saved_at: datetime
    model_id: str
    model: CoefficientModel


class TermTableStore:
    """Coefficient models held as a table of terms."""

    def __init__(self, terms: DataFrame, output_pattern: str = DEFAULT_PATTERN):
        self.terms_table = terms
        self.output_pattern = output_pattern

    def load(self, project_id: str, model_id: str) -> CoefficientModel:
        rows = (
            self.terms_table.where((F.col("project_id") == F.lit(project_id)) & (F.col("model_id") == F.lit(model_id)))
            .select("class_label", "term", "level", "weight", "fill_value")
            .collect()
        )
        if not rows:
            raise ModelNotFoundError(f"no model {project_id}/{model_id}")
        # A term stored twice (same class, term and level) is a copy and counts once.
        unique = {(str(r["class_label"]), r["term"], r["level"]): r for r in rows}
        terms = [
            Term(
                class_label=label,
                term=term,
                level=level,
                weight=float(r["weight"]),
                fill_value=None if r["fill_value"] is None else float(r["fill_value"]),
            )
            for (label, term, level), r in unique.items()
        ]
        return CoefficientModel.from_terms(terms, self.output_pattern)


    def versions(self, project_id: str) -> list[ModelVersion]:
        """All versions of a project, in the order in which they were saved (those saved
        at the same moment by model id)."""
        saved = self.terms_table.where(F.col("project_id") == F.lit(project_id)).groupBy("model_id").agg(F.max("created_at").alias("saved_at")).collect()
        return sorted((ModelVersion(r["saved_at"], r["model_id"], self.load(project_id, r["model_id"])) for r in saved), key=lambda v: (v.saved_at, v.model_id))


class SavedModelStore:
    """Saved ``PipelineModel`` directories at ``<root>/<project_id>/<model_id>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, project_id: str, model_id: str) -> str:
        for part in (project_id, model_id):
            if not part or "/" in part or part in (".", ".."):
                raise ModelNotFoundError(f"invalid model id part {part!r}")
        return f"{self.root}/{project_id}/{model_id}"

    def save(self, model: Transformer, project_id: str, model_id: str) -> str:
        """Save a model (wrapped in a PipelineModel) and return its path.

        A saved version is never replaced: saving onto an existing id fails.
        """
        path = self.path(project_id, model_id)
        wrapped = model if isinstance(model, PipelineModel) else PipelineModel([model])
        wrapped.write().save(path)
        return path

    def load(self, project_id: str, model_id: str) -> PipelineModel:
        path = self.path(project_id, model_id)
        try:
            return PipelineModel.load(path)
        except Exception as exc:
            raise ModelNotFoundError(f"no saved model {project_id}/{model_id} at {path}") from exc
