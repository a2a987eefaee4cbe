"""Operators over DataFrames: models and stores, scoring and its reasons, judging models and inputs,
previews and caching, sinks, published tables and counts."""

from scorewright.operators.drift import feature_drift
from scorewright.operators.evaluation import evaluate_versions, ranking_quality, score_as_of
from scorewright.operators.fitted import fit_amount, fit_classifier
from scorewright.operators.models import (
    CoefficientModel,
    ModelNotFoundError,
    OutputClashError,
    SavedModelStore,
    TermTableStore,
)
from scorewright.operators.monitoring import calibration, fingerprints, run_summary, score_changes
from scorewright.operators.publishing import publish, update_published, versions
from scorewright.operators.reasons import score_reasons
from scorewright.operators.recalibration import recalibrated
from scorewright.operators.results import cached, preview, top_rows
from scorewright.operators.scoring import feature_check, score, score_stored, select_scores

__all__ = [
    "CoefficientModel",
    "ModelNotFoundError",
    "OutputClashError",
    "SavedModelStore",
    "TermTableStore",
    "cached",
    "calibration",
    "evaluate_versions",
    "feature_check",
    "feature_drift",
    "fingerprints",
    "fit_amount",
    "fit_classifier",
    "preview",
    "publish",
    "ranking_quality",
    "recalibrated",
    "run_summary",
    "score",
    "score_as_of",
    "score_changes",
    "score_reasons",
    "score_stored",
    "select_scores",
    "top_rows",
    "update_published",
    "versions",
]
