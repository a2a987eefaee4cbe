"""Column expressions for coefficient (linear-logistic) classification models.

A coefficient model is a list of terms, each belonging to one class label:

* ``(intercept)`` adds its weight;
* a numeric term (no level) adds ``weight * value``, where the value is the
  feature column cast to double, or the term's fill value when the feature is
  null or NaN (0 when the term has no fill value);
* a category term (with a level) adds its weight when the feature's text equals
  the level exactly (case and spaces count), else 0; nulls never match.

With one class label ``L`` the class probability is ``1 / (1 + exp(-sum_L))``.
With several labels each probability is the softmax
``exp(sum_L) / sum_k exp(sum_k)``; it is computed after subtracting the largest
sum, which leaves the value unchanged but keeps ``exp`` from overflowing.

Everything here builds plain Column expressions, so scoring runs inside
whole-stage code generation with no shuffle and no Python worker.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class Term:
    """One row of a coefficient model."""

    class_label: str
    term: str
    level: str | None
    weight: float
    fill_value: float | None = None

    @property
    def is_intercept(self) -> bool:
        return self.term == INTERCEPT

    @property
    def is_category(self) -> bool:
        return not self.is_intercept and self.level is not None


def output_column(label: str, pattern: str = "target_{label}_PREDICTION") -> str:
    """Name of the probability column of one class label."""
    return pattern.format(label=label)


def class_labels(terms: Iterable[Term]) -> list[str]:
    """Class labels in order of first appearance."""
    seen: dict[str, None] = {}
    for t in terms:
        seen.setdefault(t.class_label, None)
    return list(seen)


def feature_names(terms: Iterable[Term]) -> list[str]:
    """Distinct feature spellings the model reads, in order of first appearance."""
    seen: dict[str, None] = {}
    for t in terms:
        if not t.is_intercept:
            seen.setdefault(t.term, None)
    return list(seen)


def resolve_features(features: Sequence[str], columns: Sequence[str]) -> dict[str, str | None]:
    """Map each feature spelling to the input column it names, ignoring case.

    An exact match wins; otherwise the single column equal ignoring case.
    Features that match nothing map to None.
    """
    by_lower: dict[str, list[str]] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), []).append(c)
    resolved: dict[str, str | None] = {}
    for f in features:
        if f in columns:
            resolved[f] = f
            continue
        candidates = by_lower.get(f.lower(), [])
        if len(candidates) > 1:
            raise ValueError(f"feature {f!r} matches several columns: {candidates}")
        resolved[f] = candidates[0] if candidates else None
    return resolved


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col(f"`{name.replace('`', '``')}`")


def _numeric_value(column: str, fill: float | None) -> Column:
    value = quoted(column).try_cast("double")
    filler = F.lit(float(fill) if fill is not None else 0.0)
    return F.coalesce(F.nanvl(value, filler), filler)


def _category_weight(column: str, levels: Mapping[str, float]) -> Column:
    text = quoted(column).cast("string")
    if len(levels) == 1:
        ((level, weight),) = levels.items()
        return F.when(text == F.lit(level), F.lit(weight)).otherwise(F.lit(0.0))
    # Many levels of one feature: a hash table with as many buckets as levels, since
    # Spark searches a map entry by entry. A missing level or a null text adds 0.
    buckets: list[dict[str, float]] = [{} for _ in levels]
    for level, weight in levels.items():
        buckets[zlib.crc32(level.encode()) % len(levels)][level] = weight
    lookup = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,double>>")
    bucket = F.get(lookup, (F.crc32(text) % len(levels)).cast("int"))
    return F.coalesce(F.try_element_at(bucket, text), F.lit(0.0))


def resolved_features(terms: Sequence[Term], columns: Sequence[str]) -> dict[str, str]:
    """The input column of every feature the terms name, or MissingFeatureError."""
    resolved = resolve_features(feature_names(terms), columns)
    missing = [f for f, c in resolved.items() if c is None]
    if missing:
        raise MissingFeatureError(missing)
    return resolved


def class_parts(terms: Sequence[Term], label: str, resolved: Mapping[str, str]) -> list[tuple[str, Column]]:
    """What the terms of one class add to its sum, each with its input column: numeric
    terms one by one, then all levels of a column together."""
    parts: list[tuple[str, Column]] = []
    levels_by_column: dict[str, dict[str, float]] = {}
    for t in terms:
        if t.class_label != label or t.is_intercept:
            continue
        column = resolved[t.term]
        if t.is_category:
            levels = levels_by_column.setdefault(column, {})
            levels[t.level] = levels.get(t.level, 0.0) + t.weight
        else:
            parts.append((column, F.lit(t.weight) * _numeric_value(column, t.fill_value)))
    return parts + [(c, _category_weight(c, lv)) for c, lv in levels_by_column.items()]


def linear_sums(terms: Sequence[Term], columns: Sequence[str]) -> dict[str, Column]:
    """One linear-sum expression per class label over the given input columns."""
    resolved = resolved_features(terms, columns)
    sums: dict[str, Column] = {}
    for label in class_labels(terms):
        intercept = sum(t.weight for t in terms if t.class_label == label and t.is_intercept)
        sums[label] = reduce(lambda a, b: a + b, (part for _, part in class_parts(terms, label, resolved)), F.lit(float(intercept)))
    return sums


def feature_parts(terms: Sequence[Term], columns: Sequence[str], label: str) -> dict[str, Column]:
    """What each input column as a whole adds to the sum of one class."""
    parts: dict[str, Column] = {}
    for column, part in class_parts(terms, label, resolved_features(terms, columns)):
        parts[column] = parts[column] + part if column in parts else part
    return parts


def probabilities(sums: Mapping[str, Column]) -> dict[str, Column]:
    """Class probabilities from per-label linear sums (logistic or softmax)."""
    labels = list(sums)
    if len(labels) == 1:
        (label,) = labels
        return {label: F.lit(1.0) / (F.lit(1.0) + F.exp(-sums[label]))}
    top = F.greatest(*[sums[k] for k in labels])
    shifted = {k: F.exp(sums[k] - top) for k in labels}
    total = reduce(lambda a, b: a + b, shifted.values())
    return {k: shifted[k] / total for k in labels}


class MissingFeatureError(ValueError):
    """A model reads a feature that the input table does not have."""

    def __init__(self, features: Sequence[str]):
        self.features = list(features)
        super().__init__(f"model features missing from the input: {', '.join(self.features)}")
