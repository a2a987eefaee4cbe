"""Column expressions that split texts into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII characters that stand between words once A-Z are lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` evaluated once, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def plain_words(text: Column) -> Column:
    """Words of ASCII letters and digits and all non-ASCII characters, A-Z in lower case.
    A null text has none."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), lambda w: w != "")
