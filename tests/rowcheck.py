"""Row comparison helpers: Spark results against DuckDB or plain Python rows."""

from __future__ import annotations

import decimal
import math


def normalize(value, digits: int = 9):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, decimal.Decimal):
        return int(value)
    if isinstance(value, list):
        return tuple(value)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of(records, digits: int = 9) -> list[tuple]:
    """Rows as sorted tuples of comparable values (doubles rounded)."""
    return sorted((tuple(normalize(v, digits) for v in r) for r in records), key=_sort_key)


def assert_same_rows(spark_df, duck_relation, digits: int = 9):
    assert list(spark_df.columns) == list(duck_relation.columns)
    got = rows_of(spark_df.collect(), digits)
    want = rows_of(duck_relation.fetchall(), digits)
    assert len(got) == len(want)
    assert got == want
