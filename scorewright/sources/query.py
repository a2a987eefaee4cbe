"""Run a SQL text against a warehouse or Spark's catalog and expose the result.

``read_query`` hands the statement to the engine that holds the data:

* ``conn=None`` runs it with Spark SQL over the session's catalog. The text is
  wrapped as ``SELECT * FROM (<text>) AS stored_query`` so that only a query can
  run: a stored ``DROP TABLE`` fails to parse instead of executing.
* a ``Connection`` runs it inside a JDBC warehouse. A plain JDBC query reads in
  one task; a ``RangeSplit`` turns it into one query per key range, each read
  by its own task, with nulls and values outside the bounds in the edge ranges
  so that no row is lost.

Catalog sources are already read by many tasks (one per file split), so a range
split would only repeat the scan; it is applied to JDBC sources only.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.sqltext import query_checks

# What a statement is made of: quoted text and names, comments, semicolons, anything else.
_PARTS = re.compile(r"""(?P<quoted>'(?:[^'\\]|\\.|'')*+'|"(?:[^"]|"")*+"|`(?:[^`]|``)*+`)|(?P<comment>--[^\n]*|/\*.*?\*/)|(?P<end>;)|\S""", re.DOTALL)

log = logging.getLogger("scorewright.sources")


class QueryRejected(ValueError):
    """A SQL text that is not exactly one read-only query."""


@dataclass(frozen=True)
class Connection:
    """A warehouse reached through a Spark data source (JDBC by default)."""

    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "jdbc"


@dataclass(frozen=True)
class RangeSplit:
    """Split a read into ranges of one numeric column.

    Range 0 also holds nulls and values below ``lower``; the last range also
    holds values at or above ``upper``. Every row falls in exactly one range.
    """

    column: str
    lower: int
    upper: int
    num_ranges: int

    def __post_init__(self):
        if self.num_ranges < 2:
            raise ValueError("a range split needs at least 2 ranges")
        if self.upper <= self.lower:
            raise ValueError("upper bound must exceed lower bound")

    def boundaries(self) -> list[int]:
        """Distinct inner boundaries, ascending (may be fewer than num_ranges - 1)."""
        span = self.upper - self.lower
        points = {self.lower + span * i // self.num_ranges for i in range(1, self.num_ranges)}
        return sorted(points)

    def conditions(self) -> list[Column]:
        """One Column predicate per range."""
        c = F.col(self.column)
        b = [F.lit(Decimal(x)) for x in self.boundaries()]
        preds = [(c < b[0]) | c.isNull()]
        preds += [(c >= lo) & (c < hi) for lo, hi in zip(b, b[1:])]
        preds.append(c >= b[-1])
        return preds

    def sql_conditions(self, quote: str = '"') -> list[str]:
        """The same predicates as SQL text, for a JDBC warehouse."""
        c = f"{quote}{self.column}{quote}"
        b = self.boundaries()
        preds = [f"{c} < {b[0]} OR {c} IS NULL"]
        preds += [f"{c} >= {lo} AND {c} < {hi}" for lo, hi in zip(b, b[1:])]
        preds.append(f"{c} >= {b[-1]}")
        return preds


def without_final_semicolon(text: str) -> str:
    """The text without a semicolon after which only white space and comments follow.
    Semicolons inside quoted texts, names and comments stay."""
    final = None
    for part in _PARTS.finditer(text):
        if part.lastgroup != "comment":
            final = part if part.lastgroup == "end" else None
    return text if final is None else text[: final.start()] + text[final.end() :]


def checked_query(spark: SparkSession, text: str) -> str:
    """The SQL text as written, without a final semicolon, or QueryRejected."""
    checks = query_checks(F.lit(text))
    row = spark.range(1, numPartitions=1).select(checks["reason"].alias("reason")).first()
    if row["reason"] is not None:
        raise QueryRejected(f"stored query rejected: {row['reason']}")
    return without_final_semicolon(text)


def read_query(
    spark: SparkSession,
    sql: str,
    conn: Connection | None = None,
    partitioning: RangeSplit | None = None,
) -> DataFrame:
    """The result of one read-only SQL query as a DataFrame (lazy, distributed)."""
    return read_checked(spark, checked_query(spark, sql), conn, partitioning)


def read_checked(
    spark: SparkSession,
    body: str,
    conn: Connection | None = None,
    partitioning: RangeSplit | None = None,
) -> DataFrame:
    """Like ``read_query`` for a statement that ``checked_query`` already returned."""
    if conn is None:
        if partitioning is not None:
            log.info("catalog sources are read in file splits already; range split on %s not applied", partitioning.column)
        return spark.sql(f"SELECT * FROM (\n{body}\n) AS stored_query")
    reader = spark.read.format(conn.format).options(**dict(conn.options))
    if partitioning is None:
        return reader.option("query", body).load()
    if conn.format != "jdbc":
        raise ValueError("range splits need a JDBC connection")
    options = dict(conn.options)
    url = options.pop("url")
    return spark.read.jdbc(
        url,
        f"(\n{body}\n) stored_query",
        predicates=partitioning.sql_conditions(),
        properties=options,
    )
