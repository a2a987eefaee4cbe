"""Stored queries: SQL kept in files, run as the job's source table.

A query file can live in two kinds of store:

* ``QueryFiles`` -- text files on any Hadoop file system, read with
  ``spark.read.text(path, wholetext=True)``; a path matching several files is an
  error.
* ``QueryLines`` -- a table with one row per line (``file_path``, ``line_no``,
  ``value``); a file's text is its lines in ``line_no`` order joined by line
  breaks.

``first_line_only=True`` runs only the file's first line (the batch job's
default convention); the default here reads the whole file, so multi-line
queries, comments and CTEs work.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.sqltext import first_line
from scorewright.sources.query import Connection, QueryRejected, RangeSplit, read_query


class QueryStore(Protocol):
    def read_text(self, spark: SparkSession, path: str) -> str: ...


class QueryFileNotFound(QueryRejected):
    """No stored query at the given path."""


class QueryFiles:
    """Query files on a Hadoop file system; ``root`` prefixes absolute paths."""

    def __init__(self, root: str | None = None):
        self.root = root.rstrip("/") if root else None

    def locate(self, path: str) -> str:
        return f"{self.root}/{path.lstrip('/')}" if self.root else path

    def read_text(self, spark: SparkSession, path: str) -> str:
        try:
            rows = spark.read.text(self.locate(path), wholetext=True).limit(2).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise QueryFileNotFound(f"no query file at {path}") from exc
            raise
        if not rows:
            raise QueryFileNotFound(f"no query file at {path}")
        if len(rows) > 1:
            raise QueryRejected(f"{path} names several files; a stored query is one file")
        return rows[0]["value"] or ""


class QueryLines:
    """Query files held as a table of lines."""

    def __init__(self, lines: DataFrame, path_col: str = "file_path", line_col: str = "line_no", text_col: str = "value"):
        self.lines = lines
        self.path_col, self.line_col, self.text_col = path_col, line_col, text_col

    def texts(self) -> DataFrame:
        """One row per file: path, line_count and the whole text.

        Each group is the lines of one SQL file, so its size is that of one
        statement's text however many files the table holds.
        """
        ordered = F.array_sort(F.collect_list(F.struct(F.col(self.line_col).alias("n"), F.col(self.text_col).alias("v"))))
        return self.lines.groupBy(self.path_col).agg(
            F.count(F.lit(1)).alias("line_count"),
            F.array_join(F.transform(ordered, lambda x: x["v"]), "\n").alias("text"),
        )

    def read_text(self, spark: SparkSession, path: str) -> str:
        # One file's lines are the text of one SQL statement: small, read as is.
        rows = (
            self.lines.where(F.col(self.path_col) == F.lit(path))
            .select(F.col(self.line_col).alias("n"), F.col(self.text_col).alias("v"))
            .collect()
        )
        if not rows:
            raise QueryFileNotFound(f"no query file at {path}")
        return "\n".join(r["v"] for r in sorted(rows, key=lambda r: r["n"]))


def stored_query_text(spark: SparkSession, path: str, store: QueryStore | None = None, first_line_only: bool = False) -> str:
    """The SQL text of a stored query file (its first line only, if asked)."""
    text = (store or QueryFiles()).read_text(spark, path)
    if first_line_only:
        text = spark.range(1, numPartitions=1).select(first_line(F.lit(text)).alias("line")).first()["line"]
    return text


def read_stored_query(
    spark: SparkSession,
    query_path: str,
    conn: Connection | None = None,
    partitioning: RangeSplit | None = None,
    first_line_only: bool = False,
    store: QueryStore | None = None,
) -> DataFrame:
    """The table a stored query file defines."""
    text = stored_query_text(spark, query_path, store, first_line_only)
    return read_query(spark, text, conn, partitioning)
