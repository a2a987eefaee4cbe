"""Sources: SQL queries run in Spark's catalog or a JDBC warehouse, and stored query files."""

from scorewright.sources.query import Connection, QueryRejected, RangeSplit, checked_query, read_query
from scorewright.sources.stored import (
    QueryFileNotFound,
    QueryFiles,
    QueryLines,
    read_stored_query,
    stored_query_text,
)

__all__ = [
    "Connection",
    "QueryFileNotFound",
    "QueryFiles",
    "QueryLines",
    "QueryRejected",
    "RangeSplit",
    "checked_query",
    "read_query",
    "read_stored_query",
    "stored_query_text",
]
