"""Column expressions that decide whether a stored SQL text may be run.

A stored query is accepted when, after removing SQL comments, surrounding white
space and one trailing semicolon, the text is non-empty, holds exactly one
statement, and that statement begins with SELECT or WITH (case ignored).
Optimizer hints (``/*+ ... */``) are kept. Semicolons and comment markers inside
quoted literals or quoted identifiers do not count.

The rules are Column expressions so that one definition serves both a table of
many stored files and the single text of one job run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repetition keeps the matcher's stack flat on very long literals.
# Quoted literals and identifiers are kept by the $1/$2/$3 back-references;
# line comments and block comments (but not /*+ hints */) are dropped.
_COMMENTS = r"""('(?:[^'\\]++|\\.|'')*+')|("(?:[^"]++|"")*+")|(`(?:[^`]++|``)*+`)|--[^\n]*|/\*(?!\+)[\s\S]*?\*/"""
_QUOTED = r"""'(?:[^'\\]++|\\.|'')*+'|"(?:[^"]++|"")*+"|`(?:[^`]++|``)*+`"""
_EDGE_SPACE = r"^\s+|\s+$"


def _strip_edges(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def query_body(text: Column) -> Column:
    """The statement without comments, surrounding space or one final semicolon."""
    no_comments = _strip_edges(F.regexp_replace(text, _COMMENTS, "$1$2$3"))
    return _strip_edges(F.regexp_replace(no_comments, r";$", ""))


def first_line(text: Column) -> Column:
    """The first line of a text, without its line break."""
    return F.regexp_replace(F.split(text, "\n").getItem(0), r"\r$", "")


def query_checks(text: Column) -> dict[str, Column]:
    """Columns ``body``, ``accepted`` and ``reason`` for a SQL text column."""
    body = query_body(F.coalesce(text, F.lit("")))
    unquoted = F.regexp_replace(body, _QUOTED, "''")
    blank = F.length(body) == 0
    several = F.instr(unquoted, ";") > 0
    not_query = ~body.rlike(r"(?i)^(select|with)\b")
    reason = (
        F.when(blank, F.lit("blank"))
        .when(several, F.lit("several statements"))
        .when(not_query, F.lit("not a query"))
    )
    return {"body": body, "accepted": reason.isNull(), "reason": reason}
