"""Property tests: coefficient scoring equals a direct Python computation."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scorewright.functions.coefficients import Term
from scorewright.operators.models import CoefficientModel
from scorewright.operators.scoring import score

LEVELS = ["a", "b", "B", " a", ""]
weights = st.floats(min_value=-3, max_value=3, allow_nan=False)
numbers = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-50, max_value=50, allow_nan=False))
texts = st.one_of(st.none(), st.sampled_from(LEVELS + ["zz"]))


@st.composite
def models(draw):
    labels = draw(st.sampled_from([["1"], ["x", "y"], ["p", "q", "r"]]))
    terms = []
    for label in labels:
        if draw(st.booleans()):
            terms.append(Term(label, "(intercept)", None, draw(weights)))
        terms.append(Term(label, draw(st.sampled_from(["num", "NUM", "Num"])), None, draw(weights), draw(st.one_of(st.none(), weights))))
        for level in draw(st.lists(st.sampled_from(LEVELS), unique=True, max_size=4)):
            terms.append(Term(label, "cat", level, draw(weights)))
    return terms


def expected(terms, num, cat):
    sums = {}
    for t in terms:
        s = sums.setdefault(t.class_label, 0.0)
        if t.term == "(intercept)":
            s += t.weight
        elif t.level is None:
            x = num if num is not None and not math.isnan(num) else (t.fill_value if t.fill_value is not None else 0.0)
            s += t.weight * x
        elif cat is not None and cat == t.level:
            s += t.weight
        sums[t.class_label] = s
    if len(sums) == 1:
        (s,) = sums.values()
        return {k: 1 / (1 + math.exp(-s)) for k in sums}
    top = max(sums.values())
    total = sum(math.exp(v - top) for v in sums.values())
    return {k: math.exp(v - top) / total for k, v in sums.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(terms=models(), rows=st.lists(st.tuples(numbers, texts), min_size=1, max_size=6))
def test_scores_equal_direct_computation(spark, terms, rows):
    model = CoefficientModel.from_terms(terms)
    df = spark.createDataFrame([(i, n, c) for i, (n, c) in enumerate(rows)], "id int, num double, cat string")
    got = {r["id"]: r for r in score(df, model).collect()}
    for i, (num, cat) in enumerate(rows):
        want = expected(terms, num, cat)
        for label, p in want.items():
            assert math.isclose(got[i][f"target_{label}_PREDICTION"], p, rel_tol=1e-12, abs_tol=1e-15)


KEYS = ["model_root", "project_id", "model_id", "query_file", "output_type", "output_location", "output_table", "extra"]
VALUES = st.one_of(st.none(), st.sampled_from(["s3", "table", "S3", " table", "csv", "", "x"]), st.integers(-5, 5))


@st.composite
def settings_texts(draw):
    import json

    chosen = draw(st.dictionaries(st.sampled_from(KEYS), VALUES, max_size=len(KEYS)))
    text = json.dumps(chosen)
    cut = draw(st.one_of(st.none(), st.integers(0, max(len(text) - 1, 0))))
    # Made-up settings texts; some are cut short to be malformed.
    return text if cut is None else text[:cut]


PIECES = [
    "select * from t",
    "SELECT 1",
    "with a as (select 1) select * from a",
    "drop table t",
    ";",
    " ",
    "\n",
    "\t",
    "-- note ; select\n",
    "/* block ; */",
    "/*+ HINT */",
    "'a;b'",
    "'--x'",
    '"c;d"',
    "`e--f`",
    "where x = 1",
]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.lists(st.sampled_from(PIECES), min_size=0, max_size=6))
def test_query_rules_agree_with_duckdb(spark, parts):
    import duckdb
    import pandas as pd
    from pyspark.sql import functions as F

    from scorewright.functions.sqltext import query_checks
    from scorewright.plans.entry import STORED_QUERY_VALIDATION_SQL

    text = " ".join(parts)
    checks = query_checks(F.lit(text))
    ours = spark.range(1).select(checks["accepted"]).first()[0]
    con = duckdb.connect()
    con.register("query_texts", pd.DataFrame({"query_id": [1], "file_path": ["f"], "line_no": [1], "value": [text]}))
    theirs = con.sql(f"SELECT accepted FROM ({STORED_QUERY_VALIDATION_SQL})").fetchall()[0][0]
    assert ours == theirs, repr(text)
