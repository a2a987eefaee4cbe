"""How far a model's input features have moved since it was saved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.coefficients import INTERCEPT, quoted
from scorewright.functions.literals import literal_rows
from scorewright.operators.running import running_totals
from scorewright.workspace import kept

MODEL = ["project_id", "model_id", "column_name"]


def model_inputs(terms: DataFrame, columns: list[str]) -> list[tuple]:
    """(project, model, column, whether it is compared as text, when the model was saved) for
    every column that a model's terms name, ignoring case. A model store holds few models."""
    spelling = {c.lower(): c for c in columns}
    saved, named = {}, {}
    for r in terms.groupBy("project_id", "model_id", "term").agg(F.max("created_at").alias("at"), F.count("level").alias("levels")).collect():
        model = r["project_id"], r["model_id"]
        saved[model] = max(saved.get(model, r["at"]), r["at"])
        if r["term"] != INTERCEPT and r["term"].lower() in spelling:
            column = *model, spelling[r["term"].lower()]
            named[column] = named.get(column, False) or r["levels"] > 0
    return [(*column, text, saved[column[:2]]) for column, text in sorted(named.items())]


def feature_drift(rows: DataFrame, moment: str, terms: DataFrame) -> DataFrame:
    """For every saved model and input column, how its values before the model was saved
    differ from those after.

    Rows whose ``moment`` is before the model's latest created_at are 'before', all others
    'after'. Returns project_id, model_id, column_name, before_rows, after_rows,
    before_missing, after_missing (share of null or NaN values; of a numeric column also texts
    that are no number) and distance, from 0 (same distribution) to 1: for columns that a term
    matches by text, half the summed differences of each text's shares; for numbers, the
    largest difference between the shares of values up to any number. Distances need values on
    both sides, shares need rows; else they are null.

    The table is read once and reduced to counts per column, value and period between two
    saves; everything after works on these counts."""
    spark, inputs = rows.sparkSession, model_inputs(terms, rows.columns)
    saves = sorted({i[-1] for i in inputs})
    kind = rows.schema[moment].dataType
    period = sum((F.coalesce(F.col(moment) >= F.lit(at).cast(kind), F.lit(True)).cast("int") for at in saves), F.lit(0))
    uses = literal_rows(spark, [(*i[:4], saves.index(i[-1]) + 1) for i in inputs], "project_id string, model_id string, column_name string, by_text boolean, save int")
    number = lambda c: F.nullif(quoted(c).try_cast("double"), F.lit(float("nan")))
    is_float = {f.name: f.dataType.typeName() in ("double", "float") for f in rows.schema.fields}
    text = lambda c: F.when(~F.isnan(quoted(c)), quoted(c).cast("string")) if is_float[c] else quoted(c).cast("string")
    columns = sorted({i[2:4] for i in inputs})
    values = [
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("by_text"), (text(c) if t else F.lit(None).cast("string")).alias("text"), (F.lit(None).cast("double") if t else number(c)).alias("number"))
        for c, t in columns
    ]
    if not values:
        return uses.select(*MODEL, *(F.lit(None).cast(t).alias(c) for c, t in (("before_rows", "bigint"), ("after_rows", "bigint"), ("before_missing", "double"), ("after_missing", "double"), ("distance", "double"))))
    tallies = rows.select(period.alias("period"), F.explode(F.array(*values)).alias("v")).groupBy("period", "v.column_name", "v.by_text", "v.text", "v.number").agg(F.count(F.lit(1)).alias("n"))
    # Uses are few (models times columns), so Spark sends them to the tallies.
    side = lambda before: F.sum(F.when((F.col("period") < F.col("save")) == F.lit(before), F.col("n")).otherwise(0))
    by_value = tallies.join(uses, ["column_name", "by_text"]).groupBy(*MODEL, "by_text", "text", "number").agg(side(True).alias("before"), side(False).alias("after"))
    return distances(uses, kept(by_value))


def distances(uses: DataFrame, by_value: DataFrame) -> DataFrame:
    """The drift report from how often each value occurs before and after each model."""
    missing = F.col("text").isNull() & F.col("number").isNull()
    totals = by_value.groupBy(*MODEL).agg(
        *(F.sum(s).alias(f"{s}_rows") for s in ("before", "after")), *(F.sum(F.when(missing, F.col(s)).otherwise(0)).alias(f"{s}_null") for s in ("before", "after")))
    known = totals.select(*MODEL, *((F.col(f"{s}_rows") - F.col(f"{s}_null")).alias(f"{s}_known") for s in ("before", "after"))).where("before_known > 0 and after_known > 0")
    texts = by_value.where("by_text and text is not null").join(known, MODEL).groupBy(*MODEL).agg(
        (F.sum(F.abs(F.col("before") / F.col("before_known") - F.col("after") / F.col("after_known"))) / 2).alias("distance"))
    upto = running_totals(by_value.where("number is not null").select(*MODEL, "number", "before", "after"), MODEL, "number", ["before", "after"])
    share = lambda s: (F.col(f"{s}_before") + F.col(s)) / F.col(f"{s}_known")
    numbers = upto.join(known, MODEL).groupBy(*MODEL).agg(F.max(F.abs(share("before") - share("after"))).alias("distance"))
    rows = {s: F.coalesce(F.col(f"{s}_rows"), F.lit(0)) for s in ("before", "after")}
    shares = [F.when(rows[s] > 0, F.col(f"{s}_null") / F.col(f"{s}_rows")).alias(f"{s}_missing") for s in rows]
    return uses.join(totals, MODEL, "left").join(texts.unionByName(numbers), MODEL, "left").select(*MODEL, *(r.alias(f"{s}_rows") for s, r in rows.items()), *shares, "distance")
