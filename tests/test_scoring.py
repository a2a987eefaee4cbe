from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scorewright.functions.coefficients import MissingFeatureError, Term
from scorewright.operators.models import CoefficientModel, ModelNotFoundError, OutputClashError, SavedModelStore, TermTableStore
from scorewright.operators.scoring import feature_check, score, select_scores

# The orders v1 model: intercept, a numeric price term with a fill value and two
# exact-text priority levels.
ORDERS_V1 = [
    Term("1", "(intercept)", None, -1.25),
    Term("1", "o_totalprice", None, 4e-6, 250000.0),
    Term("1", "o_orderpriority", "1-URGENT", 0.8),
    Term("1", "o_orderpriority", "2-HIGH", 0.4),
]

EDGE_ROWS = [
    (1, 312500.0, "5-LOW", 0.5),
    (2, 100000.0, "1-URGENT", 0.487503),
    (2, 100000.0, "1-URGENT", 0.487503),
    (3, None, "2-HIGH", 0.53743),
    (4, float("nan"), "2-HIGH", 0.53743),
    (5, 100000.0, None, 0.299433),
    (6, 100000.0, "9-NEW", 0.299433),
    (6, 100000.0, "1-urgent", 0.299433),
    (7, 1e12, "5-LOW", 1.0),
    (8, -1e12, "5-LOW", 0.0),
    (None, 0.0, "3-MEDIUM", 0.2227),
]


@pytest.fixture
def orders_model():
    return CoefficientModel.from_terms(ORDERS_V1)


def edge_frame(spark):
    return spark.createDataFrame(
        [r[:3] for r in EDGE_ROWS], "o_orderkey bigint, o_totalprice double, o_orderpriority string"
    )


def test_edge_cases_match_closed_formula(spark, orders_model):
    got = score(edge_frame(spark), orders_model).collect()
    assert len(got) == len(EDGE_ROWS)
    for row, expected in zip(sorted(got, key=lambda r: (r[0] is None, r[0] or 0, r[2] or "")), sorted(EDGE_ROWS, key=lambda r: (r[0] is None, r[0] or 0, r[2] or ""))):
        assert row["target_1_PREDICTION"] == pytest.approx(expected[3], abs=5e-7)


def test_scoring_keeps_rows_columns_and_order_of_columns(spark, orders_model):
    df = edge_frame(spark)
    out = score(df, orders_model)
    assert out.columns == df.columns + ["target_1_PREDICTION"]
    assert out.count() == df.count()
    assert out.where(F.col("o_orderkey").isNull()).count() == 1


def test_empty_input_scores_to_empty(spark, orders_model):
    df = spark.createDataFrame([], "o_orderkey bigint, o_totalprice double, o_orderpriority string")
    assert score(df, orders_model).count() == 0


def test_feature_names_resolve_ignoring_case(spark, orders_model):
    df = edge_frame(spark).toDF("O_ORDERKEY", "O_TOTALPRICE", "O_ORDERPRIORITY")
    got = sorted(r[0] for r in score(df, orders_model).select("target_1_PREDICTION").collect())
    want = sorted(r[0] for r in score(edge_frame(spark), orders_model).select("target_1_PREDICTION").collect())
    assert got == want


def test_wide_decimal_keys_keep_all_digits(spark, orders_model):
    key = Decimal("9" * 38)
    df = spark.createDataFrame([(key, 1.0, "2-HIGH")], "k decimal(38,0), o_totalprice double, o_orderpriority string")
    out = select_scores(score(df, orders_model), ["k"], ["target_1_PREDICTION"])
    assert out.schema["k"].dataType.simpleString() == "decimal(38,0)"
    assert out.first()["k"] == key


def test_missing_feature_is_an_error(spark, orders_model):
    df = spark.createDataFrame([(1, 2.0)], "o_orderkey bigint, o_totalprice double")
    with pytest.raises(MissingFeatureError):
        score(df, orders_model)


def test_existing_score_column_is_an_error(spark, orders_model):
    df = edge_frame(spark).withColumn("TARGET_1_prediction", F.lit(0.0))
    with pytest.raises(OutputClashError):
        score(df, orders_model)


def test_projection_rejects_unknown_columns(spark, orders_model):
    with pytest.raises(ValueError):
        select_scores(score(edge_frame(spark), orders_model), ["nope"], ["target_1_PREDICTION"])


def test_multiclass_probabilities_sum_to_one(spark):
    terms = [
        Term("a", "(intercept)", None, 0.4),
        Term("a", "x", None, 0.05, 1.0),
        Term("b", "(intercept)", None, -0.2),
        Term("b", "x", None, -0.6, 1.0),
        Term("c", "(intercept)", None, -1.1),
        Term("c", "g", "f", 0.1),
        Term("c", "x", None, 800.0, 1.0),
    ]
    df = spark.createDataFrame([(1.0, "f"), (None, None), (3.0, "m"), (float("nan"), "f")], "x double, g string")
    out = score(df, CoefficientModel.from_terms(terms)).collect()
    for r in out:
        probs = [r["target_a_PREDICTION"], r["target_b_PREDICTION"], r["target_c_PREDICTION"]]
        assert all(0.0 <= p <= 1.0 for p in probs)
        assert sum(probs) == pytest.approx(1.0, abs=1e-12)
    # exp(800) overflows a double; the shifted softmax still gives a probability.
    assert out[0]["target_c_PREDICTION"] == pytest.approx(1.0)


def test_many_levels_use_exact_text(spark):
    levels = [f"L{i}" for i in range(50)]
    terms = [Term("1", "(intercept)", None, 0.0)] + [Term("1", "g", lv, float(i)) for i, lv in enumerate(levels)]
    model = CoefficientModel.from_terms(terms)
    df = spark.createDataFrame([("L7",), ("l7",), (" L7",), (None,), ("L49",)], "g string")
    got = [r["target_1_PREDICTION"] for r in score(df, model).collect()]
    expected = [1 / (1 + math.exp(-s)) for s in (7.0, 0.0, 0.0, 0.0, 49.0)]
    assert got == pytest.approx(expected)


def brute_force_logit(row: dict, terms: list[Term]) -> float:
    total = 0.0
    columns = {k.lower(): k for k in row}
    for t in terms:
        if t.term == "(intercept)":
            total += t.weight
            continue
        value = row[columns[t.term.lower()]]
        if t.level is None:
            x = None if value is None else float(value)
            if x is None or math.isnan(x):
                x = t.fill_value if t.fill_value is not None else 0.0
            total += t.weight * x
        elif value is not None and str(value) == t.level:
            total += t.weight
    return total


@pytest.mark.parametrize(
    "project_id,model_id,source",
    [
        ("voyage_outcome", "m202503", "passenger_features"),
        ("voyage_outcome", "m202509", "passenger_features"),
        ("orders", "v1", "orders"),
        ("orders", "v2", "orders"),
    ],
)
def test_stored_models_match_brute_force(spark, sf, project_id, model_id, source):
    store = TermTableStore(spark.read.parquet(f"{sf}/model_terms.parquet"))
    model = store.load(project_id, model_id)
    terms = model.get_terms()
    table = spark.read.parquet(f"{sf}/{source}.parquet")
    rows = score(table, model).collect()
    assert len(rows) == table.count()
    for r in rows:
        d = r.asDict()
        expected = 1.0 / (1.0 + math.exp(-brute_force_logit(d, terms)))
        assert d["target_1_PREDICTION"] == pytest.approx(expected, rel=1e-12, abs=1e-15)


def test_unknown_model_id_is_an_error(spark, sf):
    store = TermTableStore(spark.read.parquet(f"{sf}/model_terms.parquet"))
    with pytest.raises(ModelNotFoundError):
        store.load("voyage_outcome", "m209901")


def test_model_versions_give_different_scores(spark, sf):
    store = TermTableStore(spark.read.parquet(f"{sf}/model_terms.parquet"))
    passengers = spark.read.parquet(f"{sf}/passenger_features.parquet")
    a = score(passengers, store.load("voyage_outcome", "m202503")).select("target_1_PREDICTION")
    b = score(passengers, store.load("voyage_outcome", "m202509")).select("target_1_PREDICTION")
    assert a.exceptAll(b).count() > 0


def test_saved_coefficient_model_round_trips(spark, tmp_path, orders_model):
    store = SavedModelStore(str(tmp_path / "models"))
    store.save(orders_model, "orders", "v1")
    loaded = store.load("orders", "v1")
    df = edge_frame(spark)
    a = score(df, orders_model).select("o_orderkey", "target_1_PREDICTION").collect()
    b = score(df, loaded).select("o_orderkey", "target_1_PREDICTION").collect()
    assert a == b
    with pytest.raises(ModelNotFoundError):
        store.load("orders", "v9")
    with pytest.raises(Exception):
        store.save(CoefficientModel.from_terms(ORDERS_V1[:1]), "orders", "v1")
    assert score(df, store.load("orders", "v1")).select("o_orderkey", "target_1_PREDICTION").collect() == a


def test_feature_check_flags_missing_and_matches_case(spark):
    terms = spark.createDataFrame(
        [
            ("p", "m1", "(intercept)"),
            ("p", "m1", "Age"),
            ("p", "m1", "AGE"),
            ("p", "m1", "TIER"),
            ("p", "m2", "fare"),
        ],
        "project_id string, model_id string, term string",
    )
    got = {(r.model_id, r.term): (r.column_name, r.present) for r in feature_check(spark, terms, ["AGE", "FARE"]).collect()}
    assert got == {
        ("m1", "Age"): ("AGE", True),
        ("m1", "AGE"): ("AGE", True),
        ("m1", "TIER"): (None, False),
        ("m2", "fare"): ("FARE", True),
    }


def test_repartitioning_changes_no_score(spark, sf):
    store = TermTableStore(spark.read.parquet(f"{sf}/model_terms.parquet"))
    model = store.load("voyage_outcome", "m202503")
    passengers = spark.read.parquet(f"{sf}/passenger_features.parquet")
    a = select_scores(score(passengers, model), ["PASSENGERID"], ["target_1_PREDICTION"])
    b = select_scores(score(passengers.repartition(7), model), ["PASSENGERID"], ["target_1_PREDICTION"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mllib_scores_equal_the_pipeline_probability(spark, sf, tmp_path):
    from pyspark.ml.functions import vector_to_array

    from scorewright.operators.fitted import fit_classifier

    passengers = spark.read.parquet(f"{sf}/passenger_features.parquet")
    fitted = fit_classifier(passengers, F.col("OUTCOME") == 1, ["AGE", "FARE"], ["GENDER"], max_iter=10)
    store = SavedModelStore(str(tmp_path / "models"))
    store.save(fitted, "p", "m")
    model = store.load("p", "m")
    ours = score(passengers, model).select("target_0_PREDICTION", "target_1_PREDICTION")
    own = model.transform(passengers).select(
        vector_to_array("probability")[0].alias("target_0_PREDICTION"),
        vector_to_array("probability")[1].alias("target_1_PREDICTION"),
    )
    assert ours.exceptAll(own).count() == 0
    assert score(passengers, model).columns == passengers.columns + ["target_0_PREDICTION", "target_1_PREDICTION"]


def test_copied_terms_count_once(spark):
    rows = [
        ("p", "m", "1", "(intercept)", None, 0.5, None),
        ("p", "m", "1", "x", None, 1.0, 0.0),
        ("p", "m", "1", "x", None, 1.0, 0.0),
        ("p", "m", "1", "g", "a", 2.0, None),
        ("p", "m", "1", "g", "a", 2.0, None),
    ]
    schema = "project_id string, model_id string, class_label string, term string, level string, weight double, fill_value double"
    model = TermTableStore(spark.createDataFrame(rows, schema)).load("p", "m")
    assert len(model.get_terms()) == 3
    df = spark.createDataFrame([(1.0, "a")], "x double, g string")
    assert score(df, model).first()["target_1_PREDICTION"] == pytest.approx(1 / (1 + math.exp(-3.5)))


def test_score_stored_takes_a_root_path(spark, tmp_path, orders_model):
    from scorewright.operators.scoring import score_stored

    SavedModelStore(str(tmp_path / "models")).save(orders_model, "orders", "v1")
    df = edge_frame(spark)
    got = score_stored(df, str(tmp_path / "models"), "orders", "v1").select("target_1_PREDICTION").collect()
    want = score(df, orders_model).select("target_1_PREDICTION").collect()
    assert got == want
    with pytest.raises(ModelNotFoundError):
        score_stored(df, str(tmp_path / "models"), "orders", "v7")



def test_very_many_levels(spark):
    levels = [("1", "code", f"k{i}é", i / 1e6, None) for i in range(120_000)]
    rows = [("p", "m", *t) for t in levels]
    terms = spark.createDataFrame(rows, "project_id string, model_id string, class_label string, term string, level string, weight double, fill_value double")
    model = TermTableStore(terms).load("p", "m")
    frame = spark.createDataFrame([("k119999é",), ("k7é",), ("none",), (None,)], "code string")
    got = [r["target_1_PREDICTION"] for r in score(frame, model).collect()]
    assert got == pytest.approx([1 / (1 + math.exp(-x)) for x in (0.119999, 7e-6, 0, 0)], abs=1e-12)


def test_names_with_dots(spark):
    model = CoefficientModel.from_terms([Term("a.b", "x.y", None, 1.0), Term("c", "(intercept)", None, 0.0)])
    scored = score(spark.createDataFrame([(1, 0.0)], ["id", "x.y"]), model)
    assert select_scores(scored, ["id"], ["target_a.b_PREDICTION"]).first()[1] == pytest.approx(0.5)
