"""Deliveries, releases and audits of scores: each against a plain computation over small rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from rowcheck import assert_same_rows

from scorewright.functions.coefficients import Term
from scorewright.operators import evaluation, features
from scorewright.operators.drift import feature_drift
from scorewright.operators.evaluation import evaluate_versions, ranking_quality, score_as_of
from scorewright.operators.models import CoefficientModel, ModelVersion, SavedModelStore
from scorewright.operators.publishing import bucket_of, publish, update_published, versions
from scorewright.operators.reasons import score_reasons
from scorewright.operators.recalibration import recalibrated
from scorewright.operators.running import running_totals
from scorewright.operators.scoring import score
from scorewright.plans import entry
from scorewright.plans import lifecycle as jobs
from scorewright.workspace import new_workspace

SCORES = "k decimal(38,0), s double"


def test_jobs_match_sql(spark, sf, duck):
    assert_same_rows(jobs.point_in_time_scoring(spark, sf), duck.sql(jobs.POINT_IN_TIME_SQL))
    assert_same_rows(jobs.passenger_score_reasons(spark, sf), duck.sql(jobs.SCORE_REASONS_SQL))
    assert_same_rows(jobs.feature_drift_report(spark, sf), duck.sql(jobs.FEATURE_DRIFT_SQL))
    assert_same_rows(jobs.clean_passenger_scoring(spark, sf), duck.sql(jobs.CLEAN_SCORES_SQL))
    assert_same_rows(jobs.agent_history_features(spark, sf), duck.sql(jobs.AGENT_HISTORY_SQL))
    # Sums taken in another order tell some equal scores apart.
    assert_same_rows(jobs.model_version_evaluation(spark, sf), duck.sql(jobs.VERSION_EVALUATION_SQL), digits=6)


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def published(spark):
    """A published table with repeated rows, null keys and a 38-digit key."""
    old = [(Decimal(1), 0.1), (Decimal(1), 0.1), (Decimal(2), 0.2), (None, 0.3), (None, 0.4), (Decimal("9" * 38), 0.5)]
    name = new_workspace(spark, "published").table("scores")
    publish(spark.createDataFrame(old, SCORES), name)
    return name, Counter(old)


def test_a_failed_release_changes_nothing(spark, published):
    name, old = published
    broken = spark.range(100, numPartitions=4).select(
        F.col("id").cast("decimal(38,0)").alias("k"), F.when(F.col("id") % 25 < 20, 0.5).otherwise(F.raise_error(F.lit("broken")).cast("double")).alias("s"))
    with pytest.raises((PySparkException, Py4JError)):
        publish(broken, name)
    assert rows(spark.table(name)) == old
    assert len(versions(spark, name)) == 1


def test_an_open_reader_keeps_its_version(spark, published):
    name, old = published
    reader = spark.table(name)
    new = spark.createDataFrame([(Decimal(7), 0.7)], SCORES)
    current = publish(new, name)
    assert rows(reader) == old
    assert rows(spark.table(name)) == rows(new) == rows(spark.table(current))
    assert len(versions(spark, name)) == 2


def test_an_ordinary_table_is_not_replaced(spark):
    name = new_workspace(spark, "ordinary").table("scores")
    spark.createDataFrame([(Decimal(1), 0.1)], SCORES).write.saveAsTable(name)
    with pytest.raises(ValueError, match="ordinary table"):
        publish(spark.createDataFrame([(Decimal(2), 0.2)], SCORES), name)
    assert rows(spark.table(name)) == Counter([(Decimal(1), 0.1)])


def test_updates_replace_their_keys_only(spark, published):
    name, old = published
    updates = spark.createDataFrame([(None, 0.9), (Decimal(2), 0.8), (Decimal(3), 0.7)], SCORES)
    want = Counter({r: n for r, n in old.items() if r[0] not in (None, Decimal(2))}) + rows(updates)
    for _ in range(2):
        update_published(updates, name, "k")
        assert rows(spark.table(name)) == want
    assert update_published(updates.where("1 = 0"), name, "k") is None
    assert rows(spark.table(name)) == want


def test_only_delivered_rows_are_scored(spark, published):
    name, old = published
    since = datetime(2025, 12, 1)
    model = CoefficientModel.from_terms([Term("1", "(intercept)", None, 0.0), Term("1", "X", None, 1.0)])
    name = new_workspace(spark, "delivery").table("scores")
    earlier = [(Decimal(1), 0.1), (Decimal(1), 0.2), (Decimal(4), 0.4), (None, 0.5)]
    schema = "PASSENGERID decimal(38,0), target_1_PREDICTION double"
    publish(spark.createDataFrame(earlier, schema), name)
    passengers = [
        (Decimal(1), 0.0, since), (Decimal(1), 5.0, since + timedelta(1)), (Decimal(1), 6.0, since + timedelta(1)), (None, 1.0, since),
        (Decimal(4), 9.0, since - timedelta(microseconds=1)), (Decimal(5), 2.0, since)]
    frame = spark.createDataFrame(passengers, "PASSENGERID decimal(38,0), X double, LOADED_AT timestamp_ntz")
    jobs.rescore_delivery(frame, model, since, name)
    sigmoid = {r["X"]: r["target_1_PREDICTION"] for r in score(frame, model).collect()}
    want = Counter([(Decimal(1), sigmoid[6.0]), (Decimal(4), 0.4), (None, sigmoid[1.0]), (Decimal(5), sigmoid[2.0])])
    assert rows(spark.table(name)) == want
    assert jobs.rescore_delivery(frame, model, datetime(2027, 1, 1), name) is None


def test_buckets_spare_joins_and_groupings_the_shuffle(spark):
    name = new_workspace(spark, "buckets").table("scores")
    publish(spark.range(5000).select((F.col("id") % 700).cast("decimal(38,0)").alias("k"), F.rand(1).alias("s")), name, bucket_by=("k", 4))
    stored = spark.table(name)
    assert stored.count() == 5000
    other = spark.range(700).select(F.col("id").cast("decimal(38,0)").alias("k"), F.lit(1).alias("x"))
    plan = stored.hint("merge").join(other, "k")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # of the other side
    assert "Exchange" not in stored.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    numbers = stored.select(bucket_of(F.col("k"), 4).alias("b"), F.regexp_extract(F.input_file_name(), r"_(\d{5})\.c", 1).cast("int").alias("f")).distinct().collect()
    assert {r["b"] for r in numbers} == {0, 1, 2, 3} and all(r["b"] == r["f"] for r in numbers)


def test_running_totals_over_many_ranges(spark):
    rng = random.Random(1)
    data = [(g, x / 7, rng.randint(0, 9)) for g in "ab" for x in rng.sample(range(-500, 500), 300 if g == "a" else 5)]
    got = running_totals(spark.createDataFrame(data, "g string, x double, n int"), ["g"], "x", ["n"]).collect()
    assert {(r["g"], r["x"]): r["n_before"] for r in got} == {(g, x): sum(m for h, y, m in data if h == g and y < x) for g, x, _ in data}


def test_records_hold_what_was_known_at_each_moment(spark, monkeypatch):
    rng = random.Random(5)
    start = datetime(2025, 3, 1, 22)
    moment = lambda: rng.choice([start, start + timedelta(hours=rng.randint(0, 5)), start + timedelta(microseconds=rng.randint(0, 3 * 86400 * 10**6)), None])
    groups, labels = ["a", "a", "a", "b", None], [True, False, None]
    data = [(i % 350, rng.choice(groups), moment(), moment(), rng.choice(labels)) for i in range(400)]
    data += [(400, "c", start, start, None), *data[:40], *[(401, "a", start, start + timedelta(1), True)] * 30]
    totalled = []
    monkeypatch.setattr(features, "running_totals", lambda rows, *rest: totalled.append(rows.count()) or running_totals(rows, *rest))
    frame = spark.createDataFrame(data, "id int, g string, at timestamp_ntz, known timestamp_ntz, y boolean")
    got = rows(features.known_outcomes(frame, F.col("g"), "at", F.col("known"), F.col("y"), ("n", "share")))
    want = Counter()
    for row in data:
        seen = [y for _, g, _, known, y in data if g == row[1] and None not in (g, known, row[2], y) and known < row[2]]
        want[(*row, len(seen), sum(seen) / len(seen) if seen else None)] += 1
    assert got == want
    # Whatever the number of moments, the totals before a row's day come from one row per group and day.
    assert totalled == [len({(g, t.date()) for _, g, at, known, _ in data for t in (at, known) if g and t})]
    assert rows(features.known_outcomes(frame.where("id < 0"), F.col("g"), "at", F.col("known"), F.col("y"), ("n", "share"))) == Counter()


def test_ranking_equals_all_pairs(spark):
    rng = random.Random(2)
    data = [(g, rng.choice([0.0, 0.25, 0.5, rng.random()]), rng.random() < p) for g, p in (("a", 0.4), ("b", 0.9), ("none", 0.0)) for _ in range(150)]
    got = {r["g"]: r for r in ranking_quality(spark.createDataFrame(data, "g string, s double, y boolean"), ["g"], "s", "y").collect()}
    for g in ("a", "b", "none"):
        true, false = ([s for h, s, y in data if h == g and y is want] for want in (True, False))
        pairs = [1.0 if t > f else 0.5 if t == f else 0.0 for t in true for f in false]
        assert got[g]["auc"] == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
        assert got[g]["brier_score"] == pytest.approx(sum((1 - s) ** 2 for s in true) / 150 + sum(s**2 for s in false) / 150)
        assert got[g]["rows"] == 150


def test_ranking_in_parts_keeps_odd_scores_in_order(spark, monkeypatch):
    rng = random.Random(3)
    odd = [None, -math.inf, math.inf, math.nan, 0.0, -0.0, 7.0]
    data = [(g, rng.choice([rng.choice(odd), 0.25, rng.random(), rng.random() / 1e6]), rng.random() < 0.5) for g in "ab" for _ in range(300)]
    data += [("one", 0.5, True), ("one", 0.5, False), (None, 0.5, True)]
    totalled = []
    monkeypatch.setattr(evaluation, "running_totals", lambda rows, *rest: totalled.append(rows.count()) or running_totals(rows, *rest))
    got = {r["g"]: r for r in ranking_quality(spark.createDataFrame(data, "g string, s double, y boolean"), ["g"], "s", "y").collect()}
    place = lambda s: (0, 0) if s is None else (2, 0) if math.isnan(s) else (1, s)
    assert set(got) == {"a", "b", "one"}
    for g in got:
        true, false = ([place(s) for h, s, y in data if h == g and y is want] for want in (True, False))
        pairs = [1.0 if t > f else 0.5 if t == f else 0.0 for t in true for f in false]
        assert (got[g]["rows"], got[g]["auc"]) == (len(true) + len(false), pytest.approx(sum(pairs) / len(pairs)))
    # Totals across tasks come from a few parts of each group, not from every score.
    distinct = len({(g, place(s)) for g, s, _ in data})
    assert len(totalled) == 1 and totalled[0] < distinct / 5


def version(day: int, name: str, feature: str, weight: float) -> ModelVersion:
    return ModelVersion(datetime(2025, 1, day), name, CoefficientModel.from_terms([Term("1", feature, None, weight, 0.5)]))


def test_versions_without_labelled_rows_or_features(spark):
    frame = spark.createDataFrame([(1.0, None)], "x double, y boolean")
    got = rows(evaluate_versions(frame, F.col("y"), [version(1, "a", "X", 1.0), version(2, "b", "absent", 1.0)]))
    assert got == Counter([("a", True, 0, None, None), ("b", False, None, None, None)])
    assert rows(evaluate_versions(frame, F.col("y"), [version(2, "b", "absent", 1.0)])) == Counter([("b", False, None, None, None)])


def test_each_row_is_scored_by_the_version_in_service(spark):
    known = [version(5, "a", "x", 1.0), version(9, "b", "x", -2.0), version(9, "c", "x", 3.0), version(20, "d", "absent", 1.0)]
    moments = [None, datetime(2025, 1, 4), datetime(2025, 1, 5), datetime(2025, 1, 8, 23), datetime(2025, 1, 9), datetime(2025, 2, 1)]
    frame = spark.createDataFrame([(m, 0.1 * i) for i, m in enumerate(moments)], "at timestamp_ntz, x double")
    alone = {v.model_id: {r["at"]: r["target_1_PREDICTION"] for r in score(frame, v.model).collect()} for v in known[:3]}
    want = dict(zip(moments, [None, None, "a", "a", "c", "c"]))
    for served in (known, [*reversed(known), version(25, "e", "x", 9.0)]):
        got = {r["at"]: (r["model_id"], r["s"]) for r in score_as_of(frame, "at", served, "s").where("at is null or at < '2025-01-20'").collect()}
        assert got == {m: (v, alone[v][m] if v else None) for m, v in want.items() if m != moments[-1]}


def test_reasons_average_zero_and_ties_go_by_name(spark):
    terms = [Term("1", "(intercept)", None, 0.3), Term("1", "x", None, 0.1, 7.0), Term("1", "B", None, -0.1), Term("1", "c", "u", 0.5), Term("1", "c", "v", -1.5), Term("1", "x", "3.0", 2.0)]
    model = CoefficientModel.from_terms(terms)
    data = [(3.0, 3.0, "u"), (None, 2.0, "v"), (float("nan"), 1.0, None), (1.0, 0.0, "w"), (1.0, 0.0, "w")]
    frame = spark.createDataFrame(data, "x double, b double, c string")
    got = score_reasons(frame, model).collect()
    part = {
        "x": [0.1 * (7.0 if x is None or x != x else x) + (2.0 if x == 3.0 else 0.0) for x, _, _ in data],
        "b": [-0.1 * b for _, b, _ in data],
        "c": [{"u": 0.5, "v": -1.5}.get(c, 0.0) for _, _, c in data],
    }
    for i, r in enumerate(got):
        effects = {k: v[i] - sum(v) / len(v) for k, v in part.items()}
        order = sorted(effects, key=lambda k: (-round(abs(effects[k]), 12), k))
        assert [r[f"reason_{j}"] for j in (1, 2, 3)] == order
        assert [r[f"effect_{j}"] for j in (1, 2, 3)] == pytest.approx([effects[k] for k in order])
    assert score_reasons(frame.where("1 = 0"), model).count() == 0
    twins = CoefficientModel.from_terms([Term("1", "b", None, 1.0), Term("1", "a", None, 1.0)])
    tied = score_reasons(spark.createDataFrame([(0.1, 0.1), (0.7, 0.7)], "a double, b double"), twins).first()
    assert (tied["reason_1"], tied["reason_2"], tied["reason_3"]) == ("a", "b", None)


def test_drift_equals_a_plain_comparison(spark):
    rng = random.Random(4)
    saves = {("p", "one"): datetime(2025, 3, 1), ("p", "two"): datetime(2025, 6, 1), ("q", "late"): datetime(2026, 6, 1)}
    data = []
    for _ in range(400):
        at = datetime(2025, 1, 1) + timedelta(days=rng.randrange(365))
        data.append((at, rng.choice([None, float("nan"), -0.0, 0.0, rng.gauss(at.month, 3)]), rng.choice([None, "u", "U", " u", "v" if at.month > 4 else "u"]), rng.choice([None, Decimal(3)]) if at.month > 5 else None))
    terms = [(*m, "1", t, lv, 1.0, None, at) for m, at in saves.items() for t, lv in (("(intercept)", None), ("num", None), ("TXT", "u"), ("txt", None), ("Late", None), ("absent", None))]
    frame = spark.createDataFrame(data, "at timestamp_ntz, NUM double, txt string, late decimal(38,0)")
    store = spark.createDataFrame(terms, "project_id string, model_id string, class_label string, term string, level string, weight double, fill_value double, created_at timestamp_ntz")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in feature_drift(frame, "at", store).collect()}
    assert set(got) == {(*m, c) for m in saves for c in ("NUM", "txt", "late")}
    for (project, model, column), found in got.items():
        i = ["NUM", "txt", "late"].index(column) + 1
        sides = defaultdict(list)
        for r in data:
            sides[r[0] < saves[project, model]].append(r[i])
        before, after = ([v for v in sides[s] if v is not None and v == v] for s in (True, False))
        distance = None
        if before and after:
            if column == "txt":
                distance = sum(abs(before.count(v) / len(before) - after.count(v) / len(after)) for v in {*before, *after}) / 2
            else:
                distance = max(abs(sum(b <= v for b in before) / len(before) - sum(a <= v for a in after) / len(after)) for v in {*before, *after})
        missing = [1 - len(known) / len(sides[s]) if sides[s] else None for s, known in ((True, before), (False, after))]
        assert found == (len(sides[True]), len(sides[False]), *(pytest.approx(m) if m is not None else None for m in missing), None if distance is None else pytest.approx(distance))
    empty = feature_drift(frame.where("1 = 0"), "at", store).collect()
    assert {tuple(r)[3:] for r in empty} == {(0, 0, None, None, None)} and len(empty) == len(got)


def pooled(points: dict[float, list[float]]) -> dict[float, float]:
    """Rates that never fall, by merging neighbours that do."""
    blocks: list[list] = []
    for x in sorted(points):
        blocks.append([[x], sum(points[x]), len(points[x])])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            xs, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + xs, blocks[-1][1] + total, blocks[-1][2] + n]
    return {x: total / n for xs, total, n in blocks for x in xs}


def test_recalibrated_scores(spark):
    rng = random.Random(6)
    data = [(round(rng.random(), 2), None) for _ in range(60)] + [(-0.5, None), (1.5, None), (None, None)]
    data += [(s, rng.random() < s * s) for s in (round(rng.uniform(0.1, 0.9), 2) for _ in range(500))]
    frame = spark.createDataFrame(data, "s double, y boolean").repartition(5)
    points = defaultdict(list)
    for s, y in data:
        if y is not None:
            points[s].append(float(y))
    curve = pooled(points)
    known = sorted(curve)

    def expected(s: float) -> float:
        below, above = [x for x in known if x <= s], [x for x in known if x >= s]
        if not below or not above:
            return curve[(below or above)[-1 if below else 0]]
        a, b = below[-1], above[0]
        return curve[a] if a == b else curve[a] + (curve[b] - curve[a]) * (s - a) / (b - a)

    got = recalibrated(frame, "s", F.col("y")).collect()
    assert len(got) == len(data)
    for r in got:
        if r["s"] is not None:
            assert r["calibrated_score"] == pytest.approx(expected(r["s"]))
    labelled = [r for r in got if r["y"] is not None]
    assert sum(r["calibrated_score"] for r in labelled) == pytest.approx(sum(r["y"] for r in labelled))
    assert recalibrated(frame.where("y is null"), "s", F.col("y")).where("calibrated_score is not null").count() == 0


def test_fares_are_predicted_by_the_saved_model(spark, sf):
    got = jobs.regression_model_score(spark, sf)
    passengers = entry.table(spark, sf, "passenger_features")
    assert got.drop("target_PREDICTION").exceptAll(passengers.select(*got.columns[:-1])).count() == 0
    fits = F.col("FARE").between(0.0001, 1000.0)
    row = got.agg(F.count("target_PREDICTION"), F.avg(F.when(fits, F.pow(F.col("FARE") - F.col("target_PREDICTION"), 2))), F.var_pop(F.when(fits, F.col("FARE")))).first()
    assert row[0] == passengers.count() and row[1] <= 0.7 * row[2]
    assert got.groupBy(*jobs.FARE_FEATURES).agg(F.countDistinct("target_PREDICTION").alias("n")).where("n > 1").count() == 0


def test_the_chosen_saved_pipeline_scores(spark, sf):
    got = jobs.saved_pipeline_score(spark, sf)
    assert got.count() == entry.table(spark, sf, "passenger_features").count()
    assert got.groupBy("PCLASS", "GENDER").agg(F.countDistinct("target_1_PREDICTION").alias("n")).where("n > 1").count() == 0


def test_rows_without_a_key_are_set_aside_unchanged(spark):
    model = CoefficientModel.from_terms([Term("1", "gender", "female", 1.0), Term("1", "EMBARK_PORT", "NVR", 2.0), Term("1", "AGE", None, 0.1, 30.0), Term("1", "FARE", None, 0.01, 10.0)])
    at = datetime(2025, 5, 1)
    raw = [
        (Decimal(1), " F ", "nvr", 999.0, 5.0, at), (Decimal(2), "FEMALE", " NVR", -1.0, 5.0, at), (Decimal(3), "female", "NVR", 30.0, 5.0, at),
        (Decimal(3), "male", "x", 1.0, 1.0, at - timedelta(1)), (None, " F ", "nvr", 999.0, 5e6, at), (None, " F ", "nvr", 999.0, 5e6, at)]
    frame = spark.createDataFrame(raw, "PASSENGERID decimal(38,0), GENDER string, EMBARK_PORT string, AGE double, FARE double, LOADED_AT timestamp_ntz")
    ws = new_workspace(spark, "clean")
    jobs.score_clean(frame, model, ws.table("scores"), ws.table("quarantine"))
    got = {r[0]: r[1] for r in spark.table(ws.table("scores")).collect()}
    assert set(got) == {Decimal(1), Decimal(2), Decimal(3)} and len(set(got.values())) == 1
    assert rows(spark.table(ws.table("quarantine"))) == Counter(raw[4:])


def test_a_candidate_needs_both_outcomes_and_must_be_better(spark, sf, tmp_path):
    passengers = entry.table(spark, sf, "passenger_features")
    store, serving = SavedModelStore(str(tmp_path)), entry.model_store(spark, sf).load(*entry.OUTCOME_MODEL)
    one_sided = passengers.where("BOOKED_AT >= '2025-08-01' or OUTCOME = 1")
    got = jobs.retrain(one_sided, serving, store, "none", datetime(2025, 8, 1))
    assert got["candidate_auc"] is None and got["replaced"] is False and got["service_auc"] > 0.6
    got = jobs.retrain(passengers, serving, store, "new", datetime(2025, 8, 1))
    test = passengers.where("OUTCOME is not null and BOOKED_AT >= '2025-08-01'")
    assert got["test_rows"] == test.count()
    assert got["candidate_auc"] >= 0.70 and got["replaced"] == (got["candidate_auc"] > got["service_auc"])


def test_fitting_does_not_choose_the_training_rows_again(spark, sf, tmp_path, monkeypatch):
    plans, fit = [], jobs.fit_classifier

    def spy(train, *args):
        plans.append(train._jdf.queryExecution().toString())
        return fit(train, *args)

    monkeypatch.setattr(jobs, "fit_classifier", spy)
    serving = entry.model_store(spark, sf).load(*entry.OUTCOME_MODEL)
    jobs.retrain(entry.table(spark, sf, "passenger_features"), serving, SavedModelStore(str(tmp_path)), "new", datetime(2025, 8, 1))
    assert len(plans) == 1 and "Join" not in plans[0]
