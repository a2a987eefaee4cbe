from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from rowcheck import assert_same_rows

from scorewright.operators.models import SavedModelStore
from scorewright.operators.scoring import score
from scorewright.plans import entry as jobs

# Each job next to the DuckDB SQL that states its result.
WITH_SQL = [
    (jobs.order_scoring, jobs.ORDER_SCORES_SQL),
    (jobs.model_score, jobs.MODEL_SCORE_SQL),
    (jobs.stored_model_score, jobs.STORED_MODEL_SCORES_SQL),
    (jobs.multiclass_model_score, jobs.MULTICLASS_SCORES_SQL),
    (jobs.model_feature_check, jobs.MODEL_FEATURES_SQL),
    (jobs.score_projection, jobs.PASSENGER_SCORES_SQL),
    (jobs.warehouse_query_scan, jobs.SECOND_HALF_SQL),
    (jobs.catalog_query_scan, jobs.HOT_AGENT_SQL),
    (jobs.stored_query_scan, jobs.ALL_PASSENGERS_SQL),
    (jobs.stored_query_full_text_scan, jobs.COMMENTED_COLUMNS_SQL),
    (jobs.ordered_score_preview, jobs.ORDERED_PREVIEW_SQL),
    (jobs.highest_scores_preview, jobs.HIGHEST_PREVIEW_SQL),
    (jobs.batch_scoring_job, jobs.PASSENGER_SCORES_SQL),
    (jobs.filtered_query_scoring, jobs.FIRST_CLASS_SCORES_SQL),
    (jobs.latest_row_scoring, jobs.LATEST_ROW_SCORES_SQL),
    (jobs.run_settings_validation, jobs.SETTINGS_REPORT_SQL),
    (jobs.score_change_report, jobs.SCORE_CHANGES_SQL),
    (jobs.score_calibration, jobs.SCORE_CALIBRATION_SQL),
    (jobs.score_cache, jobs.SCORE_CACHE_SQL),
    (jobs.stored_query_validation, jobs.STORED_QUERY_VALIDATION_SQL),
    (jobs.score_run_summary, jobs.SCORE_RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_job_matches_sql(spark, sf, duck, job, sql):
    assert_same_rows(job(spark, sf), duck.sql(sql))


def test_csv_readback_recovers_rows(spark, sf, duck):
    assert_same_rows(jobs.score_csv_readback(spark, sf), duck.sql("SELECT * FROM prior_scores"))


def test_written_count_and_cache(spark, sf, duck):
    n = duck.sql("SELECT count(*) FROM passenger_features").fetchall()[0][0]
    assert jobs.written_count(spark, sf).collect()[0]["written_count"] == n
    cached = jobs.score_cache(spark, sf)
    assert {r["written_count"] for r in cached.select("written_count").distinct().collect()} == {n}
    assert_same_rows(cached.drop("written_count"), duck.sql(jobs.PASSENGER_SCORES_SQL))


@pytest.mark.parametrize("job", [jobs.preview_scores, jobs.interactive_scoring_session])
def test_score_previews_are_rows_of_the_result(spark, sf, job):
    got = job(spark, sf)
    assert got.count() == 20
    assert got.exceptAll(jobs.scores(spark, sf)).count() == 0


def test_source_preview_rows_are_source_rows(spark, sf):
    got = jobs.source_preview(spark, sf)
    assert got.count() == 20
    assert got.exceptAll(jobs.table(spark, sf, "passenger_features")).count() == 0


def test_stored_query_validation(spark, sf):
    got = {r["query_id"]: (r["line_count"], r["accepted"]) for r in jobs.stored_query_validation(spark, sf).collect()}
    lines = jobs.table(spark, sf, "query_texts").groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in lines} == {k: v[0] for k, v in got.items()}
    assert {k for k, v in got.items() if not v[1]} == {6, 7, 14}


def test_replay_writes_only_complete_runs(spark, sf, duck):
    got = {r["run_id"]: (r["written"], r["rows_written"]) for r in jobs.run_request_replay(spark, sf).collect()}
    n = duck.sql("SELECT count(*) FROM passenger_features").fetchall()[0][0]
    hot = duck.sql(jobs.HOT_AGENT_SQL.replace("SELECT *", "SELECT count(*)")).fetchall()[0][0]
    written = {k: v for k, v in got.items() if v[0]}
    assert written == {700013: (True, n), 700026: (True, n), 700117: (True, n), 700299: (True, hot), 700312: (True, n)}
    assert all(v == (False, None) for k, v in got.items() if k not in written)
    assert len(got) == duck.sql("SELECT count(*) FROM run_requests").fetchall()[0][0]


def test_fitted_model_ranks_outcomes(spark, sf, tmp_path):
    passengers = jobs.table(spark, sf, "passenger_features")
    model = jobs.fitted_outcome_model(spark, passengers)
    scored = score(passengers, model)
    assert scored.count() == passengers.count()
    assert scored.where(~F.col("target_1_PREDICTION").between(0.0, 1.0)).count() == 0
    labeled = scored.where(F.col("OUTCOME").isNotNull()).withColumn("label", (F.col("OUTCOME") == 1).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="target_1_PREDICTION", labelCol="label").evaluate(labeled)
    assert auc >= 0.70
    features = list(jobs.OUTCOME_NUMERIC + jobs.OUTCOME_CATEGORICAL)
    spread = scored.groupBy(*features).agg(F.countDistinct("target_1_PREDICTION").alias("n")).where("n > 1")
    assert spread.count() == 0
    store = SavedModelStore(str(tmp_path / "models"))
    store.save(model, "p", "again")
    again = score(passengers, store.load("p", "again"))
    assert scored.select("target_1_PREDICTION").exceptAll(again.select("target_1_PREDICTION")).count() == 0


def test_fitted_model_score_keeps_every_row(spark, sf):
    got = jobs.fitted_model_score(spark, sf)
    assert got.columns == ["PASSENGERID", "target_1_PREDICTION"]
    assert got.count() == jobs.table(spark, sf, "passenger_features").count()


def test_fitted_model_holds_up_on_held_out_passengers(spark, sf, tmp_path):
    from scorewright.operators.fitted import fit_classifier

    passengers = jobs.table(spark, sf, "passenger_features").where(F.col("OUTCOME").isNotNull())
    # Split by a hash of the whole row so copies of a row land on the same side.
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in passengers.columns]), F.lit(5))
    train, held_out = passengers.where(bucket != 0), passengers.where(bucket == 0)
    fitted = fit_classifier(
        train, F.col("OUTCOME") == 1, list(jobs.OUTCOME_NUMERIC), list(jobs.OUTCOME_CATEGORICAL)
    )
    store = SavedModelStore(str(tmp_path / "models"))
    store.save(fitted, "p", "held_out")
    scored = score(held_out, store.load("p", "held_out")).withColumn("label", (F.col("OUTCOME") == 1).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="target_1_PREDICTION", labelCol="label").evaluate(scored)
    assert auc >= 0.70
