"""Physical plans: scoring reads only what it needs and stays in one JVM stage."""

from __future__ import annotations

from scorewright.plans import entry as jobs


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_scoring_prunes_columns_and_adds_no_exchange(spark, sf, capsys):
    text = plan_text(jobs.scores(spark, sf), capsys)
    read = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    for name in ("PASSENGERID", "PCLASS", "AGE", "FARE", "PARTY_SIZE", "GENDER", "EMBARK_PORT"):
        assert name in read
    for name in ("FULLNAME", "SPECIAL_REQUESTS", "TICKETREF", "LOADED_AT"):
        assert name not in read
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "[codegen id : 1]" in text


def test_stored_filter_reaches_the_scan(spark, sf, capsys):
    text = plan_text(jobs.filtered_query_scoring(spark, sf), capsys)
    assert "PushedFilters: [IsNotNull(PCLASS), EqualTo(PCLASS,1)]" in text


def test_top_rows_merge_per_task_tops(spark, sf, capsys):
    text = plan_text(jobs.highest_scores_preview(spark, sf), capsys)
    assert "TakeOrderedAndProject" in text


def test_latest_row_limits_before_the_shuffle(spark, sf, capsys):
    jobs.register_sources(spark, sf)
    text = plan_text(jobs.latest_row_scoring(spark, sf), capsys)
    # A partial per-task limit keeps a hot key from reaching the shuffle with all its rows.
    assert "row_number(), 1, Partial" in text
    assert "Exchange" in text


def test_fitted_pipeline_scoring_stays_narrow(spark, sf, tmp_path, capsys):
    from pyspark.sql import functions as F

    from scorewright.operators.fitted import fit_classifier
    from scorewright.operators.models import SavedModelStore
    from scorewright.operators.scoring import score, select_scores

    passengers = jobs.table(spark, sf, "passenger_features")
    fitted = fit_classifier(passengers, F.col("OUTCOME") == 1, ["AGE", "FARE", "PCLASS"], ["GENDER"], max_iter=5)
    store = SavedModelStore(str(tmp_path / "models"))
    store.save(fitted, "p", "m")
    scored = select_scores(score(passengers, store.load("p", "m")), ["PASSENGERID"], ["target_1_PREDICTION"])
    text = plan_text(scored, capsys)
    read = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert read == "ReadSchema: struct<PASSENGERID:decimal(38,0),PCLASS:decimal(38,0),GENDER:string,AGE:double,FARE:double>"
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_source_preview_is_an_incremental_limit(spark, sf, capsys):
    text = plan_text(jobs.source_preview(spark, sf), capsys)
    assert "CollectLimit" in text
    assert "Exchange" not in text
