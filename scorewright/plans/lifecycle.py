"""Jobs around the scoring run: deliveries, releases and audits of scores and models.

Each takes a SparkSession and the folder of tables that ``scorewright.plans.entry``
describes. The ``*_SQL`` constants state the same results in DuckDB's dialect.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.literals import literal_rows
from scorewright.operators.drift import feature_drift
from scorewright.operators.evaluation import evaluate_versions, ranking_quality, score_as_of
from scorewright.operators.features import known_outcomes, plain, repaired
from scorewright.operators.fitted import fit_amount, fit_classifier
from scorewright.operators.models import CoefficientModel, SavedModelStore
from scorewright.operators.publishing import publish, update_published
from scorewright.operators.reasons import score_reasons
from scorewright.operators.recalibration import recalibrated
from scorewright.operators.scoring import AMOUNT, score, score_stored
from scorewright.plans.entry import KEY, OUTCOME_CATEGORICAL, OUTCOME_MODEL, OUTCOME_NUMERIC, PASSENGER_SUM, SCORE, model_score, model_store, table
from scorewright.workspace import new_workspace, stored

# The outcome score of each passenger loaded since the given moment: that of the newest row, the highest of several.
DELIVERED_SCORES_SQL = """
SELECT PASSENGERID, target_1_PREDICTION
FROM (SELECT p.PASSENGERID, p.LOADED_AT, 1e0 / (1e0 + exp(-{sum})) AS target_1_PREDICTION
      FROM passenger_features p WHERE p.LOADED_AT >= TIMESTAMP '2025-12-01 00:00:00')
QUALIFY row_number() OVER (PARTITION BY PASSENGERID ORDER BY LOADED_AT DESC, target_1_PREDICTION DESC) = 1
""".format(sum=PASSENGER_SUM.format(project="voyage_outcome", model="'m202503'", label="1"))

# The earlier scores of everyone else, and the delivered ones.
RESCORED_SQL = f"""
WITH d AS ({DELIVERED_SCORES_SQL})
SELECT * FROM prior_scores o WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.PASSENGERID IS NOT DISTINCT FROM o.PASSENGERID)
UNION ALL SELECT * FROM d
"""


def newest_scores(scored: DataFrame) -> DataFrame:
    """One row per passenger: the score of the row loaded last, the highest of several. Null keys are one passenger."""
    return scored.groupBy(KEY).agg(F.max(F.struct("LOADED_AT", SCORE))[SCORE].alias(SCORE))


def rescore_delivery(passengers: DataFrame, model: Transformer, since: datetime, name: str) -> str | None:
    """Bring the published score table ``name`` up to date after a delivery.

    Only rows loaded at or after ``since`` are scored. Each of their passengers gets one row,
    the score of the row loaded last (of several, the highest), in place of all earlier ones.
    Returns the new version of the table, or None when nothing was delivered."""
    delivered = passengers.where(F.col("LOADED_AT") >= F.lit(since).cast(passengers.schema["LOADED_AT"].dataType))
    return update_published(newest_scores(score(delivered, model)), name, KEY)


_VERSIONS = """v AS (
  SELECT model_id, max(created_at) AS saved_at,
         bool_and(term = '(intercept)' OR lower(term) IN (SELECT lower(column_name) FROM (DESCRIBE passenger_features))) AS can_score
  FROM model_terms WHERE project_id = 'voyage_outcome' GROUP BY model_id)"""
_VERSION_SCORE = "1e0 / (1e0 + exp(-{}))".format(PASSENGER_SUM.format(project="voyage_outcome", model="v.model_id", label="1"))

# Every version on the passengers with a known outcome; ranks with ties at their middle give the area under the curve.
VERSION_EVALUATION_SQL = f"""
WITH {_VERSIONS},
s AS (SELECT v.model_id, p.OUTCOME = 1 AS y, {_VERSION_SCORE} AS s FROM passenger_features p, v WHERE v.can_score AND p.OUTCOME IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY model_id ORDER BY s) + (count(*) OVER (PARTITION BY model_id, s) - 1) / 2e0 AS place FROM s),
e AS (SELECT model_id, count(*) AS n, count(*) FILTER (WHERE y) AS p, sum(place) FILTER (WHERE y) AS places,
             avg((s - CAST(y AS INTEGER)) * (s - CAST(y AS INTEGER))) AS brier FROM r GROUP BY model_id)
SELECT v.model_id, v.can_score, CASE WHEN v.can_score THEN coalesce(n, 0) END AS labelled_rows,
       CASE WHEN p > 0 AND p < n THEN (places - p * (p + 1) / 2e0) / (CAST(p AS DOUBLE) * (n - p)) END AS auc, brier AS brier_score
FROM v LEFT JOIN e ON v.model_id = e.model_id
"""


def model_version_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of the outcome model on the passengers whose outcome is known, to choose the one to serve."""
    return evaluate_versions(table(spark, data_dir, "passenger_features"), F.col("OUTCOME") == 1, model_store(spark, data_dir).versions(OUTCOME_MODEL[0]))


# Each row's newest version saved by the time it was loaded, and the score under it.
POINT_IN_TIME_SQL = f"""
WITH {_VERSIONS},
t AS (SELECT *, coalesce(lead(saved_at) OVER (ORDER BY saved_at, model_id), TIMESTAMP '9999-01-01') AS until FROM v WHERE can_score)
SELECT p.PASSENGERID, p.LOADED_AT, v.model_id, {_VERSION_SCORE} AS target_1_PREDICTION
FROM passenger_features p JOIN t v ON p.LOADED_AT >= v.saved_at AND p.LOADED_AT < v.until
UNION ALL
SELECT PASSENGERID, LOADED_AT, NULL, NULL FROM passenger_features WHERE LOADED_AT < coalesce((SELECT min(saved_at) FROM t), TIMESTAMP '9999-01-01')
"""


def point_in_time_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score every row had when it was loaded, for an audit of past decisions."""
    versions = model_store(spark, data_dir).versions(OUTCOME_MODEL[0])
    return score_as_of(table(spark, data_dir, "passenger_features"), "LOADED_AT", versions, SCORE).select(KEY, "LOADED_AT", "model_id", SCORE)


# What the terms on each feature of the outcome model add to a row's sum, and how far that is from its mean.
SCORE_REASONS_SQL = """
WITH parts AS (
  SELECT row_number() OVER () AS row, PASSENGERID,
    1.55e0 * coalesce(CAST(GENDER = 'female' AS INTEGER), 0) AS GENDER,
    coalesce(CASE EMBARK_PORT WHEN 'NVR' THEN 0.08e0 WHEN 'KSL' THEN -0.21e0 END, 0e0) AS EMBARK_PORT,
    -0.62e0 * coalesce(CAST(PCLASS AS DOUBLE), 3e0) AS PCLASS,
    -0.12e0 * coalesce(CAST(PARTY_SIZE AS DOUBLE), 1e0) AS PARTY_SIZE,
    -0.021e0 * CASE WHEN AGE IS NULL OR isnan(AGE) THEN 29.5e0 ELSE AGE END AS AGE,
    0.0031e0 * CASE WHEN FARE IS NULL OR isnan(FARE) THEN 14.5e0 ELSE FARE END AS FARE
  FROM passenger_features),
effects AS (
  SELECT row, name, part - avg(part) OVER (PARTITION BY name) AS effect
  FROM (UNPIVOT parts ON GENDER, EMBARK_PORT, PCLASS, PARTY_SIZE, AGE, FARE INTO NAME name VALUE part)),
ranked AS (SELECT row, array_agg({'reason': name, 'effect': effect} ORDER BY round(abs(effect), 12) DESC, name) AS r FROM effects GROUP BY row)
SELECT PASSENGERID, 1e0 / (1e0 + exp(-(-0.75e0 + GENDER + EMBARK_PORT + PCLASS + PARTY_SIZE + AGE + FARE))) AS target_1_PREDICTION,
       r[1].reason AS reason_1, r[1].effect AS effect_1, r[2].reason AS reason_2, r[2].effect AS effect_2, r[3].reason AS reason_3, r[3].effect AS effect_3
FROM parts JOIN ranked USING (row)
"""


def passenger_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's outcome score with the three features that moved it most."""
    reasons = score_reasons(table(spark, data_dir, "passenger_features"), model_store(spark, data_dir).load(*OUTCOME_MODEL))
    return reasons.select(KEY, SCORE, *(f"{c}_{i}" for i in (1, 2, 3) for c in ("reason", "effect")))


# Shares of each value before and after a model was saved: half their summed differences for texts, the widest gap of the running shares for numbers.
FEATURE_DRIFT_SQL = """
WITH columns AS (SELECT column_name FROM (DESCRIBE passenger_features)),
saved AS (SELECT project_id, model_id, max(created_at) AS saved_at FROM model_terms GROUP BY ALL),
uses AS (
  SELECT t.project_id, t.model_id, c.column_name, saved_at, bool_or(t.level IS NOT NULL) AS by_text
  FROM model_terms t JOIN saved USING (project_id, model_id) JOIN columns c ON lower(t.term) = lower(c.column_name) GROUP BY ALL),
cells AS (
  SELECT LOADED_AT, column_name, nullif(value, 'nan') AS value
  FROM (SELECT LOADED_AT, COLUMNS(* EXCLUDE (LOADED_AT))::VARCHAR FROM passenger_features)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (LOADED_AT))))),
tallies AS (
  SELECT project_id, model_id, column_name, by_text, value, CASE WHEN NOT by_text THEN TRY_CAST(value AS DOUBLE) END AS number,
         count(*) FILTER (WHERE LOADED_AT < saved_at) AS b, count(*) FILTER (WHERE LOADED_AT >= saved_at) AS a
  FROM cells JOIN uses USING (column_name) GROUP BY ALL),
totals AS (
  SELECT project_id, model_id, column_name, sum(b) AS before_rows, sum(a) AS after_rows,
         sum(b) FILTER (WHERE value IS NOT NULL) AS kb, sum(a) FILTER (WHERE value IS NOT NULL) AS ka FROM tallies GROUP BY ALL),
gaps AS (
  SELECT project_id, model_id, column_name, by_text, b / nullif(kb, 0) - a / nullif(ka, 0) AS gap,
         sum(b) OVER upto / nullif(kb, 0) - sum(a) OVER upto / nullif(ka, 0) AS running
  FROM tallies JOIN totals USING (project_id, model_id, column_name) WHERE value IS NOT NULL
  WINDOW upto AS (PARTITION BY project_id, model_id, column_name ORDER BY number))
SELECT project_id, model_id, column_name, CAST(before_rows AS BIGINT) AS before_rows, CAST(after_rows AS BIGINT) AS after_rows,
       1 - coalesce(kb, 0) / nullif(before_rows, 0) AS before_missing, 1 - coalesce(ka, 0) / nullif(after_rows, 0) AS after_missing,
       CASE WHEN bool_or(by_text) THEN sum(abs(gap)) / 2 ELSE max(abs(running)) END AS distance
FROM totals LEFT JOIN gaps USING (project_id, model_id, column_name) GROUP BY ALL
"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the inputs of every saved model have moved since it was saved."""
    return feature_drift(table(spark, data_dir, "passenger_features"), "LOADED_AT", table(spark, data_dir, "model_terms"))


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's outcome score, and what it should have been by the outcomes known so far."""
    return recalibrated(model_score(spark, data_dir), SCORE, F.col("OUTCOME") == 1).select(KEY, SCORE, "calibrated_score")


def saved_pipeline_score(spark: SparkSession, data_dir: str, model_id: str = "brief") -> DataFrame:
    """Fit a small and a full outcome model, save both, and score every passenger with the one chosen by its id."""
    passengers = table(spark, data_dir, "passenger_features")
    store = SavedModelStore(new_workspace(spark, "saved_models").path("/models"))
    for name, numeric, categorical in (("brief", ("PCLASS",), ("GENDER",)), ("full", OUTCOME_NUMERIC, OUTCOME_CATEGORICAL)):
        store.save(fit_classifier(passengers, F.col("OUTCOME") == 1, numeric, categorical), OUTCOME_MODEL[0], name)
    return score_stored(passengers, store, OUTCOME_MODEL[0], model_id).select(KEY, "PCLASS", "GENDER", SCORE)


FARE_FEATURES = ("PCLASS", "PARTY_SIZE", "DEPENDENTS", "EMBARK_PORT")


def regression_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare to expect of each passenger, from a saved model of plausible fares (above 0, at most 1000)."""
    passengers = table(spark, data_dir, "passenger_features")
    fare = F.when((F.col("FARE") > 0) & (F.col("FARE") <= 1000), F.col("FARE"))
    store = SavedModelStore(new_workspace(spark, "fare_model").path("/models"))
    store.save(fit_amount(passengers, fare, FARE_FEATURES[:3], FARE_FEATURES[3:]), "fares", "tree")
    return score_stored(passengers, store, "fares", "tree").select(KEY, "FARE", *FARE_FEATURES, AMOUNT)


# Scores of repaired rows: the newest of each passenger, none without a key.
CLEAN_SCORES_SQL = """
WITH passengers AS (
  SELECT * REPLACE (
    CASE WHEN lower(trim(GENDER)) IN ('f', 'female') THEN 'female' ELSE GENDER END AS GENDER,
    CASE WHEN upper(trim(EMBARK_PORT)) IN ('NVR', 'KSL') THEN upper(trim(EMBARK_PORT)) ELSE EMBARK_PORT END AS EMBARK_PORT,
    CASE WHEN AGE BETWEEN 0 AND 120 THEN AGE END AS AGE, CASE WHEN FARE BETWEEN 0 AND 1000 THEN FARE END AS FARE)
  FROM passenger_features WHERE PASSENGERID IS NOT NULL),
s AS (SELECT p.PASSENGERID, p.LOADED_AT, 1e0 / (1e0 + exp(-{sum})) AS target_1_PREDICTION FROM passengers p)
SELECT PASSENGERID, target_1_PREDICTION FROM s
QUALIFY row_number() OVER (PARTITION BY PASSENGERID ORDER BY LOADED_AT DESC, target_1_PREDICTION DESC) = 1
""".format(sum=PASSENGER_SUM.format(project="voyage_outcome", model="'m202503'", label="1"))


def score_clean(passengers: DataFrame, model: CoefficientModel, scores: str, quarantine: str) -> None:
    """Publish one score per passenger from repaired features; rows without a key go, as they came, to ``quarantine``.

    GENDER and EMBARK_PORT match the model's levels ignoring case and outer spaces, and F is
    female; ages outside 0 to 120 and fares outside 0 to 1000 count as missing."""
    publish(passengers.where(F.col(KEY).isNull()), quarantine)
    clean = repaired(passengers.where(F.col(KEY).isNotNull()), model, {"AGE": (0, 120), "FARE": (0, 1000)}, {"GENDER": {"f": "female"}})
    publish(newest_scores(score(clean, model)), scores)


def clean_passenger_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trustworthy outcome score per passenger from the raw feature extract."""
    ws = new_workspace(spark, "clean")
    model = model_store(spark, data_dir).load(*OUTCOME_MODEL)
    score_clean(table(spark, data_dir, "passenger_features"), model, ws.table("passenger_scores"), ws.table("passengers_without_key"))
    return spark.table(ws.table("passenger_scores"))


def retrain(passengers: DataFrame, serving: Transformer, store: SavedModelStore, model_id: str, since: datetime) -> dict:
    """Train a new outcome model, test it against the one in service and say whether it should replace it.

    Test rows are those with a known outcome booked at or after ``since``; training rows are all
    others, but for passengers who also have a test row. The candidate is saved as ``model_id``
    and tested as read back. It is better if it ranks the test rows better; it is not trained,
    and not better, when the training rows hold one outcome only."""
    labelled = passengers.where("OUTCOME is not null").withColumn("_label", F.col("OUTCOME") == 1)
    later = F.col("BOOKED_AT") >= F.lit(since).cast(passengers.schema["BOOKED_AT"].dataType)
    test = labelled.where(later)
    earlier = labelled.where(~later).join(test.select(KEY).distinct(), KEY, "left_anti")
    models = {"service": serving}
    # Fitting reads its rows many times: they are chosen once and stored, with what the model needs.
    with stored(earlier.select(*OUTCOME_NUMERIC, *OUTCOME_CATEGORICAL, "_label")) as train:
        kinds = train.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("_label").alias("labels")).first()
        if kinds["labels"] == 2:
            store.save(fit_classifier(train, F.col("_label"), OUTCOME_NUMERIC, OUTCOME_CATEGORICAL), OUTCOME_MODEL[0], model_id)
            models["candidate"] = store.load(OUTCOME_MODEL[0], model_id)
    scored = [score(test, m).select(F.lit(name).alias("model"), F.col(SCORE), "_label") for name, m in models.items()]
    auc = {r["model"]: r["auc"] for r in ranking_quality(reduce(DataFrame.unionByName, scored), ["model"], SCORE, "_label").collect()}
    service, candidate = auc.get("service"), auc.get("candidate")
    better = candidate is not None and service is not None and candidate > service
    return {"training_rows": kinds["rows"], "test_rows": test.count(), "service_auc": service, "candidate_auc": candidate, "replaced": better}


def model_retraining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the outcome model on bookings before August 2025 and keep the better version in service."""
    ws = new_workspace(spark, "retraining")
    serving = model_store(spark, data_dir).load(*OUTCOME_MODEL)
    result = retrain(table(spark, data_dir, "passenger_features"), serving, SavedModelStore(ws.path("/models")), "retrained", datetime(2025, 8, 1))
    in_service = "retrained" if result["replaced"] else OUTCOME_MODEL[1]
    publish(literal_rows(spark, [(OUTCOME_MODEL[0], in_service)], "project_id string, model_id string"), ws.table("models_in_service"))
    return literal_rows(spark, [tuple(result.values())], "training_rows bigint, test_rows bigint, service_auc double, candidate_auc double, replaced boolean")


# Outcomes of an agent's earlier bookings that were loaded before each booking.
AGENT_HISTORY_SQL = """
WITH p AS (SELECT *, nullif(lower(trim(BOOKING_AGENT)), '') AS agent, row_number() OVER () AS row FROM passenger_features),
h AS (SELECT agent, greatest(BOOKED_AT, LOADED_AT) AS known, OUTCOME = 1 AS y FROM p WHERE OUTCOME IS NOT NULL AND agent IS NOT NULL)
SELECT any_value(p.PASSENGERID) AS PASSENGERID, any_value(p.BOOKING_AGENT) AS BOOKING_AGENT, any_value(p.BOOKED_AT) AS BOOKED_AT,
       count(h.y) AS agent_outcomes, avg(CAST(h.y AS DOUBLE)) AS agent_outcome_rate
FROM p LEFT JOIN h ON p.agent = h.agent AND h.known < p.BOOKED_AT GROUP BY p.row
"""


def agent_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passenger with the record of their booking agent as known when they booked."""
    agent = F.nullif(plain(F.col("BOOKING_AGENT")), F.lit(""))
    known = F.greatest("BOOKED_AT", "LOADED_AT")
    rows = table(spark, data_dir, "passenger_features").select(KEY, "BOOKING_AGENT", "BOOKED_AT", "LOADED_AT", "OUTCOME")
    return known_outcomes(rows, agent, "BOOKED_AT", known, F.col("OUTCOME") == 1, ("agent_outcomes", "agent_outcome_rate")).drop("LOADED_AT", "OUTCOME")
