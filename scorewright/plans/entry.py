"""Scoring jobs over a folder of Parquet tables, one function per job.

Each function takes a SparkSession and the folder holding the tables
(``<folder>/<name>.parquet``) and returns a lazy DataFrame. The folder holds:

* ``passenger_features`` -- the feature extract the models score;
* ``orders`` -- order facts, scored by the ``orders`` models;
* ``model_terms`` -- the coefficient model store (one row per term);
* ``query_texts`` -- stored SQL files, one row per line;
* ``run_requests`` -- submitted job settings;
* ``prior_scores`` -- key-and-score rows left by an earlier run.

Jobs that write create their own run folder and catalog database on the
session's shared storage (see ``scorewright.workspace``), register the source
tables as views under their own names and then run the job as a scheduler
would. The ``*_SQL`` constants state, in DuckDB's dialect over the same tables,
what the matching job returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.literals import literal_rows
from scorewright.functions.sqltext import query_checks
from scorewright.operators.fitted import fit_classifier
from scorewright.operators.models import SavedModelStore, TermTableStore
from scorewright.operators.monitoring import calibration, run_summary, score_changes
from scorewright.operators.results import cached, preview, top_rows
from scorewright.operators.scoring import feature_check, score, select_scores
from scorewright.operators.sinks import read_csv, write_counted, write_csv, write_table
from scorewright.plans.job import JobEnvironment, JobSpec, run_interactive, run_job
from scorewright.plans.replay import replay_requests, settings_report
from scorewright.sources.query import read_query
from scorewright.sources.stored import QueryLines, read_stored_query, stored_query_text
from scorewright.workspace import Workspace, new_workspace

# The production model of the passenger outcome project and the order model.
OUTCOME_MODEL = ("voyage_outcome", "m202503")
ORDER_MODEL = ("orders", "v1")
KEY = "PASSENGERID"
SCORE = "target_1_PREDICTION"
SCORE_SCHEMA = "PASSENGERID decimal(38,0), target_1_PREDICTION double"
SOURCE_TABLES = ("passenger_features", "orders", "customer")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def register_sources(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> None:
    """Expose the source tables to SQL under their own names."""
    for name in names:
        table(spark, data_dir, name).createOrReplaceTempView(name)


def model_store(spark: SparkSession, data_dir: str) -> TermTableStore:
    return TermTableStore(table(spark, data_dir, "model_terms"))


def query_files(spark: SparkSession, data_dir: str) -> QueryLines:
    """Stored query files, addressed by file path."""
    return QueryLines(table(spark, data_dir, "query_texts"))


def query_by_id(spark: SparkSession, data_dir: str) -> QueryLines:
    """Stored query files, addressed by query id."""
    return QueryLines(table(spark, data_dir, "query_texts"), path_col="query_id")


def query_text(spark: SparkSession, data_dir: str, query_id: int, first_line_only: bool = False) -> str:
    return stored_query_text(spark, query_id, query_by_id(spark, data_dir), first_line_only)


def scores(spark: SparkSession, data_dir: str, model=OUTCOME_MODEL) -> DataFrame:
    """Key and class-1 probability of every passenger row."""
    scored = score(table(spark, data_dir, "passenger_features"), model_store(spark, data_dir).load(*model))
    return select_scores(scored, [KEY], [SCORE])


def environment(spark: SparkSession, data_dir: str, ws: Workspace) -> JobEnvironment:
    """Models and queries from the folder; destinations inside the run's workspace."""
    store = model_store(spark, data_dir)
    return JobEnvironment(
        models=lambda root: store,
        queries=query_files(spark, data_dir),
        locate=ws.path,
        table_name=ws.table,
    )


def request_settings(spark: SparkSession, data_dir: str, run_id: int) -> str:
    rows = table(spark, data_dir, "run_requests").where(F.col("run_id") == F.lit(run_id)).select("settings").collect()
    if len(rows) != 1:
        raise LookupError(f"no single run request {run_id}")
    return rows[0]["settings"]


def destination_rows(spark: SparkSession, spec: JobSpec, ws: Workspace) -> DataFrame:
    """What a run's destination holds, read back with the score schema."""
    if spec.sink == "csv":
        return read_csv(spark, ws.path(spec.output_location), SCORE_SCHEMA)
    return spark.table(ws.table(spec.output_table))


# ----------------------------------------------------------------- scoring


ORDER_SCORES_SQL = """
SELECT o_orderkey,
       1e0 / (1e0 + exp(-(
           -1.25e0
           + 4e-6 * CASE WHEN o_totalprice IS NULL OR isnan(o_totalprice)
                         THEN 250000e0 ELSE o_totalprice END
           + CASE o_orderpriority WHEN '1-URGENT' THEN 0.8e0
                                  WHEN '2-HIGH' THEN 0.4e0 ELSE 0e0 END
       ))) AS target_1_PREDICTION
FROM orders
"""


def order_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of class 1 for every order under the orders v1 model."""
    scored = score(table(spark, data_dir, "orders"), model_store(spark, data_dir).load(*ORDER_MODEL))
    return select_scores(scored, ["o_orderkey"], [SCORE])


# Linear sum of one passenger row under one model and class, from the term table.
PASSENGER_SUM = """(
  SELECT coalesce(sum(CASE
    WHEN m.term = '(intercept)' THEN m.weight
    WHEN m.level IS NULL THEN m.weight * coalesce(
      CASE WHEN isnan(v.x) THEN NULL ELSE v.x END, coalesce(m.fill_value, 0e0))
    WHEN m.level = v.t THEN m.weight
    ELSE 0e0 END), 0e0)
  FROM model_terms m,
       LATERAL (SELECT
         CASE upper(m.term)
           WHEN 'PCLASS' THEN CAST(p.PCLASS AS DOUBLE) WHEN 'AGE' THEN p.AGE
           WHEN 'PARTY_SIZE' THEN CAST(p.PARTY_SIZE AS DOUBLE)
           WHEN 'DEPENDENTS' THEN CAST(p.DEPENDENTS AS DOUBLE)
           WHEN 'FARE' THEN p.FARE WHEN 'OUTCOME' THEN CAST(p.OUTCOME AS DOUBLE) END AS x,
         CASE upper(m.term)
           WHEN 'GENDER' THEN p.GENDER WHEN 'EMBARK_PORT' THEN p.EMBARK_PORT
           WHEN 'BOOKING_AGENT' THEN p.BOOKING_AGENT WHEN 'CABIN' THEN p.CABIN
           WHEN 'TICKETREF' THEN p.TICKETREF WHEN 'FULLNAME' THEN p.FULLNAME
           WHEN 'PCLASS' THEN CAST(p.PCLASS AS VARCHAR) END AS t) v
  WHERE m.project_id = '{project}' AND m.model_id = {model} AND m.class_label = '{label}'
)"""


def _logistic_sql(columns: str, model_id: str, source: str = "passenger_features") -> str:
    linear = PASSENGER_SUM.format(project="voyage_outcome", model=f"'{model_id}'", label="1")
    return f"SELECT {columns}, 1e0 / (1e0 + exp(-{linear})) AS target_1_PREDICTION FROM {source} p"


# Key and outcome probability of every passenger row (model voyage_outcome/m202503).
PASSENGER_SCORES_SQL = _logistic_sql("p.PASSENGERID", "m202503")
# Every passenger column plus the outcome probability.
MODEL_SCORE_SQL = _logistic_sql("p.*", "m202503")
# Every passenger column plus the probability under model version m202509.
STORED_MODEL_SCORES_SQL = _logistic_sql("p.*", "m202509")
# Scores of first-class passengers only.
FIRST_CLASS_SCORES_SQL = _logistic_sql(
    "p.PASSENGERID", "m202503", "(SELECT * FROM passenger_features WHERE PCLASS = 1)"
)
# Scores of the latest loaded row of each passenger (null keys form one group).
LATEST_ROW_SCORES_SQL = _logistic_sql(
    "p.PASSENGERID",
    "m202503",
    "(SELECT * FROM passenger_features QUALIFY row_number() OVER "
    "(PARTITION BY PASSENGERID ORDER BY LOADED_AT DESC) = 1)",
)

MULTICLASS_SCORES_SQL = f"""
WITH s AS (
  SELECT p.PASSENGERID,
         {PASSENGER_SUM.format(project='travel_purpose', model="'mc1'", label='leisure')} AS l,
         {PASSENGER_SUM.format(project='travel_purpose', model="'mc1'", label='business')} AS b,
         {PASSENGER_SUM.format(project='travel_purpose', model="'mc1'", label='family')} AS f
  FROM passenger_features p)
SELECT PASSENGERID,
       exp(l) / (exp(l) + exp(b) + exp(f)) AS target_leisure_PREDICTION,
       exp(b) / (exp(l) + exp(b) + exp(f)) AS target_business_PREDICTION,
       exp(f) / (exp(l) + exp(b) + exp(f)) AS target_family_PREDICTION
FROM s
"""


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passenger row and column plus its outcome probability."""
    return score(table(spark, data_dir, "passenger_features"), model_store(spark, data_dir).load(*OUTCOME_MODEL))


def stored_model_score(spark: SparkSession, data_dir: str, model_id: str = "m202509") -> DataFrame:
    """Every passenger row scored by the saved outcome model version ``model_id``."""
    model = model_store(spark, data_dir).load("voyage_outcome", model_id)
    return score(table(spark, data_dir, "passenger_features"), model)


def multiclass_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and one probability per travel purpose (leisure, business, family)."""
    model = model_store(spark, data_dir).load("travel_purpose", "mc1")
    scored = score(table(spark, data_dir, "passenger_features"), model)
    labels = [lb for lb in ("leisure", "business", "family") if lb in model.labels()]
    labels += [lb for lb in model.labels() if lb not in labels]
    return select_scores(scored, [KEY], [f"target_{lb}_PREDICTION" for lb in labels])


def score_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the key and the score of the scored passenger table."""
    return select_scores(model_score(spark, data_dir), [KEY], [SCORE])


MODEL_FEATURES_SQL = """
WITH cols AS (SELECT column_name FROM (DESCRIBE passenger_features)),
     t AS (SELECT DISTINCT project_id, model_id, term FROM model_terms WHERE term <> '(intercept)')
SELECT t.project_id, t.model_id, t.term, c.column_name, c.column_name IS NOT NULL AS present
FROM t LEFT JOIN cols c ON lower(t.term) = lower(c.column_name)
"""


def model_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved model's feature names matched to the passenger table's columns."""
    source = table(spark, data_dir, "passenger_features")
    return feature_check(spark, table(spark, data_dir, "model_terms"), source.columns)


# Features of the fitted outcome classifier.
OUTCOME_NUMERIC = ("PCLASS", "AGE", "FARE", "PARTY_SIZE", "DEPENDENTS")
OUTCOME_CATEGORICAL = ("GENDER", "EMBARK_PORT")


def fitted_outcome_model(spark: SparkSession, passengers: DataFrame) -> PipelineModel:
    """Fit the outcome classifier on labeled passengers, save it and return the reloaded copy."""
    fitted = fit_classifier(
        passengers,
        label=F.col("OUTCOME") == F.lit(1),
        numeric=OUTCOME_NUMERIC,
        categorical=OUTCOME_CATEGORICAL,
    )
    store = SavedModelStore(new_workspace(spark, "fitted_model").path("/models"))
    store.save(fitted, "voyage_outcome", "fitted")
    return store.load("voyage_outcome", "fitted")


def fitted_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on labeled passengers, save it, reload it, score everyone."""
    passengers = table(spark, data_dir, "passenger_features")
    reloaded = fitted_outcome_model(spark, passengers)
    return select_scores(score(passengers, reloaded), [KEY], [SCORE])


# ------------------------------------------------------------ sources

# Results of the stored source queries, as DuckDB computes them.
SECOND_HALF_SQL = "SELECT * FROM passenger_features WHERE BOOKED_AT >= TIMESTAMP '2025-07-01 00:00:00'"
HOT_AGENT_SQL = "SELECT * FROM passenger_features WHERE BOOKING_AGENT = 'AGX00001'"
ALL_PASSENGERS_SQL = "SELECT * FROM passenger_features"
COMMENTED_COLUMNS_SQL = (
    "SELECT PASSENGERID, PCLASS, GENDER, AGE, PARTY_SIZE, DEPENDENTS, FARE, EMBARK_PORT FROM passenger_features"
)


def warehouse_query_scan(spark: SparkSession, data_dir: str, query_id: int = 9) -> DataFrame:
    """Run a stored SQL text, verbatim, where the feature table lives."""
    register_sources(spark, data_dir)
    return read_query(spark, query_text(spark, data_dir, query_id))


def catalog_query_scan(spark: SparkSession, data_dir: str, query_id: int = 12) -> DataFrame:
    """Run a stored SQL text against Spark's own catalog."""
    register_sources(spark, data_dir)
    return read_query(spark, query_text(spark, data_dir, query_id))


def stored_query_scan(spark: SparkSession, data_dir: str, query_id: int = 3) -> DataFrame:
    """The first line of a stored query file, run as the batch job runs it by default."""
    register_sources(spark, data_dir)
    return read_stored_query(spark, query_id, store=query_by_id(spark, data_dir), first_line_only=True)


def stored_query_full_text_scan(spark: SparkSession, data_dir: str, query_id: int = 4) -> DataFrame:
    """The whole text of a stored query file, comments and final semicolon allowed."""
    register_sources(spark, data_dir)
    return read_stored_query(spark, query_id, store=query_by_id(spark, data_dir))


# Per stored file: lines, and whether the text without comments, edge space and
# one final semicolon is one statement starting with SELECT or WITH.
STORED_QUERY_VALIDATION_SQL = r"""WITH f AS (
  SELECT query_id, CAST(count(*) AS INTEGER) AS line_count,
         string_agg(value, chr(10) ORDER BY line_no) AS text
  FROM query_texts GROUP BY query_id),
c AS (
  SELECT query_id, line_count,
         trim(regexp_replace(text,
           '(''(?:[^''\\]|\\.|'''')*'')|("(?:[^"]|"")*")|(`(?:[^`]|``)*`)|--[^\n]*|/\*\*/|/\*[^+][\s\S]*?\*/',
           '\1\2\3', 'g'), ' ' || chr(9) || chr(10) || chr(13)) AS code
  FROM f),
b AS (
  SELECT query_id, line_count,
         trim(CASE WHEN ends_with(code, ';') THEN left(code, length(code) - 1) ELSE code END,
              ' ' || chr(9) || chr(10) || chr(13)) AS body
  FROM c)
SELECT query_id, line_count,
       length(body) > 0
       AND NOT contains(regexp_replace(body, '''(?:[^''\\]|\\.|'''')*''|"(?:[^"]|"")*"|`(?:[^`]|``)*`', '''''', 'g'), ';')
       AND regexp_matches(body, '(?i)^(select|with)\b') AS accepted
FROM b
"""


def stored_query_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored file: line count and whether it holds one read-only query."""
    files = query_by_id(spark, data_dir).texts()
    checks = query_checks(F.col("text"))
    return files.select(
        F.col("query_id"), F.col("line_count").cast("int").alias("line_count"), checks["accepted"].alias("accepted")
    )


def source_preview(spark: SparkSession, data_dir: str, query_id: int = 1, n: int = 20) -> DataFrame:
    """A few rows of a stored query's result, before scoring."""
    register_sources(spark, data_dir)
    return preview(read_query(spark, query_text(spark, data_dir, query_id)), n)


# ------------------------------------------------------------ results

ORDERED_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY PASSENGERID ASC NULLS LAST, target_1_PREDICTION) AS INTEGER) AS place,
       PASSENGERID, target_1_PREDICTION
FROM ({scores}) s
ORDER BY PASSENGERID ASC NULLS LAST, target_1_PREDICTION
LIMIT 20
""".format(scores=PASSENGER_SCORES_SQL)

HIGHEST_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY target_1_PREDICTION DESC, PASSENGERID ASC NULLS LAST) AS INTEGER) AS place,
       PASSENGERID, target_1_PREDICTION
FROM ({scores}) s
ORDER BY target_1_PREDICTION DESC, PASSENGERID ASC NULLS LAST
LIMIT 20
""".format(scores=PASSENGER_SCORES_SQL)


def preview_scores(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A few score rows, in no particular order, as an interactive check."""
    return preview(scores(spark, data_dir), n)


def ordered_score_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The score rows with the smallest keys (nulls last), numbered, repeatable."""
    order = [F.col(KEY).asc_nulls_last(), F.col(SCORE).asc_nulls_last()]
    return top_rows(scores(spark, data_dir), n, order)


def highest_scores_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The score rows with the highest probability, ties by key (nulls last), numbered."""
    order = [F.col(SCORE).desc_nulls_last(), F.col(KEY).asc_nulls_last()]
    return top_rows(scores(spark, data_dir), n, order)


# The score rows, each with the number of rows written.
SCORE_CACHE_SQL = f"""
SELECT PASSENGERID, target_1_PREDICTION, count(*) OVER () AS written_count
FROM ({PASSENGER_SCORES_SQL}) s
"""


def score_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview, overwrite a table and count from one materialized scoring pass."""
    ws = new_workspace(spark, "score_cache")
    target = ws.table("passenger_scores")
    with cached(scores(spark, data_dir)) as result:
        preview(result).collect()
        write_table(result, target)
        written = result.count()
    return spark.table(target).withColumn("written_count", F.lit(written).cast("bigint"))


def written_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of score rows handed to the writer of a table sink."""
    ws = new_workspace(spark, "written_count")
    n = write_counted(scores(spark, data_dir), lambda df: write_table(df, ws.table("passenger_scores")))
    return literal_rows(spark, [(n,)], "written_count bigint")


def score_csv_readback(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Write prior score rows as a CSV directory and read them back exactly."""
    ws = new_workspace(spark, "csv_readback")
    rows = table(spark, data_dir, "prior_scores").repartition(files)
    path = ws.path("/exports/scores/readback")
    write_csv(rows, path)
    return read_csv(spark, path, SCORE_SCHEMA)


# ------------------------------------------------------------ jobs

BATCH_RUN = 700013


def batch_scoring_job(spark: SparkSession, data_dir: str, run_id: int = BATCH_RUN) -> DataFrame:
    """Run one submitted request as the production job; return the destination's rows."""
    settings = request_settings(spark, data_dir, run_id)
    spec = JobSpec.from_settings(settings)
    ws = new_workspace(spark, "batch_job")
    register_sources(spark, data_dir)
    with ws.current(spark):
        run_job(spark, spec, environment(spark, data_dir, ws))
    return destination_rows(spark, spec, ws)


def interactive_scoring_session(spark: SparkSession, data_dir: str, run_id: int = BATCH_RUN) -> DataFrame:
    """The notebook run: previews of source and scores, then overwrite and count."""
    spec = JobSpec.from_settings(request_settings(spark, data_dir, run_id))
    ws = new_workspace(spark, "interactive")
    register_sources(spark, data_dir)
    with ws.current(spark):
        _, score_preview = run_interactive(spark, spec, environment(spark, data_dir, ws))
    return score_preview


def filtered_query_scoring(spark: SparkSession, data_dir: str, query_id: int = 2) -> DataFrame:
    """Score the rows a multi-line stored query selects (read whole)."""
    register_sources(spark, data_dir)
    source = read_stored_query(spark, query_id, store=query_by_id(spark, data_dir))
    return select_scores(score(source, model_store(spark, data_dir).load(*OUTCOME_MODEL)), [KEY], [SCORE])


def latest_row_scoring(spark: SparkSession, data_dir: str, query_id: int = 5) -> DataFrame:
    """Score the latest loaded row of each passenger, as the stored de-duplication query selects."""
    return filtered_query_scoring(spark, data_dir, query_id)


SETTINGS_REPORT_SQL = """
WITH v AS (
  SELECT run_id, CASE WHEN json_valid(settings) THEN settings END AS js FROM run_requests),
r AS (
  SELECT run_id, js, coalesce(json_type(js) = 'OBJECT', false) AS ok FROM v),
k AS (
  SELECT run_id, ok, CASE WHEN ok THEN js END AS js,
         CASE WHEN ok THEN json_extract_string(js, '$.output_type') END AS output_type
  FROM r)
SELECT run_id, ok AS parse_ok,
       output_type,
       CASE WHEN NOT ok THEN NULL
            WHEN output_type = 's3' THEN 'csv' WHEN output_type = 'table' THEN 'table'
            ELSE 'none' END AS sink,
       CASE WHEN ok THEN list_sort(list_filter(
         ['model_root', 'project_id', 'model_id', 'query_file', 'output_type']
           || CASE WHEN output_type = 's3' THEN ['output_location']
                   WHEN output_type = 'table' THEN ['output_table'] ELSE [] END,
         lambda x: json_extract_string(js, '$.' || x) IS NULL)) END AS missing_keys
FROM k
"""


def run_settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every request's settings: sink and missing required keys."""
    return settings_report(table(spark, data_dir, "run_requests"))


def run_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every request in submission order; report which wrote and how many rows."""
    ws = new_workspace(spark, "replay")
    register_sources(spark, data_dir)
    with ws.current(spark):
        return replay_requests(spark, table(spark, data_dir, "run_requests"), environment(spark, data_dir, ws))


# ------------------------------------------------------------ monitoring

# Per passenger key: rows and mean score before (prior_scores) and now, and the change.
SCORE_CHANGES_SQL = f"""
WITH cur AS ({PASSENGER_SCORES_SQL}),
b AS (SELECT PASSENGERID, count(*) AS previous_rows, avg(target_1_PREDICTION) AS previous_mean
      FROM prior_scores GROUP BY PASSENGERID),
a AS (SELECT PASSENGERID, count(*) AS current_rows, avg(target_1_PREDICTION) AS current_mean
      FROM cur GROUP BY PASSENGERID)
SELECT coalesce(b.PASSENGERID, a.PASSENGERID) AS PASSENGERID,
       coalesce(previous_rows, 0) AS previous_rows,
       coalesce(current_rows, 0) AS current_rows,
       previous_mean, current_mean, current_mean - previous_mean AS delta,
       CASE WHEN previous_rows IS NULL THEN 'new'
            WHEN current_rows IS NULL THEN 'removed'
            WHEN abs(current_mean - previous_mean) > 0 THEN 'changed'
            ELSE 'unchanged' END AS status
FROM b FULL OUTER JOIN a ON b.PASSENGERID IS NOT DISTINCT FROM a.PASSENGERID
"""

# Mean predicted probability against the observed outcome rate per tenth of the score range.
SCORE_CALIBRATION_SQL = f"""
WITH s AS ({MODEL_SCORE_SQL}),
l AS (SELECT CAST(least(floor(target_1_PREDICTION * 10), 9) AS INTEGER) AS bin,
             target_1_PREDICTION AS p, CAST(OUTCOME = 1 AS DOUBLE) AS y
      FROM s WHERE OUTCOME IS NOT NULL)
SELECT bin, bin / 10e0 AS lower, (bin + 1) / 10e0 AS upper, count(*) AS rows,
       avg(p) AS mean_predicted, avg(y) AS observed_rate
FROM l GROUP BY bin
"""


def score_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the outcome scores of this run differ, key by key, from the destination's earlier rows."""
    return score_changes(table(spark, data_dir, "prior_scores"), scores(spark, data_dir), KEY, SCORE)


def score_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Predicted probability against observed outcome rate, per score bin, over labeled passengers."""
    return calibration(model_score(spark, data_dir), SCORE, F.col("OUTCOME") == F.lit(1), bins)


# Rows, distinct and null keys, and the score range of this run's outcome scores.
SCORE_RUN_SUMMARY_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT PASSENGERID) AS distinct_keys,
       count(*) FILTER (WHERE PASSENGERID IS NULL) AS null_keys,
       min(target_1_PREDICTION) AS min_score, avg(target_1_PREDICTION) AS mean_score,
       max(target_1_PREDICTION) AS max_score
FROM ({PASSENGER_SCORES_SQL}) s
"""


def score_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing this run's outcome scores: rows, keys, null keys, score range and mean."""
    return run_summary(scores(spark, data_dir), KEY, SCORE)

