from __future__ import annotations
from rowcheck import rows_of

from scorewright.operators.models import TermTableStore
from scorewright.operators.scoring import score, select_scores
from scorewright.streaming import start_table_scoring

SCHEMA = "PASSENGERID decimal(38,0), target_1_PREDICTION double"


def test_stream_into_a_table(spark, sf, tmp_path):
    import uuid

    passengers = spark.read.parquet(f"{sf}/passenger_features.parquet")
    model = TermTableStore(spark.read.parquet(f"{sf}/model_terms.parquet")).load("voyage_outcome", "m202503")
    source, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    db = f"stream_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / 'catalog'}'")
    passengers.write.parquet(source)
    start_table_scoring(spark, source, passengers.schema, model, f"{db}.scores", ckpt).awaitTermination()
    start_table_scoring(spark, source, passengers.schema, model, f"{db}.scores", ckpt).awaitTermination()
    got = rows_of(spark.table(f"{db}.scores").collect())
    want = rows_of(select_scores(score(passengers, model), ["PASSENGERID"], ["target_1_PREDICTION"]).collect())
    assert got == want

