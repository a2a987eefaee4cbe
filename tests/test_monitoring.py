from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scorewright.operators.monitoring import calibration, run_summary, score_changes

SCHEMA = "k decimal(38,0), s double"


def test_score_changes_match_brute_force(spark):
    # One hot key holding most rows, null keys on both sides, keys on one side only.
    previous = [(Decimal(1), 0.2)] * 50 + [(None, 0.5), (None, 0.7), (Decimal(2), 0.3), (Decimal(3), 0.4)]
    current = [(Decimal(1), 0.4)] * 80 + [(None, 0.6), (Decimal(2), 0.3), (Decimal(4), 0.9)]
    got = {
        r["k"]: (r["previous_rows"], r["current_rows"], r["status"], r["delta"])
        for r in score_changes(spark.createDataFrame(previous, SCHEMA), spark.createDataFrame(current, SCHEMA), "k", "s").collect()
    }
    sides = defaultdict(lambda: ([], []))
    for k, s in previous:
        sides[k][0].append(s)
    for k, s in current:
        sides[k][1].append(s)
    assert set(got) == set(sides)
    for k, (p, c) in sides.items():
        rows_p, rows_c, status, delta = got[k]
        assert (rows_p, rows_c) == (len(p), len(c))
        if not p:
            assert status == "new"
        elif not c:
            assert status == "removed"
        else:
            expected = sum(c) / len(c) - sum(p) / len(p)
            assert delta == pytest.approx(expected)
            assert status == ("changed" if abs(expected) > 0 else "unchanged")


def test_calibration_bins(spark):
    rows = [(0.05, 0), (0.05, 1), (0.95, 1), (1.0, 1), (0.5, None), (0.55, 0)]
    df = spark.createDataFrame(rows, "p double, y int")
    got = {r["bin"]: (r["rows"], r["mean_predicted"], r["observed_rate"]) for r in calibration(df, "p", F.col("y") == 1).collect()}
    assert got[0] == (2, pytest.approx(0.05), 0.5)
    assert got[9] == (2, pytest.approx(0.975), 1.0)
    assert got[5] == (1, pytest.approx(0.55), 0.0)
    assert set(got) == {0, 5, 9}


def test_run_summary_counts_rows_not_keys(spark):
    rows = [(Decimal(1), 0.2)] * 5 + [(None, 0.9), (None, 0.1), (Decimal(2), 0.5)]
    got = run_summary(spark.createDataFrame(rows, SCHEMA), "k", "s").first()
    assert (got["rows"], got["distinct_keys"], got["null_keys"]) == (8, 2, 2)
    assert (got["min_score"], got["max_score"]) == (0.1, 0.9)
    assert got["mean_score"] == pytest.approx(sum(s for _, s in rows) / len(rows))



def test_fingerprints_ignore_order_and_layout(spark):
    from scorewright.operators.monitoring import fingerprints

    rows = [(Decimal(1), 0.2), (Decimal(1), 0.2), (None, 0.5), (Decimal(3), 0.25)]
    a = spark.createDataFrame(rows, SCHEMA)
    b = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3)
    c = spark.createDataFrame(rows[:-1] + [(Decimal(3), 0.26)], SCHEMA)
    d = spark.createDataFrame(rows[1:], SCHEMA)
    got = fingerprints({"a": a, "b": b, "c": c, "d": d})
    assert got["a"] == got["b"]
    assert got["a"] != got["c"] and got["a"] != got["d"]


def test_files_show_every_change_of_a_table(spark, tmp_path):
    from scorewright.operators.monitoring import files_read, fingerprints

    path = str(tmp_path / "scores [1]")
    spark.range(5, numPartitions=2).write.parquet(path)
    table = spark.read.parquet(path.replace("[", "\\[").replace("]", "\\]"))
    first = fingerprints({"files": files_read(table)})
    assert files_read(table).count() == 2 and fingerprints({"files": files_read(table.where("id > 1"))}) == first
    spark.range(1, numPartitions=1).write.mode("append").parquet(path)
    assert files_read(table).count() == 3 and fingerprints({"files": files_read(table)}) != first


def test_tables_that_can_change_without_their_files_list_none(spark, tmp_path):
    from scorewright.operators.monitoring import files_read
    from scorewright.workspace import new_workspace

    spark.range(5).write.parquet(str(tmp_path / "t"))
    table, rows = spark.read.parquet(str(tmp_path / "t")), spark.createDataFrame([(1,)], "id bigint")
    parts = new_workspace(spark, "parts").table("parts")
    table.withColumn("part", F.lit(1)).write.partitionBy("part").saveAsTable(parts)
    table.createOrReplaceTempView("files_and_more")
    within = spark.sql("SELECT * FROM files_and_more WHERE id IN (SELECT max(id) FROM files_and_more)")
    for df in (rows, table.union(rows), within, spark.table(parts)):
        assert files_read(df) is None


def test_order_and_number_of_equal_scores_do_not_count_as_changes(spark):
    one = spark.createDataFrame([(1, 0.1)] * 50 + [(2, 0.3), (2, 0.7), (2, 1e-9)], "k int, s double")
    other = spark.createDataFrame([(2, 1e-9), (2, 0.7), (2, 0.3)] + [(1, 0.1)] * 80, "k int, s double")
    assert {r["status"] for r in score_changes(one, other, "k", "s").collect()} == {"unchanged"}
