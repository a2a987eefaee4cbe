from __future__ import annotations

import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scorewright.operators.results import cached, preview, top_rows

SCHEMA = "PASSENGERID decimal(38,0), target_1_PREDICTION double"
ROWS = [
    (Decimal("9" * 38), 0.1),
    (Decimal("1234567"), 1 / 3),
    (Decimal("1234567"), 1 / 3),
    (None, 2.5e-300),
    (Decimal("42"), 0.9999999999999999),
    (Decimal("43"), 0.0),
    (Decimal("44"), 1.0),
]


def part_files(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_cached_releases_storage(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    with cached(df) as c:
        assert c.is_cached
        assert c.count() == len(ROWS)
    assert not df.is_cached


def test_preview_and_top_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert preview(df, 3).count() == 3
    assert preview(df, 100).count() == len(ROWS)
    top = top_rows(df, 3, [F.col("target_1_PREDICTION").desc(), F.col("PASSENGERID").asc_nulls_last()]).collect()
    assert [r["place"] for r in top] == [1, 2, 3]
    assert [r["target_1_PREDICTION"] for r in top] == [1.0, 0.9999999999999999, 1 / 3]
    by_key = top_rows(df, 20, [F.col("PASSENGERID").asc_nulls_last()]).collect()
    assert len(by_key) == len(ROWS)
    assert by_key[-1]["PASSENGERID"] is None


RETRY_SCRIPT = r"""
import sys
from pyspark import TaskContext
from pyspark.sql import SparkSession, functions as F
from scorewright.operators.sinks import read_csv, write_counted, write_csv

spark = (SparkSession.builder.master("local[4,2]").config("spark.ui.enabled", "false").getOrCreate())
spark.sparkContext.setLogLevel("OFF")
out, marker = sys.argv[1], sys.argv[2]


@F.udf("long")
def fails_once(x):
    ctx = TaskContext.get()
    if ctx.partitionId() == 1 and ctx.attemptNumber() == 0 and x % 1000 == 999:
        open(marker, "w").close()
        raise RuntimeError("made-up failure of a first task attempt")
    return x


df = spark.range(0, 10000, numPartitions=4).select(fails_once("id").alias("k"))
n = write_counted(df, lambda d: write_csv(d, out))
back = read_csv(spark, out, "k long")
print("RESULT", n, back.count(), back.distinct().count())
"""


def test_count_and_output_survive_a_retried_task(tmp_path):
    import subprocess
    import sys

    script = tmp_path / "retry.py"
    script.write_text(RETRY_SCRIPT)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, str(script), str(tmp_path / "out"), str(tmp_path / "failed")],
        capture_output=True,
        text=True,
        env=env,
        timeout=600,
    )
    assert (tmp_path / "failed").exists()
    line = next(x for x in done.stdout.splitlines() if x.startswith("RESULT"))
    assert line.split()[1:] == ["10000", "10000", "10000"]
