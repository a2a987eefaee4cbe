from __future__ import annotations

import json
import os
import uuid
from decimal import Decimal

import pytest

from scorewright.functions.coefficients import Term
from scorewright.plans import entry

SCHEMA = "PASSENGERID decimal(38,0), target_1_PREDICTION double"
MODEL = [
    Term("1", "(intercept)", None, -0.75),
    Term("1", "age", None, -0.021, 29.5),
    Term("1", "GENDER", "female", 1.55),
]


def settings(**kw):
    base = {
        "model_root": "/models",
        "project_id": "voyage",
        "model_id": "v1",
        "query_file": "/jobs/all.sql",
        "output_type": "table",
        "output_location": "/out",
        "output_table": "passenger_scores",
    }
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def fingerprint(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_command_line_runs_one_job(tmp_path, sf):
    import shutil
    import subprocess
    import sys

    root = tmp_path / "root"
    (root / "jobs").mkdir(parents=True)
    (root / "jobs" / "orders.sql").write_text("SELECT * FROM parquet.`%s/orders.parquet`\n" % sf)
    (root / "models").mkdir()
    settings = tmp_path / "run.json"
    settings.write_text(
        json.dumps(
            {
                "model_root": "/models/terms",
                "project_id": "orders",
                "model_id": "v1",
                "query_file": "/jobs/orders.sql",
                "output_type": "s3",
                "output_location": "/out/orders",
            }
        )
    )
    shutil.copy(f"{sf}/model_terms.parquet", root / "models" / "terms")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    base = [sys.executable, "-m", "scorewright", "--settings", str(settings), "--model-store", "terms", "--storage-root", str(root)]
    done = subprocess.run(base, capture_output=True, text=True, env=env, timeout=600, cwd=str(tmp_path))
    report = json.loads(done.stdout.strip().splitlines()[-1])
    # The orders table has no PASSENGERID key, so the default key makes the run refuse.
    assert report["written"] is False
    done = subprocess.run(base + ["--key", "o_orderkey"], capture_output=True, text=True, env=env, timeout=600, cwd=str(tmp_path))
    report = json.loads(done.stdout.strip().splitlines()[-1])
    assert report["written"] is True and report["sink"] == "csv"
    import duckdb

    rows = duckdb.sql(f"SELECT count(*) FROM read_csv('{root}/out/orders/*.csv', header = true)").fetchall()[0][0]
    assert report["written_count"] == rows == duckdb.sql(f"SELECT count(*) FROM '{sf}/orders.parquet'").fetchall()[0][0]
    settings.write_text(settings.read_text().replace('"s3"', '"bad"'))
    done = subprocess.run(base, capture_output=True, text=True, env=env, timeout=600, cwd=str(tmp_path))
    assert done.returncode == 2


def test_a_finished_run_leaves_no_copy_of_its_result(spark, sf):
    import glob

    from scorewright.workspace import shared_root

    copies = f"{shared_root(spark).removeprefix('file:')}/scorewright/result-*"
    before = set(glob.glob(copies))
    entry.batch_scoring_job(spark, sf)
    assert set(glob.glob(copies)) <= before
