from __future__ import annotations

import pytest

from scorewright.workspace import Workspace, new_workspace, shared_root


def test_paths_and_tables_stay_inside_the_run():
    ws = Workspace(root="/shared/scorewright/run-1", database="sw_run_1")
    assert ws.path("/exports/scores/voyage") == "/shared/scorewright/run-1/files/exports/scores/voyage"
    assert ws.table("passenger_scores") == "sw_run_1.passenger_scores"
    assert ws.table("other.passenger_scores") == "other.passenger_scores"


def test_new_workspaces_are_separate_and_scoped(spark):
    a, b = new_workspace(spark, "scope test"), new_workspace(spark, "scope test")
    assert a.root != b.root and a.database != b.database
    assert a.root.startswith(shared_root(spark))
    before = spark.catalog.currentDatabase()
    with a.current(spark):
        assert spark.catalog.currentDatabase() == a.database
        spark.range(3).write.saveAsTable("t")
    assert spark.catalog.currentDatabase() == before
    assert spark.table(a.table("t")).count() == 3
    with pytest.raises(RuntimeError):
        with b.current(spark):
            raise RuntimeError("made-up failure inside the scope")
    assert spark.catalog.currentDatabase() == before
