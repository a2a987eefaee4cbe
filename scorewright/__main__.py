"""Run one scoring job from a settings file.

    spark-submit --py-files scorewright.zip scorewright/__main__.py --settings run.json
    python -m scorewright --settings run.json --model-store terms

``--model-store saved`` (default) loads ``<model_root>/<project_id>/<model_id>``
as a saved PipelineModel; ``terms`` reads ``model_root`` as a Parquet table of
coefficient terms. ``--storage-root`` prefixes the absolute paths named in the
settings (query file, CSV output). ``--whole-file`` runs the whole stored query
file instead of its first line; ``--key`` and ``--score`` choose the kept
columns. ``--connection`` names a JSON file with the warehouse to read from and
write to: ``options`` of the data source, its ``format`` (default jdbc) and, to
read in parallel, ``split`` (``column``, ``lower``, ``upper``, ``num_ranges``);
without it the run uses Spark's catalog. Prints one JSON line with the sink, the target and the written row
count; a refused run prints the reason and exits with status 2.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from scorewright.functions.settings import SettingsError
from scorewright.operators.models import SavedModelStore, TermTableStore
from scorewright.plans.job import JobEnvironment, JobSpec, RunRejected, run_job
from scorewright.sources.query import Connection, RangeSplit
from scorewright.sources.stored import QueryFiles


def read_connection(path: str) -> tuple[Connection, RangeSplit | None]:
    """The warehouse connection and the optional range split that a JSON file describes."""
    with open(path, encoding="utf-8") as fh:
        given = json.load(fh)
    split = given.get("split")
    return Connection(given["options"], given.get("format", "jdbc")), RangeSplit(**split) if split else None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scorewright", description="Score a stored query's rows with a saved model.")
    parser.add_argument("--settings", required=True, help="path of the settings JSON file")
    parser.add_argument("--model-store", choices=("saved", "terms"), default="saved")
    parser.add_argument("--storage-root", default=None, help="prefix for absolute paths in the settings")
    parser.add_argument("--whole-file", action="store_true", help="run the whole stored query file")
    parser.add_argument("--key", action="append", help="key column to keep (repeatable; default PASSENGERID)")
    parser.add_argument("--score", action="append", help="score column to keep (repeatable; default target_1_PREDICTION)")
    parser.add_argument("--connection", default=None, help="path of a JSON file describing the warehouse connection")
    args = parser.parse_args(argv)

    with open(args.settings, encoding="utf-8") as fh:
        settings = fh.read()
    spark = SparkSession.builder.appName("scorewright").getOrCreate()
    root = args.storage_root.rstrip("/") if args.storage_root else None

    def locate(path: str) -> str:
        return f"{root}/{path.lstrip('/')}" if root else path

    if args.model_store == "terms":

        def models(model_root: str):
            return TermTableStore(spark.read.parquet(locate(model_root)))
    else:

        def models(model_root: str):
            return SavedModelStore(locate(model_root))

    conn, split = read_connection(args.connection) if args.connection else (None, None)
    env = JobEnvironment(models=models, queries=QueryFiles(root), conn=conn, partitioning=split, locate=locate)
    try:
        overrides = {"first_line_only": not args.whole_file}
        if args.key:
            overrides["keys"] = tuple(args.key)
        if args.score:
            overrides["scores"] = tuple(args.score)
        spec = JobSpec.from_settings(settings, **overrides)
        result = run_job(spark, spec, env)
    except (SettingsError, RunRejected) as exc:
        print(json.dumps({"written": False, "reason": str(exc)}))
        return 2
    print(json.dumps({"written": True, "sink": result.sink, "target": result.target, "written_count": result.written_count}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
