"""Where a run keeps what it writes: a folder on the cluster's shared storage.

The shared root is the session's ``spark.checkpoint.dir`` (or the checkpoint
directory already set on the SparkContext). Only a local-mode session with
neither gets a fresh temporary folder, which then also becomes its checkpoint
directory; on a cluster a missing setting is an error, since a machine-local
folder is not visible to executors.

Each run gets its own folder under the root and its own catalog database whose
tables live in that folder, so runs never collide.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and run output."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="scorewright-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")


def kept(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and stored on the shared folder: later uses read
    them, see the same rows in the same partitions, and survive lost executors."""
    shared_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df``, written once to a folder of their own on the shared storage for
    the length of the block."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/scorewright/result-{uuid.uuid4().hex}"
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@dataclass(frozen=True)
class Workspace:
    """One run's folder and catalog database."""

    root: str
    database: str

    def path(self, logical: str) -> str:
        """A logical absolute path (as written in run settings) inside this run's folder."""
        return f"{self.root}/files/{logical.lstrip('/')}"

    def table(self, name: str) -> str:
        """A table name qualified with this run's database (qualified names are kept)."""
        return name if "." in name else f"{self.database}.{name}"

    @contextmanager
    def current(self, spark: SparkSession) -> Iterator[Workspace]:
        """Make this run's database the current one inside the block."""
        previous = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(self.database)
        try:
            yield self
        finally:
            spark.catalog.setCurrentDatabase(previous)


def new_workspace(spark: SparkSession, label: str) -> Workspace:
    """Create a fresh run folder and database under the shared root."""
    token = uuid.uuid4().hex[:12]
    safe = re.sub(r"[^a-z0-9_]", "_", label.lower())
    root = f"{shared_root(spark)}/scorewright/{safe}-{token}"
    database = f"sw_{safe}_{token}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/catalog'")
    return Workspace(root=root, database=database)
