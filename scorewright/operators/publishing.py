"""Publishing a table by switching its readers to a new complete version.

Overwriting a table removes the old rows before the new ones are there. Here the table's
name is a view, and each version is a table of its own: a new version is written in full
beside the old one, and only then the view is altered to show it, which is one change in
the catalog. So a write that fails leaves the published rows as they were, nobody ever
reads a missing or mixed table, and a report opened before the switch reads on from the
version it started with.

Earlier versions are kept for such readers; ``versions`` lists them, and whoever runs the
warehouse decides when to drop them. One job at a time may publish under a name.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.coefficients import quoted
from scorewright.operators.results import cached


def publish(df: DataFrame, name: str, bucket_by: tuple[str, int] | None = None) -> str:
    """Write ``df`` as a new version of the published table ``name``, switch readers to it
    and return the version's table name.

    ``df`` may read the published table itself. With ``bucket_by`` (column, buckets) the
    version is stored in buckets, sorted by the column within each: joins and groupings on
    that column then read it without a shuffle. An ordinary table of the same name is an
    error; nothing is written then."""
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "VIEW":
        raise ValueError(f"{name} is an ordinary table, not a published one")
    version = f"{name}_{uuid4().hex[:12]}"
    writer = df.write
    if bucket_by:
        column, buckets = bucket_by
        # Rows dealt out the way buckets are: each task writes one file and not one for every bucket.
        writer = df.repartition(buckets, quoted(column)).write.bucketBy(buckets, column).sortBy(column)
    try:
        writer.saveAsTable(version)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {version}")
        raise
    spark.sql(f"{'ALTER' if exists else 'CREATE'} VIEW {name} AS SELECT * FROM {version}")
    return version


def bucket_of(key: Column, buckets: int) -> Column:
    """Number of the bucket that holds the rows of a key."""
    return F.pmod(F.hash(key), F.lit(buckets))


def versions(spark: SparkSession, name: str) -> list[str]:
    """Tables that hold a version of the published table, the current one included."""
    *database, short = name.split(".")
    listed = spark.catalog.listTables(*database, pattern=f"{short}_*")
    return sorted(".".join([*database, t.name]) for t in listed if t.tableType != "VIEW" and len(t.name) == len(short) + 13)


def update_published(updates: DataFrame, name: str, key: str) -> str | None:
    """Replace all rows of the published table whose key is among the updates by the updates.

    Null keys count as one key. Rows of other keys stay exactly as they were, repeated ones
    included; new keys are added. Returns the new version, or None when there are no
    updates: the table then keeps its version. The same updates again change no row."""
    with cached(updates) as new:
        if new.isEmpty():
            return None
        changed = new.select(quoted(key).alias("_changed")).distinct()
        kept = new.sparkSession.table(name).join(changed, quoted(key).eqNullSafe(F.col("_changed")), "left_anti")
        return publish(kept.unionByName(new), name)
