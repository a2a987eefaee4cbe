"""Batch model scoring on Spark.

Reads the table a stored SQL query defines (from Spark's catalog or a JDBC
warehouse), applies a saved classification model to every row, keeps the keys
and class probabilities, overwrites a CSV directory or a table with the result
and reports how many rows it wrote.

Subpackages:

* ``sources``   -- stored queries and warehouse or catalog reads
* ``functions`` -- Column expressions (model sums, SQL-text checks, settings)
* ``operators`` -- scoring, model stores, previews, caching, sinks, counts
* ``plans``     -- the scoring job, request replay and per-table entry points
* ``streaming`` -- the same scoring applied to a stream of feature files
"""

__version__ = "0.1.0"
