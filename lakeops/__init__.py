"""lakeops: batch, versioned and streaming jobs for a weather-and-events data lake on Spark.

Every public function takes and returns Spark DataFrames (or writes tables through
Spark's own readers and writers) and leaves planning and execution to Catalyst.
Subpackages:

* ``sources``   -- Parquet scans (local or object store), landing, inline rows, result delivery
* ``functions`` -- column expressions shared by the jobs (station text, keys, UTC dates, distances)
* ``operators`` -- reusable operators: versioned tables, attribute store, lookup joins,
                   deduplication, profiling, consecutive-day runs, spatial neighbours
* ``plans``     -- the jobs themselves, one function per report or table
* ``streaming`` -- Structured Streaming versions of the landing, dedup, enrichment,
                   windowed revenue and attribute-store jobs
* ``jobs``      -- command-line entry points for ``spark-submit``
"""

__version__ = "0.1.0"
