"""larder: Spark-native cleaning, clustering and word counting for large tables.

The package is a set of plain functions from DataFrames to DataFrames (or fitted
MLlib models).  The caller owns the SparkSession; only the command-line entry
for submitted jobs (``larder/cli.py``) creates one.

Sub-packages:

* ``functions``  -- column expressions (tokenising, number parsing, hashing).
* ``sources``    -- table, text, delimited-line, report, metrics and model I/O.
* ``operators``  -- composable DataFrame operators (cleaning, word counts,
  sampling, clustering, reports, snapshots).
* ``plans``      -- whole jobs over a folder of tables, one function per job.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
