"""tallyflow: delimited-record analytics on Spark.

Parses comma-separated records that arrive on message topics or in text
files, validates and quarantines them, enriches them from dimension tables,
keeps running totals per key and time bucket, runs configured chains of SQL
steps and delivers results to tables, files, databases and key-value stores.
The same DataFrame transforms serve batch jobs and Structured Streaming jobs.

Subpackages:

* ``functions``  column expressions: decoding, splitting, numbers, times
* ``sources``    topic, file and table readers
* ``operators``  DataFrame -> DataFrame transforms (joins, sums, audits)
* ``sinks``      writers for tables, files, row writers, databases, stores
* ``streaming``  stream runners, replay-safe batch writers, keyed merges
* ``plans``      the jobs themselves, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
