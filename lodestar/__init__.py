"""lodestar: Spark-native analytics for an online-retail business.

The package is a set of plain ``DataFrame -> DataFrame`` operators plus the
jobs and reports built from them:

* ``lodestar.sources``   readers, writers, declared schemas and JSON parsing
* ``lodestar.functions`` column-expression helpers (time, text, numbers)
* ``lodestar.operators`` reusable relational operators (cleaning, joins,
  aggregates, event sequences, ranking, reshaping, hierarchies, intervals)
* ``lodestar.plans``     the business reports and batch jobs, each a
  function of ``(spark, tables_dir)``
* ``lodestar.streaming`` Structured Streaming jobs with checkpointed,
  exactly-once sinks

Nothing here creates a session, reads the wall clock for results, collects
rows to the driver for processing, or prints.
"""

__version__ = "0.1.0"
