"""kpiforge: product and game KPI jobs expressed as Spark DataFrame operators.

The package is organised by role:

* ``sources``   -- readers that turn raw inputs (event logs, exported documents,
  landed API responses, access logs, summary files, report CSVs) into typed
  DataFrames.
* ``functions`` -- Column-level helpers (time parsing, JSON leaves, labels).
* ``operators`` -- reusable DataFrame -> DataFrame operators (deduplication,
  throttling, calendars, keyed merges, series windows).
* ``plans``     -- the KPI jobs themselves, each a function of
  ``(spark, tables_dir)`` that reads the input tables and returns a DataFrame.
* ``streaming`` -- incremental Structured Streaming versions of three jobs.
"""

__version__ = "0.1.0"
