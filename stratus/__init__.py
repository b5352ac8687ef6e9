"""stratus: hourly weather history on Spark, from fetch to dashboard.

The library turns nested JSON weather feeds into queryable layers:

* ``sources``   -- reading and writing the landing zone, the bronze and silver
  tables, and fetching history from the weather service.
* ``functions`` -- column expressions shared by the jobs (JSON shapes, casts,
  text normalisation, paths).
* ``operators`` -- DataFrame -> DataFrame transforms: flatten, merge,
  dashboard panels, monitoring, quality checks, statistics.
* ``streaming`` -- incremental forms of the load and the merge, and running
  aggregates over growing tables.
* ``plans``     -- ready-to-run jobs that read the layer tables from a folder
  and return DataFrames (``python -m stratus --list`` lists them).
"""

__version__ = "0.1.0"
