"""Ready-to-run jobs over the weather tables.

Every job takes ``(spark, tables)``, where ``tables`` is the folder holding
the tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write
(loads, merges, streams) write into a fresh folder under the cluster's
shared checkpoint folder and return what they wrote.

Module constants ending in ``_SQL`` state the same results in plain SQL over
views named after the tables; the tests compare each job with its SQL.
"""
