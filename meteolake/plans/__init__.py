"""Runnable jobs.

Each public function takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that must store
their output write below the session's shared checkpoint folder.  Next to a
job sits its result SQL where the result can be stated in plain SQL over
the same input tables; the tests run that SQL in DuckDB and compare.
"""
