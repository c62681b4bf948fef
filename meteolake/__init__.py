"""meteolake: weather-station analytics on Spark DataFrames.

The package turns raw station data (daily CSV rows, a wide archive export, a
message topic, landed API responses and published summary documents) into
cleaned tables, period summaries, trends, extremes, event-time window metrics,
anomalies and seasonal forecasts.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop session and on a cluster.

Layout:

* ``meteolake.functions``  column expressions (date parsing, number coercion,
  exact means, rounding, labels)
* ``meteolake.sources``    readers and writers (CSV, landed topic, API
  responses, summary documents, the year-partitioned daily store)
* ``meteolake.operators``  batch analytics over cleaned daily rows
* ``meteolake.streaming``  the observation-stream operators and sinks
* ``meteolake.plans``      runnable jobs, each taking a session and the folder
  holding the input tables
"""

__version__ = "0.1.0"
