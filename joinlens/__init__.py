"""joinlens: join diagnostics and payment reporting on Apache Spark.

The library answers three recurring questions about replicated payment data:

* How well do two tables match on a key?  (``operators.audit``)
* Which keys fan out, and into which rows?  (``operators.fanout``)
* What is the latest state of each payment?  (``plans.overview``)

Everything is expressed with the DataFrame API and built-in Spark SQL
expressions, so Catalyst can push filters into the Parquet scans, prune
columns and pick join strategies, and the same code runs on a laptop or on
a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
