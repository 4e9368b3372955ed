"""Sales, booking and web reports for a chain of salons, on Apache Spark.

The package turns spreadsheet exports (coupons, loyalty members, member deals,
newsletters, social media, appointments, till receipts) and a web event log
into reporting tables ("marts") and dashboard figures.  Every job is a plain
function from DataFrames to a DataFrame built from Spark's built-in
expressions, so Catalyst plans it and it scales with the cluster.

Layout:

* ``functions``  shared column expressions: percentages, rounding, labels, dates.
* ``sources``    reading the input tables and raw CSV exports.
* ``operators``  the reports, one module per business area.
* ``plans``      jobs of ``(spark, data_dir)`` that wire tables to operators,
                 plus the mart refresh, the health check and the dashboard load.
* ``streaming``  Structured Streaming jobs over the web event stream, the
                 export folder and batches of customer rows.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
