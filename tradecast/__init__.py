"""tradecast: sales analytics, demand forecasting and stock planning on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions grouped by
concern:

* ``tradecast.sources``   typed reads of the stored tables, CSV import, JSON
  forecast payloads, training files and receipt image manifests;
* ``tradecast.functions`` column expressions: money rounding, calendar
  features, stock rules, receipt text patterns;
* ``tradecast.operators`` reports, daily series, features, statistics,
  ledger changes and per-user dashboard views;
* ``tradecast.plans``     end-to-end jobs: forecasting, training, publishing,
  back-testing;
* ``tradecast.streaming`` continuous forms of import, daily totals and
  forecast alerts.

``tradecast.jobs`` exposes every job as a function of ``(spark, location)``
where ``location`` is a folder holding the stored tables as Parquet.
"""

__version__ = "0.1.0"
