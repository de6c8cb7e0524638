"""ordermart: a Spark-native ETL and analytics engine for marketplace order exports.

The package reads nine raw exports (orders, lines, payments, reviews, customers,
products, sellers, geolocation points and a category translation list), builds a
star schema of four dimensions and two fact tables, stores it as a warehouse,
and answers revenue, delivery, payment, category, seller and geography
questions over the whole data or a slice of states and a half-year.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own functions, so Catalyst plans it and the same code runs on a laptop or a
cluster.

Sub-packages:

* ``sources``   -- the raw table registry, readers and the warehouse sink.
* ``functions`` -- column expressions (title case, wall-clock parsing, day
  spans, money arithmetic, percentages).
* ``operators`` -- star-schema builders, analytical views, dashboard
  analytics, data-quality checks, approximate variants and the distributed
  exact median.
* ``plans``     -- the warehouse as a unit, the full-refresh job and one entry
  function per named query.
* ``streaming`` -- incremental order counts over the order export as a stream.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
