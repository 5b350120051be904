"""fleetlens: taxi-trip analytics on Spark.

Load city taxi trips from a file export or a paged JSON API, clean them into a
Parquet star warehouse, and answer questions about demand, congestion, fleet use
and data quality with composable DataFrame operators.
"""

__version__ = "0.1.0"
