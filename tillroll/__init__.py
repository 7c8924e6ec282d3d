"""tillroll: a Spark-native daily load for a retail shop's data.

Raw snapshots of the shop's operational tables and of its out-of-stock web
service are landed as dated header CSV files (the raw, or "bronze", layer),
then typed, audited and deduplicated into warehouse ("silver") tables. On top
of the warehouse tables the package offers data-quality reports, sales and
stock analytics, streaming variants of the loads and a few models.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst plans the work and the same code
runs on a laptop or on a large cluster.
"""

__version__ = "0.1.0"
