"""Access to the source tables and their refined warehouse forms.

Plans read the shop's raw tables from a folder of Parquet exports (see
``tillroll.sources.database.ParquetExport``) and refine them with the
table specifications, so a report always sees exactly what the warehouse
load would write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.refine import refine
from tillroll.plans import specs
from tillroll.plans.specs import TableSpec
from tillroll.sources.database import ParquetExport

FEED_REPLIES = "feed_responses"


def raw(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The raw text table behind a warehouse table."""
    return ParquetExport(root).table(spark, spec.source)


def silver(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The warehouse table a load of the raw table would write."""
    return refine(spec, raw(spark, root, spec))


def feed_replies(spark: SparkSession, root: str) -> DataFrame:
    """The log of replies received from the out-of-stock service, as stored."""
    return spark.read.parquet(ParquetExport(root).path(FEED_REPLIES))


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root, specs.ORDERS)
