"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Texts in an Arrow batch.
BATCH_ROWS = 500


def schema_with(df: DataFrame, added: str) -> T.StructType:
    """The DataFrame's schema with the columns of the DDL text at its end, in place of any of the same names."""
    new = T.StructType.fromDDL(added)
    return T.StructType([f for f in df.schema if f.name not in new.names] + new.fields)


def bound_batches(spark: SparkSession) -> None:
    """Lets Spark hand texts to Python in batches of a few megabytes.

    Its own limit is a number of rows, which long texts turn into hundreds of megabytes outside the executors' heap.
    The session's setting changes only if it is larger.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def shared_folder(spark: SparkSession) -> str:
    """A new folder's path below ``spark.checkpoint.dir``, which every executor reaches."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The DataFrame written to the shared folder and read again.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
