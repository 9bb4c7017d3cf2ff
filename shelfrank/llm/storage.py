"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import checkpoint_dir
from shelfrank.sources.tables import load

__all__ = ["load", "scratch_dir", "stored"]


def scratch_dir(spark: SparkSession) -> str:
    """The URI of a new, unused folder below the session's checkpoint folder."""
    checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result has no lineage to recompute when executors are lost, and its
    file sizes tell Spark which joins can broadcast it.
    """
    path = scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
