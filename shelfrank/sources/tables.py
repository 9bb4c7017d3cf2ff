"""Loading the stored Parquet tables the jobs read.

Each table is one Parquet dataset named after the table inside a folder.
Only the columns a job selects are read (Catalyst prunes the scan), and
filters on them reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "notes",
    "note_labels",
    "lists",
    "list_media",
    "products",
    "search_queries",
    "search_clicks",
    "rec_feed",
    "active_users",
    "seg_words",
    "raw_lines",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                batch_bytes: int = 512 * 1024 * 1024) -> DataFrame:
    """A table's Parquet files as a stream, in file order, with the stored
    schema. A micro-batch takes files up to ``batch_bytes``, at least one, so
    many small files do not each pay for a batch of their own. A table kept as
    a single file is streamed from its folder with a file-name filter."""
    path = table_path(tables_dir, name)
    reader = (spark.readStream.schema(load(spark, tables_dir, name).schema)
              .option("maxBytesPerTrigger", batch_bytes))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
