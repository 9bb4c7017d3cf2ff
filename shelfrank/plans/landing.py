"""Landing ingest jobs: validate landed tab-separated lines, type them by
their layout, and quarantine lines that are too short.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import fresh_dir
from shelfrank.sources import landing
from shelfrank.sources.tables import load


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "raw_lines")


def ingest_lines(spark: SparkSession, raw_lines: DataFrame, out_dir: str,
                 strict: bool = False) -> DataFrame:
    """Write one typed table per source (fields as text, by position) and a
    quarantine table of short lines under ``out_dir``; in ``strict`` mode a
    short line fails the job instead. Outputs are overwritten, so a restart
    rewrites the same tables without duplicates. Returns the line status."""
    checked = landing.check_lines(raw_lines)
    if strict:
        checked = checked.withColumn("ok", F.when(F.col("ok"), F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit("short landed line "), F.col("file_name"), F.lit(":"),
                     F.col("line_no").cast("string")))))
    checked = checked.persist()
    outputs = [(landing.typed_rows(checked, source), os.path.join(out_dir, "typed", source))
               for source in landing.LAYOUTS]
    outputs.append((checked.where(~F.col("ok"))
                    .select("file_name", "line_no", "source", "n_fields", "width",
                     F.array_join("fields", "\t").alias("line")),
                    os.path.join(out_dir, "quarantine")))
    try:
        # Fill the cache once, then write the outputs from it side by side.
        checked.count()
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            for job in [pool.submit(df.write.mode("overwrite").parquet, path) for df, path in outputs]:
                job.result()
    finally:
        checked.unpersist()
    return landing.line_status(raw_lines)


def raw_landing_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       strict: bool = False) -> DataFrame:
    """Check every landed line against its layout width, store typed tables
    and the quarantine, and return ``(source, file_name, line_no, n_fields, ok)``."""
    return ingest_lines(spark, _raw(spark, tables_dir), out_dir or fresh_dir(spark, "landing"), strict)


def landing_notes_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok note lines with their scoring fields picked by position, as text."""
    return landing.typed_rows(landing.check_lines(_raw(spark, tables_dir)), "notes")


def landing_list_media_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok list media lines with fields 0 to 5 as text."""
    return landing.typed_rows(landing.check_lines(_raw(spark, tables_dir)), "list_media")


def landing_width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines too short for their layout."""
    return landing.width_violations(_raw(spark, tables_dir))
