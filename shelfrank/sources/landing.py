"""Landed tab-separated lines and the positional layouts of each table.

A landed line has one trailing CR removed and is split on every tab, keeping
empty fields (also trailing ones), so an empty line has one field. Quotes
mean nothing. A line is ok when it has at least its layout's width; extra
fields are ignored. Fields are picked by position and kept as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Layout of each landed table: its width, and the named fields by position.
LAYOUTS: dict[str, tuple[int, dict[str, int]]] = {
    "notes": (13, {"note_id": 0, "user_id": 1, "content": 4, "rating": 9, "update_time": 12}),
    "note_labels": (3, {"link_id": 0, "note_id": 1, "label": 2}),
    "lists": (9, {"list_id": 0, "user_id": 1, "list_type": 2, "update_time": 8}),
    "list_media": (6, {"media_id": 0, "list_id": 1, "media_type": 2,
                       "payload_1": 3, "payload_2": 4, "payload_3": 5}),
    "products": (4, {"doc_id": 0, "title": 2, "hot": 3}),
}


def layout_width(source: Column) -> Column:
    """The layout width of a source name, NULL for an unknown source."""
    expr = None
    for name, (width, _) in LAYOUTS.items():
        expr = (F.when(source == name, F.lit(width)) if expr is None
                else expr.when(source == name, F.lit(width)))
    return expr


def split_fields(line: Column) -> Column:
    """Remove one trailing CR, then split on every tab keeping empty fields."""
    return F.split(F.regexp_replace(line, F.lit(r"\r\z"), F.lit("")), "\t", -1)


def check_lines(raw_lines: DataFrame) -> DataFrame:
    """``(source, file_name, line_no, fields, n_fields, width, ok)`` per line."""
    fields = split_fields(F.col("line"))
    return (raw_lines.select("source", "file_name", "line_no", fields.alias("fields"))
            .select("source", "file_name", "line_no", "fields",
                    F.size("fields").cast("int").alias("n_fields"),
                    layout_width(F.col("source")).cast("int").alias("width"))
            .withColumn("ok", F.coalesce(F.col("n_fields") >= F.col("width"), F.lit(False))))


def line_status(raw_lines: DataFrame) -> DataFrame:
    """``(source, file_name, line_no, n_fields, ok)`` per landed line."""
    return check_lines(raw_lines).select("source", "file_name", "line_no", "n_fields", "ok")


def width_violations(raw_lines: DataFrame) -> DataFrame:
    """Lines too short for their layout: ``(source, file_name, line_no, n_fields, width)``."""
    return (check_lines(raw_lines).where(~F.col("ok"))
            .select("source", "file_name", "line_no", "n_fields", "width"))


def typed_rows(checked: DataFrame, source: str, keep_origin: bool = True) -> DataFrame:
    """The ok lines of one source with their layout's fields as text."""
    _, positions = LAYOUTS[source]
    cols = [F.get(F.col("fields"), i).alias(name) for name, i in positions.items()]
    origin = ["file_name", "line_no"] if keep_origin else []
    return (checked.where((F.col("source") == source) & F.col("ok"))
            .select(*origin, *cols))


def scan_tsv(spark: SparkSession, path: str, source: str, on_short: str = "fail") -> DataFrame:
    """Read tab-separated text files of one table into its layout (text
    fields). A short line fails the job, or is dropped with ``on_short="drop"``."""
    if on_short not in ("fail", "drop"):
        raise ValueError("on_short must be 'fail' or 'drop'")
    width, positions = LAYOUTS[source]
    lines = spark.read.text(path).select(split_fields(F.col("value")).alias("fields"))
    n = F.size("fields")
    if on_short == "drop":
        lines = lines.where(n >= width)
    else:
        lines = lines.select(F.when(n >= width, F.col("fields")).otherwise(F.raise_error(
            F.concat(F.lit(f"{source}: line with "), n.cast("string"),
                     F.lit(f" fields, layout needs {width}")))).alias("fields"))
    return lines.select(*[F.get(F.col("fields"), i).alias(name) for name, i in positions.items()])
