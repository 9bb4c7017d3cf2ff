"""Per-user feed rows: trimmed user lines, the active-user filter and
expiring key/value rows ready for a key-value store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.text import java_trim

DEFAULT_SUFFIX = "_rec"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A feed file of ``user \t value`` lines as ``(line_no, user_id, value)``
    with trimmed user ids. ``line_no`` orders lines as the files hold them:
    by file, then by position within the file."""
    lines = spark.read.text(path).select(
        F.struct(F.input_file_name().alias("file"), F.input_file_block_start().alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("line_no"),
        F.split(F.col("value"), "\t", 2).alias("_f"))
    return lines.select("line_no", java_trim(F.col("_f")[0]).alias("user_id"),
                        F.coalesce(F.col("_f")[1], F.lit("")).alias("value"))


def read_active_users(spark: SparkSession, path: str) -> DataFrame:
    """A text file of one user id per line as distinct trimmed non-empty ids."""
    return active_ids(spark.read.text(path).withColumnRenamed("value", "user_id"))


def trim_feed(rec_feed: DataFrame) -> DataFrame:
    """``(line_no, user_id, value)`` with user ids trimmed of every character
    up to U+0020 at both ends; values are copied as they are."""
    return rec_feed.select("line_no", java_trim(F.col("user_id")).alias("user_id"), "value")


def active_ids(active_users: DataFrame) -> DataFrame:
    """Distinct non-empty trimmed active user ids."""
    t = java_trim(F.col("user_id"))
    return (active_users.select(t.alias("user_id"))
            .where(F.col("user_id").isNotNull() & (F.length("user_id") > 0)).distinct())


def filter_active(feed: DataFrame, active: DataFrame | None) -> DataFrame:
    """Feed rows of active users (semi-join on the trimmed id); every row when
    no active list is given. ``default`` passes only if it is listed."""
    if active is None:
        return feed
    return feed.join(active, "user_id", "left_semi").select(*feed.columns)


def ttl_seconds(now: dt.datetime, days: int = 1) -> int | None:
    """Seconds from ``now`` until 01:00 UTC on the date ``days`` after now's
    UTC date; None (no expiry) when that is not in the future."""
    now_utc = now.astimezone(dt.timezone.utc)
    expire = dt.datetime.combine(now_utc.date() + dt.timedelta(days=days),
                                 dt.time(1, 0), tzinfo=dt.timezone.utc)
    ttl = int((expire - now_utc).total_seconds())
    return ttl if ttl > 0 else None


def feed_rows(feed: DataFrame, now: dt.datetime, suffix: str = DEFAULT_SUFFIX, days: int = 1,
              order_by: str = "line_no") -> DataFrame:
    """``(key, value, ttl_seconds)``: key is the user id plus ``suffix``; for
    a repeated key the row with the greatest ``order_by`` wins. The choice is
    a partial aggregate (``max_by``), so a user with many lines is combined
    map-side."""
    ttl = ttl_seconds(now, days)
    return (feed.groupBy(F.concat(F.col("user_id"), F.lit(suffix)).alias("key"))
            .agg(F.max_by("value", order_by).alias("value"))
            .select("key", "value", F.lit(ttl).cast("long").alias("ttl_seconds")))


def rec_feed_rows(ranked: DataFrame, active: DataFrame | None, now: dt.datetime,
                  k: int = 10, suffix: str = DEFAULT_SUFFIX, days: int = 1) -> DataFrame:
    """Feed rows from ranked recommendations ``(user_id, rank, note_id)``: the
    value joins the note ids of ranks 1 to ``k`` in rank order with ``,``."""
    top = ranked.where(F.col("rank") <= k).select(
        F.col("user_id").cast("string").alias("user_id"), "rank", "note_id")
    top = filter_active(top, active)
    ttl = ttl_seconds(now, days)
    entries = F.array_sort(F.collect_list(F.struct("rank", F.col("note_id").cast("string").alias("id"))))
    return (top.groupBy("user_id").agg(entries.alias("_e"))
            .select(F.concat(F.col("user_id"), F.lit(suffix)).alias("key"),
                    F.array_join(F.transform("_e", lambda e: e["id"]), ",").alias("value"),
                    F.lit(ttl).cast("long").alias("ttl_seconds")))
