"""Feed jobs: trimmed feed lines, active users, and expiring per-user keys
published to a key-value store.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import feed
from shelfrank.session import fresh_dir, job_now
from shelfrank.sinks import kv_store
from shelfrank.sources.tables import load


def feed_lines_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed file with user ids trimmed of characters up to U+0020."""
    return feed.trim_feed(load(spark, tables_dir, "rec_feed"))


def active_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty trimmed active ids."""
    return feed.active_ids(load(spark, tables_dir, "active_users"))


def active_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines of active users only."""
    return feed.filter_active(feed_lines_trimmed(spark, tables_dir), active_user_ids(spark, tables_dir))


def feed_rows_without_filter(spark: SparkSession, tables_dir: str, suffix: str = feed.DEFAULT_SUFFIX,
                             now: str | dt.datetime | None = None, days: int = 1) -> DataFrame:
    """Expiring keys for every feed line, ``default`` included; the latest
    line of a key wins."""
    return feed.feed_rows(feed_lines_trimmed(spark, tables_dir), job_now(spark, now),
                          suffix=suffix, days=days)


def user_feed_publish(spark: SparkSession, tables_dir: str, suffix: str = feed.DEFAULT_SUFFIX,
                      now: str | dt.datetime | None = None, days: int = 1,
                      store: kv_store.BatchStore | None = None, batch_size: int = 50) -> DataFrame:
    """Active users' feed lines as expiring keys, written to the store in
    batches of at most ``batch_size``; returns the rows as the store holds
    them afterwards."""
    clock = job_now(spark, now)
    rows = feed.feed_rows(active_feed_rows(spark, tables_dir), clock, suffix=suffix, days=days)
    target = store or kv_store.FileKeyValueStore(fresh_dir(spark, "user_feed_store"))
    kv_store.publish_rows(rows, target, batch_size=batch_size, now=clock)
    if isinstance(target, kv_store.FileKeyValueStore):
        return target.read(spark, clock)
    return rows
