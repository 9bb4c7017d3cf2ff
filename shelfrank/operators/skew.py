"""Splitting hot keys of a fan-out join.

A join whose key holds a large share of both sides produces, for that key,
every pair of its rows; in a plain shuffle join all of those pairs are made
by one task. :func:`salted_join` splits only the hot keys: a key with more
rows on the split side than an even share of one shuffle partition gets one
bucket per such share; its split-side rows are spread over the buckets by a
hash of a row column, its rows on the other side
are copied once per bucket, and the join runs on ``(key, bucket)``. Every
other key keeps bucket 0 and is joined as usual. The result is the same set
of joined rows.

Fewer keys than there are shuffle partitions can be hot, however the data is
skewed, so their table is broadcast to both sides and neither side is shuffled
to attach buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(split: DataFrame, key: str) -> DataFrame:
    """``(key, _buckets)`` for keys holding more rows of ``split`` than an
    even share of one shuffle partition; the count combines map-side."""
    partitions = int(split.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1.0, split.count() / partitions)
    counts = split.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > share).select(key, F.ceil(F.col("_n") / share).cast("int").alias("_buckets"))


def salted_join(split: DataFrame, copied: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner equi-join of ``split`` and ``copied`` on ``key`` with hot keys
    split into buckets. ``split`` rows of a hot key are spread by a hash of
    ``spread_by``; ``copied`` rows of a hot key are repeated once per bucket."""
    hot = F.broadcast(hot_keys(split, key))
    buckets = F.coalesce(F.col("_buckets"), F.lit(1))
    split_b = (split.join(hot, key, "left")
               .withColumn("_bucket", F.pmod(F.xxhash64(F.col(spread_by)), buckets).cast("int"))
               .drop("_buckets"))
    copied_b = (copied.join(hot, key, "left")
                .withColumn("_bucket", F.explode(F.sequence(F.lit(0), buckets - 1)))
                .drop("_buckets"))
    return split_b.join(copied_b, [key, "_bucket"]).drop("_bucket")
