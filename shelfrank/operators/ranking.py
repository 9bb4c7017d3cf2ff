"""Ordering operators: global top N, per-group ranks, secondary sort and
contiguous positions over an unbounded sorted result.

Ties are always broken by ascending id so results never depend on how the
data was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import checkpoint_dir


def top_n(scores: DataFrame, n: int = 10, score: str = "score", id_col: str = "item_id",
          rank_col: str = "rank") -> DataFrame:
    """Exact global top ``n`` by score descending, ties by id ascending.

    NULL scores are never ranked. Spark plans the ordered limit as a
    per-partition top-n followed by a merge of ``n`` rows per partition, so no
    task ever sees more than its own partition; the rank is numbered over the
    at most ``n`` surviving rows.
    """
    order = [F.col(score).desc(), F.col(id_col).asc()]
    top = scores.where(F.col(score).isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Number the rows of each key group from 1 in ``order``; keep ranks up to
    ``k`` when given.

    With a limit, Spark applies it as a group limit on each map side before
    the shuffle, so a group with a third of all rows ships only ``k`` rows
    per partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def running_top(day_tops: DataFrame, n: int, day: str = "run_date", score: str = "score",
                id_col: str = "item_id") -> DataFrame:
    """The top ``n`` of all rows up to each day, from each day's own top ``n``.

    ``day_tops`` has at most ``n`` scored rows a day; rows without a day count
    from the start, and one without an id keeps a day that has no others. The
    ranking of a day needs only that of the day before and the day's own rows,
    so one task merges them in order, however many rows they were chosen from.
    """
    rows = day_tops.select(day, score, id_col)
    schema = rows.select(day, F.lit(0).alias("rank"), id_col, score).schema

    def merge(table: pd.DataFrame) -> pd.DataFrame:
        top, merged = table[table[day].isna()], []
        for when, own in table.groupby(day):
            top = pd.concat([top, own.dropna(subset=[id_col])]).sort_values([score, id_col], ascending=[False, True]).head(n)
            merged.append(top.assign(**{day: when, "rank": range(1, len(top) + 1)}))
        return pd.concat([table.head(0).assign(rank=0), *merged])[schema.names].astype({id_col: "int64"})

    return rows.groupBy().applyInPandas(merge, schema)


def sorted_groups(df: DataFrame, key: str, value: str, order: Sequence[Column],
                  values_col: str = "values", count_col: str = "n") -> DataFrame:
    """Secondary sort into arrays: one row per key with ``value`` of every row
    of the group in ``order`` (ascending by the given columns), and its size.

    The whole group becomes one array row, as the result shape demands; for
    groups too big for one row use :func:`sorted_group_chunks` (bounded
    arrays, hot groups split over many tasks) or :func:`sorted_group_rows`.
    """
    sort_key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)],
                        F.col(value).alias("v"))
    return (df.groupBy(key)
            .agg(F.array_sort(F.collect_list(sort_key)).alias("_s"))
            .select(key,
                    F.transform("_s", lambda s: s["v"]).alias(values_col),
                    F.size("_s").cast("long").alias(count_col)))


def sorted_group_rows(df: DataFrame, key: str, order: Sequence[Column],
                      num_partitions: int | None = None) -> DataFrame:
    """Secondary sort as rows: hash-partition by ``key`` and sort inside each
    partition by key then ``order``, so a consumer streams each group in
    order without building it in memory (the sort spills). A group stays in
    one partition; :func:`sorted_group_chunks` splits huge ones."""
    parts = df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    return parts.sortWithinPartitions(F.col(key), *order)


def with_global_position(df: DataFrame, order: Sequence[Column],
                         position_col: str = "position") -> DataFrame:
    """Number every row from 1 in a total ``order`` without sending all rows
    to one task.

    The result is range-sorted and checkpointed, so its partitions and the
    row order inside them are fixed. Each row's offset inside its partition
    comes from ``monotonically_increasing_id`` (partition index in the high
    bits, row index in the low 33 bits); the per-partition row counts - one
    small row per partition - give each partition's starting position.
    """
    checkpoint_dir(df.sparkSession)
    # The range sort samples its input before sorting it; keep the input for
    # the second pass instead of computing it twice (it spills to disk).
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered = source.orderBy(*order).checkpoint(eager=True)
    finally:
        source.unpersist()
    with_id = ordered.withColumn("_mid", F.monotonically_increasing_id())
    with_id = with_id.select(
        "*",
        F.shiftright("_mid", 33).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local"))
    counts = with_id.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition of the sorted data: a bounded side to broadcast.
    return (with_id.join(F.broadcast(offsets), "_part")
            .withColumn(position_col,
                        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("long"))
            .drop("_mid", "_part", "_local", "_offset"))


def rank_by_total_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                        rank_col: str = "rank") -> DataFrame:
    """Number the rows of each key group from 1 in ``order`` with no limit,
    without gathering a group in one task.

    All rows are numbered in the total order (keys, then ``order``) by
    :func:`with_global_position`, whose range partitioning splits a huge
    group over many partitions. A row's rank is its position minus the first
    position of its group, plus one. The first positions are a per-group
    minimum (partial aggregation); they are attached per sorted partition and
    group, so a group spanning many partitions is joined piece by piece.
    """
    total = [*(F.col(k).asc() for k in keys), *order]
    positioned = with_global_position(df, total, "_pos").withColumn(
        "_part", F.spark_partition_id())
    # One row per sorted partition and group: where the group starts there.
    pieces = positioned.groupBy("_part", *keys).agg(F.min("_pos").alias("_start"))
    firsts = pieces.groupBy(*keys).agg(F.min("_start").alias("_first"))
    starts = pieces.join(firsts, list(keys)).select("_part", *keys, "_first")
    return (positioned.join(starts, ["_part", *keys])
            .withColumn(rank_col, (F.col("_pos") - F.col("_first") + 1).cast("int"))
            .drop("_pos", "_part", "_first"))


def sorted_group_chunks(df: DataFrame, key: str, value: Column, order: Sequence[Column],
                        chunk_size: int = 10_000, values_col: str = "values") -> DataFrame:
    """Secondary sort into bounded arrays: ``(key, chunk, values, n)`` where
    chunk ``c`` of a group holds its rows ``c * chunk_size + 1`` to
    ``(c + 1) * chunk_size`` in ``order``. Rows are numbered with
    :func:`rank_by_total_order`, so a group holding a large share of all rows
    is split over many tasks and no array exceeds ``chunk_size`` entries."""
    ranked = rank_by_total_order(df.withColumn("_v", value), [key], order, rank_col="_rank")
    chunked = ranked.withColumn("chunk", ((F.col("_rank") - 1) / chunk_size).cast("long"))
    return (chunked.groupBy(key, "chunk")
            .agg(F.array_sort(F.collect_list(F.struct("_rank", "_v"))).alias("_s"))
            .select(key, "chunk", F.transform("_s", lambda x: x["_v"]).alias(values_col),
                    F.size("_s").cast("long").alias("n")))


# Groups with more rows than this are ranked by the total-order numbering.
HOT_GROUP_ROWS = 1_000_000
# Most hot groups listed by name; beyond it every group is ranked that way.
MAX_HOT_GROUPS = 100_000


def rank_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                size_bounds: DataFrame, hot_rows: int = HOT_GROUP_ROWS,
                max_hot_groups: int = MAX_HOT_GROUPS, rank_col: str = "rank") -> DataFrame:
    """Unlimited per-group ranks that stay cheap for ordinary groups and
    bounded for huge ones.

    ``size_bounds`` gives, per group key, an upper bound ``_bound`` of the
    group's row count that is cheaper to compute than the groups themselves.
    Groups whose bound exceeds ``hot_rows`` may be hot: when there are none,
    every group is ranked by a window; when there are at most
    ``max_hot_groups`` (counted with that limit), their keys are broadcast,
    those groups go through :func:`rank_by_total_order` and the rest through
    the window; beyond that every group takes the total-order path.
    """
    hot = size_bounds.where(F.col("_bound") > hot_rows).select(*keys)
    found = hot.limit(max_hot_groups + 1).collect()
    if not found:
        return rank_within(df, keys, order, rank_col=rank_col)
    if len(found) > max_hot_groups:
        return rank_by_total_order(df, keys, order, rank_col=rank_col)
    hot_keys = F.broadcast(df.sparkSession.createDataFrame(found, hot.schema))
    cold = rank_within(df.join(hot_keys, list(keys), "left_anti"), keys, order, rank_col=rank_col)
    warm = rank_by_total_order(df.join(hot_keys, list(keys), "left_semi"), keys, order,
                               rank_col=rank_col)
    return cold.unionByName(warm.select(*cold.columns))
