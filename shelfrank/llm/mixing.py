"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. A source's budget is met by taking its
documents below a hash threshold, found from word sums by source and hash
bucket; only the bucket that the budget ends in is summed again, more finely.
Nothing is sorted, and a larger budget always takes a superset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.storage import load, stored

# Bits of the hash that one round of sums resolves: 4,096 sums per source.
BUCKET_BITS = 12
# Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
# Words wanted, as a share of all words, and the most often a text is used.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2


def n_words(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   total_share: float = TOTAL_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) for a table of (source, size).

    Sources share ``total_share`` of all words by weight. A source stops at
    ``max_repeats`` times its own size; what it leaves is shared again among
    the others until none is above its limit. Each pass is one aggregation
    whose few sums decide the next share.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (order % len(weights) + 1).cast("int"))
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                     .withColumn("weight", weight))
    limit = F.col("source_size") * float(max_repeats)
    wanted = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    share = 0.0
    while True:
        full = F.col("weight") * share >= limit
        used, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (wanted - (used or 0.0)) / free if free else share
        if new <= share:
            break
        share = new
    return sources.select("source", "source_size",
                          F.least(limit, F.col("weight") * share).alias("target"))


def _cut(rows: DataFrame, budgets: DataFrame, shift: int) -> DataFrame:
    """(source, bucket, gap): the bucket in which each budget ends and what
    the budget has left at its start. ``bucket`` is null if all rows fit."""
    bucket = F.shiftrightunsigned("hash", shift)
    by_source = Window.partitionBy("source").orderBy("bucket")
    sums = (rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(by_source)))
    return (budgets.join(sums, budgets["source"].eqNullSafe(sums["source"]), "left")
            .groupBy(budgets["source"], budgets["budget"])
            .agg(F.min(F.when(F.col("upto") > F.col("budget"),
                              F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("words")).alias("gap"))))
                 .alias("end"), F.sum("words").alias("words"))
            .select("source", "end.bucket",
                    F.coalesce("end.gap", F.col("budget") - F.coalesce("words", F.lit(0))).alias("gap")))


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold, gap) for rows of (source, size, hash).

    Rows of a source with ``hash`` (as its leading ``2 * BUCKET_BITS`` bits)
    below ``threshold`` hold at most the source's budget; ``gap`` is what is
    missing. The threshold is null where all rows fit.
    """
    coarse = stored(_cut(rows, budgets, 64 - BUCKET_BITS))
    ends = coarse.where("bucket is not null").select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"))
    inside = rows.join(ends, rows["source"].eqNullSafe(ends["_source"])
                       & (F.shiftrightunsigned("hash", 64 - BUCKET_BITS) == ends["_bucket"]), "left_semi")
    fine = _cut(inside, coarse.where("bucket is not null").select("source", F.col("gap").alias("budget")),
                64 - 2 * BUCKET_BITS)
    return stored(
        fine.select("source", F.col("bucket").alias("threshold"), "gap")
        .unionByName(coarse.where("bucket is null").select(
            "source", F.lit(None).cast("long").alias("threshold"), "gap")))


def _matched(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    right = by_source.withColumnRenamed("source", "_source")
    return rows.join(right, rows["source"].eqNullSafe(right["_source"])).drop("_source")


def _measured(docs: DataFrame, id_col: str) -> DataFrame:
    return docs.withColumns({"_size": n_words(F.col("text")),
                             "_hash": F.xxhash64(F.lit("mix"), id_col)})


def _copies(passes: int, max_repeats: int) -> Column:
    """How often a row is used, from the rules joined to it."""
    leading = F.shiftrightunsigned("_hash", 64 - 2 * BUCKET_BITS)
    extra = F.lit(False)
    for k in range(passes):
        fits = F.lit(True) if k == 0 else F.col("_size") <= F.col(f"_gap{k - 1}")
        extra = extra | (fits & (leading < F.col(f"_cut{k}")))
    return F.least(F.col("_whole") + extra.cast("int"), F.lit(max_repeats)).cast("int")


def mix_rules(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
              max_repeats: int = MAX_REPEATS, passes: int = 3) -> DataFrame:
    """One row per source with its target and thresholds, for rows of
    (source, _size, _hash).

    Whole repeats that a target needs go to all documents of the source; the
    rest is met by a hash threshold. The first threshold stops short of the
    document that would exceed the budget; each further pass fills what is
    missing from the documents that still fit, by another threshold.
    """
    rules = stored(source_targets(sizes.withColumnRenamed("_size", "size"),
                                  weights, total_share, max_repeats))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rules = rules.withColumn("_whole", F.least(whole, F.lit(max_repeats)).cast("int"))
    gaps = rules.select("source", (F.col("target") - F.col("_whole") * F.col("source_size")).alias("budget"))
    rows = sizes
    for k in range(passes):
        cuts = hash_thresholds(rows.select("source", F.col("_size").alias("size"),
                                           F.col("_hash").alias("hash")), gaps)
        cuts = cuts.select("source", F.coalesce("threshold", F.lit(1 << 2 * BUCKET_BITS)).alias(f"_cut{k}"),
                           F.col("gap").alias(f"_gap{k}"))
        rules = stored(_matched(rules, cuts))
        gaps = cuts.select("source", F.col(f"_gap{k}").alias("budget"))
        rows = _matched(sizes, rules).where(
            (_copies(k + 1, max_repeats) == F.col("_whole")) & (F.col("_size") <= F.col(f"_gap{k}")))
    return rules


def plan_mix(docs: DataFrame, id_col: str = "doc_id", passes: int = 3,
             max_repeats: int = MAX_REPEATS, **options) -> DataFrame:
    """``docs`` with (size, source_size, target, copies): each document's
    words, its source's words and target, and how often the mix uses it.

    Null and empty texts have size 0. Rows with the same id share one hash
    and are taken together. Documents without a source form a source. Columns
    of ``docs`` with one of the new names are replaced.
    """
    sizes = stored(_measured(docs, id_col).select("source", "_size", "_hash"))
    rules = mix_rules(sizes, max_repeats=max_repeats, passes=passes, **options)
    new = ("size", "source_size", "target", "copies")
    planned = _matched(_measured(docs.drop(*new), id_col), rules)
    return planned.withColumns({"size": F.col("_size"), "copies": _copies(passes, max_repeats)}).select(
        *[c for c in docs.columns if c not in new], *new)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: a row for each time one is used."""
    uses = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return plan_mix(docs, **options).withColumn("_use", uses).select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored document, the words that the mix takes from it."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("copies")).alias("taken"))
