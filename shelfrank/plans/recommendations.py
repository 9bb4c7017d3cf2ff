"""Recommendation jobs: label paths, candidates, recommendations, their
weights and quality ranking, per-user text lines and the expiring feed.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import feed, quality, recommend
from shelfrank.session import fresh_dir, job_dir, job_now, kept, run_date as resolve_run_date
from shelfrank.sinks import kv_store, snapshot, text
from shelfrank.sources.tables import load

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables_dir, "notes"), load(spark, tables_dir, "note_labels")


def user_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels on each author's notes, one row per label path."""
    return recommend.user_labels(*_inputs(spark, tables_dir))


def user_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label paths per author and label."""
    return recommend.user_label_profile(*_inputs(spark, tables_dir))


def label_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every note sharing a label with one of the user's notes."""
    return recommend.label_candidates(*_inputs(spark, tables_dir))


def note_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates minus the user's own notes, as distinct pairs."""
    return recommend.recommend_notes(*_inputs(spark, tables_dir))


def weighted_note_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations weighted by their number of label paths."""
    return recommend.weighted_recs(*_inputs(spark, tables_dir))


def recs_ranked_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's recommendations by note quality, unscored notes last."""
    notes, note_labels = _inputs(spark, tables_dir)
    return recommend.ranked_recommendations(notes, note_labels, quality.best_note_scores(notes))


def top_note_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` best recommendations by note quality."""
    notes, note_labels = _inputs(spark, tables_dir)
    top = recommend.top_recommendations(notes, note_labels, quality.best_note_scores(notes), k)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "note_id", "score")


def recommendation_save_quality(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """How many of the ``k`` notes recommended to a user are notes that the
    user saved in their own lists; reports precision and recall over all users.

    ``(user_id, recommended, saved, hits, precision, recall)`` for users with
    both recommendations and saved notes. Own notes do not count as saved.
    """
    notes, note_labels = _inputs(spark, tables_dir)
    owners = load(spark, tables_dir, "lists").select("list_id", "user_id").distinct()
    note_id = F.col("payload_2").try_cast("long")
    saved = (load(spark, tables_dir, "list_media").where((F.col("media_type") == "2") & (note_id.cast("string") == F.col("payload_2")))
             .select("list_id", note_id.alias("note_id")).distinct().join(owners, "list_id")
             .select("user_id", "note_id").distinct()
             .join(recommend.own_notes(notes), ["user_id", "note_id"], "left_anti"))
    top = recommend.top_recommendations(notes, note_labels, quality.best_note_scores(notes), k)
    marked = (top.select("user_id", "note_id", F.lit(1).alias("recommended"), F.lit(0).alias("saved"))
              .unionByName(saved.select("user_id", "note_id", F.lit(0).alias("recommended"), F.lit(1).alias("saved")))
              .groupBy("user_id", "note_id").agg(F.max("recommended").alias("recommended"), F.max("saved").alias("saved")))
    hits = F.sum(F.col("recommended") * F.col("saved")).alias("hits")
    users = kept(marked.groupBy("user_id").agg(F.sum("recommended").alias("recommended"), F.sum("saved").alias("saved"), hits)
                 .where("recommended > 0 AND saved > 0"))
    total = users.agg(F.sum("hits") / F.sum("recommended"), F.sum("hits") / F.sum("saved")).first()
    log.info("precision %s and recall %s over all users", *total)
    return users.select("*", (F.col("hits") / F.col("recommended")).alias("precision"), (F.col("hits") / F.col("saved")).alias("recall"))


def personal_home_pages(spark: SparkSession, tables_dir: str, k: int = 10, run_date: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """A home page of ``k`` notes for every active user, stored under the run
    date: recommendations first, then the best notes of all, so that users who
    never wrote a note get a full page too."""
    day = resolve_run_date(spark, run_date)
    out = job_dir(spark, "personal_home_pages", out_dir)
    notes, note_labels = _inputs(spark, tables_dir)
    active = feed.active_ids(load(spark, tables_dir, "active_users"))
    snapshot.write_snapshot(recommend.home_pages(notes, note_labels, quality.best_note_scores(notes), active, k), out, day)
    return snapshot.read_snapshot(spark, out, day).select("run_date", "user_id", "place", "note_id", "source")


def approx_user_candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendation count per user, found without making the pairs."""
    return recommend.approx_candidate_counts(*_inputs(spark, tables_dir))


def note_recommendation_daily(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Daily recommendation job: one ``user_id \\t id,id,...`` line per user
    stored under the run date; returns the per-user lists."""
    day = resolve_run_date(spark, run_date)
    out = job_dir(spark, "note_recommendation_daily", out_dir)
    lists = recommend.user_rec_lists(*_inputs(spark, tables_dir))
    snapshot.write_snapshot(lists, os.path.join(out, "lists"), day)
    stored = snapshot.read_snapshot(spark, os.path.join(out, "lists"), day).select("user_id", "note_ids")
    snapshot.write_snapshot(text.user_rec_lines(stored), os.path.join(out, "lines"), day, fmt="text")
    return stored


def user_recs_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's recommended notes as one text line."""
    lists = recommend.user_rec_lists(*_inputs(spark, tables_dir))
    return text.user_rec_lines(lists)


def recommendation_feed_publish(spark: SparkSession, tables_dir: str, k: int = 10,
                                suffix: str = feed.DEFAULT_SUFFIX,
                                now: str | dt.datetime | None = None, days: int = 1,
                                store: kv_store.BatchStore | None = None,
                                batch_size: int = 50) -> DataFrame:
    """Each active user's ``k`` best recommendations as an expiring feed key,
    written to the store in batches; returns the rows as the store holds
    them afterwards (the rows sent, for a store that cannot be read back)."""
    notes, note_labels = _inputs(spark, tables_dir)
    clock = job_now(spark, now)
    active = feed.active_ids(load(spark, tables_dir, "active_users"))
    users = active.select(F.col("user_id").try_cast("long").alias("user_id")).where("user_id IS NOT NULL").distinct()
    ranked = recommend.top_recommendations(notes, note_labels, quality.best_note_scores(notes), k, users)
    rows = feed.rec_feed_rows(ranked, active, clock, k=k, suffix=suffix, days=days)
    target = store or kv_store.FileKeyValueStore(fresh_dir(spark, "rec_feed_store"))
    kv_store.publish_rows(rows, target, batch_size=batch_size, now=clock)
    if isinstance(target, kv_store.FileKeyValueStore):
        return target.read(spark, clock)
    return rows


def list_recommendation(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Recommend curated lists to users: a list scores by how many of the
    user's recommended notes it holds as note media (type ``2``); the user's
    own lists are left out. Per user the ``k`` best lists, ties by list id.

    ``(user_id, rank, list_id, score)``.
    """
    notes, note_labels = _inputs(spark, tables_dir)
    lists = load(spark, tables_dir, "lists").select("list_id", "user_id").distinct()
    media = quality.select_media_payload(load(spark, tables_dir, "list_media"))
    list_notes = (media.where(F.col("media_type") == "2")
                  .select("list_id", F.col("payload").try_cast("long").alias("note_id"))
                  .where(F.col("note_id").isNotNull()).distinct()
                  .join(lists.select("list_id"), "list_id", "left_semi"))
    return recommend.recommend_lists(notes, note_labels, list_notes, lists, k)


def label_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-NULL label: distinct notes carrying it and distinct authors of
    those notes (notes absent from the notes table add no author), to choose
    which labelled shelves to show. Both counts combine map-side."""
    notes, note_labels = _inputs(spark, tables_dir)
    labelled = recommend.labelled_notes(note_labels)
    n_notes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n_notes"))
    n_authors = (recommend.user_label_set(notes, note_labels)
                 .groupBy("label").agg(F.count(F.lit(1)).alias("n_authors")))
    return (n_notes.join(n_authors, "label", "left")
            .select("label", "n_notes", F.coalesce("n_authors", F.lit(0)).cast("long").alias("n_authors")))


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: authors, authors with at least one recommendation, their
    share, and the smallest, mean and largest recommendation count."""
    notes, note_labels = _inputs(spark, tables_dir)
    per_user = recommend.recommendation_counts(notes, note_labels)
    stats = per_user.agg(F.count(F.lit(1)).alias("n_with_recs"), F.min("n").alias("min_recs"),
                         F.avg("n").alias("mean_recs"), F.max("n").alias("max_recs"))
    n_authors = notes.select(F.count_distinct("user_id")).scalar()
    return stats.select(n_authors.alias("n_authors"), "n_with_recs",
                        (F.col("n_with_recs") / n_authors).alias("share_with_recs"),
                        "min_recs", "mean_recs", "max_recs")


def label_popularity_daily(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Store :func:`label_popularity` under the run date (a rerun replaces
    only that day) and return the stored day, to follow how shelves grow."""
    day = resolve_run_date(spark, run_date)
    out = job_dir(spark, "label_popularity_daily", out_dir)
    snapshot.write_snapshot(label_popularity(spark, tables_dir), out, day)
    return (snapshot.read_snapshot(spark, out, day)
            .select("run_date", "label", "n_notes", "n_authors"))
