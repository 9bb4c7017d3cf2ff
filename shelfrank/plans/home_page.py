"""Home-page ranking jobs: note and list quality, daily top-10 rankings and
their stored snapshots, score exports and the one-line top feeds.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; daily jobs
also store their outputs under ``run_date`` in the session's work folder (or
``out_dir``) and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.operators import quality, ranking
from shelfrank.session import fresh_dir, job_dir, job_now, run_date as resolve_run_date
from shelfrank.sinks import snapshot, text
from shelfrank.sources.tables import is_directory, load

TOP_N = 10


def note_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default quality of every notes row: ln(UTF-16 length) / 5."""
    return quality.note_quality(load(spark, tables_dir, "notes"))


def note_quality_with_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed star rating (strict whole number, else 0) plus the length score."""
    return quality.note_quality(load(spark, tables_dir, "notes"), use_rating=True)


def note_quality_with_time_decay(spark: SparkSession, tables_dir: str,
                                 as_of: str | dt.datetime | None = None,
                                 half_life_days: float = 30.0) -> DataFrame:
    """Rating plus length score times ``0.5 ** (age / half_life_days)``, with
    the age of each version measured back from the job clock."""
    now = job_now(spark, as_of)
    return quality.note_quality_decayed(load(spark, tables_dir, "notes"), F.lit(now), half_life_days)


def list_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid media count of every lists row, 0 without media."""
    return quality.list_quality(load(spark, tables_dir, "lists"), load(spark, tables_dir, "list_media"))


def media_payload_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload each media row's type points to; non-media rows drop."""
    return quality.select_media_payload(load(spark, tables_dir, "list_media"))


def list_media_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid media entries and their count per list id."""
    return quality.group_list_media(load(spark, tables_dir, "list_media"))


def notes_by_author_in_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author, the note id of every notes row by update time (NULL times
    last), then note id."""
    notes = load(spark, tables_dir, "notes")
    order = [F.col("update_time").isNull(), F.col("update_time"), F.col("note_id")]
    return ranking.sorted_groups(notes, "user_id", "note_id", order, values_col="note_ids")


def top_notes_per_label(spark: SparkSession, tables_dir: str, k: int = TOP_N) -> DataFrame:
    """For each label, the ``k`` best notes by their best default score."""
    notes = load(spark, tables_dir, "notes")
    labels = (load(spark, tables_dir, "note_labels").where(F.col("label").isNotNull())
              .select("note_id", "label").distinct())
    best = quality.best_note_scores(notes)
    ranked = ranking.rank_within(labels.join(best, "note_id"), ["label"],
                                 [F.col("score").desc(), F.col("note_id").asc()], k=k)
    return ranked.select("label", F.col("rank").cast("int").alias("rank"), "note_id", "score")


def _daily_ranking(spark: SparkSession, scores: DataFrame, day: dt.date, out: str,
                   whole_scores: bool) -> DataFrame:
    """Store all scores and the top-N ranking under ``day``, plus the score
    lines and the one-line top feed; return the stored ranking of that day.

    The scores are stored first and read back; the score lines and the
    ranking with its feed line are then built from the stored scores as two
    jobs side by side."""
    snapshot.write_snapshot(scores.select("item_id", "score"), os.path.join(out, "scores"), day)
    day_scores = snapshot.read_snapshot(spark, os.path.join(out, "scores"), day).select("item_id", "score")

    def lines() -> None:
        snapshot.write_snapshot(text.score_lines(day_scores, whole=whole_scores),
                                os.path.join(out, "score_lines"), day, fmt="text")

    def ranking_and_feed() -> None:
        top = ranking.top_n(day_scores.withColumn("tag", F.lit(quality.BASE_TAG).cast("int")), TOP_N)
        snapshot.write_snapshot(top.select("rank", "item_id", "score", "tag"),
                                os.path.join(out, "ranking"), day, num_files=1)
        stored = snapshot.read_snapshot(spark, os.path.join(out, "ranking"), day)
        snapshot.write_snapshot(text.top_feed_line(stored), os.path.join(out, "top_feed"), day,
                                fmt="text", num_files=1)

    with ThreadPoolExecutor(max_workers=2) as pool:
        for job in [pool.submit(lines), pool.submit(ranking_and_feed)]:
            job.result()
    ranking_day = snapshot.read_snapshot(spark, os.path.join(out, "ranking"), day)
    return ranking_day.select("run_date", F.col("rank").cast("int").alias("rank"),
                              "item_id", "score", "tag")


def run_note_ranking(spark: SparkSession, notes: DataFrame, day: dt.date, out: str) -> DataFrame:
    """Score every notes row and store scores, ranking and top feed for ``day``."""
    return _daily_ranking(spark, quality.note_quality(notes), day, out, whole_scores=False)


def run_list_ranking(spark: SparkSession, lists: DataFrame, list_media: DataFrame,
                     day: dt.date, out: str) -> DataFrame:
    """Score every lists row and store scores, ranking and top feed for ``day``."""
    return _daily_ranking(spark, quality.list_quality(lists, list_media), day, out,
                          whole_scores=True)


def note_quality_daily(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Daily note job: store every row's score, the top-10 ranking and the
    top feed line under the run date; return the stored ranking."""
    day = resolve_run_date(spark, run_date)
    out = job_dir(spark, "note_quality_daily", out_dir)
    return run_note_ranking(spark, load(spark, tables_dir, "notes"), day, out)


def list_quality_daily(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Daily list job: store every lists row's whole-number score, the top-10
    ranking and the top feed line (scores as doubles) under the run date."""
    day = resolve_run_date(spark, run_date)
    out = job_dir(spark, "list_quality_daily", out_dir)
    ranked = run_list_ranking(spark, load(spark, tables_dir, "lists"),
                              load(spark, tables_dir, "list_media"), day, out)
    return ranked.withColumn("score", F.col("score").cast("long"))


def home_page_daily_run(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """One day of the home page: note and list rankings under one run date
    (read once), both stored; returns both rankings with a ``kind`` column."""
    day = resolve_run_date(spark, run_date)
    out = job_dir(spark, "home_page", out_dir)
    # The two rankings share nothing, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        notes_job = pool.submit(run_note_ranking, spark, load(spark, tables_dir, "notes"), day,
                                os.path.join(out, "notes"))
        lists_job = pool.submit(run_list_ranking, spark, load(spark, tables_dir, "lists"),
                                load(spark, tables_dir, "list_media"), day, os.path.join(out, "lists"))
        notes, lists = notes_job.result(), lists_job.result()
    cols = ["run_date", "kind", "rank", "item_id", F.col("score").cast("double").alias("score"), "tag"]
    return (notes.withColumn("kind", F.lit("note")).select(*cols)
            .unionByName(lists.withColumn("kind", F.lit("list")).select(*cols)))


def note_ranking_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         run_dates: list[str] | None = None) -> DataFrame:
    """How notes rise and fall: the top-10 notes of every day on which notes
    changed, ranked over all rows up to that day and those without a time.

    The rankings are stored under their dates in ``out_dir``, the lasting place
    of the history, and read back with ``previous_rank``, the item's best rank
    on the date before. With ``run_dates`` only those dates are ranked and
    replaced. Every note is scored once: a day's ranking is merged from the day
    before and the day's own top rows.
    """
    notes = load(spark, tables_dir, "notes")
    day = F.to_date("update_time").alias("run_date")
    dates = notes.select(day).where("run_date IS NOT NULL").distinct()
    scores = (notes.select("note_id", day, quality.length_score(F.col("content")).alias("score"))
              .where("score IS NOT NULL").withColumnRenamed("note_id", "item_id"))
    tops = ranking.rank_within(scores, ["run_date"], [F.col("score").desc(), F.col("item_id").asc()], k=TOP_N)
    # Days on which only unscored notes changed keep the ranking of the day before.
    ranked = ranking.running_top(tops.unionByName(dates, allowMissingColumns=True), TOP_N).persist()
    wanted = dates.where(F.col("run_date").isin([dt.date.fromisoformat(d) for d in run_dates])) if run_dates else dates
    out = job_dir(spark, "note_ranking_history", out_dir)
    try:
        snapshot.write_days(ranked, out, wanted)
    finally:
        ranked.unpersist()
    return ranking_history(spark, out)


def note_version_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each note with the period in which it was current, so
    that any past day can be ranked again.

    The versions are kept in ``out_dir``. Only those that are not there yet are
    added, so later runs merge what has arrived since, in any order. Periods
    follow from the stored versions on reading.
    """
    out = job_dir(spark, "note_version_history", out_dir)
    fields = ["note_id", "update_time", "user_id", "content", "rating"]
    arrived = load(spark, tables_dir, "notes").select(*fields).dropDuplicates(["note_id", "update_time"])
    if is_directory(spark, out):
        held = spark.read.schema(arrived.schema).parquet(out).select(F.col("note_id").alias("_id"), F.col("update_time").alias("_time"))
        arrived = arrived.join(held, (F.col("note_id") == F.col("_id")) & F.col("update_time").eqNullSafe(F.col("_time")), "left_anti")
    arrived.write.mode("append").parquet(out)
    stored = spark.read.schema(arrived.schema).parquet(out).dropDuplicates(["note_id", "update_time"])
    in_time = Window.partitionBy("note_id").orderBy(F.col("update_time").asc_nulls_first())
    return stored.select("note_id", F.row_number().over(in_time).alias("version"), "user_id", "content", "rating",
                         F.col("update_time").alias("valid_from"), F.lead("update_time").over(in_time).alias("valid_to"))


def ranking_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily rankings with each item's best rank on the date before."""
    stored = (spark.read.schema("rank int, item_id long, score double, run_date date").parquet(path)
              .select("run_date", "rank", "item_id", "score"))
    dates = stored.select("run_date").distinct()
    # One row a day: the window over all of them stays small.
    following = dates.select(F.col("run_date").alias("before"),
                             F.lead("run_date").over(Window.orderBy("run_date")).alias("run_date"))
    previous = (stored.groupBy(F.col("run_date").alias("before"), "item_id").agg(F.min("rank").alias("previous_rank"))
                .join(following, "before").drop("before"))
    return (stored.join(previous, ["run_date", "item_id"], "left")
            .select("run_date", "rank", "item_id", "score", "previous_rank"))


def daily_snapshot_rerun(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the note job for 2026-06-29, 2026-06-30 and 2026-06-29 again into
    one store and read the whole stored ranking back: the rerun replaces its
    own day only."""
    out = out_dir or fresh_dir(spark, "daily_snapshot_rerun")
    notes = load(spark, tables_dir, "notes")
    for day in ("2026-06-29", "2026-06-30", "2026-06-29"):
        run_note_ranking(spark, notes, dt.date.fromisoformat(day), out)
    stored = snapshot.read_snapshot(spark, os.path.join(out, "ranking"))
    return stored.select("run_date", F.col("rank").cast("int").alias("rank"), "item_id", "score", "tag")


def top_note_feed_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-10 note ranking folded into ``default \\t id:score:tag,...``."""
    top = ranking.top_n(quality.note_quality(load(spark, tables_dir, "notes")), TOP_N)
    return text.top_feed_line(top)


def top_list_feed_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-10 list ranking folded into one line, scores as doubles."""
    scores = quality.list_quality(load(spark, tables_dir, "lists"), load(spark, tables_dir, "list_media"))
    return text.top_feed_line(ranking.top_n(scores, TOP_N))


def note_scores_text_export(spark: SparkSession, tables_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """Every non-NULL note score as ``note_id \\t score``; written to a new
    text output (refusing an existing one) and returned as read back."""
    scores = quality.note_quality(load(spark, tables_dir, "notes")).where(F.col("score").isNotNull())
    path = out_path or fresh_dir(spark, "note_scores_text")
    text.write_lines(text.score_lines(scores), path)
    return text.read_lines(spark, path)


def list_scores_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every list score as ``list_id \\t n`` with a whole-number score."""
    scores = quality.list_quality(load(spark, tables_dir, "lists"), load(spark, tables_dir, "list_media"))
    return text.score_lines(scores, whole=True)


def scores_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write note scores as text lines and load them back as numbers."""
    scores = quality.note_quality(load(spark, tables_dir, "notes")).where(F.col("score").isNotNull())
    path = fresh_dir(spark, "scores_text_roundtrip")
    text.write_lines(text.score_lines(scores), path)
    return text.read_score_lines(text.read_lines(spark, path))


def note_extract_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Dump ``(note_id,content,rating,update_time)`` per notes row to a new
    text output and return the lines."""
    lines = text.note_extract_lines(load(spark, tables_dir, "notes"))
    path = out_path or fresh_dir(spark, "note_extract")
    text.write_lines(lines, path)
    # Content may hold newlines, so the stored file is not one line per note;
    # the returned rows are the lines as built.
    return lines


def note_quality_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: distinct notes, how many have a finite best score, the
    best score and the mean of finite best scores (NULL without any), to
    rank authors for the home page."""
    notes = load(spark, tables_dir, "notes")
    best = quality.best_note_scores(notes)
    authors = notes.select("user_id", "note_id").distinct()
    finite = F.col("score") > F.lit(float("-inf"))
    return (authors.join(best, "note_id", "left")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_notes"),
                 F.count(F.when(finite, 1)).alias("n_scored"),
                 F.max("score").alias("best_score"),
                 F.avg(F.when(finite, F.col("score"))).alias("mean_score")))


def list_media_chunks(spark: SparkSession, tables_dir: str, chunk_size: int = 10_000) -> DataFrame:
    """The valid media of each list id in bounded pieces: ``(list_id, chunk,
    media, n)`` with at most ``chunk_size`` entries per row, sorted by type
    then payload (NULL first) across the chunks. The form of
    :func:`list_media_groups` that stays bounded when one list holds a large
    share of all media rows."""
    media = quality.select_media_payload(load(spark, tables_dir, "list_media"))
    order = [F.col("media_type").asc(), F.col("payload").asc_nulls_first(), F.col("media_id").asc()]
    return ranking.sorted_group_chunks(media, "list_id", F.struct("media_type", "payload"), order,
                                       chunk_size=chunk_size, values_col="media")


def list_quality_with_note_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every lists row by the quality of the notes it holds: the sum of
    the finite best scores of the notes its note media (type ``2``) point to,
    each media row counted, with how many media rows contributed. A list
    with none scores 0. Note scores are aggregated per note and the media per
    (list, note) before the joins, so the hot list is combined map-side."""
    notes = load(spark, tables_dir, "notes")
    best = quality.best_note_scores(notes).where(F.col("score") > F.lit(float("-inf")))
    media = quality.select_media_payload(load(spark, tables_dir, "list_media"))
    note_media = (media.where(F.col("media_type") == "2")
                  .select("list_id", F.col("payload").try_cast("long").alias("note_id"))
                  .where(F.col("note_id").isNotNull())
                  .groupBy("list_id", "note_id").agg(F.count(F.lit(1)).alias("times")))
    per_list = (note_media.join(best, "note_id")
                .groupBy("list_id")
                .agg(F.sum(F.col("score") * F.col("times")).alias("score"),
                     F.sum("times").alias("n_notes")))
    return (load(spark, tables_dir, "lists").select("list_id")
            .join(per_list, "list_id", "left")
            .select(F.col("list_id").alias("item_id"),
                    F.coalesce("score", F.lit(0.0)).alias("score"),
                    F.coalesce("n_notes", F.lit(0)).cast("long").alias("n_notes")))


def author_note_chunks(spark: SparkSession, tables_dir: str, chunk_size: int = 10_000) -> DataFrame:
    """Each author's notes rows in update-time order (NULL times last, then
    note id) in bounded pieces: ``(user_id, chunk, note_ids, n)`` with at
    most ``chunk_size`` ids per row. The form of
    :func:`notes_by_author_in_time_order` that stays bounded for an author
    who writes a large share of all notes."""
    notes = load(spark, tables_dir, "notes")
    order = [F.col("update_time").asc_nulls_last(), F.col("note_id").asc()]
    return ranking.sorted_group_chunks(notes, "user_id", F.col("note_id"), order,
                                       chunk_size=chunk_size, values_col="note_ids")
