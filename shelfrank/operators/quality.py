"""Quality scores for notes (reviews) and curated lists.

A note scores by the log of its content length (optionally plus its typed
star rating, optionally times a time-decay factor). A list scores by how many
valid media rows it holds. Both return ``(item_id, score, tag)`` where
``tag`` names the scoring algorithm (1 = the base algorithm).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import strict_int
from shelfrank.functions.text import utf16_length

BASE_TAG = 1
# The list media types that count as media: 1 image, 2 note, 3 video.
MEDIA_TYPES = ("1", "2", "3")


def project_notes(notes: DataFrame) -> DataFrame:
    """The fields note scoring reads."""
    return notes.select("note_id", "content", "rating", "update_time")


def length_score(content: Column) -> Column:
    """ln(L) / 5 with L the UTF-16 length; empty text is -Infinity and NULL
    text NULL (Spark's ln(0) would be NULL, so the empty case is explicit)."""
    n = utf16_length(content)
    return (F.when(n == 0, F.lit(float("-inf")))
             .otherwise(F.log(n.cast("double")) / F.lit(5.0)))


def note_quality(notes: DataFrame, use_rating: bool = False,
                 time_factor: Column | None = None) -> DataFrame:
    """Score every notes row on its own, repeats and versions included.

    ``use_rating`` adds the typed rating read strictly as a whole number
    (anything else counts 0). ``time_factor`` multiplies the result.
    """
    score = length_score(F.col("content"))
    if use_rating:
        score = strict_int(F.col("rating")).cast("double") + score
    if time_factor is not None:
        score = score * time_factor
    return notes.select(
        F.col("note_id").alias("item_id"),
        score.alias("score"),
        F.lit(BASE_TAG).cast("int").alias("tag"),
    )


def decay_factor(update_time: Column, as_of: Column, half_life_days: float) -> Column:
    """0.5 ** (age / half life), age in days before ``as_of`` and never
    negative; rows without a time keep factor 1."""
    age_days = F.greatest(
        (F.unix_micros(as_of) - F.unix_micros(update_time)).cast("double") / 86_400e6,
        F.lit(0.0))
    return F.coalesce(F.pow(F.lit(0.5), age_days / F.lit(float(half_life_days))),
                      F.lit(1.0))


def note_quality_decayed(notes: DataFrame, as_of: Column,
                         half_life_days: float = 30.0) -> DataFrame:
    """Rating plus length score, times an exponential time decay."""
    return note_quality(notes, use_rating=True,
                        time_factor=decay_factor(F.col("update_time"), as_of, half_life_days))


def best_note_scores(notes: DataFrame) -> DataFrame:
    """One row per note id: the highest non-NULL default score over its rows.

    Notes whose every row scores NULL give no row. The aggregate combines
    map-side, so a prolific author or a repeated note does not skew it.
    """
    return (note_quality(notes)
            .where(F.col("score").isNotNull())
            .groupBy(F.col("item_id").alias("note_id"))
            .agg(F.max("score").alias("score")))


def select_media_payload(list_media: DataFrame) -> DataFrame:
    """Rows whose type is exactly ``1``, ``2`` or ``3`` with the payload the
    type points to (payload_1, _2 or _3, as stored); other rows drop."""
    t = F.col("media_type")
    payload = (F.when(t == "1", F.col("payload_1"))
                .when(t == "2", F.col("payload_2"))
                .otherwise(F.col("payload_3")))
    return (list_media.where(t.isin(*MEDIA_TYPES))
            .select("media_id", "list_id", "media_type", payload.alias("payload")))


def group_list_media(list_media: DataFrame) -> DataFrame:
    """Per list id with valid media: every ``(media_type, payload)`` entry,
    repeats included, sorted by type then payload (NULL first), and the count.

    Lists missing from the lists table are kept. The array of one list must
    fit in a task; use :func:`media_counts` where only the count is needed.
    """
    return (select_media_payload(list_media)
            .groupBy("list_id")
            .agg(F.array_sort(F.collect_list(F.struct("media_type", "payload"))).alias("media"),
                 F.count(F.lit(1)).alias("n")))


def media_counts(list_media: DataFrame) -> DataFrame:
    """``(list_id, n)``: valid media rows per list, repeats counted.

    A plain count with partial aggregation, so the hot list that holds a
    large share of all media rows is combined map-side before the shuffle.
    """
    return (list_media.where(F.col("media_type").isin(*MEDIA_TYPES))
            .groupBy("list_id").agg(F.count(F.lit(1)).alias("n")))


def list_quality(lists: DataFrame, list_media: DataFrame) -> DataFrame:
    """Score every lists row (repeats included) by its valid media count, 0
    without any. Media of lists absent from ``lists`` give nothing."""
    counts = media_counts(list_media)
    return (lists.select("list_id")
            .join(counts, "list_id", "left")
            .select(F.col("list_id").alias("item_id"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("score"),
                    F.lit(BASE_TAG).cast("int").alias("tag")))
