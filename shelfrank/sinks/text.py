"""Text line formats read by downstream loaders, and their readers.

Formats (fields separated by a tab, nothing quoted or escaped):

* scores:          ``id \\t score`` (a JVM-style double, or a whole number)
* top feed:        ``default \\t id:score:tag,id:score:tag,...``
* user recs:       ``user_id \\t note_id,note_id,...``
* weighted index:  ``term \\t doc_id,weight;doc_id,weight;...`` (one entry per occurrence)
* plain index:     ``term \\t doc_id;doc_id;...``
* forward index:   ``doc_id \\t title \\t term,weight;term,weight;... \\t hot``
* note extract:    ``(note_id,content,rating,update_time)``

Parquet is the lossless form of every table; these exports refuse fields
that hold their own delimiters rather than writing lines that read back wrong.
Text sinks refuse to overwrite an existing output unless asked to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.numbers import java_double_string

_BAD_FIELD = r"[\t\r\n]"
_BAD_TERM = r"[,;]"


def _s(c: Column) -> Column:
    return c.cast("string")


def score_lines(scores: DataFrame, whole: bool = False) -> DataFrame:
    """``line`` = ``item_id \\t score``; ``whole`` prints the score as a plain
    whole number, otherwise as a JVM-style double (``1.0E-4``, ``-Infinity``)."""
    score = _s(F.col("score").cast("long")) if whole else java_double_string(F.col("score"))
    return scores.select(F.concat(_s(F.col("item_id")), F.lit("\t"), score).alias("line"))


def top_feed_line(top: DataFrame, key: str = "default") -> DataFrame:
    """Fold a ranking ``(rank, item_id, score, tag)`` of a few rows into one
    line ``key \\t id:score:tag,...`` in rank order; the score prints as a
    double. Exactly one row, ``key \\t`` when the ranking is empty."""
    entry = F.concat_ws(":", _s(F.col("item_id")), java_double_string(F.col("score")),
                        _s(F.col("tag")))
    folded = top.agg(F.array_sort(F.collect_list(F.struct("rank", entry.alias("e")))).alias("_e"))
    return folded.select(
        F.concat(F.lit(key), F.lit("\t"),
                 F.array_join(F.transform("_e", lambda x: x["e"]), ",")).alias("line"))


def user_rec_lines(rec_lists: DataFrame) -> DataFrame:
    """``line`` = ``user_id \\t id,id,...`` from ``(user_id, note_ids)``."""
    ids = F.array_join(F.transform("note_ids", lambda i: _s(i)), ",")
    return rec_lists.select(F.concat(_s(F.col("user_id")), F.lit("\t"), ids).alias("line"))


def weighted_index_lines(index: DataFrame) -> DataFrame:
    """``term \\t doc_id,weight;...`` from ``(term, postings)``."""
    entries = F.transform("postings", lambda p: F.concat(
        _s(p["doc_id"]), F.lit(","), java_double_string(p["weight"])))
    return index.select(F.concat(F.col("term"), F.lit("\t"), F.array_join(entries, ";")).alias("line"))


def plain_index_lines(index: DataFrame) -> DataFrame:
    """``term \\t doc_id;doc_id;...`` from ``(term, doc_ids)``."""
    ids = F.array_join(F.transform("doc_ids", lambda i: _s(i)), ";")
    return index.select(F.concat(F.col("term"), F.lit("\t"), ids).alias("line"))


def forward_violation(title: Column, hot: Column, terms: Column | None = None) -> Column:
    """Which field would break a forward-index line: ``title`` or ``hot``
    (tab, CR or newline), ``term`` (``,`` or ``;``), else NULL."""
    reason = (F.when(F.coalesce(title.rlike(_BAD_FIELD), F.lit(False)), F.lit("title"))
               .when(F.coalesce(hot.rlike(_BAD_FIELD), F.lit(False)), F.lit("hot")))
    if terms is not None:
        reason = reason.when(F.exists(terms, lambda t: t["term"].rlike(_BAD_TERM)), F.lit("term"))
    return reason


def forward_index_lines(forward: DataFrame) -> DataFrame:
    """``doc_id \\t title \\t term,weight;... \\t hot``; NULL title or hot is
    written empty. A row with a delimiter inside a field fails the job."""
    terms = F.array_join(F.transform("terms", lambda t: F.concat(
        t["term"], F.lit(","), java_double_string(t["weight"]))), ";")
    line = F.concat_ws("\t", _s(F.col("doc_id")), F.coalesce("title", F.lit("")), terms,
                       F.coalesce("hot", F.lit("")))
    bad = forward_violation(F.col("title"), F.col("hot"), F.col("terms"))
    checked = F.when(bad.isNull(), line).otherwise(F.raise_error(
        F.concat(F.lit("forward index export: delimiter in field "), bad,
                 F.lit(" of doc_id "), _s(F.col("doc_id")))))
    return forward.select(checked.alias("line"))


def note_extract_lines(notes: DataFrame) -> DataFrame:
    """``(note_id,content,rating,update_time)`` per notes row with no quoting;
    the time prints as ``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC and NULL fields
    as ``null``."""
    utc = F.expr("convert_timezone(current_timezone(), 'UTC', cast(update_time as timestamp_ntz))")
    fields = [_s(F.col("note_id")), F.col("content"), F.col("rating"),
              F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")]
    fields = [F.coalesce(f, F.lit("null")) for f in fields]
    return notes.select(F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")")).alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists",
                num_files: int | None = None) -> None:
    """Write a one-column ``line`` table as text; refuses an existing path
    unless ``mode`` says otherwise. ``num_files`` repartitions first."""
    out = lines.repartition(num_files) if num_files else lines
    out.write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines as ``line``; one record per ``\\n``-terminated line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _tab_split(line: Column) -> Column:
    return F.split(line, "\t", -1)


def read_score_lines(lines: DataFrame) -> DataFrame:
    """``(item_id, score)`` from ``id \\t score`` lines; ``-Infinity`` reads back."""
    parts = _tab_split(F.col("line"))
    return lines.select(F.get(parts, 0).cast("long").alias("item_id"),
                        F.get(parts, 1).cast("double").alias("score"))


def _term_and_rest(lines: DataFrame) -> DataFrame:
    """``(term, rest)``: a line split once at its first tab. The split is
    materialised before any explode so it runs once per line."""
    return (lines.select(F.split(F.col("line"), "\t", 2).alias("_h"))
            .select(F.col("_h")[0].alias("term"), F.col("_h")[1].alias("rest")))


def read_weighted_index_lines(lines: DataFrame) -> DataFrame:
    """``(term, doc_id, weight)``: one row per ``doc_id,weight`` entry."""
    entries = _term_and_rest(lines).select("term", F.explode(F.split("rest", ";")).alias("e"))
    pair = entries.select("term", F.split("e", ",").alias("_p"))
    return pair.select("term", F.col("_p")[0].cast("long").alias("doc_id"),
                       F.col("_p")[1].cast("double").alias("weight"))


def read_plain_index_lines(lines: DataFrame) -> DataFrame:
    """``(term, doc_id)``: split at the first tab, then on ``;`` - so the first
    entry of each line is kept like every other."""
    entries = _term_and_rest(lines).select("term", F.explode(F.split("rest", ";")).alias("e"))
    return entries.select("term", F.col("e").cast("long").alias("doc_id"))


def read_forward_index_lines(lines: DataFrame) -> DataFrame:
    """``(doc_id, title, terms, hot)`` with terms in written order; empty
    title and hot read back as empty strings."""
    parts = lines.select(_tab_split(F.col("line")).alias("_f"))
    raw_terms = F.filter(F.split(F.col("_f")[2], ";"), lambda e: F.length(e) > 0)
    pairs = F.transform(raw_terms, lambda e: F.split(e, ","))
    terms = F.transform(pairs, lambda p: F.struct(
        p[0].alias("term"), p[1].cast("double").alias("weight")))
    return parts.select(F.col("_f")[0].cast("long").alias("doc_id"),
                        F.col("_f")[1].alias("title"), terms.alias("terms"),
                        F.col("_f")[3].alias("hot"))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """``(item_id, score)`` from stored score lines."""
    return read_score_lines(read_lines(spark, path))


def read_weighted_index(spark: SparkSession, path: str) -> DataFrame:
    """``(term, doc_id, weight)`` from a stored weighted index, one row per posting."""
    return read_weighted_index_lines(read_lines(spark, path))


def read_plain_index(spark: SparkSession, path: str) -> DataFrame:
    """``(term, doc_id)`` from a stored plain index."""
    return read_plain_index_lines(read_lines(spark, path))


def read_forward_index(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, title, terms, hot)`` from a stored forward index."""
    return read_forward_index_lines(read_lines(spark, path))


def write_scores(scores: DataFrame, path: str, whole: bool = False) -> None:
    """Write ``id \t score`` lines; refuses an existing output."""
    write_lines(score_lines(scores, whole=whole), path)


def write_top_feed(top: DataFrame, path: str, key: str = "default") -> None:
    """Write the one-line top feed; refuses an existing output."""
    write_lines(top_feed_line(top, key), path, num_files=1)


def write_user_recs(rec_lists: DataFrame, path: str) -> None:
    """Write one ``user_id \t id,id,...`` line per user."""
    write_lines(user_rec_lines(rec_lists), path)


def write_inverted_index(index: DataFrame, path: str, weighted: bool = True) -> None:
    """Write a nested index as text: weighted ``(term, postings)`` or plain ``(term, doc_ids)``."""
    write_lines(weighted_index_lines(index) if weighted else plain_index_lines(index), path)


def write_forward_index(forward: DataFrame, path: str) -> None:
    """Write the forward index as text; fails on fields holding a delimiter."""
    write_lines(forward_index_lines(forward), path)


def write_note_extract(notes: DataFrame, path: str) -> None:
    """Write ``(note_id,content,rating,update_time)`` tuples; refuses an existing output."""
    write_lines(note_extract_lines(notes), path)
