"""Rule-based quality of documents, with a verdict on whole hosts.

Each document is measured and judged by fixed rules. A host that mostly
publishes failures is then rejected as a whole. A host's failure rate is
shrunk towards the others' by a beta prior fitted to all hosts, so that a few
bad pages do not condemn a small host. Everything is built-in column
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.contamination import covered_words
from shelfrank.llm.storage import load, stored

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 10
# The largest share of words in repeated windows, in percent.
MAX_REPEATED = 20
WINDOW_WORDS = 5
# Hosts whose shrunk failure rate is above this are rejected.
MAX_HOST_RATE = 0.5
# The prior counts as at least so many documents.
LEAST_PRIOR = 10.0
# A window's sort key is part of its hash, then its place in these low bits.
PLACE_BITS = 28


def _window(words: Column, at: Column) -> list[Column]:
    return [F.get(words, at + i) for i in range(WINDOW_WORDS)]


def _repeats(keys: Column, words: Column) -> Column:
    """Places of the windows that occur more than once: in sorted ``keys``
    they stand beside one with the same hash, and their words are equal."""
    place = F.lit((1 << PLACE_BITS) - 1).cast("long")

    def same(x: Column, y: Column) -> Column:
        equal = [a == b for a, b in zip(_window(words, x.bitwiseAND(place).cast("int")),
                                        _window(words, y.bitwiseAND(place).cast("int")))]
        alike = F.shiftright(x, PLACE_BITS) == F.shiftright(y, PLACE_BITS)
        return F.coalesce(alike & equal[0] & equal[1] & equal[2] & equal[3] & equal[4], F.lit(False))

    repeated = F.filter(keys, lambda x, i: same(x, F.get(keys, i - 1)) | same(x, F.get(keys, i + 1)))
    return F.transform(repeated, lambda x: x.bitwiseAND(place))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each whole text, all long: n_words,
    word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are what ASCII white space separates. ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words inside
    five-word windows that occur twice or more. A null text measures 0.
    Columns of ``docs`` with the same names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = [c for c in docs.columns if c not in names]
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW_WORDS),
        lambda i: F.shiftleft(F.xxhash64(*_window(F.col("_words"), i)), PLACE_BITS) + i)
    return (docs.select(*kept, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
                        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                        lines.alias("_lines"))
            .withColumn("_keys", F.when(F.size("_words") > WINDOW_WORDS, F.sort_array(hashed))
                        .otherwise(F.array().cast("array<bigint>")))
            .withColumn("_places", _repeats(F.col("_keys"), F.col("_words")))
            .select(*kept, F.size("_words").cast("long").alias("n_words"),
                    F.length(F.concat_ws("", "_words")).cast("long").alias("word_chars"), "n_symbols",
                    (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                    covered_words(F.transform("_places", lambda p: F.struct(
                        p.alias("first"), (p + WINDOW_WORDS).alias("last")))).alias("n_repeat_words")))


def host_verdicts(judged: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """(host, failure_rate, host_failed) from rows of (host, base_failed).

    The beta prior has the mean and spread of the hosts' own rates; with one
    host, or equal rates, it is as strong as one average host.
    """
    hosts = stored(judged.groupBy(host).agg(F.count("*").alias("n"),
                                            F.sum(F.col("base_failed").cast("long")).alias("failed")))
    rate = F.col("failed") / F.col("n")
    n, failed, size = hosts.agg(F.sum("n"), F.sum("failed"), F.avg("n")).first()
    if not n:
        return hosts.select(host, rate.alias("failure_rate"), F.lit(False).alias("host_failed"))
    mean = failed / n
    spread = hosts.agg(F.sum(F.col("n") * (rate - mean) ** 2) / n).first()[0]
    strength = max(LEAST_PRIOR, min(mean * (1 - mean) / spread - 1, float(size))) if spread else max(LEAST_PRIOR, float(size))
    shrunk = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select(host, shrunk.alias("failure_rate"), (shrunk > max_rate).alias("host_failed"))


def judge(docs: DataFrame, host: str = "source", **options) -> DataFrame:
    """Measured documents with ``base_failed`` (too few words, or too many of
    them repeated) and ``kept``: neither the document nor its host failed.
    Documents without a host count as one host."""
    measured = stored(measure(docs.select("doc_id", host, "text")).drop("text").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))))
    verdicts = stored(host_verdicts(measured, host, **options)).withColumnRenamed(host, "_host")
    return (measured.join(verdicts, measured[host].eqNullSafe(verdicts["_host"])).drop("_host")
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed")))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and the verdict of every stored document."""
    return judge(load(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
