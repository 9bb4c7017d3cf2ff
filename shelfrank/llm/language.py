"""Language identification by fusing evidence with Bayes' rule.

Three kinds of evidence are combined for each document: how likely its text is
under a letter model of each language, which language its markup declares, and
where it was found - the suffix of its address and what its host usually
publishes. What declarations, suffixes and hosts say about the language is
learned from all documents at once, by summing the text-only verdicts per
group; a host with few documents leans on its site, and a site on everything.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import load, stored
from shelfrank.llm.words import LOWER, SLICE_BYTES, text_bytes

# Labelled documents that the letter model is fitted to, at most about so many.
SAMPLE_DOCS = 4_000
# Of each language at least about so many, or all that there are.
LANGUAGE_DOCS = 500
# Counts that a group needs before it outweighs the level above it.
PRIOR_WEIGHT = 20.0
MIN_CONFIDENCE = 0.5
GRAM_BITS = 18

_BYTES = np.arange(256)
# Letters as they are, everything else as one separator.
_LETTERS = np.where(((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128), _BYTES, 0)[LOWER].astype(np.uint32)


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of each three bytes in a row; 0 where none is a letter."""
    x = _LETTERS[data]
    code = x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]
    return code * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)


@dataclass
class LetterModel:
    """Log-probability of each bucket of letter triples, per language."""

    languages: list[str]
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """The log-likelihood of every whole text for each language. Triples
        overlap, so each counts a third. Zero where there are no letters."""
        data, offsets = text_bytes(texts)
        out, at, n = np.zeros((len(texts), len(self.languages))), 0, len(texts)
        while at < n:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            if offsets[to] - offsets[at] > 2:
                grams = _grams(data[offsets[at]:offsets[to]])
                first = np.minimum(offsets[at:to] - offsets[at], len(grams))
                last = np.maximum(first, offsets[at + 1:to + 1] - offsets[at] - 2)
                for k, weights in enumerate(self.weights):
                    sums = np.concatenate([[0.0], np.cumsum(weights[grams], dtype=np.float64)])
                    out[at:to, k] = (sums[last] - sums[first]) / 3
            at = to
        return out


def fit_letters(docs: DataFrame, label: str = "lang", sample_docs: int = SAMPLE_DOCS,
                id_col: str = "doc_id") -> LetterModel:
    """Fit the letter model to about ``sample_docs`` whole labelled texts,
    chosen by a hash of their id, and to more of languages that would have
    fewer than ``LANGUAGE_DOCS`` among them. It knows every language that
    labels a text. Without labelled texts it knows no language."""
    labelled = (docs.where(F.col(label).isNotNull() & F.col("text").isNotNull())
                .select(F.col(label).alias("label"), F.col(id_col).alias("id"), "text"))
    # The lowest hash of each language is always in, however few are drawn.
    place = F.pmod(F.xxhash64(F.lit("letters"), "id"), F.lit(1 << 40))
    counts = stored(labelled.groupBy("label").agg(F.count("*").alias("n"), F.min(place).alias("least")))
    total = counts.agg(F.sum("n")).first()[0] or 1
    share = F.least(F.lit(1.0), F.greatest(F.lit(sample_docs / total), LANGUAGE_DOCS / F.col("n")))
    limits = counts.select("label", F.greatest("least", (share * (1 << 40)).cast("long")).alias("limit"))
    sample = labelled.join(limits, "label").where(place <= F.col("limit")).select("label", "text").toArrow()
    labels = np.array(sample.column("label").to_pylist(), object)
    languages, counts = sorted(set(labels)), []
    for language in languages:
        total = np.full(1 << GRAM_BITS, 0.5)
        data, offsets = text_bytes(sample.column("text").filter(pa.array(labels == language)))
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a > 2:
                total += np.bincount(_grams(data[a:b]), minlength=1 << GRAM_BITS)
        total[0] = 0
        counts.append(total / total.sum())
    weights = np.log(np.maximum(np.array(counts).reshape(len(languages), 1 << GRAM_BITS), 1e-300))
    weights[:, 0] = 0
    return LetterModel(languages, weights.astype(np.float32))


def _shares(logs: np.ndarray) -> np.ndarray:
    """Probabilities in proportion to the exponentials of each row."""
    parts = np.exp(logs - logs.max(axis=1, keepdims=True))
    return parts / parts.sum(axis=1, keepdims=True)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists as rows; null as zeros."""
    out = np.zeros((len(column), width))
    out[np.asarray(column.is_valid())] = np.asarray(column.drop_null().flatten()).reshape(-1, width)
    return out


def _lists(rows: np.ndarray) -> pa.Array:
    bounds = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(bounds, np.ascontiguousarray(rows, np.float64).ravel())


def fuse(text: np.ndarray, declared: np.ndarray, suffix: np.ndarray, site: np.ndarray,
         host: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The posterior of each language, for rows of text log-likelihoods and of
    the text-only verdicts summed over all documents with the same declared
    language, address suffix, site and host (zeros where unknown)."""
    everywhere = (total + 1) / (total.sum() + len(total))
    own = _shares(text)
    prior = everywhere
    for counts in (site, host):
        others = np.maximum(0, counts - own)
        prior = (others + PRIOR_WEIGHT * prior) / (others.sum(axis=1, keepdims=True) + PRIOR_WEIGHT)
    says = sum(np.log((np.maximum(0, counts - own) + everywhere) / (total + 1)) for counts in (declared, suffix))
    return _shares(text + says + np.log(prior))


def identify(docs: DataFrame, declared: Column | None = None, host: Column | None = None,
             model: LetterModel | None = None, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``docs`` with ``language``, ``confidence`` (its posterior probability)
    and ``accepted``.

    ``declared`` is the language that a document's markup states (column
    ``lang`` by default) and ``host`` where it was found (``source``); either
    may be null and then says nothing. A document without letters, as with a
    null or empty text, has no language and is not accepted, nor is one below
    ``min_confidence``. Columns of ``docs`` with the new names are replaced.
    """
    model = model or fit_letters(docs)
    n = len(model.languages)
    new = ("language", "confidence", "accepted")
    names = [c for c in docs.columns if c not in new]
    if not n:
        return docs.select(*names, F.lit(None).cast("string").alias(new[0]),
                           F.lit(0.0).alias(new[1]), F.lit(False).alias(new[2]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(rows: np.ndarray, scores: np.ndarray) -> pa.Array:
        """One list for each text, null where it has no letters."""
        return pc.if_else(pa.array(scores.any(axis=1)), _lists(rows), None)

    @F.arrow_udf("array<double>")
    def vote(texts: pa.Array) -> pa.Array:
        scores = shared.value.score(texts)
        return known(_shares(scores), scores)

    host = (F.col("source") if host is None else host).cast("string")
    scored = docs.withColumns({
        "_declared": F.lower(F.substring_index((F.col("lang") if declared is None else declared).cast("string"), "-", 1)),
        "_host": host, "_site": F.substring_index(host, ".", -2),
        "_suffix": F.when(F.instr(host, ".") > 0, F.substring_index(host, ".", -1))})

    # One pass over the texts; all groups are sums of its small result.
    keys = ("_declared", "_suffix", "_site", "_host")
    sums = F.array(*[F.sum(F.col("_vote")[i]) for i in range(n)])
    groups = stored(scored.select(*keys, vote("text").alias("_vote"))
                    .groupBy(*keys).agg(sums.alias("_vote")).where("_vote[0] IS NOT NULL"))
    total = np.array(groups.agg(sums).first()[0], float)
    total[np.isnan(total)] = 0
    for key in keys:
        scored = scored.join(stored(groups.where(F.col(key).isNotNull()).groupBy(key)
                                    .agg(sums.alias(f"{key}_votes"))), key, "left")

    @F.arrow_udf("array<double>")
    def posterior(texts: pa.Array, declared: pa.Array, suffix: pa.Array, site: pa.Array,
                  host: pa.Array) -> pa.Array:
        scores = shared.value.score(texts)
        return known(fuse(scores, *(_matrix(c, n) for c in (declared, suffix, site, host)), total), scores)

    best = F.array_max("_posterior")
    language = F.element_at(F.array(*map(F.lit, model.languages)),
                            F.array_position("_posterior", best).cast("int"))
    # As the name says, Spark then never repeats it for a filter on the result.
    once = posterior.asNondeterministic()
    return (scored.withColumn("_posterior", once("text", *[f"{key}_votes" for key in keys]))
            .withColumns({"language": F.when(F.col("_posterior").isNotNull(), language), "confidence": F.coalesce(best, F.lit(0.0))})
            .withColumn("accepted", F.col("language").isNotNull() & (F.col("confidence") >= min_confidence))
            .select(*names, *new))


def identified_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored document, with ``lang`` as its declared
    language and ``source`` as its host."""
    return identify(load(spark, tables_dir, "documents")).select(
        "doc_id", F.col("lang").alias("declared"), "language", "confidence", "accepted")


def identified_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored web page, from its html, the language that
    its markup declares and its address. The letter model is fitted to the
    labelled documents."""
    pages = load(spark, tables_dir, "pages")
    words = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    found = identify(
        pages.select("page_id", "url", words.alias("text"),
                     F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([A-Za-z-]+)""", 1).alias("stated"),
                     F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1)).alias("host")),
        declared=F.nullif("stated", F.lit("")), host=F.nullif("host", F.lit("")),
        model=fit_letters(load(spark, tables_dir, "documents")))
    return found.select("page_id", "url", "language", "confidence", "accepted")
