"""Weighted title index over products.

Titles are cleaned of the shop marker, lower-cased and split into terms. The
index is kept as long tables, never as nested lists, while it is searched:

* postings ``(term, doc_id, tf, weight)`` - one row per term and document,
* docs ``(doc_id, title, hot, n_terms, norm)`` - one row per document id,
* forward ``(doc_id, title, terms, hot)`` - one row per products row.

``weight(t) = ln(N / cf(t))`` where ``N`` counts products rows and ``cf`` the
occurrences of ``t`` over all rows; it is not clamped, so very common terms
weigh zero or less. ``basis="document"`` gives ``ln(N / df(t) + 1)`` instead.

Nested posting lists are built only for export; a frequent term's list can
be as long as the catalogue.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.numbers import exact_sum
from shelfrank.functions.text import (
    SHOP_MARKER,
    TERM_PATTERN,
    dictionary_pattern,
    dictionary_terms,
    regex_terms,
    strip_marker,
)

# Largest dictionary inlined into the segmentation pattern.
MAX_DICTIONARY_WORDS = 200_000


@dataclass
class Tokenizer:
    """How titles and queries are split into terms; stored with an index so
    queries are always split the way the titles were.

    ``mode="regex"``: maximal runs of letters and digits in lower-cased text.
    ``mode="dictionary"``: each run is further cut into the shortest
    dictionary word at each position, else one character.
    ``stop_words`` (lower-case) are dropped from the terms of titles and
    queries alike; positions count the kept terms.
    """

    mode: str = "regex"
    marker: str = SHOP_MARKER
    words: list[str] = field(default_factory=list)
    stop_words: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        if self.mode not in ("regex", "dictionary"):
            raise ValueError(f"unknown tokenizer mode {self.mode!r}")
        self._pattern = dictionary_pattern(self.words) if self.mode == "dictionary" else None

    @classmethod
    def from_dictionary(cls, words: DataFrame, column: str = "word",
                        marker: str = SHOP_MARKER) -> Tokenizer:
        """A dictionary tokenizer from a table of words (lower-cased, repeats
        ignored). The dictionary is a small fixed table; its size is
        checked before it is inlined into the plan."""
        distinct = (words.select(F.lower(F.col(column)).alias("w"))
                    .where(F.col("w").isNotNull() & (F.length("w") > 0)).distinct())
        found = distinct.limit(MAX_DICTIONARY_WORDS + 1).collect()
        if len(found) > MAX_DICTIONARY_WORDS:
            raise ValueError(f"dictionary exceeds {MAX_DICTIONARY_WORDS} words")
        return cls(mode="dictionary", marker=marker, words=sorted(r["w"] for r in found))

    def clean(self, title: Column) -> Column:
        return strip_marker(title, self.marker)

    def terms(self, text: Column) -> Column:
        """Ordered terms of already-cleaned text, as an array (NULL stays)."""
        terms = regex_terms(text) if self.mode == "regex" else dictionary_terms(text, self._pattern)
        if self.stop_words:
            stop = F.array(*[F.lit(w) for w in sorted(set(self.stop_words))])
            terms = F.filter(terms, lambda t: ~F.array_contains(stop, t))
        return terms

    def settings(self) -> dict:
        d = asdict(self)
        d["term_pattern"] = TERM_PATTERN
        d["lowercase"] = True
        return d

    def to_json(self) -> str:
        return json.dumps(self.settings(), ensure_ascii=False, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> Tokenizer:
        d = json.loads(text)
        return cls(mode=d["mode"], marker=d["marker"], words=list(d.get("words", [])),
                   stop_words=list(d.get("stop_words", [])))


def clean_products(products: DataFrame, marker: str = SHOP_MARKER) -> DataFrame:
    """``(doc_id, title, hot)`` with every literal marker removed from titles."""
    return products.select("doc_id", strip_marker(F.col("title"), marker).alias("title"), "hot")


def tokenize(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "title",
             keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per term occurrence of each row: ``(*keys, pos, term)``, pos
    from 0 within the row. ``docs`` text must already be cleaned."""
    return docs.select(*keys, F.posexplode(tokenizer.terms(F.col(text_col))).alias("pos", "term"))


def product_tokens(products: DataFrame, tokenizer: Tokenizer | None = None) -> DataFrame:
    """``(doc_id, pos, term)`` for every products row, repeats included."""
    tok = tokenizer or Tokenizer()
    return tokenize(clean_products(products, tok.marker), tok)


def doc_count(products: DataFrame) -> DataFrame:
    """One row ``(n_docs)``: every products row counts, repeated ids and rows
    without terms included."""
    return products.agg(F.count(F.lit(1)).alias("n_docs"))


def n_docs_scalar(products: DataFrame) -> Column:
    """The document count as a scalar subquery, evaluated once per query."""
    return products.select(F.count(F.lit(1))).scalar()


def term_frequency(tokens: DataFrame) -> DataFrame:
    """``(term, cf)``: occurrences of each term (partial aggregation)."""
    return tokens.groupBy("term").agg(F.count(F.lit(1)).alias("cf"))


def collection_weight(n_docs: Column, cf: Column) -> Column:
    return F.log(n_docs.cast("double") / cf.cast("double"))


def term_weights(tokens: DataFrame, products: DataFrame) -> DataFrame:
    """``(term, weight)`` with ``weight = ln(N / cf)``, unclamped."""
    return (term_frequency(tokens)
            .select("term", collection_weight(n_docs_scalar(products), F.col("cf")).alias("weight")))


def document_weights(tokens: DataFrame, products: DataFrame) -> DataFrame:
    """``(term, df, weight)`` with ``df`` the distinct doc ids containing the
    term and ``weight = ln(N / df + 1)``, always positive."""
    df = (tokens.select("term", "doc_id").distinct()
          .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    n = n_docs_scalar(products)
    return df.select("term", "df", F.log(n.cast("double") / F.col("df") + F.lit(1.0)).alias("weight"))


def approx_document_frequency(tokens: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``(term, approx_df)``: distinct documents per term, estimated with a
    HyperLogLog sketch per term instead of shuffling distinct pairs. Sketches
    of rare terms stay small and exact; lgK 14 keeps large counts well within
    a few percent."""
    return (tokens.groupBy("term")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("doc_id", lg_config_k))
                 .cast("double").alias("approx_df")))


def tf_rows(tokens: DataFrame) -> DataFrame:
    """``(term, doc_id, tf)``: occurrences per term and document id over all
    rows of that id (partial aggregation before the shuffle)."""
    return tokens.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def weights_from_tf(tf: DataFrame, products: DataFrame) -> DataFrame:
    """``(term, weight)`` from a tf table: ``cf`` is the sum of ``tf``."""
    cf = tf.groupBy("term").agg(F.sum("tf").alias("cf"))
    return cf.select("term", collection_weight(n_docs_scalar(products), F.col("cf")).alias("weight"))


def postings(tokens: DataFrame, products: DataFrame) -> DataFrame:
    """``(term, doc_id, tf, weight)``: one row per term and document id, with
    ``tf`` the occurrences over all rows of that id and the collection weight."""
    tf = tf_rows(tokens)
    return tf.join(weights_from_tf(tf, products), "term").select("term", "doc_id", "tf", "weight")


def weight_tokens(tokens: DataFrame, weights: DataFrame) -> DataFrame:
    """``(doc_id, pos, term, weight)``: the corpus weight on every token."""
    return tokens.join(weights.select("term", "weight"), "term").select("doc_id", "pos", "term", "weight")


def doc_norms(products: DataFrame, posting_rows: DataFrame) -> DataFrame:
    """``(doc_id, n_terms, norm)`` per distinct doc id: the number of distinct
    terms and ``sqrt(sum weight^2)`` over them; 0 when there are none."""
    per_doc = (posting_rows.groupBy("doc_id")
               .agg(F.count(F.lit(1)).alias("n_terms"),
                    F.sqrt(exact_sum(F.col("weight") * F.col("weight"))).alias("norm")))
    ids = products.select("doc_id").distinct()
    return (ids.join(per_doc, "doc_id", "left")
            .select("doc_id",
                    F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
                    F.coalesce("norm", F.lit(0.0)).alias("norm")))


def forward_index(products: DataFrame, tokenizer: Tokenizer, weights: DataFrame) -> DataFrame:
    """``(doc_id, title, terms, hot)`` per products row: the clean title and
    ``(term, weight)`` for each occurrence in title order; empty when the row
    has no terms.

    Tokens carry a row id (file partition and position, stable for a file
    scan) instead of the title through the weight join and the regroup; the
    title rejoins once per row.
    """
    rows = (clean_products(products, tokenizer.marker)
            .withColumn("_row", F.monotonically_increasing_id()))
    toks = tokenize(rows, tokenizer, keys=("_row",))
    vectors = (toks.join(weights.select("term", "weight"), "term")
               .groupBy("_row")
               .agg(F.array_sort(F.collect_list(F.struct("pos", "term", "weight"))).alias("_v")))
    terms = F.transform(F.coalesce(F.col("_v"), F.array()),
                        lambda s: F.struct(s["term"].alias("term"), s["weight"].alias("weight")))
    return (rows.join(vectors, "_row", "left")
            .select("doc_id", "title", terms.alias("terms"), "hot"))


def plain_index(posting_rows: DataFrame) -> DataFrame:
    """``(term, doc_ids)``: per term, the doc id of every occurrence, sorted."""
    reps = F.array_repeat(F.col("doc_id"), F.col("tf").cast("int"))
    return (posting_rows.groupBy("term")
            .agg(F.array_sort(F.flatten(F.collect_list(reps))).alias("doc_ids")))


def weighted_index(posting_rows: DataFrame) -> DataFrame:
    """``(term, postings)``: per term one ``(doc_id, weight)`` per occurrence,
    sorted by doc id."""
    reps = F.array_repeat(F.struct("doc_id", "weight"), F.col("tf").cast("int"))
    return (posting_rows.groupBy("term")
            .agg(F.array_sort(F.flatten(F.collect_list(reps))).alias("postings")))


def index_summary(products: DataFrame, posting_rows: DataFrame) -> DataFrame:
    """One row: documents, tokens, distinct terms, postings, and how many
    terms weigh below zero or exactly zero (one aggregation per term, then a
    global one over the per-term rows)."""
    per_term = posting_rows.groupBy("term").agg(
        F.first("weight").alias("w"), F.sum("tf").alias("tokens"),
        F.count(F.lit(1)).alias("docs"))
    return per_term.agg(
        n_docs_scalar(products).alias("n_docs"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("long").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_terms"),
        F.coalesce(F.sum("docs"), F.lit(0)).cast("long").alias("n_postings"),
        F.count(F.when(F.col("w") < 0, 1)).alias("n_negative"),
        F.count(F.when(F.col("w") == 0, 1)).alias("n_zero"))


@dataclass
class ProductIndex:
    """A built index: its long tables and the tokenizer it was built with.

    ``products`` is the source table while the index is being built (None
    once loaded from storage).
    """

    postings: DataFrame
    docs: DataFrame
    forward: DataFrame
    tokenizer: Tokenizer
    products: DataFrame | None = None
    norms: DataFrame | None = None

    def weights(self) -> DataFrame:
        return self.postings.select("term", "weight").distinct()

    def doc_norms(self) -> DataFrame:
        """``(doc_id, norm)`` of every document with terms."""
        if self.norms is not None:
            return self.norms
        return self.docs.select("doc_id", "norm")


def derive_from_postings(products: DataFrame, tokenizer: Tokenizer, posting_rows: DataFrame,
                         weights: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The document table and the forward index from postings and the
    products they were built from (``weights`` defaults to the postings')."""
    norms = doc_norms(products, posting_rows)
    one_row = (clean_products(products, tokenizer.marker)
               .groupBy("doc_id").agg(F.min(F.struct("title", "hot")).alias("_r")))
    docs = (one_row.join(norms, "doc_id")
            .select("doc_id", F.col("_r.title").alias("title"), F.col("_r.hot").alias("hot"),
                    "n_terms", "norm"))
    if weights is None:
        weights = posting_rows.select("term", "weight").distinct()
    return docs, forward_index(products, tokenizer, weights)


def build_product_index(products: DataFrame, tokenizer: Tokenizer | None = None) -> ProductIndex:
    """Tokenise once and derive postings, per-document norms and the forward
    index (lazily; :func:`shelfrank.sinks.index_store.store_index` stores it)."""
    tok = tokenizer or Tokenizer()
    tf = tf_rows(product_tokens(products, tok))
    weights = weights_from_tf(tf, products)
    post = tf.join(weights, "term").select("term", "doc_id", "tf", "weight")
    docs, forward = derive_from_postings(products, tok, post, weights)
    norms = post.groupBy("doc_id").agg(F.sqrt(exact_sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return ProductIndex(postings=post, docs=docs, forward=forward, tokenizer=tok, products=products,
                        norms=norms)


def settings_frame(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    return spark.createDataFrame([(tokenizer.to_json(),)], "settings string")
