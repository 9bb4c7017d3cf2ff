"""Product index and search jobs.

Index jobs derive terms, counts, weights, norms and the inverted and forward
indexes from product titles; search jobs answer the stored queries against a
built index, one at a time or as a batch. Every job takes
``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import index as ix
from shelfrank.operators import search
from shelfrank.operators import learned_ranking, ranking, similar
from shelfrank.operators.ranking import with_global_position
from shelfrank.session import fresh_dir, job_dir, kept
from shelfrank.sinks import text
from shelfrank.sinks.index_store import load_index, store_index
from shelfrank.sinks.model_store import store_model
from shelfrank.sources.tables import load

log = logging.getLogger(__name__)


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "products")


def _tokens(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    products = _products(spark, tables_dir)
    return products, ix.product_tokens(products)


def clean_product_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with every shop marker removed."""
    return ix.clean_products(_products(spark, tables_dir))


def product_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered terms of every clean title, repeats kept."""
    return _tokens(spark, tables_dir)[1]


def dictionary_tokenizer(spark: SparkSession, tables_dir: str) -> ix.Tokenizer:
    """The dictionary tokenizer over the segmentation word table."""
    return ix.Tokenizer.from_dictionary(load(spark, tables_dir, "seg_words"))


def dictionary_tokenize_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles cut into the shortest dictionary words, else single characters."""
    return ix.product_tokens(_products(spark, tables_dir), dictionary_tokenizer(spark, tables_dir))


def corpus_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term over all titles."""
    return ix.term_frequency(_tokens(spark, tables_dir)[1])


def corpus_doc_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of products rows the weights are based on."""
    return ix.doc_count(_products(spark, tables_dir))


def term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(N / cf) per term, as the index stores it."""
    products, tokens = _tokens(spark, tables_dir)
    return ix.term_weights(tokens, products)


def document_basis_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(N / df + 1) per term."""
    products, tokens = _tokens(spark, tables_dir)
    return ix.document_weights(tokens, products)


def approx_term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated document frequency per term."""
    return ix.approx_document_frequency(_tokens(spark, tables_dir)[1])


def forward_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per products row, the clean title with weighted terms in title order."""
    return ix.build_product_index(_products(spark, tables_dir)).forward


def doc_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per doc id, its distinct term count and vector norm."""
    products, tokens = _tokens(spark, tables_dir)
    return ix.doc_norms(products, ix.postings(tokens, products))


def plain_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term, the doc id of every occurrence, sorted."""
    products, tokens = _tokens(spark, tables_dir)
    return ix.plain_index(ix.postings(tokens, products))


def weighted_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term, a ``(doc_id, weight)`` posting per occurrence."""
    products, tokens = _tokens(spark, tables_dir)
    return ix.weighted_index(ix.postings(tokens, products))


def index_weight_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts describing an index build."""
    products, tokens = _tokens(spark, tables_dir)
    return ix.index_summary(products, ix.postings(tokens, products))


def build_and_store(spark: SparkSession, tables_dir: str, path: str | None = None,
                    tokenizer: ix.Tokenizer | None = None) -> ix.ProductIndex:
    """Build the product index and store it (replacing any index at ``path``)."""
    target = path or fresh_dir(spark, "product_index")
    built = ix.build_product_index(_products(spark, tables_dir), tokenizer)
    return store_index(spark, built, target)


def product_index_build(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Build and store postings, forward index, norms and tokenizer settings;
    returns the stored postings."""
    return build_and_store(spark, tables_dir, path).postings


def _queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "search_queries")


def _index(spark: SparkSession, tables_dir: str) -> ix.ProductIndex:
    """The index of a search job that answers stored queries in one run:
    built in the same plan, where Spark reuses the shared counting stages."""
    return ix.build_product_index(_products(spark, tables_dir))


def query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms of every query with its token and term counts."""
    return search.query_terms(_queries(spark, tables_dir))


def candidate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least one term of each query."""
    return search.candidate_docs(_index(spark, tables_dir), _queries(spark, tables_dir))


def query_candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate count of every query, 0 included."""
    return search.candidate_counts(_index(spark, tables_dir), _queries(spark, tables_dir))


def matched_terms_by_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the first query, each candidate with its matching weighted terms."""
    return search.matched_terms(_index(spark, tables_dir), search.first_query(_queries(spark, tables_dir)))


def weight_sum_product_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the first query, every candidate scored by summed tf x weight."""
    q = search.first_query(_queries(spark, tables_dir))
    return search.search_batch(_index(spark, tables_dir), q, scorer="weight_sum",
                               k=None).select("doc_id", "score")


def open_or_build(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> ix.ProductIndex:
    """The index stored at ``index_path``. If there is none yet, it is built
    from the products first; without a path it goes to a new folder."""
    if index_path:
        try:
            return load_index(spark, index_path)
        except FileNotFoundError:
            pass
    return build_and_store(spark, tables_dir, index_path)


def cosine_product_search(spark: SparkSession, tables_dir: str, k: int = 5,
                          index_path: str | None = None) -> DataFrame:
    """The first query's five best products by cosine, read from the stored
    inverted and forward indexes."""
    index = open_or_build(spark, tables_dir, index_path)
    return search.search_one(index, search.first_query(_queries(spark, tables_dir)), k=k)


def stored_index_search(spark: SparkSession, tables_dir: str, k: int = 5,
                        index_path: str | None = None) -> DataFrame:
    """Every query's five best products by cosine, with title and hot, from
    an index that an earlier run stored at ``index_path``. Products that
    changed since are found as they were when the index was built."""
    index = open_or_build(spark, tables_dir, index_path)
    return search.with_titles(index, search.search_batch(index, _queries(spark, tables_dir), "cosine", k))


def search_click_quality(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """How often people open each of the ``k`` best products of a query text:
    ``(text, rank, doc_id, searches, opened, open_rate)``.

    Each search counts once, however often its result was opened. Results
    that nobody opened stay, with 0. A text is answered once and its searches
    are only counted, so a text that many people type is no hot key."""
    queries = _queries(spark, tables_dir)
    texts = queries.groupBy("text").agg(F.count(F.lit(1)).alias("searches"))
    results = search.search_batch(_index(spark, tables_dir), texts.select(F.col("text").alias("query_id"), "text"),
                                  "cosine", k).withColumnRenamed("query_id", "text")
    clicks = load(spark, tables_dir, "search_clicks").select("query_id", "doc_id").distinct()
    opened = (clicks.join(queries.select("query_id", "text"), "query_id")
              .groupBy("text", "doc_id").agg(F.count(F.lit(1)).alias("opened")))
    n_opened = F.coalesce("opened", F.lit(0)).cast("long")
    return (results.join(texts, "text").join(opened, ["text", "doc_id"], "left")
            .select("text", "rank", "doc_id", "searches", n_opened.alias("opened"),
                    (n_opened / F.col("searches")).alias("open_rate")))


def learned_search_ranking(spark: SparkSession, tables_dir: str, k: int = 5, index_path: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Every query text's ``k`` best products in an order learned from clicks:
    ``(text, rank, doc_id, score, held_out)``.

    One text in five is held out: its clicks only measure the model. The model
    is stored with the mean reciprocal rank of the products opened there, in
    its own order and in that of cosine; see :func:`model_store.load_model`.
    Clicks on products that do not match the query's text count nowhere, and
    one search opens a product once."""
    index = open_or_build(spark, tables_dir, index_path)
    queries = _queries(spark, tables_dir).select("query_id", "text")
    texts = queries.select("text").distinct()
    held_out = learned_ranking.held_out(F.col("text"))
    opened = (load(spark, tables_dir, "search_clicks").select("query_id", "doc_id").distinct()
              .join(queries, "query_id").groupBy("text", "doc_id").agg(F.count(F.lit(1)).alias("opened")))
    matched = opened.join(learned_ranking.features(index, opened.select("text").distinct()),
                          ["text", "doc_id"], "right")
    rows = kept(matched.withColumn("opened", F.coalesce("opened", F.lit(0))))
    model = learned_ranking.fit(rows.where(~held_out))
    ranked = kept(model.rank(index, texts, k))
    measured = rows.where(held_out & (F.col("opened") > 0)).select("text", "doc_id", "opened")
    by_cosine = search.search_batch(index, measured.select(F.col("text").alias("query_id"), "text").distinct(),
                                    "cosine", k).withColumnRenamed("query_id", "text")
    quality = {"learned": learned_ranking.mean_reciprocal_rank(ranked, measured),
               "cosine": learned_ranking.mean_reciprocal_rank(by_cosine, measured)}
    log.info("mean reciprocal rank on held-out texts: %s", quality)
    store_model(spark, model, quality, job_dir(spark, "search_ranking_model", out_dir))
    return ranked.withColumn("held_out", held_out)


def similar_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Every product's ``k`` most similar others by title, for its page."""
    return similar.similar_products(_index(spark, tables_dir).postings, k)


def overlap_product_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate of the first query by term overlap, weakest first,
    scored from the plain inverted index written as text and read back."""
    products = _products(spark, tables_dir)
    built = ix.build_product_index(products)
    path = fresh_dir(spark, "plain_index_text")
    text.write_lines(text.plain_index_lines(ix.plain_index(built.postings)), path)
    plain = text.read_plain_index_lines(text.read_lines(spark, path)).distinct()
    reread = ix.ProductIndex(postings=plain.select("term", "doc_id", F.lit(1).alias("tf"),
                                                   F.lit(None).cast("double").alias("weight")),
                             docs=built.docs, forward=built.forward, tokenizer=built.tokenizer)
    q = search.first_query(_queries(spark, tables_dir))
    scored = search.search_batch(reread, q, scorer="overlap", k=None).select("doc_id", "score")
    positioned = with_global_position(scored, [F.col("score").asc(), F.col("doc_id").asc()])
    return (positioned.join(built.docs.select("doc_id", "title", "hot"), "doc_id")
            .select("position", "doc_id", "score", "title", "hot"))


def batch_product_search(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Every query's five best products by cosine."""
    return search.search_batch(_index(spark, tables_dir), _queries(spark, tables_dir), "cosine", k)


def batch_overlap_search(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Every query's five best products by term overlap."""
    return search.search_batch(_index(spark, tables_dir), _queries(spark, tables_dir), "overlap", k)


def batch_weight_sum_search(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Every query's five best products by summed tf x weight."""
    return search.search_batch(_index(spark, tables_dir), _queries(spark, tables_dir), "weight_sum", k)


def batch_cosine_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of every candidate of every query, with no limit."""
    return search.batch_scores(_index(spark, tables_dir), _queries(spark, tables_dir), "cosine")


def batch_dictionary_search(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Every query's five best products by cosine with dictionary terms; the
    dictionary is stored with the index and queries are split with it."""
    stored = build_and_store(spark, tables_dir, tokenizer=dictionary_tokenizer(spark, tables_dir))
    return search.search_batch(stored, _queries(spark, tables_dir), "cosine", k)


def inverted_index_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted inverted index written as text and read back as one row
    per posting occurrence."""
    products, tokens = _tokens(spark, tables_dir)
    path = fresh_dir(spark, "inverted_index_text")
    text.write_lines(text.weighted_index_lines(ix.weighted_index(ix.postings(tokens, products))), path)
    return text.read_weighted_index_lines(text.read_lines(spark, path))


def forward_export_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products rows whose clean title or hot would break a forward export."""
    clean = ix.clean_products(_products(spark, tables_dir))
    reason = text.forward_violation(F.col("title"), F.col("hot"))
    return clean.select("doc_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def forward_index_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forward index of exportable rows written as text and read back."""
    forward = ix.build_product_index(_products(spark, tables_dir)).forward
    exportable = forward.where(text.forward_violation(F.col("title"), F.col("hot")).isNull())
    path = fresh_dir(spark, "forward_index_text")
    text.write_lines(text.forward_index_lines(exportable), path)
    return text.read_forward_index_lines(text.read_lines(spark, path))


def plain_index_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain inverted index written as text and read back, first entry
    of each line included."""
    products, tokens = _tokens(spark, tables_dir)
    path = fresh_dir(spark, "plain_index_text")
    text.write_lines(text.plain_index_lines(ix.plain_index(ix.postings(tokens, products))), path)
    return text.read_plain_index_lines(text.read_lines(spark, path))


def stored_index(spark: SparkSession, path: str) -> ix.ProductIndex:
    """Open an index stored by :func:`build_and_store`."""
    return load_index(spark, path)


def zero_result_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query texts with terms whose queries match no product title, with how
    often each text was asked, to find gaps in the catalogue."""
    queries = _queries(spark, tables_dir)
    counts = search.candidate_counts(_index(spark, tables_dir), queries)
    with_terms = search.query_signatures(queries, ix.Tokenizer()).select("query_id")
    return (counts.where(F.col("n_candidates") == 0)
            .join(with_terms, "query_id", "left_semi")
            .join(queries.select("query_id", "text"), "query_id")
            .groupBy("text").agg(F.count(F.lit(1)).alias("n_asked")))


def weighted_index_chunks(spark: SparkSession, tables_dir: str, chunk_size: int = 10_000) -> DataFrame:
    """The weighted inverted index in bounded pieces: ``(term, chunk,
    postings, n)``, one ``(doc_id, weight)`` per occurrence sorted by doc id
    across the chunks, at most ``chunk_size`` per row, so a term found in
    most titles does not become one unbounded row."""
    products, tokens = _tokens(spark, tables_dir)
    post = ix.postings(tokens, products)
    occurrences = post.select("term", "doc_id", "weight",
                              F.explode(F.sequence(F.lit(1), F.col("tf").cast("int"))).alias("_occ"))
    order = [F.col("doc_id").asc(), F.col("_occ").asc()]
    return ranking.sorted_group_chunks(occurrences, "term", F.struct("doc_id", "weight"), order,
                               chunk_size=chunk_size, values_col="postings")
