"""Keyword search over the weighted title index.

A query is split with the index's tokenizer. ``Q`` is its set of distinct
terms and ``n`` its token count with repeats; unknown terms count in both.
Candidates are the documents holding at least one term of ``Q``. Scorers:

* overlap:     ``|Q n D| / n``
* weight sum:  ``sum over t in Q n D of tf(t, d) * weight(t)``
* cosine:      ``sum over t in Q n D of weight(t) / sqrt(|Q|) / norm(d)``,
  NULL when the document norm is 0.

One plan answers one query or a whole table of them. Identical queries are
answered once: queries are reduced to their signature (token count and sorted
distinct terms), and answers are joined back to query ids at the end. The
catalogue is cut into blocks of documents. Each block meets all signatures in
one task, which adds up a query's postings in an array over the block's
documents. So matches are never shuffled or sorted: a block gives at most ``k``
answers for each signature, and a task's memory depends on the block alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.block_search import answer_block
from shelfrank.operators.index import ProductIndex, Tokenizer
from shelfrank.operators.ranking import rank_within

SCORERS = ("cosine", "overlap", "weight_sum")
# Most distinct query terms pushed to the postings scan as a literal filter.
MAX_PUSHED_TERMS = 10_000
# Documents of one block of the catalogue, at most (about) and at least.
BLOCK_DOCS = 250_000
SMALLEST_BLOCK = 10_000


def query_tokens(queries: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``(query_id, toks)``: each query's ordered terms with repeats."""
    return queries.select("query_id", tokenizer.terms(F.col("text")).alias("toks"))


def query_terms(queries: DataFrame, tokenizer: Tokenizer | None = None) -> DataFrame:
    """``(query_id, term, n_tokens, n_terms)``: one row per distinct term of
    each query. Queries without terms give no row."""
    q = query_tokens(queries, tokenizer or Tokenizer())
    d = F.array_distinct("toks")
    return q.where(F.size("toks") > 0).select(
        "query_id", F.explode(d).alias("term"),
        F.size("toks").alias("n_tokens"), F.size(d).alias("n_terms"))


def query_signatures(queries: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``(query_id, signature)`` for queries with terms: the token count and
    the sorted distinct terms, joined by spaces, which no term contains."""
    q = query_tokens(queries, tokenizer)
    return q.where(F.size("toks") > 0).select(
        "query_id", F.concat_ws(" ", F.size("toks").cast("string"), F.array_sort(F.array_distinct("toks"))).alias("signature"))


def signature_terms(sigs: DataFrame) -> DataFrame:
    """``(signature, term)`` for every distinct signature."""
    terms = F.slice(F.split("signature", " "), 2, 2**31 - 1)
    return sigs.select("signature").distinct().select("signature", F.explode(terms).alias("term"))


def lookup_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings whose term is one of ``terms`` (exact match, any term)."""
    return postings.join(terms.select("term").distinct(), "term", "left_semi")


def relevant_postings(index: ProductIndex, terms: DataFrame) -> DataFrame:
    """The postings a search can touch. For a stored index whose distinct
    query terms are few (at most ``MAX_PUSHED_TERMS``, fetched with that
    limit), the terms become a literal ``IN`` filter that reaches the Parquet
    scan, where the term-sorted layout lets whole row groups be skipped;
    otherwise the join alone selects the postings."""
    if index.products is not None:
        # Built in the same plan: the filter would only split the shared
        # counting stages, with no stored layout to skip.
        return index.postings
    found = terms.select("term").distinct().limit(MAX_PUSHED_TERMS + 1).collect()
    if len(found) > MAX_PUSHED_TERMS:
        return index.postings
    return index.postings.where(F.col("term").isin([r["term"] for r in found]))


def _in_blocks(index: ProductIndex, queries: DataFrame, scorer: str, k: int | None = None, count: bool = False) -> DataFrame:
    """``(query, doc_id, score)`` for the documents that match each row of
    ``queries`` ``(query, signature)``: all of them, or at least the ``k`` best.
    With ``count`` instead ``(query, n)``, to be summed for each query."""
    if scorer not in SCORERS:
        raise ValueError(f"unknown scorer {scorer!r}; expected one of {SCORERS}")
    spark = queries.sparkSession
    n_docs = (index.docs if index.products is None else index.products).count()
    n_blocks = max(n_docs // BLOCK_DOCS, min(n_docs // SMALLEST_BLOCK, spark.sparkContext.defaultParallelism)) + 1
    of_doc = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block")
    value = {"cosine": F.col("weight"), "overlap": F.lit(1.0), "weight_sum": F.col("tf") * F.col("weight")}[scorer]
    query_type = queries.schema["query"].dataType

    def rows(df: DataFrame, block: Column, **columns: Column) -> DataFrame:
        types = {"query": query_type, "doc_id": "long", "term": "string", "value": "double"}
        return df.select(block, *[columns.get(name, F.lit(None)).cast(t).alias(name) for name, t in types.items()])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return answer_block(batches, scorer, k, count)

    parts = [rows(queries, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
                  query=F.col("query"), term=F.col("signature")),
             rows(relevant_postings(index, signature_terms(queries)), of_doc, doc_id=F.col("doc_id"), term=F.col("term"), value=value)]
    if scorer == "cosine":
        parts.append(rows(index.doc_norms(), of_doc, doc_id=F.col("doc_id"), value=F.col("norm")))
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    name = query_type.simpleString()
    return together.groupBy("block").applyInArrow(answer, f"query {name}, n long" if count else f"query {name}, doc_id long, score double")


def search_batch(index: ProductIndex, queries: DataFrame, scorer: str = "cosine",
                 k: int | None = 5) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: each query's best ``k`` candidates
    (all of them when ``k`` is None) by score descending, NULL last, ties by
    doc id. Queries without terms or candidates give no rows."""
    sigs = query_signatures(queries, index.tokenizer)
    scored = _in_blocks(index, sigs.select(F.col("signature").alias("query"), "signature").distinct(), scorer, k)
    ranked = rank_within(scored, ["query"], [F.col("score").desc_nulls_last(), F.col("doc_id").asc()], k=k)
    return (sigs.join(ranked.withColumnRenamed("query", "signature"), "signature")
            .select("query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def batch_scores(index: ProductIndex, queries: DataFrame, scorer: str = "cosine") -> DataFrame:
    """``(query_id, doc_id, score)`` for every candidate of every query, with
    no limit, for reranking or evaluation."""
    sigs = query_signatures(queries, index.tokenizer)
    return (_in_blocks(index, sigs.withColumnRenamed("query_id", "query"), scorer)
            .withColumnRenamed("query", "query_id"))


def candidate_docs(index: ProductIndex, queries: DataFrame) -> DataFrame:
    """Distinct ``(query_id, doc_id)``: documents holding a query term."""
    return batch_scores(index, queries, "overlap").select("query_id", "doc_id")


def candidate_counts(index: ProductIndex, queries: DataFrame) -> DataFrame:
    """``(query_id, n_candidates)`` for every query row, 0 when nothing
    matches or the query has no terms."""
    sigs = query_signatures(queries, index.tokenizer)
    per_sig = (_in_blocks(index, sigs.select(F.col("signature").alias("query"), "signature").distinct(), "overlap", count=True)
               .groupBy(F.col("query").alias("signature")).agg(F.sum("n").alias("n")))
    counted = sigs.join(per_sig, "signature").select("query_id", "n")
    return (queries.select("query_id").join(counted, "query_id", "left")
            .select("query_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_candidates")))


def matched_terms(index: ProductIndex, queries: DataFrame) -> DataFrame:
    """``(doc_id, matches)`` for a one-query table: each candidate with one
    ``(term, weight)`` per occurrence of a query term, sorted by term."""
    terms = signature_terms(query_signatures(queries, index.tokenizer))
    reps = F.array_repeat(F.struct("term", "weight"), F.col("tf").cast("int"))
    return (terms.join(relevant_postings(index, terms), "term").groupBy("doc_id")
            .agg(F.array_sort(F.flatten(F.collect_list(reps))).alias("matches")))


def first_query(queries: DataFrame) -> DataFrame:
    """The query row with the smallest id, as a one-row table."""
    return queries.orderBy("query_id").limit(1)


def with_titles(index: ProductIndex, answers: DataFrame) -> DataFrame:
    """``answers`` with the title and hot of their products from the forward
    index. Of several rows with one doc id the first by title counts. The few
    answers are joined first, so the catalogue itself is not grouped."""
    keys = answers.columns
    return (answers.join(index.forward.select("doc_id", "title", "hot"), "doc_id")
            .groupBy(*keys).agg(F.min(F.struct("title", "hot")).alias("_row"))
            .select(*keys, "_row.title", "_row.hot"))


def search_one(index: ProductIndex, query: DataFrame, scorer: str = "cosine",
               k: int | None = 5) -> DataFrame:
    """Best ``k`` documents for a one-query table with title and hot:
    ``(rank, doc_id, score, title, hot)``."""
    return with_titles(index, search_batch(index, query, scorer=scorer, k=k).drop("query_id"))
