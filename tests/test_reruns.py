"""Reruns without rows, and scores that do not depend on row order.

All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from shelfrank.operators.index import Tokenizer, build_product_index
from shelfrank.operators.search import search_batch


def test_equal_documents_rank_by_id_with_every_scorer(spark):
    terms = [f"w{i}" for i in range(7)]
    titles = [(k, " ".join(terms[k % 7:] + terms[:k % 7])) for k in range(400)]
    titles += [(1000 + 10 * i + j, t) for i, t in enumerate(terms) for j in range(i + 1)]
    products = spark.createDataFrame([(k, t, "1") for k, t in titles], "doc_id long, title string, hot string")
    queries = spark.createDataFrame([(1, " ".join(terms))], "query_id long, text string")
    index = build_product_index(products.repartition(16), Tokenizer())
    for scorer in ("cosine", "weight_sum", "overlap"):
        found = search_batch(index, queries, scorer, k=5).orderBy("rank").collect()
        assert [r["doc_id"] for r in found] == [0, 1, 2, 3, 4], scorer
