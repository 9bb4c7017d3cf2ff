"""Search in blocks of documents: matches stay inside their task."""

import re

import pytest

from shelfrank.operators import index as ix
from shelfrank.operators import search


@pytest.fixture
def catalogue(spark):
    # Made-up titles that all share one term, so every query matches every product.
    titles = [(i, f"cream w{i % 7} w{i % 11} x{i % 3}", None) for i in range(300)]
    return ix.build_product_index(spark.createDataFrame(titles, "doc_id long, title string, hot string"))


@pytest.fixture
def queries(spark):
    return spark.createDataFrame([(i, f"cream w{i} x1") for i in range(12)], "query_id long, text string")


@pytest.mark.parametrize("scorer", search.SCORERS)
def test_blocks_give_the_best_of_all_candidates(catalogue, queries, scorer, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_DOCS", 70)
    by_query = {}
    for r in search.batch_scores(catalogue, queries, scorer).collect():
        by_query.setdefault(r["query_id"], []).append((-r["score"], r["doc_id"]))
    assert {len(found) for found in by_query.values()} == {300}
    got = {(r["query_id"], r["rank"]): (-r["score"], r["doc_id"]) for r in search.search_batch(catalogue, queries, scorer).collect()}
    assert got == {(q, i + 1): best for q, found in by_query.items() for i, best in enumerate(sorted(found)[:5])}


def test_matches_are_not_shuffled(catalogue, queries):
    plan = search.candidate_docs(catalogue, queries)._jdf.queryExecution().executedPlan().toString()
    after_matching = plan[:re.search("FlatMapGroupsInArrow", plan).start()]
    assert "Exchange" not in after_matching and "Join" not in after_matching
