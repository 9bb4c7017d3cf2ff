"""Properties over the real tables: partition independence, exactness of
approximate counts, brute-force checks where no SQL states the result, and
plan shape (no Python evaluation, no Cartesian products)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shelfrank.operators import index as ix
from shelfrank.operators import search
from shelfrank.operators.ranking import with_global_position
from shelfrank.plans import product_search, recommendations
from shelfrank.sources.tables import load


@pytest.fixture(scope="module")
def tables(spark):
    return data_dir("sf0.01")


def test_nobody_is_recommended_their_own_note(spark, tables):
    notes = load(spark, tables, "notes")
    recs = recommendations.note_recommendations(spark, tables)
    own = notes.select("user_id", "note_id")
    assert recs.join(own, ["user_id", "note_id"], "left_semi").count() == 0


def test_term_counts_sum_to_tokens(spark, tables):
    cf = product_search.corpus_term_counts(spark, tables).agg(F.sum("cf")).first()[0]
    assert cf == product_search.product_tokens(spark, tables).count()


def test_cosine_lies_in_unit_interval(spark, tables):
    scores = product_search.batch_cosine_scores(spark, tables).where(F.col("score").isNotNull())
    lo, hi = scores.agg(F.min("score"), F.max("score")).first()
    assert -1 - 1e-9 <= lo and hi <= 1 + 1e-9


def test_batch_of_one_equals_single_search(spark, tables):
    products, queries = load(spark, tables, "products"), load(spark, tables, "search_queries")
    built = ix.build_product_index(products)
    for row in queries.orderBy("query_id").limit(5).collect():
        one = queries.where(F.col("query_id") == row["query_id"])
        single = [(r["rank"], r["doc_id"]) for r in search.search_one(built, one).collect()]
        batch = [(r["rank"], r["doc_id"]) for r in
                 search.search_batch(built, queries).where(F.col("query_id") == row["query_id"]).collect()]
        assert sorted(single) == sorted(batch)


def test_identical_texts_get_identical_answers(spark, tables):
    queries = load(spark, tables, "search_queries")
    got = product_search.batch_product_search(spark, tables).join(queries, "query_id")
    answers = defaultdict(dict)
    for r in got.collect():
        answers[r["text"]].setdefault(r["query_id"], set()).add((r["rank"], r["doc_id"]))
    for per_query in answers.values():
        assert len({frozenset(v) for v in per_query.values()}) == 1


def test_global_position_is_contiguous_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"),
                                     (F.col("id") % 13).cast("double").alias("score")).repartition(9)
    got = with_global_position(df, [F.col("score").asc(), F.col("k").asc()]).collect()
    positions = sorted(r["position"] for r in got)
    assert positions == list(range(1, 5001))
    ordered = sorted(got, key=lambda r: r["position"])
    keys = [(r["score"], r["k"]) for r in ordered]
    assert keys == sorted(keys)


def test_approx_user_candidate_counts_within_five_percent(spark):
    for name in ("sf0.01", "odd"):
        tables = data_dir(name)
        exact = {r["user_id"]: r["count"] for r in
                 recommendations.note_recommendations(spark, tables).groupBy("user_id").count().collect()}
        approx = {r["user_id"]: r["approx_candidates"] for r in
                  recommendations.approx_user_candidate_counts(spark, tables).collect()}
        assert set(approx) == set(exact)
        worst = max(abs(approx[u] - exact[u]) / exact[u] for u in exact)
        assert worst <= 0.05


def test_approx_document_frequency_within_five_percent(spark):
    for name in ("sf0.01", "odd"):
        tables = data_dir(name)
        exact = {r["term"]: r["df"] for r in product_search.document_basis_term_weights(spark, tables).collect()}
        approx = {r["term"]: r["approx_df"] for r in
                  product_search.approx_term_document_frequency(spark, tables).collect()}
        assert set(approx) == set(exact)
        assert max(abs(approx[t] - exact[t]) / exact[t] for t in exact) <= 0.05


def shortest_match(run: str, words: set[str], longest: int) -> list[str]:
    out, i = [], 0
    while i < len(run):
        for n in range(1, min(longest, len(run) - i) + 1):
            if run[i:i + n] in words:
                out.append(run[i:i + n])
                i += n
                break
        else:
            out.append(run[i])
            i += 1
    return out


def brute_terms(title, words, longest, marker="【自营好店】"):
    import regex
    if title is None:
        return []
    clean = title.replace(marker, "").lower()
    runs = regex.findall(r"[\p{L}\p{N}]+", clean)
    return [t for run in runs for t in shortest_match(run, words, longest)]


def test_dictionary_tokens_match_a_plain_python_walk(spark, tables):
    words = {r["word"].lower() for r in load(spark, tables, "seg_words").collect()}
    longest = max(map(len, words))
    products = load(spark, tables, "products")
    got = defaultdict(list)
    for r in product_search.dictionary_tokenize_products(spark, tables).collect():
        got[r["doc_id"]].append((r["pos"], r["term"]))
    want = defaultdict(list)
    for r in products.collect():
        want[r["doc_id"]].extend(brute_terms(r["title"], words, longest))
    assert Counter(t for v in got.values() for _, t in v) == Counter(t for v in want.values() for t in v)
    single = products.groupBy("doc_id").count().where("count = 1").select("doc_id")
    for r in single.collect():
        assert [t for _, t in sorted(got[r["doc_id"]])] == want[r["doc_id"]]


def test_dictionary_search_matches_brute_force(spark):
    tables = data_dir("sf0.001")
    words = {r["word"].lower() for r in load(spark, tables, "seg_words").collect()}
    longest = max(map(len, words))
    products = load(spark, tables, "products").collect()
    n_docs = len(products)
    terms_of = defaultdict(set)
    cf = Counter()
    for r in products:
        toks = brute_terms(r["title"], words, longest)
        cf.update(toks)
        terms_of[r["doc_id"]].update(toks)
    w = {t: math.log(n_docs / c) for t, c in cf.items()}
    norm = {d: math.sqrt(sum(w[t] ** 2 for t in ts)) for d, ts in terms_of.items()}
    want = {}
    for q in load(spark, tables, "search_queries").collect():
        qs = set(brute_terms(q["text"], words, longest, marker="\0"))
        if not qs:
            continue
        scored = []
        for d, ts in terms_of.items():
            shared = qs & ts
            if shared:
                s = sum(w[t] for t in shared) / math.sqrt(len(qs)) / norm[d] if norm[d] else None
                scored.append((s is None, -(s or 0.0), d, s))
        scored.sort()
        want[q["query_id"]] = [(round(x[3], 6) if x[3] is not None else None) for x in scored[:5]]
    got = defaultdict(list)
    for r in product_search.batch_dictionary_search(spark, tables).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(round(r["score"], 6) if r["score"] is not None else None)
    assert dict(got) == {k: v for k, v in want.items() if v}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["note_recommendations", "weighted_note_recs", "recs_ranked_by_quality",
                                  "batch_product_search", "candidate_products", "index_weight_summary",
                                  "list_quality_scores", "top_notes_per_label"])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, tables, name):
    from jobs import job
    plan = plan_text(job(name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{node} in {name}"


def test_salted_join_equals_plain_join_when_keys_are_split(spark):
    from shelfrank.operators.skew import salted_join
    # One hot key holding most rows on both sides, plus a few cold keys.
    notes = spark.range(0, 3000).select(
        F.when(F.col("id") < 2500, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("label"),
        F.col("id").alias("note_id"))
    users = spark.range(0, 400).select(
        F.when(F.col("id") < 300, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("label"),
        (F.col("id") + 10_000).alias("user_id"))
    plain = notes.join(users, "label").select("label", "note_id", "user_id")
    salted = salted_join(notes, users, "label", spread_by="note_id")
    salted = salted.select("label", "note_id", "user_id")
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).count() == 0


def test_total_order_ranks_equal_window_ranks_for_a_hot_group(spark):
    from pyspark.sql import Window
    from shelfrank.operators.ranking import rank_by_total_order
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50).alias("user_id"),
        F.col("id").alias("note_id"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") * 37 % 101).cast("double")).alias("score"),
    ).repartition(6)
    order = [F.col("score").desc_nulls_last(), F.col("note_id").asc()]
    got = rank_by_total_order(df, ["user_id"], order)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert got.count() == 6000


def test_media_chunks_concatenate_to_the_whole_groups(spark, tables):
    from shelfrank.plans import home_page
    whole = {r["list_id"]: [tuple(m) for m in r["media"]]
             for r in home_page.list_media_groups(spark, tables).collect()}
    pieces = defaultdict(list)
    for r in home_page.list_media_chunks(spark, tables, chunk_size=7).orderBy("list_id", "chunk").collect():
        assert r["n"] <= 7 and r["n"] == len(r["media"])
        pieces[r["list_id"]].extend(tuple(m) for m in r["media"])
    assert dict(pieces) == whole


def scan_schemas(df) -> list[str]:
    import re
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_scans_read_only_the_columns_a_job_uses(spark, tables):
    from jobs import job
    notes_cols = {"note_id", "user_id"}
    for schema in scan_schemas(job("note_recommendations")(spark, tables)):
        cols = {c.split(":")[0] for c in schema.split(",")}
        assert "content" not in cols and "rating" not in cols
        assert cols <= notes_cols | {"label"}
    for schema in scan_schemas(job("list_quality_scores")(spark, tables)):
        cols = {c.split(":")[0] for c in schema.split(",")}
        assert cols <= {"list_id", "media_type"}


def test_filters_reach_the_parquet_scan(spark, tables):
    plan = job_plan(spark, tables, "media_payload_selection")
    assert "PushedFilters: [" in plan and "In(media_type" in plan


def job_plan(spark, tables, name) -> str:
    from jobs import job
    return job(name)(spark, tables)._jdf.queryExecution().executedPlan().toString()


def test_author_and_index_chunks_concatenate_to_the_whole_rows(spark, tables):
    from shelfrank.plans import home_page
    whole = {r["user_id"]: list(r["note_ids"]) for r in
             home_page.notes_by_author_in_time_order(spark, tables).collect()}
    pieces = defaultdict(list)
    for r in home_page.author_note_chunks(spark, tables, chunk_size=3).orderBy("user_id", "chunk").collect():
        assert r["n"] <= 3
        pieces[r["user_id"]].extend(r["note_ids"])
    assert dict(pieces) == whole
    full = {r["term"]: [tuple(p) for p in r["postings"]] for r in
            product_search.weighted_inverted_index(spark, tables).collect()}
    parts = defaultdict(list)
    for r in product_search.weighted_index_chunks(spark, tables, chunk_size=50).orderBy("term", "chunk").collect():
        assert r["n"] <= 50
        parts[r["term"]].extend(tuple(p) for p in r["postings"])
    assert dict(parts) == full


@pytest.mark.parametrize("hot_rows", [0, 1500, 10**9])
def test_rank_groups_matches_windows_whatever_the_split(spark, hot_rows):
    from pyspark.sql import Window
    from shelfrank.operators.ranking import rank_groups
    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 40).alias("user_id"),
        F.col("id").alias("note_id"),
        (F.col("id") * 53 % 97).cast("double").alias("score")).repartition(5)
    bounds = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("_bound"))
    order = [F.col("score").desc_nulls_last(), F.col("note_id").asc()]
    got = rank_groups(df, ["user_id"], order, bounds, hot_rows=hot_rows)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    assert got.count() == 4000
    assert got.select(*want.columns).exceptAll(want).count() == 0
