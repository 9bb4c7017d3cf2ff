"""What the jobs store besides what they return: dated snapshots, feed
lines, the index with its settings, landing tables, and text exports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import norm
from conftest import data_dir
from shelfrank.plans import home_page, landing, product_search


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_note_score_lines_read_back_as_numbers(spark, tables):
    lines = home_page.note_scores_text_export(spark, tables).collect()
    scores = home_page.note_quality_scores(spark, tables).where(F.col("score").isNotNull()).collect()
    got = sorted((int(a), norm(float(b))) for a, b in (r["line"].split("\t") for r in lines))
    want = sorted((r["item_id"], norm(r["score"])) for r in scores)
    assert got == want


def test_top_note_feed_line_follows_the_ranking(spark, tables):
    line = home_page.top_note_feed_line(spark, tables).collect()
    assert len(line) == 1
    key, body = line[0]["line"].split("\t", 1)
    assert key == "default"
    ranking = home_page.note_quality_daily(spark, tables).orderBy("rank").collect()
    parsed = [e.split(":") for e in body.split(",")]
    assert [int(p[0]) for p in parsed] == [r["item_id"] for r in ranking]
    assert [float(p[1]) for p in parsed] == [r["score"] for r in ranking]
    assert {p[2] for p in parsed} == {"1"}


def test_landing_ingest_writes_typed_tables_and_quarantine(spark, tmp_path):
    tables = data_dir("sf0.01")
    out = str(tmp_path / "landing")
    status = landing.raw_landing_ingest(spark, tables, out_dir=out)
    bad = status.where(~F.col("ok")).count()
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == bad
    typed = sum(spark.read.parquet(os.path.join(out, "typed", s)).count()
                for s in ("notes", "note_labels", "lists", "list_media", "products"))
    assert typed == status.where("ok").count()
    landing.raw_landing_ingest(spark, tables, out_dir=out)
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == bad
    if bad:
        with pytest.raises(Exception):
            landing.raw_landing_ingest(spark, tables, out_dir=str(tmp_path / "strict"), strict=True)


def test_overlap_positions_are_contiguous_and_weakest_first(spark, tables):
    rows = product_search.overlap_product_search(spark, tables).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["score"], r["doc_id"]) for r in rows]
    assert keys == sorted(keys)


def test_job_clock_comes_from_the_session_setting(spark, tables):
    from shelfrank.plans import feeds
    from shelfrank.session import NOW_KEY
    before = spark.conf.get(NOW_KEY)
    spark.conf.set(NOW_KEY, "2026-06-30 23:30:00")
    try:
        ttl = {r["ttl_seconds"] for r in feeds.feed_rows_without_filter(spark, tables).collect()}
    finally:
        spark.conf.set(NOW_KEY, before)
    assert ttl == {5400}
    assert {r["ttl_seconds"] for r in feeds.feed_rows_without_filter(spark, tables, days=0).collect()} == {None}


def test_search_reads_a_stored_index_without_building_it_again(spark, tables, tmp_path):
    path = str(tmp_path / "index")
    first = product_search.stored_index_search(spark, tables, index_path=path).collect()
    versions = os.listdir(path)
    again = product_search.stored_index_search(spark, tables, index_path=path).collect()
    one = product_search.cosine_product_search(spark, tables, index_path=path).collect()
    assert os.listdir(path) == versions and len(versions) == 1
    assert {tuple(r) for r in first} == {tuple(r) for r in again}
    lowest = min(r["query_id"] for r in first)
    assert {(r["rank"], r["doc_id"]) for r in one} <= {(r["rank"], r["doc_id"]) for r in first if r["query_id"] == lowest}
