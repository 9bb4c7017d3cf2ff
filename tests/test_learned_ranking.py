"""The search order learned from clicks. All titles, searches and clicks are
made up for the tests."""

from __future__ import annotations

import math
import random
import zlib

import pytest
from shelfrank.plans import product_search


def _tables(spark, folder, held_out_clicks: bool) -> str:
    texts = [f"word{i % 5} shade{i}" for i in range(40)]
    products = [(i, f"word{i % 5} item{i}", str(i * 10)) for i in range(60)]
    searches = [(i, t, None) for i, t in enumerate(texts)] + [(100, texts[0], None), (101, "nothing like it", None)]
    clicks = []
    for query, text, _ in searches:
        if held_out_clicks or zlib.crc32(text.encode()) % 5:
            # The most popular match, twice, and a product that does not match.
            clicks += [(query, 55 + query % 5 if query < 100 else 55, None)] * 2 + [(query, 56 + query % 3, None)]
    for name, rows, schema in (("products", products, "doc_id long, title string, hot string"),
                               ("search_queries", searches, "query_id long, text string, submitted_at timestamp"),
                               ("search_clicks", clicks, "query_id long, doc_id long, clicked_at timestamp")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_opened_products_move_up_and_held_out_clicks_change_nothing(spark, tmp_path):
    found = []
    for clicks in (True, False):
        tables = _tables(spark, tmp_path / str(clicks), clicks)
        ranked = product_search.learned_search_ranking(spark, tables, out_dir=str(tmp_path / f"model{clicks}"))
        found.append({(r["text"], r["rank"]): (r["doc_id"], r["held_out"]) for r in ranked.collect()})
    assert found[0] == found[1]
    assert len(found[0]) == 40 * 5
    for (text, rank), (doc, held_out) in found[0].items():
        assert held_out == (zlib.crc32(text.encode()) % 5 == 0)
        assert rank > 1 or doc == 55 + int(text[4])
    quality = spark.read.parquet(str(tmp_path / "modelTrue")).first()["quality"]
    assert quality["learned"] == 1.0 > quality["cosine"]
