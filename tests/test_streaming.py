"""Streaming jobs: after a stop and a restart on more arrived files, the
stored result equals the batch job over the whole table, with nothing lost
or doubled."""

from __future__ import annotations

import pytest

from compare import same_rows, spark_rows
from conftest import data_dir
from jobs import job
from shelfrank.sources.tables import load

KEYS = {"notes": "note_id", "list_media": "media_id", "note_labels": "link_id", "rec_feed": "line_no",
        "search_queries": "query_id", "raw_lines": "line_no", "products": "doc_id"}


def test_a_grown_index_equals_one_built_at_once(spark, tmp_path):
    """Also the documents, norms and forward index, and while more rows are on
    their way; a batch that is sent again adds nothing."""
    from shelfrank.operators.index import build_product_index
    from shelfrank.sinks.segment_store import add_segment, load_segments
    products, path = load(spark, data_dir("odd"), "products"), str(tmp_path / "index")
    half = products.where("doc_id % 8 < 4")
    with pytest.raises(FileNotFoundError):
        load_segments(spark, path)
    add_segment(spark, path, half, 0)
    opened = load_segments(spark, path)
    add_segment(spark, path, products.subtract(products).limit(0), 1)
    add_segment(spark, path, products.where("NOT doc_id % 8 < 4"), 2)
    add_segment(spark, path, half, 2)
    for grown, rows in ((opened, half), (load_segments(spark, path), products)):
        built = build_product_index(rows)
        for part in ("postings", "docs", "forward"):
            columns, want = spark_rows(getattr(built, part))
            ok, detail = same_rows(spark_rows(getattr(grown, part).select(*columns))[1], want)
            assert ok, (part, detail)
