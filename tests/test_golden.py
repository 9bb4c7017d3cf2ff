"""Worked examples with expected values derived by hand from the formulas."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfrank.functions.text import dictionary_pattern, dictionary_terms, java_trim, utf16_length
from shelfrank.operators import feed, index as ix, quality, ranking, search
from shelfrank.sinks import text

NOTES = [
    (1, 11, "abcdefghij", "5"),
    (2, 11, "a", "3"),
    (3, 12, "abcdefghijklmnopqrst", "x"),
    (4, 13, "", "4"),
    (5, 14, "好用\U0001F600", ""),
]
LABELS = [(1, "A"), (2, "A"), (2, "B"), (3, "A"), (3, "B"), (4, "B"), (5, "C"), (9, "A")]


@pytest.fixture()
def notes(spark):
    return spark.createDataFrame(
        [(n, u, c, r, dt.datetime(2024, 1, 1)) for n, u, c, r in NOTES],
        "note_id long, user_id long, content string, rating string, update_time timestamp")


@pytest.fixture()
def note_labels(spark):
    return spark.createDataFrame([(100 + i, n, lab) for i, (n, lab) in enumerate(LABELS)],
                                 "link_id long, note_id long, label string")


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_note_quality_default_and_with_rating(notes):
    base = as_map(quality.note_quality(notes), "item_id", "score")
    assert base[1] == pytest.approx(0.460517, abs=1e-6)
    assert base[2] == 0.0
    assert base[3] == pytest.approx(0.599146, abs=1e-6)
    assert base[4] == float("-inf")
    assert base[5] == pytest.approx(math.log(4) / 5)
    rated = as_map(quality.note_quality(notes, use_rating=True), "item_id", "score")
    assert rated[1] == pytest.approx(5.460517, abs=1e-6)
    assert rated[2] == 3.0
    assert rated[3] == pytest.approx(0.599146, abs=1e-6)
    assert rated[4] == float("-inf")


def test_rating_parsing_is_strict(spark):
    rows = [(1, "abc", r) for r in [" 4", "10", "-1", "0", "4.5", "x", "", None, "５", "+2",
                                    "99999999999"]]
    df = spark.createDataFrame([(i, 1, c, r) for i, (_, c, r) in enumerate(rows)],
                               "note_id long, user_id long, content string, rating string")
    got = as_map(quality.note_quality(df.withColumn("update_time", F.current_timestamp()),
                                      use_rating=True), "item_id", "score")
    base = math.log(3) / 5
    assert [round(got[i] - base, 9) for i in range(len(rows))] == [4, 10, -1, 0, 0, 0, 0, 0, 0, 2, 0]


def test_null_content_scores_null(spark):
    df = spark.createDataFrame([(1, 1, None, "5")], "note_id long, user_id long, content string, rating string")
    assert quality.note_quality(df, use_rating=True).first()["score"] is None


def test_utf16_length_counts_surrogates_and_marks(spark):
    df = spark.createDataFrame([("a\U0001F600",), ("é",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(utf16_length("c")).collect()] == [3, 2, 0, None]


def test_top_n_is_exact_where_a_bubble_pass_would_drop_an_item(spark):
    scores = [10, 11, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    df = spark.createDataFrame([(i, float(s), 1) for i, s in enumerate(scores)],
                               "item_id long, score double, tag int").coalesce(1)
    top = ranking.top_n(df, 10).orderBy("rank").collect()
    assert [r["score"] for r in top] == [11, 10, 9, 8, 7, 6, 5, 4, 3, 2]
    assert [r["rank"] for r in top] == list(range(1, 11))


def test_top_n_breaks_ties_by_id_and_skips_null(spark):
    df = spark.createDataFrame([(5, 1.0, 1), (3, 1.0, 1), (4, None, 1), (9, 2.0, 1)],
                               "item_id long, score double, tag int")
    assert [r["item_id"] for r in ranking.top_n(df, 10).orderBy("rank").collect()] == [9, 3, 5]


def test_list_quality_and_top_feed_line(spark):
    lists = spark.createDataFrame([(1, 7, "0"), (2, 7, "1"), (3, 8, "2")], "list_id long, user_id long, list_type string")
    media = spark.createDataFrame(
        [(50, 1, "1", "u", "x", "x"), (50, 1, "1", "u", "x", "x"), (51, 1, "2", "x", "7", "x"),
         (52, 1, "3", "x", "x", None), (53, 2, "4", "x", "x", "x"), (54, 9, "1", "u", "x", "x"),
         (55, 2, " 1", "u", "x", "x"), (56, 2, "01", "u", "x", "x")],
        "media_id long, list_id long, media_type string, payload_1 string, payload_2 string, payload_3 string")
    scores = quality.list_quality(lists, media)
    assert as_map(scores, "item_id", "score") == {1: 4, 2: 0, 3: 0}
    line = text.top_feed_line(ranking.top_n(scores, 10)).collect()
    assert [r["line"] for r in line] == ["default\t1:4.0:1,2:0.0:1,3:0.0:1"]


def test_top_feed_line_of_nothing(spark):
    empty = spark.createDataFrame([], "rank int, item_id long, score double, tag int")
    assert [r["line"] for r in text.top_feed_line(empty).collect()] == ["default\t"]


def test_media_groups_keep_repeats_and_sort_null_first(spark):
    media = spark.createDataFrame(
        [(1, 5, "3", "x", "x", "v2"), (2, 5, "3", "x", "x", None), (3, 5, "1", "i", "x", "x"),
         (3, 5, "1", "i", "x", "x"), (4, 6, "7", "x", "x", "x")],
        "media_id long, list_id long, media_type string, payload_1 string, payload_2 string, payload_3 string")
    rows = quality.group_list_media(media).collect()
    assert len(rows) == 1 and rows[0]["n"] == 4
    assert [tuple(m) for m in rows[0]["media"]] == [("1", "i"), ("1", "i"), ("3", None), ("3", "v2")]


TITLES = [(1, "mint paste mint", "5"), (2, "mint brush", "6"), (3, "herbal paste", "7"),
          (4, "[promo]soap", "8")]


@pytest.fixture()
def products(spark):
    return spark.createDataFrame(TITLES, "doc_id long, title string, hot string")


def queries_of(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "query_id long, text string")


def test_weights_and_scorers(spark, products):
    tok = ix.Tokenizer(marker="[promo]")
    built = ix.build_product_index(products, tok)
    w = as_map(built.weights(), "term", "weight")
    assert w["mint"] == pytest.approx(0.287682, abs=1e-6)
    assert w["paste"] == pytest.approx(0.693147, abs=1e-6)
    assert w["brush"] == w["herbal"] == w["soap"] == pytest.approx(1.386294, abs=1e-6)
    q = queries_of(spark, "mint paste", "mint mint paste", "mint paste zzz")

    def scores(scorer):
        out = {}
        for r in search.batch_scores(built, q, scorer).collect():
            out[(r["query_id"], r["doc_id"])] = r["score"]
        return out

    overlap, wsum, cosine = scores("overlap"), scores("weight_sum"), scores("cosine")
    assert overlap[(0, 1)] == 1.0 and overlap[(0, 2)] == 0.5 and overlap[(0, 3)] == 0.5
    assert wsum[(0, 1)] == pytest.approx(1.268511, abs=1e-6)
    assert wsum[(0, 2)] == pytest.approx(0.287682, abs=1e-6)
    assert wsum[(0, 3)] == pytest.approx(0.693147, abs=1e-6)
    assert cosine[(0, 1)] == pytest.approx(0.924148, abs=1e-6)
    assert cosine[(0, 2)] == pytest.approx(0.143677, abs=1e-6)
    assert cosine[(0, 3)] == pytest.approx(0.316228, abs=1e-6)
    assert overlap[(1, 1)] == pytest.approx(2 / 3)
    assert cosine[(1, 1)] == pytest.approx(0.924148, abs=1e-6)
    assert overlap[(2, 1)] == pytest.approx(2 / 3)
    assert cosine[(2, 1)] == pytest.approx(0.754564, abs=1e-6)
    assert {d for (_, d) in cosine} == {1, 2, 3}


def test_zero_norm_gives_null_and_negative_weights_stay(spark):
    zero = ix.build_product_index(spark.createDataFrame([(1, "a", ""), (2, "a b", "")],
                                                        "doc_id long, title string, hot string"))
    got = as_map(search.batch_scores(zero, queries_of(spark, "a"), "cosine"), "doc_id", "score")
    assert got[1] is None and got[2] == 0.0
    neg = ix.build_product_index(spark.createDataFrame([(1, "a a a", ""), (2, "b", "")],
                                                       "doc_id long, title string, hot string"))
    q = queries_of(spark, "a")
    assert as_map(search.batch_scores(neg, q, "weight_sum"), "doc_id", "score")[1] == pytest.approx(
        -1.216395, abs=1e-6)
    assert as_map(search.batch_scores(neg, q, "cosine"), "doc_id", "score")[1] == pytest.approx(-1.0)


def test_sample_weights(spark):
    col = ix.collection_weight(F.lit(241), F.col("cf"))
    vals = [r[0] for r in spark.createDataFrame([(14,), (21,)], "cf long").select(col).collect()]
    assert vals == [2.8457396038753964, 2.440274495767232]


def test_dictionary_mode_takes_shortest_word(spark):
    pattern = dictionary_pattern(["牙膏", "牙膏盒", "竹炭", "竹炭"])
    df = spark.createDataFrame([("竹炭牙膏盒",), ("x竹炭y",), ("牙",)], "t string")
    got = [r[0] for r in df.select(dictionary_terms(F.col("t"), pattern)).collect()]
    assert got == [["竹炭", "牙膏", "盒"], ["x", "竹炭", "y"], ["牙"]]


def test_empty_query_gives_no_rows(spark, products):
    built = ix.build_product_index(products)
    assert search.search_batch(built, queries_of(spark, "", "  ,,")).count() == 0


def test_plain_index_line_keeps_first_posting(spark):
    lines = spark.createDataFrame([("mint\t1;2",)], "line string")
    assert sorted(map(tuple, text.read_plain_index_lines(lines).collect())) == [("mint", 1), ("mint", 2)]


def test_landed_width_checks(spark, tmp_path):
    from shelfrank.sources.landing import scan_tsv
    ok = "\t".join(["1", "2", "x", "x", 'say "hi"', "x", "x", "x", "x", "4", "x", "x", ""])
    short = "\t".join(["1", "2", "x", "x", "c"])
    good = tmp_path / "good.tsv"
    good.write_text(ok + "\n", encoding="utf-8")
    rows = scan_tsv(spark, str(good), "notes").collect()
    assert len(rows) == 1 and rows[0]["content"] == 'say "hi"' and rows[0]["update_time"] == ""
    bad = tmp_path / "bad.tsv"
    bad.write_text(ok + "\n" + short + "\n", encoding="utf-8")
    assert scan_tsv(spark, str(bad), "notes", on_short="drop").count() == 1
    with pytest.raises(Exception):
        scan_tsv(spark, str(bad), "notes").collect()


def test_forward_export_refuses_delimiters(spark):
    bad_title = spark.createDataFrame([(1, "a\tb", [("a", 1.0)], "h")],
                                      "doc_id long, title string, terms array<struct<term:string,weight:double>>, hot string")
    with pytest.raises(Exception):
        text.forward_index_lines(bad_title).collect()
    bad_term = spark.createDataFrame([(1, "ab", [("a,b", 1.0)], "h")],
                                     "doc_id long, title string, terms array<struct<term:string,weight:double>>, hot string")
    with pytest.raises(Exception):
        text.forward_index_lines(bad_term).collect()


def test_feed_rows_last_line_wins_and_expiry(spark):
    rows = spark.createDataFrame([(1, "u1", "a"), (2, "u2", "b"), (3, " u1\t", "c"), (4, "default", "d")],
                                 "line_no long, user_id string, value string")
    active = feed.active_ids(spark.createDataFrame([("u1",), ("  ",)], "user_id string"))
    now = dt.datetime(2024, 1, 30, 10, 30, tzinfo=dt.timezone.utc)
    got = feed.feed_rows(feed.filter_active(feed.trim_feed(rows), active), now, "_rec", 1).collect()
    assert [tuple(r) for r in got] == [("u1_rec", "c", 52200)]
    assert feed.ttl_seconds(now, 0) is None


def test_java_trim_keeps_inner_and_wide_space(spark):
    df = spark.createDataFrame([("\t u1 \r\n",), ("　u2",), ("",)], "s string")
    assert [r[0] for r in df.select(java_trim("s")).collect()] == ["u1", "　u2", ""]


def test_publish_sends_batches_of_fifty(spark, tmp_path):
    from shelfrank.sinks.kv_store import BatchStore, publish_rows

    class Recorder(BatchStore):
        """Stands for an external store: notes each batch in a file of its own."""

        def batch_writer(self, version):
            folder = str(tmp_path)

            def write(batch):
                import uuid
                with open(f"{folder}/{uuid.uuid4().hex}.batch", "w") as f:
                    f.write("\n".join(r["key"] for r in batch))
            return write

    rows = spark.createDataFrame([(f"k{i}", str(i), 60) for i in range(120)],
                                 "key string, value string, ttl_seconds long").coalesce(1)
    assert publish_rows(rows, Recorder(), batch_size=50) == 120
    assert sorted(len(p.read_text().splitlines()) for p in tmp_path.glob("*.batch")) == [20, 50, 50]


def test_stored_keys_are_replaced_and_expire(spark, tmp_path, caplog):
    from shelfrank.sinks.kv_store import FileKeyValueStore, publish_rows
    kind, store = "key string, value string, ttl_seconds long", FileKeyValueStore(str(tmp_path / "store"))
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(f"k{i}", str(i), 60) for i in range(120)], kind).coalesce(1)
    with caplog.at_level("INFO"):
        assert publish_rows(rows, store, version=1, now=now) == 120
    assert "published 120 rows" in caplog.text
    assert len(list((tmp_path / "store").rglob("part-*"))) == 1
    publish_rows(spark.createDataFrame([("k1", "new", 5), ("k2", "stays", None)], kind), store, version=2, now=now)
    assert as_map(store.read(spark, now), "key", "value") == {f"k{i}": str(i) for i in range(120)} | {"k1": "new", "k2": "stays"}
    # The newest row of a key decides: its older value does not come back.
    later = as_map(store.read(spark, now + dt.timedelta(seconds=30)), "key", "value")
    assert "k1" not in later and len(later) == 119
    assert as_map(store.read(spark, now + dt.timedelta(days=1)), "key", "value") == {"k2": "stays"}


def test_published_rows_are_found_on_any_file_system(spark, tmp_path):
    from shelfrank.sinks.kv_store import FileKeyValueStore, publish_rows
    # A path that only Spark's file systems can resolve.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.shelf.link./kv", tmp_path.as_uri())
    store = FileKeyValueStore("viewfs://shelf/kv/store")
    assert store.read(spark).count() == 0
    publish_rows(spark.createDataFrame([("k", "v", 5)], "key string, value string, ttl_seconds long"), store)
    assert [tuple(r) for r in store.read(spark).collect()] == [("k", "v", 5)]
    assert (tmp_path / "store").is_dir()


def test_text_files_round_trip(spark, tmp_path):
    scores = spark.createDataFrame([(1, 1e-4), (2, float("-inf")), (3, 3.0)], "item_id long, score double")
    path = str(tmp_path / "scores")
    text.write_scores(scores, path)
    back = {r["item_id"]: r["score"] for r in text.read_scores(spark, path).collect()}
    assert back == {1: 1e-4, 2: float("-inf"), 3: 3.0}
    assert sorted(r["value"] for r in spark.read.text(path).collect()) == ["1\t1.0E-4", "2\t-Infinity", "3\t3.0"]
    with pytest.raises(Exception):
        text.write_scores(scores, path)


def test_feed_and_active_user_files(spark, tmp_path):
    f = tmp_path / "feed.txt"
    f.write_text("u1\ta\n u2 \tb\nu1\tc\ndefault\td\n", encoding="utf-8")
    a = tmp_path / "active.txt"
    a.write_text("u1\n\n u1 \n", encoding="utf-8")
    rows = feed.read_feed(spark, str(f))
    active = feed.read_active_users(spark, str(a))
    now = dt.datetime(2024, 1, 30, 10, 30, tzinfo=dt.timezone.utc)
    got = feed.feed_rows(feed.filter_active(rows, active), now).collect()
    assert [tuple(r) for r in got] == [("u1_rec", "c", 52200)]
