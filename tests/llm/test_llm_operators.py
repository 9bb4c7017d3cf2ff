"""The training-data operators against brute-force versions on small rows.

All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import math
import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import (contamination, language, licenses, mixing,
                           near_duplicates, pages, quality_rules, repeats, token_files)

DOCS = "doc_id long, text string, lang string, source string, _own string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def made_up(seed=5, n=120):
    """Documents of few words, so that much repeats, with odd rows: nulls,
    blanks, repeated rows, a long text and a column with a clashing name."""
    rng = random.Random(seed)
    base = [rng.choice("ab cd ef gh ij kl mn".split()) for _ in range(300)]
    rows = []
    for k in range(n):
        at = rng.randint(0, 250)
        text = " ".join(base[at:at + rng.randint(3, 90)] + [rng.choice("xyz") for _ in range(rng.randint(0, 9))])
        rows.append((k, text, "en", rng.choice(["s1", "s2", "s3", None]), "own"))
    rows += [(900, None, None, None, None), (901, "", "en", "s1", ""), (902, " \n\t ", "en", "s1", ""),
             (903, "a " * 5000, "en", "s2", ""), (904, "É\tß\nΩ\x0bé.", "en", "s2", "")]
    return rows + [rows[3], rows[4]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), DOCS)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as source:
        return source.read()


def test_language_of_clear_texts_and_of_nothing(spark):
    # Invented words from the letters of two alphabets.
    rng = random.Random(1)
    rows = [(k, " ".join("".join(rng.choice("aeiou" if k % 2 else "xyzwq") for _ in range(6)) for _ in range(30)),
             "vo" if k % 2 else "co", None if k % 5 == 0 else f"h{k % 2}.example.com", "") for k in range(80)]
    odd = [(100, None, "vo", "h1.example.com", ""), (101, "12 34 !!", None, None, ""), (102, "aeiou uoiea aeaea", None, None, "")]
    found = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(rows + odd, DOCS)).collect()}
    assert len(found) == 83
    assert all(found[k]["language"] == rows[k][2] and found[k]["accepted"] for k in range(80))
    assert [found[k]["accepted"] for k in (100, 101, 102)] == [False, False, True]
    assert found[102]["language"] == "vo" and found[100]["language"] is None


def test_accepted_texts_are_judged_by_one_python_step(docs):
    assert plan_of(language.identify(docs).where("accepted")).count("ArrowEvalPython") == 1


def test_texts_that_nothing_resembles_are_left_out_before_the_join(spark):
    rows = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "key": [b"a", b"b"], "bit": [70, 71], "text": ["x y", "y z"]})
    bits = near_duplicates.filter_of(spark.createDataFrame([(71,)], "bit long"))
    found = list(near_duplicates._elements([rows], SimpleNamespace(value=bits), 5))
    assert [b.column(0).to_pylist() for b in found] == [[2]]


def test_a_rare_language_is_known_among_many_texts(spark):
    rows = spark.range(60_000).selectExpr("id AS doc_id", "if(id = 7, 'is', 'en') AS lang",
                                          "if(id = 7, 'þetta er íslenska', 'this is english') AS text")
    assert language.fit_letters(rows, sample_docs=100).languages == ["en", "is"]


def test_language_evidence_decides_unclear_texts():
    flat, total = np.zeros((1, 2)), np.array([50.0, 50.0])
    assert language.fuse(flat, flat, flat, flat, flat, total)[0] == pytest.approx([0.5, 0.5])
    host = np.array([[1.0, 90.0]])
    assert language.fuse(flat, flat, flat, host, host, total)[0][1] > 0.9
    assert language.fuse(flat, np.array([[40.0, 1.0]]), flat, flat, flat, total)[0][0] > 0.9


def test_licenses(spark):
    filler = "one two three four five six seven eight nine ten " * 20
    rows = [(1, filler + "Released under the MIT License. " + filler, "", "", ""), (2, filler, "", "", ""),
            (3, None, "", "", ""), (4, "licensed under the apache license version 2.0", "", "", ""),
            (5, "", "", "", ""), (6, "the license under released MIT", "", "", "")]
    found = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert [(m["name"], m["first"], m["last"]) for m in found[1]] == [("MIT", 200, 205)]
    assert [m["name"] for m in found[4]] == ["Apache"]
    assert found[2] == found[3] == found[5] == found[6] == []


def test_repeats_equal_brute_force(docs):
    rows = made_up()
    counts = Counter(tuple(w[i:i + 35]) for w in (words(r[1]) for r in rows) for i in range(len(w) - 34))
    expected = []
    for r in rows:
        w, gone = words(r[1]), set()
        for i in range(len(w) - 34):
            if counts[tuple(w[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        expected.append((r[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert sum(e[2] for e in expected) > 1000
    for size in (500, 10**7):  # the result does not depend on the chunks
        assert sorted(map(tuple, repeats.remove_repeats(docs, chunk_bytes=size).collect())) == sorted(expected)


def test_page_text(spark):
    page = ("<!DOCTYPE html><html><head><title>T</title></head><body><nav><ul><li><a href='/x'>menu</a></li></ul></nav>"
            "<div class=\"ad\">buy <div>now</div></div><article><h1>A &amp; B</h1><p>so<b>me</b>\n  text<br>here"
            "<form><input name=q>ask</form><script>var t='</p>';</script><p>end</article>"
            "<section id=comments>first!</section><footer>&copy; x</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>only <i>th</i>is"), (5, "u", "<nav>x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in pages.extract(table).collect()}
    assert found == {1: "A & B some text here end", 2: "", 3: "", 4: "only this", 5: ""}


def test_page_text_goes_on_after_a_long_link_list():
    before, after = "one " * 100, "two " * 120
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(60))
    page = f"<p>{before}</p><div class='related'><ul>{links}</ul></div><p>{after}</p>"
    scores = {"li": -2.0, "a": -2.0, "ul": -2.0, "div": -1.0, "p": -0.01}
    assert pages.main_text(page, scores).split() == (before + after).split()


@pytest.mark.parametrize("page", [
    "<p class='notice'>Sale<p>Second paragraph",
    "<ul><li class='ad'>Sale<li>Second paragraph</ul>",
    "<div><p class='notice'>Sale <b>now</b></div>Second paragraph",
    "<div><section class='promo'>Sale<ul><li>one<li>two</ul></div><p>Second paragraph",
    "<div><aside><script>'</div>'</script>Sale</aside></div><p>Second paragraph",
    "<aside><p>Sale</p></b><div>more</div></aside><p>Second paragraph</p>"])
def test_page_text_goes_on_after_elements_without_an_end_tag(page):
    assert pages.main_text(page, {}) == "Second paragraph"


def test_token_files_round_trip(docs, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    files = token_files.write_tokens(docs, tokenizer, 2, f"file://{tmp_path}/tokens")
    found = sorted(map(tuple, token_files.read_tokens(files).collect()), key=lambda r: r[1])
    start, expected = 0, []
    for doc_id, text in sorted(((r[0], r[1] or "") for r in made_up())):
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected


def test_token_file_reads_one_document_and_sees_damage():
    out = io.BytesIO()
    texts = {5: [1, 2, 3], 9: [], 40: list(range(500))}
    token_files.write_file(out, ((k, np.array(v, "<u4").tobytes()) for k, v in texts.items()), 2)
    file = token_files.TokenFile(pa.BufferReader(out.getvalue()))
    assert {k: file.document(k).tolist() for k in texts} == texts
    with pytest.raises(KeyError):
        file.document(6)
    file.table = file.table.copy()
    file.table["check"][0] ^= 1
    with pytest.raises(ValueError):
        file.document(5)


@pytest.mark.parametrize("text", ["don't stop.", "A,b. c.. 3.5, x.y <|endoftext|> É. naïve, '.", "ok. OK, o.k."])
def test_word_encoder_equals_the_tokenizer(tokenizer, text):
    encoder = token_files.WordEncoder(tokenizer)
    ids = np.frombuffer(next(encoder.encode([text.encode()])), "<u4").tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_that_differ_in_marks_are_encoded_once(tokenizer):
    encoder = token_files.WordEncoder(tokenizer)
    list(encoder.encode([b"stem! (stem) Stem?! stem's"]))
    assert [w for w in encoder.ids if b"stem" in w] in ([b"stem", b"(stem"], [b"(stem", b"stem"])
    # Random strings, made up of what a tokenizer may treat alike or apart.
    rng = random.Random(2)
    parts = [*"abZ01 .,!?'\"-_<>|=$é́ßİΣς÷ñÿ中ﬁ̸\u00a0\u3000\n\x1cª²", "'ll", "<|endoftext|>", "don't", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, ids, e in zip(texts, encoder.encode([t.encode() for t in texts]), expected):
        assert np.frombuffer(ids, "<u4").tolist() == e.ids, repr(text)


def test_contamination_equals_brute_force(spark, docs):
    rows = made_up()
    items = [(1, " ".join(words(rows[5][1])[3:30])), (2, "AB cd"), (3, None), (4, "."), (5, rows[9][1]), (5, rows[9][1]),
             (6, "a a a a a a a a a a a")]
    table = spark.createDataFrame(items, "item_id long, text string")

    def plain(text):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = {}
    for i, text in items:
        w = plain(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    expected = []
    for r in rows:
        w, hit, found = plain(r[1]), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        expected.append((r[0], len(w), len(hit), tuple(sorted(found))))
    for size in (100, 10**6):  # several blocks, or one
        spans = contamination.find_items(docs, table, block_bytes=size)
        got = [(r["doc_id"], r["n_words"], r["hit"], tuple(sorted({s["item"] for s in r["spans"]})))
               for r in spans.withColumn("hit", contamination.covered_words(spans["spans"])).collect()]
        assert sorted(got) == sorted(expected)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(25):
        base = [str(rng.randint(0, 10**6)) for _ in range(rng.choice([4, 60, 300]))]
        for edits in (0, 0, 1, 2, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    rows = [(k, t, "", "", "own") for k, t in enumerate(texts)] + [(900, None, "", "", ""), (901, " ", "", "", "")]
    rows.append(rows[7])

    def shingles(text):
        w = words(text)
        n = min(5, len(w))
        return Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) if n else Counter()

    bags, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    table = spark.createDataFrame(rows, DOCS)
    found = near_duplicates.classify(table).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["class_id"] for r in found} == {**dict(enumerate(root)), 900: 900, 901: 901}
    kept = near_duplicates.drop_near_duplicates(table)
    assert kept.columns == table.columns[:4] or kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({*root, 900, 901})


def test_near_duplicates_inside_a_large_group_of_varied_copies(spark):
    rng = random.Random(8)
    base, rows = [f"w{i}" for i in range(200)], []
    for pair in range(150):
        # Each pair replaces a part of its own, so that pairs are unlike each other.
        at = rng.randint(0, 100)
        own = base[:at] + [f"p{pair}.{i}" for i in range(60)] + base[at + 60:]
        rows += [(2 * pair, " ".join(own)), (2 * pair + 1, " ".join([*own[:-1], f"last{pair}"]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    # Short bands put nearly all texts into the same few groups.
    found = near_duplicates.classify(table, bands=6, band_rows=1).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(300)}


def test_dart_signatures_estimate_weighted_similarity():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**63, 1500).astype(np.uint64))
    both = np.concatenate([keys[:1000], keys[500:]])
    signature = near_duplicates.dart_signatures(both, np.array([0, 1000, 2000]), 2000)
    assert (signature[0] == signature[1]).mean() == pytest.approx(1 / 3, abs=0.05)


def test_quality_measures_equal_brute_force(docs):
    expected = []
    for doc_id, text, *_ in made_up():
        w, seen, repeated_lines, hit = words(text), set(), 0, set()
        for line in (text or "").split("\n"):
            if words(line):
                repeated_lines += line in seen
                seen.add(line)
        counts = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        for i in range(len(w) - 4):
            if counts[tuple(w[i:i + 5])] > 1:
                hit.update(range(i, i + 5))
        expected.append((doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                         repeated_lines, len(hit)))
    found = quality_rules.measure(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_bad_hosts_are_rejected_and_small_ones_are_not(spark):
    rows = [(h, k < bad) for h, n, bad in (("good", 200, 4), ("bad", 200, 190), ("small", 1, 1), ("other", 100, 3),
                                           (None, 50, 0)) for k in range(n)]
    table = spark.createDataFrame(rows, "source string, base_failed boolean")
    found = {r["source"]: r["host_failed"] for r in quality_rules.host_verdicts(table).collect()}
    assert found == {"good": False, "bad": True, "small": False, "other": False, None: False}


def test_mix_meets_targets_and_reruns_agree(docs):
    plan = mixing.plan_mix(docs).collect()
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(docs).collect()))
    total = sum(r["size"] for r in plan)
    sources = {r["source"]: (r["source_size"], r["target"]) for r in plan}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * total)
    share = {s: t / w for (s, (n, t)), w in zip(sorted(sources.items(), key=lambda x: (x[0] is None, x[0] or "")), (5, 2, 1, 5))
             if t < 2 * n}
    assert max(share.values()) == pytest.approx(min(share.values()))
    for source, (size, target) in sources.items():
        own = [r for r in plan if r["source"] == source]
        assert sum(r["size"] for r in own) == size and all(r["copies"] in (0, 1, 2) for r in own)
        taken = sum(r["size"] * r["copies"] for r in own)
        assert taken <= target + 1e-6 and target - taken <= max(r["size"] for r in own)
    assert mixing.mix_sources(docs).count() == sum(r["copies"] for r in plan)
