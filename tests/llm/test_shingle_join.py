"""Joining documents by their shingles, against a comparison of all pairs.
All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from shelfrank.llm.shingle_join import join_similar

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(rows: list[tuple], percent: int) -> dict:
    """Every pair compared word by word."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parts = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and parts[a] != parts[b]:
                parts = [parts[a] if p == parts[b] else p for p in parts]
    lowest = {p: min(rows[i][0] for i in range(len(rows)) if parts[i] == p) for p in set(parts)}
    return {row[0]: (len(sets[i]), lowest[parts[i]]) for i, row in enumerate(rows)}


def corpus() -> list[tuple]:
    rng = random.Random(3)
    word = lambda: rng.choice("lorem ipsum dolor Sit amet ÀÉ ça".split()) + str(rng.randrange(400))
    shared = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "one", "One", "one two three four", "one two three four five", "a b c d"]
    for size in (8, 30, 150, 700):
        base = [word() for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, size // 40, size // 25, size // 12):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
        # A common passage that fills most of a text, with its own rest.
        texts += [" ".join(shared + [word() for _ in range(rng.randrange(4, 40))]) for _ in range(12)]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


def test_components_equal_a_comparison_of_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, root string")
    for percent in (80, 60):
        found = {r[0]: (r[1], r[2]) for r in join_similar(docs, percent).collect()}
        assert found == components(rows, percent)


def test_a_large_group_with_tight_groups_inside(spark):
    rng = random.Random(5)
    frame = [f"f{i}" for i in range(120)]
    rows = []
    for group in range(12):
        own = [f"g{group}w{i}" for i in range(40)]
        for _ in range(8):
            copy = frame + own
            copy[rng.randrange(len(copy))] = f"n{rng.random()}"
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in join_similar(docs).collect()} == components(rows, 80)


def test_repeated_rows_and_empty_tables(spark):
    kind = "doc_id long, text string"
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (2, "A b c d e f"), (None, None), (9, None)]
    found = join_similar(spark.createDataFrame(rows, kind)).collect()
    assert sorted(map(tuple, found), key=str) == [(2, 2, 2), (5, 2, 2), (5, 2, 2), (9, 0, 9), (None, 0, None)]
    assert join_similar(spark.createDataFrame([], kind)).collect() == []
