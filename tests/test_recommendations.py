"""Best recommendations without all pairs, and home pages. All rows are made
up for the tests."""

from __future__ import annotations

import random

import pytest
from shelfrank.plans import recommendations


@pytest.fixture(scope="module")
def tables(spark):
    """One author wrote most of the best notes; one label is on half of all."""
    rng = random.Random(2)
    authors = [(n, 1 if rng.random() < 0.4 else rng.randrange(2, 40)) for n in range(600)]
    labels = [(n, rng.choice(["all", "all", *"abcdefgh"])) for n in range(620) for _ in range(rng.randrange(3))]
    scores = [(n, rng.choice([0.1, 0.5, float("-inf"), 1.0 + (a == 1)])) for n, a in authors if n % 11]
    return (spark.createDataFrame([*authors, authors[5]], "note_id long, user_id long"),
            spark.createDataFrame([*labels, (3, None)], "note_id long, label string"),
            spark.createDataFrame(scores, "note_id long, score double"))


def test_pages_of_a_day_are_replaced(spark, tmp_path, tables):
    notes, labels, _ = tables
    folder, out = str(tmp_path / "tables"), str(tmp_path / "pages")
    notes.selectExpr("*", "repeat('x', int(note_id + 1)) AS content", "'4' AS rating").write.parquet(f"{folder}/notes.parquet")
    labels.write.parquet(f"{folder}/note_labels.parquet")
    spark.createDataFrame([("1",), (" 2",)], "user_id string").write.parquet(f"{folder}/active_users.parquet")
    for day in ("2026-01-01", "2026-01-02", "2026-01-02"):
        found = recommendations.personal_home_pages(spark, folder, k=4, run_date=day, out_dir=out)
        assert found.count() == 8
    assert spark.read.parquet(out).groupBy("run_date").count().count() == 2
    assert spark.read.parquet(out).count() == 16
