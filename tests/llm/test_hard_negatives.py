"""Hard negatives, against scores of all pairs. All vectors are made up for
the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.hard_negatives import Planes, encode, mine

KIND = "vec_id long, embedding array<float>, label int, score string"


def expected(rows: list[tuple], every: int) -> list[tuple]:
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    vectors = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64)
    found = []
    for a in np.flatnonzero(ids % every == 0):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(fits[:5])]
    return sorted(tuple(int(x) for x in r) for r in found)


def vectors(n: int, dimensions: int, near: float) -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, dimensions))
    points = centres[rng.integers(6, size=n)] * near + rng.standard_normal((n, dimensions))
    points[n // 2:n // 2 + 20] = points[0]
    return [(i, [float(x) for x in p / 8], int(rng.integers(4)), "x") for i, p in enumerate(points.astype(np.float32))]


@pytest.mark.parametrize("dimensions,near,block", [(64, 1.0, 20_000), (70, 2.0, 20), (3, 0.0, 20_000)])
def test_negatives_equal_scores_of_all_pairs(spark, dimensions, near, block):
    rows = vectors(600, dimensions, near)
    odd = [(7000, None, 1, ""), (7010, [0.1] * dimensions, None, ""), (7020, [float("nan")] * dimensions, 1, ""),
           (7030, [None] * dimensions, 1, ""), (7040, [float("inf")] * dimensions, 1, ""), (7050, [0.5], 1, ""), (7060, [], 2, "")]
    table = spark.createDataFrame([*rows, *odd, rows[3], rows[10]], KIND).repartition(5)
    found = mine(table, F.col("vec_id") % 10 == 0, block_anchors=block)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 10)


def test_intervals_hold_every_product(spark):
    for dimensions in (5, 64, 130):
        rng = np.random.default_rng(dimensions)
        rows, anchors = rng.normal(size=(300, dimensions)), rng.normal(size=(40, dimensions)) * 9
        rows[0], anchors[0] = 0, 0
        rows[1] = anchors[1]
        low, high = Planes(anchors).intervals(encode(rows), slice(0, 40))
        product = anchors @ rows.T
        assert (low <= product + 1e-9).all() and (product <= high + 1e-9).all()


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame(vectors(30, 8, 1.0), KIND)
    assert mine(table, F.col("vec_id") < 0).collect() == []
    assert mine(table.limit(0), F.col("vec_id") >= 0).collect() == []
