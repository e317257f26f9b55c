"""Hard negatives on made-up vectors against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.hard_negatives import hard_negatives, percent, strassen


def by_hand(rows, every=5):
    """All anchors' positives and negatives by sorting every row's scores."""
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in usable.items() if i != anchor)
        for score, positive in [(s, i) for s, i in scored if usable[i][0] == label][:5]:
            window = [(s, i) for s, i in scored if usable[i][0] != label and -50 * score <= -100 * s <= -95 * score][:3]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(window, 1)]
    return sorted(found)


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 33, 57), (65, 64, 20), (3, 100, 3)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(0)
    rows, inner, columns = shape
    left, right = rng.integers(-(1 << 28), 1 << 28, (rows, inner)), rng.integers(-(1 << 28), 1 << 28, (inner, columns))
    assert (strassen(left, right, leaf=3) == left @ right).all()


def test_percent_of_large_scores():
    values = [0, 1, -1, 99, -99, 101, (1 << 62) + 7, -(1 << 62) - 7]
    assert [percent(np.array([v]), 95)[0] for v in values] == [v * 95 // 100 for v in values]


@pytest.mark.parametrize("tile", [7, 2048])
def test_equal_to_search_over_all_pairs(spark, tile):
    """Ties, repeated vectors, a label with most rows, and rows that take no part."""
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 4, 6) / 4], int(rng.choice([1, 1, 1, 2, 3]))) for i in range(150)]
    rows += [(150, rows[0][1], 1), (155, rows[0][1], 2), (160, None, 1), (165, [float("nan")] * 6, 1), (170, [None] + [1.0] * 5, 1), (175, [1.0] * 6, None), (180, [], 1), (185, [0.0] * 6, 2), (190, [1.0] * 6, 9)]
    table = spark.createDataFrame([(i, v, label, 0.5, i) for i, v, label in rows], "vec_id long, embedding array<double>, label int, score double, anchor_id long")
    found = hard_negatives(table.unionByName(table.limit(20)), F.col("vec_id") % 5 == 0, tile=tile)
    assert sorted(tuple(row) for row in found.collect()) == by_hand(rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 1), (None, [1.0, 0.0], 1)], "vec_id long, embedding array<float>, label int")
    for rows, anchors in ((table.limit(0), F.lit(True)), (table, F.lit(False)), (table, F.lit(True))):
        assert hard_negatives(rows, anchors).count() == 0
