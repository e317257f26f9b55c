"""Hard negatives: vectors of other labels that come close to an anchor, but not as close as its
positives, by exact integer products."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.core import join_small
from .tables import saved
from .vectors import matrix

LEAST = np.iinfo(np.int64).min
LEAF = 16  # inner width from which products are made directly


def strassen(left: np.ndarray, right: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Product of two int64 matrices by seven products of quarters instead of eight.

    Odd sides get a row or column of zeros. Sums run modulo 2**64, so a result that fits in 64
    bits is exact whatever the sums on the way are.
    """
    rows, inner, columns = left.shape[0], left.shape[1], right.shape[1]
    if min(rows, inner, columns) <= leaf:
        return left @ right
    left = np.pad(left, ((0, rows % 2), (0, inner % 2)))
    right = np.pad(right, ((0, inner % 2), (0, columns % 2)))
    i, k, j = left.shape[0] // 2, left.shape[1] // 2, right.shape[1] // 2
    a, b, c, d = left[:i, :k], left[:i, k:], left[i:, :k], left[i:, k:]
    e, f, g, h = right[:k, :j], right[:k, j:], right[k:, :j], right[k:, j:]
    out = np.empty((2 * i, 2 * j), np.int64)
    both, low, high = strassen(a + d, e + h, leaf), strassen(d, g - e, leaf), strassen(a, f - h, leaf)
    lower, upper = strassen(c + d, e, leaf), strassen(a + b, h, leaf)
    out[:i, :j] = both + low - upper + strassen(b - d, g + h, leaf)
    out[:i, j:] = high + upper
    out[i:, :j] = low + lower
    out[i:, j:] = both - lower + high + strassen(c - a, e + f, leaf)
    return out[:rows, :columns]


def percent(values: np.ndarray, share: int) -> np.ndarray:
    """floor(``values`` * ``share`` / 100) without large products on the way."""
    return values // 100 * share + values % 100 * share // 100


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A heap for each row: row, column and score of its ``count`` largest allowed scores, the
    largest first and of equal ones the first."""
    open_scores = np.where(allowed, scores, LEAST)
    rows, found = np.arange(len(scores)), []
    for _ in range(min(count, scores.shape[1])):
        at = open_scores.argmax(axis=1)
        value = open_scores[rows, at]
        hit = value > LEAST
        found.append((rows[hit], at[hit], value[hit]))
        open_scores[rows, at] = LEAST
        if not hit.any():
            break
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _tiles(anchors: DataFrame, others: DataFrame, tile: int, keys: list[str], work: Callable, schema: str) -> DataFrame:
    """``work`` on every pair of an anchor tile and a tile of ``others`` with equal ``keys``.

    Rows are dealt to tiles of about ``tile`` rows by a hash of their id, within their keys, and
    each is sent to all tiles of the other side, so a task holds two tiles at a time."""
    tiles = F.greatest(F.ceil(F.count("*") / tile), F.lit(1))
    if keys:
        known = anchors.groupBy(*keys).agg(tiles.alias("anchor_tiles")).join(others.groupBy(*keys).agg(tiles.alias("other_tiles")), keys)
        anchors, others = join_small(anchors, known, keys), join_small(others, known, keys)
    else:
        numbers = {"anchor_tiles": F.lit(anchors.agg(tiles).first()[0]), "other_tiles": F.lit(others.agg(tiles).first()[0])}
        anchors, others = anchors.withColumns(numbers), others.withColumns(numbers)
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = anchors.select("*", own("anchor_tiles").alias("i"), every("other_tiles").alias("j"))
    right = others.select(*(F.col(c).alias(c) for c in others.columns), every("anchor_tiles").alias("i"), own("other_tiles").alias("j"))
    return left.groupBy(*keys, "i", "j").cogroup(right.groupBy(*keys, "i", "j")).applyInArrow(work, schema)


def _first(rows: DataFrame, per: list[str], vec_id: str, count: int) -> DataFrame:
    """The heaps of all tiles merged: the ``count`` best rows of each group, numbered."""
    place = F.row_number().over(Window.partitionBy(*per).orderBy(F.desc("score"), vec_id))
    return rows.withColumn("rank", place).filter(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    share: tuple[int, int] = (50, 95),
    scale: int = 256,
    tile: int = 2048,
) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the vectors of other
    labels that score from ``share[0]`` to ``share[1]`` percent of that positive.

    Parts x of a vector count as floor(``scale`` * x), and a score is the inner product, exact
    as long as it fits in 64 bits. Higher scores come first, ties by smaller vec_id. ``anchors``
    is the condition on ``vectors`` that makes a row an anchor.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score;
    fewer rows than asked for where there are fewer. Rows whose vec_id, label or vector is NULL,
    or whose vector holds NULL or non-finite parts or is empty, take no part. Of rows that share a vec_id the
    one with the least label and vector counts. Other columns are not read. All vectors have one length.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    rows = rows.select("vec_id", F.struct("label", whole.alias("embedding"), F.coalesce(anchors, F.lit(False)).alias("asks")).alias("row"))
    rows = saved(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    asking = rows.filter("asks").drop("asks")
    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        """Best vectors of the anchors' own label in one tile."""
        left, right, scores = _products(left, right)
        at, column, score = best(scores, left["vec_id"][:, None] != right["vec_id"], positives)
        return pa.table({"anchor_id": left["vec_id"][at], "positive_id": right["vec_id"][column], "score": score})

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        """Best vectors of other labels in one tile, for each positive of the anchors."""
        lists = left.column("positives").combine_chunks() if left.num_rows else None
        left, right, scores = _products(left, right)
        found = []
        for place in range(positives if lists is not None else 0):
            has = np.flatnonzero(lists.value_lengths().to_numpy() > place)
            chosen = lists.flatten().take(pa.array(lists.offsets.to_numpy()[has] - lists.offsets[0].as_py() + place))
            positive, limit = (chosen.field(k).to_numpy() for k in ("positive_id", "score"))
            part = scores[has]
            within = (part >= -percent(-limit, share[0])[:, None]) & (part <= percent(limit, share[1])[:, None])
            allowed = within & (left["label"][has][:, None] != right["label"])
            at, column, score = best(part, allowed, negatives)
            found.append((left["vec_id"][has][at], positive[at], limit[at], right["vec_id"][column], score))
        columns = [np.concatenate(part) for part in zip(*found)] if found else [np.empty(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "score"), columns)))

    near = _tiles(asking, rows.drop("asks"), tile, ["label"], same_label, "anchor_id long, positive_id long, score long")
    near = _first(near, ["anchor_id"], "positive_id", positives).groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    asking = saved(asking.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    far = _tiles(asking, rows.drop("asks"), tile, [], other_labels, "anchor_id long, positive_id long, positive_score long, negative_id long, score long")
    far = _first(far, ["anchor_id", "positive_id"], "negative_id", negatives)
    return far.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))


def _products(left: pa.Table, right: pa.Table) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray], np.ndarray]:
    """Ids and labels of both tiles, the right one in order of ids, and all scores between them."""
    right = right.sort_by("vec_id") if right.num_rows else right
    named = [{k: t.column(k).to_numpy() for k in ("vec_id", "label")} for t in (left, right)]
    if not (left.num_rows and right.num_rows):
        return *named, np.zeros((left.num_rows, right.num_rows), np.int64)
    a, b = (matrix(t.column("embedding").combine_chunks()).astype(np.int64) for t in (left, right))
    return *named, strassen(a, np.ascontiguousarray(b.T))
