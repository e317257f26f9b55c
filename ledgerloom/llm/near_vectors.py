"""Near-duplicate vectors found with a forest of random projection trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .tables import saved
from .vectors import classes, matrix, unit

STEPS = [k / 20 for k in range(1, 20)]
LEVELS = 40


def _projected(trees: int):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit(matrix(batch.column("embedding"))) if len(batch) else np.empty((0, 1))
            for tree in range(trees):
                axes = np.random.default_rng(tree).standard_normal((rows.shape[1], LEVELS))
                heights = rows @ (axes / np.linalg.norm(axes, axis=0))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(heights.astype(np.float32).reshape(-1)), LEVELS).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column("rep"), pa.array(np.full(len(batch), tree, np.int32)), pa.array(np.ones(len(batch), np.int64)), lists], ["rep", "tree", "node", "heights"])

    return project


def _joined(groups: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``groups``, each row's first member, after the links between rows ``x`` and ``y``."""
    groups = groups.copy()
    while len(x):
        a, b = groups[x], groups[y]
        np.minimum.at(groups, np.maximum(a, b), np.minimum(a, b))
        while (groups[groups] != groups).any():
            groups = groups[groups]
        apart = groups[x] != groups[y]
        x, y = x[apart], y[apart]
    return groups


def _linked(least: float):
    """Links within each cell of a leaf, as counts and as one link to the smallest member of the
    group that they form there, so groups stay whole.
    Rows come sorted by cell, its ``first`` rows before the others."""

    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        side = table["first"].to_numpy()
        reps, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        leaf = (table["tree"][0].as_py() << 48) + table["node"][0].as_py()
        same = table["row"][0].as_py() == table["col"][0].as_py()
        a, b = np.flatnonzero(side), np.flatnonzero(side if same else ~side)
        vectors = unit(matrix(table["embedding"].combine_chunks()))
        before = [{other for other in leaves if other < leaf} for leaves in table["leaves"].to_pylist()]
        links, groups = np.zeros(len(reps), np.int64), np.arange(len(reps))
        for some in (a[i : i + 256] for i in range(0, len(a), 256)):
            x, y = np.nonzero(vectors[some] @ vectors[b].T >= least)
            x, y = some[x], b[y]
            keep = reps[x] < reps[y] if same else reps[x] != reps[y]
            x, y = x[keep], y[keep]
            if len(x):
                new = np.fromiter((before[i].isdisjoint(before[j]) for i, j in zip(x.tolist(), y.tolist())), bool, len(x))
                x, y = x[new], y[new]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            groups = _joined(groups, x, y)
        top = reps.copy()
        np.minimum.at(top, groups, reps)
        top, found = top[groups], links > 0
        return pa.RecordBatch.from_arrays([pa.array(reps[found]), pa.array(links[found]), pa.array(top[found])], ["rep", "links", "top"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in ("tree", "node", "row", "col")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(batch)]
            for i, j in zip(cuts[:-1], cuts[1:]):
                if i < j:
                    if held and tuple(keys[:, i]) != key:
                        yield settle(held)
                        held = []
                    key = tuple(keys[:, i])
                    held.append(batch.slice(i, j - i))
        if held:
            yield settle(held)

    return link


def near_vectors(vectors: DataFrame, least: float = 0.9, trees: int = 6, leaf: int = 1000, margin: float = 0.02) -> DataFrame:
    """Groups of vectors linked by a cosine of ``least`` or more, in double precision.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id of
    the group) and kept. Vectors that are NULL, all zeros or hold NULL or non-finite parts, and
    rows without vec_id, link with nothing. Rows that repeat a vec_id count one by one. Other
    columns are not read. All vectors have one length.

    Equal vectors are one class. Each tree halves its nodes by random directions until about
    ``leaf`` classes are left; those within ``margin`` of a cut go to both sides. A cut is made
    where vectors lie thinly, and not at all through a dense bunch, so bunches stay together;
    leaves that stay larger are compared in cells of ``leaf`` by ``leaf``. A pair counts in the
    first leaf that it shares.
    """
    known = saved(classes(vectors))
    number = known.count()
    depth = max(0, min(LEVELS, math.ceil(math.log(max(number, 1) / leaf) / math.log(1.7)))) if number > leaf else 0
    placed = saved(known.select("rep", "embedding").mapInArrow(_projected(trees), "rep long, tree int, node long, heights array<float>"))
    for level in range(depth):
        height = F.col("heights")[level]
        nodes = placed.groupBy("tree", "node").agg(F.percentile_approx(height, STEPS, 1000).alias("at"), F.count("*").alias("n")).filter(F.col("n") > leaf)
        # The widest gap between neighbouring twentieths in the middle; its width tells how many lie near.
        gaps = F.array(*(F.struct((F.col("at")[k + 1] - F.col("at")[k - 1]).alias("wide"), F.col("at")[k].alias("cut")) for k in range(5, 14)))
        cuts = nodes.select("tree", "node", F.array_max(gaps).alias("gap")).filter(F.col("gap.wide") > margin).select("tree", "node", F.col("gap.cut").alias("cut"))
        sides = F.when(F.col("cut").isNull(), F.array(F.col("node") * 2)).otherwise(
            F.array_compact(F.array(F.when(height <= F.col("cut") + margin, F.col("node") * 2), F.when(height > F.col("cut") - margin, F.col("node") * 2 + 1)))
        )
        placed = saved(placed.join(cuts, ["tree", "node"], "left").select("rep", "tree", F.explode(sides).alias("node"), "heights"))
    placed = placed.select("rep", "tree", "node")
    leaves = placed.groupBy("rep").agg(F.collect_list(F.shiftleft(F.col("tree").cast("long"), 48) + F.col("node")).alias("leaves"))
    blocks = placed.groupBy("tree", "node").agg(F.ceil(F.count("*") / (2 * leaf)).alias("blocks")).join(placed, ["tree", "node"])
    own = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    # A member is in the first rows of the cells to its right, and in the others of those to its left.
    pairs = F.transform(others, lambda k: F.struct(F.least(k, own).alias("row"), F.greatest(k, own).alias("col"), (k >= own).alias("first")))
    key = ["tree", "node", "row", "col"]
    members = blocks.select("rep", "tree", "node", F.inline(pairs)).join(known, "rep").join(leaves, "rep").repartition(*key).sortWithinPartitions(*key, F.desc("first"))
    found = saved(members.mapInArrow(_linked(least), "rep long, links long, top long"))
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("top").alias("b"))).toDF("rep", "group")
    counted = known.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left").join(groups, "rep", "left")
    counted = counted.select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("group", "rep").alias("group"))
    rows = vectors.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("embedding").cast("array<double>")).alias("embedding"))
    return rows.join(counted, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("group", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
