"""Approximate nearest neighbours by search in robustly pruned graphs, one for each shard."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved
from .vectors import classes, matrix, unit, usable


class Graph:
    """Directed graph over unit vectors with at most ``degree`` edges from each."""

    def __init__(self, rows: np.ndarray, degree: int = 20, beam: int = 32, slack: float = 1.2, block: int = 512) -> None:
        self.exact, self.rows = rows, rows.astype(np.float32)
        drawn = np.random.default_rng(0)
        self.edges = drawn.integers(0, len(rows), (len(rows), degree))
        self.entries = drawn.permutation(len(rows))[:beam]
        order = drawn.permutation(len(rows))
        for some in (order[i : i + block] for i in range(0, len(order), block)):
            found = self.search(self.rows[some], min(beam, len(rows)))
            self.edges[some] = self.pruned(some, np.concatenate([found, self.edges[some]], axis=1), slack)
            self.link_back(some, slack)

    def pruned(self, points: np.ndarray, candidates: np.ndarray, slack: float) -> np.ndarray:
        """For each point the nearest candidate, again and again, without those that the chosen
        one is nearer to by ``slack``; free places repeat the first choice."""
        near = self.rows[candidates]
        between = np.sqrt(np.maximum(2 - 2 * near @ near.transpose(0, 2, 1), 0))
        gap = np.sqrt(np.maximum(2 - 2 * np.einsum("pcd,pd->pc", near, self.rows[points]), 0))
        gap[candidates == points[:, None]] = np.inf
        each, out = np.arange(len(points)), np.empty((len(points), self.edges.shape[1]), np.int64)
        for place in range(out.shape[1]):
            best = gap.argmin(axis=1)
            chosen = candidates[each, best]
            out[:, place] = np.where(np.isfinite(gap[each, best]), chosen, out[:, 0] if place else points)
            gap[(slack * between[each, best] <= gap) | (candidates == chosen[:, None])] = np.inf
        return out

    def link_back(self, points: np.ndarray, slack: float) -> None:
        """Edges the other way; a point with more than it may have is pruned again."""
        source, target = np.repeat(points, self.edges.shape[1]), self.edges[points].reshape(-1)
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        hit, first, count = np.unique(target, return_index=True, return_counts=True)
        places = np.minimum(np.arange(min(int(count.max()), self.edges.shape[1])), count[:, None] - 1) + first[:, None]
        self.edges[hit] = self.pruned(hit, np.concatenate([self.edges[hit], source[places]], axis=1), slack)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Beam search of all queries side by side: the ``beam`` nearest found, in any order."""
        count, entries = len(queries), self.entries[:beam]
        seen = np.zeros((count, len(self.rows)), bool)
        seen[:, entries] = True
        found, cosine = np.zeros((count, beam), np.int64), np.full((count, beam), -np.inf, np.float32)
        found[:, : len(entries)], cosine[:, : len(entries)] = entries, queries @ self.rows[entries].T
        done = ~np.isfinite(cosine)
        live = np.arange(count)
        while len(live):
            rows = live[:, None]
            at = np.where(done[live], -np.inf, cosine[live]).argmax(axis=1)
            done[live, at] = True
            near = np.sort(self.edges[found[live, at]], axis=1)
            fresh = ~seen[rows, near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[rows, near] = True
            value = np.where(fresh, (self.rows[near] @ queries[live][:, :, None])[:, :, 0], -np.inf)
            every = np.concatenate([cosine[live], value], axis=1)
            keep = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            cosine[live] = np.take_along_axis(every, keep, axis=1)
            found[live] = np.take_along_axis(np.concatenate([found[live], near], axis=1), keep, axis=1)
            done[live] = np.take_along_axis(np.concatenate([done[live], ~fresh], axis=1), keep, axis=1)
            live = live[~done[live].all(axis=1)]
        return found

    def nearest(self, queries: np.ndarray, count: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest found and their cosines in double precision."""
        found = np.sort(self.search(queries.astype(np.float32), min(beam, len(self.rows))), axis=1)
        cosine = np.einsum("qbd,qd->qb", self.exact[found], queries)
        cosine[:, 1:][found[:, 1:] == found[:, :-1]] = -np.inf
        order = np.argsort(-cosine, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(found, order, axis=1), np.take_along_axis(cosine, order, axis=1)


def _search(nearest: int, beam: int):
    """Builds a shard's graph from its first rows, then searches it for the queries after them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, graph, ids = None, [], None, None
        for batch in batches:
            shards, query = batch.column("shard").to_numpy(), batch.column("query_id")
            asked = np.array(query.is_valid())
            change = (shards[1:] != shards[:-1]) | (asked[1:] != asked[:-1])
            cuts = [0, *(np.flatnonzero(change) + 1), len(batch)]
            for i, j in zip(cuts[:-1], cuts[1:]):
                if i == j:
                    continue
                if shards[i] != shard:
                    shard, held, graph = shards[i], [], None
                if not asked[i]:
                    held.append(batch.slice(i, j - i))
                    continue
                if not held:
                    continue
                if graph is None:
                    ids = [x for part in held for x in part.column("ids").to_pylist()]
                    graph = Graph(np.concatenate([unit(matrix(part.column("embedding"))) for part in held]))
                for some in (batch.slice(k, min(256, j - k)) for k in range(i, j, 256)):
                    found, cosine = graph.nearest(unit(matrix(some.column("embedding"))), nearest + 1, beam)
                    # One place more than asked for, as the query itself may be among them.
                    rows = [(q, v, c) for q, f, s in zip(some.column("query_id").to_pylist(), found.tolist(), cosine.tolist()) for at, c in zip(f, s) if c > -2 for v in ids[at] if v != q]
                    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 5, shard: int = 2500, beam: int = 96) -> DataFrame:
    """For each query its ``nearest`` vectors by cosine in double precision, other than itself.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id; fewer rows
    if there are fewer vectors. ``queries`` are rows of ``vectors`` or like them. Vectors that are
    NULL, all zeros or hold NULL or non-finite parts, and rows without vec_id, take no part. Rows
    that repeat a vec_id with the same vector count once. Other columns are not read. All vectors
    have one length.

    Every vector is in the graph of one of the shards, which hold about ``shard`` different
    vectors each; every query searches all of them with ``beam`` open candidates.
    """
    known = saved(classes(vectors.dropDuplicates(["vec_id", "embedding"]), nearest + 1))
    shards = max(1, math.ceil(known.count() / shard))
    members = known.select(F.pmod(F.xxhash64("rep"), F.lit(shards)).cast("int").alias("shard"), F.lit(None).cast("long").alias("query_id"), "ids", "embedding")
    asked = queries.filter("vec_id IS NOT NULL").filter(usable()).dropDuplicates(["vec_id", "embedding"])
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("vec_id").alias("query_id"), F.lit(None).cast("array<long>").alias("ids"), F.col("embedding").cast("array<double>").alias("embedding"))
    ordered = members.unionByName(asked).repartition("shard").sortWithinPartitions("shard", F.asc_nulls_first("query_id"))
    found = ordered.mapInArrow(_search(nearest, beam), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
