"""Removal of passages that repeat across documents, by ranks of byte strings.

A suffix array over every byte would sort more rows than the corpus has bytes. Here only
positions that the text itself picks are ranked at first, by the 16 bytes from there; as
equal strings pick equal positions, a string whose position is unique at 16 bytes is unique.
The others double: of a repeated string, 17 more bytes to the left or to the right repeat
too. Those that do grow to full length: first all strings that pick the position as one, and
where that is not found elsewhere, each string alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved
from .text_arrays import _BYTE, _POWERS, chunks, mix, window_hashes

WIDTH, SEED = 50, 16
CHUNK = 1 << 19
HALF = (WIDTH - SEED + 1) // 2
ARRAYS = ("ranks", "wholes", "lefts", "rights", "docs", "starts", "sizes", "states")
RANKED = "part int, ranks array<int>, wholes array<int>, lefts array<byte>, rights array<byte>, docs array<long>, starts array<int>, sizes array<byte>, states array<byte>"
SPANS = "doc_id long, start int, end int, open boolean"
ALONE, SHARED, COVERED = 0, 1, 2  # not yet met elsewhere; met in another document; in an earlier one as a whole


def picked(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive strings of WIDTH bytes that pick the same position: first start,
    last start, position. A string picks its SEED bytes of least hash, the leftmost of equals."""
    span = WIDTH - SEED + 1
    seeds = window_hashes(data, SEED)
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    least = (seeds >> bits << bits) | np.arange(len(seeds), dtype=np.uint64)
    reach = 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    rows = np.searchsorted(bounds, np.arange(len(place)), "right") - 1 if len(bounds) > 2 else np.zeros(len(place), np.int64)
    inside = np.arange(len(place)) + WIDTH <= bounds[rows + 1]
    change = np.ones(len(place) + 1, bool)
    change[1:-1] = (place[1:] != place[:-1]) | (rows[1:] != rows[:-1]) | (inside[1:] != inside[:-1])
    cuts = np.flatnonzero(change)
    first, last = cuts[:-1], cuts[1:] - 1
    keep = inside[first]
    return first[keep], last[keep], place[first[keep]]


def several(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each key is found in more than one document."""
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    met = np.minimum.reduceat(docs[order], heads) != np.maximum.reduceat(docs[order], heads)
    out = np.empty(len(keys), bool)
    out[order] = np.repeat(met, np.diff(np.append(heads, len(keys))))
    return out


def judged(ranks: np.ndarray, wholes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, docs: np.ndarray, states: np.ndarray) -> np.ndarray:
    """New states: COVERED if an earlier document has the same rank and whole, else SHARED if
    the rank with its left or its right side is in several of those left."""
    states = states.copy()
    if not len(ranks):
        return states
    keys = ranks.astype(np.uint64) << np.uint64(32) | wholes.astype(np.uint64)
    order = np.lexsort((docs, keys))
    fresh = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    earliest = docs[order][np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    states[order[docs[order] > earliest]] = COVERED
    left = np.flatnonzero(states != COVERED)
    rank = ranks[left].astype(np.uint64) << np.uint64(8)
    met = several(rank | lefts[left], docs[left]) | several(rank | rights[left], docs[left])
    states[left[met]] = SHARED
    return states


def _packed(parts: int, ranks, wholes, lefts, rights, docs, starts, sizes) -> pa.RecordBatch | None:
    """One row for each range of ranks. What the chunk itself settles goes along as it is: of
    strings that many documents have, each chunk asks for the earliest alone."""
    if not len(ranks):
        return None
    part = ((ranks >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    ranks, wholes, lefts, rights = ranks.astype(np.uint32), wholes.astype(np.uint32), lefts.astype(np.uint8), rights.astype(np.uint8)
    states = judged(ranks, wholes, lefts, rights, docs, np.zeros(len(ranks), np.int8))
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1)).astype(np.int32)
    full = np.flatnonzero(np.diff(cuts))
    at = pa.array(np.append(cuts[full], cuts[-1]))
    columns = (ranks.view(np.int32), wholes.view(np.int32), lefts.view(np.int8), rights.view(np.int8), docs, starts.astype(np.int32), sizes.astype(np.int8), states)
    return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *(pa.ListArray.from_arrays(at, pa.array(x[order])) for x in columns)], ["part", *ARRAYS])


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are unpacked at a time."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))


def _squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, for the way to their spans."""
    for batch in _slices(batches):
        texts = [text.as_buffer() if text.is_valid else pa.py_buffer(b"") for text in batch.column("text")]
        packed = pa.array([pa.compress(text, "zstd", asbytes=True) for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([text.size for text in texts]), packed], ["doc_id", "size", "packed"])


def _texts(batch: pa.RecordBatch) -> pa.Array:
    return pa.array([pa.decompress(x.as_buffer(), size, "zstd", asbytes=True) for x, size in zip(batch.column("packed"), batch.column("size").to_pylist())], pa.large_binary())


def _ranked(parts: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, end, data, bounds in chunks(batch.column("text"), CHUNK):
                if len(data) < WIDTH:
                    continue
                first, last, place = picked(data, bounds)
                total = np.zeros(len(data) + 1, np.uint64)
                np.cumsum(_BYTE[data] * _POWERS.up[: len(data)], out=total[1:])
                whole = mix((total[last + WIDTH] - total[first]) * _POWERS.down[first] + ((place - first) * 64 + last - first).astype(np.uint64))
                rows = np.searchsorted(bounds, first, "right") - 1
                double = window_hashes(data, SEED + HALF) if len(data) >= SEED + HALF else np.zeros(1, np.uint64)
                sides = (double[np.clip(at, 0, len(double) - 1)] & np.uint64(255) for at in (place - HALF, place))
                out = _packed(parts, window_hashes(data, SEED)[place], whole >> np.uint64(32), *sides, ids[row:end][rows], first - bounds[rows], last - first)
                if out is not None:
                    yield out

    return rank


def _grown(parts: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids, runs = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("runs")
            for row, end, data, bounds in chunks(_texts(batch), CHUNK):
                mine = runs.slice(row, end - row)
                counts = mine.value_lengths().to_numpy(zero_copy_only=False)
                flat = mine.flatten()
                rows = np.repeat(np.arange(end - row), counts)
                first, size = flat.field("start").to_numpy(), flat.field("end").to_numpy() - WIDTH - flat.field("start").to_numpy() + 1
                each = np.repeat(np.arange(len(size)), size)
                starts = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size)
                rows = rows[each]
                ranks = window_hashes(data, WIDTH)[bounds[rows] + starts] if len(rows) else np.empty(0, np.uint64)
                zero = np.zeros(len(ranks), np.int32)
                out = _packed(parts, ranks, ranks >> np.uint64(32), zero, zero, ids[row:end][rows], starts, zero)
                if out is not None:
                    yield out

    return rank


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judges each range of ranks as a whole; rows come sorted by range."""

    def judge(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        ranks, wholes, lefts, rights, docs, starts, sizes, states = (np.concatenate([r.column(k).flatten().to_numpy() for r in rows]) for k in ARRAYS)
        new, asked = states.copy(), states != COVERED
        sides = (x[asked].view(np.uint8) for x in (lefts, rights))
        new[asked] = judged(ranks[asked].view(np.uint32), wholes[asked].view(np.uint32), *sides, docs[asked], states[asked])
        keep = new != ALONE
        docs, starts, ends, new = docs[keep], starts[keep], (starts + sizes.astype(np.int32) + WIDTH)[keep], new[keep]
        order = np.lexsort((starts, new, docs))
        docs, starts, ends, new = docs[order], starts[order], ends[order], new[order]
        return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(starts), pa.array(ends), pa.array(new == SHARED)], ["doc_id", "start", "end", "open"])

    part, held = None, []
    for batch in batches:
        parts = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
        for i, j in zip(cuts[:-1], cuts[1:]):
            if i == j:
                continue
            if held and parts[i] != part:
                yield judge(held)
                held = []
            part = parts[i]
            held.append(batch.slice(i, j - i))
    if held:
        yield judge(held)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        kept, spans = [], []
        for text, runs in zip(_texts(batch), batch.column("runs")):
            raw = text.as_py()
            merged: list[list[int]] = []
            if runs.is_valid:
                flat = runs.values
                start, end = flat.field("start").to_numpy(), flat.field("end").to_numpy()
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
                merged = np.column_stack([start[new], reach[np.append(new[1:], len(start)) - 1]]).tolist()
            edges = [0, *(x for span in merged for x in span), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])


def without_repeats(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Each text as UTF-8 bytes without those that a 50-byte string covers which also starts in
    a document with a smaller doc_id.

    Returns doc_id, removed (maximal runs of removed bytes: start, end) and kept (the other
    bytes). NULL is an empty text. Rows that repeat a doc_id are taken as copies of one
    document; texts without doc_id stay whole and count for nobody. Other columns of ``docs``
    are not read. ``parts`` is the number of ranges that the ranks are dealt into, eight for
    each shuffle partition by default; each is judged in memory as a whole.
    """
    spark = docs.sparkSession
    parts = parts or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text")
    packed = texts.mapInArrow(_squeezed, "doc_id long, size long, packed binary")

    def judge(ranks: DataFrame) -> DataFrame:
        return saved(ranks.repartition("part").sortWithinPartitions("part").mapInArrow(_settled, SPANS))

    def by_document(spans: DataFrame) -> DataFrame:
        return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    runs = judge(texts.filter("doc_id IS NOT NULL").mapInArrow(_ranked(parts), RANKED))
    open_runs = by_document(runs.filter("open").distinct())
    strings = judge(packed.join(open_runs, "doc_id").mapInArrow(_grown(parts), RANKED))
    covered = by_document(runs.filter("NOT open").unionByName(strings.filter("NOT open")))
    return packed.join(covered, "doc_id", "left").mapInArrow(_cut, "doc_id long, removed array<struct<start int, end int>>, kept binary")
