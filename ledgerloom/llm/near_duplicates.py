"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks and grouping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .tables import saved
from .text_arrays import chunks, mix, shingle_sets, spans_of_rows, word_hashes

BANDS, ROWS = 28, 4
PARITY_BITS = 1024


def super_minhash(values: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """Signatures of the sets ``values[bounds[i]:bounds[i + 1]]``, one row each.

    Every element visits the slots in its own random order and offers step + random fraction
    to the slot it visits; a slot keeps the least offer. Offers only rise, so a set is done
    once all its slots hold less than the next step. Sets that agree on a share J of their
    elements agree on about a share J of their slots. An empty set keeps infinite slots.
    """
    signature = np.full((len(bounds) - 1, slots), np.inf)
    rows, order = spans_of_rows(bounds), None
    for step in range(slots):
        drawn = mix(values ^ np.uint64(step * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        at = step + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        slot = at if order is None else order[np.arange(len(rows)), at]
        np.minimum.at(signature.reshape(-1), rows * slots + slot, step + (drawn >> np.uint64(32)) / 2.0**32)
        open_rows = (signature.max(axis=1) >= step + 1)[rows]
        if not open_rows.any():
            break
        values, rows, at = values[open_rows], rows[open_rows], at[open_rows]
        order = np.tile(np.arange(slots, dtype=np.int16), (len(rows), 1)) if order is None else order[open_rows]
        order[np.arange(len(rows)), at] = order[:, step]
    return signature


def parities(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set a row of bits: whether it has an odd number of elements in each hash class.
    Two sets differ in at least as many elements as their rows differ in bits."""
    count = len(bounds) - 1
    classes = spans_of_rows(bounds) * PARITY_BITS + (mix(values) % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits((np.bincount(classes, minlength=count * PARITY_BITS) & 1).astype(np.uint8).reshape(count, PARITY_BITS), axis=1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in chunks(batch.column("text")):
            words, _, word_bounds = word_hashes(data, bounds)
            values, at = shingle_sets(words, word_bounds)
            marks = np.concatenate([[0], np.cumsum(mix(values))]), np.concatenate([[0], np.cumsum(mix(values ^ np.uint64(1 << 60)))])
            slots = super_minhash(values, at, BANDS * ROWS).view(np.uint64).reshape(-1, BANDS, ROWS)
            sketch = (mix(slots) >> np.uint64(56)).astype(np.uint8).tobytes()
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), slots.shape[:2])
            for k in range(ROWS):
                bands = mix(bands ^ slots[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, end - row),
                    pa.array(np.diff(at)),
                    *(pa.array((m[at[1:]] - m[at[:-1]]).view(np.int64)) for m in marks),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1).view(np.int64)), BANDS).cast(pa.list_(pa.int64())),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(BANDS * ROWS), end - row, [None, pa.py_buffer(sketch)]).cast(pa.binary()),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(PARITY_BITS // 8), end - row, [None, pa.py_buffer(parities(values, at).tobytes())]).cast(pa.binary()),
                ],
                ["doc_id", "n_shingles", "mark_a", "mark_b", "bands", "sketch", "parity"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in chunks(batch.column("text")):
            words, _, word_bounds = word_hashes(data, bounds)
            values, at = shingle_sets(words, word_bounds)
            sets = pa.Array.from_buffers(pa.large_binary(), end - row, [None, pa.py_buffer((at * 8).astype(np.int64)), pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), sets.cast(pa.binary())], ["doc_id", "shingles"])


def _alike(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("sa"), batch.column("sb")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def _likely(percent: int):
    """Pairs of a bucket's stragglers with its members that may overlap by ``percent``: enough
    signature slots are equal, and parities do not show that the sets differ in too many elements.
    Rows come sorted by cell, a cell's stragglers first. A pair that shares several buckets is
    given in the one of its first common band, and of two stragglers the smaller gives it."""
    least = (percent / 100 - 0.2) * BANDS * ROWS

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, known = None, []
        for batch in batches:
            cells = np.stack([batch.column(k).to_numpy() for k in ("bucket", "block", "salt")])
            reps, labels, late, outside, sizes = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("rep", "label", "late", "outside", "n_shingles"))
            parity = np.frombuffer(b"".join(batch.column("parity").to_pylist()), np.uint64).reshape(-1, PARITY_BITS // 64)
            bands = batch.column("bands").flatten().to_numpy().reshape(-1, BANDS)
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
            cuts = np.flatnonzero(np.concatenate([[True], (cells[:, 1:] != cells[:, :-1]).any(axis=0), [True]])) if len(reps) else [0]
            out_a, out_b = [], []
            for i, j in zip(cuts[:-1], cuts[1:]):
                if cell != (cell := tuple(cells[:, i])):
                    known = []
                split = i + int(np.count_nonzero(late[i:j]))
                known += [(reps[x], labels[x], sizes[x], sketches[x], parity[x], bands[x]) for x in range(i, split)]
                for rep, label, size, sketch, odd, own in known if split < j else ():
                    near = (np.count_nonzero(sketches[split:j] == sketch, axis=1) >= least) & (labels[split:j] != label)
                    near = split + np.flatnonzero(near & (~outside[split:j] | (reps[split:j] > rep)))
                    near = near[(100 + percent) * np.bitwise_count(parity[near] ^ odd).sum(axis=1, dtype=np.int64) <= (100 - percent) * (sizes[near] + size)]
                    out_b.append(reps[near[own[(bands[near] == own).argmax(axis=1)] == cell[0]]])
                    out_a.append(np.full(len(out_b[-1]), rep))
            if out_a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out_a)), pa.array(np.concatenate(out_b))], ["a", "b"])

    return compare


def near_duplicates(docs: DataFrame, percent: int = 75, hubs: int = 2, block: int = 2000) -> DataFrame:
    """Groups of documents whose sets of five-word shingles overlap by ``percent`` or more of
    their union, directly or through others.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group) and kept. NULL,
    empty and wordless texts have no shingles and are groups of their own, as are rows without
    doc_id (component_id NULL, kept). Rows that repeat a doc_id belong together. Other columns
    of ``docs`` are not read.

    Documents with equal sets are one class from the start. Classes that share a band of their
    signatures are candidates. First every class of a bucket is compared with ``hubs`` others,
    of which one shares most buckets with other classes, as the original of many edited copies
    does, and groups form. Stragglers, which are outside their bucket's largest group, then meet all
    its members in cells of ``block`` by ``block``, so no candidate pair of different groups is
    left out, and thousands of copies cost about one comparison each. Every link is confirmed
    on the full sets.
    """
    schema = "doc_id long, n_shingles long, mark_a long, mark_b long, bands array<long>, sketch binary, parity binary"
    described = saved(docs.select("doc_id", "text").mapInArrow(_describe, schema))
    filled = described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = [F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch", "parity")]
    classes = saved(filled.groupBy("mark_a", "mark_b").agg(F.min("doc_id").alias("rep"), *firsts))
    buckets = classes.select("rep", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("rep").alias("least"), F.max("rep").alias("most"), F.count("*").alias("mates")).filter("least < most")
    members = saved(buckets.join(shared.select("bucket", "mates"), "bucket"))
    wanted = saved(members.groupBy("rep").agg(F.first("n").alias("n"), F.sum("mates").alias("mates")))
    texts = docs.select("doc_id", "text").join(wanted.select(F.col("rep").alias("doc_id")), "doc_id")
    sets = saved(texts.mapInArrow(_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Of the pairs (a, b), those that overlap enough."""
        left, right = sets.toDF("a", "sa"), sets.toDF("b", "sb")
        return saved(pairs.distinct().join(left, "a").join(right, "b").mapInArrow(_alike(percent), "a long, b long"))

    def grouped(links: DataFrame) -> DataFrame:
        return wanted.select("rep").join(connected_components(links).toDF("rep", "label"), "rep", "left").withColumn("label", F.coalesce("label", "rep"))

    near_size = f"100 * least(na, n) >= {percent} * greatest(na, n)"
    orders = [F.struct(-F.col("mates"), "rep"), *(F.xxhash64("rep", F.lit(k)) for k in range(1, hubs))]
    chosen = [F.min_by(F.struct(F.col("rep").alias("a"), F.col("n").alias("na")), order) for order in orders]
    hub = members.drop("mates").join(wanted.select("rep", "mates"), "rep").groupBy("bucket").agg(F.array_distinct(F.array(*chosen)).alias("hubs")).select("bucket", F.inline("hubs"))
    links = confirmed(members.join(hub, "bucket").filter(f"a <> rep AND {near_size}").select(F.least("a", "rep").alias("a"), F.greatest("a", "rep").alias("b")))

    labelled = saved(members.select("bucket", "rep").join(grouped(links), "rep"))
    parts = labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("bucket").agg(F.sum("n").alias("all"), F.max(F.struct("n", "label")).alias("top")).filter("top.n < all")
    cells = sizes.select("bucket", F.col("top.label").alias("top"), F.ceil((F.col("all") - F.col("top.n")) / block).alias("blocks"), F.ceil(F.col("all") / block).alias("salts"))
    rest = labelled.join(cells, "bucket").join(classes.drop("mark_a", "mark_b"), "rep").withColumn("outside", F.col("label") != F.col("top"))
    place = lambda of: F.pmod(F.xxhash64("rep"), F.col(of)).alias(of[:-1])
    every = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1)).alias(of[:-1])
    shape = ["bucket", "block", "salt", "rep", "label", "outside", "n_shingles", "sketch", "parity", "bands"]
    late = rest.filter("outside").select("*", place("blocks"), every("salts")).select(*shape, F.lit(True).alias("late"))
    present = rest.select("*", place("salts"), every("blocks")).select(*shape, F.lit(False).alias("late"))
    order = ["bucket", "block", "salt"]
    ordered = late.unionByName(present).repartition(*order).sortWithinPartitions(*order, F.desc("late"))
    more = confirmed(ordered.mapInArrow(_likely(percent), "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))

    found = classes.select("mark_a", "mark_b", "rep").join(grouped(links.unionByName(more)), "rep", "left")
    found = found.select("mark_a", "mark_b", F.coalesce("label", "rep").alias("group"))
    return (
        described.join(found, ["mark_a", "mark_b"], "left")
        .select("doc_id", "n_shingles", F.expr("CASE WHEN n_shingles > 0 AND doc_id IS NOT NULL THEN group ELSE doc_id END").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
