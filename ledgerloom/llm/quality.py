"""Quality scores by the votes of labelled documents that lie close in a latent space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import chunks, mix, word_hashes

TERMS, DIMENSIONS, NEIGHBOURS = 1024, 48, 25

# Letters, digits and bytes of longer signs are one class each; every other sign is its own.
_CLASS = np.arange(256, dtype=np.uint64)
_CLASS[ord("a") : ord("z") + 1] = 1
_CLASS[ord("A") : ord("Z") + 1] = 2
_CLASS[ord("0") : ord("9") + 1] = 3
_CLASS[128:] = 1


def terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Counts of hashed terms for runs of texts, as shares of each text's length.

    Terms are the kinds of three signs in a row, which tell prose from tables, shouting and
    symbol noise, and words that occur again after one to four words, which tell repetition.
    """
    for row, end, data, bounds in chunks(column):
        count = end - row
        rows = np.repeat(np.arange(count), np.diff(bounds))
        kind = _CLASS[data]
        triple = (mix(kind[:-2] << np.uint64(16) | kind[1:-1] << np.uint64(8) | kind[2:]) % np.uint64(TERMS - 8)).astype(np.int64) + 8 if len(data) > 2 else np.empty(0, np.int64)
        inside = rows[:-2] == rows[2:]
        out = np.bincount((rows[:-2] * TERMS + triple)[inside] if len(data) > 2 else [], minlength=count * TERMS).reshape(count, TERMS).astype(np.float32)
        words, _, at = word_hashes(data, bounds)
        owner = np.repeat(np.arange(count), np.diff(at))
        for gap in range(1, 5):
            again = owner[gap:][(words[gap:] == words[:-gap]) & (owner[gap:] == owner[:-gap])]
            out[:, gap] = np.bincount(again, minlength=count) * 6.0
        yield row, end, np.sqrt(out / np.maximum(np.diff(bounds), 1).astype(np.float32)[:, None])


class Votes:
    """Labelled documents as unit vectors of a latent space, and their labels."""

    def __init__(self, weights: np.ndarray, known: np.ndarray, labels: np.ndarray) -> None:
        self.weights = weights.astype(np.float32)
        weighted = known * self.weights
        _, vectors = np.linalg.eigh(weighted.T @ weighted)
        self.axes = np.ascontiguousarray(vectors[:, ::-1][:, :DIMENSIONS], np.float32)
        self.known, self.labels = self.latent(known), labels.astype(np.float32)

    def latent(self, found: np.ndarray) -> np.ndarray:
        out = (found * self.weights) @ self.axes
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)

    def score(self, found: np.ndarray, block: int = 512) -> np.ndarray:
        """Share of label 1 among the nearest, each weighing as its angle is small."""
        out, k = [], min(NEIGHBOURS, len(self.labels))
        for some in (found[i : i + block] for i in range(0, len(found), block)):
            cosine = self.latent(some) @ self.known.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = 1 / (1.02 - np.clip(np.take_along_axis(cosine, near, axis=1), -1, 1)) ** 2
            out.append((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1))
        return np.clip(np.concatenate(out), 0, 1).astype(np.float64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, count = np.zeros(TERMS, np.int64), 0
    for batch in batches:
        for row, end, found in terms(batch.column("text")):
            total += (found > 0).sum(axis=0)
            count += end - row
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(np.append(total, count))], ["term", "n"])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, found in terms(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary()), batch.column("label").slice(row, end - row)], ["terms", "label"])


def learn_quality(docs: DataFrame, labelled: DataFrame, most: int = 8000) -> Votes | None:
    """Votes of ``labelled`` (doc_id, label: 1 good, 0 bad), or None without any label.

    Up to ``most`` of its rows, chosen by a hash of doc_id, are kept as vectors of a latent
    space: terms weighted by their rarity in all documents, reduced to the main axes. Rows with
    NULL label or doc_id teach nothing.
    """
    chosen = labelled.filter("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).mapInArrow(_vectors, "terms binary, label int").toPandas()
    if sample.empty:
        return None
    counts = texts.mapInArrow(_document_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas().sort_values("term")["n"].to_numpy()
    known = np.frombuffer(b"".join(sample["terms"]), np.float32).reshape(-1, TERMS)
    return Votes(np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 1, known, sample["label"].to_numpy())


def _scores(votes: Votes | None, column: pa.Array) -> np.ndarray:
    return np.concatenate([np.empty(0), *(votes.score(found) for _, _, found in terms(column))]) if votes else np.full(len(column), 0.5)


def score_quality(docs: DataFrame, votes: Votes | None) -> DataFrame:
    """doc_id and score, from 0 to 1: the likelier label 1 is for its whole text.

    Each document is compared with all vectors of ``votes``. NULL is an empty text, which has a
    score like any other; without votes every score is 0.5. Each row is scored by itself,
    repeated or not; other columns are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(votes, batch.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def of_quality(docs: DataFrame, votes: Votes | None, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(votes, batch.column(batch.schema.get_field_index("text"))) >= least))

    return docs.mapInArrow(keep, docs.schema)
