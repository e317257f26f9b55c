"""Toxicity scores learned from confirmed toxic documents and unlabelled text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved
from .text_arrays import chunks, spans_of_rows, word_hashes

LEAST_EVIDENCE = 10  # log-likelihood that a word's surplus in toxic examples is no chance


class Marks:
    """Which of ``width`` words each text has: a matrix of zeros and ones, with a last column of
    ones, of which only the places of the ones are held."""

    def __init__(self, lists: Sequence[Sequence[int]], width: int):
        self.texts = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        self.words = np.concatenate([np.empty(0, np.int64), *(np.asarray(x, np.int64) for x in lists)])
        self.count, self.width = len(lists), width

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, weights[self.words], self.count) + weights[-1]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each column, the ``values`` of the texts that have it, added up."""
        return np.append(np.bincount(self.words, values[self.texts], self.width), values.sum())


def fit(toxic: Marks, unlabelled: Marks, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights, the constant last, of a linear classifier by the non-negative risk.

    A share ``prior`` of the unlabelled rows is toxic too, so what toxic rows would lose as
    clean ones is taken off the unlabelled rows' loss. Where that leaves less than nothing, the
    classifier has fitted single rows, and the step goes back up.
    """
    weights = np.zeros(toxic.width + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, u = toxic @ weights, unlabelled @ weights
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        clean = unlabelled.sums(sigmoid(u)) / len(u) - prior * toxic.sums(sigmoid(p)) / len(p)
        slope = -clean if clean_risk < 0 else clean - prior * toxic.sums(sigmoid(-p)) / len(p)
        slope = slope + decay * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


def scale(values: np.ndarray, labels: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and constant that turn classifier values into odds of label 1 (Platt scaling)."""
    ones, zeros = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    inputs, found = np.column_stack([values, np.ones(len(values))]), np.array([1.0, 0.0])
    loss = lambda w: (np.logaddexp(0, inputs @ w) - target * (inputs @ w)).sum() + 1e-6 * w @ w
    for _ in range(steps):
        share = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        bend = (inputs.T * (share * (1 - share))) @ inputs + 2e-6 * np.eye(2)
        move = np.linalg.solve(bend, inputs.T @ (share - target) + 2e-6 * found)
        while loss(found - move) > loss(found) and np.abs(move).max() > 1e-9:
            move = move / 2
        found = found - move
    return float(found[0]), float(found[1])


def _distinct_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row and hash of each text's distinct words, for runs of texts."""
    for row, end, data, bounds in chunks(column):
        words, _, at = word_hashes(data, bounds, signs=False)
        yield row, end, spans_of_rows(at), words


def _count_words(among: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the texts that have each word, or each of the sorted hashes ``among``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, rows, words in _distinct_words(batch.column("text")):
                if among is not None:
                    known = _places(among, words) >= 0
                    rows, words = rows[known], words[known]
                unique, place = np.unique(words, return_inverse=True)
                pairs = np.unique(place * (end - row) + rows)
                count = np.bincount(pairs // (end - row), minlength=len(unique))
                yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(count)], ["word", "n"])

    return run


def _places(among: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted array ``among``, or -1."""
    if not len(among):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(among, words), len(among) - 1)
    return np.where(among[at] == words, at, -1)


def _hashes(words: DataFrame) -> np.ndarray:
    """The column ``word`` as sorted hashes."""
    return np.sort(words.select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64))


def score_toxicity(docs: DataFrame, labelled: DataFrame, most_toxic: int = 5000, most_unlabelled: int = 20000) -> DataFrame:
    """doc_id and score, from 0 to 1: the likelier its whole text is toxic.

    ``labelled`` has doc_id and label (1 toxic). Only its toxic rows are taken as examples, up to
    ``most_toxic`` of them, against up to ``most_unlabelled`` of all documents, both chosen by a
    hash of doc_id. The other labels only say how common toxic text is and, up to
    ``most_unlabelled`` of them, which values of the finished classifier are likely. Features are all words
    at least twice as frequent in toxic examples as in all documents, beyond chance, rare or not. NULL is an empty text,
    scored like any other; without toxic examples every score is 0. Each row of ``docs`` is
    scored by itself, repeated or not; other columns are not read.
    """
    texts = docs.select("doc_id", "text")
    known = saved(labelled.filter("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("int").alias("label")))
    prior = known.agg(F.avg("label")).first()[0]
    confirmed = known.filter("label = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_toxic).select("doc_id")
    examples = saved(texts.join(F.broadcast(confirmed), "doc_id").dropDuplicates(["doc_id"]))
    n_toxic = examples.count()
    if not n_toxic:
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    total = texts.count()
    # A word's evidence is largest if only the examples have it; where that is not enough, nothing is.
    possible = examples.mapInArrow(_count_words(), "word long, n long").groupBy("word").agg(F.sum("n").alias("in_toxic"))
    possible = saved(possible.filter(F.col("in_toxic") * float(np.log(total / n_toxic)) >= LEAST_EVIDENCE - 1e-6))
    # These words come from the examples alone, so tasks can hold them and send on no others.
    counts = texts.mapInArrow(_count_words(_hashes(possible)), "word long, n long").groupBy("word").agg(F.sum("n").alias("in_all")).join(possible, "word")
    counts = counts.withColumn("evidence", F.col("in_toxic") / n_toxic / (F.col("in_all") / total))
    words = _hashes(counts.filter((F.col("evidence") >= 2) & (F.col("in_toxic") * F.log("evidence") >= LEAST_EVIDENCE)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Which of ``words`` each text has."""
        for batch in batches:
            for row, end, rows, found in _distinct_words(batch.column("text")):
                at = _places(words, found)
                hit = at >= 0
                pairs = np.unique(rows[hit] * len(words) + at[hit])
                ends = np.searchsorted(pairs, np.arange(end - row + 1) * len(words)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), pa.ListArray.from_arrays(pa.array(ends), pa.array((pairs % max(1, len(words))).astype(np.int32)))], ["doc_id", "words"])

    marked = saved(texts.mapInArrow(mark, "doc_id long, words array<int>"))
    unlabelled = marked.orderBy(F.xxhash64("doc_id", F.lit("unlabelled")), "doc_id").limit(most_unlabelled)
    read = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_unlabelled)
    toxic = marked.join(F.broadcast(confirmed), "doc_id").toPandas()["words"]
    fitted = fit(Marks(toxic, len(words)), Marks(unlabelled.toPandas()["words"], len(words)), prior)
    labels = marked.join(F.broadcast(read), "doc_id").toPandas()
    slope, constant = scale(Marks(labels["words"], len(words)) @ fitted, labels["label"].to_numpy())
    weights = slope * fitted
    weights[-1] += constant

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            total = np.bincount(owner, weights[lists.flatten().to_numpy()], len(lists)) + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return marked.mapInArrow(score, "doc_id long, score double")
