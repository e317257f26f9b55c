"""BPE encoding and decoding by a tokenizer file, with one contiguous rank array for many words."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .byte_pairs import code_point_kinds, piece_starts
from .text_arrays import chunks

CHUNK = 2 << 20
NONE = np.iinfo(np.int32).max

#: Bytes that the file writes as the character of the same number; the others follow from 256 on.
PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Bytes of each id, the merges in order as (left, right, merged), and the ids of strings
    that stand for themselves wherever a text holds them."""

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    added: dict[bytes, int]


def read_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE tokenizer file in JSON. Files with settings that change texts or merges
    are refused rather than read wrongly."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model, pre = settings["model"], settings["pre_tokenizer"] or {}
    if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True) or settings["normalizer"]:
        raise ValueError("only plain byte-level BPE files can be read")
    if any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")):
        raise ValueError("the file's BPE model has settings that are not supported")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in settings["added_tokens"]):
        raise ValueError("added tokens that depend on what stands around them are not supported")
    byte_of = {chr(b): b for b in PLAIN} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*PLAIN}))}
    ids = model["vocab"]
    tokens = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
    merges, made = [], {i for i, token in tokens.items() if len(token) == 1}
    for pair in model["merges"]:
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        merges.append((ids[left], ids[right], ids[left + right]))
        if not {ids[left], ids[right]} <= made:
            raise ValueError("a merge needs a token that only a later one makes")
        made.add(ids[left + right])
    added = {t["content"].encode(): t["id"] for t in settings["added_tokens"]}
    return Vocabulary(tokens | {i: content for content, i in added.items()}, merges, added)


class WordPairs:
    """The vocabulary as arrays; their size depends on it alone."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.size = max(vocabulary.tokens) + 1
        tokens = [vocabulary.tokens.get(i, b"") for i in range(self.size)]
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.bytes = np.zeros(256, np.int32)
        for i, token in vocabulary.tokens.items():
            if len(token) == 1:
                self.bytes[token[0]] = i
        left, right, self.merged = np.array(vocabulary.merges or [(0, 0, 0)], np.int64).T
        keys = left * self.size + right if vocabulary.merges else np.array([-1])
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks]
        self.added = vocabulary.added
        self.marks = re.compile(b"|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True))) if self.added else None
        self.kinds = code_point_kinds()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place in the list of merges of the one that joins two neighbours, or NONE."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words one after another, and each word's bounds in them.

        All words' parts lie in one array, beside the rank of each part with the next one. A scan
        finds the least rank of every word; there the boundary between the two parts goes, and
        only the ranks on both sides of the new part are looked up again. A pair that stands in
        a word more than once is merged everywhere in one scan, from the left, as no merge makes
        a pair of a lower rank. Words leave the array when they have nothing left to merge.
        """
        parts, words = self.bytes[data], np.arange(len(bounds) - 1)
        heads, sizes = bounds[:-1], np.diff(bounds)
        ranks = np.full(len(parts), NONE, np.int32)
        ranks[:-1] = self.rank(parts[:-1], parts[1:])
        ranks[heads[1:] - 1] = NONE
        done_words, done_parts, done_sizes = [], [], []
        while len(words):
            least = np.minimum.reduceat(ranks, heads)
            over = least == NONE
            if over.any():
                leaving = np.repeat(over, sizes)
                done_words.append(words[over])
                done_sizes.append(sizes[over])
                done_parts.append(parts[leaving])
                parts, ranks, words, sizes, least = parts[~leaving], ranks[~leaving], words[~over], sizes[~over], least[~over]
                heads = np.cumsum(sizes) - sizes
                if not len(words):
                    break
            at = np.flatnonzero(ranks == np.repeat(least, sizes))
            near = np.diff(at, prepend=-2) == 1
            if near.any():  # in a run of one repeated part every other pair is merged
                run = np.maximum.accumulate(np.where(near, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            parts[at] = self.merged[ranks[at]]
            ends = np.zeros(len(parts), bool)
            ends[heads + sizes - 1] = True
            last = ends[at + 1]
            keep = np.ones(len(parts), bool)
            keep[at + 1] = False
            parts, ranks, starts = parts[keep], ranks[keep], np.zeros(len(parts), bool)
            starts[heads] = True
            starts = starts[keep]
            sizes = sizes - np.bincount(np.searchsorted(heads, at, "right") - 1, minlength=len(words))
            heads = np.cumsum(sizes) - sizes
            at = at - np.arange(len(at))
            ranks[at] = NONE
            on = at[~last]
            ranks[on] = self.rank(parts[on], parts[on + 1])
            before = at[~starts[at]] - 1
            ranks[before] = self.rank(parts[before], parts[before + 1])
        if not done_words:
            return np.empty(0, np.int32), np.zeros(1, np.int64)
        order = np.argsort(np.concatenate(done_words))
        sizes = np.concatenate(done_sizes)
        begins = np.cumsum(sizes) - sizes
        return _gather(np.concatenate(done_parts), begins[order], sizes[order]), np.concatenate([[0], np.cumsum(sizes[order])])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and each text's bounds in them."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(bounds), np.int64)
        raw = data.tobytes()
        marks = [(m.start(), m.end(), self.added[m.group()]) for i, j in _holding(self.marks, raw, bounds) for m in self.marks.finditer(raw, i, j)]
        begins, ends, ids = np.array(marks, np.int64).reshape(-1, 3).T
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        heads = np.unique(np.concatenate([bounds[:-1], begins, ends]))
        starts = leads[piece_starts(points, np.searchsorted(leads, heads[heads < len(data)]), self.kinds)]
        if len(begins):
            inside = np.searchsorted(begins, starts, "left") - 1
            starts = starts[(inside < 0) | (starts >= ends[np.maximum(inside, 0)])]
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(raw)]).dictionary_encode()
        words = pieces.dictionary
        offsets = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1].astype(np.int64)
        flat, at = self.merge(np.frombuffer(words.buffers()[2], np.uint8)[: offsets[-1]], offsets)
        each = pieces.indices.to_numpy()
        sizes = np.diff(at)[each]
        places = at[each]
        if len(begins):
            marked = np.searchsorted(starts, begins)
            flat, places[marked], sizes[marked] = np.concatenate([flat, ids]), len(flat) + np.arange(len(ids)), 1
        return _gather(flat, places, sizes), np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids' bytes one after another, and each id's end in them."""
        sizes = np.diff(self.bounds)[ids]
        return _gather(self.data, self.bounds[ids], sizes), np.cumsum(sizes)


def _gather(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``values`` one after another."""
    return values[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _holding(marks: re.Pattern | None, raw: bytes, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of each text, if any of them may hold an added token."""
    return list(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if marks and marks.search(raw) else []


def encode_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and the ids of its whole text, as ``ids``. Only added tokens that the text holds
    are in them. NULL is an empty text with no ids. Each row is encoded by itself, repeated or
    not; other columns are not read."""
    tables = WordPairs(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in chunks(batch.column("text"), CHUNK):
                ids, at = tables.encode(data, bounds)
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_words(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, ids and the text that they stand for, as ``decoded``. Bytes that are no UTF-8 become
    replacement signs. NULL ids give an empty text."""
    tables = WordPairs(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, column = batch.column("doc_id"), batch.column("ids")
            cuts = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])
            flat, row = column.flatten().to_numpy(), 0
            while row < len(column):
                end = max(row + 1, int(np.searchsorted(cuts, cuts[row] + (CHUNK >> 2), "right")) - 1)
                data, ends = tables.decode(flat[cuts[row] : cuts[end]])
                at = np.append(0, ends)[cuts[row : end + 1] - cuts[row]]
                raw = data.tobytes()
                texts = pa.array([raw[i:j].decode("utf-8", "replace") for i, j in zip(at[:-1].tolist(), at[1:].tolist())], pa.string())
                yield pa.RecordBatch.from_arrays([doc_id.slice(row, end - row), column.slice(row, end - row), texts], ["doc_id", "ids", "decoded"])
                row = end

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
