"""Byte-level BPE encoding and decoding of whole texts by a public rank file."""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text_arrays import _BYTE, _POWERS, chunks, mix

OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: First and last of the letters and numbers of Unicode 16 that Python's own tables may lack.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4),
    (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3),
    (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")  # split off after an apostrophe
NONE = np.int64(1) << 62
CHUNK = 1 << 20
MEMORY = 2 << 20  # ids of pieces that a task keeps for later texts


def piece_starts(points: np.ndarray, firsts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pieces begin, given all texts' code points and the first of each text.

    Pieces are runs of letters, of numbers and of other signs, each with one blank before it
    if there is one, and white space, of which the last sign before a word is a piece of its
    own; after a lone apostrophe an ENDING is split off.
    """
    n = len(points)
    kind = kinds[points]
    head = np.zeros(n + 1, bool)
    head[firsts] = head[n] = True
    start = head.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    solid_next = np.zeros(n, bool)  # white space right before another kind, in the same text
    solid_next[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~head[1:n]
    at = np.flatnonzero(solid_next)
    start[at] = True
    joined = at[points[at] == 0x20] + 1
    start[joined] = False
    quote = np.flatnonzero((points == 0x27) & start[:n])
    quote = quote[quote + 1 < n]
    quote = quote[~head[quote + 1] & (kind[quote + 1] == LETTER)]
    for ending in ENDINGS:
        hit = quote[quote + len(ending) < n]
        for k, letter in enumerate(ending, 1):
            hit = hit[(points[hit + k] == ord(letter)) & ~head[hit + k]]
        start[hit + 1] = False
        after = hit + 1 + len(ending)
        start[after] = True
    return np.flatnonzero(start[:n])


def code_point_kinds() -> np.ndarray:
    """What each code point counts as when texts are split."""
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    kinds[WHITE] = SPACE
    for kind, runs in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in runs:
            kinds[first : last + 1] = kind
    return kinds


class BytePairs:
    """The rank file's tables as arrays; their size depends on the vocabulary alone."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        pairs = sorted((ranks[t[:k]] * self.size + ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.keys, self.merged = (np.array(x, np.int64) for x in zip(*pairs)) if pairs else (np.array([-1]), np.array([0]))
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        hashes = self.hashes(self.data, self.bounds[:-1], self.bounds[1:])
        order = np.argsort(hashes)
        #: Hashes of pieces in order, where their ids begin, how many they are, and the ids. A
        #: piece that is a token itself is never split.
        self.vocabulary = self.memory = (hashes[order], order, np.ones(len(order), np.int64), np.arange(self.size))
        self.kinds = code_point_kinds()

    @staticmethod
    def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        _POWERS.reach(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _POWERS.up[: len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * _POWERS.down[starts] + (ends - starts).astype(np.uint64))

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours make, or NONE; below 0 there is no neighbour."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def merge(self, tokens: np.ndarray) -> np.ndarray:
        """Merges in pieces of one padded width, a power of two, side by side; -1 is no token.

        A segment tree over each piece's positions holds the least pair rank with its position,
        so its root is the leftmost pair to merge next. A merge changes three leaves, those of
        the pair and of the live neighbour before it, and the nodes above them.
        """
        count, width = tokens.shape
        bits = width.bit_length()
        places = np.arange(width)
        tokens = np.concatenate([tokens, np.full((count, 2), -1)], axis=1)  # neighbours past the ends
        after = np.tile(np.append(places + 1, [width, width]), (count, 1))
        before = np.tile(np.append(places - 1, [width - 1, width - 1]), (count, 1))
        before[:, 0] = width + 1
        leaf = lambda rank, place: np.where(rank == NONE, NONE, rank << bits | place)
        tree = np.full((count, 2 * width + 2), NONE)
        tree[:, width : 2 * width] = leaf(self.pair(tokens[:, :width], tokens[:, 1 : width + 1]), places)
        step = width // 2
        while step:
            tree[:, step : 2 * step] = np.minimum(tree[:, 2 * step : 4 * step : 2], tree[:, 2 * step + 1 : 4 * step : 2])
            step //= 2
        live = np.flatnonzero(tree[:, 1] < NONE)
        while len(live):
            rank, left = tree[live, 1] >> bits, tree[live, 1] & ((1 << bits) - 1)
            right, previous = after[live, left], before[live, left]
            following = after[live, right]
            tokens[live, left], tokens[live, right] = rank, -1
            after[live, left], before[live, following] = following, left
            tree[live, width + right] = NONE
            tree[live, width + left] = leaf(self.pair(rank, tokens[live, following]), left)
            tree[live, width + previous] = leaf(self.pair(tokens[live, previous], rank), previous)
            rows, nodes = np.tile(live, 3), width + np.concatenate([right, left, np.where(previous < width, previous, left)])
            for _ in range(bits - 1):
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            live = live[tree[live, 1] < NONE]
        return tokens[:, :width]

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, which follow one another, and each piece's number of ids.

        Pieces with one hash share their ids. Those whose ids do not give back their own bytes
        only had their hash in common with another piece, and are merged by themselves.
        """
        ids, sizes = self.shared_ids(data, starts, ends)
        found, at = self.decode(ids)
        at = np.append(0, at)[np.append(0, np.cumsum(sizes))]
        if len(found) == len(data) and (found == data).all() and (at[1:] == ends).all():
            return ids, sizes
        lists = np.split(ids, np.cumsum(sizes)[:-1])
        for i, (start, end) in enumerate(zip(starts, ends)):
            if not np.array_equal(found[at[i] : at[i + 1]], data[start:end]):
                width = 1 << max(1, int(end - start - 1).bit_length())
                tokens = self.merge(np.append(self.bytes[data[start:end]], np.full(width - (end - start), -1))[None])
                lists[i] = tokens[tokens >= 0]
        return np.concatenate(lists), np.array([len(x) for x in lists])

    def shared_ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and each piece's number of ids, by their hashes."""
        unique, sample, each = np.unique(self.hashes(data, starts, ends), return_index=True, return_inverse=True)
        known, places, counts, flat = self.memory
        at = np.searchsorted(known, unique)
        new = known[np.minimum(at, len(known) - 1)] != unique
        if new.any():
            starts, sizes = starts[sample[new]], (ends - starts)[sample[new]]
            fresh, where, parts, total = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), [flat], len(flat)
            widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                share = max(1, (1 << 16) // int(width))
                for some in (rows[i : i + share] for i in range(0, len(rows), share)):
                    inside = np.arange(width) < sizes[some][:, None]
                    grid = np.where(inside, starts[some][:, None] + np.arange(width), 0)
                    tokens = self.merge(np.where(inside, self.bytes[data[grid]], -1))
                    fresh[some] = (tokens >= 0).sum(axis=1)
                    where[some] = total + np.cumsum(fresh[some]) - fresh[some]
                    parts.append(tokens[tokens >= 0])
                    total += len(parts[-1])
            known, places, counts = (np.insert(x, at[new], y) for x, y in ((known, unique[new]), (places, where), (counts, fresh)))
            flat = np.concatenate(parts)
            self.memory = (known, places, counts, flat) if len(flat) < MEMORY else self.vocabulary
            at = np.searchsorted(known, unique)
        places, sizes = places[at][each], counts[at][each]
        return flat[np.repeat(places - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and each text's bounds in them."""
        if not len(data):
            return np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        firsts = np.searchsorted(leads, bounds[:-1][bounds[:-1] < bounds[1:]])
        starts = leads[piece_starts(points, firsts, self.kinds)]
        ids, sizes = self.encode_pieces(data, starts, np.append(starts[1:], len(data)))
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids' bytes one after another, and each id's end in them."""
        sizes = np.diff(self.bounds)[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.bounds[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], ends


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and the ids of its whole text, without special tokens; NULL is an empty text with
    no ids. Each row is encoded by itself, repeated or not; other columns are not read."""
    tables = BytePairs(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in chunks(batch.column("text"), CHUNK):
                ids, at = tables.encode(data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, ids and the bytes that they stand for, as ``decoded``. NULL ids have none."""
    tables = BytePairs(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids").fill_null([]) if batch.column("ids").null_count else batch.column("ids")
            sizes = column.value_lengths().to_numpy()
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            flat, row = column.flatten().to_numpy(), 0
            while row < len(sizes):
                end = max(row + 1, int(np.searchsorted(cuts, cuts[row] + (CHUNK >> 2), "right")) - 1)
                data, ends = tables.decode(flat[cuts[row] : cuts[end]])
                at = np.append(0, ends)[cuts[row : end + 1] - cuts[row]].astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(at), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), batch.column("ids").slice(row, end - row), texts], ["doc_id", "ids", "decoded"])
                row = end

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
