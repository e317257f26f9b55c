"""Words and hashes of many texts at once, on the buffers of an Arrow string column.

A column holds all its texts in one block of UTF-8 bytes, so words, their hashes and the
hashes of byte windows come from a few numpy passes instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
ROW_BITS = 12  # a chunk holds at most so many texts that sorts can carry their number in the top bits

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any bits of the result can serve as a hash (splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(256, dtype=np.uint64))
_BASE = np.uint64(0x5851F42D4C957F2D)
_BASE_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class Powers:
    """The powers that hashes need, grown once and used for every chunk."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def __reduce__(self) -> tuple:
        return Powers, ()  # tasks grow their own rather than carry these

    def reach(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2))
            self.up, self.down = powers(_BASE, n), powers(_BASE_INVERSE, n)


_POWERS = Powers()


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The texts in runs of about ``limit`` bytes: first row, end row, bytes, and each text's
    start in them with the end of the last. A longer text is a run of its own; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, min(row + (1 << ROW_BITS), int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1))
        yield row, end, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = True, signs: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of every word (a run of bytes other than white space), and the position
    of each text's first word with the end of the last. ``lower`` ignores the case of A to Z;
    without ``signs``, ASCII signs part words like white space."""
    counts = np.zeros(len(bounds), np.int64)
    inside = ~(_SPACE if signs else _SIGN)[data]
    if not inside.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64), counts
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    _POWERS.reach(len(data))
    terms = _BYTE[_LOWER[data] if lower else data] * _POWERS.up[: len(data)]
    terms[~inside] = 0
    hashes = np.add.reduceat(terms, starts) * _POWERS.down[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), starts, np.searchsorted(starts, bounds)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from every position that has so many after it."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    _POWERS.reach(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _POWERS.up[: len(data)], out=total[1:])
    return mix((total[width:] - total[:-width]) * _POWERS.down[: len(data) - width + 1])


def spans_of_rows(bounds: np.ndarray) -> np.ndarray:
    """The row of every item, given each row's first item and the end of the last."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 52-bit hashes of ``width`` consecutive words of each text, sorted within it, and
    each text's bounds in them. A text of fewer words has its whole sequence as one shingle."""
    n = np.diff(bounds)
    scale = powers(np.uint64(0xD1342543DE82EF95), width)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    rows = spans_of_rows(bounds)
    left = bounds[1:][rows] - np.arange(len(words))
    value = np.zeros(len(words), np.uint64)
    for k in range(width):
        value += np.where(left > k, padded[k : k + len(words)], np.uint64(k + 1)) * scale[k]
    keep = left >= np.minimum(width, n[rows])
    shift = np.uint64(64 - ROW_BITS)
    keyed = np.sort((mix(value[keep]) >> np.uint64(ROW_BITS)) | (rows[keep].astype(np.uint64) << shift))
    if len(keyed):
        keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])]
    ends = np.searchsorted(keyed, np.arange(1, len(n), dtype=np.uint64) << shift)
    return keyed & ((np.uint64(1) << shift) - np.uint64(1)), np.concatenate([[0], ends, [len(keyed)]])
