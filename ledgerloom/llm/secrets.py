"""Secrets in texts: known patterns, and values near credential names that are hard to guess."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A credential name, a separator that only such names have, and the value up to the next blank.
#: Blanks are taken as a whole, so long runs of them are read once.
CONTEXT = re.compile(
    r"""(?<![a-z])(?:(?:pass(?:word|wd|phrase|code)?|pwd)["']?(?:\x20*+[:=]|\x20++is\x20)"""
    r"""|(?:secret|token|credentials?|authorization|(?:api|access|private|auth)[_-]?key)["']?\x20*+[:=])\x20*+(?:bearer\x20++)?["']?([!-~]{6,})""",
    re.I | re.A,
)
#: User and password of an address, in what stands before an @.
ADDRESS = re.compile(r"://[^:]++:(.{6,})", re.S)
#: Texts in which neither ASSIGN nor CONTEXT can match hold none of these in lower case.
HINTS = ("pass", "pwd", "secret", "token", "credential", "authorization", "key", "://")
KINDS = ("assign", "access", "hex", "guess")

#: Words that guessers try first, commonest first.
WORDS = (
    "password", "admin", "welcome", "letmein", "dragon", "monkey", "master", "login", "secret", "hello", "root", "test", "user",
    "guest", "love", "sunshine", "princess", "football", "baseball", "shadow", "michael", "summer", "winter", "spring", "autumn",
    "super", "pass", "token", "change", "changeme", "default", "example", "please", "enter", "server", "system", "house", "orange",
    "apple", "banana", "flower", "freedom", "whatever", "trust", "batman", "hunter", "ranger", "soccer", "hockey", "killer",
    "your", "here", "none", "null", "true", "false", "my", "the", "and", "for",
)
RANK = {word: rank for rank, word in enumerate(WORDS, 1)}
LONGEST = 16
ROWS_OF_KEYS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
STEPS = {row[i : i + 2][::way] for row in ROWS_OF_KEYS for i in range(len(row) - 1) for way in (1, -1)}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d[-/.]?[0-3]\d)?|[0-3]?\d[-/.][0-3]?\d[-/.](?:\d\d){1,2}")


def word_ranks(tokens: dict[bytes, int]) -> dict[str, int]:
    """WORDS, then the words of four to LONGEST letters among a tokenizer's ``tokens``, which are
    ranked by how common they are, with the place of each."""
    common = (token.decode("latin-1").strip(" ").lower() for token in sorted(tokens, key=tokens.get))
    words = dict.fromkeys([*WORDS, *(word for word in common if 4 <= len(word) <= LONGEST and word.isascii() and word.isalpha())])
    return {word: rank for rank, word in enumerate(words, 1)}


def _run_cost(best: list[float], starts: list[int], first: int, end: int) -> float:
    """Least cost of a run from any of its signs, ``first`` on, to ``end``, without the factor for its kind.

    ``starts`` holds the starts that can still be cheapest. One that is no cheaper than an
    earlier one when it is three signs long never will be, and one that is dearer up to its
    start than a later one never will be again.
    """
    start = end - 3
    if start >= first and all(best[start] + math.log10(3) < best[s] + math.log10(end - s) for s in starts):
        starts[:] = [s for s in starts if best[s] < best[start]] + [start]
    return min((best[s] + math.log10(end - s) for s in starts), default=math.inf)


def guess_cost(value: str, ranks: dict[str, int] = RANK) -> float:
    """Decimal logarithm of the guesses that the cheapest way to build ``value`` takes.

    The value is cut into known words, dates, repeated signs, walks over neighbouring keys and
    signs tried one by one; the least cost up to each position comes from those before it. The
    work grows with the value's length.
    """
    low, n = value.lower(), len(value)
    best = [0.0] + [math.inf] * n
    repeat = walk = 0
    repeats: list[int] = []
    walks: list[int] = []
    for end in range(1, n + 1):
        char = value[end - 1]
        alphabet = 10 if char.isdigit() else 26 if char.isalpha() else 33
        best[end] = min(best[end], best[end - 1] + math.log10(alphabet))
        if end > 1 and value[end - 2] != char:
            repeat, repeats = end - 1, []
        if end > 1 and low[end - 2 : end] not in STEPS:
            walk, walks = end - 1, []
        best[end] = min(best[end], _run_cost(best, repeats, repeat, end) + math.log10(alphabet))
        best[end] = min(best[end], _run_cost(best, walks, walk, end) + math.log10(len(STEPS)))
        for start in range(max(0, end - LONGEST), end - 1):
            if rank := ranks.get(low[start:end]):
                best[end] = min(best[end], best[start] + math.log10(rank * (1 if value[start:end].islower() else 4) + 1))
        if date := DATE.match(value, end - 1):
            best[date.end()] = min(best[date.end()], best[end - 1] + math.log10(365 * 120))
    return best[n]


def _named_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of values behind credential names, and of passwords in addresses."""
    yield from (m.span(1) for m in CONTEXT.finditer(text))
    start, end = 0, text.find("@")
    while end >= 0:
        if end > start and not text[end - 1].isspace():
            run = text[start:end].rsplit(None, 1)[-1]
            if found := ADDRESS.search(run):
                yield end - len(run) + found.start(1), end
        start, end = end + 1, text.find("@", end + 1)


def secret_spans(text: str, least_cost: float = 10.0, ranks: dict[str, int] = RANK) -> list[tuple[int, int, int, int]]:
    """Start, kind (its place in KINDS), end and start of the secret itself, in order."""
    found = [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    low = text.lower()
    if any(hint in low for hint in HINTS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        known = sorted((value, end) for _, _, end, value in found)
        last, at = 0, 0
        for start, end in sorted(_named_values(text)):
            while at < len(known) and known[at][1] <= start:
                at += 1
            if start >= last and not (at < len(known) and known[at][0] < end) and guess_cost(text[start:end], ranks) >= least_cost:
                found.append((start, 3, end, start))
                last = end
    return sorted(found)


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.int32())])


def find_secrets(docs: DataFrame, least_cost: float = 10.0, ranks: dict[str, int] = RANK) -> DataFrame:
    """doc_id and the secrets in its whole text: kind, start and end in code points, and where
    the secret itself begins. ``least_cost`` is the decimal logarithm of guesses from which a
    value behind a credential name counts, and ``ranks`` are known words with their places in a
    guesser's list. NULL and empty texts have no secrets; each row is
    searched by itself, repeated or not; other columns are not read."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[kind], "start": start, "end": end, "secret": secret} for start, kind, end, secret in secret_spans(text.as_py() or "", least_cost, ranks)]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, spans array<struct<kind string, start int, end int, secret int>>")


def redact(text: str | None, least_cost: float = 10.0, ranks: dict[str, int] = RANK) -> str | None:
    """``text`` with each secret replaced by its kind in square brackets."""
    if not text:
        return text
    out, at = [], 0
    for start, kind, end in sorted((secret, kind, end) for _, kind, end, secret in secret_spans(text, least_cost, ranks)):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def without_secrets(docs: DataFrame, least_cost: float = 10.0, ranks: dict[str, int] = RANK) -> DataFrame:
    """``docs`` with secrets in ``text`` redacted and, if there is one, n_chars counted again."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([redact(text.as_py(), least_cost, ranks) for text in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    cleaned = docs.mapInArrow(clean, docs.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
