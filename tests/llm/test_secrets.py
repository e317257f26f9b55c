"""Secrets: prose stays, guess costs are the least there are, and long texts are read once.

All credentials here are made up."""

from __future__ import annotations

import math
import os
import random
import re
import time
from functools import cache

import pytest

from ledgerloom.llm import secrets
from ledgerloom.llm.jobs import known_words

PROSE = [
    "Add the secret ingredient to the soup.",
    "The secretariat's report was late.",
    "The compass: northwestern winds are likely.",
    "Your password is incorrect, please try another.",
    "A token gesture; the bearer certificates, and the credentials committee.",
]


@pytest.mark.parametrize("text", PROSE)
def test_prose_stays(text):
    assert secrets.redact(text, ranks=known_words()) == text


def test_values_behind_names_and_in_addresses_go():
    text = "pwd = kX7#pQz!m2 ; password is Zq9-vT4_xK1 ; Authorization: Bearer 9fK_x-Q7.zLw2 ; https://me:kX7#pQz!m2@host and a@b"
    assert secrets.redact(text, ranks=known_words()) == "pwd = [guess] ; password is [guess] ; Authorization: Bearer [guess] ; https://me:[guess]@host and a@b"


def by_all_cuts(value):
    """The least cost over all ways to cut ``value``, each part priced by itself."""
    alphabet = lambda c: 10 if c.isdigit() else 26 if c.isalpha() else 33

    def part(start, end):
        piece, low = value[start:end], value[start:end].lower()
        costs = [math.inf]
        if len(piece) == 1:
            costs.append(math.log10(alphabet(piece)))
        if len(piece) >= 3 and len(set(piece)) == 1:
            costs.append(math.log10(len(piece)) + math.log10(alphabet(piece[0])))
        if len(piece) >= 3 and all(low[i : i + 2] in secrets.STEPS for i in range(len(low) - 1)):
            costs.append(math.log10(len(piece)) + math.log10(len(secrets.STEPS)))
        if low in secrets.RANK and len(piece) > 1:
            costs.append(math.log10(secrets.RANK[low] * (1 if piece.islower() else 4) + 1))
        found = secrets.DATE.match(value, start)
        if found and found.end() == end:
            costs.append(math.log10(365 * 120))
        return min(costs)

    @cache
    def least(end):
        return min((least(start) + part(start, end) for start in range(end)), default=0.0) if end else 0.0

    return least(len(value))


def test_guess_cost_is_the_least_of_all_cuts():
    rnd = random.Random(0)
    parts = ["password", "Admin", "the", "2019", "12/03/2020", "aaa", "zzzzzz", "qwer", "fds", "7", "#", "x", "K", "11", "abc", "love"]
    for _ in range(400):
        value = "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 6)))
        assert secrets.guess_cost(value) == pytest.approx(by_all_cuts(value)), value


def test_base_patterns_equal_a_plain_search():
    rnd = random.Random(1)
    parts = ["password", "SECRET", "api_key", "apikey", " ", "  ", ":", "=", "'", '"', "abcdef", "a1-/", "é", "AKIA", "Q" * 16, "0a" * 13, "token", "\n", "://u:", "@"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _ in range(500):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 25)))
        plain = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        plain += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [span[:3] for span in secrets.secret_spans(text) if span[1] < 3] == sorted(plain)


@pytest.mark.parametrize("text", ["token" + " " * 1_000_000, "://a:" * 200_000, "password is" + " " * 500_000, "x@" * 300_000], ids=["blanks", "addresses", "is", "ats"])
def test_long_texts_are_read_once(text):
    start = time.monotonic()
    assert secrets.secret_spans(text) == []
    assert time.monotonic() - start < 2
