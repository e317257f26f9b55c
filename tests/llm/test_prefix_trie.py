"""The trie of rebuilt conversations against one built turn by turn. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import prefix_trie as module
from ledgerloom.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def trie(table):
    return prefix_trie(table, F.expr("conv_id - conv_id % 20"), F.expr("crc32(CAST(CAST(conv_id AS STRING) AS BINARY)) % 4"))


def by_hand(rows):
    """Every node from a dictionary of all prefixes."""
    told = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, hashlib.sha256(f"{len(role or '')}:{role or ''}:{text or ''}".encode()).digest(), role or "", text or ""))
    told = {c: [row[3:] for row in sorted(turns)] for c, turns in told.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in told.items():
        h = zlib.crc32(str(conv).encode()) % 4
        whole = tuple(told.get(conv - conv % 20, [])[:h] + turns[h:])
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv)
        ends[whole].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def below(prefix):
        return [prefix] + [p for child in children[prefix] for p in below(child)]

    found = []
    for prefix, convs in members.items():
        tree = below(prefix)
        saving = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in tree if p)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[prefix]))).encode()).hexdigest()
        parent = min(members[prefix[:-1]]) if prefix else None
        found.append((min(convs), len(prefix), parent, len(convs), len(children[prefix]), sum(not children[p] for p in tree), saving, digest))
    return sorted(found, key=str)


def made_up(seed, convs=120, most=9):
    rnd, rows = random.Random(seed), []
    for conv in range(convs):
        same = rnd.random() < 0.6
        for turn in range(rnd.randint(1, most)):
            text = f"turn {turn} of all" if same or rnd.random() < 0.3 else " ".join(str(rnd.random()) for _ in range(rnd.randint(0, 4)))
            rows.append((conv * 3 % 200, turn, rnd.choice(["user", "user", "tool"]), text))
    return rows


ODD = [(None, 1, "user", "lost"), (400, None, None, None), (400, 2, "user", ""), (400, 2, "user", ""), (401, 1, None, "x"), (401, None, "user", None), (420, 7, "user", "a"), (421, 7, "user", "a")]


@pytest.mark.parametrize("rows", [made_up(1), made_up(2, 60, 3) + ODD, ODD[:1], [(7, t, "user", "again and again") for t in range(300)] + [(8, t, "user", "again and again") for t in range(299)]], ids=["mixed", "odd", "none", "long"])
def test_equal_to_trie_built_turn_by_turn(spark, rows):
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "conv_id long, turn long, role string, text string, depth int, owner int").repartition(5)
    found = trie(table)
    assert sorted((tuple(row) for row in found.select(*COLUMNS).collect()), key=str) == by_hand(rows)


def test_last_turns_are_found_where_the_nodes_say(spark):
    rows = made_up(3, 40)
    nodes = trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).filter("depth > 0").collect()
    places = {conv: sum(row[0] == conv for row in rows) for conv, *_ in rows}
    assert nodes and all(1 <= node.turn_place <= places[node.turn_conv_id] for node in nodes)


def test_products_of_other_hashes_after_a_clash(spark, monkeypatch):
    """With tiny primes different turns share products; the first try without a clash counts."""
    monkeypatch.setattr(module, "PRIMES", (101, 103, 107))
    rows = made_up(4, 30, 4)
    found = trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((tuple(row) for row in found.select(*COLUMNS).collect()), key=str) == by_hand(rows)
