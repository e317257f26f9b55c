"""Trees walked by doubling steps, and running balances in ranges of a day."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import graph
from ledgerloom.operators import ledger as ledger_ops
from ledgerloom.plans import ledger, quality

from .conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_org_chart_equals_sql(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    assert_matches_sql(quality.org_chart(spark, base_dir), base_dir, quality.ORG_CHART_SQL)


def walk(parents):
    """Level, position, number below and path of every node, one after another."""
    below = {}
    for node in sorted(parents):
        below.setdefault(parents[node] if parents[node] in parents else None, []).append(node)
    found, stack = {}, [(node, 0, f"n{node}") for node in reversed(below.get(None, []))]
    order = []
    while stack:
        node, level, path = stack.pop()
        order.append(node)
        found[node] = [level, len(order), 0, path]
        stack += [(child, level + 1, f"{path} / n{child}") for child in reversed(below.get(node, []))]
    for node in reversed(order):
        if parents[node] in found:
            found[parents[node]][2] += found[node][2] + 1
    return {node: tuple(found.get(node, [None] * 4)) for node in parents}


def test_deep_tree_with_circles(spark):
    """A chain of 700, many people under one manager, two circles with people below them, and a missing manager."""
    rnd = random.Random(0)
    parents = {i: i - 1 if i else None for i in range(700)} | {i: rnd.choice([5, 5, 5, rnd.randrange(700), None]) for i in range(700, 1500)}
    parents |= {2000: 2001, 2001: 2002, 2002: 2000, 2003: 2001, 2004: 2003, 2005: 2005, 2006: 2005, 3000: 9999}
    table = spark.createDataFrame([(i, p, f"n{i}") for i, p in parents.items()], "id long, parent_id long, name string").repartition(4)
    found = {row[0]: tuple(row[1:]) for row in graph.org_chart(table, block_bits=6).collect()}
    assert found == walk(parents)
    assert {row.id for row in graph.circle_members(table).collect()} == {2000, 2001, 2002, 2005}
    tops = {row.node_id: row.top_id for row in graph.top_ancestors(table).collect()}
    assert tops[699] == 0 and tops[0] == 0 and all(tops[i] is None for i in (2000, 2004, 2006, 3000)) and len(tops) == len(parents)


@pytest.mark.parametrize("job,sql", [(ledger.general_ledger, ledger.GENERAL_LEDGER_SQL), (ledger.partner_ledger, ledger.PARTNER_LEDGER_SQL)])
def test_busy_day_is_spread_over_ranges(spark, sf_dir, monkeypatch, job, sql):
    """With eight entries to a range most days have several; balances stay the same."""
    monkeypatch.setattr(ledger_ops, "RANGE_BITS", 3)
    rows = ledger_ops.with_ranges(spark.read.parquet(f"{sf_dir}/move_lines.parquet"))
    assert rows.groupBy("account_id", "date").agg(F.count_distinct("_range").alias("n")).filter("n > 1").count() > 0
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)
