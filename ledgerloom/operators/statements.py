"""Financial statements from a node tree: profit and loss, balance sheet, comparisons, detail.

A statement is a small tree of nodes. A leaf node collects account types; a sum node
adds its children. The tree is configuration, so it is resolved to (node, account
type) pairs on the driver; the ledger is scanned once, aggregated per account, and
the pairs are joined to the aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.money import money, money_sum
from .core import ledger_lines


@dataclass(frozen=True)
class Node:
    name: str
    level: int
    sign: int = 1
    account_types: tuple[str, ...] = ()
    children: tuple[str, ...] = field(default_factory=tuple)


INCOME_TYPES = ("income", "income_other")
EXPENSE_TYPES = ("expense", "expense_direct_cost", "expense_depreciation")
ASSET_TYPES = ("asset_receivable", "asset_cash", "asset_current", "asset_non_current", "asset_prepayments", "asset_fixed")
LIABILITY_TYPES = (
    "liability_payable",
    "liability_credit_card",
    "liability_current",
    "liability_non_current",
    "equity",
    "equity_unaffected",
)

PROFIT_AND_LOSS = (
    Node("Profit and Loss", 0, -1, children=("Income", "Expense")),
    Node("Income", 1, -1, INCOME_TYPES),
    Node("Expense", 1, -1, EXPENSE_TYPES),
)

BALANCE_SHEET = (
    Node("Balance Sheet", 0, 1, children=("Assets", "Liability")),
    Node("Assets", 1, 1, ASSET_TYPES),
    Node("Liability", 1, 1, children=("Liability accounts", "Profit (Loss) to report")),
    Node("Liability accounts", 2, 1, LIABILITY_TYPES),
    Node("Profit (Loss) to report", 2, 1, INCOME_TYPES + EXPENSE_TYPES),
)


def node_account_types(nodes: tuple[Node, ...]) -> list[tuple[str, str]]:
    """(node, account type) pairs reached through each node's subtree; a type reached by
    two paths is listed twice so that it counts twice, as the tree says."""
    by_name = {n.name: n for n in nodes}

    def reach(name: str, seen: tuple[str, ...]) -> list[str]:
        if name in seen:
            raise ValueError(f"statement tree has a cycle through {name!r}")
        node = by_name[name]
        types = list(node.account_types)
        for child in node.children:
            types.extend(reach(child, seen + (name,)))
        return types

    return [(n.name, t) for n in nodes for t in reach(n.name, ())]


def account_period_sums(
    move_lines: DataFrame, accounts: DataFrame, periods: dict[str, tuple[dt.date | None, dt.date | None]]
) -> DataFrame:
    """One scan: per account, debit, credit and balance of each named period, with the
    account's company and type. Archived accounts are included."""
    lows = [p[0] for p in periods.values()]
    highs = [p[1] for p in periods.values()]
    lo = None if any(x is None for x in lows) else min(lows)
    hi = None if any(x is None for x in highs) else max(highs)
    lines = ledger_lines(move_lines, ["account_id", "date", "debit", "credit"], lo, hi)
    aggs = []
    for label, (p_from, p_to) in periods.items():
        cond = F.lit(True)
        if p_from is not None:
            cond = cond & (F.col("date") >= F.lit(p_from))
        if p_to is not None:
            cond = cond & (F.col("date") <= F.lit(p_to))
        aggs += [
            money_sum(F.when(cond, F.col("debit"))).alias(f"{label}_debit"),
            money_sum(F.when(cond, F.col("credit"))).alias(f"{label}_credit"),
        ]
    per_account = lines.groupBy("account_id").agg(*aggs)
    acc = accounts.select(F.col("id").alias("account_id"), "company_id", "account_type", "code", "name")
    out = per_account.join(acc, "account_id")
    for label in periods:
        out = out.withColumn(f"{label}_balance", money(F.col(f"{label}_debit") - F.col(f"{label}_credit")))
    return out


def financial_statement(
    spark: SparkSession,
    move_lines: DataFrame,
    accounts: DataFrame,
    nodes: tuple[Node, ...],
    periods: dict[str, tuple[dt.date | None, dt.date | None]],
) -> DataFrame:
    """Per company and node: the shown balance (sign x raw sum) of every period; nodes with
    no lines show 0. Columns: company_id, node, level, and one ``<period>`` column each."""
    sums = account_period_sums(move_lines, accounts, periods)
    per_type = sums.groupBy("company_id", "account_type").agg(*[F.sum(f"{p}_balance").alias(p) for p in periods])
    mapping = spark.createDataFrame(node_account_types(nodes), "node string, account_type string")
    raw = per_type.join(F.broadcast(mapping), "account_type").groupBy("company_id", "node").agg(
        *[F.sum(p).alias(p) for p in periods]
    )
    node_structs = F.array(
        *[F.struct(F.lit(n.name).alias("node"), F.lit(n.level).alias("level"), F.lit(n.sign).alias("sign")) for n in nodes]
    )
    spine = accounts.select("company_id").distinct().select("company_id", F.explode(node_structs).alias("n")).select(
        "company_id", "n.node", "n.level", "n.sign"
    )
    out = spine.join(raw, ["company_id", "node"], "left")
    return out.select(
        "company_id",
        "node",
        F.col("level").cast("int").alias("level"),
        *[money(F.col("sign") * F.coalesce(F.col(p), F.lit(0))).alias(p) for p in periods],
    )


def profit_and_loss(spark: SparkSession, move_lines: DataFrame, accounts: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Income, expense and profit nodes per company for the period, all shown with sign -1."""
    return financial_statement(spark, move_lines, accounts, PROFIT_AND_LOSS, {"balance": (date_from, date_to)})


def balance_sheet(spark: SparkSession, move_lines: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Assets, liabilities with equity and the profit link per company for all lines up to
    ``as_of``."""
    return financial_statement(spark, move_lines, accounts, BALANCE_SHEET, {"balance": (None, as_of)})


def statement_comparison(
    spark: SparkSession,
    move_lines: DataFrame,
    accounts: DataFrame,
    period: tuple[dt.date, dt.date],
    comparison: tuple[dt.date, dt.date],
) -> DataFrame:
    """Profit and loss nodes for a period and a comparison period side by side."""
    out = financial_statement(spark, move_lines, accounts, PROFIT_AND_LOSS, {"balance": period, "balance_cmp": comparison})
    return out.select("company_id", "node", "balance", "balance_cmp")


def statement_detail(move_lines: DataFrame, accounts: DataFrame, date_from: dt.date, date_to: dt.date, nodes=PROFIT_AND_LOSS) -> DataFrame:
    """Account rows under each leaf node, kept when debit, credit or the signed balance is non-zero."""
    sums = account_period_sums(move_lines, accounts, {"p": (date_from, date_to)})
    leaves = [(n.name, t, n.sign) for n in nodes if n.account_types for t in n.account_types]
    mapping = F.create_map(*[x for name, t, _ in leaves for x in (F.lit(t), F.lit(name))])
    signs = F.create_map(*[x for name, t, s in leaves for x in (F.lit(t), F.lit(s))])
    rows = sums.withColumn("node", mapping[F.col("account_type")]).filter(F.col("node").isNotNull())
    balance = money(signs[F.col("account_type")] * (F.col("p_debit") - F.col("p_credit")))
    return (
        rows.select(
            "company_id",
            "node",
            "account_id",
            "code",
            "name",
            F.col("p_debit").alias("debit"),
            F.col("p_credit").alias("credit"),
            balance.alias("balance"),
        )
        .filter((F.col("debit") != 0) | (F.col("credit") != 0) | (F.col("balance") != 0))
    )


def _node_parts(nodes: dict[int, Row]) -> dict[int, Counter | None]:
    """How often each node counts each leaf node; None where a value depends on itself."""
    parts: dict[int, Counter | None] = {}

    def of(key: int, above: frozenset[int]) -> Counter | None:
        if key in above:
            return None
        if key not in parts:
            node, total = nodes[key], Counter()
            below = [k for k, n in nodes.items() if n.parent_id == key] if node.type == "sum" else [node.linked_node_id] if node.type == "link" else []
            found = [of(k, above | {key}) for k in below if k in nodes]
            for part in found:
                total.update(part or {})
            parts[key] = None if None in found else total if node.type in ("sum", "link") else Counter([key])
        return parts[key]

    for key in nodes:
        of(key, frozenset())
    return parts


def custom_statement(spark: SparkSession, report_nodes: DataFrame, move_lines: DataFrame, accounts: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """A user-made statement: per company and node reachable from a root, its place in the tree and
    sign x raw value. Nodes sum listed accounts, account types, another node (link) or their
    children (sum); a value that depends on itself is NULL.

    The tree is a settings table, resolved before the ledger is read; the ledger is reduced to one
    sum per account first.
    """
    nodes = {row.id: row for row in report_nodes.collect()}
    parts = _node_parts(nodes)
    shown: list[tuple[int, int]] = []

    def place(parent: int | None, level: int) -> None:
        for key in sorted((k for k, n in nodes.items() if n.parent_id == parent), key=lambda k: (nodes[k].sequence, k)):
            shown.append((key, level))
            place(key, level + 1)

    place(None, 0)
    rows = [(key, nodes[key].name, at, level, nodes[key].sign, parts[key] is None) for at, (key, level) in enumerate(shown, 1)]
    spine = spark.createDataFrame(rows, "node_id long, name string, position int, level int, sign int, circular boolean")
    times = spark.createDataFrame([(key, leaf, n) for key, _ in shown for leaf, n in (parts[key] or {}).items()], "node_id long, leaf long, times int")

    listed = report_nodes.filter("type = 'accounts'").select(F.col("id").alias("leaf"), F.explode("account_ids").alias("account_id"))
    types = report_nodes.filter("type = 'account_type'").select(F.col("id").alias("leaf"), F.explode("account_types").alias("account_type"))
    typed = accounts.select(F.col("id").alias("account_id"), "account_type").join(types, "account_type").select("leaf", "account_id")
    lines = ledger_lines(move_lines, ["company_id", "account_id", "date", "debit", "credit"], date_from, date_to)
    sums = lines.groupBy("company_id", "account_id").agg(F.sum(F.col("debit") - F.col("credit")).alias("balance"))
    leaves = sums.join(listed.unionByName(typed).distinct(), "account_id").groupBy("company_id", "leaf").agg(F.sum("balance").alias("balance"))
    raw = leaves.join(times, "leaf").groupBy("company_id", "node_id").agg(F.sum(F.col("balance") * F.col("times")).alias("raw"))
    companies = accounts.select("company_id").distinct()
    places = companies.select("company_id", F.explode(F.array(*(F.lit(key) for key, _ in shown)).cast("array<bigint>")).alias("node_id"))
    return places.join(spine, "node_id").join(raw, ["company_id", "node_id"], "left").select(
        "company_id", "node_id", "name", "position", "level", F.when(~F.col("circular"), money(F.col("sign") * F.coalesce("raw", F.lit(0)))).alias("balance")
    )
