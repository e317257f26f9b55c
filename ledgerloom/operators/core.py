"""Shared selections over the ledger: which lines count, open receivables, settlements.

Every selection filters before it removes repeated rows, so the filters reach the
Parquet scan and only the surviving, projected columns are shuffled by line id.
Repeated rows of one id are identical copies, so dropping them after a filter
keeps or drops all copies together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import signed_balance

RECEIVABLE = "asset_receivable"
PAYABLE = "liability_payable"

# Currency of the books: of companies that have their own (company id -> currency id), and of all others.
COMPANY_CURRENCIES = {2: 2}
DEFAULT_CURRENCY = 1


def not_section() -> Column:
    """True for lines that are not section headers (NULL display type counts as a line)."""
    return F.col("display_type").isNull() | (F.col("display_type") != "line_section")


def ledger_lines(
    move_lines: DataFrame,
    cols: Sequence[str] | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    states: Iterable[str] | None = ("posted",),
    exclude_states: Iterable[str] | None = None,
    where: Column | None = None,
    cluster: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct ledger lines in scope.

    Keeps entries in ``states`` (default posted; ``None`` keeps every state not in
    ``exclude_states``), drops section lines, applies the inclusive date range and
    ``where``, projects ``cols`` (plus ``id``) and removes repeated rows. Repeated rows
    are exact copies, so a distinct over the projected columns removes them as a hash
    aggregate. With ``cluster`` the lines are hash-partitioned by those columns first,
    and later grouping, windows and joins on them reuse that single shuffle. Adds
    ``balance = debit - credit`` when debit and credit are projected.
    """
    cond = not_section()
    if states is not None:
        cond = cond & F.col("state").isin(list(states))
    if exclude_states:
        cond = cond & ~F.col("state").isin(list(exclude_states))
    if date_from is not None:
        cond = cond & (F.col("date") >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (F.col("date") <= F.lit(date_to))
    if where is not None:
        cond = cond & where
    df = move_lines.filter(cond)
    if cols is not None:
        df = df.select(*dict.fromkeys(["id", *cols]))
    if cluster:
        df = df.repartition(*cluster)
    df = df.distinct()
    if "debit" in df.columns and "credit" in df.columns:
        df = df.withColumn("balance", signed_balance())
    return df


def accounts_of_types(accounts: DataFrame, types: Iterable[str], active_only: bool = False) -> DataFrame:
    """Ids (and company, type) of accounts of the given types."""
    cond = F.col("account_type").isin(list(types))
    if active_only:
        cond = cond & F.col("active")
    return accounts.filter(cond).select(F.col("id").alias("account_id"), "account_type", F.col("company_id").alias("account_company_id"))


# Largest number of rows a size-checked side may have to be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join with a side expected to be small: it is counted first and broadcast only when it
    holds at most ``limit`` rows; beyond that the planner's shuffle join is used."""
    small_rows = small.count()
    return big.join(F.broadcast(small) if small_rows <= limit else small, on, how)


def on_accounts(lines: DataFrame, account_ids: DataFrame) -> DataFrame:
    """Lines whose account is in ``account_ids``: a semi join with the (size-checked)
    account ids, so the lines keep their partitioning."""
    return join_small(lines, account_ids.select("account_id").distinct(), "account_id", "left_semi")


def open_receivables(move_lines: DataFrame, accounts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Open receivable lines: not cancelled, on receivable accounts, without full reconciliation,
    not a section line; adds ``balance`` and ``due = coalesce(date_maturity, date)``."""
    receivable = accounts_of_types(accounts, [RECEIVABLE])
    need = list(dict.fromkeys([*cols, "account_id", "debit", "credit", "date", "date_maturity"]))
    lines = move_lines.filter(
        not_section() & (F.col("state") != "cancel") & F.col("full_reconcile_id").isNull()
    ).select("id", *need)
    lines = on_accounts(lines, receivable).dropDuplicates(["id"])
    return lines.withColumn("balance", signed_balance()).withColumn(
        "due", F.coalesce("date_maturity", "date")
    )


def distinct_settlements(partial_reconciles: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Partial settlements with repeated ids removed."""
    df = partial_reconciles
    if cols is not None:
        df = df.select(*dict.fromkeys(["id", *cols]))
    return df.dropDuplicates(["id"])


def company_currencies(accounts: DataFrame, mapping: dict[int, int] = COMPANY_CURRENCIES) -> DataFrame:
    """Small table (company_id, company_currency_id) of every company with a chart of accounts."""
    currency = F.lit(DEFAULT_CURRENCY).cast("bigint")
    for company, other in mapping.items():
        currency = F.when(F.col("company_id") == company, F.lit(other).cast("bigint")).otherwise(currency)
    return accounts.select("company_id").distinct().withColumn("company_currency_id", currency)


def dunning_levels(companies: DataFrame, delays: Sequence[int] = (15, 30, 40)) -> DataFrame:
    """The dunning plan of each company in ``companies`` (company_id): level ids ``10 * company +
    rank`` with their delays, ranked by delay, and each level's successor."""
    levels = F.array(*(F.struct(F.lit(rank).alias("level_rank"), F.lit(int(delay)).alias("delay")) for rank, delay in enumerate(sorted(delays), 1)))
    plan = companies.select("company_id").distinct().select("company_id", F.inline(levels))
    level_id = F.col("company_id") * 10 + F.col("level_rank")
    return plan.select(level_id.alias("level_id"), "company_id", "level_rank", "delay", F.when(F.col("level_rank") < len(delays), level_id + 1).alias("next_level_id"))


def sequence_numbers(rows: DataFrame, order: Sequence[str], out: str = "seq") -> DataFrame:
    """Numbers rows 1..n in ``order`` (which must be a total order) without one global task.

    The rows are range-sorted, each partition counts its rows, the small table of
    per-partition counts gives each partition its offset, and every row adds its
    position inside its partition. The sorted rows are checkpointed to the shared
    checkpoint folder first, so counts and rows come from the same materialisation.
    """
    from pyspark.sql import Window

    from ..session import checkpoint_root

    checkpoint_root(rows.sparkSession)
    tagged = (
        rows.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint()
    )
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(out, F.col("_off") + F.col("_pos") + 1).drop("_pid", "_pos", "_off")


def format_number(prefix: str, n: Column, padding: int) -> Column:
    """``prefix`` followed by ``n`` left-padded with zeros to at least ``padding`` digits."""
    digits = n.cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(digits) >= padding, digits).otherwise(F.lpad(digits, padding, "0")))


@dataclass(frozen=True)
class Scope:
    """Which ledger lines a report covers. ``date_mode``: ``strict`` keeps the range;
    ``opening`` keeps lines before ``date_from``; ``carry_forward`` keeps lines from
    ``date_from`` on, plus earlier lines of accounts that carry their balance forward."""

    date_from: dt.date | None = None
    date_to: dt.date | None = None
    date_mode: str = "strict"
    states: tuple[str, ...] | None = ("posted",)
    company_ids: tuple[int, ...] | None = None
    journal_ids: tuple[int, ...] | None = None
    account_ids: tuple[int, ...] | None = None
    account_tag_ids: tuple[int, ...] | None = None
    analytic_account_ids: tuple[int, ...] | None = None
    partner_ids: tuple[int, ...] | None = None
    partner_category_ids: tuple[int, ...] | None = None


def ledger_scope(move_lines: DataFrame, scope: Scope, accounts: DataFrame | None = None, partners: DataFrame | None = None) -> DataFrame:
    """Ledger lines in ``scope``; cancelled entries and section lines always drop. Tag and
    category filters go through the (small) accounts and partners tables as semi joins."""
    cond = not_section() & (F.col("state") != "cancel")
    if scope.states is not None:
        cond = cond & F.col("state").isin(list(scope.states))
    d = F.col("date")
    if scope.date_mode == "opening" and scope.date_from is not None:
        cond = cond & (d < F.lit(scope.date_from))
    elif scope.date_mode == "strict":
        if scope.date_from is not None:
            cond = cond & (d >= F.lit(scope.date_from))
        if scope.date_to is not None:
            cond = cond & (d <= F.lit(scope.date_to))
    elif scope.date_to is not None:
        cond = cond & (d <= F.lit(scope.date_to))
    for col, values in (
        ("company_id", scope.company_ids),
        ("journal_id", scope.journal_ids),
        ("account_id", scope.account_ids),
        ("partner_id", scope.partner_ids),
    ):
        if values is not None:
            cond = cond & F.col(col).isin(list(values))
    if scope.analytic_account_ids is not None:
        keys = F.map_keys(F.from_json(F.col("analytic_distribution"), "map<string,string>"))
        wanted = F.array(*[F.lit(str(a)) for a in scope.analytic_account_ids])
        cond = cond & F.coalesce(F.arrays_overlap(keys, wanted), F.lit(False))
    lines = move_lines.filter(cond)
    if scope.date_mode == "carry_forward" and scope.date_from is not None:
        if accounts is None:
            raise ValueError("carry_forward needs the accounts table")
        carried = accounts.filter(F.col("include_initial_balance")).select(F.col("id").alias("account_id"), F.lit(True).alias("_carry"))
        lines = lines.join(carried, "account_id", "left").filter((d >= F.lit(scope.date_from)) | F.coalesce("_carry", F.lit(False))).drop("_carry")
    if scope.account_tag_ids is not None:
        if accounts is None:
            raise ValueError("account tags need the accounts table")
        tagged = accounts.filter(F.arrays_overlap("tag_ids", F.array(*[F.lit(t) for t in scope.account_tag_ids]))).select(F.col("id").alias("account_id"))
        lines = lines.join(tagged, "account_id", "left_semi")
    if scope.partner_category_ids is not None:
        if partners is None:
            raise ValueError("partner categories need the partners table")
        cats = partners.filter(F.arrays_overlap("category_ids", F.array(*[F.lit(c) for c in scope.partner_category_ids]))).select(F.col("id").alias("partner_id"))
        lines = lines.join(cats, "partner_id", "left_semi")
    return lines.dropDuplicates(["id"])


def open_items(lines: DataFrame, partial_reconciles: DataFrame, as_of: dt.date) -> DataFrame:
    """Lines open at ``as_of``: without full reconciliation, or touched by a settlement dated
    after ``as_of``."""
    s = distinct_settlements(partial_reconciles, ["debit_move_id", "credit_move_id", "max_date"]).filter(F.col("max_date") > F.lit(as_of))
    later = s.select(F.explode(F.array("debit_move_id", "credit_move_id")).alias("id")).distinct().withColumn("_later", F.lit(True))
    return lines.join(later, "id", "left").filter(F.col("full_reconcile_id").isNull() | F.coalesce("_later", F.lit(False))).drop("_later")
