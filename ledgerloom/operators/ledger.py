"""Ledger reports: trial balance, general and partner ledgers, ageing, day book, taxes, journals.

Each report is one lazy plan over the distinct ledger lines. Running balances use a
two-level prefix sum so that a hot account or partner is spread over many tasks:
daily totals are small and get a running sum per account; the lines of each
(account, day) get their own running sum; the two are added.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import money, money_sum
from ..functions.text import join_nonblank
from .core import PAYABLE, RECEIVABLE, accounts_of_types, distinct_settlements, ledger_lines, on_accounts

GL_COLUMNS = [
    "account_id",
    "row_type",
    "line_id",
    "date",
    "move_name",
    "partner_id",
    "debit",
    "credit",
    "balance",
    "cumulated",
]


def trial_balance(move_lines: DataFrame, accounts: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Debit, credit and balance per active account with movement in the range."""
    lines = ledger_lines(move_lines, ["account_id", "debit", "credit"], date_from, date_to)
    per_account = lines.groupBy("account_id").agg(
        money_sum("debit").alias("debit"),
        money_sum("credit").alias("credit"),
        F.count_if((F.col("debit") != 0) | (F.col("credit") != 0)).alias("moving"),
    )
    active = accounts.filter(F.col("active")).select(F.col("id").alias("account_id"), "code", "name")
    return (
        per_account.filter(F.col("moving") > 0)
        .join(active, "account_id")
        .select("account_id", "code", "name", "debit", "credit", money(F.col("debit") - F.col("credit")).alias("balance"))
    )


#: Entries of one day whose lines on one account or partner are summed in one task, in bits of the entry id.
RANGE_BITS = 20


def with_ranges(move_lines: DataFrame) -> DataFrame:
    """Adds ``_range``, which parts the entries of a day by their ids."""
    return move_lines.withColumn("_range", F.shiftright("move_id", RANGE_BITS))


def running_sum(lines: DataFrame, group: str, order: list[str], value: str = "balance", out: str = "cumulated", totals: DataFrame | None = None) -> DataFrame:
    """Running sum of ``value`` per ``group`` in ``order``, whose first two columns are the day and
    the ``_range`` of entries within it.

    Two levels: a running sum of the totals of ranges per group, plus a running sum within
    each range. A group holding a third of all rows, or most rows of one day, is thereby
    spread over tasks. ``lines`` should be clustered by group, day and range so that both
    levels reuse that partitioning; ``totals`` may give the ranges' totals (``_total``) when
    they cover more days than ``lines``.
    """
    ranges = order[:2]
    if totals is None:
        totals = lines.groupBy(group, *ranges).agg(F.sum(value).alias("_total"))
    w_ranges = Window.partitionBy(group).orderBy(*[F.col(c).asc_nulls_last() for c in ranges]).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(group, *ranges, F.coalesce(F.sum("_total").over(w_ranges), F.lit(0)).alias("_before"))
    w_within = (
        Window.partitionBy(group, *ranges)
        .orderBy(*[F.col(c).asc_nulls_last() for c in order[2:]])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = lines.withColumn("_within", F.sum(value).over(w_within))
    return (
        within.join(before, [group, *ranges], "left")
        .withColumn(out, money(F.col("_before") + F.col("_within")))
        .drop("_before", "_within")
    )


def general_ledger(
    move_lines: DataFrame,
    accounts: DataFrame,
    date_from: dt.date,
    date_to: dt.date,
    account_ids: DataFrame | None = None,
) -> DataFrame:
    """Per account: an opening row (lines before ``date_from``), then every line of the range
    with a running balance that starts from the opening.

    The lines up to ``date_to`` are shuffled once, by account, day and range of entries: repeated
    rows are removed, totals formed and the running sums within a range taken inside that
    partitioning. Totals over all history give both the opening rows and the balance carried
    into each range."""
    cols = ["account_id", "date", "_range", "move_id", "move_name", "partner_id", "debit", "credit"]
    lines = ledger_lines(with_ranges(move_lines), cols, date_to=date_to, cluster=["account_id", "date", "_range"])
    known = accounts.select(F.col("id").alias("account_id"))
    lines = on_accounts(lines, known if account_ids is None else account_ids)
    totals = lines.groupBy("account_id", "date", "_range").agg(
        F.sum("debit").alias("_d"), F.sum("credit").alias("_c"), F.sum("balance").alias("_total")
    )
    # Conditional sums (not a filter) keep the totals' plan identical to the one the
    # running sum uses, so both read the same shuffle.
    before_start = F.col("date") < F.lit(date_from)
    opening = (
        totals.groupBy("account_id")
        .agg(
            money_sum(F.when(before_start, F.col("_d"))).alias("debit"),
            money_sum(F.when(before_start, F.col("_c"))).alias("credit"),
            F.count_if(before_start).alias("_days"),
        )
        .filter(F.col("_days") > 0)
        .withColumn("balance", money(F.col("debit") - F.col("credit")))
        .drop("_days")
    )
    period = lines.filter(F.col("date") >= F.lit(date_from))
    ran = running_sum(period, "account_id", ["date", "_range", "move_id", "id"], totals=totals)
    line_rows = ran.select(
        "account_id",
        F.lit("line").alias("row_type"),
        F.col("id").alias("line_id"),
        "date",
        "move_name",
        "partner_id",
        "debit",
        "credit",
        money("balance").alias("balance"),
        "cumulated",
        F.col("move_id").alias("_move_id"),
    )
    opening_rows = opening.select(
        "account_id",
        F.lit("opening").alias("row_type"),
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("string").alias("move_name"),
        F.lit(None).cast("bigint").alias("partner_id"),
        "debit",
        "credit",
        "balance",
        F.col("balance").alias("cumulated"),
        F.lit(None).cast("bigint").alias("_move_id"),
    )
    return (
        opening_rows.unionByName(line_rows)
        .orderBy(
            "account_id",
            F.when(F.col("row_type") == "opening", 0).otherwise(1),
            F.col("date").asc_nulls_first(),
            "_move_id",
            "line_id",
        )
        .select(*GL_COLUMNS)
    )


def general_ledger_totals(move_lines: DataFrame, accounts: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Account totals of the general ledger, the opening included."""
    lines = ledger_lines(move_lines, ["account_id", "debit", "credit"], date_to=date_to)
    totals = lines.groupBy("account_id").agg(money_sum("debit").alias("debit"), money_sum("credit").alias("credit"))
    named = accounts.select(F.col("id").alias("account_id"), "code", "name")
    return totals.join(named, "account_id").select(
        "account_id", "code", "name", "debit", "credit", money(F.col("debit") - F.col("credit")).alias("balance")
    )


def book_accounts(move_lines: DataFrame, accounts: DataFrame, journal_type: str) -> DataFrame:
    """Liquidity (asset_cash) accounts that carry a ledger line of a journal of ``journal_type``."""
    cash_accounts = accounts_of_types(accounts, ["asset_cash"])
    used = ledger_lines(move_lines, ["account_id"], where=F.col("journal_type") == journal_type)
    return on_accounts(used, cash_accounts).select("account_id").distinct()


def liquidity_book(move_lines: DataFrame, accounts: DataFrame, journal_type: str, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """General ledger with opening rows on the liquidity accounts of cash or bank journals;
    every line on those accounts counts, whatever its journal."""
    return general_ledger(move_lines, accounts, date_from, date_to, account_ids=book_accounts(move_lines, accounts, journal_type))


def partner_lines(
    move_lines: DataFrame, accounts: DataFrame, date_from: dt.date, date_to: dt.date, cols: list[str], cluster: list[str] | None = None
) -> DataFrame:
    """Lines on active receivable or payable accounts, with a partner, not fully reconciled."""
    accts = accounts_of_types(accounts, [RECEIVABLE, PAYABLE], active_only=True)
    lines = ledger_lines(
        move_lines,
        list(dict.fromkeys(["account_id", "partner_id", "debit", "credit", *cols])),
        date_from,
        date_to,
        where=F.col("partner_id").isNotNull() & F.col("full_reconcile_id").isNull(),
        cluster=cluster,
    )
    return on_accounts(lines, accts)


def partner_ledger(move_lines: DataFrame, accounts: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Receivable and payable lines per partner with a running total, no opening row."""
    cols = ["date", "_range", "move_id", "move_name", "ref", "name", "journal_code"]
    lines = partner_lines(with_ranges(move_lines), accounts, date_from, date_to, cols, cluster=["partner_id", "date", "_range"])
    ran = running_sum(lines, "partner_id", ["date", "_range", "move_id", "id"], out="progress")
    return ran.select(
        "partner_id",
        F.col("id").alias("line_id"),
        "date",
        "journal_code",
        "account_id",
        join_nonblank("-", F.col("move_name"), F.col("ref"), F.col("name")).alias("label"),
        "debit",
        "credit",
        money("balance").alias("balance"),
        "progress",
    )


def partner_totals(move_lines: DataFrame, accounts: DataFrame, partners: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Debit, credit and balance per partner on receivable and payable accounts, with ref and
    name."""
    lines = partner_lines(move_lines, accounts, date_from, date_to, [])
    totals = lines.groupBy("partner_id").agg(money_sum("debit").alias("debit"), money_sum("credit").alias("credit"))
    names = partners.select(F.col("id").alias("partner_id"), "ref", "name")
    return totals.join(names, "partner_id", "left").select(
        "partner_id", "ref", "name", "debit", "credit", money(F.col("debit") - F.col("credit")).alias("balance")
    )


BUCKETS = ["not_due", "1-30", "31-60", "61-90", "91-120", "older"]


def age_bucket(days: Column, period: int) -> Column:
    """Overdue bucket label for ``days`` past due with periods of ``period`` days."""
    p = period
    return (
        F.when(days <= 0, "not_due")
        .when(days <= p, f"1-{p}")
        .when(days <= 2 * p, f"{p + 1}-{2 * p}")
        .when(days <= 3 * p, f"{2 * p + 1}-{3 * p}")
        .when(days <= 4 * p, f"{3 * p + 1}-{4 * p}")
        .otherwise("older")
    )


def settlement_effects(partial_reconciles: DataFrame, as_of: dt.date) -> DataFrame:
    """Per line id: the settled amount up to ``as_of`` (credit side adds, debit side subtracts)
    and whether a settlement after ``as_of`` touches it. Aggregated before any join."""
    s = distinct_settlements(partial_reconciles, ["debit_move_id", "credit_move_id", "amount", "max_date"])
    legs = s.select(
        F.explode(
            F.array(
                F.struct(F.col("debit_move_id").alias("line_id"), (-F.col("amount")).alias("signed")),
                F.struct(F.col("credit_move_id").alias("line_id"), F.col("amount").alias("signed")),
            )
        ).alias("leg"),
        "max_date",
    ).select("leg.line_id", "leg.signed", "max_date")
    on_time = F.col("max_date") <= F.lit(as_of)
    return legs.groupBy("line_id").agg(
        F.sum(F.when(on_time, F.col("signed"))).alias("settled"),
        F.max(~on_time).alias("settled_later"),
    )


def lines_with_residual(
    move_lines: DataFrame, partial_reconciles: DataFrame, accounts: DataFrame, as_of: dt.date, account_types: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Lines on accounts of ``account_types`` that are open at ``as_of``: ``columns``, ``balance`` and
    ``residual``, the part of the balance that is not settled by then."""
    needed = ["account_id", "debit", "credit", "full_reconcile_id", *columns]
    lines = ledger_lines(move_lines, needed, date_to=as_of, where=F.col("debit") != F.col("credit"))
    lines = on_accounts(lines, accounts_of_types(accounts, list(account_types)))
    effects = settlement_effects(partial_reconciles, as_of).withColumnRenamed("line_id", "id")
    joined = lines.join(effects, "id", "left").filter(
        F.col("full_reconcile_id").isNull() | F.coalesce(F.col("settled_later"), F.lit(False))
    )
    return joined.withColumn("residual", money(F.col("balance") + F.coalesce(F.col("settled"), F.lit(0)))).filter(F.col("residual") != 0)


def aged_items(
    move_lines: DataFrame, partial_reconciles: DataFrame, accounts: DataFrame, as_of: dt.date, period: int = 30, account_types=(RECEIVABLE,)
) -> DataFrame:
    """Open receivable (or, with ``account_types``, payable) lines at ``as_of`` with their
    residual amount and overdue bucket."""
    columns = ["company_id", "partner_id", "date", "date_maturity"]
    days = F.datediff(F.lit(as_of), F.coalesce("date_maturity", "date"))
    return lines_with_residual(move_lines, partial_reconciles, accounts, as_of, account_types, columns).select(
        F.col("id").alias("line_id"),
        "company_id",
        "partner_id",
        "residual",
        days.cast("int").alias("days"),
        age_bucket(days, period).alias("bucket"),
    )


AGED_COLUMNS = ["not_due", "b1_30", "b31_60", "b61_90", "b91_120", "older"]


def aged_balance(items: DataFrame, partners: DataFrame, period: int = 30) -> DataFrame:
    """Six buckets and a total per (company, partner) plus a total row per company, sorted
    by upper-cased partner name within each company."""
    labels = [age_bucket(F.lit(d), period) for d in (0, 1, period + 1, 2 * period + 1, 3 * period + 1, 4 * period + 1)]
    sums = [money_sum(F.when(F.col("bucket") == lab, F.col("residual"))).alias(col) for lab, col in zip(labels, AGED_COLUMNS)]
    per_partner = items.groupBy("company_id", "partner_id").agg(*sums)
    nonzero = F.lit(False)
    for c in AGED_COLUMNS:
        nonzero = nonzero | (F.col(c) != 0)
    per_partner = per_partner.filter(nonzero)
    names = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("_name"))
    name = F.when(F.col("partner_id").isNull(), F.lit("Unknown Partner")).otherwise(F.col("_name"))
    short = F.when(F.length(name) >= 45, F.concat(F.substring(name, 1, 40), F.lit("..."))).otherwise(name)
    partner_rows = per_partner.join(names, "partner_id", "left").select(
        "company_id", F.lit("partner").alias("row_type"), "partner_id", short.alias("partner_name"), *AGED_COLUMNS
    )
    total_rows = per_partner.groupBy("company_id").agg(*[money_sum(c).alias(c) for c in AGED_COLUMNS]).select(
        "company_id",
        F.lit("total").alias("row_type"),
        F.lit(None).cast("bigint").alias("partner_id"),
        F.lit(None).cast("string").alias("partner_name"),
        *AGED_COLUMNS,
    )
    total = sum((F.col(c) for c in AGED_COLUMNS[1:]), F.col(AGED_COLUMNS[0]))
    return (
        partner_rows.unionByName(total_rows)
        .withColumn("total", money(total))
        .orderBy(
            "company_id",
            F.when(F.col("row_type") == "total", 1).otherwise(0),
            F.upper("partner_name").asc_nulls_last(),
            "partner_id",
        )
    )


def day_book(move_lines: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Line count, debit, credit and balance per day with lines."""
    lines = ledger_lines(move_lines, ["date", "debit", "credit"], date_from, date_to)
    return lines.groupBy("date").agg(
        F.count("*").alias("line_count"),
        money_sum("debit").alias("debit"),
        money_sum("credit").alias("credit"),
        money_sum("balance").alias("balance"),
    )


def journal_audit(move_lines: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Every line per journal with journal totals, lines ordered by date, entry name, id."""
    lines = ledger_lines(
        move_lines, ["journal_id", "date", "move_name", "account_id", "partner_id", "name", "debit", "credit"], date_from, date_to
    )
    line_rows = lines.select(
        "journal_id",
        F.lit("line").alias("row_type"),
        F.col("id").alias("line_id"),
        "date",
        "move_name",
        "account_id",
        "partner_id",
        F.col("name").alias("label"),
        "debit",
        "credit",
    )
    totals = lines.groupBy("journal_id").agg(money_sum("debit").alias("debit"), money_sum("credit").alias("credit")).select(
        "journal_id",
        F.lit("total").alias("row_type"),
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("string").alias("move_name"),
        F.lit(None).cast("bigint").alias("account_id"),
        F.lit(None).cast("bigint").alias("partner_id"),
        F.lit(None).cast("string").alias("label"),
        "debit",
        "credit",
    )
    return line_rows.unionByName(totals).orderBy(
        "journal_id", F.when(F.col("row_type") == "total", 1).otherwise(0), "date", "move_name", "line_id"
    )


def reported_taxes(taxes: DataFrame) -> DataFrame:
    """Taxes shown in the tax report: active plain taxes of sale or purchase use, and the
    ``none``-use children of active group taxes, which take the group's use."""
    active = taxes.filter(F.col("active"))
    plain = active.filter((F.size("children_tax_ids") == 0) & (F.col("type_tax_use") != "none")).select(
        F.col("id").alias("tax_id"), "name", F.col("type_tax_use").alias("tax_use")
    )
    groups = active.filter(F.size("children_tax_ids") > 0).select(
        F.explode("children_tax_ids").alias("tax_id"), F.col("type_tax_use").alias("tax_use")
    )
    children = groups.join(
        taxes.filter(F.col("type_tax_use") == "none").select(F.col("id").alias("tax_id"), "name"), "tax_id"
    ).select("tax_id", "name", "tax_use")
    return plain.unionByName(children).filter(F.col("tax_use").isin("sale", "purchase")).distinct()


def _tax_amounts(lines: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    tax_side = lines.filter(F.col("tax_line_id").isNotNull()).groupBy(*keys, F.col("tax_line_id").alias("tax_id")).agg(
        F.sum("balance").alias("tax_sum")
    )
    base_side = (
        lines.filter(F.size("tax_ids") > 0)
        .select(*keys, F.explode(F.array_distinct("tax_ids")).alias("tax_id"), "balance")
        .groupBy(*keys, "tax_id")
        .agg(F.sum("balance").alias("base_sum"))
    )
    return tax_side, base_side


def tax_report(move_lines: DataFrame, taxes: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Net and tax amounts per reported sale or purchase tax; taxes without tax amount drop."""
    lines = ledger_lines(move_lines, ["debit", "credit", "tax_line_id", "tax_ids"], date_from, date_to)
    tax_side, base_side = _tax_amounts(lines, [])
    return (
        reported_taxes(taxes)
        .join(tax_side, "tax_id", "left")
        .join(base_side, "tax_id", "left")
        .select(
            "tax_id",
            "name",
            "tax_use",
            money(F.abs(F.coalesce("base_sum", F.lit(0)))).alias("net_amount"),
            money(F.abs(F.coalesce("tax_sum", F.lit(0)))).alias("tax_amount"),
        )
        .filter(F.col("tax_amount") != 0)
    )


def journal_tax_summary(move_lines: DataFrame, taxes: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Base and tax amounts per journal and tax, negated in sale journals."""
    lines = ledger_lines(move_lines, ["journal_id", "journal_type", "debit", "credit", "tax_line_id", "tax_ids"], date_from, date_to)
    tax_side, base_side = _tax_amounts(lines, ["journal_id"])
    journal_sign = lines.groupBy("journal_id").agg(F.max(F.col("journal_type") == "sale").alias("is_sale"))
    sign = F.when(F.col("is_sale"), F.lit(-1)).otherwise(F.lit(1))
    names = taxes.select(F.col("id").alias("tax_id"), F.col("name").alias("tax_name"))
    return (
        base_side.join(tax_side, ["journal_id", "tax_id"], "left")
        .join(journal_sign, "journal_id")
        .join(names, "tax_id", "left")
        .select(
            "journal_id",
            "tax_id",
            "tax_name",
            money(F.col("base_sum") * sign).alias("base_amount"),
            money(F.coalesce("tax_sum", F.lit(0)) * sign).alias("tax_amount"),
        )
    )


def period_lock_blockers(move_lines: DataFrame, lock_date: dt.date) -> DataFrame:
    """Draft entries dated on or before the lock date."""
    drafts = move_lines.filter(F.col("state") == "draft").select("id", "move_id", "company_id", "date", "debit").dropDuplicates(["id"])
    return (
        drafts.groupBy("move_id")
        .agg(F.min("company_id").alias("company_id"), F.min("date").alias("date"), F.count("*").alias("line_count"), money_sum("debit").alias("amount"))
        .filter(F.col("date") <= F.lit(lock_date))
        .select("company_id", "move_id", "date", "line_count", "amount")
    )


def period_lock(accounts: DataFrame, move_lines: DataFrame, bank_lines: DataFrame, lock_date: dt.date) -> DataFrame:
    """Per company: draft entries and unreconciled bank lines up to the lock date, which both
    block it. Bank lines count if their entry exists and is not cancelled."""
    drafts = move_lines.filter((F.col("state") == "draft") & (F.col("date") <= F.lit(lock_date)))
    drafts = drafts.select("company_id", "move_id").distinct().groupBy("company_id").agg(F.count("*").alias("draft_entries"))
    live = move_lines.filter(F.col("state").isin("draft", "posted")).select("move_id")
    open_lines = bank_lines.filter(~F.col("is_reconciled") & (F.col("date") <= F.lit(lock_date))).join(live, "move_id", "left_semi")
    open_lines = open_lines.groupBy("company_id").agg(F.count("*").alias("unreconciled_lines"))
    out = accounts.select("company_id").distinct().join(drafts, "company_id", "left").join(open_lines, "company_id", "left").fillna(0)
    return out.withColumn("lockable", (F.col("draft_entries") == 0) & (F.col("unreconciled_lines") == 0))


def period_close_check(move_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per company and month: posted balance check, draft entries, open receivables."""
    receivable = accounts_of_types(accounts, [RECEIVABLE]).select("account_id", F.lit(True).alias("is_receivable"))
    lines = ledger_lines(
        move_lines,
        ["company_id", "date", "state", "move_id", "account_id", "debit", "credit", "full_reconcile_id"],
        states=None,
    )
    lines = lines.join(receivable, "account_id", "left")
    posted = F.col("state") == "posted"
    agg = lines.groupBy("company_id", F.trunc("date", "month").alias("month")).agg(
        money_sum(F.when(posted, F.col("debit"))).alias("posted_debit"),
        money_sum(F.when(posted, F.col("credit"))).alias("posted_credit"),
        F.count_distinct(F.when(F.col("state") == "draft", F.col("move_id"))).alias("draft_entries"),
        money_sum(
            F.when(posted & F.coalesce("is_receivable", F.lit(False)) & F.col("full_reconcile_id").isNull(), F.col("balance"))
        ).alias("open_receivable"),
    )
    return agg.withColumn("balanced", F.col("posted_debit") == F.col("posted_credit"))

