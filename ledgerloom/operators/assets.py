"""Fixed assets and deferred revenue: depreciation boards, residuals, disposals, postings.

A board is computed inside each asset's row: ``sequence`` and ``aggregate`` build the
dates and amounts as arrays, and ``posexplode`` turns them into rows. No shuffle is
needed to build a board, so the work scales with the number of assets and rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import clamped_chain_array
from ..functions.money import MONEY, money, money_sum, round_money

BOARD_COLUMNS = ["asset_id", "sequence", "depreciation_date", "amount", "remaining_value", "depreciated_value"]


def with_posted_summary(assets: DataFrame) -> DataFrame:
    """Adds ``posted_count``, ``posted_amount``, ``last_posted_date`` and ``residual0``
    (value - salvage - posted amounts)."""
    amounts = F.transform("posted_lines", lambda r: r["amount"])
    posted_amount = F.aggregate(amounts, F.lit(0).cast(MONEY), lambda acc, x: (acc + F.coalesce(x, F.lit(0))).cast(MONEY))
    return (
        assets.withColumn("posted_count", F.size("posted_lines"))
        .withColumn("posted_amount", posted_amount)
        .withColumn("last_posted_date", F.array_max(F.transform("posted_lines", lambda r: r["depreciation_date"])))
        .withColumn("residual0", money(F.col("value") - F.col("salvage_value") - F.col("posted_amount")))
    )


def running_assets(assets: DataFrame, method: str, prorata: bool = False) -> DataFrame:
    """Active, open assets of ``method`` with a positive number of periods counted by number."""
    return assets.filter(
        F.col("active")
        & (F.col("state") == "open")
        & (F.col("method") == method)
        & (F.col("prorata") == F.lit(prorata))
        & (F.col("method_time") == "number")
        & (F.col("method_number") > 0)
    )


def first_new_date(period: Column) -> Column:
    """First unposted date: last posted date plus a period; else the manual date in manual
    mode; else the end of the purchase month (31 December for yearly periods)."""
    default_end = F.when(period == 12, F.make_date(F.year("date"), F.lit(12), F.lit(31))).otherwise(F.last_day("date"))
    return (
        F.when(F.col("posted_count") > 0, F.add_months("last_posted_date", period))
        .when(F.col("first_depreciation_mode") == "manual", F.col("first_depreciation_manual_date"))
        .otherwise(default_end)
    )


def board_dates(start: Column, period: Column, count: Column) -> Column:
    """``count`` dates from ``start``, each a period after the previous one with the day
    clamped; in last-day-of-period mode (periods other than a year) every date is a month end."""
    month_ends = F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), lambda k: F.last_day(F.add_months(start, k * period)))
    month_end_mode = (F.col("first_depreciation_mode") == "last_day_period") & (period != 12)
    return F.when(count <= 0, F.array().cast("array<date>")).when(month_end_mode, month_ends).otherwise(
        clamped_chain_array(start, period, count)
    )


def _with_remaining(board: DataFrame) -> DataFrame:
    """remaining = residual0 - amounts so far (a cumulative sum inside the asset's rows)."""
    return board.withColumn("remaining_value", money(F.col("residual0") - F.col("_cum"))).withColumn(
        "depreciated_value", money(F.col("value") - F.col("salvage_value") - F.col("remaining_value"))
    )


def linear_board(assets: DataFrame) -> DataFrame:
    """Remaining straight-line rows of running linear assets after their posted rows."""
    a = with_posted_summary(running_assets(assets, "linear"))
    n = F.col("method_number") - F.col("posted_count")
    a = a.filter(n > 0).withColumn("_n", n)
    step = round_money(F.col("residual0") / F.col("_n"))
    amounts = F.transform(
        F.sequence(F.lit(1), F.col("_n")),
        lambda k: F.when(k == F.col("_n"), F.col("residual0") - step * (F.col("_n") - 1)).otherwise(step).cast(MONEY),
    )
    cum = F.transform(F.sequence(F.lit(1), F.col("_n")), lambda k: F.when(k == F.col("_n"), F.col("residual0")).otherwise(step * k))
    dates = board_dates(first_new_date(F.col("method_period")), F.col("method_period"), F.col("_n"))
    zipped = F.arrays_zip(dates.alias("d"), amounts.alias("a"), cum.alias("c"))
    rows = a.select("*", F.posexplode(zipped).alias("_k", "_r")).select(
        "*",
        (F.col("posted_count") + 1 + F.col("_k")).cast("int").alias("sequence"),
        F.col("_r.d").alias("depreciation_date"),
        F.col("_r.a").alias("amount"),
        F.col("_r.c").alias("_cum"),
    )
    return _with_remaining(rows).select(F.col("id").alias("asset_id"), *BOARD_COLUMNS[1:], *_CARRY)


_CARRY = ["company_id", "category_id", "partner_id", "expense_account_id", "depreciation_account_id", "currency_id"]


def degressive_board(assets: DataFrame) -> DataFrame:
    """Remaining declining-balance rows: each row is the remaining value times the factor,
    rounded at every step; the last row takes what is left."""
    a = with_posted_summary(running_assets(assets, "degressive"))
    n = F.col("method_number") - F.col("posted_count")
    a = a.filter(n > 0).withColumn("_n", n)
    init = F.struct(F.array().cast("array<struct<a:decimal(18,2),r:decimal(18,2)>>").alias("rows"), F.col("residual0").alias("rem"))

    def step(acc: Column, k: Column) -> Column:
        amount = F.when(k == F.col("_n"), acc["rem"]).otherwise(round_money(acc["rem"] * F.col("method_progress_factor"))).cast(MONEY)
        rem = (acc["rem"] - amount).cast(MONEY)
        return F.struct(F.concat(acc["rows"], F.array(F.struct(amount.alias("a"), rem.alias("r")))).alias("rows"), rem.alias("rem"))

    folded = F.aggregate(F.sequence(F.lit(1), F.col("_n")), init, step)["rows"]
    dates = board_dates(first_new_date(F.col("method_period")), F.col("method_period"), F.col("_n"))
    zipped = F.arrays_zip(dates.alias("d"), folded.alias("x"))
    rows = a.select("*", F.posexplode(zipped).alias("_k", "_r")).select(
        F.col("id").alias("asset_id"),
        (F.col("posted_count") + 1 + F.col("_k")).cast("int").alias("sequence"),
        F.col("_r.d").alias("depreciation_date"),
        F.col("_r.x.a").alias("amount"),
        F.col("_r.x.r").alias("remaining_value"),
        *_CARRY,
    )
    return rows


def prorata_fraction() -> Column:
    """Share of the first period left from the purchase day (included): days left in the
    purchase month over its days, or for yearly periods days to 31 December over 365/366,
    the leap year taken from the first depreciation date's year."""
    month_days = F.dayofmonth(F.last_day("date"))
    month_left = month_days - F.dayofmonth("date") + 1
    year_end = F.make_date(F.year("date"), F.lit(12), F.lit(31))
    year_left = F.datediff(year_end, F.col("date")) + 1
    year_days = F.when(F.year(year_end) % 4 == 0, F.lit(366)).otherwise(F.lit(365))
    return F.when(F.col("method_period") == 12, year_left / year_days).otherwise(month_left / month_days)


def posted_rows(assets: DataFrame) -> DataFrame:
    """The board rows that are posted, with what each leaves to depreciate."""
    rows = F.array_sort(F.transform("posted_lines", lambda r: F.struct(r["depreciation_date"].alias("d"), r["sequence"].alias("k"), r["amount"].alias("a"))))
    base = (F.col("value") - F.col("salvage_value")).cast(MONEY)
    upto = lambda at: F.aggregate(F.slice("_rows", 1, at), F.lit(0).cast(MONEY), lambda sum_, r: (sum_ + F.coalesce(r["a"], F.lit(0))).cast(MONEY))
    left = F.transform("_rows", lambda r, at: F.struct(r["k"].alias("sequence"), r["d"].alias("depreciation_date"), r["a"].alias("amount"), (base - upto(at + 1)).cast(MONEY).alias("remaining_value")))
    return assets.withColumn("_rows", rows).select(F.col("id").alias("asset_id"), F.inline(left)).withColumn("posted", F.lit(True))


def prorata_board(assets: DataFrame) -> DataFrame:
    """Full schedules of running prorata assets: the rows already posted, then the others up to
    method_number + 1. A linear period takes what posted rows leave / method_number, a degressive one
    the remaining value times the factor; the first row of all is scaled by the day fraction of the
    first period, and the last takes what is left. Rows of nothing are left out."""
    running = assets.filter(F.col("active") & (F.col("state") == "open") & F.col("prorata") & (F.col("method_number") > 0))
    a = with_posted_summary(running).withColumn("_n", F.col("method_number") + 1 - F.col("posted_count")).filter("_n > 0")
    a = a.withColumn("_f", prorata_fraction().cast("decimal(20,10)"))
    init = F.struct(F.array().cast("array<struct<a:decimal(18,2),r:decimal(18,2)>>").alias("rows"), F.col("residual0").alias("rem"))

    def step(acc: Column, k: Column) -> Column:
        degressive = F.col("method") == "degressive"
        per_period = F.when(degressive, acc["rem"] * F.col("method_progress_factor")).otherwise(F.col("residual0") / F.col("method_number"))
        scaled = round_money(F.when(k + F.col("posted_count") == 1, per_period * F.col("_f")).otherwise(per_period))
        amount = F.when((k == F.col("_n")) | (F.abs(scaled) > F.abs(acc["rem"])), acc["rem"]).otherwise(scaled).cast(MONEY)
        rem = (acc["rem"] - amount).cast(MONEY)
        return F.struct(F.concat(acc["rows"], F.array(F.struct(amount.alias("a"), rem.alias("r")))).alias("rows"), rem.alias("rem"))

    folded = F.aggregate(F.sequence(F.lit(1), F.col("_n")), init, step)["rows"]
    dates = board_dates(first_new_date(F.col("method_period")), F.col("method_period"), F.col("_n"))
    planned = a.select("*", F.posexplode(F.arrays_zip(dates.alias("d"), folded.alias("x"))).alias("_k", "_r")).select(
        F.col("id").alias("asset_id"),
        (F.col("posted_count") + F.col("_k") + 1).cast("int").alias("sequence"),
        F.col("_r.d").alias("depreciation_date"),
        F.col("_r.x.a").alias("amount"),
        F.col("_r.x.r").alias("remaining_value"),
        F.lit(False).alias("posted"),
    )
    return posted_rows(running).unionByName(planned.filter("amount <> 0"))


def asset_residual(assets: DataFrame) -> DataFrame:
    """Residual value, posted row count and resulting state per asset."""
    a = with_posted_summary(assets)
    return a.select(
        F.col("id").alias("asset_id"),
        F.col("residual0").alias("residual"),
        F.col("posted_count").cast("int").alias("posted_count"),
        F.when((F.col("residual0") == 0) & (F.col("state") == "open"), F.lit("close")).otherwise(F.col("state")).alias("new_state"),
    )


def asset_disposal(assets: DataFrame, as_of: dt.date) -> DataFrame:
    """One final row for the whole residual of each running asset, replacing unposted rows."""
    a = with_posted_summary(assets.filter(F.col("active") & (F.col("state") == "open")))
    return a.filter(F.col("residual0") != 0).select(
        F.col("id").alias("asset_id"),
        (F.col("posted_count") + 1).cast("int").alias("sequence"),
        F.lit(as_of).alias("depreciation_date"),
        F.col("residual0").alias("amount"),
        F.lit(0).cast(MONEY).alias("remaining_value"),
    )


def two_legs(debit_account: Column, credit_account: Column, amount: Column) -> Column:
    """Array of two (account_id, debit, credit) legs for ``amount``; a negative amount swaps sides."""
    pos = amount > 0
    size = F.abs(amount).cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    return F.array(
        F.struct(debit_account.alias("account_id"), F.when(pos, size).otherwise(zero).alias("debit"), F.when(pos, zero).otherwise(size).alias("credit")),
        F.struct(credit_account.alias("account_id"), F.when(pos, zero).otherwise(size).alias("debit"), F.when(pos, size).otherwise(zero).alias("credit")),
    )


def depreciation_entries(board: DataFrame, as_of: dt.date) -> DataFrame:
    """Two legs per due board row: expense debited, accumulated depreciation credited."""
    due = board.filter(F.col("depreciation_date") <= F.lit(as_of))
    legs = two_legs(F.col("expense_account_id"), F.col("depreciation_account_id"), F.col("amount"))
    return due.select("asset_id", "sequence", F.col("depreciation_date").alias("date"), "partner_id", F.inline(legs)).select(
        "asset_id", "sequence", "account_id", "date", "partner_id", "debit", "credit"
    )


def depreciation_entries_grouped(board: DataFrame, as_of: dt.date) -> DataFrame:
    """One two-leg entry per category for all due rows, dated the run date."""
    due = board.filter(F.col("depreciation_date") <= F.lit(as_of))
    per_cat = due.groupBy("category_id").agg(
        F.sum("amount").alias("s"),
        F.min("expense_account_id").alias("expense_account_id"),
        F.min("depreciation_account_id").alias("depreciation_account_id"),
    )
    legs = two_legs(F.col("expense_account_id"), F.col("depreciation_account_id"), F.col("s"))
    return per_cat.filter(F.col("s") != 0).select("category_id", F.lit(as_of).alias("date"), F.inline(legs)).select(
        "category_id", "account_id", "date", "debit", "credit"
    )


def asset_analysis(assets: DataFrame, by: str = "category_id") -> DataFrame:
    """Per group of active assets (``by``: ``category_id``, ``company_id``, ``asset_id`` or
    ``month`` of purchase): gross value, posted and unposted amounts and counts."""
    a = with_posted_summary(assets.filter(F.col("active"))).withColumn("asset_id", F.col("id")).withColumn("month", F.trunc("date", "month"))
    extra = [F.min("category_name").alias("category_name")] if by == "category_id" else []
    return a.groupBy(by).agg(
        *extra,
        F.count("*").alias("asset_count"),
        money_sum("value").alias("gross_value"),
        money_sum("posted_amount").alias("posted_amount"),
        F.sum("posted_count").cast("bigint").alias("posted_count"),
        money_sum("residual0").alias("unposted_amount"),
        F.sum(F.greatest(F.col("method_number") - F.col("posted_count"), F.lit(0))).cast("bigint").alias("unposted_count"),
    )


def asset_reschedule(assets: DataFrame, changes: DataFrame) -> DataFrame:
    """Whole schedules of running assets under changed terms (``asset_id, method_number, method_period``):
    posted rows stay, the others are built anew. A change whose count does not exceed the posted
    count is rejected."""
    terms = changes.select(
        F.col("asset_id").alias("id"), F.col("method_number").alias("_new_number"), F.col("method_period").alias("_new_period")
    )
    changed = (
        assets.join(terms, "id")
        .filter(F.col("_new_number") > F.size("posted_lines"))
        .withColumn("method_number", F.col("_new_number"))
        .withColumn("method_period", F.coalesce("_new_period", "method_period"))
        .drop("_new_number", "_new_period")
    )
    columns = ["asset_id", "sequence", "depreciation_date", "amount", "remaining_value"]
    found = prorata_board(changed)
    for method, board in (("linear", linear_board), ("degressive", degressive_board)):
        planned = board(changed).select(*columns, F.lit(False).alias("posted"))
        found = found.unionByName(posted_rows(running_assets(changed, method))).unionByName(planned)
    return found


def recurring_revenue(invoice_lines: DataFrame) -> DataFrame:
    """Monthly recurring revenue of deferred-revenue invoice lines: subtotal / months, from the
    first day of the invoice month, one row per month. Input columns: line_id, partner_id,
    date, subtotal, months."""
    mrr = round_money(F.col("subtotal") / F.col("months"))
    return invoice_lines.filter(F.col("months") > 0).select(
        "line_id",
        "partner_id",
        F.posexplode(F.sequence(F.lit(0), F.col("months") - 1)).alias("_k", "_m"),
        F.trunc("date", "month").alias("_start"),
        mrr.alias("mrr"),
        F.col("subtotal"),
        F.col("months"),
    ).select(
        "line_id",
        "partner_id",
        F.add_months("_start", F.col("_m")).alias("month"),
        F.when(F.col("_k") == F.col("months") - 1, (F.col("subtotal") - F.col("mrr") * (F.col("months") - 1)).cast(MONEY)).otherwise(F.col("mrr")).alias("amount"),
        "mrr",
    )


def assets_from_invoices(invoice_lines: DataFrame, categories: DataFrame) -> DataFrame:
    """One asset (purchase) or deferred-revenue schedule (sale) per posted invoice line whose
    account belongs to a category; terms come from the category. Input lines: line_id, move_id,
    move_type, state, date, partner_id, company_id, account_id, subtotal."""
    kind = F.when(F.col("move_type").isin("in_invoice", "in_refund"), F.lit("purchase")).otherwise(F.lit("sale"))
    lines = invoice_lines.filter(F.col("state") == "posted").withColumn("asset_type", kind)
    return lines.join(categories, ["company_id", "account_id", "asset_type"]).select(
        F.col("line_id").alias("source_line_id"),
        "asset_type",
        "category_id",
        "company_id",
        "partner_id",
        F.col("date").alias("date"),
        F.abs("subtotal").cast(MONEY).alias("value"),
        "method",
        "method_number",
        "method_period",
        F.lit("draft").alias("state"),
        F.col("move_type").isin("in_refund", "out_refund").alias("from_refund"),
    )

