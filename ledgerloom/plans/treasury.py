"""Treasury jobs: currency conversion, revaluation at closing rates, and bank reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bank
from ..operators import currency as ops
from ..operators.core import PAYABLE, RECEIVABLE, company_currencies, ledger_lines
from ..operators.ledger import lines_with_residual
from ..session import checkpoint_root
from ..sources.runs import write_run
from ..sources.sinks import table_dir
from ..sources.tables import Tables
from .common import AS_OF, POSTED_LINES_SQL, YEAR_END
from .ledger import aged_items_sql

# Currency that all ledger amounts are reported in.
REPORTING_CURRENCY = 2


def currency_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every posted ledger line's balance in the reporting currency, at the latest rate on or
    before the line's date; rates are those the ledger itself records for foreign lines."""
    t = Tables(spark, base_dir)
    cc = company_currencies(t.accounts)
    rates = ops.implied_rates(t.move_lines, cc)
    lines = ledger_lines(t.move_lines, ["company_id", "date", "debit", "credit"]).join(F.broadcast(cc), "company_id")
    converted = ops.convert_currency(lines, rates, REPORTING_CURRENCY, "balance", "company_currency_id", "date")
    return converted.select(
        F.col("id").alias("line_id"), "company_id", "date", F.col("company_currency_id").alias("currency_id"), "balance",
        F.lit(REPORTING_CURRENCY).cast("bigint").alias("target_currency_id"), "rate", "rate_date", "converted",
    )


def bank_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bank statements against the books per bank journal at the snapshot date. The unmatched lines and
    entries behind the difference are listed in the table ``unmatched``, anew on each run."""
    t, root = Tables(spark, base_dir), table_dir(spark, "bank_reconciliation", base_dir)
    checkpoint_root(spark)
    lines = t.bank_statement_lines.filter(F.col("date") <= F.lit(AS_OF))
    entries = bank.bank_entries(t.move_lines, t.accounts, AS_OF).checkpoint()
    write_run(spark, root, f"at-{AS_OF}", lambda: {"unmatched": bank.unmatched_bank_items(lines, entries)}, replace=True)
    return bank.bank_reconciliation(lines, entries)


# Exchange gains and losses go to this account of the chart.
EXCHANGE_RESULT = "491000"


def currency_revaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open foreign-currency receivables and payables at the year's closing rates, with their gains.
    Each company's adjustment and its reversal on the next day are written to the table ``entries``,
    lines without a rate to ``unrated``; a rerun takes their place."""
    t, root = Tables(spark, base_dir), table_dir(spark, "revaluation", base_dir)
    checkpoint_root(spark)
    open_lines = lines_with_residual(
        t.move_lines, t.partial_reconciles, t.accounts, YEAR_END, (RECEIVABLE, PAYABLE), ["company_id", "currency_id", "amount_currency"]
    )
    rates = ops.closing_rates(t.currency_rates, YEAR_END)
    columns = [F.col("id").alias("line_id"), "company_id", "account_id", "currency_id", "residual", "revalued", "gain"]
    lines = ops.revalued_lines(open_lines, company_currencies(t.accounts), rates).select(*columns).checkpoint()
    rated = lines.filter("revalued IS NOT NULL")
    result = t.accounts.filter(F.col("code") == EXCHANGE_RESULT).groupBy("company_id").agg(F.min("id").alias("account_id"))
    unrated = lines.filter("revalued IS NULL").select("line_id", "company_id", "currency_id", "residual")
    written = {"entries": ops.revaluation_entries(rated, result, YEAR_END), "unrated": unrated}
    write_run(spark, root, f"at-{YEAR_END}", lambda: written, replace=True)
    return rated.drop("account_id")


BANK_RECONCILIATION_SQL = f"""
WITH b AS (SELECT * FROM bank_statement_lines WHERE date <= DATE '2025-06-30'),
e AS (
    SELECT l.company_id, l.journal_id, l.move_id, sum(l.balance) AS amount
    FROM ({POSTED_LINES_SQL}) l JOIN accounts a ON a.id = l.account_id
    WHERE l.journal_type = 'bank' AND a.account_type = 'asset_cash' AND l.date <= DATE '2025-06-30' GROUP BY ALL
),
x AS (
    SELECT b.company_id, b.journal_id, b.amount AS bank, 0 AS books, e.move_id IS NOT NULL AS matched
    FROM b LEFT JOIN e ON (e.company_id, e.journal_id, e.move_id) = (b.company_id, b.journal_id, b.move_id)
    UNION ALL
    SELECT company_id, journal_id, 0, amount,
           EXISTS (SELECT 1 FROM b WHERE b.company_id = e.company_id AND b.journal_id = e.journal_id AND b.move_id = e.move_id) FROM e
)
SELECT company_id, journal_id, sum(bank) AS bank_balance, sum(books) AS book_balance,
       coalesce(sum(bank) FILTER (WHERE NOT matched), 0) AS only_bank, coalesce(sum(books) FILTER (WHERE NOT matched), 0) AS only_books,
       coalesce(sum(bank - books) FILTER (WHERE matched), 0) AS difference
FROM x GROUP BY company_id, journal_id
"""

_OPEN_FOREIGN_SQL = aged_items_sql("'asset_receivable', 'liability_payable'", "2025-12-31", ", l.currency_id, l.amount_currency, l.balance")

CURRENCY_REVALUATION_SQL = f"""
WITH c AS (SELECT currency_id, arg_max(rate, (date, id)) AS rate FROM currency_rates WHERE date <= DATE '2025-12-31' GROUP BY 1
           UNION ALL SELECT 1, 1),
l AS (SELECT *, CASE WHEN company_id = 2 THEN 2 ELSE 1 END AS own FROM ({_OPEN_FOREIGN_SQL})),
w AS (
    SELECT l.*, CAST(amount_currency * 100 AS HUGEINT) * CAST(residual * 100 AS HUGEINT) * CAST(o.rate * 10000 AS HUGEINT) AS above,
           CAST(balance * 100 AS HUGEINT) * CAST(f.rate * 10000 AS HUGEINT) AS below
    FROM l JOIN c o ON o.currency_id = l.own JOIN c f ON f.currency_id = l.currency_id
    WHERE l.currency_id <> l.own AND amount_currency IS NOT NULL
),
r AS (SELECT *, CAST(sign(above) * sign(below) * ((2 * abs(above) + abs(below)) // (2 * abs(below))) AS DECIMAL(18, 0)) / 100 AS value FROM w)
SELECT line_id, company_id, currency_id, residual, value AS revalued, value - residual AS gain FROM r
"""
