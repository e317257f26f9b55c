"""Ledger report jobs over a folder of business tables, with reference SQL for each.

Every job reads the tables it needs with their declared schemas and returns one
lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ledger as ops
from ..session import checkpoint_root
from ..sources.sinks import export_report, table_dir
from ..sources.tables import Tables
from .common import AGEING_PERIOD_DAYS, AS_OF, PERIOD_FROM, PERIOD_TO, POSTED_LINES_SQL


def trial_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit, credit and balance per active account with movement in the period."""
    t = Tables(spark, base_dir)
    return ops.trial_balance(t.move_lines, t.accounts, PERIOD_FROM, PERIOD_TO)


TRIAL_BALANCE_SQL = f"""
WITH l AS ({POSTED_LINES_SQL})
SELECT a.id AS account_id, a.code, a.name, sum(l.debit) AS debit, sum(l.credit) AS credit,
       sum(l.debit) - sum(l.credit) AS balance
FROM l JOIN accounts a ON a.id = l.account_id
WHERE a.active AND l.date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY a.id, a.code, a.name
HAVING count(*) FILTER (WHERE l.debit <> 0 OR l.credit <> 0) > 0
"""


def general_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening row and every period line per account with a running balance."""
    t = Tables(spark, base_dir)
    return ops.general_ledger(t.move_lines, t.accounts, PERIOD_FROM, PERIOD_TO)


def _gl_sql(account_filter: str) -> str:
    return f"""
WITH l AS (
    SELECT * FROM ({POSTED_LINES_SQL}) x
    WHERE x.date <= DATE '2025-12-31' AND x.account_id IN ({account_filter})
),
opening AS (
    SELECT account_id, 'opening' AS row_type, CAST(NULL AS BIGINT) AS line_id, CAST(NULL AS DATE) AS date,
           CAST(NULL AS VARCHAR) AS move_name, CAST(NULL AS BIGINT) AS partner_id,
           sum(debit) AS debit, sum(credit) AS credit, sum(balance) AS balance, sum(balance) AS cumulated
    FROM l WHERE date < DATE '2025-01-01' GROUP BY account_id
),
lines AS (
    SELECT l.account_id, 'line' AS row_type, l.id AS line_id, l.date, l.move_name, l.partner_id,
           l.debit, l.credit, l.balance,
           coalesce(o.balance, 0) + sum(l.balance) OVER (
               PARTITION BY l.account_id ORDER BY l.date, l.move_id, l.id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulated
    FROM l LEFT JOIN opening o ON o.account_id = l.account_id
    WHERE l.date >= DATE '2025-01-01'
)
SELECT * FROM opening UNION ALL SELECT * FROM lines
"""


GENERAL_LEDGER_SQL = _gl_sql("SELECT id FROM accounts")


def general_ledger_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account totals of the general ledger, opening included."""
    t = Tables(spark, base_dir)
    return ops.general_ledger_totals(t.move_lines, t.accounts, PERIOD_FROM, PERIOD_TO)


GENERAL_LEDGER_TOTALS_SQL = f"""
WITH l AS ({POSTED_LINES_SQL})
SELECT a.id AS account_id, a.code, a.name, sum(l.debit) AS debit, sum(l.credit) AS credit,
       sum(l.balance) AS balance
FROM l JOIN accounts a ON a.id = l.account_id
WHERE l.date <= DATE '2025-12-31'
GROUP BY a.id, a.code, a.name
"""


def cash_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """General ledger of the liquidity accounts used by cash journals."""
    t = Tables(spark, base_dir)
    return ops.liquidity_book(t.move_lines, t.accounts, "cash", PERIOD_FROM, PERIOD_TO)


def bank_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """General ledger of the liquidity accounts used by bank journals."""
    t = Tables(spark, base_dir)
    return ops.liquidity_book(t.move_lines, t.accounts, "bank", PERIOD_FROM, PERIOD_TO)


def _book_accounts_sql(journal_type: str) -> str:
    return f"""
SELECT DISTINCT p.account_id FROM ({POSTED_LINES_SQL}) p JOIN accounts a ON a.id = p.account_id
WHERE a.account_type = 'asset_cash' AND p.journal_type = '{journal_type}'
"""


CASH_BOOK_SQL = _gl_sql(_book_accounts_sql("cash"))
BANK_BOOK_SQL = _gl_sql(_book_accounts_sql("bank"))


def partner_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receivable and payable lines per partner with a running total."""
    t = Tables(spark, base_dir)
    return ops.partner_ledger(t.move_lines, t.accounts, PERIOD_FROM, PERIOD_TO)


_PARTNER_LINES_SQL = f"""
SELECT l.* FROM ({POSTED_LINES_SQL}) l JOIN accounts a ON a.id = l.account_id
WHERE a.active AND a.account_type IN ('asset_receivable', 'liability_payable')
  AND l.partner_id IS NOT NULL AND l.full_reconcile_id IS NULL
  AND l.date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

PARTNER_LEDGER_SQL = f"""
WITH l AS ({_PARTNER_LINES_SQL})
SELECT partner_id, id AS line_id, date, journal_code, account_id,
       array_to_string(list_filter([move_name, ref, name], lambda x: x IS NOT NULL AND x <> '' AND x <> '/'), '-') AS label,
       debit, credit, balance,
       sum(balance) OVER (PARTITION BY partner_id ORDER BY date, move_id, id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS progress
FROM l
"""


def partner_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit, credit and balance per partner on receivable and payable accounts."""
    t = Tables(spark, base_dir)
    return ops.partner_totals(t.move_lines, t.accounts, t.partners, PERIOD_FROM, PERIOD_TO)


PARTNER_TOTALS_SQL = f"""
WITH l AS ({_PARTNER_LINES_SQL})
SELECT l.partner_id, p.ref, p.name, sum(l.debit) AS debit, sum(l.credit) AS credit, sum(l.balance) AS balance
FROM l LEFT JOIN partners p ON p.id = l.partner_id
GROUP BY l.partner_id, p.ref, p.name
"""


def aged_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open receivable lines at the snapshot date with residual and overdue bucket."""
    t = Tables(spark, base_dir)
    return ops.aged_items(t.move_lines, t.partial_reconciles, t.accounts, AS_OF, AGEING_PERIOD_DAYS)


def aged_items_sql(types: str, as_of: str = "2025-06-30", columns: str = "") -> str:
    """Open lines on accounts of ``types`` at ``as_of``, with more ``columns`` of the line."""
    return f"""
WITH l AS (
    SELECT l.* FROM ({POSTED_LINES_SQL}) l JOIN accounts a ON a.id = l.account_id
    WHERE a.account_type IN ({types}) AND l.date <= DATE '{as_of}' AND l.balance <> 0
),
s AS (SELECT DISTINCT ON (id) * FROM partial_reconciles),
x AS (
    SELECT l.id,
           coalesce((SELECT sum(amount) FROM s WHERE s.credit_move_id = l.id AND s.max_date <= DATE '{as_of}'), 0)
         - coalesce((SELECT sum(amount) FROM s WHERE s.debit_move_id = l.id AND s.max_date <= DATE '{as_of}'), 0) AS adj,
           EXISTS (SELECT 1 FROM s WHERE (s.debit_move_id = l.id OR s.credit_move_id = l.id)
                   AND s.max_date > DATE '{as_of}') AS later
    FROM l
),
r AS (
    SELECT l.id AS line_id, l.company_id, l.partner_id, l.balance + x.adj AS residual,
           CAST(DATE '{as_of}' - coalesce(l.date_maturity, l.date) AS INTEGER) AS days{columns}
    FROM l JOIN x ON x.id = l.id
    WHERE l.full_reconcile_id IS NULL OR x.later
)
SELECT * EXCLUDE (days), days,
       CASE WHEN days <= 0 THEN 'not_due' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' WHEN days <= 120 THEN '91-120' ELSE 'older' END AS bucket
FROM r WHERE residual <> 0
"""


AGED_ITEMS_SQL = aged_items_sql("'asset_receivable'")
OPEN_ITEMS_SQL = f"""
SELECT line_id, company_id, partner_id, residual, days FROM ({aged_items_sql("'asset_receivable', 'liability_payable'")})
"""


def aged_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor ageing: open payable lines at the snapshot date, summed per company and partner
    in six buckets (amounts owed show as negative residuals), plus company totals."""
    t = Tables(spark, base_dir)
    items = ops.aged_items(t.move_lines, t.partial_reconciles, t.accounts, AS_OF, AGEING_PERIOD_DAYS, account_types=("liability_payable",))
    return ops.aged_balance(items, t.partners, AGEING_PERIOD_DAYS)


def open_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receivable and payable lines open at the snapshot date: not fully reconciled, or
    settled only after that date, with their residual at the date."""
    t = Tables(spark, base_dir)
    items = ops.aged_items(
        t.move_lines, t.partial_reconciles, t.accounts, AS_OF, AGEING_PERIOD_DAYS, account_types=("asset_receivable", "liability_payable")
    )
    return items.select("line_id", "company_id", "partner_id", "residual", "days")


def aged_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aged receivables per company and partner in six buckets, plus company totals. The report is
    also exported, to the folder ``reports/aged_balance`` beside the tables that jobs write."""
    t = Tables(spark, base_dir)
    checkpoint_root(spark)
    items = ops.aged_items(t.move_lines, t.partial_reconciles, t.accounts, AS_OF, AGEING_PERIOD_DAYS)
    report = ops.aged_balance(items, t.partners, AGEING_PERIOD_DAYS).checkpoint()
    export_aged_balance(report, table_dir(spark, "reports/aged_balance", base_dir))
    return report


AGED_BALANCE_LABELS = [
    ("Company", "company_id"),
    ("Row", "row_type"),
    ("Partner id", "partner_id"),
    ("Partner", "partner_name"),
    ("Not due", "not_due"),
    ("1-30", "b1_30"),
    ("31-60", "b31_60"),
    ("61-90", "b61_90"),
    ("91-120", "b91_120"),
    ("Older", "older"),
    ("Total", "total"),
]


def export_aged_balance(report: DataFrame, path: str) -> None:
    """The aged balance as labelled CSV files, per company by upper-cased partner name, totals last."""
    order = [F.col("company_id"), F.col("row_type") == "total", F.upper("partner_name"), F.col("partner_id")]
    export_report(report, AGED_BALANCE_LABELS, order, path)


def _aged_balance_sql(items_sql: str) -> str:
    return f"""
WITH i AS ({items_sql}),
pp AS (
    SELECT company_id, partner_id,
           coalesce(sum(residual) FILTER (WHERE bucket = 'not_due'), 0) AS not_due,
           coalesce(sum(residual) FILTER (WHERE bucket = '1-30'), 0) AS b1_30,
           coalesce(sum(residual) FILTER (WHERE bucket = '31-60'), 0) AS b31_60,
           coalesce(sum(residual) FILTER (WHERE bucket = '61-90'), 0) AS b61_90,
           coalesce(sum(residual) FILTER (WHERE bucket = '91-120'), 0) AS b91_120,
           coalesce(sum(residual) FILTER (WHERE bucket = 'older'), 0) AS older
    FROM i GROUP BY company_id, partner_id
    HAVING NOT (not_due = 0 AND b1_30 = 0 AND b31_60 = 0 AND b61_90 = 0 AND b91_120 = 0 AND older = 0)
),
named AS (
    SELECT pp.*, CASE WHEN pp.partner_id IS NULL THEN 'Unknown Partner' ELSE p.name END AS nm
    FROM pp LEFT JOIN partners p ON p.id = pp.partner_id
)
SELECT company_id, 'partner' AS row_type, partner_id,
       CASE WHEN length(nm) >= 45 THEN substr(nm, 1, 40) || '...' ELSE nm END AS partner_name,
       not_due, b1_30, b31_60, b61_90, b91_120, older,
       not_due + b1_30 + b31_60 + b61_90 + b91_120 + older AS total
FROM named
UNION ALL
SELECT company_id, 'total', NULL, NULL, sum(not_due), sum(b1_30), sum(b31_60), sum(b61_90), sum(b91_120), sum(older),
       sum(not_due + b1_30 + b31_60 + b61_90 + b91_120 + older)
FROM pp GROUP BY company_id
"""


AGED_BALANCE_SQL = _aged_balance_sql(AGED_ITEMS_SQL)
AGED_PAYABLES_SQL = _aged_balance_sql(aged_items_sql("'liability_payable'"))


def day_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit, credit and balance totals per day with lines."""
    t = Tables(spark, base_dir)
    return ops.day_book(t.move_lines, PERIOD_FROM, PERIOD_TO)


DAY_BOOK_SQL = f"""
SELECT date, count(*) AS line_count, sum(debit) AS debit, sum(credit) AS credit, sum(balance) AS balance
FROM ({POSTED_LINES_SQL}) l WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY date
"""


def journal_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line per journal in the period, with journal totals."""
    t = Tables(spark, base_dir)
    return ops.journal_audit(t.move_lines, PERIOD_FROM, PERIOD_TO)


JOURNAL_AUDIT_SQL = f"""
WITH l AS (SELECT * FROM ({POSTED_LINES_SQL}) x WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
SELECT journal_id, 'line' AS row_type, id AS line_id, date, move_name, account_id, partner_id, name AS label, debit, credit
FROM l
UNION ALL
SELECT journal_id, 'total', NULL, NULL, NULL, NULL, NULL, NULL, sum(debit), sum(credit) FROM l GROUP BY journal_id
"""


def tax_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net and tax amounts per sale and purchase tax over the period."""
    t = Tables(spark, base_dir)
    return ops.tax_report(t.move_lines, t.taxes, PERIOD_FROM, PERIOD_TO)


TAX_REPORT_SQL = f"""
WITH l AS (SELECT * FROM ({POSTED_LINES_SQL}) x WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
rt AS (
    SELECT id AS tax_id, name, type_tax_use AS tax_use FROM taxes
    WHERE active AND len(children_tax_ids) = 0 AND type_tax_use <> 'none'
    UNION
    SELECT c.id, c.name, g.type_tax_use FROM taxes g, unnest(g.children_tax_ids) AS u(cid)
    JOIN taxes c ON c.id = u.cid
    WHERE g.active AND len(g.children_tax_ids) > 0 AND c.type_tax_use = 'none'
),
r AS (
    SELECT rt.tax_id, rt.name, rt.tax_use,
           abs(coalesce((SELECT sum(balance) FROM l WHERE list_contains(l.tax_ids, rt.tax_id)), 0)) AS net_amount,
           abs(coalesce((SELECT sum(balance) FROM l WHERE l.tax_line_id = rt.tax_id), 0)) AS tax_amount
    FROM rt WHERE rt.tax_use IN ('sale', 'purchase')
)
SELECT * FROM r WHERE tax_amount <> 0
"""


def journal_tax_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base and tax per journal and tax, sign-flipped in sale journals."""
    t = Tables(spark, base_dir)
    return ops.journal_tax_summary(t.move_lines, t.taxes, PERIOD_FROM, PERIOD_TO)


JOURNAL_TAX_SUMMARY_SQL = f"""
WITH l AS (SELECT * FROM ({POSTED_LINES_SQL}) x WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
b AS (
    SELECT l.journal_id, u.tax_id, sum(l.balance) AS base
    FROM l, (SELECT DISTINCT unnest(l2.tax_ids) AS tax_id, l2.id FROM l l2) u
    WHERE u.id = l.id GROUP BY l.journal_id, u.tax_id
),
t AS (SELECT journal_id, tax_line_id AS tax_id, sum(balance) AS tax FROM l WHERE tax_line_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT journal_id, bool_or(journal_type = 'sale') AS is_sale FROM l GROUP BY 1)
SELECT b.journal_id, b.tax_id, x.name AS tax_name,
       CASE WHEN s.is_sale THEN -b.base ELSE b.base END AS base_amount,
       CASE WHEN s.is_sale THEN -coalesce(t.tax, 0) ELSE coalesce(t.tax, 0) END AS tax_amount
FROM b JOIN s ON s.journal_id = b.journal_id
LEFT JOIN t ON t.journal_id = b.journal_id AND t.tax_id = b.tax_id
LEFT JOIN taxes x ON x.id = b.tax_id
"""


def period_lock_blockers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draft entries that block locking the books at the snapshot date."""
    t = Tables(spark, base_dir)
    return ops.period_lock_blockers(t.move_lines, AS_OF)


PERIOD_LOCK_BLOCKERS_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM move_lines WHERE state = 'draft')
SELECT min(company_id) AS company_id, move_id, min(date) AS date, count(*) AS line_count, sum(debit) AS amount
FROM d GROUP BY move_id HAVING min(date) <= DATE '2025-06-30'
"""


def period_close_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close checklist per company and month."""
    t = Tables(spark, base_dir)
    return ops.period_close_check(t.move_lines, t.accounts)


PERIOD_CLOSE_CHECK_SQL = """
WITH l AS (
    SELECT DISTINCT ON (id) * FROM move_lines WHERE display_type IS DISTINCT FROM 'line_section'
),
x AS (
    SELECT l.*, a.account_type = 'asset_receivable' AS is_rec FROM l LEFT JOIN accounts a ON a.id = l.account_id
)
SELECT company_id, CAST(date_trunc('month', date) AS DATE) AS month,
       coalesce(sum(debit) FILTER (WHERE state = 'posted'), 0) AS posted_debit,
       coalesce(sum(credit) FILTER (WHERE state = 'posted'), 0) AS posted_credit,
       count(DISTINCT move_id) FILTER (WHERE state = 'draft') AS draft_entries,
       coalesce(sum(debit - credit) FILTER (WHERE state = 'posted' AND is_rec AND full_reconcile_id IS NULL), 0) AS open_receivable,
       coalesce(sum(debit) FILTER (WHERE state = 'posted'), 0) = coalesce(sum(credit) FILTER (WHERE state = 'posted'), 0) AS balanced
FROM x GROUP BY 1, 2
"""
