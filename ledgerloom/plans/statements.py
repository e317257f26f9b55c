"""Financial statement jobs with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import statements as ops
from ..sources.tables import Tables
from .common import COMPARISON_FROM, COMPARISON_TO, PERIOD_FROM, PERIOD_TO, POSTED_LINES_SQL, YEAR_END


def profit_and_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income, expense and profit nodes per company for the period."""
    t = Tables(spark, base_dir)
    return ops.profit_and_loss(spark, t.move_lines, t.accounts, PERIOD_FROM, PERIOD_TO)


def balance_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assets, liabilities with equity and the profit link per company at year end."""
    t = Tables(spark, base_dir)
    return ops.balance_sheet(spark, t.move_lines, t.accounts, YEAR_END)


def statement_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit and loss nodes for the period and the year before, side by side."""
    t = Tables(spark, base_dir)
    return ops.statement_comparison(spark, t.move_lines, t.accounts, (PERIOD_FROM, PERIOD_TO), (COMPARISON_FROM, COMPARISON_TO))


def statement_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account rows under the profit and loss nodes."""
    t = Tables(spark, base_dir)
    return ops.statement_detail(t.move_lines, t.accounts, PERIOD_FROM, PERIOD_TO)


_TYPE_BALANCES = f"""
WITH l AS ({POSTED_LINES_SQL}),
tb AS (
    SELECT a.company_id, a.account_type,
           coalesce(sum(l.balance) FILTER (WHERE l.date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'), 0) AS cur,
           coalesce(sum(l.balance) FILTER (WHERE l.date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'), 0) AS cmp,
           coalesce(sum(l.balance) FILTER (WHERE l.date <= DATE '2025-12-31'), 0) AS todate
    FROM l JOIN accounts a ON a.id = l.account_id GROUP BY 1, 2
),
c AS (SELECT DISTINCT company_id FROM accounts),
g AS (
    SELECT c.company_id,
           coalesce(sum(cur) FILTER (WHERE account_type IN ('income', 'income_other')), 0) AS inc,
           coalesce(sum(cur) FILTER (WHERE account_type IN ('expense', 'expense_direct_cost', 'expense_depreciation')), 0) AS exp,
           coalesce(sum(cmp) FILTER (WHERE account_type IN ('income', 'income_other')), 0) AS inc_c,
           coalesce(sum(cmp) FILTER (WHERE account_type IN ('expense', 'expense_direct_cost', 'expense_depreciation')), 0) AS exp_c,
           coalesce(sum(todate) FILTER (WHERE account_type IN ('asset_receivable', 'asset_cash', 'asset_current',
                    'asset_non_current', 'asset_prepayments', 'asset_fixed')), 0) AS assets,
           coalesce(sum(todate) FILTER (WHERE account_type IN ('liability_payable', 'liability_credit_card',
                    'liability_current', 'liability_non_current', 'equity', 'equity_unaffected')), 0) AS liab,
           coalesce(sum(todate) FILTER (WHERE account_type IN ('income', 'income_other', 'expense',
                    'expense_direct_cost', 'expense_depreciation')), 0) AS pl
    FROM c LEFT JOIN tb ON tb.company_id = c.company_id GROUP BY c.company_id
)
"""

PROFIT_AND_LOSS_SQL = f"""{_TYPE_BALANCES}
SELECT company_id, 'Profit and Loss' AS node, 0 AS level, -(inc + exp) AS balance FROM g
UNION ALL SELECT company_id, 'Income', 1, -inc FROM g
UNION ALL SELECT company_id, 'Expense', 1, -exp FROM g
"""

BALANCE_SHEET_SQL = f"""{_TYPE_BALANCES}
SELECT company_id, 'Balance Sheet' AS node, 0 AS level, assets + liab + pl AS balance FROM g
UNION ALL SELECT company_id, 'Assets', 1, assets FROM g
UNION ALL SELECT company_id, 'Liability', 1, liab + pl FROM g
UNION ALL SELECT company_id, 'Liability accounts', 2, liab FROM g
UNION ALL SELECT company_id, 'Profit (Loss) to report', 2, pl FROM g
"""

STATEMENT_COMPARISON_SQL = f"""{_TYPE_BALANCES}
SELECT company_id, 'Profit and Loss' AS node, -(inc + exp) AS balance, -(inc_c + exp_c) AS balance_cmp FROM g
UNION ALL SELECT company_id, 'Income', -inc, -inc_c FROM g
UNION ALL SELECT company_id, 'Expense', -exp, -exp_c FROM g
"""

STATEMENT_DETAIL_SQL = f"""
WITH l AS (SELECT * FROM ({POSTED_LINES_SQL}) x WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
r AS (
    SELECT a.company_id,
           CASE WHEN a.account_type IN ('income', 'income_other') THEN 'Income' ELSE 'Expense' END AS node,
           a.id AS account_id, a.code, a.name, sum(l.debit) AS debit, sum(l.credit) AS credit,
           -(sum(l.debit) - sum(l.credit)) AS balance
    FROM l JOIN accounts a ON a.id = l.account_id
    WHERE a.account_type IN ('income', 'income_other', 'expense', 'expense_direct_cost', 'expense_depreciation')
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * FROM r WHERE debit <> 0 OR credit <> 0 OR balance <> 0
"""
