"""Report parameters used by the standard jobs, and SQL fragments shared by reference queries."""

from __future__ import annotations

import datetime as dt

# Standard reporting period and snapshot date of the scheduled jobs.
PERIOD_FROM = dt.date(2025, 1, 1)
PERIOD_TO = dt.date(2025, 12, 31)
COMPARISON_FROM = dt.date(2024, 1, 1)
COMPARISON_TO = dt.date(2024, 12, 31)
AS_OF = dt.date(2025, 6, 30)
YEAR_END = dt.date(2025, 12, 31)
AGEING_PERIOD_DAYS = 30

# Distinct posted ledger lines, section lines excluded (DuckDB dialect).
POSTED_LINES_SQL = """
    SELECT DISTINCT ON (id) *, debit - credit AS balance
    FROM move_lines
    WHERE state = 'posted' AND display_type IS DISTINCT FROM 'line_section'
"""

# Distinct open receivable lines: not cancelled, receivable account, no full reconciliation.
OPEN_RECEIVABLES_SQL = """
    SELECT DISTINCT ON (m.id) m.*, m.debit - m.credit AS balance, coalesce(m.date_maturity, m.date) AS due
    FROM move_lines m JOIN accounts a ON a.id = m.account_id
    WHERE m.state <> 'cancel' AND m.display_type IS DISTINCT FROM 'line_section'
      AND a.account_type = 'asset_receivable' AND m.full_reconcile_id IS NULL
"""
