"""Budget jobs with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import budget as ops
from ..sources.tables import Tables
from .common import AS_OF


def budget_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual amount of every budget line from the ledger."""
    t = Tables(spark, base_dir)
    return ops.budget_actuals(t.budget_lines, t.move_lines)


def budget_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines behind each budget line's actual amount."""
    t = Tables(spark, base_dir)
    return ops.budget_entries(t.budget_lines, t.move_lines)


def budget_theoretical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time-proportional plan of every budget line at the snapshot date."""
    return ops.budget_theoretical(Tables(spark, base_dir).budget_lines, AS_OF)


def _achievement(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ops.budget_achievement(
        t.budget_lines, ops.budget_actuals(t.budget_lines, t.move_lines), ops.budget_theoretical(t.budget_lines, AS_OF)
    )


def budget_achievement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against time-proportional plan per budget line."""
    return _achievement(spark, base_dir)


def budget_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget totals per budget and position, and per budget."""
    return ops.budget_rollup(_achievement(spark, base_dir))


_LINES = """
    SELECT DISTINCT ON (id) *, debit - credit AS balance FROM move_lines
    WHERE state <> 'cancel' AND display_type IS DISTINCT FROM 'line_section'
"""

_ANALYTIC = f"""
    SELECT l.id, l.account_id, l.date, CAST(u.k AS BIGINT) AS aid,
           CAST(sign(-l.balance * CAST(json_extract_string(l.analytic_distribution, '$."' || u.k || '"') AS DECIMAL(9, 4)))
                * round(abs(l.balance * CAST(json_extract_string(l.analytic_distribution, '$."' || u.k || '"') AS DECIMAL(9, 4))) / 100, 2)
                AS DECIMAL(18, 2)) AS amount
    FROM ({_LINES}) l, unnest(json_keys(l.analytic_distribution)) AS u(k)
    WHERE l.analytic_distribution IS NOT NULL AND json_valid(l.analytic_distribution)
"""

BUDGET_ENTRIES_SQL = f"""
WITH l AS ({_LINES}), an AS ({_ANALYTIC})
SELECT b.id AS budget_line_id, an.id AS line_id, an.date, an.account_id, an.amount
FROM budget_lines b JOIN an ON an.aid = b.analytic_account_id
WHERE b.analytic_account_id IS NOT NULL AND an.date BETWEEN b.date_from AND b.date_to
  AND (len(b.account_ids) = 0 OR list_contains(b.account_ids, an.account_id))
UNION ALL
SELECT b.id, l.id, l.date, l.account_id, CAST(l.credit - l.debit AS DECIMAL(18, 2))
FROM budget_lines b JOIN l ON list_contains(b.account_ids, l.account_id)
WHERE b.analytic_account_id IS NULL AND l.date BETWEEN b.date_from AND b.date_to
"""

BUDGET_ACTUALS_SQL = f"""
WITH e AS ({BUDGET_ENTRIES_SQL})
SELECT b.id AS budget_line_id, CAST(coalesce(sum(e.amount), 0) AS DECIMAL(18, 2)) AS practical_amount
FROM budget_lines b LEFT JOIN e ON e.budget_line_id = b.id GROUP BY b.id
"""

_THEORETICAL = """
    SELECT id AS budget_line_id,
        CAST(CASE
            WHEN paid_date IS NOT NULL THEN CASE WHEN DATE '2025-06-30' <= paid_date THEN 0 ELSE planned_amount END
            WHEN DATE '2025-06-30' < date_from THEN 0
            WHEN DATE '2025-06-30' >= date_to THEN planned_amount
            ELSE sign(planned_amount) * ((2 * abs(CAST(planned_amount * 100 AS BIGINT)) * (DATE '2025-06-30' - date_from)
                 + (date_to - date_from)) // (2 * (date_to - date_from))) / 100
        END AS DECIMAL(18, 2)) AS theoretical_amount
    FROM budget_lines
"""

BUDGET_THEORETICAL_SQL = _THEORETICAL

BUDGET_ACHIEVEMENT_SQL = f"""
WITH p AS ({BUDGET_ACTUALS_SQL}), t AS ({_THEORETICAL})
SELECT b.id AS budget_line_id, b.budget_id, b.position_name, b.planned_amount, p.practical_amount, t.theoretical_amount,
       CASE WHEN t.theoretical_amount = 0 THEN 0.0 ELSE CAST(p.practical_amount AS DOUBLE) / CAST(t.theoretical_amount AS DOUBLE) END
           AS achievement,
       CASE WHEN t.theoretical_amount >= 0 THEN p.practical_amount > t.theoretical_amount
            ELSE p.practical_amount < t.theoretical_amount END AS above_budget
FROM budget_lines b JOIN p ON p.budget_line_id = b.id JOIN t ON t.budget_line_id = b.id
"""

BUDGET_ROLLUP_SQL = f"""
WITH a AS ({BUDGET_ACHIEVEMENT_SQL}),
g AS (
    SELECT budget_id, 'position' AS row_type, position_name, sum(planned_amount) AS planned,
           sum(practical_amount) AS practical, sum(theoretical_amount) AS theoretical
    FROM a GROUP BY budget_id, position_name
    UNION ALL
    SELECT budget_id, 'budget', NULL, sum(planned_amount), sum(practical_amount), sum(theoretical_amount)
    FROM a GROUP BY budget_id
)
SELECT *, CASE WHEN theoretical = 0 THEN 0.0 ELSE CAST(practical AS DOUBLE) / CAST(theoretical AS DOUBLE) END AS achievement
FROM g
"""
