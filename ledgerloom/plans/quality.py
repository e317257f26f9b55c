"""Audit, graph and statistics jobs with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audits, graph, stats
from ..sources.sinks import table_dir
from ..sources.tables import Tables


def audit_finance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget lines and assets breaking the finance constraints."""
    t = Tables(spark, base_dir)
    return audits.audit_finance(t.budget_lines, t.assets)


def audit_hr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payslips, leaves and employees breaking the workforce constraints."""
    t = Tables(spark, base_dir)
    return audits.audit_hr(t.payslips, t.leaves, t.employees)


def reconciliation_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement clusters of ledger lines."""
    return graph.reconciliation_groups(Tables(spark, base_dir).partial_reconciles)


def org_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level, position, people below and path of every employee in the company tree. Employees in
    circles of managers are written to the table ``manager_circles``."""
    employees, path = Tables(spark, base_dir).employees, table_dir(spark, "manager_circles", base_dir)
    graph.circle_members(employees).write.mode("overwrite").parquet(path)
    return graph.org_chart(employees)


ORG_CHART_SQL = """
WITH RECURSIVE t AS (
    SELECT e.id, 0 AS level, CAST(e.name AS VARCHAR) AS path, [e.id] AS ids FROM employees e
    WHERE e.parent_id IS NULL OR e.parent_id NOT IN (SELECT id FROM employees)
    UNION ALL SELECT e.id, t.level + 1, t.path || ' / ' || e.name, list_append(t.ids, e.id) FROM t JOIN employees e ON e.parent_id = t.id
),
b AS (SELECT x, count(*) - 1 AS reports FROM (SELECT unnest(ids) AS x FROM t) GROUP BY x)
SELECT e.id AS employee_id, t.level, p.position, b.reports, t.path
FROM employees e LEFT JOIN t ON t.id = e.id LEFT JOIN b ON b.x = e.id
LEFT JOIN (SELECT id, row_number() OVER (ORDER BY ids) AS position FROM t) p ON p.id = e.id
"""


def manager_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every manager above each employee with its depth."""
    return graph.manager_closure(Tables(spark, base_dir).employees)


def approx_active_partners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct active partners per company and month."""
    return stats.approx_active_partners(Tables(spark, base_dir).move_lines)


def payment_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile of invoice-to-settlement days per company and month."""
    t = Tables(spark, base_dir)
    return stats.payment_delay_quantiles(t.move_lines, t.partial_reconciles, t.accounts)


AUDIT_FINANCE_SQL = """
SELECT DISTINCT * FROM (
    SELECT 'budget_lines' AS "table", id AS record_id, 'outside_budget' AS rule FROM budget_lines
    WHERE date_from < budget_date_from OR date_to > budget_date_to
    UNION ALL SELECT 'budget_lines', id, 'no_position_or_analytic' FROM budget_lines
    WHERE coalesce(len(account_ids), 0) = 0 AND analytic_account_id IS NULL
    UNION ALL SELECT 'budget_lines', id, 'position_without_accounts' FROM budget_lines WHERE coalesce(len(account_ids), 0) = 0
    UNION ALL SELECT 'assets', id, 'prorata_with_end_date' FROM assets WHERE prorata AND method_time = 'end'
    UNION ALL SELECT 'assets', id, 'zero_periods' FROM assets WHERE method_number <= 0 OR method_period <= 0
)
"""

AUDIT_HR_SQL = """
WITH RECURSIVE walk(node, cur, path) AS (
    SELECT id, parent_id, [id] FROM employees WHERE parent_id IS NOT NULL AND parent_id <> id
    UNION ALL
    SELECT w.node, e.parent_id, list_append(w.path, w.cur)
    FROM walk w JOIN employees e ON e.id = w.cur
    WHERE e.parent_id IS NOT NULL AND NOT list_contains(list_append(w.path, w.cur), e.parent_id)
),
cyc AS (
    SELECT DISTINCT w.node FROM walk w JOIN employees e ON e.id = w.cur WHERE e.parent_id = w.node
    UNION SELECT id FROM employees WHERE parent_id = id
)
SELECT DISTINCT * FROM (
    SELECT 'payslips' AS "table", id AS record_id, 'dates_reversed' AS rule FROM payslips WHERE date_from > date_to
    UNION ALL SELECT 'leaves', id, 'dates_reversed' FROM leaves WHERE date_from > date_to
    UNION ALL SELECT 'employees', id, 'joining_date_missing' FROM employees WHERE joining_date IS NULL
    UNION ALL SELECT 'employees', id, 'joining_not_before_last_day' FROM employees
    WHERE resign_date IS NOT NULL AND joining_date >= resign_date
    UNION ALL SELECT 'employees', node, 'manager_cycle' FROM cyc
)
"""

MANAGER_CLOSURE_SQL = """
WITH RECURSIVE walk(node, cur, depth, path) AS (
    SELECT id, parent_id, 1, [id] FROM employees WHERE parent_id IS NOT NULL AND parent_id <> id
    UNION ALL
    SELECT w.node, e.parent_id, w.depth + 1, list_append(w.path, w.cur)
    FROM walk w JOIN employees e ON e.id = w.cur
    WHERE e.parent_id IS NOT NULL AND NOT list_contains(list_append(w.path, w.cur), e.parent_id)
),
cyc AS (SELECT DISTINCT w.node FROM walk w JOIN employees e ON e.id = w.cur WHERE e.parent_id = w.node)
SELECT node AS employee_id, cur AS ancestor_id, CAST(depth AS INTEGER) AS depth, node IN (SELECT node FROM cyc) AS in_cycle
FROM walk
"""

RECONCILIATION_GROUPS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT ON (id) * FROM partial_reconciles),
e AS (SELECT debit_move_id AS a, credit_move_id AS b FROM s UNION SELECT credit_move_id, debit_move_id FROM s),
r(node, lab) AS (SELECT a, a FROM e UNION SELECT e.b, r.lab FROM r JOIN e ON e.a = r.node),
g AS (SELECT node, min(lab) AS grp FROM r GROUP BY node),
sz AS (SELECT grp, count(*) AS n FROM g GROUP BY grp),
amt AS (SELECT g.grp, sum(s.amount) AS amount FROM s JOIN g ON g.node = s.debit_move_id GROUP BY g.grp)
SELECT g.node AS line_id, g.grp AS group_id, sz.n AS group_lines, amt.amount AS group_amount
FROM g JOIN sz ON sz.grp = g.grp LEFT JOIN amt ON amt.grp = g.grp
"""
