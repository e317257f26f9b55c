"""Month-end and reminder jobs, with reference SQL: period locks, user-made statements,
salary advance entries, payslip refunds and HR reminders."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import money
from ..operators import assets, core, ledger, lifecycle, loans, payroll, statements
from ..session import checkpoint_root
from ..sources.runs import read_runs, write_run
from ..sources.sinks import month_column, table_dir, upsert
from ..sources.tables import Tables
from .common import AS_OF, PERIOD_FROM, PERIOD_TO, YEAR_END
from .assets import DEPRECIATION_LINEAR_BOARD_SQL
from .payroll import ADJUSTMENT_ACCOUNT, PAYSLIP_SUMMARY_SQL

EMPLOYEE_RECEIVABLE, BANK = "241000", "101100"
REFUND_FROM, REFUND_TO = dt.date(2025, 11, 1), dt.date(2025, 11, 30)

#: Watched column, how it is matched, and the dates that bound it.
REMINDERS = {
    1: ("joining_date", "today", None, None, None, None, None),
    2: ("id_expiry_date", "set_period", dt.date(2025, 12, 15), dt.date(2026, 1, 31), None, None, None),
    3: ("passport_expiry_date", "set_date", None, None, dt.date(2026, 1, 20), 30, None),
    4: ("resign_date", "set_period", dt.date(2025, 11, 1), dt.date(2026, 1, 31), None, None, dt.date(2025, 12, 30)),
}


def period_lock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each company's books can be locked at the snapshot date, and what blocks them.
    Lock dates of lockable companies are written to the table ``company_locks``."""
    t = Tables(spark, base_dir)
    checkpoint_root(spark)
    found = ledger.period_lock(t.accounts, t.move_lines, t.bank_statement_lines, AS_OF).checkpoint()
    locks = found.filter("lockable").select("company_id", F.lit(AS_OF).alias("lock_date"))
    upsert(locks, table_dir(spark, "company_locks", base_dir), ["company_id"], ["company_id"], by_key=True)
    return found


def financial_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user-made statement of ``report_nodes`` per company for the period."""
    t = Tables(spark, base_dir)
    return statements.custom_statement(spark, t.report_nodes, t.move_lines, t.accounts, PERIOD_FROM, PERIOD_TO)


def advance_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two ledger legs per approved salary advance, on accounts of its company. They are written to
    the table ``advance_entries`` by advance, so each is posted once, whatever its accounts."""
    checkpoint_root(spark)
    legs = _advance_legs(Tables(spark, base_dir)).checkpoint()
    upsert(legs.withColumn("month", month_column("date")), table_dir(spark, "advance_entries", base_dir), ["advance_id"], ["month"])
    return legs


def _advance_legs(t: Tables) -> DataFrame:
    """Both legs of each approved advance; companies without the accounts have none."""
    first = lambda code: F.min(F.when(F.col("code") == code, F.col("id")))
    chart = t.accounts.groupBy("company_id").agg(first(EMPLOYEE_RECEIVABLE).alias("_receivable"), first(BANK).alias("_bank"))
    advances = t.employee_loans.filter("kind = 'advance'").withColumnRenamed("amount", "advance")
    advances = advances.join(chart.dropna(), "company_id")
    return loans.advance_entries(advances, F.col("_receivable"), F.col("_bank")).select("advance_id", "account_id", "date", "debit", "credit")


CLOSE_FROM, CLOSE_TO = dt.date(2025, 11, 1), dt.date(2025, 11, 30)
CLOSE_DDL = "kind string, account_id bigint, date date, debit decimal(18,2), credit decimal(18,2)"


def _month_entries(t: Tables, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Legs of the depreciation due by the month's end and of the month's payroll and advances."""
    depreciation = assets.depreciation_entries(assets.linear_board(t.assets), date_to)
    lines = payroll.payslip_lines(payroll.slip_contracts(t.payslips, t.contracts))
    wages = payroll.payroll_entries(lines, t.payslips, t.employees, t.accounts, payroll.DEFAULT_RULES, ADJUSTMENT_ACCOUNT)
    within = F.col("date").between(date_from, date_to)
    kinds = {"depreciation": depreciation, "payroll": wages.filter(within), "advances": _advance_legs(t).filter(within)}
    return reduce(DataFrame.unionByName, (legs.select(F.lit(kind).alias("kind"), "account_id", "date", "debit", "credit") for kind, legs in kinds.items()))


def month_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post the month's depreciation, payroll and advances in one run, and give each account's
    balance before and after. A month that is closed is read again, not posted again."""
    t, root, name = Tables(spark, base_dir), table_dir(spark, "closing", base_dir), f"close-{CLOSE_FROM:%Y-%m}"
    write_run(spark, root, name, lambda: {"entries": _month_entries(t, CLOSE_FROM, CLOSE_TO)})
    posted = read_runs(spark, root, "entries", CLOSE_DDL).filter(F.col("run") == name)
    lines = core.ledger_lines(t.move_lines, ["account_id", "date", "debit", "credit"], date_to=CLOSE_TO, where=F.col("account_id").isNotNull())
    kind = F.when(F.col("date") < F.lit(CLOSE_FROM), "opening").otherwise("movement")
    columns = ["kind", "account_id", (F.col("debit") - F.col("credit")).alias("amount")]
    both = lines.withColumn("kind", kind).select(*columns).unionByName(posted.filter("account_id IS NOT NULL").select(*columns))
    kinds = ["opening", "movement", "depreciation", "payroll", "advances"]
    sums = both.groupBy("account_id").agg(*(money(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("amount"))), F.lit(0))).alias(k) for k in kinds))
    return sums.withColumn("closing", money(sum((F.col(k) for k in kinds[1:]), F.col(kinds[0]))))


def payslip_refunds(spark: SparkSession, base_dir: str) -> DataFrame:
    """A credit note for each paid slip of the month that has none yet. Notes and their lines are
    written under ids derived from the refunded slips, so a rerun refunds nothing twice."""
    t = Tables(spark, base_dir)
    checkpoint_root(spark)
    period = ["employee_id", "date_from", "date_to"]
    refunded = t.payslips.filter("credit_note AND state <> 'cancel'").select(*period)
    month = (F.col("date_from") == F.lit(REFUND_FROM)) & (F.col("date_to") == F.lit(REFUND_TO))
    paid = t.payslips.filter("state = 'done' AND NOT credit_note").filter(month).join(refunded, period, "left_anti").select(*t.payslips.columns)
    notes = payroll.payslip_refunds(paid, paid.select(F.col("id").alias("slip_id"))).checkpoint()
    lines = payroll.payslip_lines(payroll.slip_contracts(notes, t.contracts)).checkpoint()
    upsert(notes.withColumn("month", month_column("date_from")), table_dir(spark, "payslip_refunds", base_dir), ["id"], ["month"])
    bucket = F.pmod("slip_id", F.lit(64)).alias("bucket")
    upsert(lines.select("*", bucket), table_dir(spark, "payslip_refund_lines", base_dir), ["slip_id"], ["bucket"], by_key=True)
    totals = payroll.payslip_summary(lines, notes).select(F.col("slip_id").alias("id"), "gross", "net")
    originals = paid.select(F.col("id").alias("slip_id"), payroll.refund_id(F.col("id")).alias("id"))
    none = F.lit(0).cast("decimal(18,2)")
    return notes.join(originals, "id").join(totals, "id", "left").select(
        "slip_id", "name", "employee_id", F.coalesce("gross", none).alias("gross"), F.coalesce("net", none).alias("net")
    )


def reminder_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose dates match a reminder that is active at year end."""
    employees = Tables(spark, base_dir).employees
    columns = "id int, search_by string, date_from date, date_to date, date_set date, days_before int, expiry_date date"
    found = []
    for number, (column, *rule) in REMINDERS.items():
        reminder = spark.createDataFrame([(number, *rule)], columns)
        rows = employees.select(F.col("id").alias("employee_id"), F.col(column).alias("date"))
        found.append(lifecycle.reminder_matches(rows, reminder, "date", YEAR_END).select(F.col("reminder_id").alias("reminder"), "employee_id", "date"))
    return reduce(DataFrame.unionByName, found)


PERIOD_LOCK_SQL = """
WITH c AS (SELECT DISTINCT company_id FROM accounts),
d AS (SELECT company_id, count(DISTINCT move_id) AS n FROM move_lines
      WHERE state = 'draft' AND date <= DATE '2025-06-30' GROUP BY 1),
u AS (SELECT company_id, count(*) AS n FROM bank_statement_lines
      WHERE NOT is_reconciled AND date <= DATE '2025-06-30'
        AND move_id IN (SELECT move_id FROM move_lines WHERE state IN ('draft', 'posted')) GROUP BY 1)
SELECT c.company_id, coalesce(d.n, 0) AS draft_entries, coalesce(u.n, 0) AS unreconciled_lines,
       coalesce(d.n, 0) + coalesce(u.n, 0) = 0 AS lockable
FROM c LEFT JOIN d USING (company_id) LEFT JOIN u USING (company_id)
"""

ADVANCE_ENTRIES_SQL = """
WITH a AS (SELECT company_id, min(id) FILTER (WHERE code = '241000') AS r, min(id) FILTER (WHERE code = '101100') AS b
           FROM accounts GROUP BY 1),
l AS (SELECT e.id, e.date, e.amount, a.r, a.b FROM employee_loans e JOIN a USING (company_id)
      WHERE e.kind = 'advance' AND e.state = 'approve' AND e.amount <> 0 AND a.r IS NOT NULL AND a.b IS NOT NULL)
SELECT id AS advance_id, r AS account_id, date, greatest(amount, 0) AS debit, greatest(-amount, 0) AS credit FROM l
UNION ALL SELECT id, b, date, greatest(-amount, 0), greatest(amount, 0) FROM l
"""

#: Depreciation and advances per account; payroll is held against its own operator.
MONTH_CLOSE_SQL = f"""
WITH b AS (SELECT bd.amount, a.expense_account_id AS e, a.depreciation_account_id AS d
           FROM ({DEPRECIATION_LINEAR_BOARD_SQL}) bd JOIN assets a ON a.id = bd.asset_id WHERE bd.depreciation_date <= DATE '2025-11-30'),
x AS (
    SELECT account_id, CASE WHEN date < DATE '2025-11-01' THEN 'o' ELSE 'm' END AS kind, debit - credit AS amount
    FROM (SELECT DISTINCT ON (id) * FROM move_lines WHERE state = 'posted' AND display_type IS DISTINCT FROM 'line_section')
    WHERE account_id IS NOT NULL AND date <= DATE '2025-11-30'
    UNION ALL SELECT e, 'd', amount FROM b UNION ALL SELECT d, 'd', -amount FROM b
    UNION ALL SELECT account_id, 'a', debit - credit FROM ({ADVANCE_ENTRIES_SQL}) WHERE date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
)
SELECT account_id, coalesce(sum(amount) FILTER (WHERE kind = 'o'), 0) AS opening, coalesce(sum(amount) FILTER (WHERE kind = 'm'), 0) AS movement,
       coalesce(sum(amount) FILTER (WHERE kind = 'd'), 0) AS depreciation, coalesce(sum(amount) FILTER (WHERE kind = 'a'), 0) AS advances
FROM x GROUP BY account_id
"""

PAYSLIP_REFUNDS_SQL = f"""
SELECT p.id AS slip_id, 'Refund: ' || p.name AS name, p.employee_id, coalesce(s.gross, 0) AS gross, coalesce(s.net, 0) AS net
FROM payslips p LEFT JOIN ({PAYSLIP_SUMMARY_SQL}) s ON s.slip_id = p.id
WHERE p.state = 'done' AND NOT p.credit_note AND p.date_from = DATE '2025-11-01' AND p.date_to = DATE '2025-11-30'
  AND NOT EXISTS (SELECT 1 FROM payslips r WHERE r.credit_note AND r.state <> 'cancel' AND r.employee_id = p.employee_id
                  AND r.date_from = p.date_from AND r.date_to = p.date_to)
"""

REMINDER_ALERTS_SQL = """
SELECT 1 AS reminder, id AS employee_id, joining_date AS date FROM employees WHERE joining_date = DATE '2025-12-31'
UNION ALL SELECT 2, id, id_expiry_date FROM employees WHERE id_expiry_date BETWEEN DATE '2025-12-15' AND DATE '2026-01-31'
UNION ALL SELECT 3, id, passport_expiry_date FROM employees WHERE passport_expiry_date BETWEEN DATE '2025-12-21' AND DATE '2026-01-20'
"""
