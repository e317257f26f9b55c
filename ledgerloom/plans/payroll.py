"""Payroll jobs with reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import money, money_sum
from ..operators import loans
from ..operators import payroll as ops
from ..operators.calendars import calendar_slots
from ..operators.core import format_number, sequence_numbers
from ..session import checkpoint_root
from ..sources.runs import read_runs, write_run
from ..sources.schemas import SCHEMAS
from ..sources.sinks import read_stored, table_dir, upsert
from ..sources.tables import Tables
from .common import PERIOD_FROM, PERIOD_TO

# Salary rule accounts: the chart code that balances each slip's entry.
ADJUSTMENT_ACCOUNT = "604000"


def _lines(t: Tables) -> DataFrame:
    return ops.payslip_lines(ops.slip_contracts(t.payslips, t.contracts))


def payroll_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary rule lines for every non-cancelled payslip and contract. They are kept in the table
    ``payslip_lines``, where all lines of a slip give way to new ones."""
    t, path = Tables(spark, base_dir), table_dir(spark, "payslip_lines", base_dir)
    upsert(_lines(t).select("*", _slip_bucket()), path, ["slip_id"], ["bucket"], by_key=True)
    counted = t.payslips.filter("state <> 'cancel'").select(F.col("id").alias("slip_id"))
    return read_stored(spark, path, f"{LINE_DDL}, bucket int").drop("bucket").join(counted, "slip_id", "left_semi")


def payslip_category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per payslip and salary category."""
    return ops.payslip_category_totals(_lines(Tables(spark, base_dir)))


def payslip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """BASIC, GROSS and NET side by side per payslip."""
    t = Tables(spark, base_dir)
    return ops.payslip_summary(_lines(t), t.payslips)


def payroll_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net pay per employee over done payslips of the period, credit notes subtracted."""
    t = Tables(spark, base_dir)
    return ops.payroll_history(t.payslips, _lines(t), PERIOD_FROM, PERIOD_TO)


def payslip_worked_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worked days and hours, and leave days and hours by type, per payslip and contract."""
    t = Tables(spark, base_dir)
    return ops.worked_day_lines(ops.slip_contracts(t.payslips, t.contracts), t.leaves, calendar_slots(spark))


def payslip_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category headers with subtotals, then lines, per payslip."""
    return ops.payslip_details(_lines(Tables(spark, base_dir)))


def contribution_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register lines and totals over done payslips of the period."""
    t = Tables(spark, base_dir)
    return ops.contribution_register(_lines(t), t.payslips, ops.DEFAULT_RULES, PERIOD_FROM, PERIOD_TO)


def payroll_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced journal legs per done payslip."""
    t = Tables(spark, base_dir)
    return ops.payroll_entries(_lines(t), t.payslips, t.employees, t.accounts, ops.DEFAULT_RULES, ADJUSTMENT_ACCOUNT)


NUMBER_DDL = "slip_id bigint, number string, bucket int"


def payslip_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """A SLIP/ number for every payslip without one, after the largest there is. Numbers are kept
    in the table ``payslip_numbers``; slips that have one there keep it."""
    slips, path = Tables(spark, base_dir).payslips, table_dir(spark, "payslip_numbers", base_dir)
    given = read_stored(spark, path, NUMBER_DDL)
    suffix = F.regexp_extract(F.col("number"), r"^SLIP/(\d+)$", 1)
    known = slips.select("number").unionByName(given.select("number"))
    last = known.filter(suffix != "").select(F.max(suffix.cast("decimal(38,0)")).alias("n0")).first()["n0"]
    open_slips = slips.filter(F.col("number").isNull()).select(F.col("id").alias("slip_id"), "date_from")
    todo = open_slips.join(given, "slip_id", "left_anti")
    number = format_number("SLIP/", F.col("seq") + F.lit(int(last or 0)), 3).alias("number")
    numbered = sequence_numbers(todo, ["date_from", "slip_id"]).select("slip_id", number, _slip_bucket())
    upsert(numbered, path, ["slip_id"], ["bucket"], by_key=True)
    return read_stored(spark, path, NUMBER_DDL).join(open_slips, "slip_id", "left_semi").drop("bucket")


def _slip_bucket() -> Column:
    return F.pmod(F.col("slip_id"), F.lit(64)).cast("int").alias("bucket")


LINE_DDL = "slip_id bigint, contract_id bigint, code string, category string, sequence int, total decimal(18,2)"
SLIP_DDL = SCHEMAS["payslips"]
PAY_FROM, PAY_TO = dt.date(2026, 1, 1), dt.date(2026, 1, 31)


def payroll_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay the month: one slip per employee under contract, less the loan instalments and salary
    advances that are due.

    Slips, their lines, a journal entry for each, and the instalments that they repay are written
    together as one run. A month that is paid is read again, not paid again, and later months take
    its instalments as repaid."""
    t, root, name = Tables(spark, base_dir), table_dir(spark, "payroll", base_dir), f"payroll-{PAY_FROM:%Y-%m}"
    payments = "loan_id bigint, sequence int, slip_id bigint, date date, amount decimal(18,2)"

    def tables() -> dict[str, DataFrame]:
        checkpoint_root(spark)
        empty = ops.batch_slips(t.employees, t.contracts, PAY_FROM, PAY_TO, PAY_FROM.year * 100 + PAY_FROM.month)
        unpaid = loans.unpaid_instalments(t.employee_loans, read_runs(spark, root, "loan_payments", payments))
        advances = t.employee_loans.filter("kind = 'advance'").withColumnRenamed("amount", "advance")
        due = loans.loan_deductions(empty, unpaid.withColumn("paid", F.lit(False)))
        inputs = due.unionByName(ops.advance_deductions(empty, advances)).filter("amount <> 0")
        slips = ops.with_inputs(empty, inputs).withColumn("state", F.lit("done")).checkpoint()
        lines = ops.payslip_lines(ops.slip_contracts(slips, t.contracts))
        entries = ops.payroll_entries(lines, slips, t.employees, t.accounts, ops.DEFAULT_RULES, ADJUSTMENT_ACCOUNT)
        repaid = unpaid.filter(F.col("date").between(PAY_FROM, PAY_TO)).join(slips.select("employee_id", F.col("id").alias("slip_id")), "employee_id")
        return {"payslips": slips, "payslip_lines": lines, "entries": entries, "loan_payments": repaid.select("loan_id", "sequence", "slip_id", "date", "amount")}

    write_run(spark, root, name, tables)
    slips = read_runs(spark, root, "payslips", SLIP_DDL).filter(F.col("run") == name)
    lines = read_runs(spark, root, "payslip_lines", LINE_DDL).filter(F.col("run") == name)
    totals = lines.groupBy("slip_id").agg(*(money_sum(F.when(F.col("code") == code, F.col("total"))).alias(code.lower()) for code in ("BASIC", "GROSS", "NET")))
    heads = slips.select(F.col("id").alias("slip_id"), "employee_id", "contract_id", ops.input_sum("LO").alias("loan"), ops.input_sum("SAR").alias("advance"))
    amount = lambda column: money(F.coalesce(column, F.lit(0)))
    return heads.join(totals, "slip_id", "left").select(
        "employee_id", "contract_id", amount("basic").alias("basic"), amount("gross").alias("gross"),
        amount("loan").alias("loan_deduction"), amount("advance").alias("advance_deduction"), amount("net").alias("net"),
    )


_SLIP_CONTRACTS = """
    WITH s AS (SELECT * FROM payslips WHERE state <> 'cancel')
    SELECT s.id AS slip_id, c.id AS contract_id, c.struct_code, c.wage, s.inputs
    FROM s JOIN contracts c ON c.id = s.contract_id WHERE s.contract_id IS NOT NULL
    UNION ALL
    SELECT s.id, c.id, c.struct_code, c.wage, s.inputs
    FROM s JOIN contracts c ON c.employee_id = s.employee_id AND c.date_start <= s.date_to
        AND coalesce(c.date_end, DATE '9999-12-31') >= s.date_from
    WHERE s.contract_id IS NULL
"""

PAYROLL_RUN_SQL = f"""
WITH sc AS ({_SLIP_CONTRACTS}),
v AS (
    SELECT slip_id, contract_id, struct_code,
        CASE WHEN struct_code IN ('BASE', 'ME', 'MEGG') THEN wage END AS basic,
        CASE WHEN struct_code IN ('ME', 'MEGG') THEN wage * 0.40 END AS hra,
        CASE WHEN struct_code IN ('ME', 'MEGG') THEN 800 END AS ca,
        CASE WHEN struct_code = 'MEGG' THEN 600 END AS cagg,
        CASE WHEN struct_code = 'MEGG' THEN 10 END AS ma,
        CASE WHEN struct_code IN ('ME', 'MEGG') THEN -(wage * 0.125) END AS pf,
        CASE WHEN struct_code IN ('ME', 'MEGG') THEN -200 END AS pt,
        -list_sum(list_transform(list_filter(inputs, lambda x: x.code = 'LO'), lambda x: x.amount)) AS lo,
        -list_sum(list_transform(list_filter(inputs, lambda x: x.code = 'SAR'), lambda x: x.amount)) AS sar
    FROM sc
),
w AS (
    SELECT *,
        CASE WHEN struct_code IN ('BASE', 'ME', 'MEGG') THEN coalesce(basic, 0) + coalesce(hra, 0) + coalesce(ca, 0)
             + coalesce(cagg, 0) + coalesce(ma, 0) END AS gross,
        CASE WHEN struct_code IN ('BASE', 'ME', 'MEGG') THEN coalesce(basic, 0) + coalesce(hra, 0) + coalesce(ca, 0)
             + coalesce(cagg, 0) + coalesce(ma, 0) + coalesce(pf, 0) + coalesce(pt, 0) + coalesce(lo, 0) + coalesce(sar, 0) END AS net
    FROM v
),
u AS (
    SELECT slip_id, contract_id, 'BASIC' AS code, 'BASIC' AS category, 1 AS sequence, basic AS t FROM w
    UNION ALL SELECT slip_id, contract_id, 'HRA', 'ALW', 5, hra FROM w
    UNION ALL SELECT slip_id, contract_id, 'CA', 'ALW', 10, ca FROM w
    UNION ALL SELECT slip_id, contract_id, 'CAGG', 'ALW', 15, cagg FROM w
    UNION ALL SELECT slip_id, contract_id, 'MA', 'ALW', 16, ma FROM w
    UNION ALL SELECT slip_id, contract_id, 'GROSS', 'GROSS', 100, gross FROM w
    UNION ALL SELECT slip_id, contract_id, 'PF', 'DED', 120, pf FROM w
    UNION ALL SELECT slip_id, contract_id, 'PT', 'DED', 150, pt FROM w
    UNION ALL SELECT slip_id, contract_id, 'LO', 'DED', 190, lo FROM w
    UNION ALL SELECT slip_id, contract_id, 'SAR', 'DED', 190, sar FROM w
    UNION ALL SELECT slip_id, contract_id, 'NET', 'NET', 200, net FROM w
)
SELECT slip_id, contract_id, code, category, CAST(sequence AS INTEGER) AS sequence,
       CAST(round(CAST(t AS DECIMAL(28, 6)), 2) AS DECIMAL(18, 2)) AS total
FROM u WHERE t IS NOT NULL
"""

PAYSLIP_CATEGORY_TOTALS_SQL = f"""
SELECT slip_id, category, sum(total) AS total FROM ({PAYROLL_RUN_SQL}) GROUP BY slip_id, category
"""

PAYSLIP_SUMMARY_SQL = f"""
WITH l AS ({PAYROLL_RUN_SQL})
SELECT l.slip_id, s.employee_id, s.date_from,
       coalesce(sum(total) FILTER (WHERE code = 'BASIC'), 0) AS basic,
       coalesce(sum(total) FILTER (WHERE code = 'GROSS'), 0) AS gross,
       coalesce(sum(total) FILTER (WHERE code = 'NET'), 0) AS net
FROM l JOIN payslips s ON s.id = l.slip_id GROUP BY l.slip_id, s.employee_id, s.date_from
"""

PAYROLL_HISTORY_SQL = f"""
WITH l AS ({PAYROLL_RUN_SQL}),
n AS (SELECT slip_id, sum(total) AS t FROM l WHERE code = 'NET' GROUP BY slip_id),
d AS (SELECT * FROM payslips WHERE state = 'done' AND date_from >= DATE '2025-01-01' AND date_to <= DATE '2025-12-31')
SELECT d.employee_id, count(*) AS slip_count,
       coalesce(sum(CASE WHEN d.credit_note THEN -n.t ELSE n.t END), 0) AS net_total
FROM d LEFT JOIN n ON n.slip_id = d.id GROUP BY d.employee_id
"""

PAYSLIP_NUMBERING_SQL = """
WITH n0 AS (
    SELECT coalesce(max(CAST(regexp_extract(number, '^SLIP/(\\d+)$', 1) AS DECIMAL(38, 0)))
                    FILTER (WHERE regexp_matches(number, '^SLIP/\\d+$')), 0) AS n0 FROM payslips
),
r AS (SELECT id, row_number() OVER (ORDER BY date_from, id) AS k FROM payslips WHERE number IS NULL)
SELECT r.id AS slip_id,
       'SLIP/' || CASE WHEN length(CAST(CAST(n0 + k AS BIGINT) AS VARCHAR)) >= 3 THEN CAST(CAST(n0 + k AS BIGINT) AS VARCHAR)
                       ELSE lpad(CAST(CAST(n0 + k AS BIGINT) AS VARCHAR), 3, '0') END AS number
FROM r, n0
"""

PAYROLL_MONTH_SQL = """
WITH RECURSIVE c AS (
    SELECT e.id AS employee_id, arg_max(c.id, (c.date_start, c.id)) AS contract_id
    FROM employees e JOIN contracts c ON c.employee_id = e.id
    WHERE e.active AND c.date_start <= DATE '2026-01-31' AND coalesce(c.date_end, DATE '9999-12-31') >= DATE '2026-01-01' GROUP BY 1
),
i AS (
    SELECT id, employee_id, installment AS n, 1 AS k, payment_date AS d, amount, payments,
           sign(amount) * ((abs(CAST(amount * 100 AS BIGINT)) * 2 + installment) // (2 * installment)) / 100 AS step
    FROM employee_loans WHERE kind = 'loan' AND state = 'approve' AND installment > 0 AND payment_date IS NOT NULL
    UNION ALL
    SELECT id, employee_id, n, k + 1, CAST(d + INTERVAL 1 MONTH AS DATE), amount, payments, step FROM i WHERE k < n
),
lo AS (
    SELECT employee_id, sum(round(CASE WHEN k = n THEN amount - step * (n - 1) ELSE step END, 2)) AS loan
    FROM i WHERE d BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
      AND NOT list_contains(list_transform(payments, lambda p: p.sequence), k) GROUP BY 1
),
sar AS (
    SELECT employee_id, sum(amount) AS advance FROM employee_loans
    WHERE kind = 'advance' AND state = 'approve' AND date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31' GROUP BY 1
),
v AS (
    SELECT c.employee_id, c.contract_id, coalesce(lo.loan, 0) AS loan, coalesce(sar.advance, 0) AS advance, k.struct_code, k.wage,
           CASE k.struct_code WHEN 'BASE' THEN 0 WHEN 'ME' THEN round(k.wage * 0.4, 2) + 800 ELSE round(k.wage * 0.4, 2) + 1410 END AS alw,
           CASE k.struct_code WHEN 'BASE' THEN 0 ELSE round(k.wage * 0.125, 2) + 200 END AS ded
    FROM c JOIN contracts k ON k.id = c.contract_id LEFT JOIN lo ON lo.employee_id = c.employee_id LEFT JOIN sar ON sar.employee_id = c.employee_id
)
SELECT employee_id, contract_id, wage AS basic, wage + alw AS gross, loan AS loan_deduction, advance AS advance_deduction,
       wage + alw - ded - loan - advance AS net
FROM v
"""
