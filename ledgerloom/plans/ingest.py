"""Ingestion jobs: validate raw tables and upsert them into clean, partitioned tables.

Outputs go under ``spark.ledgerloom.tables.dir`` (or the shared checkpoint folder):
``ledger`` and ``settlements`` with ``ledger_quarantine``; ``leaves`` with
``leave_quarantine``; ``leave_requests`` with ``leave_mail_rejects``. Each job returns
the clean table as read back, so re-running it shows that nothing was added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as ops
from ..operators import mail
from ..sources.schemas import SCHEMAS
from ..sources.sinks import month_column, read_stored, table_dir, upsert
from ..sources.tables import Tables


# Stored ledger tables: the declared columns plus the month partition column.
LEDGER_DDL = SCHEMAS["move_lines"] + ", month string"


def typed(df: DataFrame, name: str) -> DataFrame:
    """A stored table read back with the declared column types and order."""
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(SCHEMAS[name])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ingest_ledger(
    spark: SparkSession, move_lines: DataFrame, accounts: DataFrame, partial_reconciles: DataFrame | None, base_dir: str
) -> DataFrame:
    """Validate, quarantine and upsert; outputs are kept apart per source folder ``base_dir``."""
    # The clean and quarantine outputs each recompute the classification: one more scan and
    # shuffle of the raw lines costs less than caching the wide classified rows.
    classified = ops.classify_ledger(move_lines, accounts).withColumn("month", month_column("date"))
    clean, quarantine = ops.split_classified(classified)
    upsert(clean.withColumn("month", month_column("date")), table_dir(spark, "ledger", base_dir), ["id"], ["company_id", "month"])
    upsert(quarantine, table_dir(spark, "ledger_quarantine", base_dir), ["id"], ["company_id", "month"])
    if partial_reconciles is not None:
        stored = read_stored(spark, table_dir(spark, "ledger", base_dir), LEDGER_DDL)
        upsert(ops.clean_settlements(partial_reconciles, stored), table_dir(spark, "settlements", base_dir), ["id"], ["company_id"])
    return typed(read_stored(spark, table_dir(spark, "ledger", base_dir), LEDGER_DDL), "move_lines")


def ledger_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate raw ledger lines and settlements, quarantine bad entries, upsert the clean
    ledger by line id into company/month partitions."""
    t = Tables(spark, base_dir)
    return ingest_ledger(spark, t.move_lines, t.accounts, t.partial_reconciles, base_dir)


def leave_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate raw leave requests, quarantine bad ones, upsert the rest by id into request-month partitions."""
    t = Tables(spark, base_dir)
    valid, bad = ops.validate_leaves(t.leaves, t.employees)
    upsert(valid.withColumn("month", month_column("request_date_from")), table_dir(spark, "leaves", base_dir), ["id"], ["month"])
    upsert(bad.withColumn("month", month_column("request_date_from")), table_dir(spark, "leave_quarantine", base_dir), ["id"], ["month"])
    return typed(read_stored(spark, table_dir(spark, "leaves", base_dir), SCHEMAS["leaves"] + ", month string"), "leaves")


REQUEST_COLUMNS = ["message_id", "employee_id", "date_from", "date_to", "days", "name", "type_code"]
REQUEST_DDL = "message_id string, employee_id bigint, date_from date, date_to date, days int, name string, type_code string, month string"


def leave_requests_from_mail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn inbound leave mail into leave requests keyed by message id; rejects are kept with a reason."""
    t = Tables(spark, base_dir)
    accepted, rejected = mail.leave_requests_from_mail(t.leave_mail, t.employees, mail.no_allocation_type(t.leaves))
    upsert(accepted.withColumn("month", month_column("date_from")), table_dir(spark, "leave_requests", base_dir), ["message_id"], ["month"])
    upsert(rejected.withColumn("bucket", F.pmod(F.xxhash64("message_id"), F.lit(64))), table_dir(spark, "leave_mail_rejects", base_dir), ["message_id"], ["bucket"], by_key=True)
    return read_stored(spark, table_dir(spark, "leave_requests", base_dir), REQUEST_DDL).select(*REQUEST_COLUMNS)


LEDGER_INGEST_SQL = """
WITH l AS (SELECT DISTINCT ON (id) * FROM move_lines),
x AS (
    SELECT l.*, CASE
        WHEN debit IS NULL OR credit IS NULL OR debit < 0 OR credit < 0 OR (debit <> 0 AND credit <> 0) THEN true
        WHEN display_type IS DISTINCT FROM 'line_section'
             AND (l.account_id IS NULL OR a.id IS NULL OR a.company_id <> l.company_id) THEN true
        ELSE false END AS bad
    FROM l LEFT JOIN accounts a ON a.id = l.account_id
),
e AS (SELECT move_id FROM x GROUP BY move_id HAVING NOT bool_or(bad) AND sum(debit) = sum(credit))
SELECT id, move_id, move_name, move_type, state, company_id, journal_id, journal_code, journal_type, account_id, partner_id,
       date, date_maturity, name, ref, debit, credit, currency_id, amount_currency, display_type, reconciled,
       full_reconcile_id, tax_line_id, tax_ids, analytic_distribution, followup_line_id, followup_date, create_date
FROM x WHERE move_id IN (SELECT move_id FROM e)
"""

LEAVE_INGEST_SQL = """
SELECT id, employee_id, department_id, holiday_status, type_code, requires_allocation, state, date_from, date_to,
       request_date_from, request_date_to, request_unit_half, number_of_days, name, create_date
FROM leaves
WHERE NOT coalesce(date_to < date_from, false) AND NOT coalesce(request_date_to < request_date_from, false)
  AND employee_id IN (SELECT id FROM employees)
  AND coalesce(state IN ('draft', 'confirm', 'validate1', 'validate', 'refuse'), false)
"""

LEAVE_REQUESTS_FROM_MAIL_SQL = r"""
WITH m AS (SELECT * FROM leave_mail QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, id) = 1),
s AS (
    SELECT m.*, lower(trim(CASE WHEN regexp_extract(email_from, '<([^>]*)>', 1) <> ''
                               THEN regexp_extract(email_from, '<([^>]*)>', 1) ELSE email_from END)) AS sender
    FROM m
),
r AS (SELECT * FROM s WHERE contains(lower(subject), 'leave') AND (ends_with(sender, '@staff.example') OR ends_with(sender, '@login.example'))),
addr AS (
    SELECT a, min(id) AS employee_id FROM (
        SELECT lower(trim(work_email)) AS a, id FROM employees UNION ALL SELECT lower(trim(user_email)), id FROM employees
    ) WHERE a IS NOT NULL GROUP BY a
),
d AS (
    SELECT r.message_id, addr.employee_id, trim(r.subject) AS name,
           regexp_extract_all(regexp_replace(r.body, '<[^>]*>', '', 'g'), '(^|[^0-9])([0-9]{2}/[0-9]{2}/[0-9]{4})', 2) AS found
    FROM r LEFT JOIN addr ON addr.a = r.sender
),
p AS (
    SELECT *, CAST(try_strptime(found[1], '%d/%m/%Y') AS DATE) AS date_from,
           CAST(try_strptime(CASE WHEN len(found) >= 2 THEN found[2] ELSE found[1] END, '%d/%m/%Y') AS DATE) AS date_to
    FROM d
)
SELECT message_id, employee_id, date_from, date_to, CAST(date_to - date_from + 1 AS INTEGER) AS days, name,
       (SELECT min(type_code) FROM leaves WHERE NOT requires_allocation) AS type_code
FROM p
WHERE employee_id IS NOT NULL AND len(found) > 0 AND date_from IS NOT NULL AND date_to IS NOT NULL AND date_to >= date_from
"""
