"""Validation of raw ledger lines and leave requests before they enter the clean tables.

Ledger lines are validated line by line and entry by entry: an entry whose distinct
lines do not balance, or that holds an invalid line, goes wholly to quarantine with a
reason. The lines are hash-partitioned by entry once; removing repeated rows, the
entry totals and the entry_check join all reuse that partitioning, so validation costs a
single shuffle of the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .core import not_section

LEDGER_COLUMNS = [
    "id", "move_id", "move_name", "move_type", "state", "company_id", "journal_id", "journal_code", "journal_type",
    "account_id", "partner_id", "date", "date_maturity", "name", "ref", "debit", "credit", "currency_id",
    "amount_currency", "display_type", "reconciled", "full_reconcile_id", "tax_line_id", "tax_ids",
    "analytic_distribution", "followup_line_id", "followup_date", "create_date",
]

LEAVE_COLUMNS = [
    "id", "employee_id", "department_id", "holiday_status", "type_code", "requires_allocation", "state", "date_from",
    "date_to", "request_date_from", "request_date_to", "request_unit_half", "number_of_days", "name", "create_date",
]

LEAVE_STATES = ("draft", "confirm", "validate1", "validate", "refuse")


def line_problem(account_company: F.Column) -> F.Column:
    """First reason a single line is invalid, NULL when it is valid."""
    d, c = F.col("debit"), F.col("credit")
    return (
        F.when(d.isNull() | c.isNull(), F.lit("amount_missing"))
        .when((d < 0) | (c < 0), F.lit("amount_negative"))
        .when((d != 0) & (c != 0), F.lit("both_sides"))
        .when(not_section() & F.col("account_id").isNull(), F.lit("account_missing"))
        .when(not_section() & account_company.isNull(), F.lit("account_unknown"))
        .when(not_section() & (account_company != F.col("company_id")), F.lit("account_of_other_company"))
    )


def classify_ledger(move_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct raw ledger lines with ``reason`` (NULL for lines that pass)."""
    acc = accounts.select(F.col("id").alias("account_id"), F.col("company_id").alias("_acc_company"))
    # Repeated rows are exact copies, so a whole-row distinct removes them; it runs as a
    # hash aggregate inside the partitioning by entry, which the totals and the entry_check
    # join below reuse.
    lines = (
        move_lines.select(*LEDGER_COLUMNS)
        .repartition("move_id")
        .distinct()
        .join(acc, "account_id", "left")
        .withColumn("_problem", line_problem(F.col("_acc_company")))
    )
    entry_check = lines.groupBy("move_id").agg(
        F.sum("debit").alias("_d"),
        F.sum("credit").alias("_c"),
        F.count_if(F.col("_problem").isNotNull()).alias("_bad"),
    )
    classified = lines.join(entry_check, "move_id").withColumn(
        "reason",
        F.coalesce(
            F.col("_problem"),
            F.when(F.col("_bad") > 0, F.lit("entry_has_invalid_line")),
            F.when(~F.coalesce(F.col("_d") == F.col("_c"), F.lit(False)), F.lit("entry_unbalanced")),
        ),
    )
    return classified.select(*LEDGER_COLUMNS, "reason")


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines with ``reason``)."""
    return classified.filter(F.col("reason").isNull()).select(*LEDGER_COLUMNS), classified.filter(F.col("reason").isNotNull())


def validate_ledger(move_lines: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines with ``reason``) from raw ledger lines."""
    return split_classified(classify_ledger(move_lines, accounts))


def clean_settlements(partial_reconciles: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Distinct settlements whose both lines are in the clean ledger."""
    ids = clean_lines.select(F.col("id"))
    s = partial_reconciles.dropDuplicates(["id"])
    return s.join(ids.withColumnRenamed("id", "debit_move_id"), "debit_move_id", "left_semi").join(
        ids.withColumnRenamed("id", "credit_move_id"), "credit_move_id", "left_semi"
    ).select(*partial_reconciles.columns)


def validate_leaves(leaves: DataFrame, employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid leave requests, quarantined ones with ``reason``)."""
    known = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("_known"))
    checked = leaves.select(*LEAVE_COLUMNS).join(known, "employee_id", "left").withColumn(
        "reason",
        F.when(F.col("date_to") < F.col("date_from"), F.lit("dates_reversed"))
        .when(F.col("request_date_to") < F.col("request_date_from"), F.lit("request_dates_reversed"))
        .when(F.col("_known").isNull(), F.lit("employee_unknown"))
        .when(~F.coalesce(F.col("state").isin(list(LEAVE_STATES)), F.lit(False)), F.lit("state_unknown")),
    )
    return checked.filter(F.col("reason").isNull()).select(*LEAVE_COLUMNS), checked.filter(F.col("reason").isNotNull()).select(
        *LEAVE_COLUMNS, "reason"
    )
