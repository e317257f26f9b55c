"""Ledger reports against independently written DuckDB SQL, plus their stated laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import ledger as jobs

from .conftest import assert_matches_sql

CASES = [
    ("trial_balance", jobs.trial_balance, jobs.TRIAL_BALANCE_SQL),
    ("general_ledger", jobs.general_ledger, jobs.GENERAL_LEDGER_SQL),
    ("general_ledger_totals", jobs.general_ledger_totals, jobs.GENERAL_LEDGER_TOTALS_SQL),
    ("cash_book", jobs.cash_book, jobs.CASH_BOOK_SQL),
    ("bank_book", jobs.bank_book, jobs.BANK_BOOK_SQL),
    ("partner_ledger", jobs.partner_ledger, jobs.PARTNER_LEDGER_SQL),
    ("partner_totals", jobs.partner_totals, jobs.PARTNER_TOTALS_SQL),
    ("aged_items", jobs.aged_items, jobs.AGED_ITEMS_SQL),
    ("aged_balance", jobs.aged_balance, jobs.AGED_BALANCE_SQL),
    ("aged_payables", jobs.aged_payables, jobs.AGED_PAYABLES_SQL),
    ("open_items", jobs.open_items, jobs.OPEN_ITEMS_SQL),
    ("day_book", jobs.day_book, jobs.DAY_BOOK_SQL),
    ("journal_audit", jobs.journal_audit, jobs.JOURNAL_AUDIT_SQL),
    ("tax_report", jobs.tax_report, jobs.TAX_REPORT_SQL),
    ("journal_tax_summary", jobs.journal_tax_summary, jobs.JOURNAL_TAX_SUMMARY_SQL),
    ("period_lock_blockers", jobs.period_lock_blockers, jobs.PERIOD_LOCK_BLOCKERS_SQL),
    ("period_close_check", jobs.period_close_check, jobs.PERIOD_CLOSE_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    """Nulls, repeated rows and repeated keys give the same answer as the SQL."""
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_running_balance_ends_at_account_total(spark, sf_dir):
    gl = jobs.general_ledger(spark, sf_dir)
    totals = jobs.general_ledger_totals(spark, sf_dir)
    last = (
        gl.groupBy("account_id")
        .agg(F.max_by("cumulated", F.struct(F.col("date").isNotNull(), "date", "line_id")).alias("last"))
        .join(totals, "account_id")
        .filter(F.col("last") != F.col("balance"))
    )
    assert last.count() == 0


def test_day_book_balances(spark, sf_dir):
    row = jobs.day_book(spark, sf_dir).agg(F.sum("debit").alias("d"), F.sum("credit").alias("c")).first()
    assert row.d == row.c
