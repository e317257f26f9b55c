"""Jobs that write their results: equal to SQL, the same when repeated, and starting points for later runs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import dunning
from ledgerloom.operators.core import dunning_levels
from ledgerloom.plans import assets, closing, collections, ledger, payroll
from ledgerloom.sources.runs import read_runs
from ledgerloom.sources.sinks import read_stored, table_dir
from ledgerloom.sources.tables import Tables

from .conftest import assert_matches_sql, assert_rows_equal, rows_of, sql_rows

CASES = [
    ("payroll_month", payroll.payroll_month, payroll.PAYROLL_MONTH_SQL),
    ("payslip_numbering", payroll.payslip_numbering, payroll.PAYSLIP_NUMBERING_SQL),
    ("payroll_run", payroll.payroll_run, payroll.PAYROLL_RUN_SQL),
    ("dunning_run", collections.dunning_run, collections.DUNNING_RUN_SQL),
    ("collections_cycle", collections.collections_cycle, collections.COLLECTIONS_CYCLE_SQL),
    ("depreciation_entries", assets.depreciation_entries, assets.DEPRECIATION_ENTRIES_SQL),
    ("aged_balance", ledger.aged_balance, ledger.AGED_BALANCE_SQL),
]


@pytest.fixture(scope="module", autouse=True)
def own_tables(spark):
    """Tables written by these tests alone."""
    before = spark.conf.get("spark.ledgerloom.tables.dir", None)
    spark.conf.set("spark.ledgerloom.tables.dir", tempfile.mkdtemp(prefix="ledgerloom-runs-"))
    yield
    spark.conf.unset("spark.ledgerloom.tables.dir")
    if before:
        spark.conf.set("spark.ledgerloom.tables.dir", before)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_equals_sql_when_first_run_and_when_repeated(spark, request, folder, name, job, sql):
    base_dir = request.getfixturevalue(folder)
    for _ in range(2):
        assert_matches_sql(job(spark, base_dir), base_dir, sql)


def test_paid_month_is_whole(spark, sf_dir):
    """Each slip has a balanced entry, instalments are recorded once, and the next month leaves them out."""
    payroll.payroll_month(spark, sf_dir)
    result, root = payroll.payroll_month(spark, sf_dir), table_dir(spark, "payroll", sf_dir)
    read = lambda name, ddl: read_runs(spark, root, name, ddl)
    entries = read("entries", "slip_id bigint, account_id bigint, debit decimal(18,2), credit decimal(18,2)")
    assert entries.groupBy("slip_id").agg(F.sum(F.col("debit") - F.col("credit")).alias("d")).filter("d <> 0").isEmpty()
    payments = read("loan_payments", "loan_id bigint, sequence int, amount decimal(18,2)")
    assert payments.count() == payments.dropDuplicates(["loan_id", "sequence"]).count() > 0
    total = lambda df, column: df.agg(F.sum(column)).first()[0]
    assert total(payments, "amount") == total(result, "loan_deduction")
    left = payroll.loans.unpaid_instalments(Tables(spark, sf_dir).employee_loans, payments)
    assert left.join(payments, ["loan_id", "sequence"]).isEmpty()


def test_later_collection_run_starts_from_the_earlier_one(spark, sf_dir):
    root, t = table_dir(spark, "later_runs", sf_dir), Tables(spark, sf_dir)
    first = {r.line_id: r for r in collections.run_collections(spark, sf_dir, root, dt.date(2025, 6, 30)).collect()}
    second = collections.run_collections(spark, sf_dir, root, dt.date(2025, 7, 31)).collect()
    order = {r.level_id: r.level_rank for r in dunning.level_actions(dunning_levels(t.accounts)).collect()} | {None: 0}
    assert any(r.moved and first[r.line_id].moved for r in second)
    assert all(order[r.level_id] - order[first[r.line_id].level_id] == r.moved for r in second)
    assert len(second) == len(first) == dunning.dunning_run(t.move_lines, t.accounts, dunning_levels(t.accounts), dt.date(2025, 7, 31)).count()


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_month_close(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    for _ in range(2):
        found = closing.month_close(spark, base_dir)
        columns, expected = sql_rows(base_dir, closing.MONTH_CLOSE_SQL)
        known = found.select(*columns).filter("opening <> 0 OR movement <> 0 OR depreciation <> 0 OR advances <> 0")
        assert_rows_equal(rows_of(known), [row for row in expected if any(row[1:])])
        wages = payroll.payroll_entries(spark, base_dir).filter("account_id IS NOT NULL AND date BETWEEN '2025-11-01' AND '2025-11-30'")
        wages = wages.groupBy("account_id").agg(F.sum(F.col("debit") - F.col("credit")).alias("payroll")).filter("payroll <> 0")
        assert rows_of(found.select("account_id", "payroll").filter("payroll <> 0")) == rows_of(wages)
        assert found.filter("closing <> opening + movement + depreciation + payroll + advances").isEmpty()


def test_posted_depreciation_and_exported_report(spark, sf_dir):
    legs = assets.depreciation_entries(spark, sf_dir)
    posted = read_stored(spark, table_dir(spark, "posted_depreciation", sf_dir), "asset_id bigint, sequence int, account_id bigint, month string")
    assert posted.count() == legs.count()
    ledger.aged_balance(spark, sf_dir)
    files = sorted(glob.glob(os.path.join(table_dir(spark, "reports/aged_balance", sf_dir), "part-*.csv")))
    rows = [line for file in files for line in open(file, encoding="utf-8").read().splitlines()[1:]]
    assert open(files[0]).readline().startswith("Company,Row,Partner id,Partner,Not due") and len(rows) >= ledger.aged_balance(spark, sf_dir).count()
