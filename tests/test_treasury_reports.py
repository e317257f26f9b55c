"""Bank reconciliation, revaluation and exported reports: against SQL, and what they leave written."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import currency
from ledgerloom.plans import reports, treasury
from ledgerloom.sources.runs import read_runs, write_run
from ledgerloom.sources.sinks import export_report, table_dir

from .conftest import assert_matches_sql, rows_of

CASES = [
    ("bank_reconciliation", treasury.bank_reconciliation, treasury.BANK_RECONCILIATION_SQL),
    ("currency_revaluation", treasury.currency_revaluation, treasury.CURRENCY_REVALUATION_SQL),
    ("report_pack", reports.report_pack, reports.REPORT_PACK_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_twice(spark, request, folder, name, job, sql):
    base_dir = request.getfixturevalue(folder)
    for _ in range(2):
        assert_matches_sql(job(spark, base_dir), base_dir, sql)


def test_unmatched_items_explain_the_difference(spark, sf_dir):
    found = treasury.bank_reconciliation(spark, sf_dir)
    root = table_dir(spark, "bank_reconciliation", sf_dir)
    listed = read_runs(spark, root, "unmatched", "side string, company_id bigint, journal_id bigint, item_id bigint, date date, amount decimal(18,2)")
    assert listed.count() == listed.distinct().count() > 0
    for side in ("bank", "books"):
        sums = listed.filter(F.col("side") == side).groupBy("company_id", "journal_id").agg(F.sum("amount").alias("amount"))
        assert rows_of(sums.filter("amount <> 0")) == rows_of(found.select("company_id", "journal_id", f"only_{side}").filter(f"only_{side} <> 0"))
    assert found.filter("bank_balance - book_balance <> only_bank - only_books + difference").isEmpty()


def test_revaluation_is_balanced_and_reversed(spark, sf_dir):
    lines = treasury.currency_revaluation(spark, sf_dir)
    root = table_dir(spark, "revaluation", sf_dir)
    legs = read_runs(spark, root, "entries", "company_id bigint, date date, account_id bigint, debit decimal(18,2), credit decimal(18,2)")
    sums = legs.groupBy("company_id", "date").agg(F.sum(F.col("debit") - F.col("credit")).alias("d"), F.sum("debit").alias("debit"))
    assert sums.filter("d <> 0").isEmpty() and sums.count() == 2 * lines.select("company_id").distinct().count()
    assert legs.groupBy("account_id").agg(F.sum(F.col("debit") - F.col("credit")).alias("d")).filter("d <> 0").isEmpty()
    assert legs.filter("account_id IS NULL").isEmpty()


def test_revalued_amounts_worked_out_by_hand(spark):
    lines = [
        (1, 1, 3, Decimal("90.00"), Decimal("100.00"), Decimal("50.00")),
        (2, 1, 3, Decimal("-0.01"), Decimal("-0.01"), Decimal("-0.01")),
        (3, 1, 4, Decimal("5.00"), Decimal("5.00"), Decimal("5.00")),
        (4, 1, 1, Decimal("5.00"), Decimal("5.00"), Decimal("5.00")),
        (5, 2, 1, Decimal("10.00"), Decimal("11.00"), Decimal("11.00")),
    ]
    lines = spark.createDataFrame(lines, "id long, company_id long, currency_id long, amount_currency decimal(18,2), balance decimal(18,2), residual decimal(18,2)")
    day = dt.date(2025, 12, 31)
    rates = [(1, 3, day, "0.8"), (2, 3, day, "2"), (3, 3, dt.date(2026, 1, 1), "9"), (4, 2, dt.date(2020, 1, 1), "1.25")]
    rates = spark.createDataFrame([(i, c, d, Decimal(r)) for i, c, d, r in rates], "id long, currency_id long, date date, rate decimal(9,4)")
    books = spark.createDataFrame([(1, 1), (2, 2)], "company_id long, company_currency_id long")
    found = currency.revalued_lines(lines, books, currency.closing_rates(rates, day))
    assert {r.id: (r.revalued, r.gain) for r in found.collect()} == {
        1: (Decimal("22.50"), Decimal("-27.50")),
        2: (Decimal("-0.01"), Decimal("0.00")),
        3: (None, None),
        5: (Decimal("12.50"), Decimal("1.50")),
    }


def test_extracts_are_ordered_and_have_headers(spark, sf_dir, tmp_path):
    found = {(r.company_id, r.report): r.row_count for r in reports.report_pack(spark, sf_dir).collect()}
    for (company, report), count in found.items():
        files = sorted(glob.glob(os.path.join(table_dir(spark, "reports/pack", sf_dir), str(company), report, "part-*.csv")))
        parts = [list(csv.reader(open(file, encoding="utf-8", newline=""), escapechar="\\")) for file in files]
        rows = [row for part in parts for row in part[1:]]
        assert len(rows) == count and parts[0][0][-1] in ("Balance", "Total")
        if report == "trial_balance":
            assert [r[0] for r in rows] == sorted(r[0] for r in rows)
        if report == "aged_balance":
            assert [r[1] for r in rows].index("total") == count - 1 and rows[-1][2:4] == ["", ""]
    export_report(spark.createDataFrame([], "a string, b int"), [("A", "a"), ("B", "b")], ["a"], str(tmp_path / "none"))
    assert [open(file).read() for file in glob.glob(str(tmp_path / "none" / "part-*.csv"))] == ["A,B\n"]


def test_replaced_run_gives_way_as_a_whole(spark, tmp_path):
    root = str(tmp_path)
    for n in (3, 5, 2):
        assert write_run(spark, root, "daily", lambda: {"a": spark.range(n), "b": spark.range(1)}, replace=True)
        assert write_run(spark, root, "once", lambda: {"a": spark.range(10, 10 + n)}) == (n == 3)
    found = rows_of(read_runs(spark, root, "a", "id bigint").orderBy("id"))
    assert found == [(0, "daily"), (1, "daily"), (10, "once"), (11, "once"), (12, "once")]
    assert read_runs(spark, root, "b", "id bigint").count() == 1
