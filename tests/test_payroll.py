"""Payroll: DuckDB SQL comparisons, worked days against a brute-force count, worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import payroll as ops
from ledgerloom.plans import payroll as pj
from ledgerloom.sources.schemas import SCHEMAS

from .conftest import assert_matches_sql

CASES = [
    ("payroll_run", pj.payroll_run, pj.PAYROLL_RUN_SQL),
    ("payslip_category_totals", pj.payslip_category_totals, pj.PAYSLIP_CATEGORY_TOTALS_SQL),
    ("payslip_summary", pj.payslip_summary, pj.PAYSLIP_SUMMARY_SQL),
    ("payroll_history", pj.payroll_history, pj.PAYROLL_HISTORY_SQL),
    ("payslip_numbering", pj.payslip_numbering, pj.PAYSLIP_NUMBERING_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def _slip(spark, struct_code="ME", wage="5000.00", inputs=()):
    slips = spark.createDataFrame(
        [(1, None, "S", 7, 11, dt.date(2025, 1, 1), dt.date(2025, 1, 31), "draft", False, 1, list(inputs))], SCHEMAS["payslips"]
    )
    contracts = spark.createDataFrame(
        [(11, 7, "C", struct_code, "open", dt.date(2024, 1, 1), None, Decimal(wage)) + (Decimal("0.00"),) * 6 + (1, 30)],
        SCHEMAS["contracts"],
    )
    return ops.payslip_lines(ops.slip_contracts(slips, contracts))


def test_me_structure_example(spark):
    totals = {r.code: float(r.total) for r in _slip(spark).collect()}
    assert totals["HRA"] == 2000.0 and totals["GROSS"] == 7800.0 and totals["PF"] == -625.0 and totals["NET"] == 6975.0
    assert "LO" not in totals


def test_loan_input_is_deducted(spark):
    totals = {r.code: float(r.total) for r in _slip(spark, "BASE", "3000.00", [("LO", Decimal("150.00"))]).collect()}
    assert totals == {"BASIC": 3000.0, "GROSS": 3000.0, "LO": -150.0, "NET": 2850.0}


def test_numbers_are_new_and_distinct(spark, sf_dir):
    new = pj.payslip_numbering(spark, sf_dir)
    existing = spark.read.parquet(f"{sf_dir}/payslips.parquet").select("number").where("number IS NOT NULL")
    assert new.select("number").distinct().count() == new.count()
    assert new.join(existing, "number").count() == 0


def test_free_form_payroll_jobs(spark, sf_dir):
    entries = pj.payroll_entries(spark, sf_dir)
    unbalanced = entries.groupBy("slip_id").agg((F.sum("debit") - F.sum("credit")).alias("d")).filter("d <> 0")
    assert unbalanced.count() == 0
    assert pj.payslip_details(spark, sf_dir).filter("row_type = 'category'").count() > 0
    assert pj.contribution_register(spark, sf_dir).filter("row_type = 'total'").count() > 0


def test_cancelled_slips_keep_worked_days_but_have_no_lines(spark, sf_dir):
    slips, contracts = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("payslips", "contracts"))
    pairs = ops.slip_contracts(slips.filter("state = 'cancel'"), contracts)
    assert pairs.count() > 0 and ops.payslip_lines(pairs).count() == 0


def test_totals_of_one_slip_add_up_to_the_cent(spark, sf_dir):
    contracts = spark.read.parquet(f"{sf_dir}/contracts.parquet").filter("struct_code = 'ME'").limit(1)
    slips = spark.read.parquet(f"{sf_dir}/payslips.parquet").filter("state = 'done'").limit(1)
    contracts = contracts.selectExpr("* EXCEPT (wage)", "CAST(3333.33 AS DECIMAL(18,2)) AS wage")
    slips = slips.drop("contract_id").crossJoin(contracts.selectExpr("id AS contract_id"))
    lines = ops.payslip_lines(ops.slip_contracts(slips, contracts)).collect()
    net = next(r.total for r in lines if r.code == "NET")
    assert net == sum(r.total for r in lines if r.category in ("BASIC", "ALW", "DED"))


def test_only_days_on_leave_become_rows(spark, sf_dir):
    """Slips of whole months stay one row each; days are listed as rows only after the join with leaves."""
    plan = pj.payslip_worked_days(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode(sequence(greatest(" in plan
    assert "explode(sequence(date_from" not in plan
