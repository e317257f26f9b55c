"""Assets and budgets: DuckDB SQL comparisons, odd rows, and worked examples built in the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import assets as asset_ops
from ledgerloom.operators import budget as budget_ops
from ledgerloom.plans import assets as aj
from ledgerloom.plans import budget as bj
from ledgerloom.sources.runs import read_runs
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import Tables
from ledgerloom.streaming import postings

from .conftest import assert_matches_sql

CASES = [
    ("depreciation_linear_board", aj.depreciation_linear_board, aj.DEPRECIATION_LINEAR_BOARD_SQL),
    ("depreciation_degressive_board", aj.depreciation_degressive_board, aj.DEPRECIATION_DEGRESSIVE_BOARD_SQL),
    ("asset_residual", aj.asset_residual, aj.ASSET_RESIDUAL_SQL),
    ("asset_disposal", aj.asset_disposal, aj.ASSET_DISPOSAL_SQL),
    ("depreciation_entries", aj.depreciation_entries, aj.DEPRECIATION_ENTRIES_SQL),
    ("depreciation_entries_grouped", aj.depreciation_entries_grouped, aj.DEPRECIATION_ENTRIES_GROUPED_SQL),
    ("asset_analysis", aj.asset_analysis, aj.ASSET_ANALYSIS_SQL),
    ("budget_actuals", bj.budget_actuals, bj.BUDGET_ACTUALS_SQL),
    ("budget_entries", bj.budget_entries, bj.BUDGET_ENTRIES_SQL),
    ("budget_theoretical", bj.budget_theoretical, bj.BUDGET_THEORETICAL_SQL),
    ("budget_achievement", bj.budget_achievement, bj.BUDGET_ACHIEVEMENT_SQL),
    ("budget_rollup", bj.budget_rollup, bj.BUDGET_ROLLUP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def _asset(spark, **kw):
    base = dict(
        id=1, name="A", code="A1", asset_type="purchase", category_id=1, category_name="C", company_id=1, partner_id=None,
        currency_id=1, state="open", active=True, value=Decimal("1000.00"), salvage_value=Decimal("0.00"),
        date=dt.date(2024, 1, 15), first_depreciation_mode="last_day_period", first_depreciation_manual_date=None,
        method="linear", method_number=3, method_period=1, method_time="number", method_end=None,
        method_progress_factor=Decimal("0.3000"), prorata=False, depreciation_account_id=10, expense_account_id=20,
        journal_id=1, posted_lines=[],
    )
    base.update(kw)
    return spark.createDataFrame([base], SCHEMAS["assets"])


def amounts(df):
    return [float(r.amount) for r in df.orderBy("sequence").collect()]


def test_linear_last_row_takes_remainder(spark):
    assert amounts(asset_ops.linear_board(_asset(spark))) == [333.33, 333.33, 333.34]


def test_degressive_rounds_every_step(spark):
    board = asset_ops.degressive_board(_asset(spark, method="degressive", method_number=5))
    assert amounts(board) == [300.00, 210.00, 147.00, 102.90, 240.10]


def test_prorata_month_and_year(spark):
    monthly = asset_ops.prorata_board(_asset(spark, value=Decimal("1200.00"), method_number=12, prorata=True))
    assert amounts(monthly) == [54.84] + [100.0] * 11 + [45.16]
    yearly = asset_ops.prorata_board(
        _asset(spark, value=Decimal("3000.00"), method_number=3, method_period=12, date=dt.date(2023, 7, 1), prorata=True)
    )
    assert amounts(yearly) == [504.11, 1000.0, 1000.0, 495.89]


def test_month_steps_stay_clamped(spark):
    board = asset_ops.linear_board(
        _asset(spark, first_depreciation_mode="manual", first_depreciation_manual_date=dt.date(2023, 1, 31), method_number=3)
    )
    dates = [r.depreciation_date for r in board.orderBy("sequence").collect()]
    assert dates == [dt.date(2023, 1, 31), dt.date(2023, 2, 28), dt.date(2023, 3, 28)]


def test_theoretical_half_month(spark):
    lines = spark.createDataFrame(
        [(1, 1, "B", 1, dt.date(2024, 1, 1), dt.date(2024, 12, 31), "P", [], None, dt.date(2024, 1, 1), dt.date(2024, 1, 31), None, Decimal("10000.00"))],
        SCHEMAS["budget_lines"],
    )
    row = budget_ops.budget_theoretical(lines, dt.date(2024, 1, 16)).first()
    assert row.theoretical_amount == Decimal("5000.00")


def test_entries_sum_to_actuals(spark, sf_dir):
    entries = bj.budget_entries(spark, sf_dir).groupBy("budget_line_id").agg(F.sum("amount").alias("s"))
    actuals = bj.budget_actuals(spark, sf_dir)
    diff = actuals.join(entries, "budget_line_id", "left").filter(F.coalesce("s", F.lit(0)) != F.col("practical_amount"))
    assert diff.count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_schedules_resume_from_posted_rows(spark, request, folder):
    """Posted rows stay as they are, before and after new terms, and a schedule adds up to the asset's base."""
    assets = Tables(spark, request.getfixturevalue(folder)).assets.dropDuplicates(["id"])
    changes = assets.select(F.col("id").alias("asset_id"), (F.col("method_number") + 6).alias("method_number"), F.lit(2).alias("method_period"))
    posted = {(a.id, r.sequence, r.depreciation_date, r.amount) for a in assets.collect() for r in a.posted_lines or ()}
    base = {a.id: (a.value - a.salvage_value, len(a.posted_lines or ())) for a in assets.collect() if a.value is not None and a.salvage_value is not None}
    for board in (asset_ops.prorata_board(assets), asset_ops.asset_reschedule(assets, changes)):
        rows, sums = board.collect(), {}
        kept = {(r.asset_id, r.sequence, r.depreciation_date, r.amount) for r in rows if r.posted}
        assert kept == {row for row in posted if row[0] in {r.asset_id for r in rows}}
        for r in rows:
            sums[r.asset_id] = sums.get(r.asset_id, 0) + (r.amount or 0)
        planned = {r.asset_id for r in rows if not r.posted}
        assert planned and all(sums[key] == base[key][0] for key in planned if key in base)
    assert not asset_ops.asset_reschedule(assets, changes.withColumn("method_number", F.lit(0))).collect()


def test_due_rows_are_posted_once_from_the_state_of_each_asset(spark, tmp_path):
    board = lambda keys: spark.createDataFrame(
        [(a, k, dt.date(2025, k, 28), 1, 7, 8, Decimal(a)) for a in keys for k in (1, 2, 3)],
        "asset_id long, sequence int, depreciation_date date, partner_id long, expense_account_id long, depreciation_account_id long, amount decimal(18,2)",
    )
    root = str(tmp_path / "posted")
    posted = lambda: sorted({(r.asset_id, r.sequence, r.run) for r in read_runs(spark, root, "legs", postings.LEGS_DDL).collect()})
    runs = [(1, "01-31", True), (1, "01-31", False), (2, "01-30", False), (2, "02-28", True), (2, "03-31", True)]
    for upto, day, ran in runs:
        assert postings.post_due_rows(board(range(1, upto + 1)), dt.date.fromisoformat(f"2025-{day}"), root) == ran
    assert posted() == [(1, 1, "2025-01-31"), (1, 2, "2025-02-28"), (1, 3, "2025-03-31"), (2, 1, "2025-02-28"), (2, 2, "2025-02-28"), (2, 3, "2025-03-31")]
    assert read_runs(spark, root, "legs", postings.LEGS_DDL).count() == 12
