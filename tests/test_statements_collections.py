"""Financial statements and collections against DuckDB SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import collections as coll
from ledgerloom.plans import statements as st

from .conftest import assert_matches_sql

CASES = [
    ("profit_and_loss", st.profit_and_loss, st.PROFIT_AND_LOSS_SQL),
    ("balance_sheet", st.balance_sheet, st.BALANCE_SHEET_SQL),
    ("statement_comparison", st.statement_comparison, st.STATEMENT_COMPARISON_SQL),
    ("statement_detail", st.statement_detail, st.STATEMENT_DETAIL_SQL),
    ("dunning_run", coll.dunning_run, coll.DUNNING_RUN_SQL),
    ("dunning_partner_stats", coll.dunning_partner_stats, coll.DUNNING_PARTNER_STATS_SQL),
    ("dunning_analysis", coll.dunning_analysis, coll.DUNNING_ANALYSIS_SQL),
    ("partner_exposure", coll.partner_exposure, coll.PARTNER_EXPOSURE_SQL),
    ("partners_by_exposure", coll.partners_by_exposure, coll.PARTNERS_BY_EXPOSURE_SQL),
    ("partner_latest_level", coll.partner_latest_level, coll.PARTNER_LATEST_LEVEL_SQL),
    ("overdue_statement", coll.overdue_statement, coll.OVERDUE_STATEMENT_SQL),
    ("dunning_recipients", coll.dunning_recipients, coll.DUNNING_RECIPIENTS_SQL),
    ("dunning_cleared", coll.dunning_cleared, coll.DUNNING_CLEARED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_profit_node_is_sum_of_children(spark, sf_dir):
    pl = st.profit_and_loss(spark, sf_dir).groupBy("company_id").pivot("node").agg(F.first("balance"))
    bad = pl.filter(F.col("`Profit and Loss`") != F.col("Income") + F.col("Expense"))
    assert bad.count() == 0


def test_dunning_moves_at_most_one_level(spark, sf_dir):
    run = coll.dunning_run(spark, sf_dir)
    assert run.filter("moved AND followup_date <> DATE'2025-06-30'").count() == 0


def test_free_form_collection_jobs_run(spark, sf_dir):
    actions = coll.dunning_actions(spark, sf_dir)
    letters = coll.dunning_letters(spark, sf_dir)
    assert actions.count() > 0
    assert letters.filter(F.col("letter").contains("{")).count() == 0
