"""Month-end and reminder jobs against SQL, and a user-made statement against sums worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.operators.statements import custom_statement
from ledgerloom.plans import closing as jobs
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import Tables

from .conftest import assert_matches_sql

CASES = [
    ("period_lock", jobs.period_lock, jobs.PERIOD_LOCK_SQL),
    ("advance_entries", jobs.advance_entries, jobs.ADVANCE_ENTRIES_SQL),
    ("payslip_refunds", jobs.payslip_refunds, jobs.PAYSLIP_REFUNDS_SQL),
    ("reminder_alerts", jobs.reminder_alerts, jobs.REMINDER_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_twice(spark, request, folder, name, job, sql):
    """A rerun over its own written tables gives the same rows."""
    base_dir = request.getfixturevalue(folder)
    for _ in range(2):
        assert_matches_sql(job(spark, base_dir), base_dir, sql)


def test_user_made_statement(spark, sf_dir):
    t = Tables(spark, sf_dir)
    some = t.accounts.filter("company_id = 1").orderBy("id").first()
    nodes = [
        (1, None, 2, "Total", "sum", [], [], None, -1),
        (2, 1, 1, "Listed", "accounts", [some.id, some.id], [], None, -1),
        (3, 1, 1, "Linked", "link", [], [], 2, 1),
        (4, None, 1, "Round", "sum", [], [], None, 1),
        (5, 4, 1, "Back", "link", [], [], 4, 1),
        (6, None, 3, "Types", "account_type", [], ["income"], None, 1),
        (7, None, 4, "Nothing", "link", [], [], None, 1),
    ]
    rows = custom_statement(spark, spark.createDataFrame(nodes, SCHEMAS["report_nodes"]), t.move_lines, t.accounts, dt.date(2022, 1, 1), dt.date(2025, 12, 31)).collect()
    lines = t.move_lines.filter("state = 'posted' AND NOT display_type <=> 'line_section'").dropDuplicates(["id"])
    total = lambda df: df.selectExpr("coalesce(sum(debit - credit), 0)").first()[0]
    one = total(lines.filter(lines.account_id == some.id))
    income = total(lines.join(t.accounts.filter("account_type = 'income' AND company_id = 1").selectExpr("id AS account_id"), "account_id"))
    found = [(r.node_id, r.level, r.balance) for r in sorted(rows, key=lambda r: r.position) if r.company_id == 1]
    assert found == [(4, 0, None), (5, 1, None), (1, 0, -2 * one), (2, 1, -one), (3, 1, one), (6, 0, income), (7, 0, Decimal(0))]
