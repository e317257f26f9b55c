"""Laws that hold for any input: generated ledgers balance through every report, running
balances end at account totals, boards sum to their base, repartitioning changes nothing.
All generated rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.operators import assets as asset_ops
from ledgerloom.operators import ledger
from ledgerloom.sources.schemas import SCHEMAS

from .test_assets_budget import _asset

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

cents = st.integers(min_value=1, max_value=10_000_00)
entry = st.tuples(
    st.integers(min_value=0, max_value=700),  # day offset from 2024-06-01
    st.lists(st.tuples(st.sampled_from([10, 11, 12, 13]), cents), min_size=1, max_size=4),  # debit legs
    st.sampled_from([10, 11, 12, 13]),  # credit account
    st.sampled_from(["posted", "posted", "draft", "cancel"]),
    st.booleans(),  # delivered twice
)


def _ledger(spark, entries):
    rows, line_id = [], 0
    for move_id, (day, legs, credit_acc, state, twice) in enumerate(entries):
        date = dt.date(2024, 6, 1) + dt.timedelta(days=day)
        total = sum(c for _, c in legs)
        lines = [(acc, Decimal(c) / 100, Decimal("0.00")) for acc, c in legs] + [(credit_acc, Decimal("0.00"), Decimal(total) / 100)]
        for acc, d, c in lines:
            line_id += 1
            row = (line_id, move_id, f"E{move_id}", "entry", state, 1, 1, "J", "general", acc, None, date, None, None, None,
                   d, c, None, None, "product", False, None, None, [], None, None, None, dt.datetime(2025, 1, 1))
            rows.append(row)
            if twice:
                rows.append(row)
    return spark.createDataFrame(rows, SCHEMAS["move_lines"])


def _accounts(spark):
    return spark.createDataFrame(
        [(10, "1", "A", "asset_receivable", 1, None, True, False, True, []), (11, "2", "B", "income", 1, None, True, False, False, []),
         (12, "3", "C", "expense", 1, None, True, False, False, []), (13, "4", "D", "asset_cash", 1, None, False, False, False, [])],
        SCHEMAS["accounts"],
    )


@SETTINGS
@given(st.lists(entry, min_size=1, max_size=12))
def test_reports_balance_and_running_totals_end_at_totals(spark, entries):
    lines, accounts = _ledger(spark, entries), _accounts(spark)
    frm, to = dt.date(2025, 1, 1), dt.date(2025, 12, 31)
    tb = ledger.trial_balance(lines, accounts, frm, to).agg(F.sum("balance").alias("b"), F.sum(F.col("debit") - F.col("credit")).alias("dc")).first()
    assert tb.b == tb.dc
    totals = {r.account_id: r.balance for r in ledger.general_ledger_totals(lines, accounts, frm, to).collect()}
    gl = ledger.general_ledger(lines, accounts, frm, to).collect()
    last = {}
    for r in gl:
        last[r.account_id] = r.cumulated
    assert last == totals
    assert sum(totals.values(), Decimal(0)) == 0
    day = ledger.day_book(lines, frm, to).agg(F.sum("debit").alias("d"), F.sum("credit").alias("c")).first()
    assert day.d == day.c


@SETTINGS
@given(st.lists(entry, min_size=1, max_size=12), st.integers(min_value=1, max_value=7))
def test_repartitioning_changes_nothing(spark, entries, parts):
    lines, accounts = _ledger(spark, entries), _accounts(spark)
    frm, to = dt.date(2024, 1, 1), dt.date(2025, 12, 31)
    a = sorted(ledger.trial_balance(lines, accounts, frm, to).collect())
    b = sorted(ledger.trial_balance(lines.repartition(parts), accounts, frm, to).collect())
    assert a == b


@SETTINGS
@given(
    st.integers(min_value=1, max_value=10_000_000),
    st.integers(min_value=1, max_value=40),
    st.sampled_from([1, 3, 12]),
    st.sampled_from(["linear", "degressive"]),
    st.integers(min_value=0, max_value=3),
)
def test_boards_sum_to_their_base(spark, value_cents, number, period, method, posted):
    value = Decimal(value_cents) / 100
    posted = min(posted, number - 1)
    posted_rows = [(k + 1, dt.date(2023, 1, 31) + dt.timedelta(days=31 * k), Decimal("1.00"), 9) for k in range(posted)]
    asset = _asset(spark, value=value, method=method, method_number=number, method_period=period, posted_lines=posted_rows)
    board = asset_ops.linear_board(asset) if method == "linear" else asset_ops.degressive_board(asset)
    rows = board.orderBy("sequence").collect()
    assert len(rows) == number - posted
    assert sum(r.amount for r in rows) == value - Decimal(posted)
    assert rows[-1].remaining_value == 0
    dates = [r.depreciation_date for r in rows]
    assert dates == sorted(dates)
