"""Operators checked on small rows built here (all names, amounts and dates are made up for
the tests), including NULLs and edge cases."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import budget, crm, currency, graph, lifecycle, loans, payroll, recurring, workforce
from ledgerloom.operators.core import Scope, ledger_scope, open_items
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.sinks import export_report

D = dt.date


def _lines(spark, rows):
    cols = SCHEMAS["move_lines"]
    full = []
    for r in rows:
        base = dict(
            id=None, move_id=1, move_name="M", move_type="entry", state="posted", company_id=1, journal_id=1, journal_code="J",
            journal_type="general", account_id=10, partner_id=None, date=D(2025, 1, 1), date_maturity=None, name=None, ref=None,
            debit=Decimal("0.00"), credit=Decimal("0.00"), currency_id=None, amount_currency=None, display_type="product",
            reconciled=False, full_reconcile_id=None, tax_line_id=None, tax_ids=[], analytic_distribution=None,
            followup_line_id=None, followup_date=None, create_date=dt.datetime(2025, 1, 1),
        )
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, cols)


def test_scope_modes_tags_and_categories(spark):
    lines = _lines(spark, [
        dict(id=1, date=D(2024, 12, 31), account_id=10, partner_id=5),
        dict(id=2, date=D(2025, 1, 5), account_id=11, partner_id=6),
        dict(id=3, date=D(2025, 1, 6), account_id=10, state="cancel"),
        dict(id=4, date=D(2025, 1, 7), account_id=10, display_type="line_section"),
        dict(id=5, date=D(2025, 1, 8), account_id=12, analytic_distribution='{"7": 100}'),
        dict(id=5, date=D(2025, 1, 8), account_id=12, analytic_distribution='{"7": 100}'),
    ])
    accounts = spark.createDataFrame(
        [(10, True, [1]), (11, False, [2]), (12, False, [])], "id bigint, include_initial_balance boolean, tag_ids array<bigint>"
    )
    partners = spark.createDataFrame([(5, [9]), (6, [])], "id bigint, category_ids array<bigint>")

    def ids(df):
        return sorted(r.id for r in df.collect())

    assert ids(ledger_scope(lines, Scope(D(2025, 1, 1), D(2025, 12, 31)))) == [2, 5]
    assert ids(ledger_scope(lines, Scope(D(2025, 1, 1), None, "opening"))) == [1]
    assert ids(ledger_scope(lines, Scope(D(2025, 1, 1), D(2025, 12, 31), "carry_forward"), accounts)) == [1, 2, 5]
    assert ids(ledger_scope(lines, Scope(account_tag_ids=(1,)), accounts)) == [1]
    assert ids(ledger_scope(lines, Scope(partner_category_ids=(9,)), partners=partners)) == [1]
    assert ids(ledger_scope(lines, Scope(analytic_account_ids=(7,)))) == [5]


def test_open_items_counts_later_settlements(spark):
    lines = _lines(spark, [dict(id=1, full_reconcile_id=None), dict(id=2, full_reconcile_id=9), dict(id=3, full_reconcile_id=9)])
    partials = spark.createDataFrame(
        [(1, 2, 4, Decimal("5.00"), D(2025, 7, 1)), (2, 3, 4, Decimal("5.00"), D(2025, 5, 1))],
        "id bigint, debit_move_id bigint, credit_move_id bigint, amount decimal(18,2), max_date date",
    )
    assert sorted(r.id for r in open_items(lines, partials, D(2025, 6, 30)).collect()) == [1, 2]


def test_export_report_round_trip(spark):
    df = spark.createDataFrame([(2, None, None), (1, "b", Decimal("1.50"))], "k bigint, label string, amount decimal(18,2)")
    out = tempfile.mkdtemp()
    export_report(df, [("Key", "k"), ("Label", "label"), ("Amount", "amount")], ["k"], out + "/r", "csv")
    rows = []
    for f in sorted(glob.glob(out + "/r/part-*.csv")):
        with open(f) as fh:
            rows += list(csv.DictReader(fh))
    assert rows == [{"Key": "1", "Label": "b", "Amount": "1.50"}, {"Key": "2", "Label": "", "Amount": "0.00"}]


def test_batch_slips_refunds_and_advances(spark):
    employees = spark.createDataFrame([(7, "  Ana ", True), (8, "Ben", True), (9, "Old", False)], "id bigint, name string, active boolean")
    contracts = spark.createDataFrame(
        [(11, 7, "C", "BASE", "open", D(2024, 1, 1), None, Decimal("3000.00")) + (Decimal("0.00"),) * 6 + (1, 30)],
        SCHEMAS["contracts"],
    )
    slips = payroll.batch_slips(employees, contracts, D(2025, 3, 1), D(2025, 3, 31), 42)
    rows = slips.collect()
    assert [(r.employee_id, r.name) for r in rows] == [(7, "Salary Slip of Ana for March-2025")]
    advances = spark.createDataFrame(
        [(1, 7, D(2025, 3, 10), Decimal("200.00"), "approve"), (2, 7, D(2024, 3, 10), Decimal("50.00"), "approve")],
        "id bigint, employee_id bigint, date date, advance decimal(18,2), state string",
    )
    deductions = payroll.advance_deductions(slips, advances)
    lines = payroll.payslip_lines(payroll.slip_contracts(payroll.with_inputs(slips, deductions), contracts))
    totals = {r.code: float(r.total) for r in lines.collect()}
    assert totals["SAR"] == -200.0 and totals["NET"] == 2800.0
    refunds = payroll.payslip_refunds(slips.withColumn("state", F.lit("done")), slips.select(F.col("id").alias("slip_id")))
    assert refunds.filter("credit_note AND state = 'done'").count() == 1


def test_loan_deductions_and_schedule(spark):
    loans_df = spark.createDataFrame(
        [(1, 7, "approve", Decimal("100.00"), 3, D(2025, 1, 31))], "id bigint, employee_id bigint, state string, loan_amount decimal(18,2), installment int, payment_date date"
    )
    sched = loans.loan_schedule(loans_df).orderBy("sequence").collect()
    assert [(r.date, float(r.amount)) for r in sched] == [(D(2025, 1, 31), 33.33), (D(2025, 2, 28), 33.33), (D(2025, 3, 28), 33.34)]
    inst = loans.loan_schedule(loans_df).withColumn("paid", F.col("sequence") == 1)
    slips = spark.createDataFrame([(5, 7, D(2025, 2, 1), D(2025, 2, 28))], "id bigint, employee_id bigint, date_from date, date_to date")
    assert float(loans.loan_deductions(slips, inst).first().amount) == 33.33
    bal = loans.loan_balances(loans_df, inst).first()
    assert float(bal.balance) == 66.67 and bal.blocks_new_request


def test_attendance_skills_tasks(spark):
    att = spark.createDataFrame(
        [(7, dt.datetime(2025, 1, 2, 8, 5), dt.datetime(2025, 1, 2, 16, 50)), (7, dt.datetime(2025, 1, 3, 8, 0), None)],
        "employee_id bigint, check_in timestamp, check_out timestamp",
    )
    rows = workforce.attendance_lines(att).collect()
    assert [(r.check_in, r.check_out, r.duration) for r in rows] == [("08:05", "16:50", "08:45")]
    skills = spark.createDataFrame([(7, "Languages", "French", 60)], "employee_id bigint, skill_type string, skill string, progress int")
    assert workforce.employee_skills(skills).first().label == "Languages-French"
    tasks = spark.createDataFrame(
        [(1, True, [70, 71], "Call", D(2025, 2, 1), None, None), (2, False, [70], "Old", None, "P", "Done")],
        "id bigint, active boolean, user_ids array<bigint>, name string, date_deadline date, project_name string, stage_name string",
    )
    emps = spark.createDataFrame([(7, 70), (8, None)], "id bigint, user_id bigint")
    got = workforce.employee_tasks(tasks, emps).collect()
    assert [(r.employee_id, r.project, r.stage) for r in got] == [(7, "No project", "New")]


def test_reminders_and_announcement_expiry(spark):
    rem = spark.createDataFrame(
        [
            (1, "today", None, None, None, None, None),
            (2, "set_period", D(2025, 6, 1), D(2025, 6, 30), None, None, None),
            (3, "set_date", None, None, D(2025, 7, 3), 5, None),
            (4, "set_date", None, None, D(2025, 7, 3), 5, D(2025, 6, 1)),
        ],
        "id bigint, search_by string, date_from date, date_to date, date_set date, days_before int, expiry_date date",
    )
    as_of = D(2025, 6, 30)
    assert sorted(r.id for r in lifecycle.active_reminders(rem, as_of).collect()) == [1, 2, 3]
    rows = spark.createDataFrame([(1, D(2025, 6, 30)), (2, D(2025, 7, 1)), (3, D(2025, 5, 31))], "row_id bigint, birthday date")
    hits = sorted((r.row_id, r.reminder_id) for r in lifecycle.reminder_matches(rows, rem, "birthday", as_of).collect())
    assert hits == [(1, 1), (1, 2), (1, 3), (2, 3)]
    ann = spark.createDataFrame([(1, "approved", D(2025, 1, 1)), (2, "rejected", D(2025, 1, 1)), (3, "approved", None)], "id bigint, state string, date_end date")
    assert [r.state for r in lifecycle.expire_announcements(ann, as_of).orderBy("id").collect()] == ["expired", "rejected", "approved"]


def test_document_alert_types(spark):
    docs = spark.createDataFrame(
        [
            (1, 7, "a", D(2025, 6, 30), 10, "single"),
            (2, 7, "b", D(2025, 7, 10), 10, "multi"),
            (3, 7, "c", D(2025, 7, 5), 10, "everyday"),
            (4, 7, "d", D(2025, 6, 25), 10, "everyday_after"),
            (5, 7, "e", D(2025, 7, 7), 10, None),
            (6, 7, "f", D(2025, 9, 1), 10, "everyday"),
        ],
        "id bigint, employee_id bigint, name string, expiry_date date, before_days int, notification_type string",
    )
    assert sorted(r.document_id for r in lifecycle.document_expiry_alerts(docs, D(2025, 6, 30)).collect()) == [1, 2, 3, 4, 5]


def test_transfer_to_same_company_is_rejected(spark):
    emps = spark.createDataFrame([(7, "A", 1, None, None, None, D(2020, 1, 1))], "id bigint, name string, company_id bigint, department_id bigint, job_id bigint, work_email string, joining_date date")
    tr = spark.createDataFrame([(1, 7, 1, D(2025, 1, 1)), (2, 7, 2, D(2025, 2, 1))], "id bigint, employee_id bigint, target_company_id bigint, transfer_date date")
    rows = lifecycle.employee_transfers(emps, tr).collect()
    assert sorted((r.transfer_id, r.company_id, r.rejected) for r in rows) == [(1, 1, "same_company"), (2, 1, None), (2, 2, None)]


def test_monthly_schedule_stays_clamped_and_end_is_exclusive(spark):
    plans = spark.createDataFrame(
        [(1, D(2023, 1, 31), D(2023, 4, 28), "months", 1), (2, D(2024, 1, 1), D(2024, 1, 15), "weeks", 1)],
        "id bigint, date_begin date, date_end date, period string, interval int",
    )
    got = sorted((r.plan_id, r.date) for r in recurring.recurring_schedule(plans).collect())
    assert got == [(1, D(2023, 1, 31)), (1, D(2023, 2, 28)), (1, D(2023, 3, 28)), (2, D(2024, 1, 1)), (2, D(2024, 1, 8))]


def test_conversion_uses_latest_rate_on_or_before(spark):
    rates = spark.createDataFrame(
        [(2, 1, D(2025, 1, 1), Decimal("2.0")), (2, 1, D(2025, 1, 10), Decimal("4.0"))],
        "currency_id bigint, base_currency_id bigint, date date, rate decimal(24,10)",
    )
    rows = spark.createDataFrame(
        [(1, 1, D(2024, 12, 31), Decimal("8.00")), (2, 1, D(2025, 1, 9), Decimal("8.00")), (3, 1, D(2025, 1, 10), Decimal("8.00")), (4, 2, D(2025, 1, 5), Decimal("8.00")), (5, 1, D(2101, 3, 1), Decimal("8.00"))],
        "k bigint, cur bigint, d date, amount decimal(18,2)",
    )
    out = {r.k: (None if r.converted is None else float(r.converted)) for r in currency.convert_currency(rows, rates, 2, "amount", "cur", "d").collect()}
    assert out == {1: None, 2: 4.0, 3: 2.0, 4: 8.0, 5: 2.0}


def test_year_containing_another_overlaps(spark):
    years = spark.createDataFrame(
        [(1, 1, D(2024, 1, 1), D(2024, 12, 31)), (2, 1, D(2024, 3, 1), D(2024, 4, 30)), (3, 1, D(2025, 1, 1), D(2025, 12, 31)), (4, 2, D(2024, 6, 1), D(2024, 6, 30))],
        "id bigint, company_id bigint, date_from date, date_to date",
    )
    assert [(r.year_id, r.other_year_id) for r in budget.fiscal_year_overlaps(years).collect()] == [(1, 2)]


def test_manager_cycles_are_reported(spark):
    emps = spark.createDataFrame([(1, 2), (2, 3), (3, 2), (4, None), (5, 99)], "id bigint, parent_id bigint")
    rows = {(r.employee_id, r.ancestor_id): (r.depth, r.in_cycle) for r in graph.manager_closure(emps).collect()}
    assert rows[(1, 2)] == (1, False) and rows[(1, 3)] == (2, False) and (1, 1) not in rows
    assert rows[(2, 3)] == (1, True) and rows[(3, 2)] == (1, True)
    assert rows[(5, 99)] == (1, False)


def test_pipeline_counts_invoice_once_per_order(spark):
    leads = spark.createDataFrame(
        [(1, "opportunity", True, "Need to Invoice", 5, 3, 1, [10, 20])],
        "id bigint, type string, active boolean, stage string, partner_id bigint, user_id bigint, company_id bigint, tag_ids array<bigint>",
    )
    orders = spark.createDataFrame([(100, 1, "sale", Decimal("1000.00"))], "id bigint, opportunity_id bigint, state string, amount_total decimal(18,2)")
    links = spark.createDataFrame(
        [(100, 1, 500, "posted", "out_invoice", Decimal("1000.00")), (100, 2, 500, "posted", "out_invoice", Decimal("1000.00"))],
        "order_id bigint, invoice_line_id bigint, move_id bigint, state string, move_type string, amount_total decimal(18,2)",
    )
    rev = crm.opportunity_revenue(leads, orders, links).collect()
    assert sorted((r.tag_id, float(r.invoiced)) for r in rev) == [(10, 1000.0), (20, 1000.0)]
    pivot = {(r.dimension, r.value): float(r.invoiced) for r in crm.opportunity_revenue_pivot(crm.opportunity_revenue(leads, orders, links)).collect()}
    assert pivot[("stage", "Need to Invoice")] == 1000.0 and pivot[("tag_id", "10")] == 1000.0


def test_optional_audit_rules(spark):
    from ledgerloom.operators import audits
    from ledgerloom.operators.core import dunning_levels

    budget_lines = spark.createDataFrame([], SCHEMAS["budget_lines"])
    assets = spark.createDataFrame([], SCHEMAS["assets"])
    years = spark.createDataFrame([(1, 1, D(2025, 12, 31), D(2025, 1, 1))], "id bigint, company_id bigint, date_from date, date_to date")
    plans = spark.createDataFrame([(1, Decimal("0.00")), (2, Decimal("5.00"))], "id bigint, amount decimal(18,2)")
    levels = dunning_levels(spark.createDataFrame([(1,)], "company_id bigint"), delays=(15, 15, 40))
    got = sorted((r.table, r.record_id, r.rule) for r in audits.audit_finance(budget_lines, assets, years, plans, levels).collect())
    assert got == [("dunning_levels", 11, "delay_repeated"), ("dunning_levels", 12, "delay_repeated"),
                   ("fiscal_years", 1, "dates_reversed"), ("recurring_plans", 1, "amount_not_positive")]


def test_tables_load_from_csv_and_json_with_declared_types(spark, tmp_path):
    from ledgerloom.sources.tables import read_table

    rows = [(1, "101000", "Cash", "asset_cash", 1, None, True, False, True, [])]
    df = spark.createDataFrame(rows, SCHEMAS["accounts"])
    df.drop("tag_ids").write.option("header", "true").csv(str(tmp_path / "accounts.csv"))
    df.write.json(str(tmp_path / "accounts.json"))
    from_json = read_table(spark, str(tmp_path), "accounts", fmt="json").first()
    assert from_json.id == 1 and from_json.active is True and from_json.tag_ids == []
    from_csv = read_table(spark, str(tmp_path), "accounts", fmt="csv").first()
    assert from_csv.code == "101000" and from_csv.company_id == 1 and from_csv.tag_ids is None


def test_letter_uses_greatest_level_reached(spark):
    from ledgerloom.operators import dunning
    from ledgerloom.operators.core import dunning_levels

    levels = dunning_levels(spark.createDataFrame([(1,)], "company_id bigint"))
    run = spark.createDataFrame(
        [(1, 5, 1, 11, 15, D(2025, 6, 30), True), (2, 5, 1, 12, 30, D(2025, 6, 30), True), (3, 6, 1, 11, 15, D(2025, 6, 30), True)],
        "line_id bigint, partner_id bigint, company_id bigint, level_id bigint, level_delay int, followup_date date, moved boolean",
    )
    partners = spark.createDataFrame([(5, "Acme"), (6, "Beta")], "id bigint, name string")
    names = spark.createDataFrame([(1, "Our Company")], "company_id bigint, company_name string")
    texts = {1: "First {partner_name} {date}", 2: "Second {partner_name} {company_name}"}
    got = {r.partner_id: r.letter for r in dunning.dunning_letters(run, levels, partners, names, D(2025, 6, 30), texts).collect()}
    assert got == {5: "Second Acme Our Company", 6: "First Beta 2025-06-30"}


def test_asset_analysis_groupings_agree(spark, sf_dir):
    from ledgerloom.operators import assets as asset_ops

    assets = spark.read.parquet(f"{sf_dir}/assets.parquet")
    totals = set()
    for by in ("category_id", "company_id", "asset_id", "month"):
        r = asset_ops.asset_analysis(assets, by).agg(F.sum("gross_value"), F.sum("posted_amount"), F.sum("unposted_count")).first()
        totals.add(tuple(r))
    assert len(totals) == 1


def test_fourth_company_has_levels_and_a_currency(spark):
    from ledgerloom.operators.core import company_currencies, dunning_levels

    accounts = spark.createDataFrame([(1,), (2,), (4,), (4,)], "company_id bigint")
    assert {tuple(r) for r in company_currencies(accounts).collect()} == {(1, 1), (2, 2), (4, 1)}
    levels = sorted(tuple(r) for r in dunning_levels(accounts).filter("company_id = 4").collect())
    assert levels == [(41, 4, 1, 15, 42), (42, 4, 2, 30, 43), (43, 4, 3, 40, None)]
