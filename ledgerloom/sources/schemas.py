"""Declared schemas of the business tables, as exported by the ERP.

Money is ``decimal(18,2)``, rates and factors ``decimal(9,4)``, ids ``bigint``,
timestamps UTC. Nothing is inferred at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 4)
ID = T.LongType()


def _schema(ddl: str) -> str:
    """Schemas are kept as DDL text; ``DataFrameReader.schema`` takes it as is."""
    return ddl


SCHEMAS: dict[str, str] = {
    "accounts": _schema(
        "id bigint, code string, name string, account_type string, company_id bigint, currency_id bigint, "
        "active boolean, include_initial_balance boolean, reconcile boolean, tag_ids array<bigint>"
    ),
    "taxes": _schema(
        "id bigint, name string, company_id bigint, type_tax_use string, amount_type string, "
        "amount decimal(9,4), children_tax_ids array<bigint>, active boolean, account_id bigint"
    ),
    "budget_lines": _schema(
        "id bigint, budget_id bigint, budget_name string, company_id bigint, budget_date_from date, "
        "budget_date_to date, position_name string, account_ids array<bigint>, analytic_account_id bigint, "
        "date_from date, date_to date, paid_date date, planned_amount decimal(18,2)"
    ),
    "partners": _schema(
        "id bigint, parent_id bigint, type string, is_company boolean, name string, firstname string, "
        "middlename string, lastname string, ref string, email string, phone string, vat string, lang string, "
        "tz string, gender string, birthdate date, function string, contact_number string, "
        "category_ids array<bigint>, supplier_rank int, customer_rank int, trust string, "
        "payment_responsible_id bigint, payment_next_action string, payment_next_action_date date, "
        "comment string, active boolean, write_date timestamp"
    ),
    "move_lines": _schema(
        "id bigint, move_id bigint, move_name string, move_type string, state string, company_id bigint, "
        "journal_id bigint, journal_code string, journal_type string, account_id bigint, partner_id bigint, "
        "date date, date_maturity date, name string, ref string, debit decimal(18,2), credit decimal(18,2), "
        "currency_id bigint, amount_currency decimal(18,2), display_type string, reconciled boolean, "
        "full_reconcile_id bigint, tax_line_id bigint, tax_ids array<bigint>, analytic_distribution string, "
        "followup_line_id bigint, followup_date date, create_date timestamp"
    ),
    "partial_reconciles": _schema(
        "id bigint, debit_move_id bigint, credit_move_id bigint, amount decimal(18,2), max_date date, "
        "company_id bigint, full_reconcile_id bigint, create_date timestamp"
    ),
    "assets": _schema(
        "id bigint, name string, code string, asset_type string, category_id bigint, category_name string, "
        "company_id bigint, partner_id bigint, currency_id bigint, state string, active boolean, "
        "value decimal(18,2), salvage_value decimal(18,2), date date, first_depreciation_mode string, "
        "first_depreciation_manual_date date, method string, method_number int, method_period int, "
        "method_time string, method_end date, method_progress_factor decimal(9,4), prorata boolean, "
        "depreciation_account_id bigint, expense_account_id bigint, journal_id bigint, "
        "posted_lines array<struct<sequence:int, depreciation_date:date, amount:decimal(18,2), move_id:bigint>>"
    ),
    "employees": _schema(
        "id bigint, name string, company_id bigint, department_id bigint, department_name string, job_id bigint, "
        "job_title string, parent_id bigint, user_id bigint, work_email string, user_email string, "
        "active boolean, gender string, birthday date, joining_date date, resign_date date, "
        "departure_reason string, id_expiry_date date, passport_expiry_date date, calendar_id bigint, "
        "spouse_complete_name string, spouse_birthdate date"
    ),
    "contracts": _schema(
        "id bigint, employee_id bigint, name string, struct_code string, state string, date_start date, "
        "date_end date, wage decimal(18,2), hra decimal(18,2), da decimal(18,2), "
        "travel_allowance decimal(18,2), meal_allowance decimal(18,2), medical_allowance decimal(18,2), "
        "other_allowance decimal(18,2), calendar_id bigint, notice_days int"
    ),
    "leaves": _schema(
        "id bigint, employee_id bigint, department_id bigint, holiday_status string, type_code string, "
        "requires_allocation boolean, state string, date_from timestamp, date_to timestamp, "
        "request_date_from date, request_date_to date, request_unit_half boolean, number_of_days double, "
        "name string, create_date timestamp"
    ),
    "payslips": _schema(
        "id bigint, number string, name string, employee_id bigint, contract_id bigint, date_from date, "
        "date_to date, state string, credit_note boolean, run_id bigint, "
        "inputs array<struct<code:string, amount:decimal(18,2)>>"
    ),
    "leave_mail": _schema(
        "id bigint, message_id string, received_at timestamp, email_from string, email_to string, "
        "subject string, body string"
    ),
    "report_nodes": _schema(
        "id bigint, parent_id bigint, sequence int, name string, type string, account_ids array<bigint>, "
        "account_types array<string>, linked_node_id bigint, sign int"
    ),
    "bank_statement_lines": _schema(
        "id bigint, company_id bigint, journal_id bigint, move_id bigint, date date, amount decimal(18,2), "
        "payment_ref string, is_reconciled boolean"
    ),
    "salary_structures": _schema("code string, parent_code string, rule_ids array<bigint>"),
    "salary_rules": _schema(
        "id bigint, code string, name string, sequence int, category string, parent_rule_id bigint, condition_type string, "
        "condition string, range_min decimal(18,2), range_max decimal(18,2), amount_type string, amount decimal(18,4), base string, quantity string"
    ),
    "salary_categories": _schema("code string, parent_code string"),
    "currency_rates": _schema("id bigint, currency_id bigint, date date, rate decimal(9,4)"),
    "employee_loans": _schema(
        "id bigint, kind string, name string, employee_id bigint, company_id bigint, date date, amount decimal(18,2), "
        "state string, installment int, payment_date date, "
        "payments array<struct<sequence:int, date:date, amount:decimal(18,2)>>, exceed_condition boolean, home_address string"
    ),
}
