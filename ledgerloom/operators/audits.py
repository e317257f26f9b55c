"""Data-quality audits: write-time constraints of the source applications, checked as scans.

Each audit returns (table, record_id, rule) for every record breaking a rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import circle_members


def _rule(df: DataFrame, table: str, cond, rule: str) -> DataFrame:
    return df.filter(F.coalesce(cond, F.lit(False))).select(
        F.lit(table).alias("table"), F.col("id").alias("record_id"), F.lit(rule).alias("rule")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_finance(
    budget_lines: DataFrame,
    assets: DataFrame,
    fiscal_years: DataFrame | None = None,
    recurring_plans: DataFrame | None = None,
    dunning_levels: DataFrame | None = None,
) -> DataFrame:
    """Budget lines outside their budget or without position and analytic account, positions
    without accounts, prorata assets with an end date, zero asset periods; with the optional
    tables also reversed fiscal years, non-positive recurring amounts and dunning plans with
    a repeated delay."""
    b, a = budget_lines, assets
    no_accounts = F.coalesce(F.size("account_ids"), F.lit(0)) <= 0
    extra = []
    if fiscal_years is not None:
        extra.append(_rule(fiscal_years, "fiscal_years", F.col("date_from") > F.col("date_to"), "dates_reversed"))
    if recurring_plans is not None:
        extra.append(_rule(recurring_plans, "recurring_plans", F.col("amount") <= 0, "amount_not_positive"))
    if dunning_levels is not None:
        repeated = dunning_levels.groupBy("company_id", "delay").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
        extra.append(
            dunning_levels.join(repeated, ["company_id", "delay"], "left_semi").select(
                F.lit("dunning_levels").alias("table"), F.col("level_id").alias("record_id"), F.lit("delay_repeated").alias("rule")
            )
        )
    return _union(
        extra + [
            _rule(b, "budget_lines", (F.col("date_from") < F.col("budget_date_from")) | (F.col("date_to") > F.col("budget_date_to")), "outside_budget"),
            _rule(b, "budget_lines", no_accounts & F.col("analytic_account_id").isNull(), "no_position_or_analytic"),
            _rule(b, "budget_lines", no_accounts, "position_without_accounts"),
            _rule(a, "assets", F.col("prorata") & (F.col("method_time") == "end"), "prorata_with_end_date"),
            _rule(a, "assets", (F.col("method_number") <= 0) | (F.col("method_period") <= 0), "zero_periods"),
        ]
    ).distinct()


def audit_hr(
    payslips: DataFrame,
    leaves: DataFrame,
    employees: DataFrame,
    resignations: DataFrame | None = None,
    documents: DataFrame | None = None,
    loans: DataFrame | None = None,
    instalments: DataFrame | None = None,
    as_of=None,
) -> DataFrame:
    """Reversed slip and leave dates, missing or late joining dates and manager cycles; with
    the optional tables also a second live resignation of one employee, documents expired
    at ``as_of`` and approved loans without instalments."""
    cycles = circle_members(employees)
    extra = []
    if resignations is not None:
        live = resignations.filter(F.col("state").isin("draft", "confirm", "approved"))
        twice = live.groupBy("employee_id").agg(F.count("*").alias("n")).filter("n > 1").select("employee_id")
        extra.append(_rule(live.join(twice, "employee_id", "left_semi"), "resignations", F.lit(True), "second_live_request"))
    if documents is not None and as_of is not None:
        extra.append(_rule(documents, "documents", F.col("expiry_date") < F.lit(as_of), "expired"))
    if loans is not None and instalments is not None:
        has = instalments.select(F.col("loan_id").alias("id")).distinct()
        extra.append(_rule(loans.filter(F.col("state") == "approve").join(has, "id", "left_anti"), "loans", F.lit(True), "no_instalments"))
    return _union(
        extra + [
            _rule(payslips, "payslips", F.col("date_from") > F.col("date_to"), "dates_reversed"),
            _rule(leaves, "leaves", F.col("date_from") > F.col("date_to"), "dates_reversed"),
            _rule(employees, "employees", F.col("joining_date").isNull(), "joining_date_missing"),
            _rule(
                employees, "employees", F.col("resign_date").isNotNull() & (F.col("joining_date") >= F.col("resign_date")), "joining_not_before_last_day"
            ),
            cycles.select(F.lit("employees").alias("table"), F.col("id").alias("record_id"), F.lit("manager_cycle").alias("rule")),
        ]
    ).distinct()
