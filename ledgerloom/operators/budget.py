"""Budgets: actual amounts from the ledger, time-proportional plans, achievement, roll-ups.

Budget lines are matched to the ledger by account (and analytic account) plus a date
range. The ledger side is first reduced to daily totals per matching key, so the
range join touches (key, day) totals rather than individual lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY, money, money_sum, round_money
from .core import ledger_lines

# Analytic distributions are JSON objects from analytic account id to percent.
DISTRIBUTION_TYPE = "map<string, decimal(9,4)>"


def budget_ledger_lines(move_lines: DataFrame, budget_lines: DataFrame) -> DataFrame:
    """Distinct lines of entries that are not cancelled (drafts count), no section lines, of the days
    that budgets cover. The first and last day are looked up in the budget settings, so the ledger
    scan can skip all others."""
    first, last = budget_lines.agg(F.min("date_from"), F.max("date_to")).first()
    columns = ["account_id", "date", "debit", "credit", "analytic_distribution"]
    covered = F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return ledger_lines(move_lines, columns, states=None, exclude_states=["cancel"], where=covered)


def analytic_amounts(lines: DataFrame) -> DataFrame:
    """One row per (line, analytic account): -(debit - credit) x percent / 100 in cents.
    NULL or unparsable distributions give no rows."""
    dist = F.from_json(F.col("analytic_distribution"), DISTRIBUTION_TYPE)
    exploded = lines.select("id", "account_id", "date", "balance", F.explode(dist).alias("_aid", "_pct"))
    return exploded.select(
        "id",
        "account_id",
        "date",
        F.col("_aid").cast("bigint").alias("analytic_account_id"),
        round_money(-F.col("balance") * F.col("_pct") / 100).alias("amount"),
    ).filter(F.col("analytic_account_id").isNotNull() & F.col("amount").isNotNull())


def _budget_keys(budget_lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Budget lines split by how they match: analytic with accounts, analytic only, accounts only."""
    b = budget_lines.select(F.col("id").alias("budget_line_id"), "analytic_account_id", "account_ids", "date_from", "date_to")
    analytic_acc = b.filter(F.col("analytic_account_id").isNotNull() & (F.size("account_ids") > 0)).select(
        "budget_line_id", "analytic_account_id", F.explode(F.array_distinct("account_ids")).alias("account_id"), "date_from", "date_to"
    )
    analytic_only = b.filter(F.col("analytic_account_id").isNotNull() & (F.size("account_ids") == 0)).select(
        "budget_line_id", "analytic_account_id", "date_from", "date_to"
    )
    accounts_only = b.filter(F.col("analytic_account_id").isNull()).select(
        "budget_line_id", F.explode(F.array_distinct("account_ids")).alias("account_id"), "date_from", "date_to"
    )
    return analytic_acc, analytic_only, accounts_only


def _in_range() -> Column:
    return (F.col("date") >= F.col("date_from")) & (F.col("date") <= F.col("date_to"))


def budget_entries(budget_lines: DataFrame, move_lines: DataFrame) -> DataFrame:
    """The ledger lines behind each budget line's actual amount with their contribution."""
    lines = budget_ledger_lines(move_lines, budget_lines)
    analytic = analytic_amounts(lines)
    analytic_acc, analytic_only, accounts_only = _budget_keys(budget_lines)
    parts = [
        analytic.join(analytic_acc, ["analytic_account_id", "account_id"]).filter(_in_range()),
        analytic.join(analytic_only, ["analytic_account_id"]).filter(_in_range()),
        lines.join(accounts_only, ["account_id"]).filter(_in_range()).withColumn("amount", money(-F.col("balance"))),
    ]
    shaped = [
        p.select("budget_line_id", F.col("id").alias("line_id"), "date", "account_id", F.col("amount").cast(MONEY)) for p in parts
    ]
    return shaped[0].unionByName(shaped[1]).unionByName(shaped[2])


def budget_actuals(budget_lines: DataFrame, move_lines: DataFrame) -> DataFrame:
    """Actual amount of every budget line (0 when nothing matches). The ledger is reduced to
    daily totals per (analytic account, account) and per account before the range join."""
    lines = budget_ledger_lines(move_lines, budget_lines)
    analytic = analytic_amounts(lines)
    daily_analytic = analytic.groupBy("analytic_account_id", "account_id", "date").agg(F.sum("amount").alias("amount"))
    daily_analytic_any = analytic.groupBy("analytic_account_id", "date").agg(F.sum("amount").alias("amount"))
    daily_general = lines.groupBy("account_id", "date").agg(F.sum(-F.col("balance")).alias("amount"))
    analytic_acc, analytic_only, accounts_only = _budget_keys(budget_lines)
    parts = [
        daily_analytic.join(analytic_acc, ["analytic_account_id", "account_id"]).filter(_in_range()),
        daily_analytic_any.join(analytic_only, ["analytic_account_id"]).filter(_in_range()),
        daily_general.join(accounts_only, ["account_id"]).filter(_in_range()),
    ]
    parts = [p.select("budget_line_id", "amount") for p in parts]
    matched = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("budget_line_id").agg(F.sum("amount").alias("amount"))
    return (
        budget_lines.select(F.col("id").alias("budget_line_id"))
        .join(matched, "budget_line_id", "left")
        .select("budget_line_id", money(F.coalesce("amount", F.lit(0))).alias("practical_amount"))
    )


def budget_theoretical(budget_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Time-proportional plan at ``as_of``; a paid date switches from 0 to the whole plan."""
    d = F.lit(as_of)
    elapsed = F.datediff(d, F.col("date_from"))
    length = F.datediff(F.col("date_to"), F.col("date_from"))
    prorated = round_money(F.col("planned_amount") * elapsed / F.when(length == 0, None).otherwise(length))
    unpaid = (
        F.when(d < F.col("date_from"), F.lit(0))
        .when(d >= F.col("date_to"), F.col("planned_amount"))
        .otherwise(F.coalesce(prorated, F.col("planned_amount")))
    )
    paid = F.when(d <= F.col("paid_date"), F.lit(0)).otherwise(F.col("planned_amount"))
    value = F.when(F.col("paid_date").isNotNull(), paid).otherwise(unpaid)
    return budget_lines.select(F.col("id").alias("budget_line_id"), money(value).alias("theoretical_amount"))


def budget_achievement(budget_lines: DataFrame, actuals: DataFrame, theoretical: DataFrame) -> DataFrame:
    """Actual against time-proportional plan per budget line, as a ratio with an over-budget
    flag."""
    b = budget_lines.select(F.col("id").alias("budget_line_id"), "budget_id", "position_name", "planned_amount")
    out = b.join(actuals, "budget_line_id", "left").join(theoretical, "budget_line_id", "left")
    ratio = F.when(F.col("theoretical_amount") == 0, F.lit(0.0)).otherwise(
        F.col("practical_amount").cast("double") / F.col("theoretical_amount").cast("double")
    )
    above = F.when(F.col("theoretical_amount") >= 0, F.col("practical_amount") > F.col("theoretical_amount")).otherwise(
        F.col("practical_amount") < F.col("theoretical_amount")
    )
    return out.select(
        "budget_line_id",
        "budget_id",
        "position_name",
        "planned_amount",
        "practical_amount",
        "theoretical_amount",
        ratio.alias("achievement"),
        above.alias("above_budget"),
    )


def budget_rollup(achievement: DataFrame) -> DataFrame:
    """Sums per (budget, position) and per budget; achievement is the ratio of the sums."""
    sums = [
        money_sum("planned_amount").alias("planned"),
        money_sum("practical_amount").alias("practical"),
        money_sum("theoretical_amount").alias("theoretical"),
    ]
    per_position = achievement.groupBy("budget_id", "position_name").agg(*sums).withColumn("row_type", F.lit("position"))
    per_budget = (
        achievement.groupBy("budget_id")
        .agg(*sums)
        .withColumn("row_type", F.lit("budget"))
        .withColumn("position_name", F.lit(None).cast("string"))
    )
    ratio = F.when(F.col("theoretical") == 0, F.lit(0.0)).otherwise(F.col("practical").cast("double") / F.col("theoretical").cast("double"))
    return per_position.unionByName(per_budget).select(
        "budget_id", "row_type", "position_name", "planned", "practical", "theoretical", ratio.alias("achievement")
    )


def fiscal_year_overlaps(years: DataFrame) -> DataFrame:
    """Pairs (a < b) of one company's fiscal years whose inclusive ranges overlap.
    Years are few per company, so the self join is keyed by company."""
    a = years.select("company_id", F.col("id").alias("year_id"), F.col("date_from").alias("a_from"), F.col("date_to").alias("a_to"))
    b = years.select("company_id", F.col("id").alias("other_year_id"), F.col("date_from").alias("b_from"), F.col("date_to").alias("b_to"))
    return (
        a.join(b, "company_id")
        .filter((F.col("year_id") < F.col("other_year_id")) & (F.col("a_from") <= F.col("b_to")) & (F.col("b_from") <= F.col("a_to")))
        .select("company_id", "year_id", "other_year_id", F.greatest("a_from", "b_from").alias("overlap_from"), F.least("a_to", "b_to").alias("overlap_to"))
    )
