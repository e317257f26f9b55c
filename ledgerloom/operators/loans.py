"""Employee loans and salary advances: schedules, balances, ledger legs and eligibility."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import clamped_chain_array
from ..functions.money import MONEY, money, money_sum, round_money
from .assets import two_legs


def loan_schedule(loans: DataFrame) -> DataFrame:
    """``installment`` monthly instalments of amount / n in cents from the payment date, the
    remainder on the last; each date is a month after the previous one (day clamped)."""
    n = F.col("installment")
    step = round_money(F.col("loan_amount") / n)
    dates = clamped_chain_array(F.col("payment_date"), F.lit(1), n)
    amounts = F.transform(F.sequence(F.lit(1), n), lambda k: F.when(k == n, F.col("loan_amount") - step * (n - 1)).otherwise(step).cast(MONEY))
    return loans.filter(n > 0).select(
        F.col("id").alias("loan_id"), "employee_id", F.posexplode(F.arrays_zip(dates.alias("d"), amounts.alias("a"))).alias("_k", "_r")
    ).select("loan_id", "employee_id", (F.col("_k") + 1).cast("int").alias("sequence"), F.col("_r.d").alias("date"), F.col("_r.a").alias("amount"))


def unpaid_instalments(employee_loans: DataFrame, recorded: DataFrame) -> DataFrame:
    """Instalments of approved loans that neither the loan's own payments nor the ``recorded``
    ones (loan_id, sequence) cover. Loans without a first date or a number of instalments have none."""
    approved = employee_loans.filter("kind = 'loan' AND state = 'approve' AND payment_date IS NOT NULL AND installment > 0")
    own = approved.select(F.col("id").alias("loan_id"), F.explode("payments.sequence").alias("sequence"))
    paid = own.unionByName(recorded.select("loan_id", "sequence"))
    return loan_schedule(approved.withColumnRenamed("amount", "loan_amount")).join(paid, ["loan_id", "sequence"], "left_anti")


def loan_balances(loans: DataFrame, instalments: DataFrame) -> DataFrame:
    """Paid total and balance per loan; an approved loan with a balance blocks the employee's
    next request."""
    paid = instalments.groupBy("loan_id").agg(money_sum(F.when(F.col("paid"), F.col("amount"))).alias("paid_total"))
    out = loans.select(F.col("id").alias("loan_id"), "employee_id", "state", "loan_amount").join(paid, "loan_id", "left")
    out = out.withColumn("paid_total", F.coalesce("paid_total", F.lit(0)).cast(MONEY)).withColumn(
        "balance", money(F.col("loan_amount") - F.col("paid_total"))
    )
    blocking = out.filter((F.col("state") == "approve") & (F.col("balance") > 0)).select("employee_id").distinct().withColumn("_b", F.lit(True))
    return out.join(blocking, "employee_id", "left").select(
        "loan_id", "employee_id", "state", "loan_amount", "paid_total", "balance",
        F.coalesce("_b", F.lit(False)).alias("blocks_new_request"),
    )


def loan_entries(loans: DataFrame, instalments: DataFrame, loan_account: F.Column, treasury_account: F.Column) -> DataFrame:
    """Approval debits the treasury account and credits the loan account for the loan amount;
    each paid instalment does the reverse for its amount."""
    approved = loans.filter(F.col("state") == "approve").select(
        F.col("id").alias("loan_id"), "employee_id", F.lit("approval").alias("kind"), F.lit(None).cast("int").alias("sequence"),
        F.col("payment_date").alias("date"), F.inline(two_legs(treasury_account, loan_account, F.col("loan_amount"))),
    )
    repaid = instalments.filter(F.col("paid")).select(
        "loan_id", "employee_id", F.lit("repayment").alias("kind"), "sequence", "date",
        F.inline(two_legs(loan_account, treasury_account, F.col("amount"))),
    )
    return approved.unionByName(repaid)


def loan_deductions(slips: DataFrame, instalments: DataFrame) -> DataFrame:
    """Unpaid instalments falling in each slip's period, summed per slip as input ``LO``."""
    s = slips.select(F.col("id").alias("slip_id"), "employee_id", "date_from", "date_to")
    due = instalments.filter(~F.col("paid")).select("employee_id", "date", "amount")
    return (
        s.join(due, (s["employee_id"] == due["employee_id"]) & (due["date"] >= s["date_from"]) & (due["date"] <= s["date_to"]))
        .groupBy("slip_id")
        .agg(money_sum("amount").alias("amount"))
        .withColumn("code", F.lit("LO"))
    )


ADVANCE_CHECKS = (
    "no_address",
    "advance_this_month",
    "no_running_contract",
    "above_wage",
    "zero_amount",
    "month_already_paid",
    "too_soon_after_payslip",
)


def advance_eligibility(
    requests: DataFrame, employees: DataFrame, contracts: DataFrame, slips: DataFrame, waiting_days: int = 0
) -> DataFrame:
    """First failing check per salary advance request (NULL when eligible), in order: the
    employee has a contact address; no other approved advance in the same year-month; a
    running contract at the request date; at most the wage unless an exceeding amount is
    allowed; a non-zero amount; no done slip covering the date; ``waiting_days`` passed
    since the end of the previous month's slip."""
    r = requests.select(F.col("id").alias("request_id"), "employee_id", "date", "advance", "exceed_condition", "state")
    emp = employees.select(F.col("id").alias("employee_id"), F.coalesce("work_email", "user_email").alias("_address"))
    month = F.date_format("date", "yyyy-MM")
    approved = requests.filter(F.col("state") == "approve").select(
        F.col("id").alias("_other"), F.col("employee_id").alias("_oe"), F.date_format("date", "yyyy-MM").alias("_om")
    )
    other = r.join(approved, (F.col("employee_id") == F.col("_oe")) & (month == F.col("_om")) & (F.col("request_id") != F.col("_other")), "left_semi").select(
        "request_id", F.lit(True).alias("_has_other")
    )
    c = contracts.select(F.col("employee_id").alias("_ce"), "date_start", "date_end", "wage", "state")
    running = (
        r.join(c, (F.col("employee_id") == F.col("_ce")) & (F.col("date_start") <= F.col("date")) & (F.coalesce("date_end", F.lit(dt.date(9999, 12, 31))) >= F.col("date")))
        .groupBy("request_id")
        .agg(F.max("wage").alias("_wage"))
    )
    done = slips.filter(F.col("state") == "done").select(F.col("employee_id").alias("_se"), F.col("date_from").alias("_sf"), F.col("date_to").alias("_st"))
    covered = r.join(done, (F.col("employee_id") == F.col("_se")) & (F.col("_sf") <= F.col("date")) & (F.col("_st") >= F.col("date")), "left_semi").select(
        "request_id", F.lit(True).alias("_covered")
    )
    last_slip = (
        r.join(done, (F.col("employee_id") == F.col("_se")) & (F.col("_st") < F.trunc("date", "month")))
        .groupBy("request_id")
        .agg(F.max("_st").alias("_last_end"))
    )
    j = r.join(emp, "employee_id", "left").join(other, "request_id", "left").join(running, "request_id", "left")
    j = j.join(covered, "request_id", "left").join(last_slip, "request_id", "left")
    failing = (
        F.when(F.col("_address").isNull(), F.lit(ADVANCE_CHECKS[0]))
        .when(F.coalesce("_has_other", F.lit(False)), F.lit(ADVANCE_CHECKS[1]))
        .when(F.col("_wage").isNull(), F.lit(ADVANCE_CHECKS[2]))
        .when((F.col("advance") > F.col("_wage")) & ~F.coalesce("exceed_condition", F.lit(False)), F.lit(ADVANCE_CHECKS[3]))
        .when(F.coalesce(F.col("advance"), F.lit(0)) == 0, F.lit(ADVANCE_CHECKS[4]))
        .when(F.coalesce("_covered", F.lit(False)), F.lit(ADVANCE_CHECKS[5]))
        .when(F.datediff("date", "_last_end") < waiting_days, F.lit(ADVANCE_CHECKS[6]))
    )
    return j.select("request_id", "employee_id", "date", "advance", failing.alias("failed_check"), failing.isNull().alias("eligible"))


def advance_entries(advances: DataFrame, receivable_account: F.Column, bank_account: F.Column) -> DataFrame:
    """A debit on the employee receivable and a credit on the bank per approved advance."""
    return advances.filter((F.col("state") == "approve") & (F.col("advance") != 0)).select(
        F.col("id").alias("advance_id"), "employee_id", "date", F.inline(two_legs(receivable_account, bank_account, F.col("advance")))
    )
