"""Recurring payments: schedules every n days, weeks, months or years, and due payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import clamped_chain_array


def recurring_schedule(plans: DataFrame) -> DataFrame:
    """One row per plan date from ``date_begin`` every ``interval`` ``period`` (days, weeks,
    months, years) while before ``date_end`` (exclusive). Month steps add to the previous
    date, so a day clamped to a short month stays clamped."""
    n = F.greatest(F.col("interval"), F.lit(1))
    span_days = F.datediff("date_end", "date_begin")
    step_days = F.when(F.col("period") == "weeks", 7 * n).otherwise(n)
    step_months = F.when(F.col("period") == "years", 12 * n).otherwise(n)
    day_count = F.floor((span_days - 1) / step_days) + 1
    month_count = F.floor(F.months_between("date_end", "date_begin") / step_months) + 2
    by_days = F.transform(F.sequence(F.lit(0), F.greatest(day_count - 1, F.lit(0))), lambda k: F.date_add("date_begin", (k * step_days).cast("int")))
    by_months = clamped_chain_array(F.col("date_begin"), step_months, month_count.cast("int"))
    dates = F.when(F.col("period").isin("days", "weeks"), by_days).otherwise(by_months)
    valid = plans.filter(F.col("date_end") > F.col("date_begin"))
    return (
        valid.select(F.col("id").alias("plan_id"), F.posexplode(dates).alias("_k", "date"), "date_end")
        .filter(F.col("date") < F.col("date_end"))
        .select("plan_id", (F.col("_k") + 1).cast("int").alias("sequence"), "date")
    )


def recurring_due_payments(schedule: DataFrame, plans: DataFrame, done: DataFrame, as_of: dt.date) -> DataFrame:
    """A payment for every schedule date on or before ``as_of`` not yet made (``done`` holds
    plan_id and date of payments already created), in the state the plan asks for."""
    due = schedule.filter(F.col("date") <= F.lit(as_of)).join(done.select("plan_id", "date"), ["plan_id", "date"], "left_anti")
    p = plans.select(F.col("id").alias("plan_id"), "partner_id", "journal_id", "amount", "payment_type", "journal_state")
    return due.join(p, "plan_id").select(
        "plan_id", "sequence", "date", "partner_id", "journal_id", "amount", "payment_type",
        F.when(F.col("journal_state") == "posted", F.lit("posted")).otherwise(F.lit("draft")).alias("state"),
    )
