"""Employee lifecycle: resignations, transfers, document alerts, announcements, provisioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .core import sequence_numbers

FAR_FUTURE = dt.date(9999, 12, 31)


def resignation_outcomes(requests: DataFrame, contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """Approved last day = confirmation date + notice days of the contract running on that
    date; once the expected last day is reached, the employee leaves as resigned or fired
    and the login is detached."""
    c = contracts.select(F.col("employee_id").alias("_ce"), "date_start", "date_end", "notice_days", F.col("id").alias("contract_id"))
    r = requests.select(F.col("id").alias("request_id"), "employee_id", "kind", "confirm_date", "expected_date", "state")
    current = (
        r.join(c, (F.col("employee_id") == F.col("_ce")) & (F.col("date_start") <= F.col("confirm_date")) & (F.coalesce("date_end", F.lit(FAR_FUTURE)) >= F.col("confirm_date")), "left")
        .groupBy("request_id")
        .agg(F.max_by("notice_days", F.struct("date_start", "contract_id")).alias("notice_days"))
    )
    out = r.join(current, "request_id", "left")
    left = (F.col("state") == "approved") & (F.col("expected_date") <= F.lit(as_of))
    return out.select(
        "request_id", "employee_id",
        F.when(F.col("state") == "approved", F.date_add("confirm_date", F.coalesce("notice_days", F.lit(0)))).alias("approved_last_day"),
        F.when(left, F.col("kind")).alias("departure_reason"),
        (~left).alias("active"),
        left.alias("user_detached"),
    )


def employee_transfers(employees: DataFrame, transfers: DataFrame) -> DataFrame:
    """Employee history after transfers: the old row closes on the transfer date and a new row
    opens in the target company, with the same name, address, department and job; a transfer to the
    same company is rejected."""
    person = ["name", "work_email", "department_id", "job_id"]
    e = employees.select(F.col("id").alias("employee_id"), "name", "company_id", "department_id", "job_id", "work_email", "joining_date")
    t = transfers.select(F.col("id").alias("transfer_id"), "employee_id", "target_company_id", "transfer_date")
    j = e.join(t, "employee_id")
    ok = F.col("target_company_id") != F.col("company_id")
    closed = j.filter(ok).select(
        "employee_id", "transfer_id", "company_id", F.col("joining_date").alias("valid_from"), F.date_sub("transfer_date", 1).alias("valid_to"),
        F.lit(False).alias("active"), F.lit(None).cast("string").alias("rejected"), *person,
    )
    opened = j.filter(ok).select(
        "employee_id", "transfer_id", F.col("target_company_id").alias("company_id"), F.col("transfer_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("active"), F.lit(None).cast("string").alias("rejected"), *person,
    )
    rejected = j.filter(~ok).select(
        "employee_id", "transfer_id", "company_id", F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("active"), F.lit("same_company").alias("rejected"), *person,
    )
    return closed.unionByName(opened).unionByName(rejected)


def document_expiry_alerts(documents: DataFrame, as_of: dt.date) -> DataFrame:
    """Reminder rows due at ``as_of`` for expiry e and n days before: ``single`` on e;
    ``multi`` on e - n and on e; ``everyday`` each day of [e - n, e]; ``everyday_after`` each
    day of [e, e + n]; no type: on e - 7."""
    d = F.lit(as_of)
    e, n = F.col("expiry_date"), F.coalesce(F.col("before_days"), F.lit(0))
    kind = F.coalesce(F.col("notification_type"), F.lit("default"))
    due = (
        F.when(kind == "single", d == e)
        .when(kind == "multi", (d == F.date_sub(e, n)) | (d == e))
        .when(kind == "everyday", (d >= F.date_sub(e, n)) & (d <= e))
        .when(kind == "everyday_after", (d >= e) & (d <= F.date_add(e, n)))
        .otherwise(d == F.date_sub(e, 7))
    )
    return documents.filter(e.isNotNull() & due).select(
        F.col("id").alias("document_id"), "employee_id", "name", "expiry_date", kind.alias("notification_type"),
        F.datediff(e, d).cast("int").alias("days_left"),
    )


def announcement_audience(announcements: DataFrame, employees: DataFrame, as_of: dt.date) -> DataFrame:
    """Per employee: approved announcements started by ``as_of`` and not ended that reach them
    - general ones, or aimed at them, their department or their job - each counted once.
    General announcements are counted, not paired with every employee."""
    live = announcements.filter(
        (F.col("state") == "approved") & (F.col("date_start") <= F.lit(as_of)) & (F.col("date_end").isNull() | (F.col("date_end") >= F.lit(as_of)))
    )
    general = live.filter(F.col("is_general")).agg(F.count("*").alias("n")).first()["n"]
    targeted = live.filter(~F.col("is_general"))
    e = employees.select(F.col("id").alias("employee_id"), "department_id", "job_id")
    by_emp = targeted.select(F.col("id").alias("announcement_id"), F.explode("employee_ids").alias("employee_id"))
    by_dept = targeted.select(F.col("id").alias("announcement_id"), F.explode("department_ids").alias("department_id")).join(e, "department_id").select(
        "announcement_id", "employee_id"
    )
    by_job = targeted.select(F.col("id").alias("announcement_id"), F.explode("job_ids").alias("job_id")).join(e, "job_id").select(
        "announcement_id", "employee_id"
    )
    reached = by_emp.unionByName(by_dept).unionByName(by_job).distinct()
    counts = reached.groupBy("employee_id").agg(F.count("*").alias("_t"))
    return e.select("employee_id").join(counts, "employee_id", "left").select(
        "employee_id", (F.coalesce("_t", F.lit(0)) + F.lit(general)).cast("bigint").alias("announcement_count")
    )


def provision_employees(users: DataFrame, employees: DataFrame, first_id: int) -> DataFrame:
    """An employee row for every user without one; new ids follow ``first_id``."""
    have = employees.filter(F.col("user_id").isNotNull()).select(F.col("user_id"))
    new = users.join(have, "user_id", "left_anti")
    numbered = sequence_numbers(new, ["user_id"])
    return numbered.select(
        (F.col("seq") + F.lit(first_id)).cast("bigint").alias("id"), "user_id", "name", F.col("login").alias("work_email"),
        "company_id", F.lit(True).alias("active"),
    )


def active_reminders(reminders: DataFrame, as_of: dt.date) -> DataFrame:
    """Reminders showing at ``as_of``: ``today`` always; ``set_period`` inside its dates;
    ``set_date`` from ``days_before`` days before its date. The last two stop after their
    expiry date."""
    d = F.lit(as_of)
    unexpired = F.col("expiry_date").isNull() | (d <= F.col("expiry_date"))
    show = (
        F.when(F.col("search_by") == "today", F.lit(True))
        .when(F.col("search_by") == "set_period", (d >= F.col("date_from")) & (d <= F.col("date_to")) & unexpired)
        .when(F.col("search_by") == "set_date", (d >= F.date_sub("date_set", F.coalesce("days_before", F.lit(0)))) & unexpired)
        .otherwise(F.lit(False))
    )
    return reminders.filter(F.coalesce(show, F.lit(False)))


def reminder_matches(rows: DataFrame, reminders: DataFrame, date_col: str, as_of: dt.date) -> DataFrame:
    """Rows whose ``date_col`` matches a reminder: today's date, inside the reminder period,
    or within ``days_before`` days up to the reminder date. Each active reminder is expanded
    into the days it matches, so rows meet reminders in an equality join on the date."""
    d = F.lit(as_of)
    active = active_reminders(reminders, as_of)
    days = (
        F.when(F.col("search_by") == "today", F.array(d))
        .when(F.col("search_by") == "set_period", F.sequence("date_from", "date_to"))
        .when(F.col("search_by") == "set_date", F.sequence(F.date_sub("date_set", F.coalesce("days_before", F.lit(0))), F.col("date_set")))
    )
    matching = active.filter(days.isNotNull()).select(F.col("id").alias("reminder_id"), F.explode(days).alias(date_col))
    return rows.join(matching, date_col)


def expire_announcements(announcements: DataFrame, as_of: dt.date) -> DataFrame:
    """Announcements whose end date has passed become expired unless rejected."""
    passed = F.col("date_end").isNotNull() & (F.col("date_end") < F.lit(as_of)) & (F.col("state") != "rejected")
    return announcements.withColumn("state", F.when(passed, F.lit("expired")).otherwise(F.col("state")))
