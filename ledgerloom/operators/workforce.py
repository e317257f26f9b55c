"""Workforce analytics: headcount, leave slices and trends, attrition, absence, tenure, alerts.

Month and department grids are built by exploding a short array of month dates onto
each department or employee row, never by crossing two large tables. Everything is
computed for every employee at once; ``as_of`` replaces the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import is_leap_year
from .calendars import day_slots, days_in_span, overlap_hours, sixteenths

# Readable labels of leave request states; any other state reads "Refused".
LEAVE_STATUS = {"confirm": "To Approve", "validate1": "Second Approval", "validate": "Approved", "cancel": "Cancelled"}


def month_list(as_of: dt.date, months: int) -> list[dt.date]:
    """First days of the ``months`` calendar months ending with ``as_of``'s month."""
    out = []
    y, m = as_of.year, as_of.month
    for _ in range(months):
        out.append(dt.date(y, m, 1))
        y, m = (y, m - 1) if m > 1 else (y - 1, 12)
    return sorted(out)


def _months_array(months: list[dt.date]) -> Column:
    return F.array(*[F.lit(m) for m in months])


def department_headcount(employees: DataFrame) -> DataFrame:
    """Employees per department and their share of all employees with a department."""
    counted = employees.filter(F.col("department_id").isNotNull())
    per_dept = counted.groupBy("department_id").agg(F.min("department_name").alias("department_name"), F.count("*").alias("headcount"))
    total = F.sum("headcount").over(Window.partitionBy())
    return per_dept.select("department_id", "department_name", "headcount", (F.col("headcount") / total).alias("share"))


def leave_month_slices(leaves: DataFrame, employees: DataFrame, slots: DataFrame, default_calendar: int = 1) -> DataFrame:
    """Validated leaves cut at UTC month starts, with the working hours and days of each slice
    from the employee's calendar (days counted in sixteenths per calendar day)."""
    lv = leaves.filter((F.col("state") == "validate") & (F.col("date_to") > F.col("date_from"))).select(
        F.col("id").alias("leave_id"), "employee_id", "date_from", "date_to"
    )
    cal = employees.select(F.col("id").alias("employee_id"), F.col("calendar_id").alias("_cal"))
    lv = lv.join(cal, "employee_id", "left").withColumn("calendar_id", F.coalesce("_cal", F.lit(default_calendar)).cast("bigint")).drop("_cal")
    months = F.sequence(F.trunc("date_from", "month"), F.trunc("date_to", "month"), F.expr("INTERVAL 1 MONTH"))
    sliced = lv.select("*", F.explode(months).alias("month")).select(
        "leave_id", "employee_id", "calendar_id", "month",
        F.greatest(F.col("date_from"), F.to_timestamp("month")).alias("slice_from"),
        F.least(F.col("date_to"), F.to_timestamp(F.add_months("month", 1))).alias("slice_to"),
    ).filter(F.col("slice_from") < F.col("slice_to"))
    days = sliced.select("leave_id", "month", "calendar_id", "slice_from", "slice_to", F.explode(days_in_span(F.col("slice_from"), F.col("slice_to"))).alias("day"))
    per_slot = day_slots(days, slots).withColumn("h", overlap_hours(F.col("slice_from"), F.col("slice_to"), F.col("slot_start"), F.col("slot_end")))
    per_day = per_slot.groupBy("leave_id", "month", "day").agg(F.sum("h").alias("h"), F.sum("slot_hours").alias("sched"))
    per_month = per_day.groupBy("leave_id", "month").agg(F.sum("h").alias("hours"), F.sum(sixteenths(F.col("h"), F.col("sched"))).alias("days"))
    return sliced.join(per_month, ["leave_id", "month"], "left").select(
        "leave_id", "month", "employee_id", "slice_from", "slice_to",
        F.coalesce("hours", F.lit(0.0)).alias("hours"), F.coalesce("days", F.lit(0.0)).alias("days"),
    )


def department_leave_trend(slices: DataFrame, employees: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Leave days per active department and month, zero-filled, with month totals and shares."""
    ms = month_list(as_of, months)
    dept_of = employees.select(F.col("id").alias("employee_id"), "department_id")
    per = (
        slices.filter(F.col("month").isin(ms))
        .join(dept_of, "employee_id")
        .groupBy("department_id", "month")
        .agg(F.sum("days").alias("_days"))
    )
    depts = employees.filter(F.col("active") & F.col("department_id").isNotNull()).select("department_id").distinct()
    grid = depts.select("department_id", F.explode(_months_array(ms)).alias("month"))
    out = grid.join(per, ["department_id", "month"], "left").withColumn("days", F.coalesce("_days", F.lit(0.0)))
    total = F.sum("days").over(Window.partitionBy("month"))
    return out.select(
        "department_id", "month", "days", total.alias("month_total"),
    ).withColumn("share", F.when(F.col("month_total") == 0, F.lit(0.0)).otherwise(F.col("days") / F.col("month_total")))


def employee_leave_trend(slices: DataFrame, employees: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Leave days per active employee and month, zero-filled."""
    ms = month_list(as_of, months)
    per = slices.filter(F.col("month").isin(ms)).groupBy("employee_id", "month").agg(F.sum("days").alias("_days"))
    grid = employees.filter(F.col("active")).select(F.col("id").alias("employee_id"), F.explode(_months_array(ms)).alias("month"))
    return grid.join(per, ["employee_id", "month"], "left").select("employee_id", "month", F.coalesce("_days", F.lit(0.0)).alias("days"))


def join_resign_trend(employees: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Joiners and leavers per month, zero-filled."""
    ms = month_list(as_of, months)
    events = employees.select(
        F.explode(
            F.array(
                F.struct(F.trunc("joining_date", "month").alias("month"), F.lit(1).alias("j"), F.lit(0).alias("r")),
                F.struct(F.trunc("resign_date", "month").alias("month"), F.lit(0).alias("j"), F.lit(1).alias("r")),
            )
        ).alias("e")
    ).select("e.*").filter(F.col("month").isin(ms))
    per = events.groupBy("month").agg(F.sum("j").cast("bigint").alias("_j"), F.sum("r").cast("bigint").alias("_r"))
    spine = events.sparkSession.createDataFrame([(m,) for m in ms], "month date")
    return spine.join(F.broadcast(per), "month", "left").select(
        "month", F.coalesce("_j", F.lit(0)).cast("bigint").alias("joiners"), F.coalesce("_r", F.lit(0)).cast("bigint").alias("leavers")
    )


def attrition_rate(employees: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Per month m: headcount H at its start, joiners J and leavers R in it, and
    rate = 100 x R / ((2H + J - R) / 2) rounded to cents, 0 when the divisor is 0."""
    ms = month_list(as_of, months)
    e = employees.select("joining_date", "resign_date", F.explode(_months_array(ms)).alias("month"))
    next_m = F.add_months("month", 1)
    per = e.groupBy("month").agg(
        F.count_if(
            (F.col("joining_date") < F.col("month")) & (F.col("resign_date").isNull() | (F.col("resign_date") >= F.col("month")))
        ).alias("headcount"),
        F.count_if((F.col("joining_date") >= F.col("month")) & (F.col("joining_date") < next_m)).alias("joiners"),
        F.count_if((F.col("resign_date") >= F.col("month")) & (F.col("resign_date") < next_m)).alias("leavers"),
    )
    divisor = 2 * F.col("headcount") + F.col("joiners") - F.col("leavers")
    rate = F.when(divisor == 0, F.lit(0)).otherwise(
        F.round((200 * F.col("leavers")).cast("decimal(20,0)") / divisor.cast("decimal(20,0)"), 2)
    )
    spine = employees.sparkSession.createDataFrame([(m,) for m in ms], "month date")
    return spine.join(per, "month", "left").select(
        "month",
        F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"),
        F.coalesce("joiners", F.lit(0)).cast("bigint").alias("joiners"),
        F.coalesce("leavers", F.lit(0)).cast("bigint").alias("leavers"),
        F.coalesce(rate, F.lit(0)).cast("decimal(10,2)").alias("rate"),
    )


def bradford_factor(employees: DataFrame, leaves: DataFrame, as_of: dt.date) -> DataFrame:
    """Spells squared times days over validated leave ended by the end of ``as_of``; one row per
    employee and one NULL-employee row for leave of unknown employees."""
    end = F.lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(0)))
    counted = leaves.filter((F.col("state") == "validate") & (F.col("date_to") < end))
    known = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("_known"))
    tagged = counted.join(known, "employee_id", "left").withColumn(
        "employee_id", F.when(F.col("_known"), F.col("employee_id"))
    )
    per = tagged.groupBy("employee_id").agg(F.count("*").alias("_spells"), F.sum("number_of_days").alias("_days"))
    everyone = employees.select(F.col("id").alias("employee_id"))
    rows = everyone.join(per.filter(F.col("employee_id").isNotNull()), "employee_id", "left").unionByName(
        per.filter(F.col("employee_id").isNull())
    )
    spells = F.coalesce("_spells", F.lit(0)).cast("bigint")
    days = F.coalesce("_days", F.lit(0.0))
    return rows.select("employee_id", spells.alias("spells"), days.alias("days"), (spells * spells * days).alias("factor"))


def leave_overlap_counts(leaves: DataFrame, as_of: dt.date) -> DataFrame:
    """Validated leaves covering ``as_of`` and covering any day of its month (inclusive dates)."""
    v = leaves.filter(F.col("state") == "validate").select(F.to_date("date_from").alias("f"), F.to_date("date_to").alias("t"))
    month_from, month_to = dt.date(as_of.year, as_of.month, 1), (F.last_day(F.lit(as_of)))
    d = F.lit(as_of)
    return v.agg(
        F.count_if((F.col("f") <= d) & (F.col("t") >= d)).alias("on_leave_today"),
        F.count_if((F.col("f") <= month_to) & (F.col("t") >= F.lit(month_from)) & (F.col("t") >= F.col("f"))).alias("on_leave_month"),
    )


def leave_backlog(leaves: DataFrame) -> DataFrame:
    """Leave requests awaiting first and second approval."""
    return leaves.agg(
        F.count_if(F.col("state") == "confirm").alias("awaiting_first"),
        F.count_if(F.col("state") == "validate1").alias("awaiting_second"),
    )


def employee_record_counts(employees: DataFrame, payslips: DataFrame, contracts: DataFrame) -> DataFrame:
    """Payslips and contracts per employee, 0 when none."""
    slips = payslips.groupBy("employee_id").agg(F.count("*").alias("_s"))
    cons = contracts.groupBy("employee_id").agg(F.count("*").alias("_c"))
    return (
        employees.select(F.col("id").alias("employee_id"))
        .join(slips, "employee_id", "left")
        .join(cons, "employee_id", "left")
        .select("employee_id", F.coalesce("_s", F.lit(0)).alias("payslip_count"), F.coalesce("_c", F.lit(0)).alias("contract_count"))
    )


def request_status_lines(leaves: DataFrame) -> DataFrame:
    """Leave requests with readable status labels."""
    labels = F.create_map(*[x for k, v in LEAVE_STATUS.items() for x in (F.lit(k), F.lit(v))])
    return leaves.select(
        F.col("id").alias("leave_id"), "employee_id", F.col("holiday_status").alias("type"),
        "request_date_from", "request_date_to", F.coalesce(labels[F.col("state")], F.lit("Refused")).alias("status"),
    )


def whole_months_between(start: Column, end: Column) -> Column:
    """Largest m with add_months(start, m) <= end (month ends clamp)."""
    m0 = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.when(F.add_months(start, m0) > end, m0 - 1).otherwise(m0)


def employee_tenure(employees: DataFrame, contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """Joining date, age and service in whole years, months and days at ``as_of``."""
    first = contracts.groupBy("employee_id").agg(F.min("date_start").alias("_first"))
    e = employees.select(F.col("id").alias("employee_id"), "joining_date", "birthday").join(first, "employee_id", "left")
    joined = F.coalesce("_first", "joining_date")
    d = F.lit(as_of)
    months = whole_months_between(F.col("joined"), d)
    valid = F.col("joined").isNotNull() & (F.col("joined") <= d)
    age = F.year(d) - F.year("birthday") - F.when(
        (F.month(d) < F.month("birthday")) | ((F.month(d) == F.month("birthday")) & (F.dayofmonth(d) < F.dayofmonth("birthday"))), 1
    ).otherwise(0)
    return e.withColumn("joined", joined).select(
        "employee_id",
        "joined",
        age.cast("int").alias("age"),
        F.when(valid, F.floor(months / 12)).cast("int").alias("tenure_years"),
        F.when(valid, months % 12).cast("int").alias("tenure_months"),
        F.when(valid, F.datediff(d, F.add_months(F.col("joined"), months))).cast("int").alias("tenure_days"),
    )


def _birthday_in(year: Column) -> Column:
    leap_day = (F.month("birthday") == 2) & (F.dayofmonth("birthday") == 29) & ~is_leap_year(year)
    return F.make_date(year, F.month("birthday"), F.when(leap_day, 28).otherwise(F.dayofmonth("birthday")))


def upcoming_birthdays(employees: DataFrame, as_of: dt.date, k: int = 4) -> DataFrame:
    """The ``k`` active employees whose next birthday is soonest (29 February falls on the 28th
    in common years); a top-k, merged from per-partition candidates."""
    d = F.lit(as_of)
    this_year = _birthday_in(F.lit(as_of.year))
    nxt = F.when(this_year >= d, this_year).otherwise(_birthday_in(F.lit(as_of.year + 1)))
    cand = employees.filter(F.col("active") & F.col("birthday").isNotNull()).select(
        F.col("id").alias("employee_id"), nxt.alias("next_birthday")
    ).withColumn("days_to_go", F.datediff("next_birthday", d))
    top = cand.orderBy("days_to_go", "employee_id").limit(k)
    rank = F.row_number().over(Window.orderBy("days_to_go", "employee_id"))
    return top.select(
        rank.cast("int").alias("rank"), "employee_id", "next_birthday", F.col("days_to_go").cast("int"), (F.col("days_to_go") == 0).alias("is_today")
    )


# Alert lead times in days per identity document kind.
IDENTITY_LEADS = {"id": ("id_expiry_date", 14), "passport": ("passport_expiry_date", 180)}


def identity_expiry_alerts(employees: DataFrame, as_of: dt.date) -> DataFrame:
    """Alerts for ID cards and passports of active employees once within the lead time of
    expiry."""
    docs = F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.col(col).alias("expiry_date"), F.lit(lead).alias("lead")) for kind, (col, lead) in IDENTITY_LEADS.items()]
    )
    rows = employees.filter(F.col("active")).select(F.col("id").alias("employee_id"), F.inline(docs)).filter(F.col("expiry_date").isNotNull())
    return rows.filter(F.date_add(F.lit(as_of), 1) >= F.date_sub("expiry_date", F.col("lead"))).select(
        "employee_id", "kind", "expiry_date", F.datediff("expiry_date", F.lit(as_of)).cast("int").alias("days_left")
    )


def family_members(employees: DataFrame) -> DataFrame:
    """Spouse rows for employees with spouse name and birth date."""
    return employees.filter(F.col("spouse_complete_name").isNotNull() & F.col("spouse_birthdate").isNotNull()).select(
        F.col("id").alias("employee_id"), F.col("spouse_complete_name").alias("member_name"), F.lit("Spouse").alias("relation"),
        F.col("spouse_birthdate").alias("birth_date"),
    )


def attendance_lines(attendance: DataFrame) -> DataFrame:
    """Completed attendances with their date, check-in and check-out times and the worked
    time as HH:MM."""
    done = attendance.filter(F.col("check_out").isNotNull() & (F.col("check_out") >= F.col("check_in")))
    minutes = F.floor((F.unix_timestamp("check_out") - F.unix_timestamp("check_in")) / 60)
    return done.select(
        "employee_id", F.to_date("check_in").alias("date"), F.date_format("check_in", "HH:mm").alias("check_in"),
        F.date_format("check_out", "HH:mm").alias("check_out"),
        F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int")).alias("duration"),
    )


def employee_skills(skills: DataFrame) -> DataFrame:
    """``type-skill`` label and progress per employee skill."""
    return skills.select("employee_id", F.concat_ws("-", "skill_type", "skill").alias("label"), "progress")


def employee_tasks(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """Active tasks per assignee in order of deadline, those without one last, with default project
    and stage labels."""
    t = tasks.filter(F.col("active")).select(
        "id", F.explode("user_ids").alias("user_id"), "name", "date_deadline",
        F.coalesce("project_name", F.lit("No project")).alias("project"), F.coalesce("stage_name", F.lit("New")).alias("stage"),
    )
    e = employees.filter(F.col("user_id").isNotNull()).select(F.col("id").alias("employee_id"), "user_id")
    found = t.join(e, "user_id").select("employee_id", F.col("id").alias("task_id"), "name", "project", "stage", "date_deadline")
    return found.orderBy("employee_id", F.asc_nulls_last("date_deadline"), "task_id")
