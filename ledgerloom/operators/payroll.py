"""Payroll: slip contracts, salary rules, worked days, totals, history, numbering, postings.

Salary rules are data: each has a sequence, a category, the structures it belongs to,
an optional condition and an amount, both written as Spark SQL expressions over the
slip-contract row. The rule list is small, so it is ordered on the driver and becomes
one projection per rule; every slip of every structure runs through the same plan,
and later rules read category sums and totals of earlier ones as columns.

Names available to rule expressions: contract columns (``wage``, ``hra``, ...),
``cat_<CATEGORY>`` (sum of the category so far), ``rule_<CODE>`` (an earlier rule's
unrounded total), ``inp_<CODE>`` (the slip's summed input of that code, NULL if absent)
and ``wd_days`` / ``wd_hours`` (worked days and hours when supplied).
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY, money, money_sum, round_money
from .calendars import day_slots, sixteenths, week_hours

WORK_TOTAL = "decimal(28,6)"
FAR_FUTURE = dt.date(9999, 12, 31)


@dataclass(frozen=True)
class SalaryRule:
    code: str
    sequence: int
    category: str
    amount: str
    structures: tuple[str, ...] | None = None
    condition: str | None = None
    name: str = ""
    register: str | None = None
    debit_account: str | None = None
    credit_account: str | None = None
    appears_on_payslip: bool = True


# Pay structures and their parents: ME extends BASE; MEGG extends ME.
STRUCTURE_PARENTS = {"BASE": None, "ME": "BASE", "MEGG": "ME"}


def structures_from(code: str, parents: dict[str, str | None] = STRUCTURE_PARENTS) -> tuple[str, ...]:
    """A structure and every structure that extends it: a rule of ``code`` applies to all."""
    out = []
    for s in parents:
        cur, seen = s, set()
        while cur is not None and cur not in seen:
            if cur == code:
                out.append(s)
                break
            seen.add(cur)
            cur = parents.get(cur)
    return tuple(out)


_ME = structures_from("ME")
_ALL = structures_from("BASE")

# The standard rule set (code, sequence, category, amount) of the three structures;
# LO and SAR deduct loan instalments and salary advances given as slip inputs.
# Accounts are chart codes: 604000 salaries expense, 231000 salaries payable,
# 241000 employee loans and advances.
DEFAULT_RULES: tuple[SalaryRule, ...] = (
    SalaryRule("BASIC", 1, "BASIC", "wage", _ALL, name="Basic Salary", debit_account="604000"),
    SalaryRule("HRA", 5, "ALW", "wage * 0.40", _ME, name="House Rent Allowance", debit_account="604000"),
    SalaryRule("CA", 10, "ALW", "800", _ME, name="Conveyance Allowance", debit_account="604000"),
    SalaryRule("CAGG", 15, "ALW", "600", structures_from("MEGG"), name="Meal Voucher", debit_account="604000"),
    SalaryRule("MA", 16, "ALW", "10", structures_from("MEGG"), name="Medical Allowance", debit_account="604000"),
    SalaryRule("GROSS", 100, "GROSS", "cat_BASIC + cat_ALW", _ALL, name="Gross"),
    SalaryRule("PF", 120, "DED", "-(wage * 0.125)", _ME, name="Provident Fund", register="Provident Fund", debit_account="231000"),
    SalaryRule("PT", 150, "DED", "-200", _ME, name="Professional Tax", register="Professional Tax", debit_account="231000"),
    SalaryRule("LO", 190, "DED", "-inp_LO", None, "inp_LO IS NOT NULL", name="Loan", register="Employee Loans", debit_account="241000"),
    SalaryRule("SAR", 190, "DED", "-inp_SAR", None, "inp_SAR IS NOT NULL", name="Salary Advance", register="Salary Advances", debit_account="241000"),
    SalaryRule("NET", 200, "NET", "cat_BASIC + cat_ALW + cat_DED", _ALL, name="Net Salary", credit_account="231000"),
)

# Parent of each salary rule category (NULL for top-level categories).
CATEGORY_PARENTS = {"BASIC": None, "ALW": None, "DED": None, "GROSS": None, "NET": None}


def _check_codes(rules: tuple[SalaryRule, ...]) -> None:
    lowered = {}
    for r in rules:
        key = r.code.lower()
        if key in lowered and lowered[key] != r.code:
            raise ValueError(f"rule codes {lowered[key]!r} and {r.code!r} differ only in case")
        lowered[key] = r.code


def slip_contracts(slips: DataFrame, contracts: DataFrame) -> DataFrame:
    """(slip, contract) pairs: the slip's own contract, else every
    contract of the employee overlapping the slip period (inclusive, open end)."""
    s = slips.select(
        F.col("id").alias("slip_id"), "employee_id", F.col("contract_id").alias("slip_contract_id"),
        "date_from", "date_to", "state", "credit_note", "inputs",
    )
    c = contracts.select(
        F.col("id").alias("contract_id"), F.col("employee_id").alias("c_employee_id"), "struct_code",
        "date_start", "date_end", "wage", "hra", "da", "travel_allowance", "meal_allowance", "medical_allowance",
        "other_allowance", "calendar_id",
    )
    own = s.filter(F.col("slip_contract_id").isNotNull()).join(c, F.col("slip_contract_id") == F.col("contract_id"))
    overlap = (F.col("date_start") <= F.col("date_to")) & (F.coalesce(F.col("date_end"), F.lit(FAR_FUTURE)) >= F.col("date_from"))
    found = s.filter(F.col("slip_contract_id").isNull()).join(c, (F.col("employee_id") == F.col("c_employee_id")) & overlap)
    return own.unionByName(found).drop("c_employee_id", "slip_contract_id")


def input_sum(code: str) -> Column:
    """Sum of a slip's inputs of one code; NULL if it has none."""
    picked = F.filter("inputs", lambda x: x["code"] == code)
    return F.when(F.size(picked) > 0, F.aggregate(picked, F.lit(0).cast("decimal(28,2)"), lambda acc, x: (acc + F.coalesce(x["amount"], F.lit(0))).cast("decimal(28,2)")))


def evaluate_rules(slip_contracts_df: DataFrame, rules: tuple[SalaryRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Adds ``rule_<CODE>`` (total in cents, NULL when the rule does not apply) and
    ``cat_<CATEGORY>`` columns by running the rules in sequence order."""
    _check_codes(rules)
    ordered = sorted(rules, key=lambda r: (r.sequence, r.code))
    text = " ".join(r.amount + " " + (r.condition or "") for r in ordered)
    df = slip_contracts_df
    for code in sorted(set(re.findall(r"\binp_(\w+)", text))):
        df = df.withColumn(f"inp_{code}", input_sum(code))
    for cat in sorted({r.category for r in ordered}):
        df = df.withColumn(f"cat_{cat}", F.lit(0).cast(WORK_TOTAL))
    for r in ordered:
        applies = F.lit(True) if r.structures is None else F.col("struct_code").isin(list(r.structures))
        if r.condition:
            applies = applies & F.coalesce(F.expr(r.condition), F.lit(False))
        total = F.when(applies, round_money(F.expr(r.amount)).cast(WORK_TOTAL))
        df = df.withColumn(f"rule_{r.code}", total).withColumn(
            f"cat_{r.category}", (F.col(f"cat_{r.category}") + F.coalesce(F.col(f"rule_{r.code}"), F.lit(0))).cast(WORK_TOTAL)
        )
    return df


def payslip_lines(slip_contracts_df: DataFrame, rules: tuple[SalaryRule, ...] = DEFAULT_RULES) -> DataFrame:
    """One row per (slip, contract, applicable rule) with the total in cents; cancelled slips have none."""
    evaluated = evaluate_rules(slip_contracts_df.filter(F.col("state") != "cancel"), rules)
    ordered = sorted(rules, key=lambda r: (r.sequence, r.code))
    entries = F.array(
        *[
            F.struct(
                F.lit(r.code).alias("code"),
                F.lit(r.category).alias("category"),
                F.lit(r.sequence).alias("sequence"),
                round_money(F.col(f"rule_{r.code}")).alias("total"),
            )
            for r in ordered
        ]
    )
    return evaluated.select(
        "slip_id", "contract_id", F.inline(F.filter(entries, lambda e: e["total"].isNotNull()))
    )


def payslip_category_totals(lines: DataFrame, parents: dict[str, str | None] | None = None) -> DataFrame:
    """Totals per slip and category; each total also adds to the category's ancestors."""
    parents = CATEGORY_PARENTS if parents is None else parents
    chains = []
    for cat in parents:
        seen, cur = [], cat
        while cur is not None and cur not in seen:
            seen.append(cur)
            cur = parents.get(cur)
        chains.append((cat, seen))
    up = F.create_map(*[x for cat, anc in chains for x in (F.lit(cat), F.array(*[F.lit(a) for a in anc]))])
    rolled = lines.select("slip_id", F.explode(F.coalesce(up[F.col("category")], F.array("category"))).alias("category"), "total")
    return rolled.groupBy("slip_id", "category").agg(money_sum("total").alias("total"))


def payslip_summary(lines: DataFrame, slips: DataFrame, codes: tuple[str, ...] = ("BASIC", "GROSS", "NET")) -> DataFrame:
    """One row per slip with lines: the totals of ``codes`` side by side, 0 when absent."""
    sums = [money_sum(F.when(F.col("code") == c, F.col("total"))).alias(c.lower()) for c in codes]
    per_slip = lines.groupBy("slip_id").agg(*sums)
    heads = slips.select(F.col("id").alias("slip_id"), "employee_id", "date_from")
    return per_slip.join(heads, "slip_id").select("slip_id", "employee_id", "date_from", *[c.lower() for c in codes])


def payroll_history(slips: DataFrame, lines: DataFrame, date_from: dt.date, date_to: dt.date, code: str = "NET") -> DataFrame:
    """Per employee: done slips lying wholly in the range, and the sum of one code's totals,
    credit notes subtracted."""
    done = slips.filter(
        (F.col("state") == "done") & (F.col("date_from") >= F.lit(date_from)) & (F.col("date_to") <= F.lit(date_to))
    ).select(F.col("id").alias("slip_id"), "employee_id", "credit_note")
    per_slip = lines.filter(F.col("code") == code).groupBy("slip_id").agg(F.sum("total").alias("t"))
    signed = F.when(F.coalesce("credit_note", F.lit(False)), -F.col("t")).otherwise(F.col("t"))
    return (
        done.join(per_slip, "slip_id", "left")
        .groupBy("employee_id")
        .agg(F.count("*").alias("slip_count"), money_sum(signed).alias("net_total"))
    )


def worked_day_lines(slip_contracts_df: DataFrame, leaves: DataFrame, slots: DataFrame) -> DataFrame:
    """WORK100 and one row per leave type with days and hours, per slip and contract.

    Scheduled days and hours follow from a slip's dates and its calendar within one row; only
    days that a validated leave touches become rows of their own. These leaves are clipped to
    each slot. Where leaves overlap inside a slot, each moment counts once, for the lowest
    leave id, by splitting the slot at every leave boundary. Leave time is then taken off the
    scheduled time.
    """
    keys = ["slip_id", "contract_id"]
    sc = slip_contracts_df.filter(F.col("calendar_id").isNotNull())
    periods = sc.join(F.broadcast(week_hours(slots)), "calendar_id", "left").groupBy(*keys).agg(
        F.collect_list(F.struct("date_from", "date_to", "week")).alias("periods")
    )
    lv = leaves.filter((F.col("state") == "validate") & (F.col("date_from") < F.col("date_to"))).select(
        F.col("id").alias("leave_id"), F.col("employee_id").alias("l_employee_id"), "type_code",
        F.col("date_from").alias("l_from"), F.col("date_to").alias("l_to"),
    ).dropDuplicates(["leave_id"])
    shared_days = F.sequence(F.greatest("date_from", F.to_date("l_from")), F.least("date_to", F.to_date("l_to")))
    leave_days = sc.filter(F.col("date_from") <= F.col("date_to")).join(
        lv,
        (F.col("employee_id") == F.col("l_employee_id"))
        & (F.to_date("l_from") <= F.col("date_to")) & (F.to_date("l_to") >= F.col("date_from")),
    ).select(*keys, "calendar_id", "leave_id", "type_code", "l_from", "l_to", F.explode(shared_days).alias("day"))
    touching = day_slots(leave_days, slots).filter((F.col("l_from") < F.col("slot_end")) & (F.col("l_to") > F.col("slot_start"))).select(
        "slip_id", "contract_id", "day", "slot_start", "slot_end",
        F.struct(
            F.col("leave_id").alias("id"),
            F.col("type_code").alias("type_code"),
            F.unix_timestamp(F.greatest("l_from", "slot_start")).alias("s"),
            F.unix_timestamp(F.least("l_to", "slot_end")).alias("e"),
        ).alias("iv"),
    )
    per_slot = touching.groupBy("slip_id", "contract_id", "day", "slot_start").agg(F.collect_list("iv").alias("ivs"))
    points = F.array_sort(F.array_distinct(F.flatten(F.transform("ivs", lambda x: F.array(x["s"], x["e"])))))
    segments = F.transform(
        F.sequence(F.lit(1), F.size(points) - 1),
        lambda k: F.struct(F.element_at(points, k).alias("a"), F.element_at(points, k + 1).alias("b")),
    )
    owned = F.transform(
        segments,
        lambda seg: F.struct(
            F.array_min(
                F.transform(
                    F.filter("ivs", lambda x: (x["s"] <= seg["a"]) & (x["e"] >= seg["b"])),
                    lambda x: F.struct(x["id"].alias("id"), x["type_code"].alias("type_code")),
                )
            )["type_code"].alias("type_code"),
            ((seg["b"] - seg["a"]) / 3600.0).alias("hours"),
        ),
    )
    pieces = per_slot.filter(F.size(points) > 1).select("slip_id", "contract_id", "day", F.inline(owned)).filter(
        F.col("type_code").isNotNull() | F.col("hours").isNotNull()
    )
    leave_day = pieces.filter(F.col("type_code").isNotNull()).groupBy("slip_id", "contract_id", "day", "type_code").agg(
        F.sum("hours").alias("hours")
    )
    taken = leave_day.groupBy(*keys, "day").agg(
        F.collect_list(F.struct("type_code", "hours")).alias("types"), F.sum("hours").alias("leave_hours")
    ).join(periods, keys).withColumn("sched", _hours_on(F.col("periods"), F.col("day")))
    row = lambda code, days, hours: F.struct(code.alias("code"), days.alias("number_of_days"), hours.alias("number_of_hours"))
    worked = F.lit("WORK100")
    not_worked = sixteenths(F.col("sched") - F.col("leave_hours"), F.col("sched")) - sixteenths(F.col("sched"), F.col("sched"))
    changes = F.concat(
        F.array(row(worked, not_worked, -F.col("leave_hours"))),
        F.transform("types", lambda x: row(x["type_code"], sixteenths(x["hours"], F.col("sched")), x["hours"])),
    )
    days = _scheduled_days(F.col("periods"))
    scheduled = periods.select(*keys, days.alias("days")).select(
        *keys,
        worked.alias("code"),
        F.size(F.array_distinct(F.transform("days", lambda x: x["day"]))).cast("double").alias("number_of_days"),
        F.aggregate("days", F.lit(0.0), lambda total, x: total + x["hours"]).alias("number_of_hours"),
    )
    return scheduled.unionByName(taken.select(*keys, F.inline(changes))).groupBy(*keys, "code").agg(
        F.sum("number_of_days").alias("number_of_days"), F.sum("number_of_hours").alias("number_of_hours")
    )


def _scheduled_days(periods: Column) -> Column:
    """The working days of each period (date_from, date_to, week) with their hours."""
    def days(p: Column) -> Column:
        dates = F.when(p["date_from"] <= p["date_to"], F.sequence(p["date_from"], p["date_to"])).otherwise(F.array().cast("array<date>"))
        return F.transform(dates, lambda d: F.struct(d.alias("day"), F.try_element_at(p["week"], F.weekday(d)).alias("hours")))

    return F.filter(F.flatten(F.transform(periods, days)), lambda x: x["hours"] > 0)


def _hours_on(periods: Column, day: Column) -> Column:
    """Scheduled hours of one day over the periods that hold it."""
    held = F.filter(periods, lambda p: day.between(p["date_from"], p["date_to"]))
    return F.aggregate(held, F.lit(0.0), lambda total, p: total + F.coalesce(F.try_element_at(p["week"], F.weekday(day)), F.lit(0.0)))


def payslip_details(lines: DataFrame, parents: dict[str, str | None] | None = None) -> DataFrame:
    """Category header rows (with the subtotal of the category and its descendants) then the
    lines, each with its depth in the category tree."""
    parents = CATEGORY_PARENTS if parents is None else parents
    depth = {}
    for cat in parents:
        d, cur, seen = 0, parents.get(cat), {cat}
        while cur is not None and cur not in seen:
            seen.add(cur)
            d, cur = d + 1, parents.get(cur)
        depth[cat] = d
    totals = payslip_category_totals(lines, parents)
    depth_map = F.create_map(*[x for c, d in depth.items() for x in (F.lit(c), F.lit(d))])
    headers = totals.select(
        "slip_id", F.lit("category").alias("row_type"), "category", F.lit(None).cast("string").alias("code"),
        F.coalesce(depth_map[F.col("category")], F.lit(0)).alias("level"), "total",
    )
    detail = lines.select(
        "slip_id", F.lit("line").alias("row_type"), "category", "code",
        (F.coalesce(depth_map[F.col("category")], F.lit(0)) + 1).alias("level"), "total",
    )
    return headers.unionByName(detail)


def contribution_register(
    lines: DataFrame, slips: DataFrame, rules: tuple[SalaryRule, ...], date_from: dt.date, date_to: dt.date
) -> DataFrame:
    """Register lines of done slips lying wholly in the range, with a total row per register.
    Credit notes are not negated."""
    reg = F.create_map(*[x for r in rules if r.register for x in (F.lit(r.code), F.lit(r.register))])
    done = slips.filter(
        (F.col("state") == "done") & (F.col("date_from") >= F.lit(date_from)) & (F.col("date_to") <= F.lit(date_to))
    ).select(F.col("id").alias("slip_id"), "employee_id", "name")
    rows = lines.withColumn("register", reg[F.col("code")]).filter(F.col("register").isNotNull()).join(done, "slip_id")
    line_rows = rows.select("register", F.lit("line").alias("row_type"), "slip_id", "employee_id", "code", "total")
    totals = rows.groupBy("register").agg(money_sum("total").alias("total")).select(
        "register", F.lit("total").alias("row_type"), F.lit(None).cast("bigint").alias("slip_id"),
        F.lit(None).cast("bigint").alias("employee_id"), F.lit(None).cast("string").alias("code"), "total",
    )
    return line_rows.unionByName(totals)


def payroll_entries(
    lines: DataFrame, slips: DataFrame, employees: DataFrame, accounts: DataFrame, rules: tuple[SalaryRule, ...], adjustment_code: str
) -> DataFrame:
    """Balanced journal legs per done slip: rounded totals, negated for credit notes, zero
    totals skipped; a debit and/or credit leg per rule account (negative amounts swap
    sides); one adjustment leg on ``adjustment_code`` balances each slip. Accounts are
    given by code and resolved in the employee's company."""
    debit_map = F.create_map(*[x for r in rules if r.debit_account for x in (F.lit(r.code), F.lit(r.debit_account))])
    credit_map = F.create_map(*[x for r in rules if r.credit_account for x in (F.lit(r.code), F.lit(r.credit_account))])
    done = slips.filter(F.col("state") == "done").select(F.col("id").alias("slip_id"), "employee_id", "credit_note", F.col("date_to").alias("date"))
    comp = employees.select(F.col("id").alias("employee_id"), "company_id")
    amt = F.when(F.coalesce("credit_note", F.lit(False)), -F.col("total")).otherwise(F.col("total"))
    legs = (
        lines.join(done, "slip_id")
        .join(comp, "employee_id")
        .withColumn("amount", money(amt))
        .filter(F.col("amount") != 0)
        .select(
            "slip_id", "company_id", "date", "code",
            F.explode(
                F.array(
                    F.struct(debit_map[F.col("code")].alias("account_code"), F.col("amount").alias("signed")),
                    F.struct(credit_map[F.col("code")].alias("account_code"), (-F.col("amount")).alias("signed")),
                )
            ).alias("leg"),
        )
        .filter(F.col("leg.account_code").isNotNull())
        .select("slip_id", "company_id", "date", "code", "leg.account_code", F.col("leg.signed").alias("signed"))
    )
    adjust = legs.groupBy("slip_id", "company_id", "date").agg(F.sum("signed").alias("s")).filter(F.col("s") != 0).select(
        "slip_id", "company_id", "date", F.lit("ADJUSTMENT").alias("code"), F.lit(adjustment_code).alias("account_code"),
        (-F.col("s")).alias("signed"),
    )
    acc = accounts.select(F.col("id").alias("account_id"), F.col("code").alias("account_code"), "company_id")
    both = legs.unionByName(adjust).join(acc, ["account_code", "company_id"], "left")
    zero = F.lit(0).cast(MONEY)
    return both.select(
        "slip_id", "company_id", "date", "code", "account_code", "account_id",
        money(F.when(F.col("signed") > 0, F.col("signed")).otherwise(zero)).alias("debit"),
        money(F.when(F.col("signed") < 0, -F.col("signed")).otherwise(zero)).alias("credit"),
    )


ALLOWANCES = ("hra", "da", "travel_allowance", "meal_allowance", "medical_allowance", "other_allowance")


def contract_advantages(contracts: DataFrame, templates: DataFrame) -> DataFrame:
    """Each allowance set to its template default when enabled, else 0. ``templates`` has one
    row per structure: struct_code, then ``<allowance>_enabled`` and ``<allowance>_default``."""
    t = F.broadcast(templates)
    out = contracts.join(t, "struct_code", "left")
    cols = [
        money(F.when(F.coalesce(F.col(f"{a}_enabled"), F.lit(False)), F.col(f"{a}_default")).otherwise(F.lit(0))).alias(a)
        for a in ALLOWANCES
    ]
    return out.select(F.col("id").alias("contract_id"), "employee_id", "struct_code", *cols)


def batch_slips(employees: DataFrame, contracts: DataFrame, date_from: dt.date, date_to: dt.date, run_id: int) -> DataFrame:
    """A draft slip for every active employee with a contract running in the batch period, by the
    latest such contract, named after the employee and the month; ids are derived from employee and run."""
    running = contracts.filter((F.col("date_start") <= F.lit(date_to)) & (F.coalesce("date_end", F.lit(FAR_FUTURE)) >= F.lit(date_from)))
    latest = running.groupBy(F.col("employee_id").alias("id")).agg(F.max(F.struct("date_start", "id"))["id"].alias("contract_id"))
    e = employees.filter(F.col("active")).join(latest, "id")
    month = date_from.strftime("%B-%Y")
    return e.select(
        F.xxhash64(F.col("id"), F.lit(run_id)).alias("id"),
        F.lit(None).cast("string").alias("number"),
        F.concat(F.lit("Salary Slip of "), F.trim("name"), F.lit(f" for {month}")).alias("name"),
        F.col("id").alias("employee_id"),
        "contract_id",
        F.lit(date_from).alias("date_from"),
        F.lit(date_to).alias("date_to"),
        F.lit("draft").alias("state"),
        F.lit(False).alias("credit_note"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.array().cast("array<struct<code:string,amount:decimal(18,2)>>").alias("inputs"),
    )


def refund_id(slip_id: Column) -> Column:
    """Id of the credit note that refunds a slip."""
    return F.xxhash64(slip_id, F.lit("refund"))


def payslip_refunds(slips: DataFrame, slip_ids: DataFrame) -> DataFrame:
    """Done credit notes copying the given slips (same period, contract and inputs); their
    lines are computed like any slip and keep their signs."""
    chosen = slips.join(slip_ids.select(F.col("slip_id").alias("id")), "id", "left_semi")
    return chosen.select(
        refund_id(F.col("id")).alias("id"), F.lit(None).cast("string").alias("number"),
        F.concat(F.lit("Refund: "), F.col("name")).alias("name"), "employee_id", "contract_id", "date_from", "date_to",
        F.lit("done").alias("state"), F.lit(True).alias("credit_note"), "run_id", "inputs",
    )


def advance_deductions(slips: DataFrame, advances: DataFrame) -> DataFrame:
    """Approved non-zero salary advances of the slip's start year-month, summed per slip as
    input ``SAR``."""
    s = slips.select(F.col("id").alias("slip_id"), "employee_id", F.date_format("date_from", "yyyy-MM").alias("_m"))
    a = advances.filter((F.col("state") == "approve") & (F.col("advance") != 0)).select(
        F.col("employee_id"), F.date_format("date", "yyyy-MM").alias("_m"), "advance"
    )
    return s.join(a, ["employee_id", "_m"]).groupBy("slip_id").agg(money_sum("advance").alias("amount")).withColumn("code", F.lit("SAR"))


def with_inputs(slips: DataFrame, extra: DataFrame) -> DataFrame:
    """Slips with computed inputs (slip_id, code, amount) added to their own, e.g. loan
    instalments and advances to deduct."""
    per_slip = extra.groupBy("slip_id").agg(F.collect_list(F.struct("code", F.col("amount").cast(MONEY).alias("amount"))).alias("_extra"))
    return (
        slips.join(per_slip, slips["id"] == per_slip["slip_id"], "left")
        .withColumn("inputs", F.concat("inputs", F.coalesce("_extra", F.array().cast("array<struct<code:string,amount:decimal(18,2)>>"))))
        .drop("slip_id", "_extra")
    )


__all__ = [
    "SalaryRule",
    "DEFAULT_RULES",
    "slip_contracts",
    "evaluate_rules",
    "payslip_lines",
    "payslip_category_totals",
    "payslip_summary",
    "payroll_history",
    "worked_day_lines",
    "payslip_details",
    "contribution_register",
    "payroll_entries",
    "contract_advantages",
    "batch_slips",
    "payslip_refunds",
    "advance_deductions",
    "with_inputs",
]
