"""Collections: dunning runs, partner exposure, overdue statements, reminders.

An open receivable is a line on a receivable account with no full reconciliation,
not of a cancelled entry. These operators use its full ``debit - credit``.
Dunning levels are a small configuration table (see ``core.dunning_levels``) and
are broadcast; everything else is grouped or joined by partner or line id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import money, money_sum
from ..sources.runs import with_changes
from .core import RECEIVABLE, accounts_of_types, on_accounts, open_receivables, not_section


def dunning_run(
    move_lines: DataFrame, accounts: DataFrame, levels: DataFrame, as_of: dt.date, earlier: DataFrame | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Escalate each open, overdue customer debit line by at most one level at ``as_of``, unless it
    was handled that day. ``earlier`` runs have moved lines on from the levels that the ledger
    gives; ``also`` names more ledger columns to return."""
    lines = open_receivables(
        move_lines, accounts, ["partner_id", "company_id", "followup_line_id", "followup_date", *also]
    ).filter((F.col("debit") > 0) & F.col("partner_id").isNotNull())
    if earlier is not None:
        moves = earlier.filter("moved").select(F.col("line_id").alias("id"), F.col("level_id").alias("followup_line_id"), "followup_date")
        lines = with_changes(lines, moves, "id", ["followup_line_id", "followup_date"], "followup_date")
    lv = F.broadcast(levels)
    current = lv.select(F.col("level_id").alias("followup_line_id"), F.col("next_level_id").alias("_next_known"))
    first = lv.filter(F.col("level_rank") == 1).select("company_id", F.col("level_id").alias("_first"))
    nxt = lv.select(F.col("level_id").alias("_next_id"), F.col("delay").alias("_next_delay"))
    delays = lv.select(F.col("level_id").alias("level_id"), F.col("delay").alias("level_delay"))
    staged = (
        lines.join(current, "followup_line_id", "left")
        .join(first, "company_id", "left")
        .withColumn("_next_id", F.when(F.col("followup_line_id").isNull(), F.col("_first")).otherwise(F.col("_next_known")))
        .join(nxt, "_next_id", "left")
    )
    moved = F.coalesce(F.col("due") <= F.date_sub(F.lit(as_of), F.col("_next_delay")), F.lit(False)) & ~F.col("followup_date").eqNullSafe(F.lit(as_of))
    out = staged.select(
        F.col("id").alias("line_id"),
        "partner_id",
        "company_id",
        F.when(moved, F.col("_next_id")).otherwise(F.col("followup_line_id")).alias("level_id"),
        F.when(moved, F.lit(as_of)).otherwise(F.col("followup_date")).alias("followup_date"),
        moved.alias("moved"),
        *also,
    )
    return out.join(delays, "level_id", "left").select(
        "line_id", "partner_id", "company_id", "level_id", F.col("level_delay").cast("int"), "followup_date", "moved", *also
    )


def partners_to_remind(run: DataFrame, levels: DataFrame) -> DataFrame:
    """Per company and partner with a line moved in the run: the number of such lines and their
    debit, the level with the longest delay among all the partner's lines, and its channels."""
    moved = F.when(F.col("moved"), F.col("debit"))
    top = run.groupBy("company_id", "partner_id").agg(
        F.count_if("moved").alias("lines_moved"), money_sum(moved).alias("amount"), F.max_by("level_id", "level_delay").alias("level_id")
    )
    channels = level_actions(levels).select("level_id", "send_email", "send_letter", "manual_action")
    return top.filter("lines_moved > 0").join(F.broadcast(channels), "level_id", "left").select(
        "company_id", "partner_id", "lines_moved", "amount", "level_id", "send_email", "send_letter", "manual_action"
    )


def apply_dunning_run(move_lines: DataFrame, run: DataFrame) -> DataFrame:
    """The ledger lines with the run's level and reminder date written back by line id."""
    upd = run.filter("moved").select(
        F.col("line_id").alias("id"), F.col("level_id").alias("_lvl"), F.col("followup_date").alias("_fdate")
    )
    return (
        move_lines.join(upd, "id", "left")
        .withColumn("followup_line_id", F.coalesce("_lvl", "followup_line_id"))
        .withColumn("followup_date", F.coalesce("_fdate", "followup_date"))
        .drop("_lvl", "_fdate")
        .select(*move_lines.columns)
    )


def dunning_partner_stats(move_lines: DataFrame, accounts: DataFrame, levels: DataFrame) -> DataFrame:
    """Per partner and company: first and last open line dates, last reminder, the level with
    the largest delay, and the open balance."""
    lines = open_receivables(
        move_lines, accounts, ["partner_id", "company_id", "followup_line_id", "followup_date"]
    ).filter(F.col("partner_id").isNotNull())
    delays = F.broadcast(levels.select(F.col("level_id").alias("followup_line_id"), "delay"))
    return (
        lines.join(delays, "followup_line_id", "left")
        .groupBy("partner_id", "company_id")
        .agg(
            F.min("date").alias("date_first"),
            F.max("date").alias("date_last"),
            F.max("followup_date").alias("last_reminder"),
            F.max_by("followup_line_id", F.struct("delay", "followup_line_id")).alias("top_level_id"),
            money_sum("balance").alias("balance"),
        )
    )


def dunning_analysis(move_lines: DataFrame, accounts: DataFrame, by: tuple[str, ...] = ("company_id", "level_id", "reminder_month")) -> DataFrame:
    """Open receivable debit, credit and balance grouped by ``by``: any of company_id,
    level_id, reminder_month (first day of the reminder's month) and partner_id."""
    lines = open_receivables(move_lines, accounts, ["company_id", "partner_id", "followup_line_id", "followup_date"]).select(
        "*", F.col("followup_line_id").alias("level_id"), F.trunc("followup_date", "month").alias("reminder_month")
    )
    return lines.groupBy(*by).agg(
        F.count("*").alias("line_count"),
        money_sum("debit").alias("debit"),
        money_sum("credit").alias("credit"),
        money_sum("balance").alias("balance"),
    )


def partner_exposure(move_lines: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Amount due, amount overdue at ``as_of`` and earliest due date per partner."""
    lines = open_receivables(move_lines, accounts, ["partner_id"]).filter(F.col("partner_id").isNotNull())
    return lines.groupBy("partner_id").agg(
        money_sum("balance").alias("amount_due"),
        money_sum(F.when(F.col("due") <= F.lit(as_of), F.col("balance"))).alias("amount_overdue"),
        F.min("due").alias("earliest_due"),
    )


COMPARISONS = {
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def partners_by_exposure(
    move_lines: DataFrame, accounts: DataFrame, partners: DataFrame, as_of: dt.date, field: str = "amount_overdue", op: str = ">", value=1000
) -> DataFrame:
    """Partners whose exposure figure passes a comparison; partners without lines count as 0."""
    exposure = partner_exposure(move_lines, accounts, as_of).select("partner_id", field)
    everyone = partners.select(F.col("id").alias("partner_id")).unionByName(exposure.select("partner_id")).distinct()
    figure = F.coalesce(F.col(field), F.lit(0)).cast("decimal(18,2)")
    return (
        everyone.join(exposure, "partner_id", "left")
        .select("partner_id", figure.alias(field))
        .filter(COMPARISONS[op](F.col(field), F.lit(value).cast("decimal(18,2)")))
    )


def partner_latest_level(move_lines: DataFrame, accounts: DataFrame, levels: DataFrame) -> DataFrame:
    """Highest level (by delay) and latest reminder per partner, reconciled lines included."""
    receivable = accounts_of_types(accounts, [RECEIVABLE])
    lines = move_lines.filter(
        not_section() & (F.col("state") != "cancel") & F.col("partner_id").isNotNull() & F.col("followup_line_id").isNotNull()
    ).select("id", "account_id", "partner_id", "followup_line_id", "followup_date")
    lines = on_accounts(lines, receivable).dropDuplicates(["id"])
    delays = F.broadcast(levels.select(F.col("level_id").alias("followup_line_id"), "delay"))
    return (
        lines.join(delays, "followup_line_id", "left")
        .groupBy("partner_id")
        .agg(
            F.max_by("followup_line_id", F.struct("delay", "followup_line_id")).alias("level_id"),
            F.max("followup_date").alias("latest_reminder"),
        )
    )


def overdue_statement(move_lines: DataFrame, accounts: DataFrame, company_currencies: DataFrame, as_of: dt.date) -> DataFrame:
    """Open customer lines due by ``as_of`` per partner and currency, with per-currency totals.
    Totals are aggregated and joined back, so a hot partner is combined map-side."""
    lines = open_receivables(
        move_lines, accounts, ["partner_id", "company_id", "currency_id", "amount_currency"]
    ).filter(F.col("partner_id").isNotNull() & (F.col("date_maturity").isNull() | (F.col("date_maturity") <= F.lit(as_of))))
    cur = lines.join(F.broadcast(company_currencies), "company_id", "left")
    foreign = F.col("currency_id").isNotNull() & (F.col("currency_id") != F.coalesce(F.col("company_currency_id"), F.lit(-1)))
    rows = cur.select(
        "partner_id",
        F.when(foreign, F.col("currency_id")).otherwise(F.col("company_currency_id")).alias("currency"),
        F.col("id").alias("line_id"),
        "date",
        "date_maturity",
        money(F.when(foreign, F.col("amount_currency")).otherwise(F.col("balance"))).alias("amount"),
        F.coalesce(F.col("date_maturity") < F.lit(as_of), F.lit(False)).alias("overdue"),
    )
    totals = rows.groupBy("partner_id", "currency").agg(money(F.sum("amount")).alias("total"))
    return rows.join(totals, ["partner_id", "currency"], "left").select(
        "partner_id", "currency", "line_id", "date", "date_maturity", "amount", "overdue", "total"
    )


def dunned_partners(move_lines: DataFrame, accounts: DataFrame, as_of: dt.date, min_delay: int = 15) -> DataFrame:
    """Partners with an open debit line at least ``min_delay`` days past due."""
    lines = open_receivables(move_lines, accounts, ["partner_id"])
    return (
        lines.filter(
            F.col("partner_id").isNotNull() & (F.col("debit") > 0) & (F.col("due") <= F.date_sub(F.lit(as_of), min_delay))
        )
        .select("partner_id")
        .distinct()
    )


def dunning_recipients(dunned: DataFrame, partners: DataFrame) -> DataFrame:
    """Invoice contacts with an email; else the partner's own email; else a missing-address row."""
    contacts = partners.filter((F.col("type") == "invoice") & F.col("email").isNotNull() & F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("partner_id"), F.col("id").alias("contact_id"), "email"
    )
    via_contacts = contacts.join(dunned, "partner_id", "left_semi")
    rest = dunned.join(via_contacts.select("partner_id").distinct(), "partner_id", "left_anti")
    own = partners.select(F.col("id").alias("partner_id"), F.col("email").alias("_own"))
    fallback = rest.join(own, "partner_id", "left").select(
        "partner_id",
        F.when(F.col("_own").isNotNull(), F.col("partner_id")).alias("contact_id"),
        F.col("_own").alias("email"),
    )
    return (
        via_contacts.unionByName(fallback)
        .withColumn("missing", F.col("email").isNull())
        .select("partner_id", "contact_id", "email", "missing")
    )


def dunning_cleared(move_lines: DataFrame, accounts: DataFrame, partners: DataFrame) -> DataFrame:
    """Partners with a pending action but no open receivable line with a non-zero balance."""
    still_open = open_receivables(move_lines, accounts, ["partner_id"]).filter(
        (F.col("balance") != 0) & F.col("partner_id").isNotNull()
    ).select("partner_id")
    pending = partners.filter(
        F.col("payment_next_action").isNotNull() | F.col("payment_next_action_date").isNotNull()
    ).select(F.col("id").alias("partner_id"), "payment_next_action", "payment_next_action_date")
    return pending.join(still_open, "partner_id", "left_anti")


def level_actions(levels: DataFrame) -> DataFrame:
    """What each level asks for. By default the first level e-mails, the second also sends a
    letter, and the top level calls for a manual action by the partner's collector."""
    return levels.select(
        "level_id",
        "delay",
        "level_rank",
        (F.col("level_rank") <= 2).alias("send_email"),
        (F.col("level_rank") == 2).alias("send_letter"),
        (F.col("next_level_id").isNull()).alias("manual_action"),
        F.when(F.col("next_level_id").isNull(), F.lit("Call the customer about the overdue balance")).alias("manual_action_note"),
    )


def dunning_actions(run: DataFrame, levels: DataFrame, partners: DataFrame, as_of: dt.date) -> DataFrame:
    """Per partner with a line escalated in the run: channels of the top level reached, the
    collector, and the next action. A manual action appends its note to the partner's pending action, keeping an
    existing date and collector."""
    acts = F.broadcast(level_actions(levels))
    top = (
        run.join(run.filter("moved").select("partner_id").distinct(), "partner_id", "left_semi")
        .filter(F.col("level_id").isNotNull())
        .join(acts, "level_id")
        .groupBy("partner_id")
        .agg(F.max_by(F.struct("level_id", "send_email", "send_letter", "manual_action", "manual_action_note"), F.struct("delay", "level_id")).alias("t"))
        .select("partner_id", "t.*")
    )
    p = partners.select(
        F.col("id").alias("partner_id"), "payment_responsible_id", "payment_next_action", "payment_next_action_date"
    )
    out = top.join(p, "partner_id", "left")
    manual = F.col("manual_action")
    actions = out.select(
        "partner_id",
        "level_id",
        "send_email",
        "send_letter",
        "manual_action",
        F.when(manual, F.concat_ws("\n", F.col("payment_next_action"), F.col("manual_action_note"))).otherwise(
            F.col("payment_next_action")
        ).alias("next_action"),
        F.when(manual, F.coalesce(F.col("payment_next_action_date"), F.lit(as_of))).otherwise(
            F.col("payment_next_action_date")
        ).alias("next_action_date"),
        F.col("payment_responsible_id").alias("responsible_id"),
    )
    per_owner = actions.groupBy("responsible_id").agg(F.count("*").alias("owner_partner_count"))
    return actions.join(per_owner, actions["responsible_id"].eqNullSafe(per_owner["responsible_id"]), "left").select(
        actions["*"], "owner_partner_count"
    )


def dunning_action_counts(actions: DataFrame) -> DataFrame:
    """Run summary: partners per channel and per collector."""
    return actions.groupBy("responsible_id").agg(
        F.count_if("send_email").alias("emails"),
        F.count_if("send_letter").alias("letters"),
        F.count_if("manual_action").alias("manual_actions"),
        F.count("*").alias("partners"),
    )


# Reminder texts by level rank; placeholders are filled per partner.
LEVEL_TEXTS = {
    1: (
        "Dear {partner_name},\n\nOur records show that some payments on your account are still due as of {date}. "
        "If the amount has already been paid, please disregard this notice.\n\nBest regards,\n{company_name}"
    ),
    2: (
        "Dear {partner_name},\n\nDespite our reminder, your account is still overdue as of {date}. "
        "Please settle the amounts below within eight days.\n\nBest regards,\n{company_name}"
    ),
    3: (
        "Dear {partner_name},\n\nYour account remains overdue as of {date} after two reminders. "
        "Without payment we will have to take further action.\n\nBest regards,\n{company_name}"
    ),
}


def dunning_letters(
    run: DataFrame, levels: DataFrame, partners: DataFrame, company_names: DataFrame, as_of: dt.date, texts: dict[int, str] | None = None
) -> DataFrame:
    """Letter per partner and company with a line escalated in the run: the text of the greatest positive-delay level reached
    that has a text, else the plan's first text; partner, date and company filled in."""
    by_rank = texts or LEVEL_TEXTS
    rank_text = F.create_map(*[x for k, v in by_rank.items() for x in (F.lit(k), F.lit(v))])
    first_text = by_rank[min(by_rank)]
    with_text = levels.select("level_id", "delay", rank_text[F.col("level_rank")].alias("text"))
    reached = (
        run.join(run.filter("moved").select("partner_id", "company_id").distinct(), ["partner_id", "company_id"], "left_semi")
        .filter(F.col("level_id").isNotNull())
        .join(F.broadcast(with_text), "level_id")
        .groupBy("partner_id", "company_id")
        .agg(
            F.max_by("text", F.when((F.col("delay") > 0) & F.col("text").isNotNull(), F.struct("delay", "level_id"))).alias("text"),
            F.max_by("level_id", F.struct("delay", "level_id")).alias("level_id"),
        )
        .withColumn("text", F.coalesce("text", F.lit(first_text)))
    )
    names = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"))
    filled = reached.join(names, "partner_id", "left").join(F.broadcast(company_names), "company_id", "left")
    text = F.replace(
        F.replace(F.replace("text", F.lit("{partner_name}"), F.coalesce("partner_name", F.lit(""))), F.lit("{date}"), F.lit(as_of.isoformat())),
        F.lit("{company_name}"),
        F.coalesce("company_name", F.lit("")),
    )
    return filled.select("partner_id", "company_id", "level_id", text.alias("letter"))

