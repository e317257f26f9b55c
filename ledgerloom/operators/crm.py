"""Sales pipeline revenue and stage-change activities.

Invoices are summed per order before they meet the opportunities, and order totals are
kept once per order even when an opportunity carries several tags.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import money, money_sum

INVOICING_STAGES = ("Need to Invoice", "Awaiting Payment")


def opportunity_revenue(leads: DataFrame, orders: DataFrame, invoice_links: DataFrame, stages=INVOICING_STAGES) -> DataFrame:
    """One row per (active opportunity in ``stages``, tag, sales order): quoted = order total,
    ordered = total of confirmed orders, invoiced = posted invoices minus refunds, each
    invoice counted once per order."""
    opp = leads.filter((F.col("type") == "opportunity") & F.col("active") & F.col("stage").isin(list(stages)))
    invoices = invoice_links.filter(F.col("state") == "posted").select("order_id", "move_id", "move_type", "amount_total").distinct()
    signed = F.when(F.col("move_type") == "out_refund", -F.col("amount_total")).otherwise(F.col("amount_total"))
    invoiced = invoices.groupBy("order_id").agg(money_sum(signed).alias("invoiced"))
    o = orders.select(F.col("id").alias("order_id"), F.col("opportunity_id").alias("lead_id"), "state", "amount_total")
    rows = (
        opp.select(F.col("id").alias("lead_id"), "stage", "user_id", "partner_id", "company_id", F.explode_outer("tag_ids").alias("tag_id"))
        .join(o, "lead_id", "left")
        .join(invoiced, "order_id", "left")
    )
    return rows.select(
        "lead_id", "tag_id", "order_id", "stage", "user_id", "partner_id", "company_id",
        money(F.coalesce("amount_total", F.lit(0))).alias("quoted"),
        money(F.when(F.col("state").isin("sale", "done"), F.col("amount_total")).otherwise(F.lit(0))).alias("ordered"),
        money(F.coalesce("invoiced", F.lit(0))).alias("invoiced"),
    )


PIVOT_DIMENSIONS = ("tag_id", "stage", "user_id", "partner_id", "company_id")


def opportunity_revenue_pivot(revenue: DataFrame) -> DataFrame:
    """The three amounts by each dimension on its own (tag, stage, salesperson, customer,
    company). Per tag an order counts under each of its tags; for the other dimensions each
    order counts once. Every row emits its (dimension, value) pairs, so one aggregation
    covers all dimensions."""
    amounts = ["quoted", "ordered", "invoiced"]
    by_tag = revenue.select(F.lit("tag_id").alias("dimension"), F.col("tag_id").cast("string").alias("value"), *amounts)
    per_order = revenue.dropDuplicates(["lead_id", "order_id"])
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in PIVOT_DIMENSIONS if d != "tag_id"])
    by_other = per_order.select(F.inline(pairs), *amounts)
    return (
        by_tag.unionByName(by_other)
        .groupBy("dimension", "value")
        .agg(*[money_sum(a).alias(a) for a in amounts])
        .select("dimension", "value", *amounts)
    )


def stage_activities(changes: DataFrame, triggers: DataFrame, members: DataFrame) -> DataFrame:
    """A task per (stage change, mapped activity, active group member), due on the change day.
    ``triggers`` (entity, stage, summary[, group_id]) is configuration and broadcast; the group
    comes from the trigger when it names one, else from the change (the record's team)."""
    t = F.broadcast(triggers)
    m = members.filter(F.col("active")).select("group_id", "user_id")
    if "group_id" in triggers.columns and "group_id" in changes.columns:
        changes = changes.drop("group_id")
    return (
        changes.join(t, ["entity", "stage"])
        .join(m, "group_id")
        .select(
            "change_id", "entity", "record_id", "stage", "summary", "user_id",
            F.to_date("ts").alias("date_deadline"),
        )
    )


def monthly_tasks(members: DataFrame, notes: Sequence[str], instant: dt.datetime, day: int = 20) -> DataFrame:
    """A task per note for active members whose local day of month at ``instant`` is ``day``;
    the short note list is attached to each due member row."""
    local = F.from_utc_timestamp(F.lit(instant), F.coalesce(F.col("tz"), F.lit("UTC")))
    due = members.filter(F.col("active") & (F.dayofmonth(local) == day))
    return due.select("user_id", F.explode(F.array(*[F.lit(n) for n in notes])).alias("note"), F.to_date(local).alias("date_deadline"))
