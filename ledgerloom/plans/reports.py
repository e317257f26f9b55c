"""The standard reports of every company as files, for people who read them outside the warehouse."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ledger, statements
from ..session import checkpoint_root
from ..sources.sinks import export_report, table_dir
from ..sources.tables import Tables
from .common import AGEING_PERIOD_DAYS, AS_OF, PERIOD_FROM, PERIOD_TO
from .ledger import AGED_BALANCE_LABELS, AGED_BALANCE_SQL, TRIAL_BALANCE_SQL
from .statements import PROFIT_AND_LOSS_SQL

TRIAL_BALANCE_LABELS = [("Account", "code"), ("Name", "name"), ("Debit", "debit"), ("Credit", "credit"), ("Balance", "balance")]
PROFIT_AND_LOSS_LABELS = [("Node", "node"), ("Level", "level"), ("Balance", "balance")]


def _standard_reports(t: Tables) -> dict[str, tuple[DataFrame, list[tuple[str, str]], list[Column], Column]]:
    """Rows (with their company), labels, order and control amount of each report."""
    company = t.accounts.select(F.col("id").alias("account_id"), "company_id")
    trial = ledger.trial_balance(t.move_lines, t.accounts, PERIOD_FROM, PERIOD_TO).join(company, "account_id")
    profit = statements.profit_and_loss(t.spark, t.move_lines, t.accounts, PERIOD_FROM, PERIOD_TO)
    items = ledger.aged_items(t.move_lines, t.partial_reconciles, t.accounts, AS_OF, AGEING_PERIOD_DAYS)
    aged = ledger.aged_balance(items, t.partners, AGEING_PERIOD_DAYS).withColumn("partner_id", F.col("partner_id").cast("string"))
    last = F.col("row_type") == "total"
    return {
        "trial_balance": (trial, TRIAL_BALANCE_LABELS, [F.col("code"), F.col("account_id")], F.col("debit")),
        "profit_and_loss": (profit, PROFIT_AND_LOSS_LABELS, [F.col("level"), F.desc("node")], F.when(F.col("level") == 0, F.col("balance"))),
        "aged_balance": (aged, AGED_BALANCE_LABELS, [last, F.upper("partner_name"), F.col("partner_id")], F.when(last, F.col("total"))),
    }


def report_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial balance, profit and loss and aged balance of every company as CSV extracts, and what each
    holds. They lie in ``reports/pack/<company>/<report>`` beside the tables that jobs write; an empty
    report has a header only, and a rerun replaces them."""
    t, folder = Tables(spark, base_dir), table_dir(spark, "reports/pack", base_dir)
    checkpoint_root(spark)
    companies = t.accounts.select("company_id").distinct().checkpoint()
    none = F.lit(0).cast("decimal(18,2)")
    held = companies.limit(0).select("company_id", F.lit("").alias("report"), F.lit(0).cast("bigint").alias("n"), none.alias("amount"))
    for name, (rows, labels, order, control) in _standard_reports(t).items():
        rows = rows.checkpoint()
        for (company,) in companies.collect():  # a chart of accounts each, so there are few
            own = rows.filter(F.col("company_id").eqNullSafe(company))
            export_report(own, labels, order, os.path.join(folder, str(company), name))
        every = companies.select("company_id", F.lit(name).alias("report"), F.lit(0).cast("bigint").alias("n"), none.alias("amount"))
        held = held.unionByName(every).unionByName(rows.select("company_id", F.lit(name).alias("report"), F.lit(1).cast("bigint").alias("n"), control.alias("amount")))
    return held.groupBy("company_id", "report").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum("amount"), none).cast("decimal(18,2)").alias("control_total")
    )


REPORT_PACK_SQL = f"""
WITH r AS (
    SELECT a.company_id, 'trial_balance' AS report, t.debit AS amount FROM ({TRIAL_BALANCE_SQL}) t JOIN accounts a ON a.id = t.account_id
    UNION ALL SELECT company_id, 'profit_and_loss', CASE WHEN level = 0 THEN balance END FROM ({PROFIT_AND_LOSS_SQL})
    UNION ALL SELECT company_id, 'aged_balance', CASE WHEN row_type = 'total' THEN total END FROM ({AGED_BALANCE_SQL})
),
c AS (SELECT DISTINCT company_id, unnest(['trial_balance', 'profit_and_loss', 'aged_balance']) AS report FROM accounts)
SELECT c.company_id, c.report, count(r.report) AS row_count, coalesce(sum(r.amount), 0) AS control_total
FROM c LEFT JOIN r USING (company_id, report) GROUP BY ALL
"""
