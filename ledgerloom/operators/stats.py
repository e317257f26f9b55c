"""Approximate statistics with mergeable sketches: distinct partners and payment delays.

Both aggregate map-side into fixed-size sketches, so a partner or month holding a
third of all rows costs no more shuffle than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .core import RECEIVABLE, accounts_of_types, distinct_settlements, ledger_lines, not_section, on_accounts

# log2 of the HLL sketch size: 2^14 registers, about 0.8 % standard error; small sets
# are kept as exact lists of hashed values.
HLL_LG_K = 14
# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10000


def active_partner_sketches(move_lines: DataFrame) -> DataFrame:
    """Per (company, month) with posted lines: a HyperLogLog sketch of their distinct partners
    (NULL partners are ignored). A sketch does not change when a row is repeated, so the
    repeated-row removal and its shuffle are skipped. Sketches merge with
    ``hll_union_agg`` into quarters, years or company totals."""
    lines = move_lines.filter(not_section() & (F.col("state") == "posted")).select("company_id", "date", "partner_id")
    return lines.groupBy("company_id", F.trunc("date", "month").alias("month")).agg(
        F.hll_sketch_agg("partner_id", HLL_LG_K).alias("partners_sketch")
    )


def approx_active_partners(move_lines: DataFrame) -> DataFrame:
    """Estimated distinct partners with posted lines per company and month."""
    return active_partner_sketches(move_lines).select(
        "company_id", "month", F.hll_sketch_estimate("partners_sketch").cast("double").alias("partners_estimate")
    )


def payment_delays(move_lines: DataFrame, partial_reconciles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Days from a customer invoice's receivable line to each settlement of it."""
    receivable = accounts_of_types(accounts, [RECEIVABLE])
    inv = on_accounts(
        ledger_lines(move_lines, ["account_id", "company_id", "date"], where=F.col("move_type") == "out_invoice"), receivable
    ).select(F.col("id").alias("debit_move_id"), "company_id", "date")
    s = distinct_settlements(partial_reconciles, ["debit_move_id", "max_date"])
    return s.join(inv, "debit_move_id").select("company_id", "date", F.datediff("max_date", "date").alias("delay"))


def payment_delay_quantiles(move_lines: DataFrame, partial_reconciles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of payment delays per company and invoice month."""
    d = payment_delays(move_lines, partial_reconciles, accounts)
    q = F.percentile_approx("delay", [0.5, 0.9], QUANTILE_ACCURACY)
    return d.groupBy("company_id", F.trunc("date", "month").alias("month")).agg(q.alias("q")).select(
        "company_id", "month", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )
