"""Currency conversion at the latest rate on or before each row's date.

Rates are a small table (currency, base currency, date, rate: units of base per unit
of currency).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import money
from .core import join_small, ledger_lines

RATE = "decimal(24,10)"


def implied_rates(move_lines: DataFrame, company_currencies: DataFrame) -> DataFrame:
    """Rates observed in the ledger: for each day, foreign currency and company currency,
    the company-currency balance per unit of foreign amount over posted lines."""
    lines = ledger_lines(move_lines, ["company_id", "date", "currency_id", "amount_currency", "debit", "credit"])
    lines = lines.join(F.broadcast(company_currencies), "company_id")
    foreign = lines.filter(
        F.col("currency_id").isNotNull()
        & (F.col("currency_id") != F.col("company_currency_id"))
        & (F.col("amount_currency") != 0)
        & (F.col("balance") != 0)
    )
    per_day = foreign.groupBy(F.col("currency_id"), F.col("company_currency_id").alias("base_currency_id"), "date").agg(
        F.sum(F.abs("balance")).alias("_b"), F.sum(F.abs("amount_currency")).alias("_a")
    )
    return per_day.select("currency_id", "base_currency_id", "date", (F.col("_b") / F.col("_a")).cast(RATE).alias("rate"))


def latest_rates(rows: DataFrame, rates: DataFrame, currency: str, date: str, out: str) -> DataFrame:
    """Adds ``out``, the latest of ``rates`` (currency_id, date, rate) on or before each row's
    ``date``, with its date; NULL before the first.

    Each month of a currency has its own rates and the last one before it, which is carried over
    months without any. Rows find their month by equality, and their rate in that short list."""
    keyed = rows.withColumns({"_currency": F.col(currency), "_month": F.trunc(date, "month")})
    listed = rates.groupBy(F.col("currency_id").alias("_currency"), F.trunc("date", "month").alias("_month"))
    listed = listed.agg(F.sort_array(F.collect_list(F.struct("date", "rate"))).alias("_rates"))
    months = keyed.select("_currency", "_month").unionByName(listed.select("_currency", "_month")).distinct().join(listed, ["_currency", "_month"], "left")
    earlier = Window.partitionBy("_currency").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last(F.try_element_at("_rates", F.lit(-1)), ignorenulls=True).over(earlier)
    months = months.select("_currency", "_month", F.array_compact(F.concat(F.array(carried), F.coalesce("_rates", F.array()))).alias("_rates"))
    found = join_small(keyed, months, ["_currency", "_month"], "left")
    latest = F.try_element_at(F.filter("_rates", lambda r: r["date"] <= F.col(date)), F.lit(-1))
    return found.withColumn(out, latest).drop("_currency", "_month", "_rates")


def convert_currency(rows: DataFrame, rates: DataFrame, target_currency: int, amount: str, currency: str, date: str) -> DataFrame:
    """Adds ``converted`` (``amount`` in ``target_currency``), ``rate`` and ``rate_date``. A row
    already in the target currency keeps its amount; a rate quoted either way round is used;
    rows dated before the first rate get NULL, and the last rate stays valid."""
    direct = rates.filter(F.col("base_currency_id") == target_currency)
    inverse = rates.filter(F.col("currency_id") == target_currency).select(F.col("base_currency_id").alias("currency_id"), "date", "rate")
    joined = latest_rates(latest_rates(rows, direct, currency, date, "_direct"), inverse, currency, date, "_inverse")
    same, mul, div = F.col(currency) == F.lit(target_currency), F.col("_direct.rate"), F.col("_inverse.rate")
    value = F.when(same, F.col(amount)).when(mul.isNotNull(), F.col(amount) * mul).when(div.isNotNull(), F.col(amount) / div)
    rate = F.when(same, F.lit(1).cast(RATE)).when(mul.isNotNull(), mul).when(div.isNotNull(), (F.lit(1) / div).cast(RATE))
    rate_date = F.when(same, F.col(date)).otherwise(F.coalesce("_direct.date", "_inverse.date"))
    return joined.withColumns({"converted": money(F.round(value, 2)), "rate": rate, "rate_date": rate_date}).drop("_direct", "_inverse")


def closing_rates(currency_rates: DataFrame, as_of: dt.date, base_currency: int = 1) -> DataFrame:
    """The rate of each currency that holds at ``as_of``: the latest one by then, of two on one day the
    later correction. Rates are units for one unit of ``base_currency``, whose own rate is 1."""
    known = currency_rates.filter((F.col("date") <= F.lit(as_of)) & F.col("rate").isNotNull() & (F.col("currency_id") != base_currency))
    latest = known.groupBy("currency_id").agg(F.max_by("rate", F.struct("date", "id")).alias("rate"))
    base = currency_rates.sparkSession.range(base_currency, base_currency + 1).select(F.col("id").alias("currency_id"), F.lit(1).cast("decimal(9,4)").alias("rate"))
    return latest.unionByName(base)


def revalued_lines(lines: DataFrame, company_currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Open foreign-currency lines (``amount_currency``, ``balance``, ``residual``) at their closing rates:
    ``revalued``, the open part of the foreign amount in the company's currency, and the ``gain``.
    Both are NULL where a rate is missing.

    Quotients are rounded once, from whole cents, so no digits are lost on the way."""
    foreign = lines.filter("currency_id IS NOT NULL AND amount_currency IS NOT NULL").join(F.broadcast(company_currencies), "company_id")
    foreign = foreign.filter(F.col("currency_id") != F.col("company_currency_id"))
    own = rates.select(F.col("currency_id").alias("company_currency_id"), F.col("rate").alias("_own"))
    rated = join_small(join_small(foreign, rates.withColumnRenamed("rate", "_foreign"), "currency_id", "left"), own, "company_currency_id", "left")
    whole = lambda column, scale, digits: (F.col(column) * scale).cast(f"decimal({digits},0)")
    above = whole("amount_currency", 100, 15) * whole("residual", 100, 15) * whole("_own", 10_000, 7)
    below = whole("balance", 100, 15) * whole("_foreign", 10_000, 7)
    sizes = {"_above": F.abs(above), "_below": F.abs(below), "_sign": F.signum(above) * F.signum(below)}
    cents = F.expr("CAST((2 * _above + _below) div (2 * _below) AS DECIMAL(18, 0)) * CAST(_sign AS INT)")
    found = rated.withColumns(sizes).withColumn("revalued", money(cents / 100))
    return found.withColumn("gain", money(F.col("revalued") - F.col("residual"))).drop("_own", "_foreign", *sizes)


def revaluation_entries(revalued: DataFrame, result_accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """One balanced entry per company that brings its accounts to the closing rate, and its reversal on
    the next day. ``result_accounts`` (company_id, account_id) take the other side."""
    gains = revalued.groupBy("company_id", "account_id").agg(F.sum("gain").alias("amount"))
    result = revalued.groupBy("company_id").agg((-F.sum("gain")).alias("amount")).join(result_accounts, "company_id", "left")
    legs = gains.unionByName(result.select(*gains.columns)).filter("amount <> 0")
    days = F.array(F.struct(F.lit(as_of).alias("date"), F.lit(1).alias("_side")), F.struct(F.date_add(F.lit(as_of), 1).alias("date"), F.lit(-1).alias("_side")))
    amount = F.col("amount") * F.col("_side")
    return legs.select("*", F.inline(days)).select(
        "company_id", "date", "account_id", money(F.greatest(amount, F.lit(0))).alias("debit"), money(F.greatest(-amount, F.lit(0))).alias("credit")
    )
