"""Asset and deferred-revenue jobs with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import assets as ops
from ..session import checkpoint_root
from ..sources.sinks import month_column, read_stored, table_dir, upsert
from ..sources.tables import Tables
from .common import YEAR_END


def depreciation_linear_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remaining straight-line schedule of each running asset."""
    board = ops.linear_board(Tables(spark, base_dir).assets)
    return board.select(*ops.BOARD_COLUMNS)


def depreciation_degressive_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remaining declining-balance schedule of each running asset."""
    board = ops.degressive_board(Tables(spark, base_dir).assets)
    return board.select("asset_id", "sequence", "depreciation_date", "amount", "remaining_value")


def depreciation_prorata_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schedules of prorata assets with a day-fraction first row and an extra final row."""
    return ops.prorata_board(Tables(spark, base_dir).assets)


def asset_residual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residual value, posted row count and resulting state of each asset."""
    return ops.asset_residual(Tables(spark, base_dir).assets)


def asset_disposal(spark: SparkSession, base_dir: str) -> DataFrame:
    """One final row for each running asset's residual at year end."""
    return ops.asset_disposal(Tables(spark, base_dir).assets, YEAR_END)


def depreciation_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journal legs for every due straight-line board row up to year end. Rows that are not in the
    table ``posted_depreciation`` yet are posted there, each once."""
    checkpoint_root(spark)
    path, row = table_dir(spark, "posted_depreciation", base_dir), ["asset_id", "sequence"]
    legs = ops.depreciation_entries(ops.linear_board(Tables(spark, base_dir).assets), YEAR_END).checkpoint()
    posted = read_stored(spark, path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in legs.schema) + ", month string")
    upsert(legs.join(posted, row, "left_anti").withColumn("month", month_column("date")), path, row, ["month"])
    return legs


def depreciation_entries_grouped(spark: SparkSession, base_dir: str) -> DataFrame:
    """One two-leg entry per asset category for the due straight-line rows at year end."""
    return ops.depreciation_entries_grouped(ops.linear_board(Tables(spark, base_dir).assets), YEAR_END)


def asset_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross value, posted and unposted depreciation per asset category."""
    return ops.asset_analysis(Tables(spark, base_dir).assets)


_POSTED = """
    len(posted_lines) AS p,
    value - salvage_value - coalesce(list_sum([x.amount for x in posted_lines]), 0) AS r0,
    list_max([x.depreciation_date for x in posted_lines]) AS last_d
"""

_FIRST_DATE = """
    CASE WHEN p > 0 THEN CAST(last_d + to_months(method_period) AS DATE)
         WHEN first_depreciation_mode = 'manual' THEN first_depreciation_manual_date
         WHEN method_period = 12 THEN make_date(year(date), 12, 31)
         ELSE last_day(date) END AS d1
"""

_BOARD_DATE = """
    CASE WHEN first_depreciation_mode = 'last_day_period' AND method_period <> 12
         THEN last_day(CAST(d1 + to_months((k - 1) * method_period) AS DATE)) ELSE rec.d END
"""


def _cents_div(num_cents: str, den: str) -> str:
    """Integer division rounding half away from zero, back to money (DuckDB)."""
    return f"CAST(sign({num_cents}) * ((2 * abs({num_cents}) + {den}) // (2 * {den})) AS DECIMAL(38, 0)) / 100"


DEPRECIATION_LINEAR_BOARD_SQL = f"""
WITH RECURSIVE a AS (
    SELECT *, {_POSTED} FROM assets
    WHERE active AND state = 'open' AND method = 'linear' AND NOT prorata AND method_time = 'number' AND method_number > 0
),
b AS (
    SELECT *, method_number - p AS n, {_FIRST_DATE},
           {_cents_div("CAST(r0 * 100 AS BIGINT)", "(method_number - p)")} AS step
    FROM a WHERE method_number - p > 0
),
rec(id, k, d) AS (
    SELECT id, 1, d1 FROM b
    UNION ALL
    SELECT rec.id, rec.k + 1, CAST(rec.d + to_months(b.method_period) AS DATE)
    FROM rec JOIN b ON b.id = rec.id WHERE rec.k < b.n
)
SELECT b.id AS asset_id, CAST(b.p + rec.k AS INTEGER) AS sequence, {_BOARD_DATE} AS depreciation_date,
       CAST(CASE WHEN rec.k = b.n THEN b.r0 - b.step * (b.n - 1) ELSE b.step END AS DECIMAL(18, 2)) AS amount,
       CAST(b.r0 - CASE WHEN rec.k = b.n THEN b.r0 ELSE b.step * rec.k END AS DECIMAL(18, 2)) AS remaining_value,
       CAST(b.value - b.salvage_value - (b.r0 - CASE WHEN rec.k = b.n THEN b.r0 ELSE b.step * rec.k END) AS DECIMAL(18, 2))
           AS depreciated_value
FROM rec JOIN b ON b.id = rec.id
"""

DEPRECIATION_DEGRESSIVE_BOARD_SQL = f"""
WITH RECURSIVE a AS (
    SELECT *, {_POSTED} FROM assets
    WHERE active AND state = 'open' AND method = 'degressive' AND NOT prorata AND method_time = 'number' AND method_number > 0
),
b AS (SELECT *, method_number - p AS n, {_FIRST_DATE} FROM a WHERE method_number - p > 0),
rec(id, k, d, amt, rem) AS (
    SELECT id, 1, d1,
           CASE WHEN n = 1 THEN r0 ELSE {_cents_div("CAST(r0 * 100 AS BIGINT) * CAST(method_progress_factor * 10000 AS BIGINT)", "10000")} END,
           r0 - CASE WHEN n = 1 THEN r0 ELSE {_cents_div("CAST(r0 * 100 AS BIGINT) * CAST(method_progress_factor * 10000 AS BIGINT)", "10000")} END
    FROM b
    UNION ALL
    SELECT rec.id, rec.k + 1, CAST(rec.d + to_months(b.method_period) AS DATE),
           CASE WHEN rec.k + 1 = b.n THEN rec.rem
                ELSE {_cents_div("CAST(rec.rem * 100 AS BIGINT) * CAST(b.method_progress_factor * 10000 AS BIGINT)", "10000")} END,
           rec.rem - CASE WHEN rec.k + 1 = b.n THEN rec.rem
                ELSE {_cents_div("CAST(rec.rem * 100 AS BIGINT) * CAST(b.method_progress_factor * 10000 AS BIGINT)", "10000")} END
    FROM rec JOIN b ON b.id = rec.id WHERE rec.k < b.n
)
SELECT b.id AS asset_id, CAST(b.p + rec.k AS INTEGER) AS sequence, {_BOARD_DATE} AS depreciation_date,
       CAST(rec.amt AS DECIMAL(18, 2)) AS amount, CAST(rec.rem AS DECIMAL(18, 2)) AS remaining_value
FROM rec JOIN b ON b.id = rec.id
"""

ASSET_RESIDUAL_SQL = f"""
WITH a AS (SELECT *, {_POSTED} FROM assets)
SELECT id AS asset_id, CAST(r0 AS DECIMAL(18, 2)) AS residual, CAST(p AS INTEGER) AS posted_count,
       CASE WHEN r0 = 0 AND state = 'open' THEN 'close' ELSE state END AS new_state
FROM a
"""

ASSET_DISPOSAL_SQL = f"""
WITH a AS (SELECT *, {_POSTED} FROM assets WHERE state = 'open' AND active)
SELECT id AS asset_id, CAST(p + 1 AS INTEGER) AS sequence, DATE '2025-12-31' AS depreciation_date,
       CAST(r0 AS DECIMAL(18, 2)) AS amount, CAST(0 AS DECIMAL(18, 2)) AS remaining_value
FROM a WHERE r0 <> 0
"""

DEPRECIATION_ENTRIES_SQL = f"""
WITH bd AS ({DEPRECIATION_LINEAR_BOARD_SQL}),
d AS (SELECT bd.*, a.expense_account_id, a.depreciation_account_id, a.partner_id
      FROM bd JOIN assets a ON a.id = bd.asset_id WHERE bd.depreciation_date <= DATE '2025-12-31')
SELECT asset_id, sequence, expense_account_id AS account_id, depreciation_date AS date, partner_id,
       CASE WHEN amount > 0 THEN amount ELSE 0 END AS debit, CASE WHEN amount > 0 THEN 0 ELSE -amount END AS credit
FROM d
UNION ALL
SELECT asset_id, sequence, depreciation_account_id, depreciation_date, partner_id,
       CASE WHEN amount > 0 THEN 0 ELSE -amount END, CASE WHEN amount > 0 THEN amount ELSE 0 END
FROM d
"""

DEPRECIATION_ENTRIES_GROUPED_SQL = f"""
WITH bd AS ({DEPRECIATION_LINEAR_BOARD_SQL}),
g AS (SELECT a.category_id, sum(bd.amount) AS s, min(a.expense_account_id) AS e, min(a.depreciation_account_id) AS dep
      FROM bd JOIN assets a ON a.id = bd.asset_id WHERE bd.depreciation_date <= DATE '2025-12-31' GROUP BY a.category_id)
SELECT category_id, e AS account_id, DATE '2025-12-31' AS date, CASE WHEN s > 0 THEN s ELSE 0 END AS debit,
       CASE WHEN s > 0 THEN 0 ELSE -s END AS credit FROM g WHERE s <> 0
UNION ALL
SELECT category_id, dep, DATE '2025-12-31', CASE WHEN s > 0 THEN 0 ELSE -s END, CASE WHEN s > 0 THEN s ELSE 0 END
FROM g WHERE s <> 0
"""

ASSET_ANALYSIS_SQL = f"""
WITH a AS (SELECT *, {_POSTED} FROM assets WHERE active)
SELECT category_id, min(category_name) AS category_name, count(*) AS asset_count, sum(value) AS gross_value,
       sum(value - salvage_value - r0) AS posted_amount, CAST(sum(p) AS BIGINT) AS posted_count,
       sum(r0) AS unposted_amount, CAST(sum(greatest(method_number - p, 0)) AS BIGINT) AS unposted_count
FROM a GROUP BY category_id
"""
