"""Collections jobs (dunning, exposure, overdue statements) with reference SQL."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dunning as ops
from ..operators.core import company_currencies, dunning_levels
from ..session import checkpoint_root
from ..sources.runs import read_runs, write_run
from ..sources.sinks import table_dir
from ..sources.tables import Tables
from .common import AS_OF, OPEN_RECEIVABLES_SQL

def _levels(t: Tables) -> DataFrame:
    return dunning_levels(t.accounts)


RUN_DDL = "line_id bigint, partner_id bigint, company_id bigint, level_id bigint, level_delay int, followup_date date, moved boolean, debit decimal(18,2)"
CYCLE = (dt.date(2026, 1, 5), dt.date(2026, 1, 20), dt.date(2026, 2, 4))


def run_collections(spark: SparkSession, base_dir: str, root: str, as_of: dt.date) -> DataFrame:
    """One collection run under ``root``: each line's level and reminder date after it, and partners
    whose pending action is over, are written together. It starts from what runs of earlier days
    wrote; a run that is done is read, not repeated."""
    t, name = Tables(spark, base_dir), f"dunning-{as_of}"

    def tables() -> dict[str, DataFrame]:
        checkpoint_root(spark)
        earlier = read_runs(spark, root, "levels", RUN_DDL).filter(F.col("run") < name)
        run = ops.dunning_run(t.move_lines, t.accounts, _levels(t), as_of, earlier, also=["debit"])
        return {"levels": run, "cleared_actions": ops.dunning_cleared(t.move_lines, t.accounts, t.partners).select("partner_id")}

    write_run(spark, root, name, tables)
    return read_runs(spark, root, "levels", RUN_DDL).filter(F.col("run") == name).drop("run")


def dunning_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Escalate open overdue customer lines by one dunning level at the run date, and keep the
    levels for later runs."""
    return run_collections(spark, base_dir, table_dir(spark, "dunning", base_dir), AS_OF).drop("debit")


def collections_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three collection runs in a row, each from the levels that the last one wrote, with what each
    partner gets."""
    t, root, found = Tables(spark, base_dir), table_dir(spark, "collections_cycle", base_dir), []
    for day in CYCLE:
        run = run_collections(spark, base_dir, root, day)
        found.append(ops.partners_to_remind(run, _levels(t)).select(F.lit(day).alias("run_date"), "*"))
    return reduce(DataFrame.unionByName, found)


# Level rows of the default plan: ids 10c+1..10c+3 with delays 15, 30, 40 for companies 1-3.
_LEVELS_SQL = """
SELECT 10 * c + r AS level_id, c AS company_id, r AS level_rank, d AS delay,
       CASE WHEN r < 3 THEN 10 * c + r + 1 END AS next_level_id
FROM (VALUES (1), (2), (3)) cs(c), (VALUES (1, 15), (2, 30), (3, 40)) ls(r, d)
"""

DUNNING_RUN_SQL = f"""
WITH o AS ({OPEN_RECEIVABLES_SQL}), lv AS ({_LEVELS_SQL}),
c AS (
    SELECT o.id AS line_id, o.partner_id, o.company_id, o.followup_line_id, o.followup_date, o.due,
           CASE WHEN o.followup_line_id IS NULL
                THEN (SELECT level_id FROM lv WHERE lv.company_id = o.company_id AND level_rank = 1)
                ELSE (SELECT next_level_id FROM lv WHERE lv.level_id = o.followup_line_id) END AS nxt
    FROM o WHERE o.debit > 0 AND o.partner_id IS NOT NULL
),
m AS (
    SELECT c.*, coalesce(c.due <= DATE '2025-06-30' - n.delay * INTERVAL 1 DAY, false)
                AND c.followup_date IS DISTINCT FROM DATE '2025-06-30' AS moved
    FROM c LEFT JOIN lv n ON n.level_id = c.nxt
),
r AS (
    SELECT line_id, partner_id, company_id,
           CASE WHEN moved THEN nxt ELSE followup_line_id END AS level_id,
           CASE WHEN moved THEN DATE '2025-06-30' ELSE followup_date END AS followup_date, moved
    FROM m
)
SELECT r.line_id, r.partner_id, r.company_id, r.level_id, CAST(lv.delay AS INTEGER) AS level_delay, r.followup_date, r.moved
FROM r LEFT JOIN lv ON lv.level_id = r.level_id
"""


def _cycle_step(before: str, name: str, day: str) -> str:
    """Lines after a run on ``day``, from the levels in ``before``."""
    return f"""
{name} AS (
    SELECT b.line_id, b.partner_id, b.company_id, b.debit, b.due, m.moved, CASE WHEN m.moved THEN n.level_id ELSE b.lvl END AS lvl,
           CASE WHEN m.moved THEN DATE '{day}' ELSE b.fdate END AS fdate
    FROM {before} b LEFT JOIN lv cur ON cur.level_id = b.lvl
    LEFT JOIN lv n ON n.company_id = b.company_id AND n.level_rank = CASE WHEN b.lvl IS NULL THEN 1 ELSE cur.level_rank + 1 END,
    LATERAL (SELECT coalesce(b.due <= DATE '{day}' - n.delay * INTERVAL 1 DAY, false) AND b.fdate IS DISTINCT FROM DATE '{day}' AS moved) m
)"""


COLLECTIONS_CYCLE_SQL = f"""
WITH o AS ({OPEN_RECEIVABLES_SQL}), lv AS ({_LEVELS_SQL}),
r0 AS (SELECT id AS line_id, partner_id, company_id, debit, due, followup_line_id AS lvl, followup_date AS fdate
       FROM o WHERE debit > 0 AND partner_id IS NOT NULL),
{_cycle_step("r0", "r1", "2026-01-05")}, {_cycle_step("r1", "r2", "2026-01-20")}, {_cycle_step("r2", "r3", "2026-02-04")},
r AS (SELECT DATE '2026-01-05' AS run_date, * FROM r1 UNION ALL SELECT DATE '2026-01-20', * FROM r2 UNION ALL SELECT DATE '2026-02-04', * FROM r3),
g AS (SELECT r.run_date, r.company_id, r.partner_id, count(*) FILTER (WHERE moved) AS lines_moved, sum(debit) FILTER (WHERE moved) AS amount,
             arg_max(r.lvl, lv.delay) AS level_id, max(lv.level_rank) AS top
      FROM r LEFT JOIN lv ON lv.level_id = r.lvl GROUP BY 1, 2, 3)
SELECT run_date, company_id, partner_id, lines_moved, amount, level_id, top <= 2 AS send_email, top = 2 AS send_letter, top = 3 AS manual_action
FROM g WHERE lines_moved > 0
"""


def dunning_partner_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open line dates, last reminder, top level and balance per partner and company."""
    t = Tables(spark, base_dir)
    return ops.dunning_partner_stats(t.move_lines, t.accounts, _levels(t))


DUNNING_PARTNER_STATS_SQL = f"""
WITH o AS ({OPEN_RECEIVABLES_SQL}), lv AS ({_LEVELS_SQL})
SELECT o.partner_id, o.company_id, min(o.date) AS date_first, max(o.date) AS date_last,
       max(o.followup_date) AS last_reminder,
       arg_max(o.followup_line_id, lv.delay) AS top_level_id, sum(o.balance) AS balance
FROM o LEFT JOIN lv ON lv.level_id = o.followup_line_id
WHERE o.partner_id IS NOT NULL
GROUP BY o.partner_id, o.company_id
"""


def dunning_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open receivable figures by company, dunning level and reminder month."""
    t = Tables(spark, base_dir)
    return ops.dunning_analysis(t.move_lines, t.accounts)


DUNNING_ANALYSIS_SQL = f"""
WITH o AS ({OPEN_RECEIVABLES_SQL})
SELECT company_id, followup_line_id AS level_id, CAST(date_trunc('month', followup_date) AS DATE) AS reminder_month,
       count(*) AS line_count, sum(debit) AS debit, sum(credit) AS credit, sum(balance) AS balance
FROM o GROUP BY 1, 2, 3
"""


def partner_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount due, overdue and earliest due date per partner."""
    t = Tables(spark, base_dir)
    return ops.partner_exposure(t.move_lines, t.accounts, AS_OF)


PARTNER_EXPOSURE_SQL = f"""
WITH o AS ({OPEN_RECEIVABLES_SQL})
SELECT partner_id, sum(balance) AS amount_due,
       coalesce(sum(balance) FILTER (WHERE due <= DATE '2025-06-30'), 0) AS amount_overdue, min(due) AS earliest_due
FROM o WHERE partner_id IS NOT NULL GROUP BY partner_id
"""


def partners_by_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partners whose overdue amount exceeds 1,000."""
    t = Tables(spark, base_dir)
    return ops.partners_by_exposure(t.move_lines, t.accounts, t.partners, AS_OF, "amount_overdue", ">", 1000)


PARTNERS_BY_EXPOSURE_SQL = f"""
WITH o AS ({OPEN_RECEIVABLES_SQL}),
e AS (SELECT partner_id, sum(balance) FILTER (WHERE due <= DATE '2025-06-30') AS amount_overdue
      FROM o WHERE partner_id IS NOT NULL GROUP BY partner_id),
allp AS (SELECT id AS partner_id FROM partners UNION SELECT partner_id FROM e)
SELECT allp.partner_id, coalesce(e.amount_overdue, 0) AS amount_overdue
FROM allp LEFT JOIN e ON e.partner_id = allp.partner_id
WHERE coalesce(e.amount_overdue, 0) > 1000
"""


def partner_latest_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest dunning level and latest reminder date per partner."""
    t = Tables(spark, base_dir)
    return ops.partner_latest_level(t.move_lines, t.accounts, _levels(t))


PARTNER_LATEST_LEVEL_SQL = f"""
WITH o AS (
    SELECT DISTINCT ON (m.id) m.* FROM move_lines m JOIN accounts a ON a.id = m.account_id
    WHERE m.state <> 'cancel' AND m.display_type IS DISTINCT FROM 'line_section'
      AND a.account_type = 'asset_receivable' AND m.partner_id IS NOT NULL AND m.followup_line_id IS NOT NULL
), lv AS ({_LEVELS_SQL})
SELECT o.partner_id, arg_max(o.followup_line_id, CAST(lv.delay AS BIGINT) * 1000000000 + o.followup_line_id) AS level_id, max(o.followup_date) AS latest_reminder
FROM o LEFT JOIN lv ON lv.level_id = o.followup_line_id GROUP BY o.partner_id
"""


def overdue_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open customer lines due by the snapshot date per partner and currency."""
    t = Tables(spark, base_dir)
    return ops.overdue_statement(t.move_lines, t.accounts, company_currencies(t.accounts), AS_OF)


OVERDUE_STATEMENT_SQL = f"""
WITH o AS ({OPEN_RECEIVABLES_SQL}),
cc AS (SELECT * FROM (VALUES (1, 1), (2, 2), (3, 1)) v(company_id, ccy)),
r AS (
    SELECT o.partner_id,
           CASE WHEN o.currency_id IS NOT NULL AND o.currency_id <> cc.ccy THEN o.currency_id ELSE cc.ccy END AS currency,
           o.id AS line_id, o.date, o.date_maturity,
           CASE WHEN o.currency_id IS NOT NULL AND o.currency_id <> cc.ccy THEN o.amount_currency ELSE o.balance END AS amount,
           coalesce(o.date_maturity < DATE '2025-06-30', false) AS overdue
    FROM o LEFT JOIN cc ON cc.company_id = o.company_id
    WHERE o.partner_id IS NOT NULL AND (o.date_maturity IS NULL OR o.date_maturity <= DATE '2025-06-30')
)
SELECT r.*, sum(amount) OVER (PARTITION BY partner_id, currency) AS total FROM r
"""


def dunning_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each dunned partner's reminder goes."""
    t = Tables(spark, base_dir)
    return ops.dunning_recipients(ops.dunned_partners(t.move_lines, t.accounts, AS_OF), t.partners)


DUNNING_RECIPIENTS_SQL = f"""
WITH o AS ({OPEN_RECEIVABLES_SQL}),
d AS (SELECT DISTINCT partner_id FROM o WHERE partner_id IS NOT NULL AND debit > 0
      AND due <= DATE '2025-06-30' - INTERVAL 15 DAY),
ic AS (SELECT d.partner_id, p.id AS contact_id, p.email FROM d JOIN partners p
       ON p.parent_id = d.partner_id AND p.type = 'invoice' AND p.email IS NOT NULL),
rest AS (SELECT d.partner_id, p.email FROM d LEFT JOIN partners p ON p.id = d.partner_id
         WHERE d.partner_id NOT IN (SELECT partner_id FROM ic))
SELECT partner_id, contact_id, email, false AS missing FROM ic
UNION ALL
SELECT partner_id, CASE WHEN email IS NOT NULL THEN partner_id END, email, email IS NULL FROM rest
"""


def dunning_cleared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partners with a pending collection action but nothing left open."""
    t = Tables(spark, base_dir)
    return ops.dunning_cleared(t.move_lines, t.accounts, t.partners)


DUNNING_CLEARED_SQL = f"""
WITH o AS ({OPEN_RECEIVABLES_SQL})
SELECT id AS partner_id, payment_next_action, payment_next_action_date FROM partners
WHERE (payment_next_action IS NOT NULL OR payment_next_action_date IS NOT NULL)
  AND id NOT IN (SELECT partner_id FROM o WHERE balance <> 0 AND partner_id IS NOT NULL)
"""


def dunning_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels, next action and collector per partner from the top level reached in a run."""
    t = Tables(spark, base_dir)
    levels = _levels(t)
    run = ops.dunning_run(t.move_lines, t.accounts, levels, AS_OF)
    return ops.dunning_actions(run, levels, t.partners, AS_OF)


def dunning_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reminder letter text per partner and company."""
    t = Tables(spark, base_dir)
    levels = _levels(t)
    run = ops.dunning_run(t.move_lines, t.accounts, levels, AS_OF)
    names = t.accounts.select("company_id", F.concat(F.lit("Company "), "company_id").alias("company_name")).distinct()
    return ops.dunning_letters(run, levels, t.partners, names, AS_OF)
