"""Depreciation postings for each arriving run date, every board row posted once.

Beside the journal legs, each run writes how far every asset is posted. The next run starts from
that state, one row per asset, so it reads no posted rows however many there are. Legs and state
are written as one run, named after its date: a batch that is repeated after a stop finds its run
finished and posts nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import assets as asset_ops
from ..sources.runs import finished_runs, read_runs, write_run

LEGS_DDL = "asset_id bigint, sequence int, account_id bigint, date date, partner_id bigint, debit decimal(18,2), credit decimal(18,2)"
STATE_DDL = "asset_id bigint, posted_upto int"


def post_due_rows(board: DataFrame, run_date: dt.date, root: str) -> bool:
    """Post the board rows due by ``run_date`` that come after each asset's posted ones. A date on or
    before the last one adds nothing; rows of assets new since then are posted by the next. Returns
    whether the date was run."""
    spark, done = board.sparkSession, finished_runs(spark=board.sparkSession, root=root)
    if done and run_date.isoformat() <= done[-1]:
        return False
    state = read_runs(spark, root, "state", STATE_DDL, only=done[-1]) if done else spark.createDataFrame([], f"{STATE_DDL}, run string")
    state = state.select("asset_id", "posted_upto")
    due = board.filter(F.col("depreciation_date") <= F.lit(run_date)).join(state, "asset_id", "left")
    due = due.filter(F.col("sequence") > F.coalesce("posted_upto", F.lit(0))).drop("posted_upto")
    reached = state.unionByName(due.select("asset_id", F.col("sequence").alias("posted_upto"))).groupBy("asset_id").agg(F.max("posted_upto").alias("posted_upto"))
    return write_run(spark, root, run_date.isoformat(), lambda: {"legs": asset_ops.depreciation_entries(due, run_date), "state": reached})


def stream_due_postings(spark: SparkSession, run_dates: DataFrame, board: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """``run_dates`` is a stream with a ``run_date`` column; ``board`` the static board rows,
    kept in memory (spilling to disk) while the stream runs. Gives all legs posted under ``root``."""
    board = board.persist(StorageLevel.MEMORY_AND_DISK)

    def write(df: DataFrame, _epoch: int) -> None:
        latest = df.agg(F.max("run_date").alias("d")).first()["d"]
        if latest is not None:
            post_due_rows(board, latest, root)

    query = run_dates.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    board.unpersist()
    return read_runs(spark, root, "legs", LEGS_DDL).drop("run")
