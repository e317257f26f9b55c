"""Stage-change activities as changes arrive (Structured Streaming).

Triggers and group members are static tables joined to the stream; tasks are upserted by
(change, activity, user), so a redelivered change replaces its own tasks however late it
comes, and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import crm
from ..sources.sinks import month_column, read_stored, upsert


def stream_stage_activities(
    spark: SparkSession, changes: DataFrame, triggers: DataFrame, members: DataFrame, out_path: str, checkpoint: str
) -> DataFrame:
    """Runs the stream until the available changes are drained; returns the task table."""
    tasks = crm.stage_activities(changes, triggers, members)

    def write(df: DataFrame, _epoch: int) -> None:
        keys = ["change_id", "summary", "user_id"]
        upsert(df.dropDuplicates(keys).withColumn("month", month_column("date_deadline")), out_path, keys, ["month"])

    query = tasks.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    ddl = "change_id bigint, entity string, record_id bigint, stage string, summary string, user_id bigint, date_deadline date, month string"
    return read_stored(spark, out_path, ddl).drop("month")
