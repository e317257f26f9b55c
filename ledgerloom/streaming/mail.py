"""Leave requests from mail as messages arrive (Structured Streaming).

Streaming state keeps the earliest delivery of each message id, so redelivered and
repeated messages count once, also within one batch; the employee directory is a static
table joined to the stream; accepted requests and rejects are upserted by message id, so
replays and restarts add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mail
from ..plans.ingest import REQUEST_COLUMNS, REQUEST_DDL
from ..sources.sinks import month_column, read_stored, table_dir, upsert
from ..sources.tables import read_table
from .ledger import table_stream


def stream_leave_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave requests from mail as it arrives: drains the available input, upserting accepted
    requests and rejects by message id, and returns the accepted requests."""
    employees = read_table(spark, base_dir, "employees")
    type_code = mail.no_allocation_type(read_table(spark, base_dir, "leaves"))
    accepted_path = table_dir(spark, "leave_requests_stream", base_dir)
    rejects_path = table_dir(spark, "leave_mail_stream_rejects", base_dir)
    messages = mail.first_delivery(table_stream(spark, base_dir, "leave_mail"))
    parsed = mail.parse_requests(messages, employees)

    def write(df: DataFrame, _epoch: int) -> None:
        accepted, rejected = mail.split_requests(df, type_code)
        upsert(accepted.withColumn("month", month_column("date_from")), accepted_path, ["message_id"], ["month"])
        upsert(rejected.withColumn("bucket", F.pmod(F.xxhash64("message_id"), F.lit(64))), rejects_path, ["message_id"], ["bucket"], by_key=True)

    query = (
        parsed.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", table_dir(spark, "_checkpoints/stream_leave_requests", base_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_stored(spark, accepted_path, REQUEST_DDL).select(*REQUEST_COLUMNS)
