"""Structured Streaming forms of ledger ingestion and per-account monthly balances.

Sources are file streams with the declared schema; progress lives in a checkpoint
folder under the shared checkpoint root, and every sink write is an upsert by key or an
append of rows first checked against the stored keys, so
a batch replayed after a failure, or a restart from the checkpoint, adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as ops
from ..operators.core import not_section
from ..plans.ingest import LEDGER_DDL, typed
from ..sources.schemas import SCHEMAS
from ..sources.sinks import append_new, month_column, read_stored, table_dir, table_exists, upsert
from ..sources.tables import is_folder, read_table, table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """A file stream of ``<base_dir>/<name>.parquet``: a folder that new files land in, or a
    single file (then the stream watches ``base_dir`` for that name). A batch takes the waiting
    files up to ``batch_bytes``, so a backlog of many small files needs few batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    path = table_path(base_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


# State kept on executors' disks, with a bound on the memory of all stores of one executor.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, so it can outgrow the executors' memory.
    A state store that the session names itself stays."""
    added = {} if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) else DISK_STATE
    before = {key: spark.conf.get(key, None) for key in added}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _stored_ids(spark: SparkSession, path: str, touched: DataFrame) -> DataFrame | None:
    """Ids already stored in the partitions a batch touches (partition pruning keeps this small)."""
    if not table_exists(spark, path):
        return None
    stored = read_stored(spark, path, LEDGER_DDL)
    return stored.join(touched, ["company_id", "month"], "left_semi").select("id")


def ingest_ledger_batch(batch: DataFrame, accounts: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """One micro-batch: drop lines already stored (clean or quarantined), validate whole
    entries, append both outputs. Since stored ids are removed first, a replayed batch
    appends nothing."""
    spark = batch.sparkSession
    rows = batch.withColumn("month", month_column("date"))
    touched = rows.select("company_id", "month").distinct()
    fresh = rows
    for path in (clean_path, quarantine_path):
        seen = _stored_ids(spark, path, touched)
        if seen is not None:
            fresh = fresh.join(seen, "id", "left_anti")
    classified = ops.classify_ledger(fresh.drop("month"), accounts).withColumn("month", month_column("date")).persist()
    clean, quarantine = ops.split_classified(classified)
    append_new(clean.withColumn("month", month_column("date")), clean_path, ["company_id", "month"])
    append_new(quarantine, quarantine_path, ["company_id", "month"])
    classified.unpersist()


def ledger_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest ledger lines as they arrive into the clean ledger; runs until the available
    input is drained and returns the clean table."""
    accounts = read_table(spark, base_dir, "accounts")
    clean_path = table_dir(spark, "ledger_stream", base_dir)
    quarantine_path = table_dir(spark, "ledger_stream_quarantine", base_dir)
    query = (
        table_stream(spark, base_dir, "move_lines")
        .writeStream.foreachBatch(lambda df, _epoch: ingest_ledger_batch(df, accounts, clean_path, quarantine_path))
        .option("checkpointLocation", table_dir(spark, "_checkpoints/ledger_stream_ingest", base_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return typed(read_stored(spark, clean_path, LEDGER_DDL), "move_lines")


def account_balance_updates(lines: DataFrame, repeat_window: str | None = None) -> DataFrame:
    """Streaming monthly balances per account; a late line updates its own month.

    By default each line id counts once however late a repeat arrives, so every seen id
    stays in state (see ``state_on_disk``). With ``repeat_window`` (for
    example ``"30 days"``) repeats are only recognised within that time of the first
    arrival, which bounds the state by the window."""
    posted = lines.filter(not_section() & (F.col("state") == "posted"))
    if repeat_window is None:
        posted = posted.dropDuplicates(["id"])
    else:
        posted = posted.withWatermark("create_date", repeat_window).dropDuplicatesWithinWatermark(["id"])
    return posted.groupBy("account_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("line_count"),
        F.sum("debit").cast("decimal(18,2)").alias("debit"),
        F.sum("credit").cast("decimal(18,2)").alias("credit"),
        F.sum(F.col("debit") - F.col("credit")).cast("decimal(18,2)").alias("balance"),
    )


def stream_account_balances(spark: SparkSession, base_dir: str, repeat_window: str | None = None) -> DataFrame:
    """Running debit and credit per account and month, upserted by (account, month) as lines
    arrive; drains the available input and returns the table."""
    path = table_dir(spark, "account_balances", base_dir)

    def write(df: DataFrame, _epoch: int) -> None:
        upsert(df.withColumn("part", month_column("month")), path, ["account_id", "month"], ["part"], by_key=True)

    updates = (
        account_balance_updates(table_stream(spark, base_dir, "move_lines"), repeat_window)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", table_dir(spark, "_checkpoints/stream_account_balances", base_dir))
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        query = updates.start()
    query.awaitTermination()
    ddl = "account_id bigint, month date, line_count bigint, debit decimal(18,2), credit decimal(18,2), balance decimal(18,2), part string"
    return read_stored(spark, path, ddl).drop("part")


STREAM_ACCOUNT_BALANCES_SQL = """
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS line_count,
       sum(debit) AS debit, sum(credit) AS credit, sum(debit - credit) AS balance
FROM (SELECT DISTINCT ON (id) * FROM move_lines WHERE state = 'posted' AND display_type IS DISTINCT FROM 'line_section')
GROUP BY 1, 2
"""
