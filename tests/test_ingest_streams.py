"""Ingestion and streaming: SQL comparisons, reruns add nothing, streams equal batch, restarts."""

from __future__ import annotations

import tempfile

import pytest

from ledgerloom.plans import ingest as ij
from ledgerloom.streaming import ledger as sl
from ledgerloom.streaming import mail as sm

from .conftest import assert_matches_sql, rows_of


@pytest.fixture()
def fresh_tables(spark):
    """Each test writes its tables into a folder of its own."""
    spark.conf.set("spark.ledgerloom.tables.dir", tempfile.mkdtemp(prefix="ledgerloom-tables-"))
    yield
    spark.conf.unset("spark.ledgerloom.tables.dir")


CASES = [
    ("ledger_ingest", ij.ledger_ingest, ij.LEDGER_INGEST_SQL),
    ("leave_ingest", ij.leave_ingest, ij.LEAVE_INGEST_SQL),
    ("leave_requests_from_mail", ij.leave_requests_from_mail, ij.LEAVE_REQUESTS_FROM_MAIL_SQL),
    ("ledger_stream_ingest", sl.ledger_stream_ingest, ij.LEDGER_INGEST_SQL),
    ("stream_account_balances", sl.stream_account_balances, sl.STREAM_ACCOUNT_BALANCES_SQL),
    ("stream_leave_requests", sm.stream_leave_requests, ij.LEAVE_REQUESTS_FROM_MAIL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, fresh_tables, name, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, fresh_tables, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_rerun_adds_nothing(spark, odd_dir, fresh_tables, name, job, sql):
    """Running again on the same input, or restarting a stream from its checkpoint, leaves
    the stored table as it was."""
    first = rows_of(job(spark, odd_dir))
    second = rows_of(job(spark, odd_dir))
    assert first == second


def test_stream_restart_over_arriving_files(spark, sf_dir, fresh_tables, tmp_path):
    """Ledger lines arrive as files in create_date order; the stream is stopped after the
    first half and restarted from its checkpoint when the rest has arrived. The result
    equals the batch ingestion of all lines."""
    import shutil

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    base = tmp_path / "src"
    (base / "move_lines.parquet").mkdir(parents=True)
    shutil.copy(f"{sf_dir}/accounts.parquet", base / "accounts.parquet")
    raw = spark.read.parquet(f"{sf_dir}/move_lines.parquet")
    # Whole entries arrive together: entries are cut into four arrival chunks, one file each.
    moves = raw.groupBy("move_id").agg(F.min("create_date").alias("first_seen"))
    moves = moves.withColumn("chunk", F.ntile(4).over(Window.orderBy("first_seen", "move_id")))
    chunked = raw.join(moves.select("move_id", "chunk"), "move_id").select(*raw.columns, "chunk")
    staging = tmp_path / "staging"
    for k in (1, 2, 3, 4):
        chunked.filter(F.col("chunk") == k).drop("chunk").coalesce(1).write.parquet(str(staging / f"chunk{k}"))
    for k in (1, 2):
        for f in (staging / f"chunk{k}").glob("*.parquet"):
            shutil.copy(f, base / "move_lines.parquet" / f"c{k}-{f.name}")
    first = sl.ledger_stream_ingest(spark, str(base)).count()
    for k in (3, 4):
        for f in (staging / f"chunk{k}").glob("*.parquet"):
            shutil.copy(f, base / "move_lines.parquet" / f"c{k}-{f.name}")
    final = rows_of(sl.ledger_stream_ingest(spark, str(base)))
    assert 0 < first < len(final)
    assert final == rows_of(ij.ledger_ingest(spark, sf_dir))


def test_balances_with_bounded_repeat_window(spark, sf_dir, fresh_tables):
    """With a repeat window wider than any redelivery in the tables, the bounded-state
    stream gives the same balances as the exact one."""
    bounded = rows_of(sl.stream_account_balances(spark, sf_dir, repeat_window="3650 days"))
    spark.conf.set("spark.ledgerloom.tables.dir", tempfile.mkdtemp(prefix="ledgerloom-tables-"))
    exact = rows_of(sl.stream_account_balances(spark, sf_dir))
    assert bounded == exact


def test_upsert_moves_rows_between_partitions(spark, tmp_path):
    """A row whose month changes is stored once, and rows without a month survive a merge."""
    from ledgerloom.sources.sinks import read_stored, upsert

    path = str(tmp_path / "table")
    for rows in ([(1, "a", 1), (2, "a", 1), (3, None, 1), (4, "b", 1)], [(2, "c", 2), (5, None, 2)], [(4, "c", 3)]):
        upsert(spark.createDataFrame(rows, "id long, month string, value int"), path, ["id"], ["month"])
    stored = read_stored(spark, path, "id long, month string, value int").collect()
    assert sorted((r.id, r.month, r.value) for r in stored) == [(1, "a", 1), (2, "c", 2), (3, None, 1), (4, "c", 3), (5, None, 2)]


def test_waiting_files_share_a_batch(spark, tmp_path):
    """A backlog of small files is taken in one batch, not in one batch per file."""
    rows = spark.createDataFrame([(i,) for i in range(6)], "id long").repartition(6, "id")
    for _ in range(3):
        rows.write.mode("append").parquet(str(tmp_path / "move_lines.parquet"))
    sizes = []
    stream = sl.table_stream(spark, str(tmp_path), "move_lines")
    query = stream.writeStream.foreachBatch(lambda df, _epoch: sizes.append(df.count())).option("checkpointLocation", str(tmp_path / "progress"))
    query.trigger(availableNow=True).start().awaitTermination()
    assert sizes == [18]


def test_seen_ids_are_kept_on_disk(spark, sf_dir, fresh_tables):
    """The ids seen by the balance stream can outgrow memory; the session's own setting comes back."""
    import glob

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    sl.stream_account_balances(spark, sf_dir)
    offsets = glob.glob(f"{spark.conf.get('spark.ledgerloom.tables.dir')}/*/_checkpoints/stream_account_balances/offsets/0")
    with open(offsets[0]) as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert spark.conf.get(key, None) == before


def test_earliest_delivery_counts_within_a_batch(spark, odd_dir, fresh_tables, tmp_path):
    """Two deliveries of one message in one batch: the one received first is the request."""
    import shutil

    for name in ("employees", "leaves"):
        shutil.copy(f"{odd_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    staff = spark.read.parquet(f"{odd_dir}/employees.parquet").filter("work_email LIKE '%@staff.example'").first()["work_email"]
    # Messages made up for the test; the later delivery stands first in the file.
    rows = [
        (2, "<a@mx.example>", staff, "Leave", "From 05/06/2025", "2025-05-02 08:00:00"),
        (1, "<a@mx.example>", staff, "Leave", "From 03/06/2025", "2025-05-01 08:00:00"),
    ]
    mails = spark.createDataFrame(rows, "id long, message_id string, email_from string, subject string, body string, received string")
    mails.withColumn("received_at", mails["received"].cast("timestamp")).drop("received").coalesce(1).write.parquet(str(tmp_path / "leave_mail.parquet"))
    assert [str(r.date_from) for r in sm.stream_leave_requests(spark, str(tmp_path)).collect()] == ["2025-06-03"]
