"""Merges by key and runs over several tables, stopped at awkward moments."""

from __future__ import annotations

import pytest

from ledgerloom.sources import runs, sinks

DDL = "id long, value string, month string"


def merge(spark, path, rows, **options):
    sinks.upsert(spark.createDataFrame(rows, DDL), path, ["id"], ["month"], **options)


def stored(spark, path):
    return sorted(tuple(row) for row in sinks.read_stored(spark, path, DDL).collect())


def test_rows_move_between_partitions_and_may_empty_them(spark, tmp_path):
    path = str(tmp_path / "t")
    merge(spark, path, [(i, "a", f"m{i % 3}") for i in range(9)])
    merge(spark, path, [(0, "b", "m1"), (3, "b", "m1"), (6, "b", "m9"), (20, "b", "m2")])
    expected = {i: (i, "a", f"m{i % 3}") for i in range(9)} | {0: (0, "b", "m1"), 3: (3, "b", "m1"), 6: (6, "b", "m9"), 20: (20, "b", "m2")}
    assert stored(spark, path) == sorted(expected.values())
    merge(spark, path, [(0, "c", "m0"), (20, "c", "m0")])
    expected |= {0: (0, "c", "m0"), 20: (20, "c", "m0")}
    assert stored(spark, path) == sorted(expected.values())


def test_merge_reads_only_partitions_with_its_keys(spark, tmp_path):
    """A broken file in another partition does no harm."""
    path = tmp_path / "t"
    merge(spark, str(path), [(i, "a", f"m{i % 3}") for i in range(9)])
    merge(spark, str(path), [(0, "b", "m0")])
    broken = next((path / "month=m2").glob("*.parquet"))
    whole = broken.read_bytes()
    for sidecar in (path / "month=m2").glob(".*.crc"):
        sidecar.unlink()
    broken.write_bytes(b"no parquet, made up for this test")
    merge(spark, str(path), [(3, "c", "m1"), (30, "c", "m4")])
    broken.write_bytes(whole)
    assert {row[0]: row[1:] for row in stored(spark, str(path))}[3] == ("c", "m1")
    assert len(stored(spark, str(path))) == 10


@pytest.mark.parametrize("stop", ["before the first partition", "after the partitions were removed"])
def test_stopped_merge_loses_nothing(spark, tmp_path, monkeypatch, stop):
    path = tmp_path / "t"
    merge(spark, str(path), [(i, "a", f"m{i % 3}") for i in range(9)])

    def stopped(*_):
        if stop != "before the first partition":
            for file in (path / "month=m0").iterdir():
                file.unlink()
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(sinks, "_put_in_place", stopped)
        merge(spark, str(path), [(0, "b", "m0"), (3, "b", "m1")])
    merge(spark, str(path), [(100, "c", "m5")])
    expected = {i: (i, "a", f"m{i % 3}") for i in range(9)} | {0: (0, "b", "m0"), 3: (3, "b", "m1"), 100: (100, "c", "m5")}
    assert stored(spark, str(path)) == sorted(expected.values())


def test_lines_of_a_slip_are_replaced_as_a_whole(spark, tmp_path):
    path, ddl = str(tmp_path / "t"), "slip long, code string, bucket int"
    for rows in ([(1, "A", 1), (1, "B", 1), (2, "A", 0)], [(1, "A", 1), (1, "C", 1)]):
        sinks.upsert(spark.createDataFrame(rows, ddl), path, ["slip"], ["bucket"], by_key=True)
    assert sorted(tuple(row) for row in sinks.read_stored(spark, path, ddl).collect()) == [(1, "A", 1), (1, "C", 1), (2, "A", 0)]


def test_run_counts_in_all_tables_or_in_none(spark, tmp_path):
    root, calls = str(tmp_path), []

    def tables(second=True):
        calls.append(1)
        found = {"first": spark.range(3)}
        if not second:
            raise RuntimeError("stopped")
        return found | {"second": spark.range(5)}

    def broken():
        spark.range(7).write.parquet(f"{root}/first/attempt=lost")
        return tables(second=False)

    read = lambda name: runs.read_runs(spark, root, name, "id long")
    with pytest.raises(RuntimeError):
        runs.write_run(spark, root, "may", broken)
    assert read("first").count() == read("second").count() == 0 and not runs.is_finished(spark, root, "may")
    assert runs.write_run(spark, root, "may", tables) and not runs.write_run(spark, root, "may", tables)
    assert len(calls) == 2 and read("first").count() == 3 and read("second").filter("run = 'may'").count() == 5


def test_latest_change_counts(spark):
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, None, 3)], "id long, level string, other int")
    log = spark.createDataFrame([(1, "x", 1), (1, None, 2), (2, "y", 1), (9, "z", 1)], "id long, level string, at int")
    found = runs.with_changes(base, log, "id", ["level"], "at")
    assert sorted(map(tuple, found.collect())) == [(1, None, 1), (2, "y", 2), (3, None, 3)]
