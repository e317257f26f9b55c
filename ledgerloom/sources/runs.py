"""Runs: named batch jobs that write to several tables, all together or not at all.

Each attempt writes its rows to folders of its own. They count from the moment the run's marker
names that attempt; it is written last, once, and for all tables at the same time. A stopped run
is simply started again, what it left behind is never read, and a finished run is not repeated
unless the job asks for it; its rows then give way to the new ones, again all together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import _file_system, _hadoop_path, _mark

MARKERS = "_runs"


def is_finished(spark: SparkSession, root: str, run: str) -> bool:
    """Whether the tables under ``root`` hold the rows of ``run``."""
    return _file_system(spark, root).exists(_hadoop_path(spark, f"{root}/{MARKERS}/{run}"))


def finished_runs(spark: SparkSession, root: str) -> list[str]:
    """Names of the runs whose rows the tables under ``root`` hold, in order of their names."""
    fs, folder = _file_system(spark, root), _hadoop_path(spark, f"{root}/{MARKERS}")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted({name.split("@")[0] for name in names if not name.startswith(".")})


def _turns(spark: SparkSession, root: str, run: str) -> int:
    """How often ``run`` has been finished."""
    fs, folder = _file_system(spark, root), _hadoop_path(spark, f"{root}/{MARKERS}")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sum(name == run or name.startswith(f"{run}@") for name in names)


def write_run(spark: SparkSession, root: str, run: str, tables: Callable[[], dict[str, DataFrame]], replace: bool = False) -> bool:
    """Write the rows that ``tables`` gives for each table name, unless ``run`` is finished; with
    ``replace``, put them in the place of those that it wrote before.

    ``tables`` is called only if there is something to do. Should two attempts run at once, the
    first to end counts. Returns whether this one does."""
    if not replace and is_finished(spark, root, run):
        return False
    turn = _turns(spark, root, run)
    attempt = f"{turn:08d}-{uuid.uuid4().hex}"
    for name, rows in tables().items():
        rows.write.parquet(f"{root}/{name}/attempt={attempt}")
    return _mark(spark, f"{root}/{MARKERS}/{run}" + (f"@{turn}" if turn else ""), f"{attempt} {run}")


def read_runs(spark: SparkSession, root: str, name: str, schema: str, only: str | None = None) -> DataFrame:
    """The table's rows from all finished runs, with the name of the ``run`` that wrote them. With
    ``only``, the rows of that run; files of others are not opened."""
    fs = _file_system(spark, root)
    if not all(fs.exists(_hadoop_path(spark, f"{root}/{part}")) for part in (name, MARKERS)):
        return spark.createDataFrame([], f"{schema}, run string")
    marks = spark.read.text(f"{root}/{MARKERS}").select(F.split("value", " ", 2).alias("mark"))
    marks = marks.groupBy(F.col("mark")[1].alias("run")).agg(F.max(F.col("mark")[0]).alias("attempt"))
    if only is not None:
        attempt = marks.filter(F.col("run") == only).select("attempt").first()
        rows = spark.read.schema(f"{schema}, attempt string").parquet(f"{root}/{name}")
        return rows.filter(F.col("attempt") == (attempt[0] if attempt else "")).drop("attempt").withColumn("run", F.lit(only))
    return spark.read.schema(f"{schema}, attempt string").parquet(f"{root}/{name}").join(marks, "attempt").drop("attempt")


def with_changes(base: DataFrame, changes: DataFrame, key: str, columns: Sequence[str], order: str) -> DataFrame:
    """``base`` as its log of ``changes`` leaves it: for each ``key`` the change with the greatest
    ``order`` gives the values of ``columns``, NULL ones too."""
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("_change"))
    changed = base.join(latest, key, "left")
    values = {c: F.when(F.col("_change").isNotNull(), F.col("_change")[c]).otherwise(F.col(c)) for c in columns}
    return changed.withColumns(values).select(*base.columns)
