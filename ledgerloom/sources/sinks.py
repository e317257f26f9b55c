"""Idempotent table writers: upsert by key into a partitioned Parquet table.

Writing the same rows again, or re-running a job after a lost executor or a stopped
driver, leaves the table unchanged: rows are merged by key into the partitions they
touch, and only those partitions are read and replaced.
"""

from __future__ import annotations

import hashlib
import math
import os
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from ..session import checkpoint_root, work_dir

TABLES_CONF = "spark.ledgerloom.tables.dir"


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """Where a job's output table built from the tables in ``source`` lives: under
    ``spark.ledgerloom.tables.dir`` when set, else under the shared checkpoint folder, in a
    folder named after the source so outputs of different inputs never mix."""
    tag = "src-" + hashlib.sha1((source if "://" in source else os.path.abspath(source)).encode()).hexdigest()[:12]
    root = spark.conf.get(TABLES_CONF, None)
    return os.path.join(root, tag, name) if root else work_dir(spark, "tables", tag, name)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) or (
        fs.exists(hpath) and len(fs.listStatus(hpath)) > 0
    )


#: Keys per bucket of a table's key index, from which the number of buckets follows when it is built.
KEYS_PER_BUCKET = 4_000_000
EMPTY = "_empty"


def upsert(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str], by_key: bool = False) -> None:
    """Merge ``df`` into the table at ``path``: its rows replace stored rows with the same
    ``keys``, in whichever partition those are. ``keys`` may name a whole, such as a slip whose
    lines all go when new ones come.

    Only partitions that hold incoming keys, or will, are read and written. An index from key to
    partition, kept in hash buckets beside the table, tells which; ``by_key`` says that a key
    always has the same partition, and needs none. The new partitions are written in full to a
    folder of their own first and put in place from there, so a stop loses nothing: the next merge
    finishes what was begun. A partition that rows have left keeps one row marked as empty, which
    ``read_stored`` leaves out. NULL is a key like others. One job at a time may write to a table.
    """
    spark = df.sparkSession
    _finish_merges(spark, path, partition_by)
    if not table_exists(spark, path):
        _rebalanced(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return
    checkpoint_root(spark)
    incoming = df.checkpoint()
    stored = spark.read.schema(_with_mark(incoming.schema)).parquet(path).filter(f"{EMPTY} IS NULL")
    key = F.struct(*keys).alias("_key")
    new_keys, staged = incoming.select(key).distinct(), f"{path}-staged/{uuid.uuid4().hex}"
    target = {tuple(row) for row in incoming.select(*partition_by).distinct().collect()}
    left: set[tuple] = set()
    if not by_key:
        index = _key_index(stored, path, keys, partition_by)
        of = index.select("of").first()
        of = of[0] if of else 1
        bucket = _bucket(keys, of)
        hit = [row[0] for row in incoming.select(bucket).distinct().collect()]
        index = index.filter((F.col("of") == of) & F.col("bucket").isin(hit))
        index = index.select("*", key)
        left = {tuple(row) for row in index.join(new_keys, "_key", "left_semi").select(*partition_by).distinct().collect()}
        entries = index.join(new_keys, "_key", "left_anti").drop("_key")
        fresh = incoming.select(*dict.fromkeys([*keys, *partition_by]), F.lit(of).alias("of"), bucket.alias("bucket")).distinct()
        _rebalanced(entries.unionByName(fresh), ["bucket"]).write.parquet(f"{staged}/keys")
    kept = stored.filter(_within(target | left, partition_by)).select("*", key).join(new_keys, "_key", "left_anti").drop("_key")
    rows = kept.unionByName(incoming, allowMissingColumns=True)
    if left - target:
        empty = [{**dict(zip(partition_by, place)), EMPTY: True} for place in left - target]
        schema = _with_mark(incoming.schema)
        rows = rows.unionByName(spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in empty], schema))
    _rebalanced(rows, partition_by).write.parquet(f"{staged}/rows")
    _mark(spark, f"{staged}/COMPLETE")
    _put_in_place(spark, staged, path, partition_by)
    _file_system(spark, staged).delete(_hadoop_path(spark, staged), True)


def _put_in_place(spark: SparkSession, staged: str, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of the table and of its key index by the staged ones."""
    parts = [("rows", path, partition_by), ("keys", f"{path}-keys", ["of", "bucket"])]
    for name, target, columns in parts:
        if table_exists(spark, f"{staged}/{name}"):
            rows = spark.read.parquet(f"{staged}/{name}")
            _rebalanced(rows, columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(target)


def _finish_merges(spark: SparkSession, path: str, partition_by: Sequence[str]) -> None:
    """Put merges in place that were staged in full but stopped before their end."""
    fs, folder = _file_system(spark, path), _hadoop_path(spark, f"{path}-staged")
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        staged = status.getPath().toString()
        if fs.exists(_hadoop_path(spark, f"{staged}/COMPLETE")) and not fs.exists(_hadoop_path(spark, f"{staged}/IN_PLACE")):
            _put_in_place(spark, staged, path, partition_by)
            _mark(spark, f"{staged}/IN_PLACE")


def _key_index(stored: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str]) -> DataFrame:
    """Which partition holds each key. The first merge into a table builds it."""
    spark, folder = stored.sparkSession, f"{path}-keys"
    if not table_exists(spark, folder):
        entries = stored.select(*dict.fromkeys([*keys, *partition_by])).distinct()
        of = max(8, math.ceil(entries.count() / KEYS_PER_BUCKET))
        entries = entries.withColumns({"of": F.lit(of), "bucket": _bucket(keys, of)})
        _rebalanced(entries, ["bucket"]).write.mode("overwrite").partitionBy("of", "bucket").parquet(folder)
    schema = StructType([stored.schema[c] for c in dict.fromkeys([*keys, *partition_by])]).add("of", IntegerType()).add("bucket", IntegerType())
    return spark.read.schema(schema).parquet(folder)


def _bucket(keys: Sequence[str], of: int) -> F.Column:
    return F.pmod(F.xxhash64(*keys), F.lit(of)).cast("int")


def _within(places: Iterable[tuple], partition_by: Sequence[str]) -> F.Column:
    """Whether a row's partition is among ``places``; as only partition columns are in it, files of
    others are not opened."""
    name = lambda values: "/".join("" if v is None else f"={v}" for v in values)
    own = F.concat_ws("/", *(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in partition_by))
    return own.isin([name(place) for place in places])


def _with_mark(schema: StructType) -> StructType:
    """``schema`` with the mark of rows that only keep an empty partition."""
    return StructType([StructField(f.name, f.dataType) for f in schema]).add(EMPTY, BooleanType())


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _mark(spark: SparkSession, path: str, content: str = "") -> bool:
    """Create a small file; False if it is there already."""
    fs, target = _file_system(spark, path), _hadoop_path(spark, path)
    if fs.exists(target):
        return False
    out = fs.create(target, False)
    out.write(bytearray(content.encode()))
    out.close()
    return True


def _rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Groups rows by output partition before writing so each task writes few folders;
    adaptive execution splits a partition holding a large share of the rows into several
    tasks and merges small ones (the REBALANCE hint)."""
    return df.hint("rebalance", *partition_by)


def append_new(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows the caller has already checked are not stored (an anti join on the key);
    a replayed batch then finds its rows stored and appends nothing. Each append is one
    job commit, so a failed attempt leaves no partial files behind."""
    _rebalanced(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def read_stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The table at ``path`` read with schema ``ddl`` (partition columns included), or an
    empty table of that schema when nothing was written yet."""
    if table_exists(spark, path):
        return spark.read.schema(_with_mark(StructType.fromDDL(ddl))).parquet(path).filter(f"{EMPTY} IS NULL").drop(EMPTY)
    return spark.createDataFrame([], ddl)


def month_column(col: str) -> F.Column:
    """The ``yyyy-MM`` month of a date column, used as a partition value."""
    return F.date_format(F.col(col), "yyyy-MM")


def export_report(report: DataFrame, columns: Sequence[tuple[str, str]], order_by: Sequence[str | F.Column], path: str, fmt: str = "csv") -> None:
    """Write a labelled, ordered extract: ``columns`` are (label, column) pairs; missing text
    is written as '' and missing amounts as 0. The sort is a distributed range sort, so part
    files come out in order."""
    from pyspark.sql.types import NumericType

    types = dict((f.name, f.dataType) for f in report.schema.fields)
    cols = []
    for label, col in columns:
        empty = F.lit(0) if isinstance(types[col], NumericType) else F.lit("")
        cols.append(F.coalesce(F.col(col).cast(types[col]) if isinstance(types[col], NumericType) else F.col(col).cast("string"), empty).alias(label))
    out = report.orderBy(*order_by).select(*cols)
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
