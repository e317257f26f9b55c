"""Reading business tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Tables are stored as ``<base_dir>/<name>.parquet`` (a file or a folder of files)."""
    return os.path.join(base_dir, f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read one business table with its declared schema.

    Parquet is the default; ``csv`` and ``json`` read ``<name>.csv`` or ``<name>.json``
    with the same schema, so exports from other systems load identically. ``jdbc`` reads
    the table ``name`` through the given connection ``options`` (``url``, ``user``, ...)
    and casts the columns to the declared types. Extra ``options`` go to the reader.
    """
    schema = SCHEMAS.get(name)
    if fmt == "csv" and schema is not None:
        return _read_csv(spark, os.path.join(base_dir, f"{name}.csv"), schema, options)
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(dbtable=name, **options).load()
        if schema is None:
            return df
        from pyspark.sql import functions as F
        from pyspark.sql.types import StructType

        fields = StructType.fromDDL(schema).fields
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(base_dir, name))
    path = os.path.join(base_dir, f"{name}.{fmt}")
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def _read_csv(spark: SparkSession, path: str, schema: str, options: dict) -> DataFrame:
    """CSV holds no array or struct columns: the plain columns are read with their declared
    types and the others come back as NULL, in the declared order."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import ArrayType, MapType, StructType

    fields = StructType.fromDDL(schema).fields
    plain = StructType([f for f in fields if not isinstance(f.dataType, (ArrayType, MapType, StructType))])
    df = spark.read.options(**options).option("header", "true").schema(plain).csv(path)
    return df.select(*[F.col(f.name) if f.name in plain.names else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).move_lines``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
