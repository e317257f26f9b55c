"""Tables that one run writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read again: later steps neither repeat the
    work nor lose it with an executor, and shuffle files go as soon as the table is there."""
    spark = df.sparkSession
    path, before = work_dir(spark, "llm", fresh=True), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
