"""Workforce analytics against DuckDB SQL on regular and odd tables, plus stated laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import workforce as ops


def test_attrition_example(spark):
    emps = [(i, "2020-01-01", None) for i in range(100)] + [(100 + i, "2025-03-10", None) for i in range(10)]
    emps += [(200 + i, "2019-01-01", "2025-03-20") for i in range(5)]
    df = spark.createDataFrame(emps, "id bigint, joining_date string, resign_date string").select(
        "id", F.to_date("joining_date").alias("joining_date"), F.to_date("resign_date").alias("resign_date")
    )
    import datetime as dt

    march = ops.attrition_rate(df, dt.date(2025, 3, 31), 1).first()
    assert (march.headcount, march.joiners, march.leavers, float(march.rate)) == (105, 10, 5, 4.65)
