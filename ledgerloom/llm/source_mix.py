"""A training mix that takes from each source its share of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved

SPLIT_BITS = 10


def mix_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, also: Sequence[str] = ()) -> DataFrame:
    """How many words of each document the mix takes.

    The mix holds ``share`` times all words. Sources, in order of their code points with NULL
    last, have the ``weights`` in turn and are repeated ``most`` times at most; what a source
    cannot give is shared by the others by weight. In each source documents come in a random
    order fixed by doc_id, and the source is cut where its budget ends, after as many whole
    passes as that has room for.

    Returns doc_id, size (words), source_size, target, taken (words, repeats counted), copies
    (whole documents nearest to that), source and the columns ``also`` of ``docs``. NULL and empty texts have size 0 and take
    nothing. Rows that repeat a doc_id count one by one. Other columns are not read.

    Running word counts come from 1024 ranges of the random key in each source, so a source
    with most of the corpus is spread over them; one task sees at most one row per source.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = saved(docs.select("doc_id", "source", words.alias("size"), F.xxhash64("doc_id", F.lit("mix")).alias("key"), *also))
    sized = sized.withColumn("split", F.shiftrightunsigned("key", 64 - SPLIT_BITS).cast("int"))
    splits = sized.groupBy("source", "split").agg(F.sum("size").alias("words"))

    named, filled, everything = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("full_at", F.asc_nulls_last("source")), Window.partitionBy()
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(named) - 1) % len(weights) + 1)
    sources = splits.groupBy("source").agg(F.sum("words").alias("source_size")).select("*", weight.alias("weight"), (F.col("source_size") * most).alias("cap"))
    sources = sources.withColumn("full_at", F.col("cap") / F.col("weight")).select(
        "*",
        (F.sum("source_size").over(everything) * share).alias("total"),
        (F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap")).alias("caps_before"),
        F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)).alias("weights_left"),
    )
    sources = sources.withColumn("full", F.expr("full_at * weights_left <= total - caps_before"))
    level = (F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)) / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    sources = sources.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * level).alias("target"))

    earlier = Window.partitionBy("source").orderBy("split").rowsBetween(Window.unboundedPreceding, 0)
    offsets = splits.select("source", "split", (F.sum("words").over(earlier) - F.col("words")).alias("offset"))
    offsets = offsets.alias("o").join(sources.alias("s"), F.expr("o.source <=> s.source")).select("o.*", "s.source_size", "s.target")
    within = Window.partitionBy("source", "split").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("place", F.sum("size").over(within) - F.col("size"))
    placed = placed.alias("d").join(offsets.alias("o"), F.expr("d.source <=> o.source AND d.split = o.split"))
    return placed.select("d.*", "o.source_size", "o.target", (F.col("d.place") + F.col("o.offset")).alias("before")).selectExpr(
        "*", "CASE WHEN source_size = 0 THEN 0L ELSE CAST(round(target) AS LONG) DIV source_size END AS passes"
    ).selectExpr("*", "CAST(round(target) AS LONG) - passes * source_size AS rest").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "passes * size + greatest(0L, least(size, rest - before)) AS taken",
        "CAST(passes AS INT) + CASE WHEN before + size / 2 < rest THEN 1 ELSE 0 END AS copies",
        "source",
        *also,
    )


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents that the mix takes, whole and as often as it takes them, with all columns
    of ``docs``. Documents without words are not in it. Each row is taken by itself, with or
    without doc_id, repeated or not."""
    rows = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    plan = mix_plan(rows.select("doc.doc_id", "doc.source", "doc.text", "row"), weights, share, most, also=["row"])
    taken = rows.join(plan.filter("copies > 0").select("row", "copies"), "row")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*")
