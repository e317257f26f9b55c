"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, base_dir) and gives a DataFrame; ``run`` writes what a stage
gives and reads it again for the next. All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.byte_pairs import encode, read_ranks
from ledgerloom.llm.jobs import RANK_FILE, known_words
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.quality import learn_quality, of_quality
from ledgerloom.llm.secrets import without_secrets
from ledgerloom.llm.source_mix import mixed
from ledgerloom.llm.tables import saved
from ledgerloom.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that labelled ones vote for. NULL is scored as an empty text; each row is judged by
    itself, so repeated ones stay or go together."""
    labelled = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return of_quality(docs, learn_quality(docs, labelled))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, as one row, and those without doc_id."""
    copies = near_duplicates(docs).filter("NOT kept").select("doc_id")
    firsts = docs.filter("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return firsts.select(*docs.columns).unionByName(docs.filter("doc_id IS NULL"))


def redacted(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with their secrets replaced. All rows stay; NULL and empty texts stay as they are."""
    return without_secrets(docs, ranks=known_words())


def weighted(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them. NULL and empty texts have no words and are
    left out; repeated rows are taken one by one."""
    return mixed(docs)


def tokenized(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """doc_id and token ids of each row; a NULL or empty text has no ids."""
    return encode(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("secrets", redacted),
    ("source_mix", weighted),
    ("tokens", tokenized),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of the training mix made from ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
