"""Corpus jobs over the tables ``documents``, ``labels``, ``embeddings`` and ``conversations``
of one folder, with production parameters. Texts appear as digests where only equality counts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_pairs import decode, encode, read_ranks
from .chat_turns import chat_turns
from .hard_negatives import hard_negatives
from .near_duplicates import near_duplicates
from .near_vectors import near_vectors
from .nearest_vectors import nearest_vectors
from .prefix_trie import prefix_trie
from .quality import learn_quality, score_quality
from .repeated_passages import without_repeats
from .secrets import KINDS, find_secrets, word_ranks
from .source_mix import mix_plan
from .toxicity import score_toxicity
from .word_pairs import decode_words, encode_words, read_vocabulary

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def fold(of: int) -> Column:
    """Which of ``of`` parts a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mix_plan(read_table(spark, base_dir, "documents"))


def token_ids(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Number of tokens of each text, with digests of its ids and of what they decode to."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = decode(encode(read_table(spark, base_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, base_dir: str, least: float = 0.3) -> DataFrame:
    """Quality of each document, learned from four fifths of the labelled ones."""
    docs, held = read_table(spark, base_dir, "documents"), fold(5) == 0
    votes = learn_quality(docs, read_table(spark, base_dir, "labels").filter(~held).select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs, votes).select("doc_id", held.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each text repeats passages of earlier documents, and a digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    found = without_repeats(read_table(spark, base_dir, "documents")).withColumn("n_removed", removed)
    size = F.octet_length("kept") + F.col("n_removed")
    return found.select("doc_id", size.alias("n_bytes"), "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str, least: float = 0.7) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labelled ones."""
    held = fold(3) == 1
    labelled = read_table(spark, base_dir, "labels").filter(~held).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(read_table(spark, base_dir, "documents"), labelled)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))


def chat_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversations as chat messages in one format."""
    return chat_turns(read_table(spark, base_dir, "conversations"))


def known_words(rank_file: str | None = None) -> dict[str, int]:
    """Words that guessers know, from the rank file of a tokenizer."""
    return word_ranks(read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


def secrets_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each text by kind, with their places."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    patterns = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    found = find_secrets(read_table(spark, base_dir, "documents"), ranks=known_words())
    return found.select("doc_id", *map(count, KINDS[:-1]), F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def nearest_to_queries(spark: SparkSession, base_dir: str, every: int = 50) -> DataFrame:
    """The five nearest vectors of each whose id is divisible by ``every``."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % every == 0))


def tokenizer_ids(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number of tokens of each text by a tokenizer file, with digests of its ids, as 32-bit
    numbers, and of the text that they decode to."""
    vocabulary = read_vocabulary(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    decoded = decode_words(encode_words(read_table(spark, base_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _id_digest("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _id_digest(ids: str) -> Column:
    """Digest of ids as unsigned 32-bit numbers, lowest byte first."""
    byte = lambda i, k: F.shiftleft(F.shiftright(i, 8 * k).bitwiseAND(F.lit(255)), 24 - 8 * k)
    flipped = lambda i: byte(i, 0) + byte(i, 1) + byte(i, 2) + byte(i, 3)
    return F.sha2(F.unhex(F.array_join(F.transform(ids, lambda i: F.lpad(F.hex(flipped(i.cast("long"))), 8, "0")), "")), 256)


def shared_turns(spark: SparkSession, base_dir: str, block: int = 20, head: int = 4) -> DataFrame:
    """The trie of conversations that take their first turns, fewer than ``head``, from the first
    one of their ``block``."""
    turns = F.crc32(F.col("conv_id").cast("string").cast("binary")) % head
    return prefix_trie(read_table(spark, base_dir, "conversations"), F.col("conv_id") - F.col("conv_id") % block, turns, head - 1)


def training_triples(spark: SparkSession, base_dir: str, every: int = 50, relabelled: int = 7) -> DataFrame:
    """Anchors, of which there is one in ``every`` vec_ids, with their positives and hard negatives.
    Every ``relabelled``-th vector counts for the next of ten labels, as noise in the labels."""
    label = F.when(F.col("vec_id") % relabelled == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, base_dir, "embeddings").withColumn("label", label), F.col("vec_id") % every == 0)
