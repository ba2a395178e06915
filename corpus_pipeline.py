"""From raw documents to token ids, in five stages.

Each stage works on all that the one before kept: its result is written to the
session's checkpoint folder and read again, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import byte_bpe, decontamination, host_quality, secret_scan, simhash_groups
from courtline.session import materialize
from courtline.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return host_quality.judge(docs).where("kept").select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_groups.group_near_duplicates(docs, words=4, distance=4).where("first").select("document.*")


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any item of the benchmark table."""
    return decontamination.find_items(docs, read_table(spark, root, "benchmark")).where(F.size("found") == 0).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, their secrets masked."""
    return secret_scan.masked(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = docs.select("doc_id", "text", byte_bpe.encode_column(F.col("text"), ranks).alias("token_ids"))
    same = byte_bpe.decode_column(F.col("token_ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return ids.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", same.alias("reversible"))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("token ids", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies the stages to the documents of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
