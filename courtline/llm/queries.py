"""The corpus operators applied to whole tables of a folder.

Each function takes the session and the folder and returns one row per document,
page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import (byte_bpe, chat_format, decontamination, filter_audit, host_quality, language_id, page_text,
                           ranked_search, secret_scan, simhash_groups, token_counts, toxicity, vector_search)
from courtline.sources.tables import read_table


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the labelled documents."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    known = language_id.learn_dictionaries(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), known).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint over four-word shingles and its group at four bits or fewer."""
    found = simhash_groups.group_near_duplicates(read_table(spark, root, "documents"), words=4, distance=4, carry=["doc_id"])
    return found.select("document.doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a document and a benchmark item found in it, with the edit distance."""
    found = decontamination.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), carry=["doc_id"])
    return found.select("document.doc_id", F.inline("found"))


def token_totals(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    with open(_tokenizer("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as file:
        vocabulary = file.read()
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_counts.count_tokens(F.col("text"), vocabulary).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 1024)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learnt from the labels of three quarters of the documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out & F.col("toxic").isNotNull())
    model = toxicity.fit(docs.where(~held_out), labels.where("toxic = 1"), labels.agg(F.avg("toxic")).first()[0] or 0.0)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts and positions."""
    found = secret_scan.scan(read_table(spark, root, "documents"), carry=["doc_id"])
    base = [r.kind for r in secret_scan.BASE_RULES]
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("document.doc_id", *(number(k).alias(f"n_{k}") for k in base),
                        F.sha2(secret_scan.listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measurements and whether the quality rules keep it."""
    found = host_quality.judge(read_table(spark, root, "documents"), carry=["doc_id"])
    return found.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "host_rules")


def token_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return byte_bpe.round_trip(read_table(spark, root, "documents"), ranks, carry=["doc_id"]).select(
        "document.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    return page_text.extract(read_table(spark, root, "pages"), carry=["page_id", "url"]).select(
        "document.*", "text", F.length("text").cast("long").alias("n_chars"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Digests of conversations read back from their formatted text."""
    return chat_format.digests(chat_format.format_conversations(conversations))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = ranked_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes at each step of all 120 orders, per language.

    A: short, B: repetitive, C: shouting, D: symbols, E: copies.
    """
    labels = read_table(spark, root, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    found = filter_audit.audit(read_table(spark, root, "documents"), filter_audit.text_filters(F.col("text")), labels, F.coalesce("lang", F.lit("")))
    letters = F.array_join(F.transform("order", lambda i: F.substr(F.lit("ABCDE"), i + 1, F.lit(1))), "")
    return found.select("part", letters.alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails",
                        "good_lost", "toxic_lost", "shapley")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("found").alias("vec_id"), "score")
