"""The corpus queries and the pipeline over a folder of tables: columns, digests and decisions, and what empty tables give."""

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtline.llm import byte_bpe, queries
from courtline.sources.tables import read_table


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


def digest(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return {r.doc_id: r.text or "" for r in read_table(spark, data_dir, "documents").collect()}


def test_token_queries(spark, data_dir, texts, folder):
    encoder = byte_bpe.encoding(byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken")))
    ids, totals = by_id(queries.token_ids(spark, data_dir, folder)), by_id(queries.token_totals(spark, data_dir, folder))
    assert ids.keys() == totals.keys() == texts.keys()
    for i, text in texts.items():
        want = encoder.encode_ordinary(text)
        assert (ids[i].n_tokens, ids[i].ids_sha256, ids[i].decoded_sha256) == (len(want), digest(",".join(map(str, want))), digest(text))
        assert totals[i].n_bytes == len(text.encode()) and totals[i].over_limit == (totals[i].n_tokens > 1024)


def test_learnt_queries(spark, data_dir, texts):
    languages, toxic = by_id(queries.languages(spark, data_dir)), by_id(queries.toxicity_scores(spark, data_dir))
    assert languages.keys() == toxic.keys() == texts.keys()
    for i in texts:
        fold = zlib.crc32(str(i).encode())
        assert languages[i].held_out == (fold % 5 == 0) and toxic[i].held_out == (fold % 4 == 2)
        assert 0 <= languages[i].score <= 1 and 0 <= toxic[i].score <= 1 and toxic[i].predicted == (toxic[i].score >= 0.3)


def test_chats(spark, data_dir):
    table = read_table(spark, data_dir, "conversations")
    turns = {}
    for r in table.orderBy("conv_id", "turn").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    found = by_id(queries.formatted_chats(table), "conv_id")
    assert found.keys() == turns.keys()
    for i, own in turns.items():
        answers = "".join(text for role, text in own if role == "assistant")
        assert (found[i].n_turns, found[i].turns_sha256) == (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (found[i].loss_chars, found[i].loss_sha256) == (len(answers), digest(answers))


def test_empty_tables(spark, data_dir, tmp_path, folder):
    for name in ("documents", "pages", "benchmark", "labels", "embeddings", "conversations"):
        read_table(spark, data_dir, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    root = str(tmp_path)
    for query in (queries.languages, queries.near_duplicates, queries.benchmark_leaks, queries.token_totals, queries.toxicity_scores, queries.secrets,
                  queries.document_quality, queries.token_ids, queries.page_articles, queries.benchmark_neighbours, queries.filter_interactions,
                  queries.nearest_embeddings, corpus_pipeline.run):
        assert query(spark, root).count() == 0, query.__name__
    assert queries.formatted_chats(read_table(spark, root, "conversations").where(F.lit(True))).count() == 0
