"""The corpus pipeline on small made-up tables with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from marginflow.llm.bpe import decode_documents, read_ranks

DOCS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "n_lines int, n_dropped int, mix_slot string, token_ids string, `row` int, `key` int, body int, kept int, line int"
)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"word{rng.randint(0, 3000)}" for _ in range(n))


@pytest.fixture
def folder(spark, scratch) -> str:
    shared = "This sentence stands in several documents."
    base = prose(1, 200)
    texts = [
        (1, base), (2, base), (3, base + " end"),  # an exact and a near copy
        (4, prose(4, 50) + "\n" + shared), (5, prose(5, 50) + "\n" + shared.upper() + " \n" + prose(6, 50)),
        (6, None), (7, ""), (8, "x"), (9, prose(9, 60_000)), (None, prose(10, 30)), (11, prose(11, 30)), (11, prose(11, 30)),
    ]
    rows = [(i, t, "en", None if i == 8 else "a" if (i or 0) % 2 else "b", len(t or ""), 1, 1, "m", "t", 1, 1, 1, 1, 1) for i, t in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_pipeline_keeps_one_of_each_text(spark, folder):
    before = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokens = corpus_pipeline.run(spark, folder)
    after = [(r.doc_id, bytes(r.decoded).decode(), r.text) for r in decode_documents(tokens, read_ranks()).collect()]
    # The exact copy, 2, loses its only line to document 1 and is empty; the near copy, 3, goes.
    assert sorted(i or 0 for i, _, _ in after) == [0, 1, 2, 4, 5, 6, 7, 8, 9, 11, 11]
    assert all(text == (kept or "") for _, text, kept in after)
    texts = {i: text for i, text, _ in after}
    assert texts[5] == before[5].split("\n")[0] + "\n" + before[5].split("\n")[2]
    assert all(texts[i] == before[i] for i in (None, 1, 4, 6, 7, 8, 9, 11)) and texts[2] == ""


def test_tokens_follow_the_order_of_the_mix(spark, scratch):
    sizes = [5, 900, 40, 1000, 300]  # rows of each file
    ids = [i for i in range(5000) if i % 1000 < sizes[i // 1000]]
    rows = spark.range(0, 5000, numPartitions=5).where(f"id % 1000 < array({','.join(map(str, sizes))})[int(id div 1000)]")
    rows.selectExpr("id AS doc_id", "repeat(md5(cast(id AS string)), 5) AS text", "'f' AS file").write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    assert [r.doc_id for r in mixed.select("doc_id").collect()] != ids
    tokens = corpus_pipeline.tokenize(spark, mixed, scratch)
    assert tokens.columns == [*mixed.columns, "token_ids"]
    assert [r.doc_id for r in tokens.select("doc_id").collect()] == ids
    made = spark.createDataFrame([(1, "made in memory")], "doc_id bigint, text string")
    assert corpus_pipeline.tokenize(spark, made, scratch).count() == 1


@pytest.mark.parametrize("stage", [function for _, function in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_and_take_empty_tables(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert stage(spark, docs, folder).columns == docs.columns
    assert stage(spark, docs.limit(0), folder).collect() == []
