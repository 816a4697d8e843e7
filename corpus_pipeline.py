"""Prepare a training corpus: filter, de-duplicate, mix and tokenize a document table.

Run all stages with ``run(spark, folder)``. Each stage reads the table that the one before it has
written, so a failed run can be traced, and repeated, stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marginflow.llm.bpe import encode_documents, read_ranks
from marginflow.llm.line_dedup import add_documents, drop_repeated_lines, empty_index
from marginflow.llm.mixing import mix_sources, tempered_shares
from marginflow.llm.near_dedup import near_duplicates
from marginflow.llm.quality_ranking import CUT_SCORE, quality_score, train_quality
from marginflow.llm.text import in_file_order, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking, trained on the labels in ``sf_dir``, accepts."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(spark, F.col("text"), model) >= CUT_SCORE)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; ``n_chars`` follows the text.

    If ``docs`` has columns ``n_lines`` or ``n_dropped``, they take the counts of this step.
    """
    cleaned = drop_repeated_lines(docs, add_documents(empty_index(docs), docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, with all rows of that id."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, ordered so that every stretch holds the sources by their tempered shares."""
    return mix_sources(docs, tempered_shares(docs)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, in the order in which the mix was written."""
    return encode_documents(in_file_order(docs), read_ranks())


STAGES = [
    ("quality filter", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``.

    NULL texts count as empty; empty texts and rows without an id or source pass all stages but the
    quality filter, which judges them like any other. Other columns are kept as they are.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
