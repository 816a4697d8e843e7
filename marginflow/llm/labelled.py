"""Labelled samples and the hold-out rule shared by the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its key."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``limit`` labelled documents outside the hold-out.

    The choice is random but repeatable, by hash of the key. Rows without a key or label are not
    used, and a key with several labels counts once.
    """
    usable = labels.select(F.col(key).alias("_key"), F.col(target).cast("int").alias("label")).where(
        F.col("_key").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("_key"))
    )
    chosen = usable.groupBy("_key").agg(F.max("label").alias("label")).orderBy(F.xxhash64("_key"), "_key").limit(limit)
    # At most ``limit`` pairs of numbers.
    texts = docs.select(F.col(key).alias("_doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_key")).select("text", "label", "_key")
