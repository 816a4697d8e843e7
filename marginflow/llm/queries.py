"""The training-data queries: each applies one operator to the whole document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marginflow.llm.bpe import decode_documents, encode_documents, read_ranks
from marginflow.llm.chat import format_chats
from marginflow.llm.labelled import held_out
from marginflow.llm.licenses import scan_licenses
from marginflow.llm.line_dedup import add_documents, drop_repeated_lines, empty_index
from marginflow.llm.mixing import mix_sources, tempered_shares
from marginflow.llm.near_dedup import near_duplicates
from marginflow.llm.quality_ranking import CUT_SCORE, quality_score, train_quality
from marginflow.llm.quality_rules import apply_quality_rules
from marginflow.llm.text import new_folder
from marginflow.llm.token_files import read_token_files, read_tokenizer, tokenize_documents, write_token_files
from marginflow.llm.toxicity import toxicity_score, train_toxicity
from marginflow.llm.whitening import whiten


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _joined(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, with the places of the word-for-word phrases.

    ``base_labels`` and the word positions come from exact phrases; ``labels`` adds notices
    found with changed words. ``score`` is the best cover of any template.
    """
    found = scan_licenses(read_documents(spark, root).select("doc_id", "text"))
    exact = F.filter("spans", lambda s: s["exact"])
    first = F.transform("exact", lambda s: s["first"])
    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(first).cast("long").alias("first_word"),
        F.array_max(first).cast("long").alias("last_word"),
        _joined(F.transform("exact", lambda s: s["label"])).alias("base_labels"),
        _joined(F.transform("spans", lambda s: s["label"])).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Line-first quality measures and verdict of every document."""
    judged = apply_quality_rules(read_documents(spark, root).select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_bad_lines")
    return judged.select("doc_id", *[F.col(f"quality.{name}") for name in names])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents in an order that mixes their sources by tempered shares."""
    docs = read_documents(spark, root)
    return mix_sources(docs, tempered_shares(docs))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 percent alike."""
    return near_duplicates(read_documents(spark, root), words=3, percent=85)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = read_ranks()
    coded = decode_documents(encode_documents(read_documents(spark, root).select("doc_id", "text"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier document holds, as counts and a digest."""
    docs = read_documents(spark, root).select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, add_documents(empty_index(docs), docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet")


def _judged(docs: DataFrame, score: Column, cut: float) -> DataFrame:
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= cut).cast("int")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one in five documents is held out from training."""
    docs = read_documents(spark, root).select("doc_id", "text")
    return _judged(docs, toxicity_score(spark, F.col("text"), train_toxicity(docs, _labels(spark, root))), 0.5)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; one in five documents is held out from training."""
    docs = read_documents(spark, root).select("doc_id", "text")
    return _judged(docs, quality_score(spark, F.col("text"), train_quality(docs, _labels(spark, root))), CUT_SCORE)


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """All conversations with their turns in legal order, rendered as training texts."""
    return format_chats(spark.read.parquet(f"{root}/conversations.parquet"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written from all documents."""
    path = new_folder(spark)
    write_token_files(tokenize_documents(read_documents(spark, root), read_tokenizer()), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The whitened components of every embedding, one row each, with measures of the fit.

    ``deviation`` is the exact squared distance from the mean, times the squared number of distinct
    vectors, in grid cells; NULL if it does not fit a long.
    """
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    rows, model, error = whiten(vectors)
    n, sums, explained = (model.n, model.sums, model.variances / model.total_variance) if model else (0, [], [])

    def add_square(total: Column, cell: Column) -> Column:
        return F.try_add(total, F.try_multiply(cell, cell))

    away = F.zip_with("cells", F.lit(sums).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(F.lit(n).cast("long"), x), s))
    one_row_each = rows.select(
        "vec_id", F.aggregate(away, F.lit(0).cast("long"), add_square).alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    )
    return one_row_each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit([float(e) for e in explained]).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
