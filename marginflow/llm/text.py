"""Text helpers shared by the training-data operators: Spark expressions over whole texts."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marginflow.session import shared_dir

# The six ASCII white-space characters, as a regex class and as a plain set for trimming.
SPACE_CLASS = r"\x20\x09-\x0D"
SPACE_CHARS = " \t\n\x0b\f\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    The optimizer may copy an expression into every place that names it; inside a
    higher-order function that would recompute it for each array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; accented and other letters stay as they are."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column, separators: str = SPACE_CLASS) -> Column:
    """Words of ``text``: the non-empty stretches between characters of the class; NULL has none."""

    def without_ends(parts: Column) -> Column:
        # Only the first and last part can be empty; both are the same part if there is no word.
        lead = (F.get(parts, F.lit(0)) == "").cast("int")
        trail = (F.get(parts, F.size(parts) - 1) == "").cast("int")
        return F.slice(parts, lead + 1, F.greatest(F.size(parts) - lead - trail, F.lit(0)))

    return bind(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), without_ends)


def hashed_shingles(words: Column, k: int, short: bool = False) -> Column:
    """64-bit hashes of each ``k`` consecutive words, in text order.

    Fewer than ``k`` words give nothing, or with ``short`` one hash of them all.
    """

    def rolling(w: Column) -> Column:
        least = F.least(F.size(w), F.lit(1)) if short else F.lit(0)
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (k - 1), least))
        return F.transform(
            starts, lambda first, i: F.xxhash64(first, *[F.get(w, i + j) for j in range(1, k)])
        )

    return bind(words, rolling)


def packed(frame: DataFrame, **columns: Column) -> DataFrame:
    """The whole row as the struct ``row``, beside named working columns that its own cannot clash with."""
    return frame.select(F.struct(*[F.col(f"`{c}`") for c in frame.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])


def new_folder(spark: SparkSession) -> str:
    """Path of a folder, not made yet, below the cluster's shared folder."""
    return f"{shared_dir(spark)}/marginflow-llm/{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and read it back.

    Cuts lineage, survives lost executors, and gives the planner the true size, so
    that it broadcasts the table only when it is small.
    """
    spark = frame.sparkSession
    path = new_folder(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def in_file_order(frame: DataFrame) -> DataFrame:
    """Rows of a table read from files, in the order of the file names and of the rows in each file.

    Spark deals files to tasks by size, so a table that was written in order is read out of order.
    A frame that does not come from files is returned as it is.
    """
    try:
        file = frame.metadataColumn("_metadata")
        placed = frame.select(F.struct(*[F.col(f"`{c}`") for c in frame.columns]).alias("row"), file["file_name"].alias("file"), file["row_index"].alias("at"))
    except AnalysisException:
        return frame
    # Part numbers are padded to five digits, so longer names come after all shorter ones.
    order = [F.length("file"), F.col("file"), F.col("at")]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
