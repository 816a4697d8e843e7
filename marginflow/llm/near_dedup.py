"""Near-duplicate documents by one-permutation MinHash with confirmed links.

1. Every text becomes a set of word shingles. One hash function serves the whole signature:
   its top bits deal the shingles into ``BINS`` bins and each bin keeps its smallest hash. An
   empty bin borrows from a random other one (optimal densification), chosen alike in all texts.
2. Texts with equal sets form a class with one representative, so copies cost nothing below.
3. Groups of ``ROWS`` bins are bucket keys; similar texts meet in a bucket. Each bucket links its
   members to one centre only, the member found in the fullest buckets, which lies nearest to
   the text the others were made from. The number of pairs is then that of the members.
4. Links are confirmed on the full sets.
5. Similarity is not transitive, so a star can miss a link between two members. Texts that met
   in buckets, directly or through others, form a family. Members outside a family's main
   component are compared with all of its members, in blocks, on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marginflow.llm.components import connected_components
from marginflow.llm.text import ascii_lower, hashed_shingles, split_words, stored

BINS = 128
ROWS = 5
BANDS = BINS // ROWS
BLOCK = 256

SIGNED = "doc_id bigint, size int, set_a bigint, set_b bigint, keys array<bigint>"


@lru_cache(maxsize=1)
def _borrow_order() -> np.ndarray:
    return np.random.default_rng(7).integers(0, BINS, (BINS, 2048))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of sorted distinct 64-bit hashes (at least one)."""
    bins = (shingles >> np.uint64(64 - (BINS.bit_length() - 1))).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)
    values, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[filled], full[filled] = shingles[first], True
    order, empty, at = _borrow_order(), np.flatnonzero(~full), 0
    while len(empty) and at < order.shape[1]:
        tried = order[empty, at : at + 32]
        hit = full[tried]
        found = hit.any(axis=1)
        values[empty[found]] = values[tried[found, hit[found].argmax(axis=1)]]
        empty, at = empty[~found], at + 32
    values[empty] = shingles[0]
    return values


def bucket_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ``ROWS`` bins."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for column in values[: BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = (keys ^ column) * np.uint64(0xFF51AFD7ED558CCD)
        keys ^= keys >> np.uint64(32)
    return keys


def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit hash of the set, and the bucket keys; empty sets have no keys."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), *_signed(batch.column(1))], ["doc_id", "size", "set_a", "set_b", "keys"])


def _signed(shingles: pa.Array) -> list[pa.Array]:
    values = shingles.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).view(np.uint64)
    ends = np.cumsum(np.asarray(shingles.value_lengths().fill_null(0)))
    sizes, sums, keys = np.zeros(len(ends), np.int32), np.zeros((2, len(ends)), np.uint64), []
    start = 0
    for i, end in enumerate(ends):
        own, start = np.unique(values[start:end]), end
        sizes[i] = len(own)
        if len(own):
            sums[0, i] = own.sum()
            sums[1, i] = ((own ^ (own >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)).sum()
            keys.append(bucket_keys(signature(own)))
    offsets = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
    flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
    return [pa.array(sizes), *(pa.array(x.view(np.int64)) for x in sums), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], width: int = 8192) -> np.ndarray:
    """Intersection size of every set of ``left`` with every set of ``right`` (sorted, distinct)."""
    values = np.unique(np.concatenate(left))
    shared = np.zeros((len(left), len(right)), np.float32)
    places = [[np.searchsorted(values, x[np.isin(x, values, assume_unique=True)]) for x in side] for side in (left, right)]
    for start in range(0, len(values), width):
        dense = []
        for side in places:
            matrix = np.zeros((len(side), width), np.float32)
            for row, at in zip(matrix, side):
                low, high = np.searchsorted(at, (start, start + width))
                row[at[low:high] - start] = 1
            dense.append(matrix)
        shared += dense[0] @ dense[1].T
    return shared


def _missed_links(percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        outside, members = rows[rows["outside"]], rows[~rows["outside"]]
        none = pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
        if outside.empty or members.empty:
            return none
        left, right = [[np.sort(x) for x in side["shingles"]] for side in (outside, members)]
        shared = shared_counts(left, right)
        union = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])[None, :] - shared
        apart = outside["component"].to_numpy()[:, None] != members["component"].to_numpy()[None, :]
        i, j = np.nonzero(apart & (100 * shared >= percent * union))
        links = pd.DataFrame({"a": outside["component"].to_numpy()[i], "b": members["component"].to_numpy()[j]})
        return links.drop_duplicates() if len(links) else none  # one link joins two components

    return compare


def _shingles(text: Column, words: int) -> Column:
    return hashed_shingles(split_words(ascii_lower(text)), words, short=True)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: the group of near copies of every document.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100. ``component_id`` is the smallest key reachable over links, and only
    that document is ``kept``.

    Texts are compared with A-Z lower-cased, by words between ASCII white space. A text shorter
    than a shingle is one shingle. NULL texts and texts without a word have an empty set, link
    with nothing and are kept. Keys are integers; rows without a key are left out, and rows that
    repeat a key give one row each, in the same group if their texts are equal. Only the key and
    the text are read.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where(F.col("doc_id").isNotNull())
    signed = stored(texts.select("doc_id", _shingles(F.col("text"), words)).mapInArrow(sign, SIGNED))

    filled = signed.where("size > 0")
    classes = stored(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"), F.min_by("keys", "doc_id").alias("keys")))

    # Buckets with one member link nothing. The others' fill tells how central a member is.
    dealt = classes.select("first", F.explode("keys").alias("bucket"))
    shared = dealt.groupBy("bucket").count().where("count > 1")
    met = stored(dealt.join(shared, "bucket"))
    central = met.groupBy("first").agg(F.sum("count").alias("weight"))
    centres = met.join(central, "first").groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("first")).alias("least"))).alias("top"))
    pairs = stored(
        met.join(centres, "bucket")
        .select((-F.col("top.least")).alias("a"), F.col("first").alias("b"))
        .where("a <> b")
        .distinct()
    )

    families = stored(connected_components(pairs))
    sets = stored(
        texts.join(families.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.array_distinct(_shingles(F.col("text"), words)).alias("shingles"))
        .dropDuplicates(["doc_id"])
    )
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    confirmed = stored(
        pairs.join(sets.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(sets.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(100 * common >= percent * (F.size("x.shingles") + F.size("y.shingles") - common))
        .select("a", "b")
    )
    # Self-links keep members that no star has linked.
    linked = stored(connected_components(confirmed.unionByName(families.select(F.col("node").alias("a"), F.col("node").alias("b")))))
    links = confirmed.unionByName(_between_components(families, linked, sets, percent))
    groups = connected_components(links)

    members = filled.join(classes.drop("keys"), ["set_a", "set_b"]).select("doc_id", "first", "size")
    grouped = members.join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )
    empty = signed.where("size = 0").select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return grouped.unionByName(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _between_components(families: DataFrame, linked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components of a family that the stars have missed."""
    placed = stored(families.select("node", F.col("component").alias("family")).join(linked, "node"))
    parts = placed.groupBy("family", "component").count()
    split = (
        parts.groupBy("family")
        .agg(F.sum("count").alias("n"), F.max(F.struct("count", "component")).alias("main"))
        .where("n > 2 and n > main.count")
        .select(
            "family",
            F.col("main.component").alias("main"),
            F.ceil(F.col("n") / BLOCK).cast("int").alias("n_blocks"),
            F.ceil((F.col("n") - F.col("main.count")) / BLOCK).cast("int").alias("n_outside"),
        )
    )
    rows = placed.join(split, "family").join(sets, F.col("node") == F.col("doc_id"))

    def blocks(n: str) -> Column:
        return F.sequence(F.lit(0), F.col(n) - 1)

    def own(n: str) -> Column:
        return F.array(F.pmod(F.xxhash64("node"), F.col(n)).cast("int"))

    columns = ["family", "component", "shingles"]
    members = rows.select(*columns, F.lit(False).alias("outside"), own("n_blocks").alias("j"), blocks("n_outside").alias("i"))
    outside = rows.where(F.col("component") != F.col("main")).select(
        *columns, F.lit(True).alias("outside"), blocks("n_blocks").alias("j"), own("n_outside").alias("i")
    )
    dealt = members.unionByName(outside).withColumn("i", F.explode("i")).withColumn("j", F.explode("j"))
    return dealt.groupBy("family", "i", "j").applyInPandas(_missed_links(percent), "a bigint, b bigint")
