"""Reversible line de-duplication: exact reference tables behind sharded cuckoo filters.

A line is known by a 128-bit hash of its trimmed, lower-cased text. The index keeps

- ``references``: which document holds which line, the exact truth;
- ``counts``: per line, the number of documents and the smallest of them;
- ``filters``: per shard of the hash space, a cuckoo filter of all known lines, two to five bytes each.

New lines ask the filters first. What a filter doesn't hold is surely new and is added as it is;
only possible hits, few in most updates, are looked up in the exact tables. Unlike a Bloom filter, a
cuckoo filter can forget: removing documents lowers the counts, takes lines that nobody holds any
more out of the filters, and brings back the text of lines that are no longer repeated. A filter is
changed in place, and built anew from the counts only when it gets full. The number of shards grows
with the lines, so that a shard stays small enough for one task.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marginflow.llm.text import SPACE_CHARS, ascii_lower, bind, packed, stored

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
MIN_CHARS = 10
SHARD_LINES = 200_000
SLOTS = 4
MAX_MOVES = 500
MAX_FILL = 0.9


class CuckooFilter:
    """Approximate set of 64-bit hashes with deletion: 16-bit marks in buckets of four slots.

    ``may_hold`` never misses a member; it is wrong for about one in 8,000 others.
    """

    def __init__(self, capacity: int, table: np.ndarray | None = None):
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, capacity) / (SLOTS * 0.8)))))
        self.table = np.zeros((buckets, SLOTS), np.uint16) if table is None else table

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(0, np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = hashes.astype(np.int64, copy=False).view(np.uint64)
        marks = (hashes & np.uint64(0xFFFF)).astype(np.uint16)
        marks[marks == 0] = 1
        first = ((hashes >> np.uint64(16)) & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(hashes)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def _fill(self, buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Put marks into free slots of their buckets; returns which have found one."""
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        nth = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)  # among the marks for the same bucket
        free = self.table[buckets] == 0
        own = free & (np.cumsum(free, axis=1) == nth[:, None] + 1)
        fits = own.any(axis=1)
        self.table[buckets[fits], own[fits].argmax(axis=1)] = marks[order[fits]]
        placed = np.zeros(len(marks), bool)
        placed[order[fits]] = True
        return placed

    def add(self, hashes: np.ndarray) -> None:
        """Add new members; the caller builds a larger table if this one overflows."""
        marks, first, second = self._places(hashes)
        left = np.arange(len(marks))
        for buckets in (first, second):
            left = left[~self._fill(buckets[left], marks[left])]
        rng = np.random.default_rng(len(hashes))
        for mark, first, second in zip(marks[left], first[left], second[left]):
            bucket = first if (self.table[first] == 0).any() else second
            for _ in range(MAX_MOVES):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
                slot = rng.integers(SLOTS)
                mark, self.table[bucket, slot] = self.table[bucket, slot], mark
                bucket = self._other(bucket, mark)
            else:
                raise OverflowError("the filter is full")

    def remove(self, hashes: np.ndarray) -> None:
        """Remove members; the hashes must have been added."""
        for mark, first, second in zip(*self._places(hashes)):
            bucket = first if (self.table[first] == mark).any() else second
            slot = np.flatnonzero(self.table[bucket] == mark)[0]
            self.table[bucket, slot] = 0


@dataclass(frozen=True)
class LineIndex:
    """State of the index; updates return a new one and leave the old tables as they are."""

    references: DataFrame  # line, doc_id
    counts: DataFrame  # line, shard, n_docs, first_doc
    filters: DataFrame  # shard, filter of the shard's lines
    n_shards: int


def line_keys(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Per line of ``text``, the 128-bit hash of its trimmed, lower-cased form; NULL if it is short."""

    def key(line: Column) -> Column:
        return bind(F.btrim(line, F.lit(SPACE_CHARS)), lambda x: F.when(F.length(x) >= min_chars, F.unhex(F.md5(x.cast("binary")))))

    return F.transform(F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n"), key)


def _references(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    lines = F.filter(line_keys(F.col(text), min_chars), lambda x: x.isNotNull())
    return docs.where(F.col(key).isNotNull()).select(F.explode(lines).alias("line"), F.col(key).alias("doc_id"))


def _shard(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("line"), F.lit(n_shards)).cast("int")


def _count(references: DataFrame, n_shards: int) -> DataFrame:
    return references.groupBy("line").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc")).withColumn("shard", _shard(n_shards))


def _hashes(lines: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(lines), np.int64).reshape(-1, 2)[:, 0]


def _changed_filter(key: tuple, changes: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
    """Apply one shard's changes (``change`` 1: a new line, -1: one less), or build its filter from all its lines (0)."""
    if changes.empty:
        return old[["shard", "filter"]]
    lines = {change: _hashes(changes.loc[changes["change"] == change, "line"]) for change in (-1, 0, 1)}
    if len(lines[0]):
        state = _built(lines[0])
    else:
        state = CuckooFilter.from_bytes(old["filter"].iloc[0])
        state.remove(lines[-1])
        state.add(lines[1])
    return pd.DataFrame({"shard": [int(changes["shard"].iloc[0])], "filter": [state.to_bytes()]})


def _built(members: np.ndarray) -> CuckooFilter:
    capacity = len(members)
    while True:
        state = CuckooFilter(capacity)
        try:
            state.add(members)
            return state
        except OverflowError:
            capacity *= 2


def _possible(key: tuple, lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if lines.empty or filters.empty:
        return lines[["line"]].iloc[:0]
    return lines.loc[CuckooFilter.from_bytes(filters["filter"].iloc[0]).may_hold(_hashes(lines["line"])), ["line"]]


FILTERS = "shard int, filter binary"


def possibly_known(index: LineIndex, lines: DataFrame) -> DataFrame:
    """Those of the distinct ``(line, shard)`` that the index may hold: all that it does, and one in some thousand others."""
    return lines.select("shard", "line").groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInPandas(_possible, "line binary")


def _updated(index: LineIndex, references: DataFrame, counts: DataFrame, changes: DataFrame) -> LineIndex:
    """The index with new exact tables; ``changes`` names the lines that came (``change`` 1) or went (-1)."""
    n_lines, n_shards, filters = counts.count(), index.n_shards, index.filters
    while n_lines > n_shards * SHARD_LINES:
        n_shards *= 2
    if n_shards > index.n_shards:  # Deal all lines anew and build all filters from them.
        counts, filters = counts.withColumn("shard", _shard(n_shards)), filters.limit(0)
    room = filters.select("shard", (F.octet_length("filter") / 2 * MAX_FILL).alias("room"))
    full = stored(counts.groupBy("shard").count().join(room, "shard", "left").where("room is null or count > room").select("shard"))
    parts = (
        changes.select("line", _shard(n_shards).alias("shard"), "change")
        .join(full, "shard", "left_anti")
        .unionByName(counts.join(full, "shard", "left_semi").select("line", "shard", F.lit(0).alias("change")))
    )
    filters = parts.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(_changed_filter, FILTERS)
    return LineIndex(references, counts, stored(filters), n_shards)


def empty_index(docs: DataFrame, n_shards: int = 64, key: str = "doc_id") -> LineIndex:
    """An index without documents, for keys of the type in ``docs``.

    ``n_shards`` doubles as often as needed to keep shards at ``SHARD_LINES`` distinct lines on average.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    return LineIndex(
        spark.createDataFrame([], f"line binary, doc_id {kind}"),
        spark.createDataFrame([], f"line binary, n_docs bigint, first_doc {kind}, shard int"),
        spark.createDataFrame([], FILTERS),
        n_shards,
    )


def add_documents(index: LineIndex, docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> LineIndex:
    """Index with the lines of ``docs`` added. Documents already in it, and repeated rows, count once."""
    new = stored(_references(docs, key, text, min_chars).distinct())
    hits = stored(possibly_known(index, new.select("line", _shard(index.n_shards).alias("shard")).distinct()))
    again = stored(new.join(hits, "line", "left_semi").join(index.references, ["line", "doc_id"], "left_semi"))
    new = new.join(again, ["line", "doc_id"], "left_anti")

    fresh = stored(_count(new, index.n_shards))
    old = stored(index.counts.join(hits, "line", "left_semi"))
    both = fresh.join(hits, "line", "left_semi").unionByName(old).groupBy("line", "shard").agg(F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"))
    counts = index.counts.join(hits, "line", "left_anti").unionByName(fresh.join(hits, "line", "left_anti")).unionByName(both)
    came = fresh.join(old, "line", "left_anti").select("line", F.lit(1).alias("change"))
    return _updated(index, stored(index.references.unionByName(new)), stored(counts), came)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """Index without the documents in the column ``doc_id``; lines that only they repeated come back."""
    doc_ids = stored(doc_ids.select("doc_id").distinct())
    touched = stored(index.references.join(doc_ids, "doc_id", "left_semi").select("line").distinct())
    references = stored(index.references.join(doc_ids, "doc_id", "left_anti"))
    left = stored(_count(references.join(touched, "line", "left_semi"), index.n_shards))
    counts = index.counts.join(touched, "line", "left_anti").unionByName(left)
    went = touched.join(left, "line", "left_anti").select("line", F.lit(-1).alias("change"))
    return _updated(index, references, stored(counts), went)


def repeated_lines(index: LineIndex) -> DataFrame:
    """``(line, first_doc)`` of the lines that several documents hold."""
    return index.counts.where("n_docs > 1").select("line", "first_doc")


def _key(line: str, min_chars: int) -> bytes | None:
    """The same key as ``line_keys`` gives."""
    line = line.strip(SPACE_CHARS).translate(LOWER)
    return md5(line.encode()).digest() if len(line) >= min_chars else None


def _without(min_chars: int):
    """Texts without the lines whose keys are listed, and how many went; NULL where none are listed."""

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, drops in batches:
            results = []
            for text, listed in zip(texts, drops):
                if not listed.is_valid:
                    results.append(None)
                    continue
                gone, lines = set(listed.as_py()), text.as_py().split("\n")
                kept = [line for line in lines if _key(line, min_chars) not in gone]
                results.append({"text": "\n".join(kept), "n_dropped": len(lines) - len(kept)})
            yield pa.array(results, pa.struct([("text", pa.string()), ("n_dropped", pa.int64())]))

    cut.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(cut, "text string, n_dropped bigint")


def drop_repeated_lines(docs: DataFrame, index: LineIndex, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that another document with a smaller key holds.

    Replaces ``text`` and adds ``n_lines`` (before) and ``n_dropped``; columns of these names are
    replaced. ``index`` must hold the documents. Lines are compared trimmed of white space and with
    A-Z lower-cased; lines below ``min_chars`` characters always stay. NULL and empty texts are one
    empty line and become an empty text. All rows stay, also those without a key, which are
    left as they are, and repeated rows, which lose the same lines.
    """
    # Stored, so that the join can broadcast it if small, or else split a line that many documents hold.
    repeated = stored(repeated_lines(index))
    drops = stored(
        index.references.join(repeated, "line")
        .where("doc_id <> first_doc")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("line").alias("_drops"))
    )
    rows = packed(docs.drop("n_lines", "n_dropped"), key=F.col(key), body=F.coalesce(F.col(text), F.lit("")))

    lines = F.size(F.split("body", "\n")).cast("long")
    affected = F.when(F.col("_drops").isNotNull(), F.col("body"))  # other texts need not leave the JVM
    judged = rows.join(drops, F.col("key") == F.col("_doc"), "left").withColumn("kept", _without(min_chars)(affected, F.col("_drops")))
    new_text = F.coalesce("kept.text", "body")
    return judged.select(
        *[new_text.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.drop("n_lines", "n_dropped").columns],
        lines.alias("n_lines"),
        F.coalesce("kept.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
