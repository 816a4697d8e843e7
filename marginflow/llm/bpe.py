"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

Encoding halves a text until a piece is short, encodes the pieces, and joins neighbours up the
tree. A join re-encodes a window around the seam. The window grows until both of its edges lie at
places where the split pattern always cuts, whatever stands around them: before white space
that follows an ASCII letter, digit or common punctuation mark, and between an ASCII letter and
digit. Tokens outside the window therefore cannot change, and the result equals encoding the
text at once. Decoding halves the ids and concatenates the bytes up the tree.

A text of any length is thus encoded in bounded steps, and the join is associative.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# The split pattern of the rank files: contractions, words, numbers, other characters, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

LEAF_CHARS = 1 << 14
LEAF_IDS = 1 << 14
SEAM_CHARS = 64

# Places where every split ends one match and starts another.
SAFE_CUT = re.compile(r"(?<=[0-9A-Za-z.,;:!?])(?=[ \n])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")


@lru_cache(maxsize=4)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """Tokenizer of a rank file's content: a base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _ids_of_tail(encoding: tiktoken.Encoding, ids: list[int], n_bytes: int, from_end: bool) -> int:
    """How many ids at one end of ``ids`` stand for exactly ``n_bytes`` bytes."""
    count = 0
    while n_bytes > 0:
        n_bytes -= len(encoding.decode_single_token_bytes(ids[-1 - count] if from_end else ids[count]))
        count += 1
    return count


def _join(encoding: tiktoken.Encoding, text: str, start: int, seam: int, end: int, left: list[int], right: list[int]) -> list[int]:
    """Ids of ``text[start:end]`` from those of its two parts."""
    reach, low, high = SEAM_CHARS, None, None
    while low is None or high is None:
        if low is None:
            # A cut needs the character before it, so look one further back.
            cuts = [m.start() for m in SAFE_CUT.finditer(text, max(start, seam - reach), seam)]
            cuts = [c for c in cuts if start < c < seam]
            low = cuts[-1] if cuts else (start if seam - reach <= start else None)
        if high is None:
            cut = next((m.start() for m in SAFE_CUT.finditer(text, seam + 1, min(end, seam + reach)) if seam < m.start() < end), None)
            high = cut if cut is not None else (end if seam + reach >= end else None)
        reach *= 2
    drop = _ids_of_tail(encoding, left, len(text[low:seam].encode("utf-8", "replace")), True)
    skip = _ids_of_tail(encoding, right, len(text[seam:high].encode("utf-8", "replace")), False)
    del left[len(left) - drop :]
    left += encoding.encode_ordinary(text[low:high])
    left += right[skip:]
    return left


def encode(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Token ids of ``text``, equal to encoding it in one go."""

    def reduce(start: int, end: int) -> list[int]:
        if end - start <= leaf:
            return encoding.encode_ordinary(text[start:end])
        seam = (start + end) // 2
        return _join(encoding, text, start, seam, end, reduce(start, seam), reduce(seam, end))

    return reduce(0, len(text))


def decode(encoding: tiktoken.Encoding, ids: list[int], leaf: int = LEAF_IDS) -> bytes:
    """The bytes that ``ids`` stand for."""
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids)
    half = len(ids) // 2
    return decode(encoding, ids[:half], leaf) + decode(encoding, ids[half:], leaf)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """Content of a rank file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """Token ids of a text column as ``array<int>``; NULL and empty texts have none."""
    shared = spark.sparkContext.broadcast(ranks)  # the vocabulary, under a megabyte

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tokenizer(shared.value)
        for texts in batches:
            ids = [np.asarray(encode(encoding, t.as_py() or ""), np.int32) for t in texts]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))

    encode_texts.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode_texts, "array<int>")(text)


def decoded(spark: SparkSession, ids: Column, ranks: bytes) -> Column:
    """Bytes of a column of token ids; NULL and no ids give no bytes."""
    shared = spark.sparkContext.broadcast(ranks)

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tokenizer(shared.value)
        for lists in batches:
            yield pa.array([decode(encoding, x.values.to_numpy().tolist() if x.is_valid else []) for x in lists], pa.binary())

    decode_ids.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode_ids, "binary")(ids)


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` to every row.

    NULL and empty texts get an empty array. All rows and other columns are kept; a column named
    ``token_ids`` is replaced.
    """
    return docs.withColumn("token_ids", encoded(docs.sparkSession, F.col(text), ranks))


def decode_documents(docs: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to every row."""
    return docs.withColumn("decoded", decoded(docs.sparkSession, F.col(ids), ranks))
