"""Token files: the ids of whole documents in order, packed so that numpy decodes them by table lookup.

Ids are numbered anew by how often they occur, so that the frequent ones are small. A number takes
one to four whole bytes. Their lengths stand apart, four to a control byte, so a reader finds all
lengths with one lookup in a table of 256 rows, and all numbers with array operations.

A set of token files is a folder with three tables, readable with or without Spark:

- ``documents``: the packed ids of every document, in order (``part``, then ``before``);
- ``parts``: per written part, the number of ids before it;
- ``vocabulary``: the token id of every number.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from marginflow.llm.text import stored

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

PACKED = "part int, before bigint, doc_id bigint, n_tokens bigint, control binary, data binary"
PARTS = "part int, start bigint"
VOCABULARY = "number int, token_id int"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary"

# Byte lengths of the four numbers that a control byte describes, lowest bits first.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4", copy=False)
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = extra
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` turned into these bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    numbers = padded[starts].astype(np.uint32)
    for i in range(1, int(lengths.max(initial=1))):
        numbers |= np.where(lengths > i, padded[starts + i], 0).astype(np.uint32) << np.uint32(8 * i)
    return numbers


# Puts a space between an ASCII letter or digit and a punctuation mark. The tokenizer always
# splits there and drops white space, so the ids stay the same, but fewer distinct words remain.
BEFORE_MARK = r"([A-Za-z0-9])([.,;:!?)\"#$%&*])"

STEP_BYTES = 2_000_000
KNOWN_WORDS = 500_000
COUNTED_IDS = 1 << 20


# Words that the tokenizer takes as one piece each, so that several can be encoded in one text.
ONE_PIECE = re.compile("[a-zß-öø-ÿ]+")
WORD_END = "</w>"


class WordTokenizer:
    """Token ids of texts, equal to encoding each in one go, for tokenizers that split at white space and drop it.

    Every distinct word is encoded once, and its ids are looked up wherever it stands. At most about
    ``KNOWN_WORDS`` words are remembered from one step to the next.
    """

    def __init__(self, content: str, end_id: int | None = END_ID):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer, self.end_id = Tokenizer.from_str(content), end_id
        self.lowers = "Lowercase" in repr(self.tokenizer.normalizer)
        self.kind = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words: plain ones joined in one text, whose ids part at word ends, all others one by one."""
        plain = [w for w in words if ONE_PIECE.fullmatch(w)]
        ids = self._encode([" ".join(plain)])[0]
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(plain):  # a vocabulary without word ends
            plain, ends = [], ends[:0]
        joined, size = ids.tobytes(), self.kind.itemsize
        cuts = [0, *(ends * size).tolist()]
        self.known.update((w, joined[a:b]) for w, a, b in zip(plain, cuts, cuts[1:]))
        others = [w for w in words if w not in self.known]
        self.known.update((w, x.tobytes()) for w, x in zip(others, self._encode(others)))

    def _ids_of(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        unknown = [i for i, ids in enumerate(found) if ids is None]
        if len(self.known) + len(unknown) > KNOWN_WORDS:
            self.known, unknown = {}, range(len(words))
        for start in range(0, len(unknown), 10_000):
            self._learn([words[i] for i in unknown[start : start + 10_000]])
        for i in unknown:
            found[i] = self.known[words[i]]
        return found

    def _step(self, texts: pa.Array) -> pa.ListArray:
        if self.lowers and not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are spelled in lower case
            texts = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, BEFORE_MARK, r"\1 \2"))
        words = split.flatten().dictionary_encode()
        ids_of = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids_of), np.int64, len(ids_of)) // self.kind.itemsize
        table = np.frombuffer(b"".join(ids_of), self.kind)
        which = words.indices.to_numpy()
        n = sizes[which]
        ends = np.cumsum(n)
        # The place in the table of every id: its word's first place, then one further each.
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends + n, n)
        ids = table[places].astype(np.int32)
        words_before = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)
        text_ends = np.concatenate([[0], ends])[words_before]
        if self.end_id is not None:
            ids = np.insert(ids, text_ends, self.end_id)
            text_ends = text_ends + np.arange(1, len(text_ends) + 1)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], text_ends]).astype(np.int32)), pa.array(ids))

    def steps(self, texts: pa.Array) -> Iterator[tuple[int, pa.ListArray]]:
        """The ids of stretches of texts of about ``STEP_BYTES``, each with the place of its first text."""
        texts = pc.fill_null(texts, "")
        step = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // STEP_BYTES
        starts = np.flatnonzero(np.diff(step, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield int(start), self._step(texts[start:end])


@lru_cache(maxsize=1)
def word_tokenizer(content: str, end_id: int | None) -> WordTokenizer:
    """The tokenizer of this Python worker, which remembers words from one task to the next."""
    return WordTokenizer(content, end_id)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Content of a tokenizer file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenize_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int | None = END_ID) -> DataFrame:
    """``(doc_id, token_bytes)`` of every row, ``end_id`` after each text; NULL counts as an empty text.

    ``token_bytes`` holds the ids as little-endian unsigned 32-bit numbers, which pass between
    Python and Spark as one block, not number by number.

    ``key`` is an integer; it may be NULL or repeat. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # the vocabulary, a few megabytes

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(shared.value, end_id)
        for batch in batches:
            for start, ids in encoder.steps(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[start : start + len(ids)], _as_bytes(ids)], ["doc_id", "token_bytes"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(encode_texts, "doc_id bigint, token_bytes binary")


def _as_bytes(lists: pa.ListArray) -> pa.BinaryArray:
    """Each list of ids as the bytes of its numbers, without a copy."""
    offsets = pa.array(lists.offsets.to_numpy() * 4)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, offsets.buffers()[1], lists.values.buffers()[1]])


def _flat(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of their bytes, and how many each row has (NULL: none)."""
    column = pc.fill_null(column, b"")
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    if not sizes.sum():
        return np.zeros(0, np.int32), sizes
    _, offsets, data = column.buffers()
    return np.frombuffer(data, "<i4", sizes.sum(), np.frombuffer(offsets, np.int32)[column.offset]), sizes


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in a partition."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        ids = _flat(batch.column(0))[0]
        for start in range(0, len(ids), COUNTED_IDS):
            found = np.bincount(ids[start : start + COUNTED_IDS], minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["token_id", "n"])


def _pack_with(numbers):
    """Pack every document's ids; ``numbers`` holds the number of every token id."""

    def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = _flat(batch.column(1))
            ends = np.cumsum(sizes)
            packed = [pack(numbers.value[ids[end - size : end]]) for end, size in zip(ends, sizes)]
            control, data = (pa.array([p[side] for p in packed], pa.binary()) for side in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), control, data], ["doc_id", "n_tokens", "control", "data"])

    return pack_documents


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the part, and the number of ids before each document in it."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = batch.column(1).to_numpy()
        ends = before + np.cumsum(sizes)
        parts = pa.array(np.full(len(sizes), part, np.int32))
        names = ["part", "before", *batch.schema.names]
        yield pa.RecordBatch.from_arrays([parts, pa.array(ends - sizes), *batch.columns], names)
        before = int(ends[-1]) if len(ends) else before


def write_token_files(tokens: DataFrame, path: str, key: str = "doc_id", ids: str = "token_bytes") -> None:
    """Write the ids of all documents to the new folder ``path``, in ascending order of ``key``.

    ``key`` is an integer, ``ids`` the bytes of little-endian unsigned 32-bit numbers (NULL: none),
    as ``tokenize_documents`` gives them; other columns are not written. Rows without a key come first, and rows that repeat a key follow each other; all are
    kept. An empty table gives empty files. What reaches the driver is one number per distinct
    token id, which the vocabulary bounds, and one per written part.
    """
    spark = tokens.sparkSession
    rows = stored(tokens.select(F.col(key).cast("long").alias("doc_id"), F.col(ids).alias("token_bytes")))
    counts = rows.select("token_bytes").mapInArrow(_count_ids, "token_id int, n bigint").groupBy("token_id").agg(F.sum("n").alias("n"))
    by_count = [r.token_id for r in counts.orderBy(F.desc("n"), "token_id").collect()]
    spark.createDataFrame(list(enumerate(by_count)), VOCABULARY).coalesce(1).write.parquet(f"{path}/vocabulary")

    numbers = np.zeros(max(by_count, default=0) + 1, np.uint32)
    numbers[by_count] = np.arange(len(by_count))
    pack_documents = _pack_with(spark.sparkContext.broadcast(numbers))
    # Packed before the shuffle, which halves it. The row number lets rows that share a key, or have none, go to several tasks.
    in_order = (
        rows.mapInArrow(pack_documents, "doc_id bigint, n_tokens bigint, control binary, data binary")
        .withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange("doc_id", "row")
        .sortWithinPartitions("doc_id", "row")
        .drop("row")
    )
    in_order.mapInArrow(_place, PACKED).write.parquet(f"{path}/documents")

    written = spark.read.schema(PACKED).parquet(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = accumulate((r.n for r in written), initial=0)
    spark.createDataFrame([(r.part, start) for r, start in zip(written, starts)], PARTS).coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, token_bytes)`` of every document in a folder of token files.

    ``start`` counts the ids of all documents before it. ``token_bytes`` holds the ids as
    little-endian unsigned 32-bit numbers, as ``numpy.frombuffer`` takes them.
    """
    numbered = spark.read.schema(VOCABULARY).parquet(f"{path}/vocabulary").orderBy("number").collect()
    vocabulary = spark.sparkContext.broadcast(np.array([r.token_id for r in numbered], "<u4"))
    starts = spark.sparkContext.broadcast({r.part: r.start for r in spark.read.schema(PARTS).parquet(f"{path}/parts").collect()})

    def unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, before, doc_ids, sizes, control, data = batch.columns
            packed = zip(control, data, sizes.to_numpy())
            ids = [vocabulary.value[unpack(c.as_py(), d.as_py(), n)].tobytes() if n else b"" for c, d, n in packed]
            start = before.to_numpy() + np.array([starts.value[p] for p in part.to_numpy()], np.int64)
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start), sizes, pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "token_bytes"])

    return spark.read.schema(PACKED).parquet(f"{path}/documents").mapInArrow(unpack_documents, DOCUMENTS)
