"""Token files against the tokenizer itself, on small made-up texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginflow.llm import token_files

TEXTS = [
    (7, "Hello, world! It's 3.14 \"quoted\" #tags... <b>don't</b>"),
    (3, None),
    (1, ""),
    (None, "no key"),
    (9, "Ünïcödé é ﬁ x y \x1c z\tA\r\nB 日本語 😀.😀"),
    (9, "the same key again"),
    (12, "word " * 30_000 + "End."),
    (13, "   \n\t "),
]


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7, 300], np.uint32)
    for n in range(len(numbers) + 1):
        control, data = token_files.pack(numbers[:n])
        assert len(control) == -(-n // 4)
        assert token_files.unpack(control, data, n).tolist() == numbers[:n].tolist()
    assert len(token_files.pack(np.arange(256))[1]) == 256


def test_files_hold_what_the_tokenizer_gives(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "STEP_BYTES", 20)
    content = token_files.read_tokenizer()
    tokenizer = Tokenizer.from_str(content)
    docs = spark.createDataFrame(TEXTS, "doc_id bigint, text string").withColumn("start", F.lit("clash")).repartition(3)
    token_files.write_token_files(token_files.tokenize_documents(docs, content), f"{scratch}/ids")
    found = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()

    assert [r.doc_id for r in found] == [None, 1, 3, 7, 9, 9, 12, 13]
    texts = sorted((key or 0, tokenizer.encode(text or "", add_special_tokens=False).ids + [2]) for key, text in TEXTS)
    read = [(r.doc_id or 0, np.frombuffer(r.token_bytes, "<u4").tolist()) for r in found]
    assert sorted(read) == texts
    sizes = [len(ids) for _, ids in read]
    assert [r.n_tokens for r in found] == sizes
    assert [r.start for r in found] == [sum(sizes[:i]) for i in range(len(sizes))]


def test_an_empty_table_gives_empty_files(spark, scratch):
    none = spark.createDataFrame([], "doc_id bigint, token_bytes binary")
    token_files.write_token_files(none, f"{scratch}/ids")
    assert token_files.read_token_files(spark, f"{scratch}/ids").collect() == []


def test_ids_keep_their_bytes_in_any_slice():
    lists = pa.array([[1, 70_000], [], [3], [4, 5, 6]], pa.list_(pa.int32()))
    column = token_files._as_bytes(lists)
    assert [np.frombuffer(x, "<u4").tolist() for x in column.to_pylist()] == lists.to_pylist()
    for start in range(5):
        ids, sizes = token_files._flat(column[start:])
        assert ids.tolist() == [i for x in lists.to_pylist()[start:] for i in x] and sizes.tolist() == [2, 0, 1, 3][start:]
    assert token_files._flat(pa.array([None, column[0].as_py()], pa.binary()))[1].tolist() == [0, 2]


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(token_files, "STEP_BYTES", 10)
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 3)
    tokenizer = token_files.WordTokenizer(token_files.read_tokenizer(), end_id=None)
    texts = ["one two three", "four one", "two two five six seven", "", "one"]
    wanted = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids for _, step in tokenizer.steps(pa.array(texts)) for ids in step.to_pylist()] == wanted


def test_every_kind_of_word_is_encoded_as_in_its_text():
    tokenizer = token_files.WordTokenizer(token_files.read_tokenizer(), end_id=None)
    assert tokenizer.lowers
    texts = ["İstanbul ª µm ß Straße ÀÉÎ ÿ a\u0301b", "DON'T 'TWAS rock'n'roll it's, 'S", "x<|ENDOFTEXT|>y <|endoftext|>", "A1b2 naïve-ness ÷ × 3,000.5"]
    for text in texts:
        (_, ids), = tokenizer.steps(pa.array([text]))
        assert ids.to_pylist() == [tokenizer.tokenizer.encode(text, add_special_tokens=False).ids]
