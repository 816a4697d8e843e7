"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes few letter counts: an insertion raises one count
by one, a replacement also lowers another. Words one edit apart therefore lie in the same
cell of a k-d tree over letter counts, or in one that can be reached by such a step; all other
cells are skipped. The order of the letters then decides.

There is a tree for every word length. Its cells, fitted to a sample of the words, deal the words
out to tasks: each goes to its own cell, and as a guest to the cells of its own and the next length
that an edit can reach. Every task builds a finer tree of the words of its cell and searches it.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marginflow.llm.text import stored

# Words are stretches of letters of the first 256 code points, with A-Z lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
MIN_CHARS = 6
MIN_COUNT = 5
RATIO = 5

# The trees are fitted to at most this many words; every word is dealt out and searched.
SAMPLE_WORDS = 50_000
CELL_WORDS = 20_000
LEAF_WORDS = 32
COMPARED = 100_000

# Letters as axes: a to z, and six classes of all others. Joining letters can only bring words closer.
# So does counting no further than MOST.
AXES = 32
MOST = 100
AXIS = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)], np.int64)


def as_codes(words: np.ndarray, length: int) -> np.ndarray:
    """One row of ``length`` code points per word."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each axis' letters occur in every row."""
    rows = np.arange(len(codes))[:, None] * AXES
    counts = np.bincount((rows + AXIS[codes]).ravel(), minlength=len(codes) * AXES).reshape(-1, AXES)
    return np.minimum(counts, MOST).astype(np.int8)


@dataclass
class LetterTree:
    """K-d tree over letter counts. ``leaves`` holds the points of every leaf, by their place in the input."""

    points: np.ndarray
    leaf_size: int
    leaves: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        self.root = self._grow(np.arange(len(self.points)))

    def _grow(self, at: np.ndarray) -> tuple:
        if len(at) > self.leaf_size:
            own = self.points[at]
            for axis in np.argsort(-own.var(axis=0), kind="stable")[:4]:
                # The left side takes counts up to the cut. Counts are small, so try the values by the median.
                middle = int(np.median(own[:, axis]))
                sides = [(abs(2 * int((own[:, axis] <= cut).sum()) - len(at)), cut) for cut in (middle - 1, middle)]
                low = own[:, axis] <= min(sides)[1]
                if low.any() and not low.all():
                    return int(axis), min(sides)[1], self._grow(at[low]), self._grow(at[~low])
        self.leaves.append(at)
        return (len(self.leaves) - 1,)

    def reach(self, queries: np.ndarray, lowered: int) -> Iterator[tuple[int, np.ndarray]]:
        """``(leaf, queries)`` for every leaf whose cell can hold a query after one count is raised and ``lowered`` are lowered."""
        everything = [(0, MOST)] * AXES
        none = np.zeros(len(queries), np.int8)
        stack = [(self.root, np.arange(len(queries)), none, none, everything)]
        while stack:
            node, at, up, down, box = stack.pop()
            if not len(at):
                continue
            if len(node) == 1:
                yield node[0], at
                continue
            axis, cut, left, right = node
            value, (low, high) = queries[at, axis], box[axis]
            more_down = down + np.maximum(value - cut, 0) - np.maximum(value - high, 0)
            more_up = up + np.maximum(cut + 1 - value, 0) - np.maximum(low - value, 0)
            fits = more_down <= lowered
            stack.append((left, at[fits], up[fits], more_down[fits], [*box[:axis], (low, cut), *box[axis + 1 :]]))
            fits = more_up <= 1
            stack.append((right, at[fits], more_up[fits], down[fits], [*box[:axis], (cut + 1, high), *box[axis + 1 :]]))

    def cells_only(self) -> LetterTree:
        """The tree without its points, to send to tasks."""
        self.points, self.leaves = self.points[:0], []
        return self

    def home(self, queries: np.ndarray) -> np.ndarray:
        """The leaf in whose cell each query lies."""
        found = np.zeros(len(queries), np.int64)
        stack = [(self.root, np.arange(len(queries)))]
        while stack:
            node, at = stack.pop()
            if len(node) == 1:
                found[at] = node[0]
                continue
            low = queries[at, node[0]] <= node[1]
            stack += [(node[2], at[low]), (node[3], at[~low])]
        return found


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether row ``i`` of ``b`` is row ``i`` of ``a`` after one replaced or inserted letter; rows are code points."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    front = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= a.shape[1]


def near_pairs(queries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs one edit apart; ``points`` are as long as the queries or one letter longer."""
    lowered = int(queries.shape[1] == points.shape[1])
    asked, tree = letter_counts(queries), LetterTree(letter_counts(points), LEAF_WORDS)
    found = []
    for leaf, at in tree.reach(asked, lowered):
        members = tree.leaves[leaf]
        # Words with equal letter counts share a leaf of any size, so take the queries in steps.
        step = max(1, COMPARED // len(members))
        for start in range(0, len(at), step):
            part = at[start : start + step]
            apart = np.abs(asked[part][:, None, :] - tree.points[members][None, :, :]).sum(axis=2, dtype=np.int16)
            i, j = np.nonzero(apart <= 1 + lowered)
            i, j = part[i], members[j]
            good = one_edit(queries[i], points[j])
            found.append((i[good], j[good]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def count_words(texts: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``(word, n)``: how often every word of at least ``min_chars`` letters occurs in all texts."""
    pattern = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw: Counter = Counter()
            for value in batch.column(0):
                raw.update(pattern.findall(value.as_py() or ""))
            words: Counter = Counter()
            while raw:
                word, n = raw.popitem()
                words[word.translate(LOWER)] += n
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    return texts.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, places, letter counts)`` of the words of each length."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield int(length), at, letter_counts(as_codes(words[at], int(length)))


DEALT = "length int, leaf int, home boolean, word string, n bigint"


def _dealt(trees):
    """Send every word to its own cell and to the cells that one edit can reach."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            for length, at, counts in _by_length(words):
                own, longer = trees.value.get(length), trees.value.get(length + 1)
                everyone = np.arange(len(at))
                rows = [(length, own.home(counts) if own else 0, everyone, True)]
                for target, tree, lowered in ((length, own, 1), (length + 1, longer, 0)):
                    rows += [(target, leaf, hit, False) for leaf, hit in (tree.reach(counts, lowered) if tree else [(0, everyone)])]
                sizes = [len(hit) for _, _, hit, _ in rows]
                places = at[np.concatenate([hit for _, _, hit, _ in rows])]
                columns = {
                    "length": np.repeat([target for target, *_ in rows], sizes).astype(np.int32),
                    "leaf": np.concatenate([np.broadcast_to(leaf, len(hit)) for _, leaf, hit, _ in rows]).astype(np.int32),
                    "home": np.repeat([is_home for *_, is_home in rows], sizes),
                    "word": pa.array(words[places], pa.string()),
                    "n": n[places],
                }
                yield pa.RecordBatch.from_pydict(columns)

    return deal


PAIRS = "a string, n_a bigint, b string, n_b bigint"


def _search_cell(key: tuple, rows: pa.Table) -> pa.Table:
    """All pairs of a word and a member of the cell that are one edit apart; equally long pairs once, ``a`` before ``b``."""
    length = key[0].as_py()
    home, words, n = (rows.column(name).to_numpy() for name in ("home", "word", "n"))
    sizes = np.array([len(w) for w in words], np.int64)
    members, a, b = np.flatnonzero(home), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for size in (length - 1, length):
        guests = np.flatnonzero(~home & (sizes == size))
        if len(guests) and len(members):
            i, j = near_pairs(as_codes(words[guests], size), as_codes(words[members], length))
            i, j = guests[i], members[j]
            once = words[i] < words[j] if size == length else np.ones(len(i), bool)
            a, b = np.concatenate([a, i[once]]), np.concatenate([b, j[once]])
    strings = pa.string()
    return pa.table({"a": pa.array(words[a], strings), "n_a": n[a], "b": pa.array(words[b], strings), "n_b": n[b]})


def near_words(words: DataFrame, sample_words: int = SAMPLE_WORDS, cell_words: int = CELL_WORDS) -> DataFrame:
    """``(a, n_a, b, n_b)``: every pair of distinct words ``(word, n)`` that one edit turns into each other, once.

    The cells are fitted to at most ``sample_words`` words, which are collected for it; the result does not
    depend on them.
    """
    spark, total = words.sparkSession, words.count()
    sample = np.array([r.word for r in words.select("word").orderBy(F.xxhash64("word")).limit(sample_words).collect()], object)
    leaf_size = max(LEAF_WORDS, cell_words * len(sample) // max(1, total))
    trees = {length: LetterTree(counts, leaf_size).cells_only() for length, _, counts in _by_length(sample)}
    deal = _dealt(spark.sparkContext.broadcast(trees))
    dealt = words.select("word", "n").mapInArrow(deal, DEALT)
    return dealt.groupBy("length", "leaf").applyInArrow(_search_cell, PAIRS)


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word on the way from each ``word`` over ``form``. The ways must not be circles.

    Every round doubles the steps taken, so long ways need few rounds.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        step = stored(roots.join(ahead, F.col("root") == F.col("_word"), "left"))
        if step.where("_root is not null").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("_root", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word of the texts: its likely standard spelling.

    Words have at least ``min_chars`` letters and occur at least ``min_count`` times in all texts. Two
    are near if one inserted, deleted or replaced letter turns one into the other. ``form`` is the near
    word that occurs most often (of equally frequent ones the first in code-point order), if it occurs
    at least ``ratio`` times as often as the word, else NULL. ``root`` follows the forms to the last.

    Rows of ``docs`` that repeat count as often as they occur. NULL and empty texts have no words, and
    an empty table gives no rows. Only the text column is read.
    """
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often as the word")
    words = stored(count_words(docs, text, min_chars).where(F.col("n") >= min_count))
    pairs = near_words(words)
    sides = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")),
    )
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near")))
    near = pairs.select(F.explode(sides).alias("pair")).select("pair.*").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    judged = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
