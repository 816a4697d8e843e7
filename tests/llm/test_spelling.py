"""Spelling variants against brute force, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from marginflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list, min_chars: int, min_count: int, ratio: int) -> dict:
    runs = [run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs if len(run) >= min_chars)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b is not None and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_texts() -> list:
    rng = random.Random(4)
    stems = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    words = []
    for i, stem in enumerate(stems):
        words += [stem] * rng.choice([1, 3, 40, 250])
        for _ in range(4):
            at = rng.randrange(len(stem))
            changed = stem[:at] + rng.choice(["", "a", "É", "bc"]) + stem[at + 1 :]
            words += [changed.upper() if i % 2 else changed] * rng.choice([1, 2, 8, 50])
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "1", "\n"]).join(words[i : i + 70]) for i in range(0, len(words), 70)]
    return [*texts, None, "", "ñ" * 5000 + " ñandú"]


def test_variants_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs, min_chars=5, min_count=2, ratio=3).collect()}
    wanted = expected(texts, 5, 2, 3)
    assert found == wanted
    assert any(form and root != form for form, root, *_ in wanted.values())  # some ways have two steps


def test_the_cells_do_not_change_the_pairs(spark):
    rng = random.Random(8)
    words = sorted({"".join(rng.choice("abcd") for _ in range(rng.randint(4, 7))) for _ in range(500)})
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n bigint").repartition(3)
    wanted = {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}
    for sample, cell in ((50_000, 20_000), (300, 40), (20, 1)):
        pairs = [frozenset((r.a, r.b)) for r in spelling.near_words(table, sample, cell).collect()]
        assert len(pairs) == len(set(pairs)) and set(pairs) == wanted


def test_a_tree_skips_far_cells():
    rng = np.random.default_rng(2)
    points = spelling.letter_counts(rng.integers(97, 123, (4000, 8)).astype(np.uint8))
    tree = spelling.LetterTree(points, 32)
    read = sum(len(at) * len(tree.leaves[leaf]) for leaf, at in tree.reach(points, 1))
    assert sorted(np.concatenate(tree.leaves)) == list(range(4000))
    assert read < 0.5 * 4000 * 4000


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
