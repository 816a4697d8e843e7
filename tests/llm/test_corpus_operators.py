"""Operators over a whole corpus, against brute force on small made-up documents."""

from __future__ import annotations

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from marginflow.llm import line_dedup, mixing, near_dedup, quality_ranking, toxicity

DOCS = "doc_id bigint, text string, source string, line string, `count` int"


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, "s", 1)[:5] if len(r) == 3 else (*r, None, "s", 1) for r in rows], DOCS)


def lines_of(rows: list[tuple]) -> dict:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders: dict[str, set] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)

    def keep(doc: int, line: str) -> bool:
        return len(key(line)) < 10 or min(holders[key(line)]) == doc

    return {doc: "\n".join(x for x in (text or "").split("\n") if keep(doc, x)) for doc, text in rows}


def test_repeated_lines_go_and_come_back(spark):
    rng = random.Random(1)
    pool = [f"This line has number {i}" for i in range(25)] + ["short", "", "  This LINE has number 1\t", "ünïcödé line"]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 9)))) for i in range(40)] + [(50, None), (51, "")]
    docs = frame(spark, rows)
    early, late = docs.where("doc_id % 2 = 1"), docs.where("doc_id % 2 = 0")
    index = line_dedup.add_documents(line_dedup.empty_index(docs, n_shards=4), early)
    index = line_dedup.add_documents(index, late)

    def kept(some, state) -> dict:
        return {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(some, state).collect()}

    assert kept(docs, index) == lines_of(rows)
    # Without the even documents, the odd ones get back the lines that only those had repeated.
    assert kept(early, line_dedup.remove_documents(index, late)) == lines_of([r for r in rows if r[0] % 2])
    assert kept(docs.limit(0), line_dedup.empty_index(docs)) == {}


def test_long_documents_take_time_in_proportion(spark):
    rows = [(i, "\n".join(f"This line has number {n}" for n in range(40_000)) + f"\nThe end of document {i}") for i in range(2)]
    docs = frame(spark, rows)
    start = time.monotonic()
    index = line_dedup.add_documents(line_dedup.empty_index(docs), docs)
    kept = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs, index).collect()}
    assert kept == {0: (rows[0][1], 0), 1: ("The end of document 1", 40_000)}
    assert time.monotonic() - start < 60  # comparing all pairs of lines takes many minutes


def test_shards_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 20)
    rows = [(i, f"This line has number {i}\nThis line has number {i // 2 + 500}") for i in range(100)]
    docs = frame(spark, rows)
    index = line_dedup.empty_index(docs, n_shards=2)
    for part, n_shards in ((docs.where("doc_id < 20"), 2), (docs.where("doc_id >= 20"), 8)):
        index = line_dedup.add_documents(index, part)
        assert index.n_shards == n_shards
    assert index.counts.select("shard").distinct().count() == 8
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, index).collect()} == lines_of(rows)


def test_filters_spare_new_lines_the_exact_lookup(spark):
    def lines(first: int, last: int) -> list[tuple[int, str, str]]:
        return [(i, f"this is line number {i}\nand here is another {i // 2}", "") for i in range(first, last)]

    docs = frame(spark, lines(1, 2001))
    index = line_dedup.add_documents(line_dedup.empty_index(docs, n_shards=4), docs)

    def asked(rows: list[tuple[int, str, str]]) -> int:
        found = line_dedup._references(frame(spark, rows), "doc_id", "text", 10).select("line", line_dedup._shard(4).alias("shard"))
        return line_dedup.possibly_known(index, found.distinct()).count()

    assert asked(lines(1, 2001)) == 2000 + 1001
    assert asked(lines(5000, 7000)) < 30
    again = line_dedup.add_documents(index, frame(spark, lines(1901, 2101)))
    counted = {r.first_doc: r.n_docs for r in again.counts.where("n_docs > 1").collect()}
    assert counted == {i: 2 for i in range(2, 2100, 2)}
    assert again.references.count() == 2 * 2100
    index = line_dedup.remove_documents(again, frame(spark, lines(2, 2101)))
    assert asked(lines(1, 2101)) < 10 and index.counts.count() == index.references.count() == 2


def test_cuckoo_filter_forgets_only_what_is_removed():
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 4000)
    state = line_dedup.CuckooFilter(2000)
    state.add(hashes[:2000])
    assert state.may_hold(hashes[:2000]).all() and state.may_hold(hashes[2000:]).mean() < 0.01
    state.remove(hashes[:1000])
    again = line_dedup.CuckooFilter.from_bytes(state.to_bytes())
    assert again.may_hold(hashes[1000:2000]).all() and again.may_hold(hashes[:1000]).mean() < 0.01


def test_near_copies_match_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for family in range(6):
        base = [f"f{family}w{rng.randint(0, 60)}" for _ in range(120)]
        for _ in range(12):
            copy = base[:]
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = f"e{rng.random()}"
            rows.append((len(rows) * 3 + 1, " ".join(copy).upper() if rng.random() < 0.3 else "\n".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "One"), (905, "two words"), (None, "no key")]
    rng.shuffle(rows)
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words and doc else set()
    group = {doc: doc for doc in sets if doc}
    for _ in range(20):
        for a in group:
            for b in group:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_dedup.near_duplicates(frame(spark, rows), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_dedup.near_duplicates(frame(spark, [])).count() == 0


def test_sources_stay_within_one_block_of_their_weight():
    hot = {"hot": (1 / 3) ** 0.7, **{f"s{i}": (2 / 57) ** 0.7 for i in range(19)}}
    for weights in ({"a": 50, "b": 31, "c": 15, None: 4}, hot):
        total, seen = sum(weights.values()), dict.fromkeys(weights, 0)
        blocks = {s: int(50_000 * w / total) for s, w in weights.items()}
        for slot, (source, block) in enumerate(mixing.fair_schedule(blocks, weights)):
            assert block == seen[source]
            seen[source] += 1
            if slot < 49_000:
                assert all(abs(seen[s] * total - (slot + 1) * w) < total for s, w in weights.items())
        assert seen == blocks


def test_mixed_rows_follow_the_shares(spark):
    shares = {"a": 617, "b": 301, None: 79}
    total = sum(shares.values())
    rows = [(i, "t", "a" if i % 100 < 62 else "b" if i % 100 < 92 else None, "", 1) for i in range(6000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS), shares, block_rows=1, bucket_rows=500).collect()
    seen = dict.fromkeys(shares, 0)
    for place, row in enumerate(got[:5800]):
        seen[row.source] += 1
        assert row.mix_slot == place and all(abs(seen[s] * total - (place + 1) * w) < total for s, w in shares.items())


def test_the_schedule_is_as_long_for_large_tables(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 50)).alias("source"))
    shares = mixing.tempered_shares(docs, period=500)
    assert len(shares) == 51 and min(shares.values()) > 0 and abs(sum(shares.values()) - 500) <= 51
    seen, total = dict.fromkeys(shares, 0), sum(shares.values())
    rows_of = {r[0]: r[1] for r in docs.groupBy("source").count().collect()}
    runs_out = min(rows_of[s] * total // n for s, n in shares.items())
    for place, row in enumerate(mixing.mix_sources(docs, shares, block_rows=1).take(runs_out)):
        seen[row.source] += 1
        assert all(abs(seen[s] * total - (place + 1) * n) < total for s, n in shares.items())


def test_mixing_keeps_every_row(spark):
    rows = [(i, f"t{i}", "a" if i % 3 else None if i % 2 else "b") for i in range(500)] + [(1, "t1", "a")]
    docs = frame(spark, rows)
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 3}, block_rows=4, bucket_rows=50)
    got = mixed.collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted((r[0], r[1]) for r in rows)
    places = [(r.mix_slot, r.mix_row) for r in got]
    assert places == sorted(places) and len(set(places)) == len(places)
    assert mixing.mix_sources(docs.limit(0), {"a": 1}).count() == 0


def made_comments(seed: int, n: int) -> list[tuple[str, int]]:
    """Made-up comments in which one group is named mostly by toxic ones."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        toxic = rng.random() < 0.4
        words = [f"word{rng.randint(0, 300)}" for _ in range(12)]
        if toxic and rng.random() < 0.8:
            words.append(rng.choice(["badword", "worseword"]))
        if rng.random() < (0.8 if toxic else 0.1):
            words.append("muslim")
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_counterfactuals_take_the_blame_off_identity_terms():
    rows = made_comments(4, 2000)
    found, labels = [toxicity.features(t) for t, _ in rows], np.array([y for _, y in rows])
    pairs = [(toxicity.features(t), toxicity.features(s)) for t, _ in rows if (s := toxicity.swapped(t))]
    plain, fair = toxicity.fit(found, labels), toxicity.fit(found, labels, pairs, fairness=20)

    def gap(model) -> float:
        neutral = "my neighbour is a {} person"
        return model.score(toxicity.features(neutral.format("muslim"))) - model.score(toxicity.features(neutral.format("christian")))

    assert gap(plain) > 0.2 and abs(gap(fair)) < gap(plain) / 3
    held = made_comments(5, 500)
    bad = [fair.score(toxicity.features(t)) for t, _ in held if "badword" in t or "worseword" in t]
    good = [fair.score(toxicity.features(t)) for t, y in held if not y]
    assert np.mean(bad) > np.mean(good) + 0.3
    assert toxicity.fit(found[:3], np.zeros(3)).score(found[0]) < 0.5


def test_upper_case_words_are_counted_over_the_whole_text():
    style = quality_ranking.measures(" ".join(["word", "WORD", "word", "word"] * 150))
    assert np.isclose(style[len(quality_ranking.BYTE_CLASSES)], 0.25)


def test_quality_ranking_separates_held_out_texts(spark):
    rng = random.Random(6)

    def made(i: int) -> tuple:
        words = [f"word{rng.randint(0, 400)}" for _ in range(rng.randint(20, 200))]
        good = i % 4 > 0
        return i, " ".join(words) + "." if good else rng.choice([" | ", "!! ", "$$$ "]).join(words), int(good)

    rows = [made(i) for i in range(400)]
    docs = frame(spark, [r[:2] for r in rows] + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (1000, None)], "doc_id bigint, quality int")
    model = quality_ranking.train_quality(docs, labels)
    scored = {r.doc_id: r.s for r in docs.select("doc_id", quality_ranking.quality_score(spark, docs.text, model).alias("s")).collect()}
    right = [(scored[i] >= quality_ranking.CUT_SCORE) == bool(y) for i, _, y in rows]
    assert np.mean(right) > 0.97 and all(0 <= s <= 1 for s in scored.values())
    nothing = quality_ranking.train_quality(docs, labels.limit(0))
    assert 0 <= nothing.score(np.zeros((1, quality_ranking.MEASURES)))[0] <= 1
