"""Operators over single texts, against brute force on small made-up texts."""

from __future__ import annotations

import os
import random
import re

import pyspark.sql.functions as F

from marginflow.llm import bpe, chat, fingerprints, licenses, quality_rules

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, extra string"


def texts(seed: int, n: int, words: list[str]) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "  "]) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def frame(spark, made: list):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(made)], DOCS)


ODD = [None, "", " \n ", "word", "!!!", "a b", "same line here\nsame line here", "🙂 é" * 30]


def test_bpe_tree_equals_one_pass():
    encoding = bpe.tokenizer(bpe.read_ranks())
    rng = random.Random(2)
    parts = ["a", "the", " of", " ", "  ", "\n", "'s", "'ll", "12", "é", "的", ".", "!!", "\t", "🙂", "\x1c"]
    for _ in range(400):
        text = "".join(rng.choice(parts[: rng.randint(2, len(parts))]) for _ in range(rng.randint(0, 300)))
        ids = bpe.encode(encoding, text, leaf=rng.choice([4, 17, 60]))
        assert ids == encoding.encode_ordinary(text)
        assert bpe.decode(encoding, ids, leaf=5) == text.encode()
    for text in ("a" * 50_000, " " * 50_000, "é" * 50_000):
        assert bpe.encode(encoding, text) == encoding.encode_ordinary(text)


def test_bpe_columns_round_trip(spark):
    ranks = bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    coded = bpe.decode_documents(bpe.encode_documents(frame(spark, ODD), ranks), ranks)
    assert [bytes(r.decoded).decode() for r in coded.orderBy("doc_id").collect()] == [t or "" for t in ODD]
    assert bpe.encode_documents(frame(spark, []), ranks).count() == 0


def test_license_phrases_match_brute_force(spark):
    made = texts(3, 60, ["GNU", "general", "public", "License", "apache", "cc", "by", "MIT", "license", "zoë", "x-y"]) + ODD
    got = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, made)).collect()}
    assert len(got) == len(made)
    for i, text in enumerate(made):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = sorted(
            (p, label) for label, phrase in licenses.PHRASES for p in range(len(words)) if words[p : p + len(phrase.split())] == phrase.split()
        )
        assert got[i].n_words == len(words)
        assert sorted((s["first"], s["label"]) for s in got[i].spans if s["exact"]) == places


def test_license_notice_is_found_with_changed_words(spark):
    notice = dict((label, words) for label, words in licenses.NOTICES)["mit"].split()
    changed = notice[:6] + ["really"] + notice[6:12] + notice[13:]
    got = licenses.scan_licenses(frame(spark, ["some words before " + " ".join(changed), " ".join(notice[:5])])).orderBy("doc_id").collect()
    assert [s["label"] for s in got[0].spans] == ["mit"] and 0.7 <= got[0].spans[0]["cover"] < 1
    assert got[1].spans == []


def test_quality_measures_match_brute_force(spark):
    made = texts(4, 60, ["a", "b", "c#", "d|", "<e>"]) + texts(5, 20, ["longer", "words", "stand", "here", "quite", "often"]) + ODD
    docs = frame(spark, made).withColumnRenamed("extra", "words")
    rows = quality_rules.apply_quality_rules(docs).orderBy("doc_id").collect()
    for text, row in zip(made, rows, strict=True):
        words, q = SPACE.findall(text or ""), row.quality
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if SPACE.search(line)]
        expected = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == expected
        assert q.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert row.words == "x" and not (q.kept and q.base_failed)


def test_bad_lines_are_removed_and_decide_the_verdict(spark):
    prose = "\n".join(f"Sentence number {i} tells the reader something new about topic {i * 7}." for i in range(6))
    menu = "Home | News | Sport | Weather | Contact | Login | Help"
    made = [prose, menu + "\n" + prose, "\n".join(menu + f" | item{i}" for i in range(12)) + "\n" + prose]
    got = [r.quality for r in quality_rules.apply_quality_rules(frame(spark, made)).orderBy("doc_id").collect()]
    assert [q.kept for q in got] == [True, True, False]
    assert got[0].clean_text == got[1].clean_text == prose


def test_fingerprints_follow_edits(spark):
    rng = random.Random(6)
    base = [f"w{rng.randint(0, 400)}" for _ in range(500)]
    shuffled = base[:]
    rng.shuffle(shuffled)
    made = [" ".join(x) for x in (base, base, base[:450] + ["new"] * 3 + base[450:], base[:250] + [f"v{i}" for i in range(250)], shuffled)]
    docs = frame(spark, made + ODD).withColumn("f", fingerprints.order_minhash(F.col("text")))
    prints = docs.crossJoin(docs.where("doc_id = 0").select(F.col("f").alias("g"))).select("doc_id", fingerprints.likeness(F.col("f"), F.col("g")).alias("near"))
    near = [r.near for r in prints.orderBy("doc_id").collect()]
    assert near[0] == near[1] == 1 and near[2] > 0.6 and near[2] > near[3] > near[4]
    assert near[5:8] == [0, 0, 0]


def test_long_repetitive_texts_keep_their_fingerprints(spark):
    made = [" ".join(f"{name}{i % 3}" for i in range(3000)) for name in "abcdefgh"]
    prints = [r.f for r in frame(spark, made).select(fingerprints.order_minhash(F.col("text")).alias("f")).collect()]
    assert all(len(f) == fingerprints.BINS for f in prints)
    assert all(not set(f) & set(g) for i, f in enumerate(prints) for g in prints[:i])


def cheapest(roles: list, state: str = chat.START) -> float:
    if not roles:
        return 0
    return min(price + cheapest(roles[1:], new) for new, price, _, _ in chat.moves(roles[0], state))


def test_chat_repair_is_the_cheapest_legal_one():
    rng = random.Random(7)
    for _ in range(200):
        roles = [rng.choice(["system", "user", "assistant", "tool", None]) for _ in range(rng.randint(1, 6))]
        plan, state, cost = chat.repair(roles), chat.START, 0.0
        for role, (new, how, between) in zip(roles, plan):
            cost += next(p for n, p, h, b in chat.moves(role, state) if (n, h, b) == (new, how, between))
            state = new
        assert cost == cheapest(roles)


def test_long_conversations_are_repaired_in_parts(spark):
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", "User ", "tool", None]), f"m{t}", 1) for c in (1, 2, None) for t in range(20)]
    rows += rows[:5] + [(3, None, "user", None, 1)]  # repeated messages and one without a turn
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, part int")

    def whole(part_turns: int) -> dict:
        found = chat.format_chats(messages, part_turns=part_turns).orderBy("conv_id", "part").collect()
        return {c: ("".join(r.text for r in found if r.conv_id == c), sum(r.n_merged + 2 * r.n_relabelled + 2.5 * r.n_inserted for r in found if r.conv_id == c)) for c in (1, 2, 3, None)}

    one, many = whole(1000), whole(3)
    assert {c: cost for c, (_, cost) in one.items()} == {c: cost for c, (_, cost) in many.items()}
    assert all(re.findall(r"m\d+", one[c][0]) == re.findall(r"m\d+", many[c][0]) == [f"m{t}" for t in range(20)] for c in (1, 2, None))
    assert chat.format_chats(messages.limit(0)).count() == 0


def test_messages_without_a_conversation_stay_apart(spark):
    # Made-up chat turns; the first message is there three times.
    rows = [(None, 0, "user", "hello")] * 3 + [(None, 1, "assistant", "hi"), (None, None, "user", None), (7, 0, "user", "hello")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    hello = "<|user|>\nhello<|end|>\n"
    assert sorted((r.part, r.text) for r in found if r.conv_id is None) == [
        (-1, "<|user|>\n<|end|>\n"), (0, hello), (0, hello), (0, hello), (1, "<|system|>\nhi<|end|>\n"),
    ]
    assert [r.text for r in found if r.conv_id == 7] == [hello]
