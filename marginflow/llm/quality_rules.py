"""Line-first quality rules: judge every line, drop the bad ones, then judge what is left.

Web pages mix prose with menus, symbol runs and legal boilerplate. Rejecting whole
documents for a few such lines loses good text, so each line is judged by itself first; a
document is rejected only if the removed lines carried too much of it, or if it fails the
basic limits on length and repetition. Everything is a Spark expression over one row, so
the operator is a plain scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marginflow.llm.text import SPACE_CHARS, SPACE_CLASS, bind, hashed_shingles, packed, split_words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Phrases that mark a line as page furniture rather than text.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "privacy policy",
    "terms of service",
    "terms of use",
    "subscribe to our newsletter",
    "sign up for",
    "click here",
    "enable javascript",
)


def repeated_words(hashes: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in a window that occurs twice or more, from the windows' hashes."""

    def covered(ordered: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        repeated = F.filter(
            ordered,
            lambda x, i: F.coalesce(F.get(ordered, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)),
        )
        # A repeated window adds its words up to the start of the next one.
        steps = bind(
            F.sort_array(F.transform(repeated, lambda x: x["i"])),
            lambda s: F.transform(s, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - p, F.lit(window)))),
        )
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    # Most texts repeat nothing, which counting the distinct windows shows without a sort.
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bind(F.sort_array(pairs), covered))


def _count_of(text: Column, kept: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{kept}]+", ""))


def bad_line(line: Column, max_symbols_per_word: float = 0.5, boilerplate: tuple[str, ...] = BOILERPLATE) -> Column:
    """Whether a line is a menu, a run of symbols or page furniture.

    Punctuation: more than ``max_symbols_per_word`` symbols and exclamation marks per word.
    Navigation: three or more separators (``|``, ``>``, bullets) standing between items.
    Boilerplate: a line of at most 200 characters holding one of the phrases.
    Lines without a word are neither good nor bad; they stay.
    """
    n_words = F.size(F.split(F.btrim(line, F.lit(SPACE_CHARS)), f"[{SPACE_CLASS}]+"))
    busy = line.rlike(r"(?:[!#*$%&|<>»•·][^!#*$%&|<>»•·]*){3}")  # either rule needs three such characters
    noise = _count_of(line, "!#*$%&|<>") > n_words * F.lit(max_symbols_per_word)
    navigation = line.rlike(r"([|>»•·][^|>»•·]{1,60}){3}")
    furniture = (F.length(line) <= 200) & line.rlike("(?i)" + "|".join(boilerplate))
    return (busy & (noise | navigation)) | furniture


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    max_lost: float = 0.5,
) -> DataFrame:
    """Add quality measures, the cleaned text and the verdict ``kept`` to every document.

    Adds ``quality``, a struct of: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word, equal to an earlier line),
    ``n_repeat_words``, ``n_bad_lines``, ``clean_text`` (the text without its bad lines),
    ``base_failed`` (too short or too repetitive) and ``kept`` (not failed, and at most
    ``max_lost`` of the characters were on bad lines).

    NULL and empty texts count zero everywhere and are rejected as too short. Repeated rows
    are judged alike; other columns pass through, and a column already named ``quality`` is
    replaced.
    """
    body = F.col("body")

    def measures(lines: Column) -> Column:
        worded = F.filter(lines, lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
        return F.struct(
            bind(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long").alias("n_dup_lines"),
            F.filter(lines, lambda x: ~bad_line(x)).alias("good_lines"),
            F.size(lines).alias("n_lines"),
        )

    # Working columns that are used more than once are computed once.
    measured = (
        packed(docs.drop("quality"), body=F.coalesce(F.col(text), F.lit("")))
        .withColumn("words", split_words(body))
        .select("row", "body", F.size("words").cast("long").alias("n_words"), hashed_shingles(F.col("words"), WINDOW_WORDS).alias("windows"))
        .select("row", "body", "n_words", repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"), bind(F.split(body, "\n"), measures).alias("lines"))
    )
    n_words, repeated, l = F.col("n_words"), F.col("n_repeat_words"), F.col("lines")
    failed = (n_words < min_words) | (100 * repeated > max_repeated_percent * n_words)
    clean = F.array_join(l["good_lines"], "\n")
    lost = F.length(body) - F.length(clean) > F.length(body) * F.lit(max_lost)
    return measured.select(
        "row.*",
        F.struct(
            n_words,
            F.length(F.regexp_replace(body, f"[{SPACE_CLASS}]+", "")).cast("long").alias("word_chars"),
            _count_of(body, SYMBOLS).cast("long").alias("n_symbols"),
            l["n_dup_lines"].alias("n_dup_lines"),
            repeated,
            (l["n_lines"] - F.size(l["good_lines"])).cast("long").alias("n_bad_lines"),
            clean.alias("clean_text"),
            failed.alias("base_failed"),
            (~failed & ~lost).alias("kept"),
        ).alias("quality"),
    )
