"""Order-sensitive document fingerprints (Order MinHash) and the likeness of two documents.

A fingerprint samples pairs of k-mers (here ``K`` consecutive words) and keeps the order in
which a pair stands in the text. Two texts share many of these pairs only if they share
long stretches in the same order, so likeness follows edit distance rather than vocabulary.

Repeated k-mers are told apart by numbering their occurrences. One hash function serves all
pairs: its top bits deal the numbered k-mers of the whole text into ``BINS`` bins, and each bin
contributes its two smallest members.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from marginflow.llm.text import bind, hashed_shingles, split_words

K = 2
BINS = 64


def _numbered(ordered: Column) -> Column:
    """Replace each k-mer by a hash of it and its occurrence number; input sorted by k-mer and place."""
    starts = F.filter(
        F.transform(ordered, lambda x, i: F.when(F.coalesce(F.get(ordered, i - 1)["h"] != x["h"], F.lit(True)), i)),
        lambda i: i.isNotNull(),
    )

    def runs(s: Column) -> Column:
        def run(start: Column, j: Column) -> Column:
            same = F.slice(ordered, start + 1, F.coalesce(F.get(s, j + 1), F.size(ordered)) - start)
            return F.transform(same, lambda x, n: F.struct(F.xxhash64(x["h"], n).alias("g"), x["p"].alias("p")))

        return F.flatten(F.transform(s, run))

    return bind(starts, runs)


def _pairs(ordered: Column, bins: int) -> Column:
    """The two smallest members of each bin, hashed in text order; input sorted by hash."""
    shift = 64 - (bins.bit_length() - 1)

    def bin_of(x: Column) -> Column:
        return F.shiftrightunsigned(x["g"], shift)

    def pair(x: Column, i: Column) -> Column:
        after = F.get(ordered, i + 1)
        return (
            F.when(F.coalesce(bin_of(F.get(ordered, i - 1)) == bin_of(x), F.lit(False)), None)
            .when(F.coalesce(bin_of(after) != bin_of(x), F.lit(True)), F.hash(x["g"]))
            .when(x["p"] < after["p"], F.hash(x["g"], after["g"]))
            .otherwise(F.hash(after["g"], x["g"]))
        )

    return F.filter(F.transform(ordered, pair), lambda h: h.isNotNull())


def order_minhash(text: Column, k: int = K, bins: int = BINS) -> Column:
    """Fingerprint of a text: up to ``bins`` 32-bit hashes, equal for equal texts.

    Texts below ``k`` words count as one k-mer; NULL and texts without a word give an empty array.
    ``bins`` is a power of two.
    """
    if bins < 2 or bins & (bins - 1):
        raise ValueError("bins must be a power of two")

    def sketch(hashes: Column) -> Column:
        return bind(F.sort_array(number(hashes)), lambda ordered: _pairs(ordered, bins))

    def number(hashes: Column) -> Column:
        once = F.transform(hashes, lambda h, p: F.struct(F.xxhash64(h, F.lit(0)).alias("g"), p.alias("p")))
        placed = F.transform(hashes, lambda h, p: F.struct(h.alias("h"), p.alias("p")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), once).otherwise(
            bind(F.sort_array(placed), _numbered)
        )

    return bind(hashed_shingles(split_words(text), k, short=True), sketch)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries of two fingerprints, 0 to 1; two empty fingerprints are alike."""
    largest = F.greatest(F.size(a), F.size(b))
    return F.when(largest == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / largest)
