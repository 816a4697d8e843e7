"""Mix sources to target weights with a proportionally fair (Pfair) schedule.

Each source is cut into blocks of rows. Block ``j`` of a source with weight ``w`` may start at
time ``floor(j / w)`` and is due at ``ceil((j + 1) / w)``; each slot takes the released block
that is due first. At any point of the order, every source is then less than one block from
its exact share.

Weights are whole shares, so the schedule repeats exactly after as many slots as they sum up to. The
driver makes that one period, whose length doesn't depend on the table; the slot of any block then
follows from its number. Finding a row's place takes its number within the source, which comes from
counts per bucket of the source, not from a sort of the whole source.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marginflow.llm.text import packed, stored

BLOCK_ROWS = 16
PERIOD = 1 << 16
BROADCAST_SLOTS = 1 << 18


def tempered_shares(docs: DataFrame, source: str = "source", power: float = 0.7, period: int = PERIOD) -> dict[str | None, int]:
    """Shares in proportion to ``rows ** power`` per source: small sources count for more.

    Shares are rounded to whole numbers, at least 1, that sum up to about ``period``. Returns one
    number per source to the caller.
    """
    counts = docs.groupBy(source).count().collect()
    total = sum(r["count"] ** power for r in counts)
    return {r[0]: max(1, round(period * r["count"] ** power / total)) for r in counts}


def exact_shares(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Whole numbers in exact proportion to ``weights``; a weight of 0 counts as the smallest positive one."""
    if not weights or min(weights.values()) < 0:
        raise ValueError("weights must be non-negative, for one source at least")
    least = min([w for w in weights.values() if w > 0], default=1)
    exact = {s: Fraction(w or least) for s, w in weights.items()}
    unit = lcm(*[w.denominator for w in exact.values()])
    return {s: int(w * unit) for s, w in exact.items()}


def fair_schedule(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> Iterator[tuple[str | None, int]]:
    """``(source, block)`` in order, for ``blocks`` per source: earliest deadline first among released blocks."""
    shares = exact_shares(weights)
    total = sum(shares.values())
    order = sorted((s for s in blocks if blocks[s]), key=lambda s: (-shares[s], str(s)))
    waiting = [(0, rank, 0) for rank in range(len(order))]  # the next block of each source, by release
    ready: list[tuple[int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, rank, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * total // shares[order[rank]]), rank, j))
        _, rank, j = heapq.heappop(ready)
        yield order[rank], j
        slot += 1
        if j + 1 < blocks[order[rank]]:
            heapq.heappush(waiting, ((j + 1) * total // shares[order[rank]], rank, j + 1))


def _period(spark: SparkSession, shares: Mapping[str | None, int]) -> DataFrame:
    """``(rank, nth, offset)``: the slot of the ``nth`` block of every source, ``rank`` being its place in ``shares``."""
    ranks = {s: i for i, s in enumerate(shares)}
    schedule = [(ranks[s], nth) for s, nth in fair_schedule(shares, shares)]
    columns = {
        "rank": pa.array([rank for rank, _ in schedule], pa.int32()),
        "nth": pa.array([nth for _, nth in schedule], pa.int64()),
        "offset": pa.array(range(len(schedule)), pa.int64()),
    }
    return stored(spark.createDataFrame(pa.table(columns)))


def mix_sources(
    docs: DataFrame,
    shares: Mapping[str | None, int],
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
    bucket_rows: int = 5_000,
) -> DataFrame:
    """Order all rows so that every stretch mixes the sources by ``shares``.

    A source's target weight is its share of the sum of all. Shares are whole numbers, and the driver
    makes a schedule of as many slots as they sum up to.

    Adds ``mix_slot``, the slot of the row's block, and ``mix_row``, its place in the block. The
    result is partitioned and sorted by them, so that files written from it, read in order, follow
    the mix. No row is dropped or repeated: when a source runs out, its slots stay empty, and the
    others keep their shares among themselves. Within a source, rows come in a random
    but repeatable order by hash of ``key``.

    NULL is a source of its own. A source without a share, or with 0, gets the smallest positive
    share. Repeated rows are all kept. Columns named ``mix_slot`` or ``mix_row`` are replaced. An
    empty table stays empty.
    """
    if any(s < 0 or s != int(s) for s in shares.values()):
        raise ValueError("shares must be whole numbers of at least 0")
    docs = docs.drop("mix_slot", "mix_row")
    n_buckets = max(1, docs.count() // bucket_rows)
    shuffled = F.xxhash64(F.col(key))
    rows = packed(docs, source=F.col(source), key=F.col(key), order=shuffled, bucket=F.pmod(shuffled, F.lit(n_buckets)))

    # Rows of a source before each of its buckets: one short row per source and bucket.
    counts = stored(rows.groupBy("source", "bucket").count())
    found = [r[0] for r in counts.select("source").distinct().collect()]
    if not found:
        return docs.withColumns({"mix_slot": F.lit(None).cast("long"), "mix_row": F.lit(None).cast("long")})
    least = min([s for s in shares.values() if s], default=1)
    used = {s: shares.get(s) or least for s in found}
    kind = docs.schema[source].dataType.simpleString()
    ranks = docs.sparkSession.createDataFrame([(s, i, used[s]) for i, s in enumerate(used)], f"_of {kind}, rank int, share bigint")
    before = F.sum("count").over(Window.partitionBy("source").orderBy("bucket")) - F.col("count")
    starts = stored(
        counts.withColumn("before", before)
        .join(ranks, F.col("source").eqNullSafe(F.col("_of")))
        .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), "before", "rank", "share")
    )

    # A few megabytes at most: joined without a shuffle, which would move all texts once more.
    slots, period = _period(docs.sparkSession, used), sum(used.values())
    slots = F.broadcast(slots) if period <= BROADCAST_SLOTS else slots

    within = Window.partitionBy("source", "bucket").orderBy("order", "key")
    block = F.floor(F.col("n") / block_rows)
    placed = (
        rows.withColumn("n", F.row_number().over(within) - 1)
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
        .withColumn("n", F.col("n") + F.col("before"))
        .select("row", "rank", (F.col("n") % block_rows).alias("mix_row"), F.floor(block / F.col("share")).alias("period"), (block % F.col("share")).alias("nth"))
        .join(slots, ["rank", "nth"])
        .select("row.*", (F.col("period") * period + F.col("offset")).alias("mix_slot"), "mix_row")
    )
    return placed.repartitionByRange("mix_slot").sortWithinPartitions("mix_slot", "mix_row")
