"""Repair the turn order of conversations at minimum cost and render them for training.

A chat model expects an optional system turn, then user and assistant turns that alternate.
Real logs break that: turns are split, mislabelled or missing. Each message may be merged into the
turn before it, given another role, or preceded by an empty turn, each at a price. Dynamic
programming over the automaton of legal turns finds the cheapest repair of the whole conversation.

Conversations are handled in parts of ``PART_TURNS`` turn numbers, so that a very long one does not
end up in one task. A part is first summed up by its cheapest cost from every state before it to
every state after it; these small tables give each part the states it starts and ends in, and the
parts are then repaired on their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marginflow.llm.text import stored

ROLES = ("system", "user", "assistant")
START = "start"
STATES = (START, *ROLES)
NEXT = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}

MERGE, RELABEL, INSERT = 1.0, 2.0, 2.5
PART_TURNS = 256
NEVER = float("inf")


@lru_cache(maxsize=None)
def moves(role: str | None, state: str) -> tuple[tuple[str, float, str, str | None], ...]:
    """Ways to place a message after ``state``: new state, cost, how, and the role of an inserted empty turn."""
    found = []
    for new in ROLES:
        price = 0.0 if new == role else RELABEL
        if new in NEXT[state]:
            found.append((new, price, "turn", None))
        elif new == state:
            found.append((new, price + MERGE, "merge", None))
        for between in NEXT[state]:
            if new in NEXT[between]:
                found.append((new, price + INSERT, "turn", between))
    return tuple(found)


def _forward(roles: Sequence[str | None], start: str) -> tuple[dict[str, float], list[dict[str, tuple]]]:
    """Cheapest cost of each end state, and for every message the best way into each state."""
    costs, steps = {start: 0.0}, []
    for role in roles:
        best: dict[str, tuple] = {}
        for state, cost in costs.items():
            for new, price, how, between in moves(role, state):
                if new not in best or cost + price < best[new][0]:
                    best[new] = (cost + price, state, how, between)
        costs = {state: way[0] for state, way in best.items()}
        steps.append(best)
    return costs, steps


def repair(roles: Sequence[str | None], start: str = START, end: str | None = None) -> list[tuple[str, str, str | None]]:
    """For each message its new role, ``turn`` or ``merge``, and the role of an empty turn before it.

    The cheapest repair from state ``start``, to ``end`` if given. Ties go to the earlier role in
    ``ROLES`` at the end, and to the first move found before it.
    """
    costs, steps = _forward(roles, start)
    state = end if end is not None else min(costs, key=lambda s: (costs[s], STATES.index(s)))
    plan = []
    for best in reversed(steps):
        _, before, how, between = best[state]
        plan.append((state, how, between))
        state = before
    return plan[::-1]


def render(messages: Iterable[tuple[str, str, str | None, str]], first: bool, last: bool) -> str:
    """Text of repaired messages: each turn opens with its role; a merged message adds a line."""
    out, opened = [], not first
    for role, how, between, text in messages:
        if between:
            out.append(("<|end|>\n" if opened else "") + f"<|{between}|>\n")
            opened = True
        out.append("\n" + text if how == "merge" else ("<|end|>\n" if opened else "") + f"<|{role}|>\n" + text)
        opened = True
    return "".join(out) + ("<|end|>\n" if last and opened else "")


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part, the cost from each state before it to each state after it."""
    for batch in batches:
        costs = []
        for roles in batch.column("roles").to_pylist():
            ends = [_forward(roles, state)[0] for state in STATES]
            costs.append([end.get(state, NEVER) for end in ends for state in STATES])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), batch.column("part"), pa.array(costs, pa.list_(pa.float64()))], ["conv", "part", "costs"]
        )


def chain(parts: Sequence[Sequence[float]]) -> list[tuple[str, str]]:
    """The states in which each part starts and ends, on the cheapest way through all of them."""
    n, costs, ways = len(STATES), [0.0] + [NEVER] * (len(STATES) - 1), []
    for table in parts:
        best = [min((costs[a] + table[a * n + b], a) for a in range(n)) for b in range(n)]
        costs = [cost for cost, _ in best]
        ways.append([a for _, a in best])
    state, found = min(range(n), key=lambda s: (costs[s], s)), []
    for way in reversed(ways):
        found.append((STATES[way[state]], STATES[state]))
        state = way[state]
    return found[::-1]


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for parts in batch.column("parts").to_pylist():
            states = chain([p["costs"] for p in parts])
            rows.append([{"part": p["part"], "first": i == 0, "last": i == len(parts) - 1, "begin": a, "end": b} for i, (p, (a, b)) in enumerate(zip(parts, states))])
        kind = pa.struct([("part", pa.int64()), ("first", pa.bool_()), ("last", pa.bool_()), ("begin", pa.string()), ("end", pa.string())])
        yield pa.RecordBatch.from_arrays([batch.column("conv"), pa.array(rows, pa.list_(kind))], ["conv", "states"])


RENDERED = "part bigint, n_turns int, n_merged int, n_relabelled int, n_inserted int, text string"


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.drop_columns(["conv"]).to_pylist():
            roles = [m["role"] for m in row["messages"]]
            plan = repair(roles, row["begin"], row["end"])
            merged, inserted = sum(how == "merge" for _, how, _ in plan), sum(between is not None for *_, between in plan)
            text = render([(*p, m["text"] or "") for p, m in zip(plan, row["messages"])], row["first"], row["last"])
            changed = sum(p[0] != role for p, role in zip(plan, roles))
            rows.append((row["part"], len(plan) - merged + inserted, merged, changed, inserted, text))
        names = ["part", "n_turns", "n_merged", "n_relabelled", "n_inserted", "text"]
        kinds = [pa.int64(), *[pa.int32()] * 4, pa.string()]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("conv"), *columns], ["conv", *names])


def format_chats(messages: DataFrame, conv: str = "conv_id", turn: str = "turn", part_turns: int = PART_TURNS) -> DataFrame:
    """Repaired, rendered conversations: one row per conversation and part, in order of ``part``.

    Reads the columns ``conv``, ``turn``, ``role`` and ``text``. Returns the conversation's key,
    ``part``, the number of turns and of repairs of each kind, and ``text``; the texts of all parts,
    put together, are the conversation. All but very long conversations have one part.

    Messages are taken by ``turn``, those without one first; equal turns by role and text. Exact
    repeats of a message in the same turn are dropped, as they come from repeated loads. Role names
    are trimmed and lower-cased; a NULL or unknown role costs a relabel. NULL texts are empty.
    Each message without a conversation key is a conversation of its own, repeats included, as nothing
    tells which belong together; its ``part`` is its turn number, or -1. Other columns are not read.
    """
    kind = messages.schema[conv].dataType.simpleString()
    part = F.coalesce(F.floor(F.col(turn) / part_turns), F.lit(-1)).cast("long")
    message = F.struct(F.col(turn).alias("turn"), F.lower(F.trim("role")).alias("role"), F.col("text").alias("text"))
    parts = stored(
        messages.where(F.col(conv).isNotNull())
        .select(F.col(conv).alias("conv"), part.alias("part"), message.alias("m"))
        .distinct()
        .groupBy("conv", "part")
        .agg(F.sort_array(F.collect_list("m")).alias("messages"))
    )
    roles = parts.select("conv", "part", F.col("messages.role").alias("roles"))
    costs = roles.mapInArrow(_summed_up, f"conv {kind}, part bigint, costs array<double>")
    chains = costs.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
    states = chains.mapInArrow(
        _chained, f"conv {kind}, states array<struct<part:bigint,first:boolean,last:boolean,begin:string,end:string>>"
    ).select(F.col("conv").alias("_conv"), F.inline("states"))
    placed = parts.join(states.withColumnRenamed("part", "_part"), (F.col("conv") == F.col("_conv")) & (F.col("part") == F.col("_part")))
    alone = messages.where(F.col(conv).isNull()).select(
        F.col(conv).alias("conv"),
        F.coalesce(F.col(turn), F.lit(-1)).cast("long").alias("part"),
        F.array(message).alias("messages"),
        F.lit(True).alias("first"),
        F.lit(True).alias("last"),
        F.lit(START).alias("begin"),
        F.lit(None).cast("string").alias("end"),
    )
    return placed.drop("_conv", "_part").unionByName(alone).mapInArrow(_rendered, f"conv {kind}, {RENDERED}").withColumnRenamed("conv", conv)
