"""Repairing the structure of chat conversations with the fewest, cheapest edits.

A conversation fit for training is empty, or has an optional system turn followed
by pairs of a user and an assistant turn. Turns may be kept, given another role,
deleted, or inserted without text. The search for the cheapest edits is iterative
deepening A*: a depth-first search that tries edits in the order of their letters
and gives up where the cost so far plus a lower bound of the rest exceeds the
limit. If nothing is found, the limit rises to the least cost that may do. What
a failed search learns about the cost from a turn on is kept in a table, so no later search
fails there again. The first repair found is the cheapest, and the first
in alphabetical order among equally cheap ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
STRIDE = 64

# States of a repaired conversation by its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # which turn may be made in each state
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

_BLANK = re.compile(r"[\x20\x09-\x0D]*\Z")
_ENDED = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")

_TURN = "struct<role: string, text: string>"
_RESULT = (f"conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
           f"cost bigint, audit string, turns array<{_TURN}>")


class Turn(NamedTuple):
    initial: str
    useless: bool  # blank or repeated: has to go
    truncated: bool


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair: Delete, Insert, Keep, Rerole.

    Long conversations are solved from the end in strides, so that the table
    already holds exact costs where a search from further ahead arrives.
    """
    n = len(turns)
    # least[i][state]: no repair of the turns from i on costs less.
    least = [[0] * 4 for _ in range(n + 1)]
    for i in range(n - 1, -1, -1):
        least[i] = [least[i + 1][0] + (DELETE if turns[i].useless else UNFINISHED if turns[i].truncated else 0)] * 4

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Letter, cost, next turn and next state of each possible edit, in the order of the letters."""
        made = NEXT[state]
        if i < n:
            yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, made
        if i < n and not turns[i].useless:
            unfinished = UNFINISHED if turns[i].truncated else 0
            own = INITIALS.get(turns[i].initial)
            if own == made or (own == SYSTEM and state == START):
                yield "K", unfinished, i + 1, own
            yield "R", REROLE + unfinished, i + 1, made

    def search(i: int, state: int, limit: int) -> str | None:
        """The first repair from here within the limit; on failure the table has risen above the limit."""
        path = [(i, state, limit, edits(i, state))]
        letters = [""]
        while path:
            i, state, limit, options = path[-1]
            if i == n and state in (START, ASSISTANT):
                return "".join(letters)
            for letter, cost, after, then in options:
                if cost + least[after][then] <= limit:
                    path.append((after, then, limit - cost, edits(after, then)))
                    letters.append(letter)
                    break
            else:
                known = min(cost + least[after][then] for _, cost, after, then in edits(i, state))
                least[i][state] = max(least[i][state], known)
                path.pop()
                letters.pop()
        return None

    def solve(i: int, state: int) -> str:
        while (found := search(i, state, least[i][state])) is None:
            pass
        return found

    for i in range((n - 1) // STRIDE * STRIDE, 0, -STRIDE):
        for state in range(4):
            solve(i, state)
    audit = solve(0, START)
    return least[0][START], audit


def _repaired(audit: str, turns: list[dict]) -> list[dict]:
    """Apply the edits to the turns."""
    state, left, made = START, iter(turns), []
    for letter in audit:
        turn = {"role": "", "text": ""} if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter == "K":
            state = INITIALS[turn["role"][:1]]
            made.append({"role": turn["role"], "text": turn["text"]})
        else:
            state = NEXT[state]
            made.append({"role": ROLES[state], "text": turn["text"]})
    return made


def repair(turns: list[dict]) -> dict:
    """Faults, cheapest repair and repaired turns of one conversation, given in order."""
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    seen: set[tuple[str, str]] = set()
    judged, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        said = (turn["role"], turn["text"])
        fault = ("blank" if _BLANK.match(turn["text"]) else "duplicate" if said in seen
                 else None if _ENDED.search(turn["text"]) else "truncated")
        seen.add(said)
        if fault:
            faults[fault] += 1
        judged.append(Turn(turn["role"][:1], fault in ("blank", "duplicate"), fault == "truncated"))
    follows = [a.initial + b.initial for a, b in zip(judged, judged[1:])]
    cost, audit = cheapest_edits(judged)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(pair not in ("su", "ua", "au") for pair in follows), "cost": cost, "audit": audit,
            "turns": _repaired(audit, turns)}


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation with its faults, its cheapest repair and its repaired turns.

    ``turns`` holds ``conv_id, turn, role, text``. Turns are taken in order of
    ``turn``, unnumbered ones first, ties by role and text. ``conversations``
    may name further ``conv_id`` that have no turns left; they come out empty and
    without faults. A null role or text counts as one space. An empty table gives
    no rows.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    turns``: missing turn numbers, turns with each fault (only the first one
    counts), pairs of roles that may not follow each other, the cost and letters of the
    edits, and the repaired turns. A conversation is one training example and is
    repaired by one task.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    told = turns.select("conv_id", F.struct(F.col("turn").cast("bigint").alias("turn"), *filled).alias("told"))
    if conversations is not None:
        told = told.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    whole = told.groupBy(F.col("conv_id").cast("bigint")).agg(F.sort_array(F.collect_list("told")).alias("turns"))

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair(row) for row in batch["turns"].to_pylist()]
            columns = {name: [f[name] for f in found] for name in ("gaps", "blank", "duplicate", "truncated",
                                                                  "illegal", "cost")}
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch["conv_id"], **{k: pa.array(v, pa.int64()) for k, v in columns.items()},
                "audit": pa.array([f["audit"] for f in found], pa.string()),
                "turns": pa.array([f["turns"] for f in found], pa.list_(turn))})

    return whole.mapInArrow(repair_all, _RESULT)
