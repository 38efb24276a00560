"""Repair conversations with the cheapest edits that give them a usable turn order.

A usable conversation has no turns at all, or an optional system turn and then user and
assistant turns in turn, ending with the assistant. Edits are found by iterative-deepening
A*: a depth-first search tries edits in the order of their letters and gives up where the
cost would pass a bound; the bound then rises to the least cost that was turned down. What
a failed search learned about the cost from a state on is kept for all later searches, so
no state is searched twice for the same cost. The first repair found is the cheapest, and
of equally cheap ones the first in the order of letters.

Each conversation is searched on its own, and conversations with the same sequence of roles
and faults share one search per Python worker.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from typoclock.llm.tables import extended

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; the last is added to turns that stay cut off
SPACE = "\x20\t\n\v\f\r"
LEGAL_PAIRS = {"su", "ua", "au"}

# States of a repaired conversation: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
NAMES = {"u": "user", "a": "assistant"}


def find_faults(turns: list[dict]) -> str:
    """First fault of each turn: ``b`` blank, ``d`` repeats an earlier turn, ``t`` has no final mark, ``-`` none."""
    seen, faults = set(), []
    for turn in turns:
        key, text = (turn["role"], turn["text"]), turn["text"].rstrip(SPACE)
        faults.append("b" if not text else "d" if key in seen else "-" if text[-1] in ".!?" else "t")
        seen.add(key)
    return "".join(faults)


def _edits(roles: str, faults: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible at a turn, in the order of their letters: letter, cost, next turn, next state."""
    wanted, left = AFTER[WANTED[state]], at < len(roles)
    if left:
        yield "D", DELETE, at + 1, state
    yield "I", INSERT, at, wanted
    if left and faults[at] not in "bd":
        extra = TRUNCATED if faults[at] == "t" else 0
        if roles[at] == WANTED[state] or (state == START and roles[at] == "s"):
            yield "K", KEEP + extra, at + 1, AFTER[roles[at]]
        yield "R", REROLE + extra, at + 1, wanted


@functools.lru_cache(maxsize=100_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, given each turn's role initial and fault."""
    floor = [0]
    for fault in reversed(faults):
        floor.append(floor[-1] + (0 if fault == "-" else DELETE))
    floor.reverse()
    learned: dict[tuple[int, int], int] = {}  # least cost from a state on, as far as failed searches showed
    least = lambda at, state: max(floor[at], learned.get((at, state), 0))
    bound = floor[0]
    while True:
        # One frame per edit made: turn, state, cost so far, edits to try, least cost turned down, and the edit's letter and cost.
        stack = [[0, START, 0, _edits(roles, faults, 0, START), 1 << 60, "", 0]]
        while stack:
            frame = stack[-1]
            at, state, spent, edits = frame[:4]
            if at == len(roles) and state in (START, ASSISTANT):
                return spent, "".join(f[5] for f in stack)
            for letter, cost, then, after in edits:
                if spent + cost + least(then, after) <= bound:
                    stack.append([then, after, spent + cost, _edits(roles, faults, then, after), 1 << 60, letter, cost])
                    break
                frame[4] = min(frame[4], cost + least(then, after))
            else:
                learned[at, state] = max(least(at, state), frame[4])
                stack.pop()
                if stack:
                    stack[-1][4] = min(stack[-1][4], frame[6] + learned[at, state])
        bound = learned[0, START]


def apply_edits(turns: list[dict], edits: str) -> list[dict]:
    """The repaired turns, each with role and text."""
    left, state, out = iter(turns), START, []
    for edit in edits:
        turn = {"text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else NAMES[WANTED[state]]
        out.append({"role": role, "text": turn["text"]})
        state = AFTER[role[:1]]
    return out


def repair(turns: list[dict]) -> dict:
    turns = [{k: "" if v is None and k != "turn" else v for k, v in t.items()} for t in turns]
    roles, faults = "".join(t["role"][:1] or "-" for t in turns), find_faults(turns)
    numbers = {t["turn"] for t in turns} - {None}
    cost, edits = cheapest_edits(roles, faults)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:])),
        "cost": cost,
        "edits": edits,
        "repaired": apply_edits(turns, edits),
    }


def repair_conversations(conversations: DataFrame, turns_col: str = "turns") -> DataFrame:
    """Add the faults, the cheapest edits and the repaired turns of each conversation.

    ``turns_col`` is an array of structs ``turn``, ``role`` and ``text`` in order, see
    :func:`typoclock.llm.turns.gather_turns`. Added are ``gaps`` (numbers missing between
    the first and the last turn), turns by first fault (``blank``, ``duplicate``,
    ``truncated``), ``illegal`` (neighbours that may not follow each other), ``cost``,
    ``edits`` (a letter each: D delete, I insert, K keep, R give another role) and
    ``repaired`` (role and text of the turns afterwards). Columns with these names are
    replaced. Null roles and texts count as empty, null or empty arrays as conversations
    without turns, which need no edit.
    """
    added = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], "long")
    added |= {"edits": "string", "repaired": "array<struct<role: string, text: string>>"}
    rest = conversations.drop(*added)
    schema = extended(rest.schema, **added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                part = batch.slice(a, 1000)
                found = [repair(turns or []) for turns in part.column(turns_col).to_pylist()]
                text = pa.struct([("role", pa.string()), ("text", pa.string())])
                kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(text)]
                columns = [pa.array([f[name] for f in found], kind) for name, kind in zip(added, kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    return rest.mapInArrow(run, schema)
