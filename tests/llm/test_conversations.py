"""Conversation repair and the tree of shared beginnings against plain searches. All turns are made up for the tests."""

import heapq
import itertools
import random

import pytest

from typoclock.llm import conversation_repair as repair
from typoclock.llm import conversation_tree as tree
from typoclock.llm.turns import gather_turns

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
TURNS = "array<struct<turn: long, role: string, text: string>>"


def plain_search(roles, faults):
    """Cheapest edits, and of these the first by letters: always go on from the cheapest unfinished repair."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(roles) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = [(5, "I", at, who) for who in "ua"]
        if at < len(roles):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last))
            if faults[at] not in "bd":
                extra = 5 * (faults[at] == "t")
                steps += [(extra, "K", at + 1, roles[at])] + [(extra + 1, "R", at + 1, who) for who in "ua"]
        for price, letter, then, who in steps:
            if (last, who) in NEXT:
                heapq.heappush(heap, (cost + price, edits + letter, then, who))


def test_all_short_conversations_get_the_cheapest_edits():
    for n in range(5):
        for roles in itertools.product("sua", repeat=n):
            for faults in itertools.product("-bt", repeat=n):
                roles_, faults_ = "".join(roles), "".join(faults)
                assert repair.cheapest_edits(roles_, faults_) == plain_search(roles_, faults_)


def test_long_conversations_get_the_cheapest_edits():
    rng = random.Random(1)
    for n in (30, 200, 3000):
        roles, faults = "".join(rng.choices("suax", (1, 9, 9, 1), k=n)), "".join(rng.choices("-bdt", (9, 1, 1, 1), k=n))
        assert repair.cheapest_edits(roles, faults) == plain_search(roles, faults)


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, [(0, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "Yes!"), (5, "assistant", "cut")]),
        (2, []),
        (3, None),
        (4, [(None, None, None), (7, "user", "Why?"), (7, "user", "So?")]),
    ]
    got = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], f"conv_id long, turns {TURNS}, cost string")).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].truncated, got[1].illegal, got[1].cost, got[1].edits) == (2, 1, 1, 2, 4, "KDKD")
    assert [(t.role, t.text) for t in got[1].repaired] == [("user", "Hi."), ("assistant", "Yes!")]
    for k in (2, 3):
        assert (got[k].cost, got[k].edits, got[k].repaired, got[k].gaps) == (0, "", [], 0)
    assert (got[4].blank, got[4].edits, got[4].cost, got[4].gaps) == (1, "DKR", 3, 0)


def test_turns_are_gathered_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "b", "x"), (1, None, "c", "y"), (1, 2, "a", None)], "conv_id long, turn long, role string, text string")
    assert [tuple(t) for t in gather_turns(rows).first().turns] == [(None, "c", "y"), (2, "a", None), (2, "b", "x")]
    assert gather_turns(rows, 0).first().turns == []


def plain_tree(conversations):
    members = {}
    for conv, turns in conversations:
        turns = tuple((r or "", t or "") for _, r, t in turns or [])
        for k in range(len(turns) + 1):
            members.setdefault(turns[:k], []).append((conv, len(turns) == k))
    children = {n: [m for m in members if m and m[:-1] == n] for n in members}
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[m] for m in children[n]) or 1
        saved[n] = sum(saved[m] for m in children[n]) + (len(members[n]) - 1) * (len(n[-1][1].split()) if n else 0)
    small = {n: min(c for c, _ in m) for n, m in members.items()}
    return sorted(
        (len(n), small[n], small[n[:-1]] if n else -1, len(m), len(children[n]), leaves[n], saved[n], tuple(sorted(c for c, end in m if end)))
        for n, m in members.items()
    )


@pytest.mark.parametrize("empty", [False, True])
def test_tree_of_shared_beginnings(spark, empty):
    rng = random.Random(2)
    turn = lambda: (0, rng.choice(["user", "assistant", None]), rng.choice(["a b", "a", "", None]))
    start = [turn() for _ in range(5)]
    rows = [(k, [turn() for _ in range(rng.randrange(4))]) for k in range(60)]
    rows += [(100 + k, start + [turn() for _ in range(k % 7 * 3)]) for k in range(30)]  # long ends that few share
    rows += [(200 + k, rows[-1][1]) for k in range(9)] + [(300, None), (301, [])]
    rows = [] if empty else rows
    nodes, ends = tree.shared_beginnings(spark.createDataFrame([(*r, "x") for r in rows], f"conv_id long, turns {TURNS}, node string"))
    ended = {}
    for r in ends.collect():
        ended.setdefault(r.node, []).append(r.conv_id)
    got = [
        (r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, tuple(sorted(ended.get(r.node, []))))
        for r in nodes.collect()
    ]
    assert sorted(got) == plain_tree(rows)


def test_digest_of_ends(spark, monkeypatch):
    import hashlib

    monkeypatch.setattr(tree, "IDS_PER_PIECE", 4)
    ids = {"a": [5, 40, 3, 17, 1000, 4], "b": [7]}
    ends = spark.createDataFrame([(n, i) for n, all_ids in ids.items() for i in all_ids], "node string, conv_id long")
    want = {n: hashlib.sha256(",".join(map(str, sorted(i))).encode()).hexdigest() for n, i in ids.items()}
    assert dict(map(tuple, tree.end_digests(ends).collect())) == want
