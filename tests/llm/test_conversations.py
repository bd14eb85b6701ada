"""Prefix tree and repair of conversations against brute force. All chat turns
here are made up."""

import hashlib
import itertools
import random
from collections import defaultdict

import pytest

from flightlens.llm.conversation_repair import CLOSING, cheapest_edits, repair_conversations
from flightlens.llm.digests import EMPTY, ordered_digests
from flightlens.llm.prefix_tree import prefix_tree
from flightlens.llm.tree_totals import subtree_sums

TURNS = "conv_id long, turn long, role string, text string"


def test_subtree_sums_equal_a_walk(spark):
    """Bushes, a long chain with side branches, a second root and a null value."""
    draw = random.Random(4)
    parent = {0: None, 1: None}
    for n in range(2, 60):
        parent[n] = draw.randrange(n)
    for n in range(60, 110):
        parent[n] = n - 1
    value = {n: draw.choice([None, 1, 5, 70]) for n in parent}
    want = defaultdict(lambda: [0, 0])
    for n in parent:
        at = n
        while at is not None:
            want[at][0] += 1
            want[at][1] += value[n] or 0
            at = parent[at]
    tree = spark.createDataFrame([(n, p, 1, value[n], "x") for n, p in parent.items()], "node long, parent long, one int, v long, state string")
    got = {r.node: [r.one, r.v] for r in subtree_sums(tree, ["one", "v"]).collect()}
    assert got == dict(want)
    assert subtree_sums(tree.limit(0), ["one", "v"]).count() == 0


def walked_tree(conversations):
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                below[turns[:d - 1]].add(turns[:d])
        ends[turns].append(conv_id)
    rows = []
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        rows.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(below[node]), sum(not below[n] for n in under),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n), hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def test_prefix_tree_equals_a_walk(spark):
    """Shared beginnings, equal conversations, null roles, texts and turns, and
    one conversation without turns."""
    draw = random.Random(9)
    said = [("user", "Hi."), ("user", None), (None, "Hi."), ("assistant", "Büro"), ("assistant", "")]
    chosen = {c: [draw.choice(said[:draw.randint(1, 5)]) for _ in range(draw.randint(1, 6))] for c in range(-3, 40)}
    rows = [(c, None if n == 0 else n, *turn, "x") for c, turns in chosen.items() for n, turn in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], TURNS + ", node string")
    got = prefix_tree(table, spark.createDataFrame([(77,), (1,)], "conv_id long"))
    want = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in chosen.items()} | {77: ()}
    assert [tuple(r) for r in got.orderBy("conv_id", "depth").collect()] == walked_tree(want)
    assert prefix_tree(table.limit(0)).count() == 0


def test_digests_stream_in_order(spark):
    rows = [(k, n, str(n)) for k in (1, 2) for n in range(3000)] + [(3, 0, None)]
    got = dict(ordered_digests(spark.createDataFrame(rows, "k int, n int, piece string"), "k", ["n"], "piece").collect())
    whole = hashlib.sha256(",".join(map(str, range(3000))).encode()).hexdigest()
    assert got == {1: whole, 2: whole, 3: EMPTY}


def tried_edits(symbols):
    """Cheapest edits by trying every edit of every row."""
    best = None
    for inserts in itertools.product(range(3), repeat=len(symbols)):
        for edits in itertools.product("DKR", repeat=len(symbols)):
            cost, out, state = 0, "", "0"
            made = {"0": "u", "s": "u", "u": "a", "a": "u"}
            for row, n, edit in zip(symbols, inserts, edits):
                for _ in range(n):
                    cost, out, state = cost + 2, out + "I", made[state]
                out += edit
                if edit == "D":
                    cost += 3
                    continue
                cost += row.isupper() + 2 * (edit == "R")
                follows = made[state] if edit == "R" else row.lower()
                if row == "-" or state + follows not in ("0s", "0u", "su", "ua", "au"):
                    break
                state = follows
            else:
                end = {"0": 0, "s": 2, "u": 1, "a": 0}[state]
                found = cost + 2 * end, out + "I" * end
                best = min(best or found, found)
    return best


def test_cheapest_edits_equal_all_tries():
    draw = random.Random(2)
    for _ in range(120):
        symbols = "".join(draw.choice("suaxSUAX-") * draw.choice((1, 1, 2)) for _ in range(draw.randint(0, 3)))[:4]
        assert cheapest_edits(symbols) == tried_edits(symbols), symbols


@pytest.mark.parametrize("length", [1, 2, 5, 4095, 4096, 10_001])
def test_long_runs_cost_what_their_rows_cost(length):
    """User turns need an answer between two of them or a new role for every other one."""
    cost, edits = cheapest_edits("u" * length)
    assert cost == length // 2 * 2 + 2 * (length % 2) and len(edits) - edits.count("I") == length
    assert CLOSING[0] == 0 and cheapest_edits("") == (0, "")


def test_repair_finds_faults_and_returns_turns(spark):
    rows = [(1, 0, "system", "Be brief.", 0), (1, 1, "user", "Why?", 0), (1, 1, "user", "Why?", 0), (1, 4, "assistant", "Because", 0),
            (2, None, None, None, 0), (2, 3, "assistant", " \t", 0),
            (3, 0, "user", "One.", 0), (3, 1, "user", "Two.", 0), (None, 0, "user", "lost", 0)]
    table = spark.createDataFrame(rows, TURNS + ", audit int")
    plans, repaired = repair_conversations(table)
    assert [tuple(r) for r in plans.orderBy("conv_id").collect()] == [
        (1, 2, 0, 1, 1, 1, 4, "KKDK"), (2, 0, 2, 0, 0, 1, 6, "DD"), (3, 0, 0, 0, 0, 1, 2, "KR")]
    assert [tuple(r) for r in repaired.orderBy("conv_id", "turn").collect()] == [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because"), (3, 0, "user", "One."), (3, 1, "assistant", "Two.")]
    plans, repaired = repair_conversations(table.limit(0))
    assert plans.count() == repaired.count() == 0
