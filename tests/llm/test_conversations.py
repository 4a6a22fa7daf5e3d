"""The prefix tree against one built in plain Python, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from loanbook.llm.conversations import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(turns):
    """``turns``: for each conversation, its (role, text) pairs in order."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals, out = {}, []
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(turns[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), *totals[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented chats: many copies, shared openings, one long chat, null texts and roles, repeated turns, negative ids."""
    rng = random.Random(2)
    out = []
    for conv in range(-3, 120):
        for turn in range(rng.randrange(7)):
            out.append((conv, turn, ("user", None)[turn % 2], rng.choice(["hé", "ho", None] if turn < 3 else [f"{conv}", "end"]), "x"))
    out += [(conv, turn, "user", f"copied {turn}", "x") for conv in range(5000, 5300) for turn in range(4)]
    out += [(9000, turn, "user", "again", "x") for turn in range(2000)]
    return out + [(7000, None, "user", "no number", "x"), (7000, 1, "user", "b", "x"), (7000, 1, "user", "a", "x"), (7000, 1, "user", "a", "x"),
                  (None, 1, "user", "of no chat", "x")]


@pytest.mark.parametrize("most_cells", [1 << 26, 1 << 3])
def test_same_as_a_plain_tree(spark, rows, most_cells):
    turns = defaultdict(list, {8888: []})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    want = plain_tree({conv: [t[2:] for t in sorted(said)] for conv, said in turns.items()})
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    silent = spark.createDataFrame([(8888,), (8888,)], "conv_id long")
    assert sorted(map(str, map(tuple, prefix_tree(table, silent, most_cells).collect()))) == sorted(map(str, want))


def test_no_conversation_has_no_node(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
