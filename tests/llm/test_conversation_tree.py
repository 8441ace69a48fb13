"""Trees of shared beginnings against a walk over all of them. All chat turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from tillroll.llm.conversation_tree import shared_beginnings, subtree_totals

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(rows, ids):
    """The expected rows, from (conv_id, turn, role, text) and further conversation ids."""
    talks = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(turn[2:] for turn in sorted(turns)) for conv, turns in talks.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        if path:
            saved[path] += (len(members[path]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1]))
            children[path[:-1]].add(path)
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return sorted((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in members[p] if len(talks[c]) == len(p)).encode()).hexdigest()) for p in members)


def test_tree_equals_a_walk(spark):
    rng = random.Random(6)
    rows = []
    for conv in range(60):
        rows += [(conv * 700, turn, rng.choice(["user", "tool"]), rng.choice(["yes", "no  thanks\n", "", None])) for turn in range(rng.randrange(1, 7))]
    rows += [(7, turn, "user", f"step {turn}") for turn in range(150)] + [(8, turn, "user", f"step {turn}") for turn in range(90)]
    rows += [(9, None, None, "b"), (9, 1, "user", "x"), (9, 1, "user", "x"), (9, 1, "user", "a"), (10, 5, "", "b")]
    table = spark.createDataFrame([(*row, "kept") for row in rows], TURNS).repartition(5)
    ids = spark.createDataFrame([(3,), (7,), (123456,), (None,)], "conv_id long")
    got = sorted(tuple(r) for r in shared_beginnings(table, ids).collect())
    assert got == plain_tree(rows, [3, 7, 123456])


def test_totals_of_any_tree(spark):
    rng = random.Random(2)
    parents = [None, None] + [rng.choice([n - 1, rng.randrange(n), 0]) for n in range(2, 300)]
    depth, children, sums = [0] * 300, [0] * 300, [n * n for n in range(300)]
    for n, parent in enumerate(parents):
        if parent is not None:
            depth[n] = depth[parent] + 1
            children[parent] += 1
    for n in reversed(range(300)):
        if parents[n] is not None:
            sums[parents[n]] += sums[n]
    nodes = spark.createDataFrame([(n, parents[n], depth[n], children[n], n * n) for n in range(300)], "node long, parent long, depth int, n_children long, v long")
    assert dict(subtree_totals(nodes, ["v"]).collect()) == dict(enumerate(sums))


def test_no_conversations(spark):
    assert shared_beginnings(spark.createDataFrame([], TURNS)).isEmpty()
