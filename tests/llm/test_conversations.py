"""Prefix trees against brute force.  All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from paneflow.llm.conversations import prefix_tree

TURNS = "conv_id long, turn int, role string, text string, depth string"


def brute(talks):
    """Nodes of the tree of {id: turns}, by walking it."""
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves = sum(found[n][4] for n in below[node]) or 1
        saved += sum(found[n][5] for n in below[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found[node] = (min(members[node]), parent, len(members[node]), len(below[node]), leaves, saved, digest)
    return sorted((v[0], len(k), *v[1:]) for k, v in found.items())


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_brute_force(spark):
    rng = random.Random(5)
    talks = {}
    for c in range(-40, 260):
        length = rng.choice([0, 1, 2, 3, 4, 5, 8, 9, 13])
        talks[c] = [(rng.choice(["user", ""]), rng.choice(["yes", "no é", ""]) if rng.random() < 0.3 else "same") for _ in range(length)]
    talks |= {5000 + c: talks[3] for c in range(2500)}  # most conversations are equal
    rows = [(c, i * 3, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert rows_of(prefix_tree(spark.createDataFrame(rows, TURNS), ids)) == brute(talks)


def test_a_long_conversation_and_its_beginning(spark):
    talks = {1: [("user", str(i)) for i in range(3000)]}
    talks[2] = talks[1][:1500]
    rows = [(c, i, role, text, "") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    assert [r[:6] for r in rows_of(prefix_tree(spark.createDataFrame(rows, TURNS)))] == [
        (1, d, 1 if d else None, 2 if d <= 1500 else 1, int(d < 3000), 1) for d in range(3001)
    ]


def test_order_of_turns(spark):
    rows = [(1, 2, "a", "last", ""), (1, None, "a", "first", ""), (2, 0, "a", "first", ""), (2, 7, "a", "last", "")]
    # Equal numbers are ordered alike wherever they occur, and repeated rows stay.
    rows += [(3, 1, "a", "x", ""), (3, 1, "a", "y", ""), (3, 1, "a", "y", ""), (4, 1, "a", "y", ""), (4, 1, "a", "x", ""), (4, 1, "a", "y", "")]
    rows += [(None, 1, "a", "x", "")]
    got = rows_of(prefix_tree(spark.createDataFrame(rows, TURNS)))
    assert [(r[0], r[1], r[3]) for r in got] == [(1, 0, 4), (1, 1, 2), (1, 2, 2), (3, 1, 2), (3, 2, 2), (3, 3, 2)]


def test_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
