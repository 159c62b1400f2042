"""The trie of conversations against one built in plain Python."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

from bankreports.llm.conversation_trie import PIECE_TURNS, conversation_trie, with_end_digests

TURNS = "conv_id long, turn int, role string, text string, key string, weight long"


def brute_force(convs):
    members = defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, m in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(m) - 1) * len(node[-1][1].split()) if node else 0
    return {
        (min(m), len(node)): (
            min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node], saved[node],
            sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(node)).encode()).hexdigest(),
        )
        for node, m in members.items()
    }


def found(spark, rows, conversations=None):
    nodes = with_end_digests(conversation_trie(spark, spark.createDataFrame(rows, TURNS), conversations))
    columns = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256")
    return {(r["conv_id"], r["depth"]): tuple(r[c] for c in columns) for r in nodes.collect()}


def test_nodes_equal_those_of_a_plain_trie(spark):
    rng = random.Random(3)
    # Made up for the test: few different turns, so that many conversations share openings.
    turns = [("user", "tell me more"), ("user", "thanks"), ("bot", "thanks"), ("", ""), ("bot", "é — 東京")]
    convs = {c * 900 - 5000: [rng.choice(turns) for _ in range(rng.randrange(1, 5))] for c in range(120)}
    long = [rng.choice(turns) for _ in range(2 * PIECE_TURNS + 7)]
    convs |= {7: long, 8: long, 9: long[: PIECE_TURNS - 1], 10: long[:PIECE_TURNS], 11: long[:-1] + [("user", "no")]}
    rows = [(c, i, r or None, t or None, "clash", 1) for c, own in convs.items() for i, (r, t) in enumerate(own)]
    rng.shuffle(rows)
    convs |= {12: [], 13: []}
    ids = spark.createDataFrame([(c,) for c in [*convs, 12, None]], "conv_id long")
    assert found(spark, [*rows, (None, 0, "user", "nobody's", "clash", 1)], ids) == brute_force(convs)


def test_order_of_odd_turns(spark):
    rows = [(1, 5, "b", "x", "", 0), (1, None, "z", "first", "", 0), (1, 5, "a", "y", "", 0), (1, 5, "a", "y", "", 0)]
    expected = brute_force({1: [("z", "first"), ("a", "y"), ("a", "y"), ("b", "x")]})
    assert found(spark, rows) == expected
    assert found(spark, []) == {}
