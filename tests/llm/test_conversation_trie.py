import hashlib
import random
from collections import defaultdict

import pytest

from retailstar.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(convs):
    """Nodes of {conv_id: [(role, text), ...]}, from every prefix of each."""
    members = defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = []
    for node in members:
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def nodes(spark, rows, parts=3):
    table = spark.createDataFrame(rows, TURNS).repartition(parts)
    found = conversation_trie.prefix_nodes(conversation_trie.conversations(table))
    return sorted((tuple(r) for r in found.collect()), key=str)


# The chat turns below are made up for the test.
def test_nodes_match_brute_force(spark):
    rnd = random.Random(3)
    convs = {c: [(rnd.choice(["user", "assistant"]), rnd.choice(["hi", "hé", ""])) for _ in range(rnd.randrange(1, 6))]
             for c in range(-20, 200)}
    convs |= {c: [("user", "hi"), ("assistant", "hello")] for c in range(300, 420)}  # a hot conversation
    convs[500] = [("user", f"turn {i}") for i in range(150)]
    convs[501] = convs[500][:149] + [("user", "another end")]
    rows = [(c, i, role, text) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    assert nodes(spark, rows) == brute_force(convs)


def test_missing_values_and_repeated_turns(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, 5, "user", "first"), (2, 6, "", ""),
            (None, 0, "user", "nobody's")]
    assert nodes(spark, rows) == brute_force({1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")]})


def test_roles_and_texts_do_not_run_together(spark):
    rows = [(1, 0, "user", "a"), (2, 0, "use", "ra"), (3, 0, "user:a", "")]
    assert sum(r[1] == 1 for r in nodes(spark, rows)) == 3


@pytest.mark.parametrize("rows, expected", [([], 0), ([(7, 0, "user", "x" * 100_000)], 2)])
def test_small_tables(spark, rows, expected):
    assert len(nodes(spark, rows)) == expected


def test_conversations_without_turns_end_at_the_root(spark):
    convs = spark.createDataFrame([(4, []), (2, [])], "conv_id long, turns array<struct<digest:binary,size:int>>")
    row, = conversation_trie.prefix_nodes(convs).collect()
    assert (row.conv_id, row.depth, row.parent_conv_id, row.n_convs, row.n_leaves) == (2, 0, None, 2, 1)
    assert row.ends_sha256 == hashlib.sha256(b"2,4").hexdigest()
