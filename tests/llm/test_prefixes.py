"""The conversation trie against a plain walk over all prefixes."""

import hashlib
import random
import re
from collections import defaultdict

from quotelake.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_trie(rows, silent=()):
    """All prefixes of all conversations in memory; turns with equal numbers must be equal."""
    turns = defaultdict(list, {c: [] for c in silent})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv_id in sorted(turns):
        said = tuple(t[2:] for t in sorted(turns[conv_id]))
        ends[said].append(conv_id)
        for depth in range(len(said) + 1):
            members[said[:depth]].add(conv_id)
            if depth:
                children[said[:depth - 1]].add(said[:depth])
    leaves, saved, nodes = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        nodes.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node],
                      saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(nodes)


def found(spark, rows, silent=()):
    conversations = spark.createDataFrame([(c,) for c in silent], "conv_id long") if silent else None
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA), conversations).collect()))


def test_random_conversations_with_shared_beginnings(spark):
    pick = random.Random(3)
    rows = [(conv_id, turn, pick.choice(["user", "assistant"]), pick.choice(["yes", "no  no", ""])) for conv_id in range(-40, 160) for turn in range(pick.randint(1, 6))]
    assert found(spark, rows) == plain_trie(rows)


def test_every_stage_of_one_growing_conversation(spark):
    rows = [(conv_id, turn, "user", f"turn {turn}") for conv_id in range(60) for turn in range(conv_id + 1)]
    assert found(spark, rows) == plain_trie(rows)


def test_odd_rows_and_copies(spark):
    rows = [(1, None, None, None), (1, 5, "user", "a b"), (1, 5, "user", "a b"), (2, None, "", ""), (2, 5, "user", "a b"),
            (None, 1, "user", "of nobody"), (3, 0, "user", "word " * 50_000)] + [(c, 1, "user", "the same") for c in range(10, 500)]
    assert found(spark, rows, silent=[1, 7, 8]) == plain_trie(rows, silent=[1, 7, 8])


def test_no_conversations(spark):
    assert found(spark, []) == []
    assert found(spark, [], silent=[4]) == plain_trie([], silent=[4])


def test_other_columns_are_ignored(spark):
    rows = [(1, 1, "user", "hello"), (2, 1, "user", "hello")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as depth", "'x' as a", "'x' as strand", "1 as words")
    assert sorted(map(tuple, prefix_trie(turns).collect())) == plain_trie(rows)
