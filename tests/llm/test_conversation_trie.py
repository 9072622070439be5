"""The conversation trie against one built turn by turn."""

import hashlib
import random

import numpy as np
import pytest

from folio.llm import conversation_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def brute_force(rows, silent=()):
    talks = {c: [] for c in silent}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    nodes = {}
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv_id)
    out = set()
    for start, members in nodes.items():
        below = [n for n in nodes if n[:len(start)] == start]
        children = [n for n in below if len(n) == len(start) + 1]
        leaves = [n for n in below if len(nodes[n]) == sum(talks[c] == n for c in nodes[n])]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(members) if talks[c] == start)
        out.add((min(members), len(start), min(nodes[start[:-1]]) if start else None, len(members), len(children),
                 len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up chats that share openings: copies, one long chat and its long copy, NULLs, turns out of order."""
    pick = random.Random(11)
    rows = []
    for conv_id in range(120):
        size = pick.randrange(1, 7)
        turns = [(turn if turn or pick.random() < .5 else None, pick.choice(["user", None]),
                  pick.choice(["a b", "a b", "c", None, ""])) for turn in range(size)]
        rows += [(conv_id, *t) for t in pick.sample(turns, size)]
    rows += [(c, turn, "user", f"w {turn} x") for c in (300, 301) for turn in range(150 + c % 2 * 20)]
    rows += [(c, 0, "user", "a b") for c in range(400, 440)] + [(None, 1, "user", "nobody"), (-5, None, None, None)]
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "'x' AS first", "0 AS depth", "'y' AS content")


@pytest.mark.parametrize("shard_edges", [1 << 16, 5])
def test_nodes_equal_those_built_turn_by_turn(spark, rows, shard_edges):
    silent = [900, 901, 902, 3, 903, 904, 905]
    named = spark.createDataFrame([(c,) for c in [*silent, None]], "conv_id long")
    got = conversation_trie.prefix_trie(table(spark, rows), named, shard_edges).collect()
    assert len(got) == len(set(got))
    assert {tuple(r[c] for c in COLUMNS) for r in got} == brute_force(rows, silent)


def test_one_long_conversation_spans_tasks(spark):
    rows = [(1, turn, "user", f"{turn % 7} z") for turn in range(5000)] + [(2, 0, "user", "0 z")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keys = conversation_trie.turn_prefixes(table(spark, rows)).where("conv_id = 1").orderBy("depth").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.depth for r in keys] == list(range(1, 5001))
    assert [r.before for r in keys] == list(range(0, 10000, 2))
    assert [r.depth for r in keys if r.last] == [5000] and len({(r.low, r.high) for r in keys}) == 5000


def test_without_conversations_there_is_no_node(spark):
    assert conversation_trie.prefix_trie(table(spark, [])).count() == 0
    named = spark.createDataFrame([(4,), (2,)], "conv_id long")
    assert {tuple(r) for r in conversation_trie.prefix_trie(table(spark, []), named).collect()} == brute_force([], [4, 2])


def test_findclose_equals_matching_by_a_stack():
    pick, opens, level = random.Random(1), [], 0
    while len(opens) < 5000 or level:
        up = level == 0 or (len(opens) < 5000 and pick.random() < .5)
        opens.append(up)
        level += 1 if up else -1
    tree, stack = conversation_trie.Parentheses(np.array(opens)), []
    for at, up in enumerate(opens):
        if up:
            stack.append(at)
        else:
            assert tree.findclose(stack.pop()) == at
