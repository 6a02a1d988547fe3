"""The trie of conversations against brute force. All turns are made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from snapfeed.llm.conversation_trie import DoubleArray, regrouped_conversation_nodes, trie_nodes, turn_arrays

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
        ends[tuple(turns)].append(i)
    below = {node: [x for x in members if len(x) == len(node) + 1 and x[:-1] == node] for node in members}
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = sum(saved[x] for x in below[node]) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
    return sorted((min(of), len(node), min(members[node[:-1]]) if node else -1, len(of), len(below[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, of in members.items())


def found(nodes):
    return sorted(tuple(-1 if x is None else x for x in r) for r in nodes.collect())


@pytest.fixture(scope="module")
def turns():
    """Few distinct turns, so that conversations share beginnings; one is very common, one very long."""
    rng = random.Random(4)
    rows = [(i, turn, rng.choice(["user", None]), rng.choice(["hello", "how are you", "", None]))
            for i in range(300) for turn in range(rng.randint(1, 6))]
    rows += [(i, turn, "user", "the same again") for i in range(9000, 9600) for turn in range(3)]
    rows += [(77_777, turn, "user", f"turn {turn % 9}") for turn in range(800)]
    return rows + [(500, None, "user", "first"), (500, 1, "b", "tie"), (500, 1, "a", "tie"), (500, 1, "a", "tie"), (None, 1, "user", "nobody's")]


def ordered(rows):
    by_id = defaultdict(list)
    for i, turn, role, text in rows:
        if i is not None:
            by_id[i].append((turn is not None, turn or 0, role or "", text or ""))
    return {i: [(role, text) for _, _, role, text in sorted(x)] for i, x in by_id.items()}


@pytest.mark.parametrize("block", [7, 100_000])
def test_equals_brute_force(spark, turns, block):
    table = spark.createDataFrame(turns, SCHEMA)
    assert found(trie_nodes(turn_arrays(table), block)) == brute_force(ordered(turns))


def test_regrouped_conversations(spark, turns, tmp_path):
    turns = [x for x in turns if x[0] != 77_777]
    spark.createDataFrame(turns, SCHEMA).write.parquet(f"{tmp_path}/some/conversations.parquet")
    own, changed = ordered(turns), {}
    for i, mine in own.items():
        taken = zlib.crc32(str(i).encode()) % 4
        changed[i] = own.get(i - i % 20, [])[:taken] + mine[taken:]
    assert found(regrouped_conversation_nodes(spark, f"{tmp_path}/some")) == brute_force(changed)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/conversations.parquet")
    assert regrouped_conversation_nodes(spark, f"{tmp_path}/none").collect() == []


def test_double_array_finds_its_rows_and_no_others():
    rng = random.Random(9)
    rows = sorted({tuple(rng.randrange(12) for _ in range(rng.randint(0, 5))) for _ in range(400)})
    trie = DoubleArray(np.array([x for row in rows for x in row]), np.array([len(row) for row in rows]))
    beginnings = {row[:n] for row in rows for n in range(len(row) + 1)}
    for _ in range(2000):
        row, state = tuple(rng.randrange(12) for _ in range(rng.randint(1, 5))), np.array([0])
        for symbol in row:
            state = trie.step(state, np.array([symbol])) if state[0] >= 0 else state
        assert (state[0] >= 0) == (row in beginnings)
