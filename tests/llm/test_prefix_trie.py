"""The prefix trie against one built node by node, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from courtline.llm import prefix_trie as module
from courtline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, stretch string"


def made_turns(seed):
    """Invented chat turns: few distinct ones, so that beginnings are shared; copies; a long conversation."""
    rng = random.Random(seed)
    convs = {c: [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "né", "", None, "a longer answer"]))
                 for _ in range(rng.randint(1, 6))] for c in range(0, 240, 2)}
    for c in range(1001, 1060):
        convs[c] = convs[4]
    convs[7] = [("user", f"turn {i // 2}") for i in range(300)]
    convs[9] = convs[7][:200]
    convs[5000], convs[5001] = [], []
    return convs


def expected(convs):
    members, ends, own = defaultdict(list), defaultdict(list), {}
    for c, turns in sorted(convs.items()):
        path = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    own = {p: (len(m) - 1) * len(p[-1][1].encode()) if p else 0 for p, m in members.items()}
    children, leaves, total = defaultdict(int), defaultdict(int), defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            total[p[:d]] += own[p]
    return sorted((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], total[p],
                   hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("stretch,piece", [(500_000, 4096), (40, 16), (3, 1)])
def test_matches_a_trie_built_node_by_node(spark, monkeypatch, stretch, piece):
    monkeypatch.setattr(module, "TURNS_PER_STRETCH", stretch)
    monkeypatch.setattr(module, "IDS_PER_ROW", piece)
    convs = made_turns(stretch)
    data = [(c, i if i else None, r, t, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    random.Random(2).shuffle(data)
    data.append((None, 1, "user", "of no conversation", "x"))
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = prefix_trie(spark.createDataFrame(data, SCHEMA), ids).fillna(-1, "parent_conv_id").collect()
    assert sorted(map(tuple, got)) == expected(convs)


def test_few_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0
    nothing = hashlib.sha256(b"3").hexdigest()
    assert [tuple(r) for r in prefix_trie(empty, spark.createDataFrame([(3,)], "conv_id long")).collect()] == [
        (3, 0, None, 1, 0, 1, 0, nothing)]
    twice = spark.createDataFrame([(1, 0, "user", "again", ""), (1, 0, "user", "again", "")], SCHEMA)
    assert sorted(tuple(r)[:7] for r in prefix_trie(twice).fillna(-1).collect()) == [
        (1, 0, -1, 1, 1, 1, 0), (1, 1, 1, 1, 1, 1, 0), (1, 2, 1, 1, 0, 1, 0)]
