import hashlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from creditmesh.llm import prefix_trie


def brute_force(conversations):
    """All nodes from plain lists of turns (role, text) by conv_id."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    saved, leaves = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += node not in children
    ends = {node: sorted(i for i in ids if len(conversations[i]) == len(node)) for node, ids in members.items()}
    return {
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, ids in members.items()
    }


def table(spark, conversations):
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x"))


def test_trie_equals_brute_force(spark):
    # Made-up chats over few texts, so that openings are shared at every depth; some are copies.
    rng = np.random.default_rng(5)
    texts = ["", "a", "bé", "ccc"]
    convs = {int(c): [("user", texts[i]) for i in rng.integers(0, 4, rng.integers(0, 7))] for c in rng.permutation(300)}
    convs |= {c: convs[7] for c in range(1000, 1100)} | {5000: [("user", "long " * 9000)] * 30}
    every = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(table(spark, convs), every).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(convs)


def test_a_crowded_sketch_changes_nothing(spark, monkeypatch):
    convs = {c: [("user", str(c % 3)), ("assistant", str(c % 7)), ("user", str(c))] for c in range(400)}
    true_sketch = prefix_trie._sketch
    monkeypatch.setattr(prefix_trie, "_sketch", lambda prefixes, places: true_sketch(prefixes, places) | 0b01011101)
    assert {tuple(r) for r in prefix_trie.prefix_trie(table(spark, convs)).collect()} == brute_force(convs)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 0, "user", "x"), (2, None, "", ""), (2, 0, "user", "x"), (2, 0, "user", "x"), (None, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = brute_force({1: [("", ""), ("user", "x")], 2: [("", ""), ("user", "x"), ("user", "x")]})
    assert {tuple(r) for r in prefix_trie.prefix_trie(df).collect()} == want
    assert prefix_trie.prefix_trie(df.limit(0)).count() == 0
    only_ids = prefix_trie.prefix_trie(df.limit(0), spark.range(3).withColumnRenamed("id", "conv_id")).collect()
    assert [tuple(r) for r in only_ids] == list(brute_force({0: [], 1: [], 2: []}))
