"""The trie of conversations against a dictionary of all beginnings, on made-up turns."""

import hashlib
from collections import defaultdict

import pytest

from loadcurve.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, number int, sequence string"


def beginnings(conversations):
    """Every node as (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        own = members[path]
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        saved[path] = sum(saved[p] for p in children[path]) + ((len(own) - 1) * len(path[-1][1].encode()) if path else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        out.add((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children[path]), leaves[path],
                 saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("merged_shards", [2, 64])
def test_trie_equals_all_beginnings(spark, merged_shards):
    conversations = {c: [("user" if k % 2 else "assistant", "é" * (c * 7 // (k + 1) % 3)) for k in range(c % 6)] for c in range(300)}
    conversations |= {c: conversations[5] for c in range(20_000, 20_060)}  # copies
    rows = [(c, k, role, text or None, 1, "s") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "of no conversation", 1, "s")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        paths = prefix_trie.conversation_paths(turns, ids)
        nodes = prefix_trie.prefix_trie(paths, merged_shards).join(prefix_trie.conversation_lists(paths), "sequence", "left")
        nodes = nodes.fillna({"ends_sha256": hashlib.sha256(b"").hexdigest()}).drop("sequence").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(nodes) == len(set(nodes)) and {tuple(r) for r in nodes} == beginnings(conversations)


def test_order_and_empty_tables(spark):
    rows = [(1, 2, "user", "b", 0, ""), (1, None, None, "a", 0, ""), (2, 0, "", "a", 0, ""), (2, 0, "", "a", 0, "")]
    nodes = {(r.conv_id, r.depth): r for r in prefix_trie.trie_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert nodes[1, 1].n_convs == 2 and nodes[1, 1].n_children == 2 and nodes[1, 0].n_leaves == 2 and len(nodes) == 4
    assert prefix_trie.trie_digests(spark.createDataFrame([], SCHEMA)).count() == 0
