"""The prefix trie against a plain version that lists the members of every prefix."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from reviewlens.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_trie(conversations):
    members, children, leaves, saved, rows = defaultdict(list), defaultdict(set), {}, {}, []
    for key, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((key, len(turns) == depth))
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[c] for c in below)
        if prefix:
            children[prefix[:-1]].add(prefix)
        ends = ",".join(str(k) for k, ended in sorted(members[prefix]) if ended)
        parent = min(members[prefix[:-1]])[0] if prefix else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(members[prefix])[0], len(prefix), parent, len(members[prefix]), len(below), leaves[prefix], saved[prefix], digest))
    return rows


def _found(frame):
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(frame).select(*COLUMNS).collect()), key=repr)


def test_trie_equals_the_plain_one_however_ranges_are_cut(spark):
    # Made-up turns from a few words, so that prefixes, copies and ends in the middle all occur.
    words = ["", "a", "né", "a:b", "long " * 40]
    made = []
    for i in range(400):
        n = i * 7919 % 9
        made.append((i * 31 % 5000, [("user" if j % 2 else "assistant", words[(i // (j + 1)) * (j + 3) % len(words)]) for j in range(n)]))
    made += [(9000 + i, [("user", "same")] * 12) for i in range(50)] + [(99_000, [("user", "same")] * 300)]
    frame = spark.createDataFrame(made, SCHEMA).withColumn("path", F.lit("clash")).withColumn("node", F.lit(1))
    want = sorted(plain_trie(made), key=repr)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _found(frame) == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert _found(frame) == want


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (4, [("", "")]), (None, [("user", "lost")])]
    same = [(1, []), (2, []), (3, [("", "")]), (4, [("", "")]), (4, [("", "")])]
    assert _found(spark.createDataFrame(rows, SCHEMA)) == sorted(plain_trie(same), key=repr)
    assert _found(spark.createDataFrame([], SCHEMA)) == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (1, 0, "bot", "x"), (2, 10, "user", "z"), (2, 9, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in prefix_trie.gather_turns(turns).collect()}
    assert found == {1: [("", "a"), ("bot", "x"), ("user", ""), ("user", "c")], 2: [("user", "y"), ("user", "z")]}
