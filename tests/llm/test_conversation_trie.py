"""The trie of conversations against one built from lists."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from tierline.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"


def trie_rows(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = conversations[c]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else -1,
            len(ids),
            len(children[node]),
            leaves[node],
            saved[node],
            sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


def found(turns, members=None):
    rows = trie.conversation_trie(turns, members).na.fill(-1, ["parent_conv_id"]).collect()
    return sorted(map(tuple, rows))


def test_trie_equals_one_built_from_lists(spark, monkeypatch):
    # Made up for the test: short conversations over few words, many copies of one, and some without turns.
    random.seed(7)
    monkeypatch.setattr(trie, "ID_BLOCK", 50)
    talks = {}
    for c in range(-20, 400):
        length = random.choice([0, 1, 2, 3, 6])
        talks[c] = [(random.choice(["user", ""]), random.choice(["", "é", "hello", str(c)])) for _ in range(length)]
        if c % 3 == 0:
            talks[c] = [("user", "Write a poem"), ("assistant", "No")]
    turns = [(c, None if not i else i, r or None, t or None) for c, ts in talks.items() for i, (r, t) in enumerate(ts)]
    random.shuffle(turns)
    members = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert found(spark.createDataFrame(turns, SCHEMA), members) == trie_rows(talks)


def test_full_sketch_gives_the_same_trie(spark, monkeypatch):
    talks = {c: [("user", "Hi"), ("assistant", str(c)), ("user", "Bye")] for c in range(30)}
    turns = [(c, i, r, t) for c, ts in talks.items() for i, (r, t) in enumerate(ts)]
    monkeypatch.setattr(trie, "marked", lambda bits, digests: np.ones(len(digests), bool))
    assert found(spark.createDataFrame(turns, SCHEMA)) == trie_rows(talks)


def test_rows_without_a_conversation_and_empty_tables(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hi"), (4, 1, "user", "Hi")], SCHEMA)
    assert found(turns.withColumn("a", turns.text)) == trie_rows({4: [("user", "Hi")]})
    assert found(turns.limit(0)) == []
