"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stayflow.llm.conversation_trie import prefix_trie
from stayflow.llm.queries import trie_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, others=()):
    said = defaultdict(list, {c: [] for c in others})
    for c, turn, role, text, *_ in rows:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(turns)] for c, turns in said.items()}
    members = defaultdict(list)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    own = {k: (len(m) - 1) * len(k[-1][1].encode()) if k else 0 for k, m in members.items()}
    children = defaultdict(list)
    for k in members:
        if k:
            children[k[:-1]].append(k)
    leaves, saved = {}, {}
    for k in sorted(members, key=len, reverse=True):
        leaves[k] = sum(leaves[x] for x in children[k]) if children[k] else 1
        saved[k] = own[k] + sum(saved[x] for x in children[k])
    return {(min(m), len(k), min(members[k[:-1]]) if k else None, len(m), len(children[k]), leaves[k], saved[k],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(said[c]) == len(k)).encode()).hexdigest())
            for k, m in members.items()}


def made_up_turns(seed: int):
    """Invented turns: few different ones, so that conversations share beginnings."""
    draw = random.Random(seed)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["a", "bä", None]), "x")
            for c in range(60) for t in range(draw.randrange(7))]
    rows += [(100, t, "user", "on and on" if t % 3 else "a", "x") for t in range(300)]  # one very long conversation
    rows += [(c, t, "user", "same", None) for c in range(200, 290) for t in range(3)]  # many copies
    return [*rows, (300, None, "b", "x", "x"), (300, None, "a", "x", "x"), (300, 0, "a", "x", "x"), (300, 0, "a", "x", "x"),
            (None, 0, "a", "x", "x")]


@pytest.mark.parametrize("piece_rows", [1, 50, 100_000])
def test_same_nodes_as_a_plain_trie(spark, piece_rows):
    rows = made_up_turns(3)
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.range(400, 403).toDF("conv_id"), piece_rows)
    expected = plain_trie(rows, range(400, 403))
    assert {tuple(r) for r in nodes.collect()} == {x[:-1] for x in expected}
    assert ends.count() == len({r[0] for r in rows if r[0] is not None}) + 3


def test_digests_of_ends(spark):
    rows = made_up_turns(5)
    found = trie_nodes(spark.createDataFrame(rows, SCHEMA), spark.range(400, 403).toDF("conv_id"))
    assert {tuple(r) for r in found.collect()} == plain_trie(rows, range(400, 403))


def test_empty_tables(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert trie_nodes(turns, spark.range(0).toDF("conv_id")).count() == 0
    alone = trie_nodes(turns, spark.range(4, 5).toDF("conv_id")).drop("ends_sha256").collect()
    assert [tuple(r) for r in alone] == [(4, 0, None, 1, 0, 1, 0)]


def test_column_types(spark):
    nodes, _ = prefix_trie(spark.createDataFrame(made_up_turns(1), SCHEMA))
    assert {t for _, t in nodes.dtypes} == {"bigint"}
    assert nodes.where(F.col("depth") == 0).count() == 1
