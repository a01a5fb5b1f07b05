"""The tree of beginnings, compared with rebuilding all conversations."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from knotwork.llm import conversation_trie


def plain_tree(rows: list[tuple]) -> list[tuple]:
    own: dict[int, list] = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    nodes: dict[tuple, list[int]] = {}
    whole = {}
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6
        whole[c] = tuple(own.get(c - c % 100, [])[:h] + own[c][h:])
        for d in range(len(whole[c]) + 1):
            nodes.setdefault(whole[c][:d], []).append(c)
    below: dict[tuple, list[int]] = {}
    children = dict.fromkeys(nodes, 0)
    for node in nodes:
        if node:
            children[node[:-1]] += 1
    for node, members in nodes.items():
        saved = (len(members) - 1) * len(node[-1][1]) if node else 0
        for d in range(len(node) + 1):
            sums = below.setdefault(node[:d], [0, 0])
            sums[0] += not children[node]
            sums[1] += saved
    return sorted((members[0], len(node), nodes[node[:-1]][0] if node else -1, len(members), children[node], *below[node],
                   hashlib.sha256(",".join(str(c) for c in members if whole[c] == node).encode()).hexdigest())
                  for node, members in nodes.items())


def found_tree(df) -> list[tuple]:
    return sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in map(tuple, df.collect()))


def rebuilt_tree(df):
    conv = F.col("conv_id")
    return conversation_trie.prefix_trie(df, conv - conv % 100, F.crc32(conv.cast("string").cast("binary")) % 6)


def made_up_chats(seed: int) -> list[tuple]:
    """Chats of a few repeated turns, with nulls and one very long chat. Made up for the test."""
    rng, rows = random.Random(seed), [(None, 1, "user", "nobody's")]
    for conv in [*range(95, 130), 300, 301, 302, 777]:
        for turn in range(300 if conv == 301 else rng.randint(1, 9)):
            rows.append((conv, None if turn == 3 else turn, rng.choice(["user", None]), rng.choice(["hi", "bye", "", None, "é😀"])))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, merged", [(1, "true"), (2, "false")])
def test_tree_equals_rebuilding_all_conversations(spark, seed, merged):
    rows, setting = made_up_chats(seed), "spark.sql.adaptive.coalescePartitions.enabled"
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("high", F.lit("clash"))
    spark.conf.set(setting, merged)  # unless small partitions are merged, the long chat lies in several
    try:
        assert found_tree(rebuilt_tree(df)) == plain_tree(rows)
    finally:
        spark.conf.unset(setting)


def test_tree_of_a_whole_table_equals_rebuilding_all_conversations(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "conversations.parquet"))
    assert found_tree(rebuilt_tree(df)) == plain_tree([tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()])


def test_conversations_may_stay_as_they_are_and_none_give_no_root(spark):
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([(7, 0, "user", "a"), (8, 0, "user", "a"), (8, 1, "user", "bc")], schema)
    found = [tuple(r)[:7] for r in conversation_trie.prefix_trie(df).orderBy("depth").collect()]
    assert found == [(7, 0, None, 2, 1, 1, 1), (7, 1, 7, 2, 1, 1, 1), (8, 2, 7, 1, 0, 1, 0)]
    assert conversation_trie.prefix_trie(df.limit(0)).count() == 0
