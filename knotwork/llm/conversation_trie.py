"""The tree of shared beginnings among conversations, without writing out any conversation.

Chat data repeats its openings: system prompts, first questions, regenerated answers. A model that reads each
shared beginning once saves the tokens of all others. This module finds the beginnings and what each one saves.

Conversations are first *rebuilt*: each takes its first turns from another conversation and the rest from its own turns.
No rebuilt text is ever made. A turn stands for an element of a monoid, and a sequence of turns for the product of its elements:
a polynomial in ``base`` modulo a 127-bit prime. The product for a borrowed head and an own suffix follows from
the products of both original conversations:

    head · suffix = own(j) + (head - own(o)) * base ** (j - o)

where ``own(j)`` is the product of the first ``j`` own turns, and ``o`` own turns are left out. As products can be put together from
parts, a conversation of any length may be spread over many tasks.

Sequences with equal products form a node. Their last turns are stored by digest, and a node is valid only if all of its
members refer to the same last turn. Since this holds for the node above too, the whole sequences are equal. If
a check ever fails, all is repeated with another ``base``.

Sums over a subtree need no walk through the tree. Each node belongs to its smallest member, so a member owns the
lower end of its own path, and every node of a subtree is counted by its owner.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.operators.joins import write_measured

PRIME = (1 << 127) - 1
LOW = (1 << 64) - 1
MAX_HEAD = 5
PIECE_IDS = 100_000  # conversation ids joined in one row
NODE = ["depth", "high", "low"]


def _whole(high: pa.Array, low: pa.Array) -> list[int]:
    """128-bit numbers from their two halves."""
    return [(h & LOW) << 64 | (l & LOW) for h, l in zip(high.to_pylist(), low.to_pylist())]


def _halves(values: list[int]) -> list[pa.Array]:
    pairs = np.frombuffer(b"".join(v.to_bytes(16, "big") for v in values), ">i8").reshape(-1, 2).astype(np.int64)
    return [pa.array(pairs[:, 0]), pa.array(pairs[:, 1])]


def _digested(df: DataFrame) -> DataFrame:
    """``conv_id, turn, digest, chars`` of every turn; the digest covers role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.char_length(role).cast("string"), F.concat(role, text)), 256)
    return df.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.substring(digest, 1, 32)).alias("digest"),
        F.char_length(text).cast("long").alias("chars"))


def _products(digested: DataFrame, base: int) -> DataFrame:
    """Each turn with its place in its conversation, and the product and length of all turns up to it."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, current, place, value, total = TaskContext.get().partitionId(), None, 0, 0, 0
        for batch in batches:
            places, values, totals = [], [], []
            digests = [int.from_bytes(d) for d in batch.column(1).to_pylist()]
            for conv, digest, chars in zip(batch.column(0).to_pylist(), digests, batch.column(2).to_pylist()):
                if conv != current:
                    current, place, value, total = conv, 0, 0, 0
                place, value, total = place + 1, (value * base + digest) % PRIME, total + chars
                places.append(place)
                values.append(value)
                totals.append(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(places), pa.int32()), batch.column(0), pa.array(places, pa.int64()), *_halves(values),
                 *_halves(digests), batch.column(2), pa.array(totals, pa.int64())],
                ["shard", "conv_id", "place", "high", "low", "turn_high", "turn_low", "chars", "total"])

    order = ["conv_id", "turn", "digest"]
    table, _ = write_measured(
        digested.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "digest", "chars")
        .mapInArrow(pieces, "shard int, conv_id long, place long, high long, low long, turn_high long, turn_low long, "
                            "chars long, total long"), "turns")
    # A conversation that starts in an earlier shard continues its product. One row for each shard reaches the driver.
    tails = table.groupBy("shard").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"), F.max_by(
        F.struct("place", "high", "low", "total"), F.struct("conv_id", "place")).alias("tail")).collect()
    carried, before = [], None
    for row in sorted(tails, key=lambda r: r["shard"]):
        place, total = row["tail"]["place"], row["tail"]["total"]
        value = (row["tail"]["high"] & LOW) << 64 | (row["tail"]["low"] & LOW)
        if before and before[0] == row["first"]:
            carried.append((row["shard"], row["first"], before[1], before[2].to_bytes(16), before[3]))
            if row["last"] == row["first"]:
                place, value, total = place + before[1], (before[2] * pow(base, place, PRIME) + value) % PRIME, total + before[3]
        before = (row["last"], place, value, total)
    turns = table.drop("shard")
    names = turns.columns
    if not carried:
        return turns

    def continued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = zip(_whole(batch["high"], batch["low"]), batch["place"].to_pylist(), batch["value_before"].to_pylist())
            high, low = _halves([(int.from_bytes(b) * pow(base, place, PRIME) + v) % PRIME for v, place, b in parts])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pc.add(batch["place"], batch["place_before"]), high, low, batch["turn_high"],
                 batch["turn_low"], batch["chars"], pc.add(batch["total"], batch["total_before"])], names)

    starts = F.broadcast(table.sparkSession.createDataFrame(
        carried, "shard int, conv_id long, place_before long, value_before binary, total_before long"))
    late = table.join(starts, ["shard", "conv_id"]).mapInArrow(continued, turns.schema)
    return table.join(starts, ["shard", "conv_id"], "left_anti").drop("shard").unionByName(late)


def _rebuilt(turns: DataFrame, borrowed: tuple[Column, Column]) -> DataFrame:
    """For every conversation: the head that it borrows, the own turns it leaves out, and its whole length."""
    lender, wanted = borrowed
    first = F.when(F.col("place") <= MAX_HEAD, F.struct("place", "high", "low", "turn_high", "turn_low", "chars", "total"))
    convs, _ = write_measured(turns.groupBy("conv_id").agg(
        F.max("place").alias("n_own"), F.max("total").alias("own_chars"), F.sort_array(F.collect_list(first)).alias("heads")),
        "conversations")
    own = convs.select("conv_id", lender.cast("long").alias("lender"), F.least(wanted, F.lit(MAX_HEAD)).cast("int").alias("wanted"),
                       "n_own", "own_chars", "heads")
    own = own.select("conv_id", "lender", "wanted", "n_own", "own_chars", F.least("wanted", "n_own").cast("int").alias("left_out"),
                     F.expr("if(n_own = 0 OR wanted = 0, null, heads[least(wanted, n_own) - 1])").alias("cut"))
    lenders = convs.select(F.col("conv_id").alias("lender"), F.col("heads").alias("lent"))
    zero = F.lit(0).cast("long")
    joined = own.join(lenders, "lender", "left").withColumn("head", F.expr("slice(coalesce(lent, array()), 1, wanted)"))
    joined = joined.withColumn("lent", F.expr("if(size(head) = 0, null, head[size(head) - 1])"))
    part = lambda side, field: F.coalesce(F.col(f"{side}.{field}"), zero).alias(f"{side}_{field}")
    return write_measured(joined.select(
        "conv_id", "left_out", "head", *(part(side, x) for side in ("lent", "cut") for x in ("high", "low", "total")),
        (F.size("head") + F.col("n_own") - F.col("left_out")).alias("length"),
        (part("lent", "total") + F.col("own_chars") - part("cut", "total")).alias("all_chars")), "rebuilt")[0]


def _members(turns: DataFrame, rebuilt: DataFrame, base: int) -> DataFrame:
    """Every beginning of every rebuilt conversation, by its product.

    ``rest`` counts the characters from the beginning's last turn to the end, ``ends`` tells whether nothing follows.
    """
    inverse = pow(base, -1, PRIME)
    columns = ["conv_id", "depth", "high", "low", "up_high", "up_low", "turn_high", "turn_low", "chars", "rest", "ends"]
    schema = ("conv_id long, depth long, high long, low long, up_high long, up_low long, turn_high long, turn_low long, "
              "chars long, rest long, ends boolean")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, lent, cut, turn = (_whole(batch[f"{x}high"], batch[f"{x}low"]) for x in ("", "lent_", "cut_", "turn_"))
            values = [(v + (a - b) * pow(base, after, PRIME)) % PRIME
                      for v, a, b, after in zip(own, lent, cut, batch["after"].to_pylist())]
            above = [(v - t) * inverse % PRIME for v, t in zip(values, turn)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["depth"], *_halves(values), *_halves(above),
                                              *(batch[c] for c in columns[6:])], columns)

    zero = F.lit(0).cast("long")
    at = lambda shift, field: F.coalesce(F.get("head", F.col("depth") - shift)[field], zero)
    heads = (rebuilt.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("head"))))
             .select("conv_id", F.col("depth").cast("long").alias("depth"), at(1, "high").alias("high"), at(1, "low").alias("low"),
                     at(2, "high").alias("up_high"), at(2, "low").alias("up_low"), at(1, "turn_high").alias("turn_high"),
                     at(1, "turn_low").alias("turn_low"), at(1, "chars").alias("chars"),
                     (F.col("all_chars") - at(1, "total") + at(1, "chars")).alias("rest"),
                     (F.col("depth") == F.col("length")).alias("ends")))
    own = (turns.join(rebuilt.withColumn("n_head", F.size("head")).drop("head"), "conv_id").where("place > left_out")
           .withColumn("after", F.col("place") - F.col("left_out")).withColumn("depth", F.col("n_head") + F.col("after"))
           .select("conv_id", "depth", "after", "high", "low", "lent_high", "lent_low", "cut_high", "cut_low", "turn_high",
                   "turn_low", "chars", (F.col("all_chars") - F.col("lent_total") - F.col("total") + F.col("cut_total")
                                         + F.col("chars")).alias("rest"), (F.col("depth") == F.col("length")).alias("ends")))
    return write_measured(heads.unionByName(own.mapInArrow(suffixes, schema)), "beginnings")[0]


def _end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 digest of each node's ascending ids, joined by commas.

    Ids are joined to long strings where they lie; a node's strings are then read one after another, never all at once.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []
        for batch in batches:
            rows = []
            for *key, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if key != node or len(ids) == PIECE_IDS:
                    rows += [(*node, ids[0], ",".join(map(str, ids)))] if ids else []
                    node, ids = key, []
                ids.append(conv)
            yield pa.RecordBatch.from_pylist([dict(zip(pieces.names, r)) for r in rows], pieces)
        if ids:
            yield pa.RecordBatch.from_pylist([dict(zip(pieces.names, (*node, ids[0], ",".join(map(str, ids)))))], pieces)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            rows = []
            for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    digest.update(b"," + text.encode())
                    continue
                rows += [(*node, digest.hexdigest())] if node else []
                node, digest = key, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(digests.names, r)) for r in rows], digests)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(digests.names, (*node, digest.hexdigest())))], digests)

    key = [(c, pa.int64()) for c in NODE]
    pieces = pa.schema([*key, ("first", pa.int64()), ("ids", pa.string())])
    digests = pa.schema([*key, ("ends_sha256", pa.string())])
    order = [*NODE, "conv_id"]
    texts = (ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(joined, "depth long, high long, low long, first long, ids string"))
    return (texts.repartition(*NODE).sortWithinPartitions(*NODE, "first").select(*NODE, "ids")
            .mapInArrow(digested, "depth long, high long, low long, ends_sha256 string"))


def prefix_trie(df: DataFrame, lender: Column | None = None, borrowed: Column | None = None, seed: int = 0) -> DataFrame:
    """The tree of beginnings of rebuilt conversations, one row for each different beginning.

    ``df`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``, null first; turns with equal numbers by their digests.
    A null role or text counts as empty. Rows without ``conv_id`` are left out, and other columns are ignored.
    ``lender`` and ``borrowed`` are expressions of ``conv_id``: which conversation lends how many of its first turns
    (at most 5) in place of as many own ones. Without them, conversations stay as they are.

    Returns, for the conversations that start with a beginning (its members):

    * ``conv_id, depth``: the smallest member, and the number of turns; together they name the node;
    * ``parent_conv_id``: the smallest member of the beginning that is one turn shorter; null for the root of no turns;
    * ``n_convs, n_children, n_leaves``: members, next turns that occur, and nodes below (or here) that nothing follows;
    * ``saved_tokens``: characters that needn't be read again from here on, if each node's last turn is read once;
    * ``ends_sha256``: digest of the ids of members that end here, ascending and joined by commas.

    An empty table has no root.
    """
    base = random.Random(seed).getrandbits(126) | 1
    turns = _products(write_measured(_digested(df), "digests")[0], base)
    rebuilt = _rebuilt(turns, (F.col("conv_id") if lender is None else lender, F.lit(0) if borrowed is None else borrowed))
    members = _members(turns, rebuilt, base)
    same = [F.max(c).alias(c) for c in ("up_high", "up_low", "chars")]
    nodes, unequal = write_measured(
        members.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"), *same,
            ((F.min("turn_high") != F.max("turn_high")) | (F.min("turn_low") != F.max("turn_low"))).alias("unequal")),
        "nodes", "unequal")
    if unequal:  # two different sequences have one product
        return prefix_trie(df, lender, borrowed, seed + 1)
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max(F.col("n_ends") == F.col("n_convs")).alias("leaf"),
                                          F.sum("chars").alias("owned"))
    is_owner = F.col("top") <= F.col("depth")
    sums = members.join(owners, "conv_id", "left").groupBy(*NODE).agg(
        F.max(F.when(is_owner, F.col("top"))).alias("top"), F.count_if("leaf").alias("n_leaves"),
        F.count_if(~F.col("ends") & (F.col("top") <= F.col("depth") + 1)).alias("n_children"),
        F.sum(F.when(is_owner, 0).otherwise(F.col("rest") - F.coalesce("owned", F.lit(0)))).alias("saved_tokens"))
    known, _ = write_measured(nodes.join(sums, NODE).join(_end_digests(members.where("ends")), NODE, "left"), "tree")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    inside = known.where("depth = 0 OR top < depth").withColumn("parent_conv_id", F.expr("if(depth = 0, null, conv_id)"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("up_high"), F.col("low").alias("up_low"),
                         F.col("conv_id").alias("parent_conv_id"))
    tops = known.where("depth > 0 AND top = depth").join(above, ["depth", "up_high", "up_low"])
    return inside.select(*columns).unionByName(tops.select(*columns))
