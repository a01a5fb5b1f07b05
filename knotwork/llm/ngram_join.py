"""Near-duplicate documents by the Jaccard similarity of their word n-grams, found without loss.

Every pair of documents whose n-gram sets are similar enough takes effect. The steps:

1. **Sets.** Each text becomes a sorted set of 64-bit n-gram hashes. Equal sets are one node.
2. **Blocks.** The hash range is cut into ``k`` bins, ``k`` chosen so that two similar sets must agree
   on at least one well-filled bin: their difference is bounded, and each differing hash spoils one bin.
   The content of a bin is a key. Unrelated texts share keys by chance, the more the larger the input. So nodes with a common key
   are linked only where bitmaps of their sets don't rule out that they, or sets close to them, are similar. The connected
   components of these links are blocks. A similar pair never lies in two blocks.
3. **Signature trees.** Inside a block, a binary tree holds for each node the OR of its sets' bitmaps and
   their range of sizes. A traversal of pairs of nodes drops a pair when the largest possible
   overlap is too small, or when all its sets are linked already. What is left is compared exactly.
4. **Components.** The links that were found join nodes into groups.

A block too large for one task is cut into slices. Their groups are joined through one member each; then
all sets outside a block's largest group meet all slices, since any link still missing has such an end.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.llm.words import SLICE_BYTES, text_slices
from knotwork.operators.components import component_pointers
from knotwork.operators.joins import write_measured

SetsOf = Callable[[list[bytes | None]], list[np.ndarray]]
MIX = np.uint64(0x9E3779B97F4A7C15)
CLASS_GROWTH = 1.3
TASK_HASHES = 4_000_000  # n-gram hashes of one slice, 32 MB
BITMAP_BYTES = 64 << 20  # of one signature tree
BROADCAST_IDS = 500_000  # rows of two 64-bit numbers


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def ngram_sets(texts: list[bytes | None], n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each UTF-8 text.

    Words are parted by ASCII white space, and A-Z equals a-z. A text of fewer than ``n`` words has one
    n-gram, the whole sequence; a text without words has none.
    """
    words = [t.lower().split() if t else [] for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for ws in words for w in ws), np.uint64, int(counts.sum()))
    last = max(len(hashes) - n + 1, 0)
    grams = np.full(last, n, np.uint64)
    for i in range(n):
        grams = grams * MIX + hashes[i:i + last]
    grams = _mixed(grams)
    out, start = [], 0
    for count in counts.tolist():
        if count >= n:
            out.append(np.unique(grams[start:start + count - n + 1]))
        elif count:
            value = np.full(1, count, np.uint64)
            for h in hashes[start:start + count]:
                value = value * MIX + h
            out.append(_mixed(value))
        else:
            out.append(np.empty(0, np.uint64))
        start += count
    return out


class Bins:
    """How sets of each size are binned so that similar sets share a key.

    Sizes fall into classes. A pair is looked for in the class of its smaller set, so a set has keys for its own
    class and for the lower ones that a similar smaller set may be in. Two sets of a pair differ in at
    most ``d`` hashes. With ``k`` bins, at least ``k - d`` agree. Empty bins give no key, nor do bins with
    one hash where sets are large enough, as a widespread phrase may stand alone there. So a set with
    ``k - d`` or more such bins is binned again by another hash, until fewer are left. Both sets of a pair
    then share a key no later than the first of them stops. Where sets are too small or too unlike for bins, the
    lowest hashes are the keys.
    """

    def __init__(self, numerator: int, denominator: int):
        self.num, self.den = numerator, denominator
        self.starts, self.tops, self.spare, self.bins, self.least = [1], [], [], [], []

    def _grow(self, size: int) -> None:
        while not self.bins or self.starts[-1] <= size:
            low = self.starts[-1]
            high = max(low, math.ceil(low * CLASS_GROWTH) - 1)
            differ = high * (self.den - self.num) // self.num
            k, least = self._number_of_bins(low, differ) if differ else (0, 1)
            self.starts.append(high + 1)
            self.tops.append(high * self.den // self.num)
            self.spare.append(k - differ - 1)
            self.bins.append(k)
            self.least.append(least)

    def _number_of_bins(self, size: int, differ: int) -> tuple[int, int]:
        """The fewest bins of which enough are mostly well filled, and what counts as that; 0 where no number of bins will do."""
        for least in (2, 1):
            for k in range(differ + 1, 30 * differ + 30):
                thin = k * ((1 - 1 / k) ** size + (least == 2) * size / k * (1 - 1 / k) ** (size - 1))
                if thin + 0.7 * math.sqrt(thin) <= k - differ - 1:
                    return k, least
        return 1, 0

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """The keys of one set."""
        size, out = len(grams), []
        self._grow(size)
        frame = int(np.searchsorted(self.starts, size, "right")) - 1
        while frame >= 0 and self.tops[frame] >= size:
            k, seed, ordered = self.bins[frame], 0, grams
            if k and not self.least[frame]:  # similar sets share one of their lowest hashes
                out.append(_mixed(grams[:size - -(-self.num * size // self.den) + 1] ^ np.uint64(frame * 64 + 63)))
                k = 0
            while k:
                edge = np.flatnonzero(np.diff((ordered >> np.uint64(32)) * np.uint64(k) >> np.uint64(32))) + 1
                edge = np.concatenate(([0], edge))
                filled = np.diff(np.append(edge, size)) >= self.least[frame]
                content = np.add.reduceat(_mixed(ordered ^ np.uint64(frame * 64 + seed)), edge)
                out.append(_mixed(content[filled] + np.uint64(frame * 64 + seed)))
                if k - filled.sum() <= self.spare[frame]:
                    break
                seed += 1
                ordered = np.sort(_mixed(grams + np.uint64(seed)))
            frame -= 1
        return np.concatenate(out) if out else np.empty(0, np.uint64)


@functools.lru_cache(maxsize=4)
def _bins(numerator: int, denominator: int) -> Bins:
    return Bins(numerator, denominator)


def _set_id(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def _parity(grams: np.ndarray) -> bytes:
    """A bitmap of one set: each bit tells whether an odd number of hashes fell on it.

    Two bitmaps differ in no more bits than their sets do in hashes. It has 1.25 to 2.5 bits for each hash, 64 at least.
    """
    width = 1 << max(6, (5 * len(grams) // 4).bit_length())
    odd = np.bincount((grams & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _folded(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of the smallest width among them."""
    words, rows = min(map(len, bitmaps)) // 8, []
    for bitmap in bitmaps:
        row = np.frombuffer(bitmap, np.uint64)
        rows.append(row if len(row) == words else np.bitwise_xor.reduce(row.reshape(-1, words)))
    return np.stack(rows)


def _spread(similar: tuple[int, int]) -> float:
    """The most hashes in which two similar sets differ, as a share of their sizes' sum."""
    return (similar[1] - similar[0]) / (similar[1] + similar[0])


def _linked_within(nodes: list[int | None], keys: list[np.ndarray], sizes: list[int], bitmaps: list[bytes | None],
                   similar: tuple[int, int]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Link sets of one run to the first set with the same key if they nearly equal it, and leave the key to that one.

    A key of many near copies thus reaches the shuffle a few times for each run, not once for each set. Returns the keys left and
    the linked nodes of every set.
    """
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    every = np.concatenate([np.empty(0, np.uint64), *keys])
    order = np.argsort(every, kind="stable")
    new = np.diff(every[order], prepend=every[order[:1]] ^ np.uint64(1)) != 0
    first = owner[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    pairs, pair_of = np.unique(owner[order] * len(keys) + first, return_inverse=True)
    ends, heads = np.divmod(pairs, len(keys))
    close = ends == heads
    for i in np.flatnonzero(~close):
        a, b = ends[i], heads[i]
        if len(bitmaps[a]) == len(bitmaps[b]):
            gap = max(abs(sizes[a] - sizes[b]), (int.from_bytes(bitmaps[a]) ^ int.from_bytes(bitmaps[b])).bit_count())
            close[i] = 2 * gap <= _spread(similar) * min(sizes[a], sizes[b])
    keep = np.zeros(len(every), bool)
    keep[order] = new | ~close[pair_of]
    linked = close & (ends != heads)
    ends, heads = ends[linked], heads[linked]
    ids = np.array([n or 0 for n in nodes], np.int64)
    return (np.split(every[keep], np.searchsorted(owner[keep], np.arange(1, len(keys)))),
            np.split(ids[heads], np.searchsorted(ends, np.arange(1, len(keys)))))


def _sets_of(df: DataFrame, sets_of: SetsOf, similar: tuple[int, int], key: str, text: str) -> DataFrame:
    """``doc, size, node, keys, linked, bitmap`` of every document; ``node`` is null for an empty set.

    Within a task, only the first of equal sets carries keys and a bitmap. ``linked`` are nearly equal nodes met in the same run.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, met, none = _bins(*similar), set(), np.empty(0, np.uint64)
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column(1).cast(pa.binary())):
                sets = sets_of(texts)
                nodes = [_set_id(s) if len(s) else None for s in sets]
                keys, bitmaps = [], []
                for node, grams in zip(nodes, sets):
                    known = node is None or node in met
                    keys.append(none if known else bins.keys(grams))
                    bitmaps.append(None if known else _parity(grams))
                    met.add(node)
                met = met if len(met) < 300_000 else set()
                keys, linked = _linked_within(nodes, keys, [len(s) for s in sets], bitmaps, similar)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array([k.view(np.int64) for k in keys], pa.list_(pa.int64())), pa.array(linked, pa.list_(pa.int64())),
                     pa.array(bitmaps, pa.binary())],
                    ["doc", "size", "node", "keys", "linked", "bitmap"])
                start += len(texts)

    return (df.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
            .mapInArrow(rows, "doc long, size long, node long, keys array<long>, linked array<long>, bitmap binary"))


class Groups:
    """Which members of a list belong together, merged pair by pair."""

    def __init__(self, labels: list[int]):
        first: dict[int, int] = {}
        self.parent = [first.setdefault(label, i) for i, label in enumerate(labels)]

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i


class SignatureTree:
    """Sets under a binary tree of bitmaps and sizes, and the links among them.

    ``low``, ``high``: range of sizes below a node. ``bits``: OR of the bitmaps. ``shared``: the most hashes of
    one set that fell on a bit already taken; the overlap of two sets is at most their common bits plus the
    smaller of these.
    """

    def __init__(self, sets: list[np.ndarray], labels: list[int], similar: tuple[int, int]):
        self.num, self.den = similar
        order = sorted(range(len(sets)), key=lambda i: sets[i][:4].tolist())  # similar sets often share their lowest hashes
        self.ids, self.sets = order, [sets[i] for i in order]
        self.groups = Groups([labels[i] for i in order])
        self.links: list[tuple[int, int]] = []
        # Long sets ask for wide bitmaps. Narrower ones only prune less, so all bitmaps together stay within BITMAP_BYTES.
        most = max(1024, 8 * BITMAP_BYTES // (2 * len(sets))) if sets else 1024
        self.width = 1 << min((4 * max(map(len, sets), default=0)).bit_length(), most.bit_length() - 1)
        self.nodes: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        self.whole: set[tuple[int, int]] = set()

    def _node(self, start: int, stop: int) -> tuple[int, int, int, int]:
        if (start, stop) not in self.nodes:
            if stop - start == 1:
                flags, grams = np.zeros(self.width, np.uint8), self.sets[start]
                flags[grams & np.uint64(self.width - 1)] = 1
                bits = int.from_bytes(np.packbits(flags).tobytes())
                node = (len(grams), len(grams), bits, len(grams) - bits.bit_count())
            else:
                middle = (start + stop) // 2
                a, b = self._node(start, middle), self._node(middle, stop)
                node = (min(a[0], b[0]), max(a[1], b[1]), a[2] | b[2], max(a[3], b[3]))
            self.nodes[start, stop] = node
        return self.nodes[start, stop]

    def _in_one_group(self, start: int, stop: int) -> bool:
        if stop - start == 1 or (start, stop) in self.whole:
            return True
        middle = (start + stop) // 2
        one = (self._in_one_group(start, middle) and self._in_one_group(middle, stop)
               and self.groups.root(start) == self.groups.root(middle))
        if one:
            self.whole.add((start, stop))
        return one

    def _compare(self, i: int, j: int) -> None:
        a, b = self.sets[i], self.sets[j]
        a, b = (a, b) if len(a) <= len(b) else (b, a)
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        overlap = int((b[at] == a).sum())
        if self.den * overlap >= self.num * (len(a) + len(b) - overlap):
            self.groups.parent[self.groups.root(j)] = self.groups.root(i)
            self.links.append((self.ids[i], self.ids[j]))

    def join(self) -> list[tuple[int, int]]:
        """Links between positions of the given sets, enough of them to connect each group."""
        todo = [((0, len(self.sets)),) * 2] if self.sets else []
        while todo:
            u, v = todo.pop()
            if u == v:
                if u[1] - u[0] > 1 and not self._in_one_group(*u):
                    middle = sum(u) // 2
                    a, b = (u[0], middle), (middle, u[1])
                    todo += [(a, b), (b, b), (a, a)]  # neighbours first: what they link needs no more comparing
                continue
            if self.groups.root(u[0]) == self.groups.root(v[0]) and self._in_one_group(*u) and self._in_one_group(*v):
                continue
            a, b = self._node(*u), self._node(*v)
            if self.den * a[1] < self.num * b[0] or self.den * b[1] < self.num * a[0]:
                continue
            most = (a[2] & b[2]).bit_count() + min(a[3], b[3])
            if (self.num + self.den) * most < self.num * (a[0] + b[0]):
                continue
            if u[1] - u[0] == v[1] - v[0] == 1:
                self._compare(u[0], v[0])
            elif u[1] - u[0] >= v[1] - v[0]:
                middle = sum(u) // 2
                todo += [((middle, u[1]), v), ((u[0], middle), v)]
            else:
                middle = sum(v) // 2
                todo += [(u, (middle, v[1])), (u, (v[0], middle))]
        return self.links


def _near(sizes: np.ndarray, bitmaps: np.ndarray, similar: tuple[int, int]) -> list[tuple[int, int]]:
    """Links between positions, just enough to connect all sets that are similar or stand for similar ones.

    Leaders are chosen until each set is close to one, and sets are connected to every leader within reach. Gaps between bitmaps add up
    at most (triangle inequality). So of two similar sets, both are within reach of the leader that the first is close to. A set may
    stand for others of its run, as in :func:`_linked_within`; the reach allows for that at both ends. Sets close to a leader have met
    all others by then and are left out. When the rest are connected, nothing is left to find: near copies need few leaders.
    """
    spread, most = _spread(similar), float(sizes.max())
    close = spread * float(sizes.min()) / 2
    reach = close + spread * most + 2 * spread * most * (1 + spread / 2)
    found, left, group = [], np.arange(len(sizes)), np.arange(len(sizes))
    while (group[left] != group[left[:1]]).any():
        leader = left[0]
        gaps = np.bitwise_count(bitmaps[left] ^ bitmaps[leader]).sum(axis=1, dtype=np.int64)  # differing bits
        near = left[gaps <= reach]
        joined, first = np.unique(group[near], return_index=True)
        found += [(int(leader), i) for i in near[first[joined != group[leader]]].tolist()]
        if len(joined) > 1:
            group[np.isin(group, joined)] = group[leader]
        left = left[gaps > close]
    return found


def _near_links(sets: DataFrame, similar: tuple[int, int]) -> DataFrame:
    """``src, dst``: nodes with a common key that may be similar, and the links within runs.

    Near copies have many keys in common, so each list of nodes is looked at once, whatever the number of its keys. Nodes come in
    ascending order: lists that overlap then link to the same few leaders.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nodes, sizes, bitmaps = None, [], [], []

        def links() -> list[tuple[int, int]]:
            found = _near(np.array(sizes), _folded(bitmaps), similar) if len(nodes) > 1 else []
            return [(nodes[i], nodes[j]) for i, j in found]

        for batch in batches:
            out = []
            for key, node, size, bitmap in zip(*(c.to_pylist() for c in batch.columns)):
                if key != part:
                    out += links()
                    part, nodes, sizes, bitmaps = key, [], [], []
                nodes.append(node)
                sizes.append(size)
                bitmaps.append(bitmap)
            yield _pairs(out)
        yield _pairs(links())

    by_key = (sets.select(F.explode("keys").alias("key"), "node")
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1"))
    lists = by_key.groupBy("key").agg(F.array_sort(F.collect_set("node")).alias("nodes")).where("size(nodes) > 1").select("nodes").distinct()
    bitmaps = sets.where("bitmap IS NOT NULL").select("node", "size", "bitmap").dropDuplicates(["node"])
    members = lists.select(F.xxhash64("nodes").alias("part"), F.explode("nodes").alias("node")).join(bitmaps, "node")
    return (members.select("part", "node", "size", "bitmap").repartition("part").sortWithinPartitions("part", "node")
            .mapInArrow(rows, "src long, dst long")
            .unionByName(sets.select(F.col("node").alias("src"), F.explode("linked").alias("dst"))))


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["src", "dst"])


def _links(members: DataFrame, similar: tuple[int, int]) -> DataFrame:
    """``src, dst`` between nodes of the same part; ``members``: ``part, node, label, grams``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sets, nodes, labels = None, [], [], []
        found: list[tuple[int, int]] = []

        def finish() -> None:
            found.extend((nodes[i], nodes[j]) for i, j in SignatureTree(sets, labels, similar).join())

        for batch in batches:
            for key, node, label, grams in zip(*(c.to_pylist() for c in batch.columns)):
                if key != part:
                    if len(sets) > 1:
                        finish()
                    part, sets, nodes, labels = key, [], [], []
                grams = np.frombuffer(grams, np.uint64)
                if _set_id(grams) == node:  # else another text under the same document id
                    sets.append(grams)
                    nodes.append(node)
                    labels.append(label)
        if len(sets) > 1:
            finish()
        yield _pairs(found)

    return (members.select("part", "node", "label", "grams").repartition("part").sortWithinPartitions("part")
            .mapInArrow(rows, "src long, dst long"))


def _with_grams(df: DataFrame, wanted: DataFrame, count: int, sets_of: SetsOf, key: str, text: str) -> DataFrame:
    """The n-gram hashes of one document for each row of ``wanted`` (``doc, node, block, slice``)."""
    @F.arrow_udf("binary")
    def grams(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([s.tobytes() for texts in text_slices(column.cast(pa.binary()), SLICE_BYTES)
                            for s in sets_of(texts)], pa.binary())

    texts = df.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    few = F.broadcast(wanted) if count <= BROADCAST_IDS else wanted
    return texts.join(few, "doc").select("node", "block", "slice", grams("text").alias("grams"))


def _oversized(members: DataFrame, links: DataFrame, similar: tuple[int, int], task_hashes: int) -> DataFrame:
    """Links between slices of the same block; ``members`` are the nodes of all cut blocks.

    The sets outside a block's largest group go to all its slices. Where they would be too many for a task, they are parted, and
    a slice is copied once for each part.
    """
    def labelled(edges: DataFrame) -> DataFrame:
        labels = component_pointers(edges).select(F.col("node_id").alias("node"), F.col("component_id").alias("label"))
        return members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))

    heads = labelled(links).where("node = label")
    met = _links(heads.withColumn("part", F.xxhash64("block", F.expr("slice div 64"))), similar)
    links = write_measured(links.unionByName(met), "links")[0]
    now = write_measured(labelled(links), "labelled")[0]
    sizes = now.groupBy("block", "label").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("block").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    rest = now.join(main, "block").where(F.col("label") != F.col("main")).drop("main")
    parts = rest.groupBy("block").agg(F.ceil(F.sum(F.octet_length("grams")) / (8 * task_hashes)).alias("parts"))
    rest = rest.join(parts, "block").withColumn("loose", F.expr("pmod(xxhash64(node), parts)"))
    slices = now.select("block", F.col("slice").alias("other")).distinct()
    there = (now.join(rest.select("block", "loose").distinct(), "block")
             .withColumn("part", F.xxhash64("block", "slice", "loose")))
    moved = (rest.join(slices, "block").where("slice != other")
             .withColumn("part", F.xxhash64("block", "other", "loose")))
    return _links(there.select("part", "node", "label", "grams")
                  .unionByName(moved.select("part", "node", "label", "grams")), similar).unionByName(links)


def near_duplicate_groups(df: DataFrame, *, n: int = 5, similar: tuple[int, int] = (80, 100), key: str = "doc_id",
                          text: str = "text", task_hashes: int = TASK_HASHES) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``similar`` or more.

    ``similar`` is a fraction as two integers, compared exactly. Returns ``doc, size, component``
    for every row of ``df``: the number of its distinct n-grams, and the smallest ``key`` that a chain of links
    leads to. Texts that are null or have no word have size 0 and stand alone. Rows with a null key
    get a null component unless a text like theirs has a key. Other columns don't matter.
    """
    return similar_set_groups(df, functools.partial(ngram_sets, n=n), similar=similar, key=key, text=text,
                              task_hashes=task_hashes)


def similar_set_groups(df: DataFrame, sets_of: SetsOf, *, similar: tuple[int, int], key: str, text: str,
                       task_hashes: int = TASK_HASHES) -> DataFrame:
    """The groups of :func:`near_duplicate_groups` for any sets of evenly spread 64-bit hashes.

    ``sets_of`` gives the sorted distinct hashes of each UTF-8 text.
    """
    sets, _ = write_measured(_sets_of(df, sets_of, similar, key, text), "ngram-sets")
    pointers = component_pointers(_near_links(sets, similar))
    blocks = (pointers.select(F.col("node_id").alias("node"), F.col("component_id").alias("block"))
              .unionByName(pointers.select(F.col("component_id").alias("node"), F.col("component_id").alias("block")).distinct()))
    held = (sets.where("doc IS NOT NULL AND size > 0").select("node", "doc", "size").join(blocks, "node")
            .groupBy("node").agg(F.min("doc").alias("doc"), F.first("size").alias("size"), F.first("block").alias("block")))
    held, _ = write_measured(held, "blocks")
    total = held.groupBy("block").agg(F.ceil(F.sum("size") / task_hashes).alias("slices"))
    held, count = write_measured(
        held.join(total, "block").select("doc", "node", "block", "slices", F.expr("pmod(xxhash64(node), slices)").alias("slice")),
        "slices")
    members = _with_grams(df, held.select("doc", "node", "block", "slice"), count, sets_of, key, text)
    links, _ = write_measured(_links(members.select(
        F.xxhash64("block", "slice").alias("part"), "node", F.col("node").alias("label"), "grams"), similar), "links")
    cut, many = write_measured(held.where("slices > 1").select("doc", "node", "block", "slice"), "cut")
    if many:
        links = _oversized(write_measured(_with_grams(df, cut, many, sets_of, key, text), "grams")[0], links, similar, task_hashes)
    joined = component_pointers(links).withColumnRenamed("node_id", "node")
    nodes = (sets.where("size > 0").groupBy("node").agg(F.min("doc").alias("first")).join(joined, "node", "left")
             .withColumn("group", F.coalesce("component_id", "node")))
    smallest = nodes.groupBy("group").agg(F.min("first").alias("component"))
    known = nodes.select("node", "group").join(smallest, "group").select("node", "component")
    return (sets.select("doc", "size", "node").join(known, "node", "left")
            .select("doc", "size", F.expr("if(size = 0, doc, component)").alias("component")))
