"""Token ids on disk, bit-packed: each id takes just the bits that the vocabulary needs.

A token table is one long sequence of ids, documents in ascending order of their id column. It is stored as Parquet
rows called blocks, so any file system that Spark reaches can hold it, writes are atomic, and
row-group statistics lead a reader to the blocks it wants. A block holds whole documents:

* ``shard``, ``first``: the sorted partition it belongs to, and the ids before it in that partition;
* ``n_ids``, ``bits``, ``packed``: how many ids, bits for each, and the packed ids;
* ``keys``, ``lengths``: the documents in the block, and how many ids each one has.

64 ids fill exactly ``bits`` 64-bit words, so numpy packs and unpacks a whole block in 64 steps, and
id ``i`` is found at bit ``i * bits`` without unpacking what is before it.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.words import arrow_slices

BLOCK_IDS = 1 << 18
ENDS = ["", ",", "."]  # what may follow a word and is looked up apart from it
BLOCKS = ("shard int, first long, n_ids long, bits int, packed binary, keys array<long>, lengths array<long>")


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack unsigned ids, each into ``bits`` bits (at most 32), lowest bit first."""
    groups = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(groups), bits), np.uint64)
    for j in range(64):
        word, shift = divmod(j * bits, 64)
        words[:, word] |= groups[:, j] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, j] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()[:-(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, count: int, start: int = 0) -> np.ndarray:
    """``count`` ids from position ``start`` of a packed block, without reading the rest."""
    skip = start // 64
    width = -(-(start + count) // 64) - skip
    part = packed[skip * bits * 8:(skip + width) * bits * 8]
    words = np.frombuffer(part.ljust(width * bits * 8, b"\0"), "<u8").reshape(width, bits)
    ids, mask = np.empty((width, 64), np.uint32), np.uint64((1 << bits) - 1)
    for j in range(64):
        word, shift = divmod(j * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        ids[:, j] = value & mask
    return ids.reshape(-1)[start - skip * 64:][:count]


class IdTable:
    """Token ids of the words of texts, looked up and put together in bulk.

    ``tokenizer`` is the content of a tokenizer file that drops white space, as :func:`words.chunks` asks for. A word is encoded when it is
    met for the first time. With more than ``max_words``, the table starts anew, so its memory is bounded.
    """

    def __init__(self, tokenizer: str, max_words: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.model, self.max_words = Tokenizer.from_str(tokenizer), max_words
        self.model.no_truncation()
        self.model.no_padding()
        spec = json.loads(tokenizer)
        self.lowers = "Lowercase" in json.dumps(spec["normalizer"])
        self.ends_word = np.zeros(self.model.get_vocab_size(), bool)
        if suffix := spec["model"].get("end_of_word_suffix"):
            self.ends_word[[i for token, i in self.model.get_vocab().items() if token.endswith(suffix)]] = True
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.stops = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self._learn(ENDS)

    def _learn(self, words: list[str]) -> None:
        """Add new words. Those made of letters are encoded in runs, as each call costs time, and cut where a word ends."""
        runs = [[w for w in words if w.isalpha()]]
        runs = [runs[0][i:i + 200] for i in range(0, len(runs[0]), 200)]
        found, order, rest = [], [], [w for w in words if not w.isalpha()]
        for run, e in zip(runs, self.model.encode_batch_fast([" ".join(r) for r in runs], add_special_tokens=False)):
            ids = np.array(e.ids, np.uint32)
            stops = np.flatnonzero(self.ends_word[ids]) + 1
            if len(stops) == len(run):
                found.append((ids, np.diff(stops, prepend=0)))
                order += run
            else:  # a word of this run has other marks once it is normalized, or tokens don't mark ends
                rest += run
        alone = [e.ids for e in self.model.encode_batch_fast(rest, add_special_tokens=False)]
        found.append((np.array([i for ids in alone for i in ids], np.uint32), np.array([len(ids) for ids in alone], np.int64)))
        self.rows.update(zip(order + rest, range(len(self.rows), len(self.rows) + len(words))))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum(np.concatenate([sizes for _, sizes in found]))])

    def _halves(self, parts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Words and the numbers of their ends in ``ENDS``.

        ``Word,`` has the ids of ``word`` and of the comma, so each word is encoded once, whatever its case and what follows.
        """
        special = pc.match_substring(parts, "<")  # special tokens are written with it, and case matters in them
        lower = pc.if_else(special, parts, pc.ascii_lower(parts)) if self.lowers else parts
        ended = pc.match_substring_regex(lower, "[A-Za-z][,.]$")
        return (pc.if_else(ended, pc.utf8_slice_codeunits(lower, 0, -1), lower),
                pc.index_in(pc.if_else(ended, pc.utf8_slice_codeunits(lower, -1), ""), pa.array(ENDS)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; null has none."""
        parts = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = parts.values.dictionary_encode()
        words, ends = self._halves(coded.dictionary)
        words = words.to_pylist()
        missing = list({w for w in words if w not in self.rows})
        if len(self.rows) + len(missing) > self.max_words:
            self._clear()
            missing = list(set(words) - self.rows.keys())
        if missing:
            self._learn(missing)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        row = np.stack([rows, ends.to_numpy(zero_copy_only=False)], axis=1)[coded.indices.to_numpy()].reshape(-1)
        starts = self.stops[row]
        sizes = self.stops[row + 1] - starts
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(starts - before[:-1], sizes)]
        return ids, np.diff(before[2 * parts.offsets.to_numpy()])


@functools.lru_cache(maxsize=1)
def _id_table(tokenizer: str) -> IdTable:
    return IdTable(tokenizer)  # kept by the Python worker for its next tasks


def write_token_files(df: DataFrame, path: str, tokenizer: str, *, end_id: int | None = None,
                      key: str = "doc_id", text: str = "text") -> None:
    """Tokenize whole texts with the tokenizers library and write them as a token table at ``path``.

    ``tokenizer`` is the content of a tokenizer file whose pre-tokenizer drops white space.
    ``end_id`` is appended to each document. Null and empty texts have no other ids. Rows with equal keys are
    all written, side by side; a null key comes first. Other columns are not stored.
    An empty input gives a table without blocks.
    """
    from tokenizers import Tokenizer

    bits = bits_for(max(Tokenizer.from_str(tokenizer).get_vocab_size(), (end_id or 0) + 1))
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard, first = _id_table(shared.value), TaskContext.get().partitionId(), 0
        keys, lengths, ids = [], [], []

        def block() -> pa.RecordBatch:
            whole = np.concatenate(ids)
            row = {"shard": shard, "first": first, "n_ids": len(whole), "bits": bits, "packed": pack(whole, bits),
                   "keys": np.concatenate(keys), "lengths": np.concatenate(lengths)}
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

        for batch in batches:
            done = 0
            for texts in arrow_slices(batch.column(1)):
                found, counts = table.encode(texts)
                if end_id is not None:
                    found, counts = np.insert(found, np.cumsum(counts), end_id), counts + 1
                keys.append(np.array(batch.column(0).slice(done, len(texts)).to_pylist(), object))
                ids.append(found)
                lengths.append(counts)
                done += len(texts)
                if sum(map(len, ids)) >= BLOCK_IDS:
                    yield block()
                    first += sum(map(len, ids))
                    keys, lengths, ids = [], [], []
        if keys:
            yield block()

    schema = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                        ("packed", pa.binary()), ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])
    ordered = (df.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def _with_starts(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``: ids of the whole table before each one.

    The driver adds up one number for each shard, of which there are as many as partitions written.
    """
    table = spark.read.schema(BLOCKS).parquet(path)
    start, starts = 0, []
    for row in sorted(table.groupBy("shard").agg(F.sum("n_ids").alias("n")).collect()):
        starts.append((row["shard"], start))
        start += row["n"]
    shards = spark.createDataFrame(starts, "shard int, before long")
    return table.join(F.broadcast(shards), "shard").withColumn("start", F.col("before") + F.col("first"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a token table back: ``key, start, ids`` for each document.

    ``start`` counts the ids of all documents before it; ``ids`` is binary, four little-endian bytes for
    each id.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, bits, n, packed, keys, lengths = (batch.column(i)[row].as_py() for i in range(6))
                data = unpack(packed, bits, n).astype("<u4").tobytes()
                stops = np.cumsum([0, *lengths])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(start + stops[:-1], pa.int64()),
                     pa.array([data[4 * i:4 * j] for i, j in zip(stops, stops[1:])], pa.binary())], ["key", "start", "ids"])

    return (_with_starts(spark, path).select("start", "bits", "n_ids", "packed", "keys", "lengths")
            .mapInArrow(documents, "key long, start long, ids binary"))


def read_span(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of the whole table; fewer at its end.

    Only the blocks that hold them are read, and of these only the asked-for part is unpacked.
    """
    wanted = (_with_starts(spark, path)
              .where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start)).orderBy("start"))
    parts = [np.empty(0, np.uint32)]
    for row in wanted.toLocalIterator():
        low, high = max(start - row["start"], 0), min(start + count - row["start"], row["n_ids"])
        parts.append(unpack(bytes(row["packed"]), row["bits"], high - low, low))
    return np.concatenate(parts)
