"""Fingerprints of texts from spot signatures: the words that follow common words.

Common words such as articles are anchors, spread evenly over running text but rare in menus and lists. An
anchor with the next two content words is a signature; the set of a text's signatures is its fingerprint
(Theobald et al., *SpotSigs*, SIGIR 2008). Texts with a shared passage share its signatures, wherever it stands.
One in sixteen other words, chosen by hash, is an anchor as well, so that languages without listed anchors have
signatures too. A text too short for any has its whole sequence of words as the only one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm import ngram_join
from knotwork.llm.words import WordMemo, text_slices

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = frozenset("the a an is are was der die das ein ist le la les un une est el los una es".split())
WORD = re.compile(r"\w+")
CHAIN = 2
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_codes(words: list[str]) -> list[int]:
    """A hash for each word whose lowest bit tells whether it is an anchor."""
    codes = [xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words]
    return [c & ~1 | (w in ANCHORS or c >> 60 == 0) for w, c in zip(words, codes)]


def signatures(codes: np.ndarray) -> np.ndarray:
    """The sorted distinct signatures of a text, given the codes of its words."""
    if not len(codes):
        return np.empty(0, np.uint32)
    anchor = (codes & np.uint64(1)).astype(bool)
    content, spots = np.flatnonzero(~anchor), np.flatnonzero(anchor)
    after = np.searchsorted(content, spots)
    spots, after = (x[after + CHAIN <= len(content)] for x in (spots, after))
    value = codes[spots]
    for i in range(CHAIN):
        value = value * MIX + codes[content[after + i]]
    if not len(value):
        value = np.full(1, len(codes), np.uint64)
        for code in codes:
            value = value * MIX + code
    return np.unique(((value ^ value >> np.uint64(32)) * MIX >> np.uint64(32)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 if it can't reach ``at_least``. Two empty sets are alike.

    The sizes alone bound the similarity, and so does each range of values in which one set has more
    signatures than the other: most pairs end there, before any signature is compared.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if not small or small < at_least * large or a[-1] < b[0] or b[-1] < a[0]:
        return 0.0
    if at_least:
        most = np.minimum(*(np.bincount(x >> np.uint32(26), minlength=64) for x in (a, b))).sum()
        if most < at_least * (small + large - most):
            return 0.0
    common = len(a) + len(b) - len(np.union1d(a, b))
    share = common / (small + large - common)
    return share if share >= at_least else 0.0


def as_text(found: np.ndarray) -> str:
    """A signature set as text: eight hexadecimal digits for each signature, ascending."""
    return found.astype(">u4").tobytes().hex()


def near_duplicates(df: DataFrame, similar: tuple[int, int] = (80, 100), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints have a Jaccard similarity of ``similar`` or more.

    Returns ``doc, size, component`` as :func:`ngram_join.near_duplicate_groups` does, and finds the groups by the
    same signature trees.
    """
    def sets(texts: list[bytes | None]) -> list[np.ndarray]:
        words = [WORD.findall(t.decode().lower()) if t else [] for t in texts]
        # The join cuts the range of values into bins, so they must be spread over 64 bits.
        return [np.sort(signatures(np.array(word_codes(w), np.uint64)).astype(np.uint64) * MIX) for w in words]

    return ngram_join.similar_set_groups(df, sets, similar=similar, key=key, text=text)


def _with_next(df: DataFrame, key: str, text: str) -> DataFrame:
    """``part, copied, key, text``: rows in ranges of ``key``, each range followed by the first row of the next.

    Only boundaries between ranges and the first key of each one reach the driver.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text")).where("key IS NOT NULL")
    cuts = sorted(set(rows.approxQuantile("key", [i / parts for i in range(1, parts)], 0.25 / parts))) if parts > 1 else []

    @F.arrow_udf("int")
    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, keys.to_numpy(zero_copy_only=False).astype(float), "right"), pa.int32())

    firsts = sorted((r["first"], r["part"]) for r in
                    rows.groupBy(part_of("key").alias("part")).agg(F.min("key").alias("first")).collect())
    heads = spark.createDataFrame([(first, firsts[i - 1][1]) for i, (first, _) in enumerate(firsts)], "key long, part int")
    copies = rows.join(F.broadcast(heads), "key").select("part", F.lit(True).alias("copied"), "key", "text")
    return (rows.select(part_of("key").alias("part"), F.lit(False).alias("copied"), "key", "text").unionByName(copies)
            .repartitionByRange(parts, "part").sortWithinPartitions("part", "copied", "key", "text"))


def compare_with_edits(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, an edited form of it, and the next text, and tell how alike they are.

    The edited text has its last half replaced by the start of the next document in order of ``key``; after the
    last document comes the first. Returns ``key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Null texts count as empty, and empty texts have an empty fingerprint. Of
    rows with equal keys, the smaller text comes first. Rows without a key are left out.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, before = WordMemo(word_codes), None
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column(3)):
                where = batch.slice(start, len(texts))
                start += len(texts)
                rows = list(zip(where.column(0).to_pylist(), where.column(1).to_pylist(), where.column(2).to_pylist(),
                                [t or "" for t in texts]))
                rows = rows if before is None else [before, *rows]
                before = rows[-1]
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]]
                edited = [a[3][:len(a[3]) - len(a[3]) // 2] + b[3][:len(a[3]) // 2] for a, b in pairs]
                words = [WORD.findall(t.lower()) for t in [r[3] for r in rows] + edited]
                known = memo.covering(words)
                found = [signatures(np.fromiter(map(known.__getitem__, w), np.uint64, len(w))) for w in words]
                at = [i for i, (a, b) in enumerate(zip(rows, rows[1:])) if a[0] == b[0] and not a[1]]
                own, new = [found[i] for i in at], found[len(rows):]
                yield pa.RecordBatch.from_pydict({
                    "key": [a[2] for a, _ in pairs], "n_chars": [len(a[3]) for a, _ in pairs],
                    "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
                    "fingerprint": list(map(as_text, own)), "edited_fingerprint": list(map(as_text, new)),
                    "near_edited": list(map(likeness, own, new)),
                    "near_next": [likeness(found[i], found[i + 1]) for i in at]}, schema)

    schema = pa.schema([("key", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return _with_next(df, key, text).mapInArrow(
        compared, "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
