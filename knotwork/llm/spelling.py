"""Spelling variants: words that one letter more, less or other turns into a much more frequent word.

Near words are found through an index of *variable-length grams*, not by comparing all words:

1. **Gram dictionary.** Grams are counted for each word length and place. Frequent ones are kept with their counts; there are at
   most ``MAX_FREQUENT``, whatever the number of words.
2. **Decomposition.** At each place, a word's gram is the shortest one that is not frequent, up to half of the word. It depends on its own
   letters alone, so words that agree there have the same gram.
3. **List merging.** One changed letter affects at most one of two grams that don't overlap. So the lists of two such grams
   hold all near words. Each word reads the two shortest lists for words of its own length, and two for words that are one shorter.
4. **Verification** by edit distance.

A word's *form* is its most frequent near word, if that is frequent enough. Following forms leads to the word's *root*.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.words import text_slices
from knotwork.operators.joins import write_measured

# Latin-1 letters (and the two signs among them) stay, A-Z becomes a-z, all else parts words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
TASK_WORDS = 300_000
MAX_GRAM = 8
PLACES = 2 * MAX_GRAM  # grams start at the first places only, which always leaves two that don't overlap
FREQUENT = 50
MAX_FREQUENT = 500_000


def latin_words(text: str) -> list[bytes]:
    """The runs of Latin letters up to U+00FF in a text, A-Z lower-cased, each letter one byte (Latin-1)."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts: ``word, n``. Null texts have no words; other columns are ignored.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF), A-Z lower-cased.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def emptied() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            batch = pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for texts in text_slices(batch.column(0)):
                for some in texts:
                    counts.update(latin_words(some or ""))
                if len(counts) > TASK_WORDS:
                    yield emptied()
        yield emptied()

    return (df.select(F.col(f"`{text}`").alias("text")).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _longest(length: int) -> int:
    """The longest gram of words of this length, which are framed by two signs."""
    return min((length + 2) // 2, MAX_GRAM)


def _frequent_grams(words: DataFrame, count: int) -> tuple[dict[str, int], int]:
    """The frequent grams by word length and place with their counts, and the count that makes a gram frequent."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def emptied() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["gram", "n"])
            found.clear()
            return batch

        for batch in batches:
            for word in batch.column(0).to_pylist():
                framed, longest = f"^{word}$", _longest(len(word))
                for place in range(min(PLACES, len(framed))):
                    at = f"{len(word)} {place} "
                    found.update({at + framed[place:stop] for stop in range(place + 1, min(place + longest, len(framed)) + 1)})
                if len(found) > TASK_WORDS:
                    yield emptied()
        yield emptied()

    least = max(FREQUENT, math.ceil(count * PLACES * MAX_GRAM / MAX_FREQUENT))
    counted = words.select("word").mapInArrow(grams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r["gram"]: r["n"] for r in counted.where(F.col("n") >= least).toLocalIterator()}, least


class GramLists:
    """Which lists of the gram index a word stands in, and which it has to read."""

    def __init__(self, frequent: dict[str, int], least: int):
        self.frequent, self.least = frequent, least

    def gram(self, length: int, place: int, framed: str, start: int) -> tuple[str, int, int]:
        """The gram that a word of ``length`` has at ``place`` if ``framed`` goes on there from ``start``: list, end, size of the list."""
        at, stop = f"{length} {place} ", start + 1
        last = min(start + _longest(length), len(framed))
        while (n := self.frequent.get(at + framed[start:stop], 0)) and stop < last:
            stop += 1
        return at + framed[start:stop], stop, n or self.least // 2

    def two(self, length: int, framed: str, shift: int) -> list[str]:
        """The two shortest lists of grams that don't overlap; the second one's place is moved by ``shift``."""
        ends: list[tuple[int, int, str]] = []
        best, choice = math.inf, []
        for start in range(min(PLACES, len(framed))):
            before = min((x for x in ends if x[1] <= start), default=None)
            if before:
                key, _, n = self.gram(length, start + shift, framed, start)
                if before[0] + n < best:
                    best, choice = before[0] + n, [before[2], key]
            key, stop, n = self.gram(length, start, framed, start)
            ends.append((n, stop, key))
        return choice

    def of(self, word: str) -> tuple[list[str], list[str]]:
        """The lists that hold the word, and those that hold all near words that are as long or one shorter."""
        framed, length = f"^{word}$", len(word)
        own = [self.gram(length, place, framed, place)[0] for place in range(min(PLACES, len(framed)))]
        return own, self.two(length, framed, 0) + self.two(length - 1, framed, -1)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter: ``word, n, near, near_n``, both ways.

    ``words`` has ``word, n``, each word once and at least four letters long.
    """
    words, count = write_measured(words.select("word", "n"), "words")
    lists = words.sparkSession.sparkContext.broadcast(_frequent_grams(words, count))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = GramLists(*lists.value)
        for batch in batches:
            keys, reads, rows = [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                for read, names in enumerate(index.of(word)):
                    keys += [xxhash.xxh3_64_intdigest(x) - (1 << 63) for x in names]
                    reads += [bool(read)] * len(names)
                    rows += [row] * len(names)
            at = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(reads, pa.bool_()), batch.column(0).take(at),
                                              batch.column(1).take(at)], ["list", "reads", "word", "n"])

    listed, _ = write_measured(words.mapInArrow(postings, "list long, reads boolean, word string, n long"), "grams")
    held = listed.where("NOT reads").select("list", F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = (listed.where("reads").drop("reads").join(held, "list").where(F.levenshtein("word", "near", 1) == 1)
             .select("word", "n", "near", "near_n"))
    # Words of one length find each other; a shorter one is found by the longer alone.
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    there = F.struct("word", "n", "near", "near_n")
    both = F.when(F.char_length("word") > F.char_length("near"), F.array(there, back)).otherwise(F.array(there))
    return found.select(F.inline(both)).repartition("word").dropDuplicates(["word", "near"])


def spelling_variants(counts: DataFrame, *, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group spelling variants among counted words: ``word, form, root, n, n_near, form_n``.

    ``counts`` has ``word, n``, each word once. Words that are shorter than ``min_length`` (at least 4) or rarer than
    ``min_count`` are left out, null words too. ``form`` is the near word with the largest ``n`` (of equals the smallest), if that is
    at least ``ratio`` times the word's own; ``root`` is where forms lead to, the word itself if it has none.
    """
    if min_length < 4 or ratio < 2:
        raise ValueError("min_length must be at least 4, and ratio at least 2")
    words, _ = write_measured(counts.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"),
                              "frequent-words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    known, _ = write_measured(
        words.join(best, "word", "left").withColumn("form_n", F.when(-F.col("best.n") >= ratio * F.col("n"), -F.col("best.n")))
        .select("word", F.when(F.col("form_n").isNotNull(), F.col("best.form")).alias("form"), "n",
                F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"), "forms")
    # Each form is `ratio` times as frequent, so chains are short; every round follows them twice as far.
    steps, moved = write_measured(known.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while moved:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps, moved = write_measured(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots", "moved")
        steps = steps.select("word", "root")
    return known.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
