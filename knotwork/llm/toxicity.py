"""Toxicity of texts: a linear classifier on character n-grams, scaled by naive Bayes.

A feature is an n-gram of characters inside a word, word borders included, so unseen forms of
known insults count too. Each feature is scaled by its naive Bayes log-count ratio, the logarithm of how much more often it
occurs in toxic than in other texts (Wang and Manning, *Baselines and Bigrams*, 2012).
Logistic regression on the scaled features then learns how they act together.

The score of a text is a sum over its distinct words. Tasks therefore score each distinct word once, and
long texts cost no more than a lookup for each word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm.words import WordMemo, text_slices

BUCKET_BITS = 20
LENGTHS = range(3, 8)
LONGEST_WORD = 64  # longer runs of word characters are scored in pieces
WORD = re.compile(rf"\w{{1,{LONGEST_WORD}}}")


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case."""
    return set(WORD.findall(text.lower())) if text else set()


def ngram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words, and the word that each one is from."""
    lengths = np.fromiter(map(len, words), np.int32, len(words)) + 2
    codes = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    left = np.repeat(np.cumsum(lengths, dtype=np.int32), lengths) - np.arange(len(codes), dtype=np.int32)  # characters to the end of the word
    value, buckets, owners = codes, [], []
    for n in range(2, max(LENGTHS) + 1):
        value = value[:-1] * np.uint64(0x100000001B3) + codes[n - 1:]
        if n in LENGTHS:
            inside = left[:len(value)] >= n
            mixed = (value[inside] ^ np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
            owners.append(owner[:len(value)][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def fold_of(key: str, folds: int) -> Column:
    """A fixed fold of each row: the CRC-32 of its key, written as text, modulo ``folds``."""
    return F.crc32(F.col(f"`{key}`").cast("string").cast("binary")) % folds


@dataclass
class ToxicityModel:
    """``weights`` of hashed n-grams, and the ``bias`` that a text without words scores."""

    weights: np.ndarray
    bias: float

    def score_words(self, words: list[str]) -> list[float]:
        if not words:
            return []
        buckets, owners = ngram_buckets(words)
        return np.bincount(owners, self.weights[buckets], len(words)).tolist()


def fit(texts: list[str | None], toxic: np.ndarray, steps: int = 60, smoothing: float = 100,
        decay: float = 1e-6) -> ToxicityModel:
    """Learn from texts and their labels (1: toxic). Without both labels, every text scores the share of toxic ones."""
    size, toxic = 1 << BUCKET_BITS, np.asarray(toxic, float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    number: dict[str, int] = {}
    found = [np.array([number.setdefault(w, len(number)) for w in sorted(words_of(t))], np.int32) for t in texts]
    if not number or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(size, np.float32), bias)
    doc, word = np.repeat(np.arange(len(texts), dtype=np.int32), list(map(len, found))), np.concatenate(found)
    buckets, owners = ngram_buckets(list(number))

    def spread(per_word: np.ndarray) -> np.ndarray:
        return np.bincount(buckets, per_word[owners], size)

    n_words = len(number)
    # Smoothing pulls the ratio of rare n-grams to 0: they say little about other texts.
    rates = [(spread(np.bincount(word, side[doc], n_words)) + smoothing * side.mean()) / side.sum()
             for side in (toxic, 1 - toxic)]
    ratio = np.log(rates[0] / rates[1])
    ratio[np.abs(ratio) < 0.5] = 0
    used = np.flatnonzero(ratio[buckets] != 0)
    buckets, owners = buckets[used], owners[used]
    scale = ratio[buckets]

    learned, moment, speed = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    learned[-1] = bias
    for step in range(1, steps + 1):
        per_word = np.bincount(owners, learned[buckets] * scale, n_words)
        margin = np.bincount(doc, per_word[word], len(texts)) + learned[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / len(texts)
        slope = np.append(spread(np.bincount(word, error[doc], n_words)) * ratio, error.sum()) + decay * learned
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        learned -= 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel((learned[:-1] * ratio).astype(np.float32), float(learned[-1]))


def train(documents: DataFrame, labels: DataFrame, *, limit: int = 4_000, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> ToxicityModel:
    """Learn from at most ``limit`` labelled documents, taken in the order of a hash of their key.

    The session's driver receives these documents' texts and no others. Rows of ``labels`` without a label or a document are ignored.
    """
    wanted = labels.select(F.col(key).alias("_key"), F.col(label).alias("_toxic")).dropna()
    few = wanted.orderBy(F.xxhash64("_key"), "_key").limit(limit)
    rows = (documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(few), "_key")
            .select("_key", "_text", "_toxic").toPandas().sort_values(["_key", "_text"]))
    return fit([t or None for t in rows["_text"]], rows["_toxic"].to_numpy())


def score(df: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic; null and empty texts get that of a text without words.

    A column already named ``output`` is replaced; all others are kept.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo, bias = WordMemo(shared.value.score_words), shared.value.bias
        for texts in (some for column in columns for some in text_slices(column)):
            words = [words_of(t) for t in texts]
            known = memo.covering(words)
            margins = np.array([math.fsum(map(known.__getitem__, w)) + bias for w in words])  # exact in any order
            yield pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))), pa.float64())

    return df.withColumn(output, probability(F.col(f"`{text}`")))
