"""BPE encoding by speculation: guess a segmentation, verify it in bulk, repair the rest.

Byte-pair encoding merges the best-ranked neighbours of a word again and again. Two facts make a
cheaper way exact. Greedy longest matching often finds the same tokens. And a segmentation is
the one that merging gives exactly if each pair of adjacent tokens is *compatible*: encoding the
two tokens' joined text gives these two tokens back. The second fact turns verification into a few
numpy steps over all distinct adjacent pairs of a batch. Only words with an incompatible
pair are merged step by step, each step for many words at once.

Token ids travel as binary columns of little-endian unsigned 32-bit integers: Spark hashes,
measures and stores these without conversion.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.words import WordMemo, chunks, text_slices

NEVER = 1 << 40
LONG_WORD = 32  # codes; longer words are merged one by one
MERGED_WORDS = 8192  # at once
ENCODED_BYTES = 2 << 20  # of text at once
FINAL = 256  # added to the code of a word's last byte, which carries the end-of-word mark


def _byte_characters() -> dict[str, str]:
    """Byte-level vocabularies write each byte as a visible character: back to that byte's code."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): chr(b) for b in visible} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


class WordBpe:
    """An encoder for tokenizer files with a lower-casing, byte-level BPE model with word ends.

    A word becomes a string of byte codes whose last code is raised by ``FINAL``. A token
    that ends a word then can't match anywhere else, and words can be joined without separators.
    """

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.keeps_letters = "|[\\p{L}]+|" in self.pattern.pattern  # a run of letters is one pre-token
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")

        code, size = _byte_characters(), max(model["vocab"].values()) + 1
        self.matcher = ahocorasick.Automaton()
        self.symbol = np.zeros(2 * FINAL, np.int64)
        self.length, self.ends_word = np.zeros(size, np.int64), np.zeros(size, bool)
        for token, i in model["vocab"].items():
            ends = token.endswith(suffix) and token != suffix
            coded = "".join(code[c] for c in (token.removesuffix(suffix) if ends else token))
            coded = coded[:-1] + chr(ord(coded[-1]) + FINAL) if ends else coded
            self.matcher.add_word(coded, i)
            self.length[i], self.ends_word[i] = len(coded), ends
            if len(coded) == 1:
                self.symbol[ord(coded)] = i
        self.matcher.make_automaton()

        ids = model["vocab"]
        left, right = (np.array([ids[m[k]] for m in model["merges"]], np.int64) for k in (0, 1))
        made = np.array([ids[a + b] for a, b in model["merges"]], np.int64)
        ranks = np.arange(len(made))
        self.left_of, self.right_of, self.made = left, right, made  # by rank
        order = np.argsort(left * size + right)
        self.pair_keys, self.pair_ranks = (left * size + right)[order], ranks[order]
        self.left, self.right, self.rank = np.arange(size), np.arange(size), np.full(size, -1, np.int64)
        self.left[made], self.right[made], self.rank[made] = left, right, ranks
        self.sound = self._sound_tokens(made)

    def _sound_tokens(self, made: np.ndarray) -> np.ndarray:
        """Tokens that encoding their own text gives back; guesses with others count as failed."""
        sound = np.bincount(made, minlength=len(self.rank)) <= 1
        inner = self.compatible(self.left[made], self.right[made], self.rank[made])
        late = np.maximum(self.rank[self.left[made]], self.rank[self.right[made]]) >= self.rank[made]
        sound[made[~inner | late]] = False
        for t in made.tolist():  # parts come before what is made of them
            sound[t] &= sound[self.left[t]] and sound[self.right[t]]
        return sound

    def _rank_of_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * len(self.rank) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses the border between the tokens ``a[i]`` and ``b[i]``.

        Goes back in time from the finished tokens: undo the latest merge on either side of the border, and look
        whether the two parts that then touch it would have merged before they were used up.
        ``until`` ends the time at a rank, for the two parts of one token.
        """
        fine = np.ones(len(a), bool)
        gone_a = np.full(len(a), NEVER - 1) if until is None else until.copy()
        gone_b = gone_a - (until is not None)
        a, b, at = a.copy(), b.copy(), np.arange(len(a))
        while len(at):
            crossing = self._rank_of_pairs(a, b)
            # Of equal merges the leftmost comes first.
            clash = (crossing < gone_a) & (crossing <= gone_b)
            fine[at[clash]] = False
            go = ~clash & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            a, b, gone_a, gone_b, at = a[go], b[go], gone_a[go], gone_b[go], at[go]
            undo_a = self.rank[a] > self.rank[b]
            gone_a = np.where(undo_a, self.rank[a], gone_a)
            gone_b = np.where(undo_a, gone_b, self.rank[b])
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return fine

    def _merge_long(self, codes: np.ndarray) -> bytes:
        """Exact encoding of one word of any length: best-ranked pair first, leftmost among equals."""
        found = self.symbol[codes]
        ids, ranks = found.tolist(), self._rank_of_pairs(found[:-1], found[1:]).tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r < NEVER]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.made[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (r := self.rank_of.get((ids[k], ids[after[k]]))) is not None:
                    heapq.heappush(heap, (r, k, ids[k], ids[after[k]]))
        return np.array([t for t in ids if t >= 0], "<u4").tobytes()

    @functools.cached_property
    def rank_of(self) -> dict[tuple[int, int], int]:
        """The rank of each pair that merges; only long words need it."""
        return {(a, b): r for r, (a, b) in enumerate(zip(self.left_of.tolist(), self.right_of.tolist()))}

    def _merge_short(self, codes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """What :meth:`_merge_long` gives for each of many short words, whose codes follow one another.

        Every step merges one pair in each word. A row holds a word, and its last column stands for no neighbour.
        """
        none, places = int(sizes.max()), np.arange(sizes.max() + 1)
        filled = places < sizes[:, None]
        ids = np.full(filled.shape, -1)
        ids[filled] = self.symbol[codes]
        after = np.where(places + 1 < sizes[:, None], places + 1, none)
        before = np.tile(np.where(places > 0, places - 1, none), (len(sizes), 1))
        ranks = np.full(filled.shape, NEVER)
        paired = after < none
        paired[:, none] = False
        ranks[paired] = self._rank_of_pairs(ids[paired], ids[:, 1:][paired[:, :-1]])
        row = np.arange(len(sizes))
        while len(row):
            i = ranks[row].argmin(axis=1)  # the leftmost of equals
            rank = ranks[row, i]
            row, i, rank = row[rank < NEVER], i[rank < NEVER], rank[rank < NEVER]
            j = after[row, i]
            k, h = after[row, j], before[row, i]
            ids[row, i], ids[row, j], ranks[row, j] = self.made[rank], -1, NEVER
            after[row, i], before[row, k] = k, i
            for a, b in ((i, k), (h, i)):
                ranks[row, a] = np.where((a < none) & (b < none), self._rank_of_pairs(ids[row, a], ids[row, b]), NEVER)
        data, stops = ids[ids >= 0].astype("<u4").tobytes(), (4 * np.cumsum((ids >= 0).sum(axis=1))).tolist()
        return [data[a:b] for a, b in zip([0, *stops], stops)]

    def merge(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Exact encoding of the words that lie at ``starts`` in ``codes``."""
        out = [b""] * len(sizes)
        order = np.argsort(sizes, kind="stable")  # words of like sizes share a table
        short = order[:np.searchsorted(sizes[order], LONG_WORD, "right")]
        for some in (short[i:i + MERGED_WORDS] for i in range(0, len(short), MERGED_WORDS)):
            ends = np.cumsum(sizes[some])
            at = np.arange(ends[-1]) + np.repeat(starts[some] - ends + sizes[some], sizes[some])
            for i, found in zip(some.tolist(), self._merge_short(codes[at], sizes[some])):
                out[i] = found
        for i in order[len(short):].tolist():
            out[i] = self._merge_long(codes[starts[i]:starts[i] + sizes[i]])
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of pre-tokens, as bytes: guess all, verify all pairs, repair what fails."""
        text = "".join(words)
        lengths = map(len, words) if text.isascii() else (len(w.encode("utf-8", "surrogatepass")) for w in words)
        sizes = np.fromiter(lengths, np.int64, len(words))
        codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype("<u2")
        last = np.cumsum(sizes)
        codes[last - 1] += FINAL
        guess = np.fromiter((t for _, t in self.matcher.iter_long(codes.tobytes().decode("utf-16-le"))), np.int64)
        ends = np.flatnonzero(self.ends_word[guess])
        if len(ends) != len(words) or self.length[guess].sum() != len(codes):
            return self.merge(codes, last - sizes, sizes)
        word_of = np.repeat(np.arange(len(words)), np.diff(ends, prepend=-1))
        inside = np.flatnonzero(~self.ends_word[guess])
        pairs, pair_of = np.unique(guess[inside] * len(self.rank) + guess[inside + 1], return_inverse=True)
        fine = self.compatible(*np.divmod(pairs, len(self.rank)))
        failed = np.zeros(len(words), bool)
        failed[word_of[inside[~fine[pair_of]]]] = True
        failed[word_of[~self.sound[guess]]] = True
        data, stops = guess.astype("<u4").tobytes(), ((ends + 1) * 4).tolist()
        out = [data[i:j] for i, j in zip([0, *stops], stops)]
        failed = np.flatnonzero(failed)
        for i, found in zip(failed.tolist(), self.merge(codes, (last - sizes)[failed], sizes[failed])):
            out[i] = found
        return out

    def split(self, parts: list[str]) -> list[list[str] | str]:
        """The pre-tokens of each text, which has neither spaces nor special tokens; a word of plain letters stands without a list."""
        text = " ".join(parts)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # one letter at a time, so no final sigma
        whole, found = self.keeps_letters, self.pattern.findall
        return [p if whole and p.isalpha() and p.isascii() else found(p) for p in text.lower().split(" ")]

    def encode_chunks(self, parts: list[str]) -> list[bytes]:
        """Token ids of each text, special tokens written out in it included. A text has no spaces."""
        pieces: list[list[str | int] | str] = self.split(parts)
        for i, part in enumerate(parts):
            if "<" in part and self.added_pattern.search(part):
                cut = self.added_pattern.split(part)
                between = [[w] if isinstance(w, str) else w for w in self.split(cut[::2])]
                marks = [[self.added[s]] for s in cut[1::2]] + [[]]
                pieces[i] = [x for words, mark in zip(between, marks) for x in words + mark]
        words = {p for p in pieces if isinstance(p, str)}
        words.update(w for p in pieces if not isinstance(p, str) for w in p if isinstance(w, str))
        words = list(words)
        ids = dict(zip(words, self.encode_words(words))) if words else {}
        ids.update((i, i.to_bytes(4, "little")) for i in self.added.values())
        return [ids[p] if isinstance(p, str) else b"".join([ids[w] for w in p]) for p in pieces]


@functools.lru_cache(maxsize=1)
def _model(tokenizer: str) -> WordBpe:
    return WordBpe(tokenizer)


@functools.lru_cache(maxsize=1)
def _token_texts(tokenizer: str) -> pa.Array:
    """The text of each token at the place of its id."""
    spec = json.loads(tokenizer)
    texts = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([texts.get(i) for i in range(max(texts) + 1)], pa.string())


def _decoded(ids: list[bytes | None], texts: pa.Array) -> pa.Array:
    """The texts of each value's tokens, joined by one space."""
    stops = np.cumsum([0, *(len(v or b"") // 4 for v in ids)])
    tokens = texts.take(pa.array(np.frombuffer(b"".join(v or b"" for v in ids), "<u4")))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(stops, pa.int32()), tokens), " ")


def _encoded(columns: Iterator[pa.Array], tokenizer: str) -> Iterator[list[bytes]]:
    """The token ids of one task's texts, some texts at a time."""
    memo = WordMemo(_model(tokenizer).encode_chunks)  # of this task: Python workers outlive it
    for texts in (some for column in columns for some in text_slices(column, ENCODED_BYTES)):
        split = [chunks(t) for t in texts]
        known = memo.covering(split)
        yield [b"".join(map(known.__getitem__, words)) for words in split]


def encode(df: DataFrame, tokenizer: str, text: str = "text", output: str = "ids") -> DataFrame:
    """Add the token ids of every text, without added start or end tokens.

    ``tokenizer`` is the content of a tokenizer file. ``output`` is binary: each id as four
    little-endian bytes. Null and empty texts give no ids (empty, not null). Texts of any length are encoded
    whole. A column already named ``output`` is replaced; all others are kept.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("binary")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in _encoded(columns, shared.value):
            yield pa.array(found, pa.binary())

    return df.withColumn(output, ids(F.col(f"`{text}`")))


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the text of token ids as :func:`encode` writes them, special tokens included.

    The tokenizer file names no decoder, so tokens keep their end-of-word marks and are joined by one
    space. Null or empty ids give an empty text. A column already named ``output`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def joined(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in (part for column in columns for part in text_slices(column)):
            yield _decoded(some, _token_texts(shared.value))

    return df.withColumn(output, joined(F.col(f"`{ids}`")))


def round_trip(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add what :func:`encode` and then :func:`decode` would, in one step.

    A task needs a single Python worker for both, and half of the memory.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in _encoded(columns, shared.value):
            yield pa.StructArray.from_arrays([pa.array(found, pa.binary()), _decoded(found, _token_texts(shared.value))], ["ids", "decoded"])

    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in (ids.lower(), decoded.lower())]
    found = df.select(F.struct(*kept).alias("row"), both(F.col(f"`{text}`")).alias("both"))
    return found.select("row.*", F.col("both.ids").alias(ids), F.col("both.decoded").alias(decoded))
