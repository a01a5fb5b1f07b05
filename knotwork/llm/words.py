"""Helpers for operators that work on a text word by word inside Spark tasks.

Natural text repeats its words, so a value that depends on one word alone (its token ids, its
score) is computed once per task for each distinct word. The memory this takes is bounded.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def arrow_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column of texts or binary values into runs of about ``limit`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    runs = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1), len(column)]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield column.slice(start, stop - start)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list]:
    """The runs of :func:`arrow_slices` as lists."""
    return (part.to_pylist() for part in arrow_slices(column, limit))


def chunks(text: str | None) -> list[str]:
    """The parts of a text between spaces and line ends; null has none.

    Only these two characters separate, whatever other white space a tokenizer knows. A
    tokenizer that drops white space gives the same ids for the parts as for the whole.
    """
    return [c for c in text.replace("\n", " ").split(" ") if c] if text else []


class WordMemo:
    """Values of distinct words, computed in bulk for the words not seen before.

    When the memo would exceed ``max_words``, it keeps only words in current use, so that a task's
    memory does not grow with its input.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], max_words: int = 250_000):
        self.compute, self.max_words = compute, max_words
        self.known: dict[str, Any] = {}

    def covering(self, texts: Iterable[list[str]]) -> dict[str, Any]:
        """A mapping that has a value for every word of ``texts``."""
        wanted: set[str] = set()
        for words in texts:
            wanted.update(words)
        missing = [w for w in wanted if w not in self.known]
        if missing and len(self.known) + len(missing) > self.max_words:
            self.known = {w: self.known[w] for w in wanted if w in self.known}
        if missing:
            self.known.update(zip(missing, self.compute(missing)))
        return self.known


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the lower-casing BPE file in ``TOKENIZER_DIR``.

    The session's driver reads the file and hands its content to the tasks, so executors need no copy.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()
