"""How many tokens texts have under a unigram language model, without making the tokens.

The best segmentation of a word is found by dynamic programming from its start, so all words with the same
beginning share the scores up to there. The distinct words of a batch form a trie; each of its nodes is scored
once, and nodes that end a word store their token count. Sorted words visit a trie depth-first, so
only the branch to the current word is in memory.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.words import WordMemo, text_slices

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


def piece_scores(path: str | None = None) -> dict[str, float]:
    """Log-probabilities of a SentencePiece vocabulary; by default the one in ``TOKENIZER_DIR``.

    The pieces are stored by falling frequency but without probabilities. Zipf's law gives these from the rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(pieces, 1)}


class UnigramCounter:
    """Token counts of words by forward scores over a trie."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def counts(self, words: list[str]) -> list[int]:
        """Tokens of each word with its start mark. A character outside the vocabulary counts its UTF-8 bytes."""
        terminal: dict[str, int] = {}
        branch, before = [(0.0, 0)], ""
        for word in sorted({WORD_START + w for w in words}):
            shared = len(os.path.commonprefix((before, word)))
            del branch[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                score, count = branch[end - 1]
                last = word[end - 1:end]
                best = ((score + self.scores[last], count + 1) if last in self.scores
                        else (score + self.unknown, count + len(last.encode("utf-8", "surrogatepass"))))
                for start in range(max(0, end - self.longest), end - 1):
                    value = self.scores.get(word[start:end])
                    if value is not None and branch[start][0] + value > best[0]:
                        best = (branch[start][0] + value, branch[start][1] + 1)
                branch.append(best)
            terminal[word], before = branch[-1][1], word
        return [terminal[WORD_START + w] for w in words]


def count_tokens(df: DataFrame, scores: dict[str, float], text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, whose words are parted by white space.

    Null, empty and blank texts have 0 tokens. A column already named ``output`` is replaced; all others are kept.
    """
    shared = df.sparkSession.sparkContext.broadcast(scores)

    @F.arrow_udf("long")
    def total(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = WordMemo(UnigramCounter(shared.value).counts)
        for texts in (some for column in columns for some in text_slices(column)):
            words = [t.split() if t else [] for t in texts]
            known = memo.covering(words)
            yield pa.array([sum(map(known.__getitem__, w)) for w in words], pa.int64())

    return df.withColumn(output, total(F.col(f"`{text}`")))
