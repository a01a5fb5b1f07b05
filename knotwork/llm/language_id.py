"""Language of a text from a bidirectional gated recurrent network over its bytes.

The network reads each word's UTF-8 bytes forwards and backwards, and gives every byte position a
probability for each language. A text's probabilities are the mean over the positions of all its words.
Its state starts anew with each word, so tasks run it once for each distinct word, which makes a recurrent network
affordable for whole texts. Training is plain numpy, by backpropagation through time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.words import WordMemo, text_slices

LETTERS = re.compile(r"[^\W\d_]{1,24}")  # longer runs of letters are read in pieces
UNDETERMINED = "und"


def words_of(text: str | None) -> list[str]:
    """The runs of letters in a text, in lower case. Number signs such as the half or a circled 1 are no letters."""
    found = LETTERS.findall(text.lower()) if text else []
    if text is None or text.isascii() or all(map(str.isalpha, found)):
        return found
    return [w for word in found for w in "".join(c if c.isalpha() else " " for c in word).split()]


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal byte length together: their positions, and their bytes between two zero bytes."""
    coded = [b"\0" + w.encode("utf-8", "surrogatepass") + b"\0" for w in words]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, -(-len(rows) // 4096)):
            yield part, np.frombuffer(b"".join(coded[i] for i in part), np.uint8).reshape(len(part), length)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedLayer:
    """One direction: gates ``z`` (keep the state) and ``r`` (use it), and the candidate state."""

    def __init__(self, units: int, random: np.random.Generator):
        self.units = units
        self.weights = {"byte": random.normal(0, 0.3, (256, 3 * units)).astype(np.float32),
                        "state": random.normal(0, units**-0.5, (units, 3 * units)).astype(np.float32)}

    def forward(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each position, for ``data`` of shape (words, positions)."""
        u, h = self.units, np.zeros((len(data), self.units), np.float32)
        out = np.empty((data.shape[1], len(data), u), np.float32)
        for t in range(data.shape[1]):
            given, kept = self.weights["byte"][data[:, t]], h @ self.weights["state"]
            gates = _sigmoid(given[:, :2 * u] + kept[:, :2 * u])
            z, r = gates[:, :u], gates[:, u:]
            new = np.tanh(given[:, 2 * u:] + r * kept[:, 2 * u:])
            if trace is not None:
                trace.append((h, z, r, new, kept[:, 2 * u:]))
            h = new + z * (h - new)
            out[t] = h
        return out

    def backward(self, data: np.ndarray, trace: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the weights, from those of the states, going back through the positions."""
        slopes = {k: np.zeros_like(w) for k, w in self.weights.items()}
        later = np.zeros_like(slope[0])
        for t in reversed(range(data.shape[1])):
            h, z, r, new, kept = trace[t]
            d = slope[t] + later
            d_new = d * (1 - z) * (1 - new**2)
            d_gates = np.concatenate([d * (h - new) * z * (1 - z), d_new * kept * r * (1 - r)], 1)
            d_kept = np.concatenate([d_gates, d_new * r], 1)
            np.add.at(slopes["byte"], data[:, t], np.concatenate([d_gates, d_new], 1))
            slopes["state"] += h.T @ d_kept
            later = d * z + d_kept @ self.weights["state"].T
        return slopes


@dataclass
class LanguageModel:
    """Languages, two layers reading in opposite directions, and the weights that label a position."""

    languages: list[str]
    units: int = 16
    seed: int = 7
    layers: list[GatedLayer] = field(init=False)
    label: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        random = np.random.default_rng(self.seed)
        self.layers = [GatedLayer(self.units, random) for _ in range(2)]
        self.label = random.normal(0, 0.1, (2 * self.units + 1, len(self.languages))).astype(np.float32)

    def positions(self, data: np.ndarray, traces: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each language at each position, and the states they are from."""
        there = self.layers[0].forward(data, traces and traces[0])
        back = self.layers[1].forward(data[:, ::-1], traces and traces[1])[::-1]
        states = np.concatenate([there, back, np.ones_like(there[:, :, :1])], 2)
        odds = states @ self.label
        odds = np.exp(odds - odds.max(2, keepdims=True))
        return odds / odds.sum(2, keepdims=True), states

    def step(self, data: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean cross-entropy over all positions, in the order of :meth:`parameters`."""
        traces: list = [_Trace(), _Trace()]
        shares, states = self.positions(data, traces)
        shares[:, np.arange(len(target)), target] -= 1
        shares /= data.size
        d_states = shares @ self.label.T
        there = self.layers[0].backward(data, traces[0], d_states[:, :, :self.units])
        back = self.layers[1].backward(data[:, ::-1], traces[1], d_states[::-1, :, self.units:-1])
        return [*there.values(), *back.values(), np.einsum("tbs,tbl->sl", states, shares)]

    def parameters(self) -> list[np.ndarray]:
        return [*self.layers[0].weights.values(), *self.layers[1].weights.values(), self.label]

    def score_words(self, words: list[str]) -> list[np.ndarray]:
        """Summed probabilities over the positions of each word."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        for rows, data in by_length(words):
            out[rows] = self.positions(data)[0].sum(0)
        return list(out)


class _Trace(list):
    """What a forward pass leaves for the backward pass; true even when empty."""

    def __bool__(self) -> bool:
        return True


def fit(texts: list[str | None], languages: list[str], *, draws: int = 120_000, rounds: int = 3, batch: int = 128,
        rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Learn from texts and their languages; ``draws`` words, equally many of each language, are read ``rounds`` times."""
    names = sorted(set(languages))
    model, random = LanguageModel(names, seed=seed), np.random.default_rng(seed)
    words, targets = [], []
    for i, name in enumerate(names):
        pool = [w for t, known in zip(texts, languages) if known == name for w in words_of(t)]
        if pool:
            words += [pool[k] for k in random.integers(0, len(pool), draws // len(names))]
            targets += [i] * (draws // len(names))
    if len(names) < 2 or not words:
        return model
    target = np.array(targets)
    groups = [(data, target[rows]) for rows, data in by_length(words)]
    weights = model.parameters()
    moment, speed = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    n = 0
    for turn in range(rounds):
        parts = []
        for k, (data, _) in enumerate(groups):
            order = random.permutation(len(data))
            parts += [(k, order[i:i + batch]) for i in range(0, len(data), batch)]
        for k, rows in (parts[i] for i in random.permutation(len(parts))):
            n += 1
            for w, m, s, slope in zip(weights, moment, speed, model.step(groups[k][0][rows], groups[k][1][rows])):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                w -= rate / (1 + turn) * (m / (1 - 0.9**n)) / (np.sqrt(s / (1 - 0.99**n)) + 1e-8)
    return model


def train(documents: DataFrame, *, per_language: int = 200, key: str = "doc_id", text: str = "text",
          language: str = "lang") -> LanguageModel:
    """Learn from about ``per_language`` documents of each language, chosen by a hash of their key.

    The session's driver receives these documents and one count for each language. Rows without a language or text are ignored.
    """
    rows = documents.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(language).alias("l")).dropna()
    counts = {r["l"]: r["n"] for r in rows.groupBy("l").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel([])
    share = F.create_map(*[F.lit(x) for l, n in sorted(counts.items()) for x in (l, min(1.0, per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("k"), F.lit(1_000_000)) < share[F.col("l")] * 1_000_000)
    sample = chosen.toPandas().sort_values(["k", "t"])
    return fit(sample["t"].tolist(), sample["l"].tolist())


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the whole text.

    Texts that are null or have no letter get ``und`` with score 0, as do all texts if no language was learned.
    Columns already named so are replaced; all others are kept.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def best(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, memo = shared.value.languages, WordMemo(lambda words: shared.value.score_words(words))
        for texts in (some for column in columns for some in text_slices(column)):
            words = [words_of(t) if names else [] for t in texts]
            known = memo.covering(words)
            number = {w: i for i, w in enumerate(set().union(*words))}
            table = np.array([known[w] for w in number], np.float64).reshape(-1, len(names) or 1)
            labels, scores = [], []
            for found in words:
                total = table[np.fromiter(map(number.__getitem__, found), np.int64, len(found))].sum(0)
                labels.append(names[int(total.argmax())] if found else UNDETERMINED)
                scores.append(float(total.max() / total.sum()) if found else 0.0)
            yield pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang_pred", "score"])

    return (df.drop("lang_pred", "score").withColumn("_best", best(F.col(f"`{text}`")))
            .select("*", "_best.lang_pred", "_best.score").drop("_best"))
