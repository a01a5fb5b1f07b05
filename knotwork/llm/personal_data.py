"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what is written in the usual way. A linear-chain conditional random field adds what they miss, such as
``jo (at) example (dot) com`` or a phone number without its country code. It learns from a small table of
labelled sentences (:mod:`pii_examples`), by the *shapes* of words and numbers and of their neighbours.

Personal data of these kinds has a digit, an ``@`` or a written-out dot. The field therefore reads a text in *stretches*: whatever
lies within ``REACH`` characters of such a sign. All stretches of a batch are decoded together by Viterbi's algorithm in numpy.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.pii_examples import EXAMPLES
from knotwork.llm.words import text_slices

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["", *(f"{part}{kind}" for kind in KINDS for part in ("+", "-"))]  # + begins a span, - continues it
REACH = 48
OFFSETS = range(-3, 4)
BATCH_TOKENS = 100_000

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# An address can't start within a run of digits, as it would then start with the run. Nothing here has to go back.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]|\b(?:dot|DOT|Dot|punkt|punto|point)\b")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\s]")
# What joins the parts of an e-mail address: signs or words for them, maybe in brackets.
JOINT = re.compile(r"[\s\[({]*(?:([@]|\b(?:at|arroba|arobase)\b)|\.|\b(?:dot|punkt|punto|point)\b)[\s\])}]*", re.IGNORECASE)
MARKED = re.compile(r"<(\w+)\|([^>]*)>")

Span = tuple[int, int, int]  # index in KINDS, start, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Personal data in the usual forms, by kind and place."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        name = text[end:at]
        size = len(name) - len(name.rstrip(LOCAL))
        domain = size and DOMAIN.match(text, at + 1)
        if domain:
            found.append((0, at - size, domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    if any(d in text for d in "0123456789"):
        found += [(1, *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [(2, *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text near digits and other signs of personal data, cut at spaces where there are any."""
    def whole_words() -> tuple[int, int]:
        head, tail = text.find(" ", max(first - REACH, 0), first), text.rfind(" ", last, last + REACH)
        return max(first - REACH, 0) if head < 0 or first < REACH else head, min(last + REACH, len(text)) if tail < 0 else tail

    first = last = -1
    for sign in SIGN.finditer(text):
        if last >= 0 and sign.start() - last > 2 * REACH:
            yield whole_words()
            first = -1
        first = sign.start() if first < 0 else first
        last = sign.end()
    if last >= 0:
        yield whole_words()


def _shape(token: str, gap: str) -> str:
    """What a token looks like: sort and length, and how it is joined to the one before."""
    joint = "\n" if "\n" in gap else " " if gap else ""
    if token[0] in "0123456789":
        size = len(token)
        return f"{joint}{size if size < 7 else '7-12' if size < 13 else '13-19' if size < 20 else '20-'}" + \
            "b" * (size <= 3 and int(token) <= 255)
    if token[0].isalpha():
        case = "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
        return f"{joint}{case}{min(len(token), 4)}"
    return joint + token


def _tokens(text: str, start: int, stop: int) -> tuple[list[str], list[str], list[tuple[int, int]]]:
    shapes, words, places, last = [], [], [], start
    for m in TOKEN.finditer(text, start, stop):
        shapes.append(_shape(m[0], text[last:m.start()]))
        words.append(m[0].lower())
        places.append(m.span())
        last = m.end()
    return shapes, words, places


class Field:
    """A linear-chain conditional random field whose features are shapes and known words at nearby places."""

    def __init__(self, rounds: int = 250, penalty: float = 0.02):
        rows = []
        for line in EXAMPLES.strip().splitlines():
            text, marks = "", []
            for i, part in enumerate(MARKED.split(line)):
                if i % 3 == 1:
                    marks.append((KINDS.index(part), len(text)))
                else:
                    text += part
                    if i % 3 == 2:
                        marks[-1] += (len(text),)
            shapes, words, places = _tokens(text, 0, len(text))
            labels = [next((1 + 2 * k + (a > s) for k, s, e in marks if s <= a < e), 0) for a, _ in places]
            rows.append((shapes, words, labels))
        seen = [w for _, words, _ in rows for w in set(words)]
        self.features: dict[str, int] = {}
        for name in [*(s for shapes, _, _ in rows for s in shapes), *(f"={w}" for w in sorted(set(seen)) if seen.count(w) > 1)]:
            self.features.setdefault(name, len(self.features) + 1)  # 0 is anything unknown, and what lies outside
        n = len(LABELS)
        self.weights = np.zeros((len(OFFSETS) * (len(self.features) + 1), n))
        self.steps = np.zeros((n + 1, n))  # the last row starts a sequence
        self.barred = np.zeros((n + 1, n), bool)
        for label in range(2, n, 2):  # a span goes on only where it has begun
            self.barred[[i for i in range(n + 1) if i not in (label, label - 1)], label] = True
        self._fit(rows, rounds, penalty)

    def _columns(self, shapes: list[str], words: list[str]) -> np.ndarray:
        """Feature numbers of each token: the shapes and words at all offsets."""
        pad, width = [0] * OFFSETS[-1], len(self.features) + 1
        columns = []
        for names in (shapes, [f"={w}" for w in words]):
            ids = np.array([*pad, *(self.features.get(x, 0) for x in names), *pad])
            columns += [ids[o - OFFSETS[0]:len(ids) - OFFSETS[-1] + o] + (o - OFFSETS[0]) * width for o in OFFSETS]
        return np.stack(columns, axis=1)

    def _fit(self, rows: list[tuple], rounds: int, penalty: float) -> None:
        """Raise the likelihood of the labels by gradient steps of adaptive size."""
        longest, n = max(len(r[2]) for r in rows), len(LABELS)
        there, truth = np.zeros((len(rows), longest), bool), np.zeros((len(rows), longest), int)
        counts = np.zeros((len(rows), longest, len(self.weights)))
        for i, (shapes, words, labels) in enumerate(rows):
            there[i, :len(labels)], truth[i, :len(labels)] = True, labels
            np.add.at(counts[i], (np.arange(len(labels))[:, None], self._columns(shapes, words)), 1)
        flat = counts[there]
        before = np.concatenate([np.full((len(rows), 1), n), truth[:, :-1]], axis=1)
        seen_steps = np.zeros_like(self.steps)
        np.add.at(seen_steps, (before[there], truth[there]), 1)
        seen = flat.T @ np.eye(n)[truth[there]]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (self.weights, self.steps)]
        for t in range(1, rounds + 1):
            score = np.zeros((len(rows), longest, n))
            score[there] = flat @ self.weights
            step = np.where(self.barred, -1e9, self.steps)
            ahead, behind = np.empty_like(score), np.zeros_like(score)
            ahead[:, 0] = step[n] + score[:, 0]
            for k in range(1, longest):
                ahead[:, k] = np.logaddexp.reduce(ahead[:, k - 1, :, None] + step[:n], axis=1) + score[:, k]
            for k in range(longest - 2, -1, -1):
                after = np.logaddexp.reduce(step[:n] + (score[:, k + 1] + behind[:, k + 1])[:, None], axis=2)
                behind[:, k] = np.where(there[:, k + 1, None], after, 0)
            last = there.sum(1) - 1
            total = np.logaddexp.reduce(ahead[np.arange(len(rows)), last], axis=1)[:, None, None]
            odds = np.exp(ahead + behind - total)
            pairs = np.exp(ahead[:, :-1, :, None] + step[:n] + (score + behind)[:, 1:, None] - total[..., None])
            expected = np.concatenate([pairs[there[:, 1:]].sum(0), odds[:, 0].sum(0)[None]])
            slopes = [seen - flat.T @ odds[there] - penalty * self.weights, seen_steps - expected - penalty * self.steps]
            for w, slope, m in zip((self.weights, self.steps), slopes, moments):
                m[0], m[1] = 0.9 * m[0] + 0.1 * slope, 0.99 * m[1] + 0.01 * slope ** 2
                w += 0.1 * (m[0] / (1 - 0.9 ** t)) / (np.sqrt(m[1] / (1 - 0.99 ** t)) + 1e-6)
        self.steps[self.barred] = -1e9

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest labels of each sequence (Viterbi), all sequences side by side."""
        n, sizes = len(LABELS), np.array([len(s) for s in sequences])
        score = np.full((len(sequences), int(sizes.max()), n), -1.0)
        score[:, :, 0] = 0  # beyond a sequence's end
        for i, columns in enumerate(sequences):
            score[i, :len(columns)] = self.weights[columns].sum(1)
        best, back = self.steps[n] + score[:, 0], np.zeros(score.shape, np.int8)
        rows = np.arange(len(sequences))
        for k in range(1, score.shape[1]):
            ways = best[:, :, None] + self.steps[:n]
            back[:, k] = ways.argmax(1)
            best = np.where((k < sizes)[:, None], ways.max(1) + score[:, k], best)
        labels = np.zeros(score.shape[:2], np.int8)
        current = best.argmax(1)
        for k in range(score.shape[1] - 1, -1, -1):
            labels[:, k] = np.where(k < sizes, current, 0)
            current = np.where(k < sizes, back[rows, k, current] if k else current, current)
        return [labels[i, :size] for i, size in enumerate(sizes)]

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Personal data that the field finds in each text, if it has the parts or digits that its kind needs."""
        parts = []
        for i, text in enumerate(texts):
            for start, stop in _stretches(text):
                shapes, words, places = _tokens(text, start, stop)
                if places:
                    parts.append((i, self._columns(shapes, words), places))
        parts.sort(key=lambda p: len(p[2]))
        out: list[list[Span]] = [[] for _ in texts]
        start = 0
        while start < len(parts):
            stop = start + 1
            while stop < len(parts) and (stop + 1 - start) * len(parts[stop][2]) <= BATCH_TOKENS:
                stop += 1
            for (i, _, places), labels in zip(parts[start:stop], self.decode([p[1] for p in parts[start:stop]])):
                begins = np.flatnonzero(labels % 2)
                for at in begins.tolist():
                    end = at + 1
                    while end < len(labels) and labels[end] == labels[at] + 1:
                        end += 1
                    kind, span = (int(labels[at]) - 1) // 2, (places[at][0], places[end - 1][1])
                    if self._likely(kind, texts[i][slice(*span)]):
                        out[i].append((kind, *span))
            start = stop
        return out

    @staticmethod
    def _likely(kind: int, text: str) -> bool:
        if KINDS[kind] == "email":
            return any(JOINT.findall(text)) and not re.search(r"\s", JOINT.sub(".", text))
        if KINDS[kind] == "ip":
            parts = re.findall("[0-9]+", text)
            return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
        return _is_card(text) if KINDS[kind] == "card" else 7 <= len(_digits(text)) <= 15


@functools.lru_cache(maxsize=1)
def trained_field() -> Field:
    """The field, fitted to the labelled sentences."""
    return Field()


def find_personal_data(df: DataFrame, text: str = "text", output: str = "spans") -> DataFrame:
    """Add the personal data in every text: an array of ``kind, start, end, usual``.

    Places count code points, ``end`` is exclusive. ``usual`` marks what the patterns find; other spans come from the trained field and never
    overlap those. Spans are ordered by kind (email, ip, card, phone) and start. Null and empty texts have none. Whole texts are read,
    whatever their length. A column already named ``output`` is replaced; all others are kept.
    """
    shared = df.sparkSession.sparkContext.broadcast(trained_field())
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("usual", pa.bool_())])

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, usual: boolean>>")
    def spans(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        field = shared.value
        for column in columns:
            found = []
            for texts in text_slices(column):
                texts = [t or "" for t in texts]
                for usual, more in zip(map(pattern_spans, texts), field.spans(texts)):
                    more = [s for s in more if not any(s[1] < e and b < s[2] for _, b, e in usual)]
                    marked = sorted([(*s, True) for s in usual] + [(*s, False) for s in more])
                    found.append([{"kind": KINDS[k], "start": b, "end": e, "usual": u} for k, b, e, u in marked])
            yield pa.array(found, pa.list_(kind))

    return df.withColumn(output, spans(F.col(f"`{text}`")))
