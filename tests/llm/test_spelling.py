"""Words, near words and spelling variants, compared with plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from knotwork.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_variants(counts: dict[str, int]) -> list[tuple]:
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters, forms, near = "".join(sorted(set("".join(counts)))), {}, {}
    for word, n in counts.items():
        near[word] = sorted((-counts[x], x) for x in edits(word, letters) if x in counts)
        if near[word] and -near[word][0][0] >= 5 * n:
            forms[word] = near[word][0][1]
    rows = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.append((word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))))
    return sorted(rows, key=lambda r: r[0])


def made_up_words(seed: int, letters: str, lengths: list[int]) -> dict[str, int]:
    """Words with few letters, so that many are near each other, and their misspellings. Made up for the test."""
    rng, counts = random.Random(seed), {}
    for _ in range(700):
        word = "".join(rng.choice(letters) for _ in range(rng.choice(lengths)))
        for _ in range(3):
            counts[word] = rng.choice([1, 5, 6, 30, 31, 200, 4000])
            word = rng.choice(sorted(edits(word, letters)))
    return counts


@pytest.mark.parametrize("letters, lengths, frequent", [("abé", [6, 7, 8], 50), ("abcdefghÿ", [6, 9, 14, 40], 50), ("ab", [5, 6, 9, 12], 4)])
def test_variants_equal_trying_all_edits(spark, monkeypatch, letters, lengths, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    counts = made_up_words(len(letters), letters, lengths)
    df = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    found = sorted(map(tuple, spelling.spelling_variants(df).collect()), key=lambda r: r[0])
    assert found == plain_variants(counts)
    assert any(r[1] and r[2] != r[1] for r in found)


def test_word_counts_equal_a_plain_pattern(spark):
    texts = ["Straße, ÉTÉ été́ naïve×2 Łódź", None, "", "a_b-c d'e", "x" * 50_000 + " word word WORD", "日本 word"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t)]
    assert {r["word"]: r["n"] for r in spelling.word_counts(df).collect()} == Counter(runs)


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([("short", 9)], "word string, n long")).count() == 0
