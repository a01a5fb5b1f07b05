"""Near duplicates, fingerprints, mixing and the whole pipeline."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from knotwork.llm import mixing, ngram_join, queries, spot_signatures


def edited_texts(seed: int, groups: int, copies: int) -> list[str | None]:
    """Texts that share passages or differ by a few words. Made up for the tests."""
    rng, texts = random.Random(seed), [None, "", "  ", "one", "ONE", "one two", "one two three four"]
    passage = " ".join(f"p{i}" for i in range(30))
    for g in range(groups):
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.choice([8, 20, 60, 200]))] + passage.split() * (g % 3 == 0)
        for _ in range(copies):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"w{rng.randint(0, 10**6)}"
    return texts


def plain_groups(texts: list[str | None], n: int, num: int, den: int) -> list[tuple[int, int]]:
    sets, group = [], list(range(len(texts)))
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + n]) for i in range(max(len(words) - n, 0) + 1)} if words else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and den * len(a & b) >= num * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if x == old else x for x in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("n, similar, task_hashes", [(4, (85, 100), 4_000_000), (5, (70, 100), 4_000_000), (4, (85, 100), 300)])
def test_near_duplicates_equal_comparing_all_pairs(spark, n, similar, task_hashes):
    texts = edited_texts(n, 25, 12)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, node string, part int")
    found = ngram_join.near_duplicate_groups(df, n=n, similar=similar, task_hashes=task_hashes).orderBy("doc").collect()
    assert [(r["size"], r["component"]) for r in found] == plain_groups(texts, n, *similar)


def test_similar_sets_always_share_a_key():
    rng, bins = np.random.default_rng(1), ngram_join.Bins(85, 100)
    for size in (6, 7, 12, 40, 41, 300):
        for _ in range(60):
            a = np.unique(rng.integers(0, 2**63, size, np.uint64) * np.uint64(2))
            drop = int(rng.integers(0, size * 15 // 100 + 1))
            add = max(0, (100 * (size - drop)) // 85 - size)
            b = np.unique(np.concatenate([rng.permutation(a)[drop:], rng.integers(0, 2**63, add, np.uint64)]))
            common = len(np.intersect1d(a, b))
            if common < size or len(b) > size:
                assert 100 * common < 85 * (len(a) + len(b) - common) or np.intersect1d(bins.keys(a), bins.keys(b)).size


def test_common_keys_link_all_sets_and_are_shuffled_once_a_run(spark):
    nodes, rows = [*range(-5, 50), None], []
    keys = [np.array([7, 100 + (i or 0) // 2], np.uint64) for i in nodes[:-1]] + [np.empty(0, np.uint64)]
    sets = [np.append(np.arange(200, dtype=np.uint64), np.uint64(1000 + i)) for i in nodes[:-1]]  # near copies
    sizes, bitmaps = [len(s) for s in sets] + [0], [ngram_join._parity(s) for s in sets] + [None]
    for start in range(0, len(nodes), 10):
        run = slice(start, start + 10)
        left, linked = ngram_join._linked_within(nodes[run], keys[run], sizes[run], bitmaps[run], (85, 100))
        rows += [(n, k.tolist(), x.tolist(), s, b)
                 for n, k, x, s, b in zip(nodes[run], left, linked, sizes[run], bitmaps[run], strict=True)]
    assert sum(7 in k for _, k, *_ in rows) == 6
    table = spark.createDataFrame(rows, "node long, keys array<long>, linked array<long>, size long, bitmap binary")
    pairs = {frozenset(r) for r in ngram_join._near_links(table, (85, 100)).collect()}
    assert pairs <= {frozenset(p) for p in itertools.combinations(range(-5, 50), 2)}
    reached = {-5}
    for _ in nodes:
        reached |= {n for p in pairs if p & reached for n in p}
    assert reached == set(range(-5, 50)) and all(frozenset((i, i + 1)) in pairs for i in range(6, 14, 2))


def test_unrelated_sets_with_a_common_key_are_not_linked(spark):
    rng, rows = np.random.default_rng(5), []
    for i in range(0, 60, 2):
        grams = np.unique(rng.integers(0, 2**63, 300, np.uint64))
        rows += [(i, [7], [], len(grams), ngram_join._parity(grams)), (i + 1, [7], [], len(grams) - 20, ngram_join._parity(grams[20:]))]
    table = spark.createDataFrame(rows, "node long, keys array<long>, linked array<long>, size long, bitmap binary")
    pairs = {tuple(sorted(r)) for r in ngram_join._near_links(table, (80, 100)).collect()}
    assert pairs == {(i, i + 1) for i in range(0, 60, 2)}


def test_near_copies_with_common_keys_have_no_more_links_than_sets(spark):
    common, rows = np.arange(400, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), []
    for i in range(300):
        grams = np.unique(np.append(np.delete(common, range(i, i + 20)), np.arange(20, dtype=np.uint64) + np.uint64(1000 * i)))
        rows.append((i, [7] + [key for key in range(10, 16) if i % key], [], len(grams), ngram_join._parity(grams)))
    table = spark.createDataFrame(rows, "node long, keys array<long>, linked array<long>, size long, bitmap binary")
    links = [tuple(sorted(r)) for r in ngram_join._near_links(table, (85, 100)).collect()]
    assert len(links) < 7 * 300 and len(set(links)) < 2 * 300
    reached = {0}
    for _ in range(10):
        reached |= {n for p in links if reached & set(p) for n in p}
    assert len(reached) == 300


def test_near_duplicates_of_empty_and_keyless_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicate_groups(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "x")], "doc_id long, text string")
    found = {(r["doc"], r["component"]) for r in ngram_join.near_duplicate_groups(rows).collect()}
    assert found == {(None, 4), (4, 4), (None, None)}


def test_fingerprints_of_edits(spark):
    texts = edited_texts(9, 12, 4) + ["the cat sat on the mat and the dog sat on the log " * 3]
    df = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string").repartition(5)
    rows = spot_signatures.compare_with_edits(df).orderBy("key").collect()
    assert [r["key"] for r in rows] == [3 * i for i in range(len(texts))]
    for i, row in enumerate(rows):
        text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        if text == after:
            assert row["near_next"] == 1 and row["fingerprint"] == rows[i + 1]["fingerprint"]
        assert 0 <= row["near_next"] <= 1 and (row["fingerprint"] == "") == (not text.split())


def test_pruned_likeness_equals_jaccard():
    rng = np.random.default_rng(2)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))).astype(np.uint32) << np.uint32(26) - np.uint32(1) for _ in range(2))
        union = len(np.union1d(a, b))
        share = len(np.intersect1d(a, b)) / union if union else 1.0
        assert spot_signatures.likeness(a, b) == share
        assert spot_signatures.likeness(a, b, 0.5) == (share if share >= 0.5 else 0)


def test_fingerprint_groups(spark):
    base = " ".join(f"the word{i} and{i} more{i}" for i in range(60))
    df = spark.createDataFrame([(1, base), (2, base + " the end is near now"), (3, "something else entirely is here today"), (4, None)],
                               "doc_id long, text string")
    found = {r["doc"]: r["component"] for r in spot_signatures.near_duplicates(df).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4}


def test_budget_goes_to_siblings_before_others(spark):
    supply = spark.createDataFrame([("web", "en", 100), ("web", "de", 1000), ("books", "en", 1000)], "d string, l string, tokens long")
    found = {(r["d"], r["l"]): r["budget"] for r in mixing.leaf_budgets(supply, ["d", "l"], {}, 1000, 1, 1).collect()}
    assert found == {("web", "en"): 100, ("web", "de"): 400, ("books", "en"): 500}
    found = {(r["d"], r["l"]): r["budget"] for r in mixing.leaf_budgets(supply, ["d", "l"], {"web": 9.0, "web/en": 0.0}, 1600, 1, 1).collect()}
    assert found == {("web", "en"): 0, ("web", "de"): 1000, ("books", "en"): 600}


def test_mix_meets_budgets_within_one_document(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randint(1, 20)), rng.choice(["a", "a", "a", "b", None]), 9) for i in range(600)] + [(None, None, "a", 9), (7, "", "b", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    for fraction, epochs in ((0.3, 1), (1.0, 1), (1.4, 2), (9.0, 2)):
        mixed = mixing.mix(df, {"source": F.col("source")}, weights={"b": 2.0}, fraction=fraction, epochs=epochs).collect()
        total = sum(len(t.split()) for _, t, _, _ in rows if t)
        used = sum(len(r["text"].split()) * r["copies"] for r in mixed)
        wanted = min(fraction, epochs) * total
        assert wanted - 1e-6 <= used <= wanted + 3 * 20 and max(r["copies"] for r in mixed) <= epochs
    again = mixing.mix(df, {"source": F.col("source")}, fraction=0.3, seed=1).select("doc_id")
    assert again.exceptAll(mixing.mix(df.repartition(7), {"source": F.col("source")}, fraction=0.3, seed=1).select("doc_id")).count() == 0
    assert mixing.mix(df.limit(0), {"source": F.col("source")}).count() == 0


def test_training_mix_is_native(spark, sf0001):
    plan = queries.training_mix(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
