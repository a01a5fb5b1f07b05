"""BPE encoding, packed token tables and token counts, held against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from knotwork.llm import bpe, token_counts, token_files
from knotwork.llm.words import WordMemo, chunks, tokenizer_json
from knotwork.session import run_dir

# Made up for the tests: letters, marks and white space that tokenizers treat specially.
ODD = [None, "", " \t\n ", "It's 12 o'clock!!", "ÉCOLE école", "ΣΑΣ İ", "a<|endoftext|>b <|startoftext|", "aaaaaaaaaaaaa " * 3,
       "x" * 3000, "tab\tand\x1fcontrol\xa0signs", "你好 мир 😀"]


@pytest.fixture(scope="module")
def model() -> str:
    return tokenizer_json()


def library_ids(model: str, texts: list[str | None]) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_str(model).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_speculative_encoding_equals_merging(model):
    own, library, rng = bpe.WordBpe(model), Tokenizer.from_str(model), random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice("aabbcteenhs'é12!?. \tΣ你") for _ in range(rng.randint(1, 16)))
        text = rng.choice("ahe.!") * rng.randint(0, 20) + text
        found = np.frombuffer(b"".join(own.encode_chunks(chunks(text))), "<u4").tolist()
        assert found == library.encode(text, add_special_tokens=False).ids, text


def test_words_are_repaired_together(model, monkeypatch):
    own, library, rng, calls = bpe.WordBpe(model), Tokenizer.from_str(model), random.Random(5), []
    merge = own.merge
    monkeypatch.setattr(own, "merge", lambda *args: calls.append(1) or merge(*args))
    words = ["".join(rng.choices("etaonihsré", k=rng.choice([1, 2, 5, 9, 14, 31, 32, 33, 80]))) for _ in range(20_000)]
    found = own.encode_chunks([*words, "<|endoftext|>" + words[0] + "<|endoftext|>,it's"])
    assert len(calls) == 1
    expected = [e.ids for e in library.encode_batch([*words, "<|endoftext|>" + words[0] + "<|endoftext|>,it's"], add_special_tokens=False)]
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == expected


def test_encode_and_decode_keep_other_columns(spark, model):
    df = spark.createDataFrame([(i, t, "kept", "replaced") for i, t in enumerate(ODD)], "doc_id long, text string, part string, ids string")
    rows = bpe.decode(bpe.encode(df, model), model).orderBy("doc_id").collect()
    library = Tokenizer.from_str(model)
    for row, ids in zip(rows, library_ids(model, ODD)):
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["part"] == "kept"
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    whole = bpe.round_trip(df.withColumn("both", df.part), model)
    assert [r.asDict() for r in whole.drop("both").orderBy("doc_id").collect()] == [r.asDict() for r in rows]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_packing_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, np.uint64)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    for start, count in [(0, 1000), (0, 0), (63, 2), (64, 64), (999, 1), (130, 500)]:
        assert token_files.unpack(packed, bits, count, start).tolist() == ids[start:start + count].tolist()


def test_token_table_holds_documents_in_order(spark, model):
    df = spark.createDataFrame([(10 * i, t, i) for i, t in enumerate(ODD)][::-1], "doc_id long, text string, shard int").repartition(3)
    path = run_dir(spark, "token-test")
    token_files.write_token_files(df, path, model, end_id=2)
    expected, start = [ids + [2] for ids in library_ids(model, ODD)], 0
    rows = {r["key"]: r for r in token_files.read_documents(spark, path).collect()}
    for i, ids in enumerate(expected):
        assert (rows[10 * i]["start"], np.frombuffer(rows[10 * i]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    flat = sum(expected, [])
    assert token_files.read_span(spark, path, 5, 40).tolist() == flat[5:45]
    assert token_files.read_span(spark, path, len(flat) - 3, 100).tolist() == flat[-3:]


def test_empty_token_table(spark, model):
    path = run_dir(spark, "token-test")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, model)
    assert token_files.read_documents(spark, path).count() == 0 and len(token_files.read_span(spark, path, 0, 9)) == 0


def test_trie_counts_equal_unigram_segmentation():
    scores = token_counts.piece_scores()
    vocabulary = [("<unk>", 0.0), *((p, s) for p, s in scores.items())] + [(f"<0x{b:02X}>", -50.0) for b in range(256)]
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    words = "the then there thereafter école straße unbelievably xqzzjk 12345 hello, 😀 a".split()
    expected = [len(library.encode(token_counts.WORD_START + w).ids) for w in words]
    assert token_counts.UnigramCounter(scores).counts(words) == expected


def test_count_tokens_of_odd_texts(spark):
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens int")
    scores = token_counts.piece_scores()
    found = [r["n_tokens"] for r in token_counts.count_tokens(df, scores).orderBy("doc_id").collect()]
    assert found == [sum(token_counts.UnigramCounter(scores).counts((t or "").split())) for t in ODD]
    assert found[:3] == [0, 0, 0]


def test_memo_is_bounded_and_complete():
    memo, largest = WordMemo(lambda words: map(len, words), max_words=3), 3
    for texts in (["a", "bb"], ["bb", "ccc", "dddd"], ["a", "bb", "ccc", "dddd", "eeeee"], ["a"]):
        known = memo.covering([texts])
        assert all(known[w] == len(w) for w in texts)
        largest = max(largest, len(texts))
        assert len(known) <= largest
