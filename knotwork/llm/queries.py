"""The text-preparation jobs over a folder of tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm import (bpe, html_text, language_id, mixing, ngram_join, personal_data, quality_rules,
                          spot_signatures, token_counts, token_files, toxicity)
from knotwork.llm.toxicity import fold_of
from knotwork.llm.words import tokenizer_json
from knotwork.session import run_dir

# Relative weights of siblings in the training mix; those not listed weigh 1.
MIX_WEIGHTS = {"articles": 3.0, "long reads": 2.0, "articles/en": 2.0, "long reads/en": 2.0, "notes/en": 2.0}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as a packed token table, read it back, and sum up each document.

    Returns ``doc_id, start, n_tokens, ids_crc32``. Every document ends with id 2.
    """
    path = run_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_json(tokenizer), end_id=2)
    return token_files.read_documents(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document with the BPE vocabulary and decode the ids again.

    Returns ``doc_id, n_tokens`` and the SHA-256 digests of the ids and of the decoded text.
    """
    model = tokenizer_json(tokenizer)
    return bpe.round_trip(_table(spark, data_dir, "documents").select("doc_id", "text"), model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents that share 85 % of their 4-word sequences.

    Returns ``doc_id, n_shingles, component_id``, the last being the smallest linked document.
    """
    return ngram_join.near_duplicate_groups(_table(spark, data_dir, "documents"), n=4, similar=(85, 100)).select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out to measure accuracy.

    Returns ``doc_id, held_out, score, predicted``.
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(toxicity.fold_of("doc_id", 3) != 1)
    return toxicity.score(documents, toxicity.train(documents, labels)).select(
        "doc_id", (toxicity.fold_of("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, an edited form of it, and the next document, and compare them.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    return spot_signatures.compare_with_edits(_table(spark, data_dir, "documents")).withColumnRenamed("key", "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and judge it by the quality rules.

    Returns ``doc_id``, the measures, ``base_failed`` and ``kept``.
    """
    return quality_rules.judge(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out from learning.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    documents = _table(spark, data_dir, "documents")
    model = language_id.train(documents.where(fold_of("doc_id", 4) != 2))
    return language_id.predict(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def token_totals(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Count every document's tokens under a unigram model: ``doc_id, n_tokens``, to plan budgets before tokenizing."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                     token_counts.piece_scores(vocabulary)).select("doc_id", "n_tokens")


def text_form(text: str = "text") -> Column:
    """The form of a text by its length, which stands for a domain where documents name none."""
    length = F.char_length(F.coalesce(F.col(text), F.lit("")))
    return F.when(length < 1_000, "notes").when(length < 10_000, "articles").otherwise("long reads")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select documents for a training mix of half the corpus's words, with fixed weights for forms and languages.

    Returns ``doc_id, domain, lang, source, copies``; scarce kinds of documents are used up to twice.
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    mixed = mixing.mix(documents, {"domain": text_form(), "lang": F.col("lang"), "source": F.col("source")},
                       weights=MIX_WEIGHTS, fraction=0.5, epochs=2, seed=1)
    return mixed.select("doc_id", text_form().alias("domain"), "lang", "source", "copies")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page: ``page_id, url, text, n_chars``."""
    return html_text.extract(_table(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``. The counts and the digest cover what is written in the usual
    way; ``spans`` lists all personal data as ``kind:start:end``, joined by commas.
    """
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    usual = F.filter("spans", lambda s: s["usual"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(usual), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
