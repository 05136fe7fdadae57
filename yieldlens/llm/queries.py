"""The corpus operators applied to the tables of a folder, with their usual settings.

Each function takes a session and the folder that holds the tables ``documents``,
``benchmark`` and ``pages``, and works on all their rows and whole texts.  Tokenizer files
come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from yieldlens.llm import (balanced_shards, decontaminate, language_id, main_text, ngram_join, pii, prefix_bpe,
                           quality_ledger, secret_scan, token_shards)
from yieldlens.llm.shared_tables import use_text_batches
from yieldlens.session import work_path
from yieldlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str, columns: tuple[str, ...]) -> DataFrame:
    use_text_batches(spark)
    return read_table(spark, tables_dir, name, columns)


def _joined(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(findings: Column, kind: str) -> Column:
    return F.size(F.filter(findings, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def compressed_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as compressed token shards, and read every document's ids back."""
    path = work_path(spark, "token_shards")
    token_shards.write_token_shards(_table(spark, tables_dir, "documents", ("doc_id", "text")), path,
                                    tokenizer_file("word_bpe_49k.json"))
    return token_shards.read_token_shards(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with a few edits."""
    return decontaminate.find_benchmark_items(_table(spark, tables_dir, "documents", ("doc_id", "text")),
                                              _table(spark, tables_dir, "benchmark", ("item_id", "text")))


def secrets_under_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, also those that only show after decoding."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents", ("doc_id", "text")))
    plain = F.filter("findings", lambda x: x["plain"])
    return found.select("doc_id", *[_count(plain, kind) for kind in secret_scan.KINDS],
                        F.sha2(_joined(plain), 256).alias("base_sha256"), _joined(F.col("findings")).alias("spans"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page; the letter model learns from all labelled documents."""
    model = language_id.train_letter_model(_table(spark, tables_dir, "documents", ("lang", "text")))
    return language_id.identify_languages(_table(spark, tables_dir, "pages", ("page_id", "url", "html")), model)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    documents = _table(spark, tables_dir, "documents", ("doc_id", "text"))
    return prefix_bpe.encode_and_decode(documents, vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with counts per kind."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents", ("doc_id", "text")))
    base = F.filter("findings", lambda x: x["kind"].isin(*pii.ALWAYS))
    return found.select("doc_id", *[_count(base, kind) for kind in pii.ALWAYS],
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("findings")).alias("spans"))


def size_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    dealt = balanced_shards.assign_shards(_table(spark, tables_dir, "documents", ("doc_id", "text")), 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = quality_ledger.rule_ledger(_table(spark, tables_dir, "documents", ("doc_id", "text")))
    base = quality_ledger.policy_mask("base")
    return quality_ledger.apply_policy(ledger).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed_rules").bitwiseAND(base) != 0).alias("base_failed"), "kept", "failed_rules")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return ngram_join.near_copy_components(_table(spark, tables_dir, "documents", ("doc_id", "text")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page; the model learns from all pages that mark their article."""
    pages = _table(spark, tables_dir, "pages", ("page_id", "url", "html"))
    return main_text.extract_main_text(pages, main_text.train_text_model(pages))
