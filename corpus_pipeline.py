"""Prepare a text corpus for training, in stages that each work on what the last one kept.

Every stage takes a session, the documents and the folder of tables, and returns documents;
the last returns their token ids.  Each result is written as Parquet and read again, so a
stage starts from files that outlive any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from yieldlens.llm import decontaminate, ngram_join, pii, prefix_bpe, quality_ledger
from yieldlens.llm.queries import tokenizer_file
from yieldlens.llm.shared_tables import broadcast_if_few, stored, use_text_batches
from yieldlens.sources.tables import read_table


def _packed(documents: DataFrame) -> DataFrame:
    """Each document as one column, so that no name of its columns clashes with an operator's."""
    use_text_batches(documents.sparkSession)
    return documents.select(F.struct("*").alias("document"))


def _keyed(documents: DataFrame) -> DataFrame:
    """Packed documents with ``row``, a hash that tells them apart also where ids are missing or shared."""
    return _packed(documents).withColumn("row", F.xxhash64("document.doc_id", "document.text"))


def drop_poor_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the current quality policy, repeated rows included.

    A null or empty text does not pass.
    """
    measured = quality_ledger.with_failed_rules(_packed(documents), "document.text")
    return quality_ledger.apply_policy(measured).where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Repeated rows go too.  A document without an id stays only if none of its group has one.
    Documents without words are copies of nothing.

    All is decided on ids and hashes.  Texts are only filtered, and shuffled where a kept row
    is repeated or where the keys to keep are too many to be broadcast.
    """
    keyed = _keyed(documents)
    groups = ngram_join.near_copy_components(keyed, "row", "document.text").select("row", "component_id").distinct()
    rows = keyed.groupBy("row", F.col("document.doc_id").alias("id")).agg(F.count(F.lit(1)).alias("copies"))
    first = (rows.join(groups, "row").groupBy("component_id")
             .agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "row", "copies")).alias("first")))
    kept = stored(first.select("first.*"), "kept_rows")
    found = keyed.alias("k").join(broadcast_if_few(kept).alias("f"), (F.col("k.row") == F.col("f.row"))
                                  & F.col("k.document.doc_id").eqNullSafe(F.col("f.id")))
    once = found.where("copies = 1").select("document.*")
    if kept.where("copies > 1").isEmpty():
        return once
    return once.unionByName(found.where("copies > 1").select("document.*").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item, repeated rows and null texts included.

    Short items that many documents hold are ordinary language and do not count.
    """
    benchmark = read_table(spark, tables_dir, "benchmark", ("item_id", "text"))
    keyed = _keyed(documents)
    hits = stored(decontaminate.find_benchmark_items(keyed, benchmark, "row", "document.text"), "leaks")
    leaks = decontaminate.without_everyday_phrases(hits, documents.count(), "row").select("row").distinct()
    return keyed.join(broadcast_if_few(stored(leaks, "leaking_rows")), "row", "left_anti").select("document.*")


def mask_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts, and bring ``n_chars`` up to date.

    Every row stays; a null text stays null.
    """
    masked = pii.redact(documents)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else masked


def encode_tokens(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's id and its token ids, little-endian unsigned 32-bit integers.

    A repeated row is encoded each time; a null text has no ids.
    """
    use_text_batches(spark)
    return prefix_bpe.encode_documents(documents, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name)
    return documents
