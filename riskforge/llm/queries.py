"""The operators applied to the tables of a folder.

Each function takes the session and a folder holding ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, works on whole
tables and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.llm import bpe, decontamination, html_extraction, language_model, ngram_join, packing, quality_rules, substring_dedup, toxicity, url_filter, warc_archive
from riskforge.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
#: Documents are toxic from this score on.
TOXIC = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return html_extraction.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives in the shared folder and read them back."""
    where = scratch_path(spark, "warc")
    index = warc_archive.write_archive(_table(spark, folder, "pages"), f"{where}/bundles", f"{where}/index")
    return warc_archive.read_archive(index, f"{where}/bundles").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Content of a vocabulary's file in a folder of tokenizers, by default ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to tokens and decode them, with digests of both."""
    coded = bpe.encode_and_decode(_table(spark, folder, "documents"), vocabulary())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL, its rules and its aliases."""
    pages = _table(spark, folder, "pages")
    return url_filter.filter_urls(pages, url_filter.alias_links(pages)).select(
        "page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether its quality is good enough to keep it."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, _table(spark, folder, "labels")))
    return quality_rules.judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, from a model that never sees a third of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_groups(_table(spark, folder, "documents"), size=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document or line has already."""
    return substring_dedup.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model that never sees a fifth of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model, sizes = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model, sizes).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(sizes.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences of 1,024 tokens, with a checksum of every piece."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), vocabulary(name=BYTE_VOCABULARY))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
