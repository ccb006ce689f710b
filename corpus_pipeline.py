"""The corpus pipeline: from raw documents to tokens for training a language model.

Each stage takes the session, the documents that its predecessor kept and the
folder with the other tables (labels, benchmark).  All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.llm import bpe, decontamination, ngram_join, substring_dedup, toxicity
from riskforge.llm.queries import TOXIC, vocabulary
from riskforge.session import materialize, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, finds toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.score(docs, model, "_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC).select(*docs.columns)


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number that no other row has and that grows with doc_id.

    It is the doc_id itself if every row has one of its own.  Otherwise the rows
    are numbered in order, those without doc_id last, and written once: numbers
    given anew in each read could differ.
    """
    shared = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if shared.isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    in_order = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    return materialize(in_order.withColumn("_row", F.monotonically_increasing_id()), "rows")


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles: the smallest doc_id.

    Only texts decide: rows without doc_id, or with the same one, are documents of their own.
    """
    rows = number_rows(docs)
    groups = ngram_join.similar_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left.

    Texts without such a passage keep their white space.
    """
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    rows = number_rows(docs).select(F.col("_row").alias("doc_id"), "text", F.struct(*others).alias("_others"))
    found = substring_dedup.remove_repeats(rows, ["text", "_others"]).where("n_removed = 0 or kept <> ''")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[columns.get(c, F.col(f"_others.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = number_rows(docs)
    leaks = decontamination.find_contamination(rows.select(F.col("_row").alias("doc_id"), "text"),
                                               spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit > 0")
    return rows.join(leaks.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe.encode_and_decode(docs, vocabulary()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("repeated passages", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    where = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{where}/{number}")
        docs = spark.read.parquet(f"{where}/{number}")
    return docs
