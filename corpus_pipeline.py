"""Turn raw documents into training data, one table per stage.

Rejects documents unlike good ones, keeps one of each group of
near-duplicates, drops documents that hold benchmark items, blanks out secrets
and encodes what is left.

Every stage takes documents with nulls, repeated rows and no rows at all.  A null
text counts as empty.  Rows that share a doc_id are one document, of which one row
stays; rows without a doc_id are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import decontamination, importance_resampling, lsh_forest, piece_tokenizer, secret_scan
from viewlens.session import saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good."""
    good = importance_resampling.good_documents(spark.read.parquet(f"{folder}/labels.parquet"))
    selection, _ = importance_resampling.fit_selection(docs, good)
    return importance_resampling.select(docs, selection)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates, and all that have none, each once."""
    groups = saved(lsh_forest.near_duplicate_groups(docs).where("doc_id is not null"), "groups")
    same = F.col("doc_id") == F.col("__id")
    # The copies grow with the documents, so they are never broadcast.
    kept = docs.join(groups.where("not kept").select(F.col("doc_id").alias("__id")).hint("merge"), same, "left_anti")
    repeated = groups.groupBy(F.col("doc_id").alias("__id")).agg(F.count("*").alias("rows")).where("rows > 1").select("__id")
    if repeated.isEmpty():  # as in most corpora; then no text has to move for this
        return kept
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their piece ids."""
    return piece_tokenizer.with_tokens(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secrets", blank_out_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
