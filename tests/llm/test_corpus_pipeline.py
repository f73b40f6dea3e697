"""The stages of the corpus pipeline, one by one and in a row.  Odd rows and secrets here are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from viewlens.llm import decontamination, lsh_forest
from viewlens.session import new_work_dir

KEY = "AKIA" + "Z7Q4M2X9" * 2
PROSE = "The committee met on Tuesday to discuss the new library building and its cost to the town over ten years"


@pytest.fixture(scope="module")
def folder(spark, data_dir):
    """A small corpus with nulls, repeated rows, copies, a leaked item and a secret."""
    source = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    out = new_work_dir(spark, "corpus")
    item = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").orderBy("item_id").first().text
    texts = [(900_001, None), (900_002, ""), (900_003, PROSE), (900_004, PROSE), (900_003, PROSE), (None, "no id"), (None, "no id"), (900_005, f"Question: {item}"), (900_006, f"The new key is {KEY} as of today")]
    odd = spark.createDataFrame(texts, "doc_id long, text string")
    odd = odd.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"), F.length("text").cast(source.schema["n_chars"].dataType).alias("n_chars"))
    source.unionByName(odd).write.parquet(f"{out}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").write.parquet(f"{out}/{table}.parquet")
    return out


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_one_document_of_each_group_stays_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    groups = lsh_forest.near_duplicate_groups(docs.where("doc_id is not null"))
    assert ids(kept) == [*sorted({r.component_id for r in groups.collect()}), None, None]
    assert kept.columns == docs.columns
    assert {900_001, 900_002, 900_003} <= set(ids(kept)) and 900_004 not in ids(kept)


def test_leaks_go_and_secrets_are_blanked_out(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    leaked = {r.doc_id for r in decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).collect()}
    assert 900_005 in leaked
    assert ids(corpus_pipeline.drop_benchmark_documents(spark, docs, folder)) == [i for i in ids(docs) if i not in leaked]
    clean = corpus_pipeline.blank_out_secrets(spark, docs, folder)
    assert clean.columns == docs.columns and ids(clean) == ids(docs)
    row = clean.where("doc_id = 900006").first()
    assert (row.text, row.n_chars) == ("The new key is [secret] as of today", 35)


def test_quality_stage_keeps_rows_as_they_are(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, folder)
    assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert kept.exceptAll(docs).isEmpty()


def test_whole_pipeline(spark, folder):
    docs, result = spark.read.parquet(f"{folder}/documents.parquet"), corpus_pipeline.run(spark, folder)
    kept = [i for i in ids(result) if i is not None]
    assert 0 < len(kept) == len(set(kept)) and set(kept) <= set(ids(docs))
    assert 900_004 not in kept and 900_005 not in kept
    assert result.where(F.col("text").contains(KEY)).isEmpty()
    assert not set(docs.columns) - set(result.columns)


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
