"""Select documents that resemble good ones, by importance resampling.

Two generative models of hashed words and word pairs are counted: one over
documents labelled good, one over all raw text.  The sum of a document's log ratios is its log
importance weight.  Documents are then drawn without replacement by adding
Gumbel noise to the weights and keeping the k largest sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.session import saved
from viewlens.llm.words import PUNCTUATED, find_words, hash_windows, hash_words, text_chunks

BITS = 20  # the models have 2**20 hash buckets, one half for words and one for pairs
SLICE = 1 << 14  # buckets that travel in one row
TARGET_ROWS = 50_000
REPEATS = 4
MIN_EVIDENCE = (2.5, 12.0)  # for words and for pairs; pairs of a copied passage all deviate together, so they need far more
MIN_WEIGHT = -3.0
TEMPERATURE = 0.25


class Selection(NamedTuple):
    """What decides about a document: the log ratio of each bucket, and the smallest noisy weight that is kept."""

    ratios: np.ndarray
    threshold: float
    temperature: float


def document_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row and bucket, one for each distinct n-gram of a text, in order.

    Words are in lower case, with punctuation apart.  From the fourth on, equal
    words in a row count as marks of repetition instead, one mark for each
    doubling of the run.
    """
    words = find_words(texts, PUNCTUATED)
    hashes = hash_words(words, lower=True)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    place = np.arange(len(hashes))
    changed = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[: len(hashes)]
    run = place - np.maximum.accumulate(np.where(changed, place, 0))
    marks = run >= REPEATS - 1
    word_buckets = np.where(marks, np.log2(run + 1), hashes >> np.uint64(65 - BITS)).astype(np.int64)
    inside = np.flatnonzero((row[1:] == row[:-1]) & ~marks[1:])
    pair_buckets = (hash_windows(hashes, 2)[inside] >> np.uint64(65 - BITS)).astype(np.int64) | 1 << (BITS - 1)
    found = np.unique(np.append(row << BITS | word_buckets, row[inside] << BITS | pair_buckets))
    return found >> BITS, found & ((1 << BITS) - 1)


def fit_ratios(docs: DataFrame, good_ids: DataFrame, target_rows: int = TARGET_ROWS, min_evidence: tuple[float, float] = MIN_EVIDENCE) -> np.ndarray:
    """Log ratio of the target and raw models for each bucket.

    The raw model counts every document.  The target model counts at most
    ``target_rows`` of the documents in ``good_ids``, drawn by a hash of the
    id.  A bucket whose count differs from the expected one by fewer than
    ``min_evidence`` standard deviations (for words, for pairs) has ratio 0, so that long documents
    do not gather noise.
    """
    target = good_ids.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows)
    marked = docs.select("doc_id", "text").join(F.broadcast(target.withColumn("good", F.lit(True))), "doc_id", "left").select("text", "good")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last slice holds the numbers of documents.
        totals = np.zeros((2, (1 << BITS) + SLICE), np.int64)
        for batch in text_chunks(batches):
            good = batch.column("good").is_valid().to_numpy(zero_copy_only=False)
            row, bucket = document_buckets(batch.column("text"))
            totals[0, : 1 << BITS] += np.bincount(bucket, minlength=1 << BITS)
            totals[1, : 1 << BITS] += np.bincount(bucket[good[row]], minlength=1 << BITS)
            totals[:, 1 << BITS] += [len(good), good.sum()]
        yield from _slices(dict(enumerate(totals.reshape(2, -1, SLICE).transpose(1, 0, 2))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64).reshape(2, -1)
        yield from _slices(totals)

    rows = marked.mapInArrow(count, "part int, counts binary").repartition("part").mapInArrow(add, "part int, counts binary").collect()
    counts = np.zeros((2, (1 << BITS) + SLICE), np.int64)
    for part, data in rows:  # as many rows as the model has slices
        counts[:, part * SLICE : (part + 1) * SLICE] = np.frombuffer(data, np.int64).reshape(2, -1)
    (raw, good), (n_raw, n_good) = counts[:, : 1 << BITS], counts[:, 1 << BITS]
    expected = raw * (n_good / max(1, n_raw))
    ratios = np.log((good + 0.5) / (expected + 0.5))
    ratios[np.abs(good - expected) < np.repeat(min_evidence, 1 << (BITS - 1)) * np.sqrt(expected + 1)] = 0
    return ratios.astype(np.float32)


def with_weight(docs: DataFrame, ratios: np.ndarray, text: str = "text", output: str = "log_weight") -> DataFrame:
    """Add each document's log importance weight; without text it is 0."""
    kept = [c for c in docs.columns if c != output]
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, text):
            row, bucket = document_buckets(batch.column(text))
            weights = np.bincount(row, shared.value[bucket], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(weights, pa.float64())], [*kept, output])

    return docs.select(kept).mapInArrow(weigh, T.StructType([docs.schema[c] for c in kept]).add(output, "double"))


def noisy_weight(temperature: float = TEMPERATURE, weight: str = "log_weight") -> Column:
    """The log weight plus Gumbel noise that depends on the document's id alone, so a repeated task draws the same."""
    uniform = (F.xxhash64("doc_id", F.lit("gumbel")).bitwiseAND(2**52 - 1) + F.lit(0.5)) / float(2**52)
    return F.col(weight) - F.lit(temperature) * F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, bins: int = 1000) -> float:
    """The k-th largest of a column of numbers, found by counting in ever narrower bins."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(name) - low) / width), F.lit(bins - 1))
        inside = values.where(F.col(name).between(low, high)).groupBy(place.alias("bin"))
        for row in sorted(inside.agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).collect(), reverse=True):
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def fit_selection(docs: DataFrame, good_ids: DataFrame, rows: int | None = None, temperature: float = TEMPERATURE) -> tuple[Selection, DataFrame]:
    """Decide which documents to draw, and give all weights as (doc_id, log_weight).

    By default as many rows are drawn as have a log weight of ``MIN_WEIGHT`` or
    more.  Rows that tie with the last one drawn are drawn too.
    """
    ratios = fit_ratios(docs, good_ids)
    weights = saved(with_weight(docs.select("doc_id", "text"), ratios).select("doc_id", "log_weight"), "weights")
    rows = weights.where(F.col("log_weight") >= MIN_WEIGHT).count() if rows is None else rows
    threshold = kth_largest(weights.select(noisy_weight(temperature).alias("key")), rows) if rows else float("inf")
    return Selection(ratios, threshold, temperature), weights


def select(docs: DataFrame, selection: Selection) -> DataFrame:
    """The documents that were drawn, with their columns as they were."""
    weight = "__log_weight"
    weighted = with_weight(docs, selection.ratios, output=weight)
    return weighted.where(noisy_weight(selection.temperature, weight) >= selection.threshold).select(docs.columns)


def good_documents(labels: DataFrame) -> DataFrame:
    """Ids labelled as of good quality and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its log importance weight and whether the resampling keeps it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    selection, weights = fit_selection(docs, good_documents(spark.read.parquet(f"{folder}/labels.parquet")))
    return weights.withColumn("kept", noisy_weight(selection.temperature) >= selection.threshold)


def _slices(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for part, counts in parts.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["part", "counts"])
