"""Rank documents for each text query by lexical score, exactly and without scoring them all.

Documents are indexed block by block.  Every posting list of a block has a
sparse table, which tells the highest impact that a term has in any interval of
documents.  The sum of these maxima over the terms of a query bounds all scores
in the interval.  The search always goes on with the interval of the highest
bound.  It scores the interval's document of maximum impact, splits the interval
there, and stops once no bound reaches the scores already found.

A document scores ``w * (10**9 * tf div (1000 * tf + 12 * m))`` for each term of
the query, in whole numbers: tf counts the term in the document, w is larger for
rare terms and m grows with the document's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.session import saved
from viewlens.llm.words import find_words, hash_words, text_chunks

TOP = 20
BLOCK_CHARS = 4_000_000  # of queries that are answered in one pass over the documents
BLOCK_POSTINGS = 1_000_000  # that one index holds, or those of one document
BATCH = 64  # intervals of a query that are split together
# Terms are runs of letters and digits; all characters beyond ASCII count as letters.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[b for b in range(256) if b > 127 or chr(b).isalnum()]] = 1


class Queries(NamedTuple):
    """Queries as terms: ids, hashes of all terms (sorted), and for each query its term numbers and how often it has each."""

    ids: list[int]
    hashes: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


class Index(NamedTuple):
    """Posting lists of a block, one after the other, in order of their documents."""

    docs: np.ndarray
    keys: np.ndarray  # term number and place of the document, ascending
    first: np.ndarray  # of each term's postings
    highest: list[np.ndarray]  # at [k][i]: highest impact, and its document, of the 2**k postings from i on


def prepare(items: Iterable[tuple[int, str]]) -> Queries:
    """Split queries into terms, and leave out those without any."""
    items = list(items)
    words = find_words(pa.array([text for _, text in items], pa.string()), LETTERS)
    hashes, number = np.unique(hash_words(words, lower=True), return_inverse=True)
    own = [np.unique(number[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    asked = [(item, *terms) for (item, _), terms in zip(items, own, strict=True) if len(terms[0])]
    return Queries([item for item, *_ in asked], hashes, [terms for _, terms, _ in asked], [repeats for *_, repeats in asked])


def count_terms(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Length of each document (doc_id, text) in terms, and which of the given terms it has how often: (doc_id, n_terms, terms, counts)."""
    known = docs.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = known.value
        for batch in text_chunks(batches):
            words = find_words(batch.column("text"), LETTERS)
            found = hash_words(words, lower=True)
            lengths = np.diff(words.first)
            term = np.searchsorted(hashes, found)
            same = np.append(hashes, 0)[term] == found
            pairs, counts = np.unique(np.arange(len(lengths)).repeat(lengths)[same] * len(hashes) + term[same], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(len(lengths) + 1) * len(hashes)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pairs % len(hashes), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def build_index(docs: np.ndarray, lengths: np.ndarray, owner: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int, mean: tuple[int, int]) -> Index:
    """Index postings, given as the document's place, the term and its count.

    ``mean`` holds the number of all documents and of all their terms.
    """
    longer = 75 + 25 * lengths * mean[0] // mean[1]
    impact = 1_000_000_000 * counts // (1000 * counts + 12 * longer[owner])
    keys = terms.astype(np.int64) << 32 | owner
    order = np.argsort(keys)
    keys = keys[order]
    first = np.searchsorted(keys, np.arange(n_terms + 1, dtype=np.int64) << 32)
    highest = [impact[order] << 32 | owner[order]]
    for k in range(int(np.diff(first).max(initial=1)).bit_length() - 1):
        highest.append(np.maximum(highest[-1][: -(1 << k)], highest[-1][1 << k :]))
    return Index(docs, keys, first, highest)


def search(index: Index, terms: np.ndarray, weights: np.ndarray, top: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of the best ``top`` documents for one query, and of all that tie with the last; none scores less than ``least``."""
    found, scores, best = [], [], np.zeros(0, np.int64)
    begin, end = index.first[terms][None], index.first[terms + 1][None]
    bound, place = bounds(index, begin, end, weights)
    while (open_ := bound >= least).any():
        begin, end, bound, place = begin[open_], end[open_], bound[open_], place[open_]
        order = np.argpartition(-bound, BATCH) if len(bound) > BATCH else np.arange(len(bound))
        now, later = order[:BATCH], order[BATCH:]
        wanted = terms.astype(np.int64) << 32 | place[now, None]
        middle = np.searchsorted(index.keys, wanted)
        at = np.minimum(middle, len(index.keys) - 1)
        has = index.keys[at] == wanted
        score = np.where(has, index.highest[0][at] >> 32, 0) @ weights
        found.append(place[now])
        scores.append(score)
        best = np.sort(np.append(best, score))[-top:]
        if len(best) == top:
            least = max(least, int(best[0]))
        begins, ends = np.concatenate([begin[now], middle + has]), np.concatenate([middle, end[now]])
        part_bound, part_place = bounds(index, begins, ends, weights)
        begin, end = np.concatenate([begin[later], begins]), np.concatenate([end[later], ends])
        bound, place = np.append(bound[later], part_bound), np.append(place[later], part_place)
    found, scores = np.concatenate([[], *found]).astype(np.int64), np.concatenate([[], *scores]).astype(np.int64)
    good = scores >= least
    return index.docs[found[good]], scores[good]


def bounds(index: Index, begin: np.ndarray, end: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Limit of all scores in each interval, and its document of maximum impact.

    A row of ``begin`` and ``end`` is an interval: where it lies in the posting
    list of each term.
    """
    size = end - begin
    level = np.frexp(size.astype(np.float64))[1] - 1
    highest = np.zeros(size.shape, np.int64)
    for k in range(level.max(initial=-1) + 1):
        own = np.nonzero(level == k)
        highest[own] = np.maximum(index.highest[k][begin[own]], index.highest[k][end[own] - (1 << k)])
    value = (highest >> 32) * weights
    return value.sum(axis=1), np.take_along_axis(highest, value.argmax(axis=1)[:, None], axis=1)[:, 0] & 0xFFFFFFFF


def rank(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents (doc_id, text) for each query (item_id, text): (item_id, rank, doc_id, score).

    Equal scores rank by ascending doc_id.  A query has fewer rows if fewer
    documents share a term with it, and none if its text is null or holds no
    term.  Documents without terms count for nothing.  Rows without an id are
    left out.  Repeated queries are answered once, repeated documents each have
    a rank.  A large set of queries is split into blocks, each with its own
    pass over the documents.
    """
    docs = docs.where("doc_id is not null")
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS) or 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about BLOCK_CHARS characters
        part = best_of_blocks(docs, prepare([tuple(r) for r in rows]), top)
        found = part if found is None else found.unionAll(part)
    best_first = Window.partitionBy("item_id", "query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def best_of_blocks(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents for each query in each block of documents: (item_id, query, doc_id, score)."""
    counted = saved(count_terms(docs, queries.hashes), "postings")
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs")).toPandas()  # one row for each term of the queries
    frequency = np.zeros(len(queries.hashes), np.int64)
    frequency[held["term"]] = held["docs"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    known = docs.sparkSession.sparkContext.broadcast((queries, weights))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = known.value
        for batch in cut_postings(batches):
            owner = np.arange(batch.num_rows).repeat(pc.list_value_length(batch.column("terms")).to_numpy())
            terms, counts = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            index = build_index(batch.column("doc_id").to_numpy(), batch.column("n_terms").to_numpy(), owner, terms, counts, len(weights), (n_docs, n_terms))
            for number, (item, own, repeats) in enumerate(zip(queries.ids, queries.terms, queries.repeats, strict=True)):
                ids, scores = search(index, own, weights[own] * repeats, top)
                columns = [np.full(len(ids), item), np.full(len(ids), number), ids, scores]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "query", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(answer, "item_id long, query long, doc_id long, score long")


def cut_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``BLOCK_POSTINGS`` postings, or one longer document."""
    for batch in batches:
        part = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy().astype(np.int64)) // BLOCK_POSTINGS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    return rank(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
