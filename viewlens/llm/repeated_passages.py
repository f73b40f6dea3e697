"""Remove passages that an earlier document, or an earlier place, already holds.

Every window of a fixed number of words gets a Rabin-Karp hash.  Windows are
dealt out by hash, so that equal ones meet in one task, and all but the
earliest of them mark their words.  Overlapping marks merge into maximal
intervals, which are cut from the text.

Windows far outnumber documents.  They therefore travel packed: one row holds
the windows of many documents that belong to one bucket of hashes.  A task
sends each hash once, however often it has met it, which keeps the buckets of
very common passages small.  What a bucket finds travels back packed as well.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.llm.words import find_words, hash_windows, hash_words, mix, spans, text_chunks

WINDOW = 20
BUCKET_BYTES = 16 << 20  # text whose windows one bucket holds, on average
PACKED = "bucket int, docs binary, counts binary, starts binary, hashes binary"


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """First words of all windows whose words also start earlier, as rows (doc_id, starts).

    Earlier means in a document with a smaller doc_id, or before in the same
    one.  A document with any has one row.  Rows without a doc_id or text take no
    part.  Rows that share a doc_id count as one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(size / BUCKET_BYTES) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            batch = batch.sort_by("doc_id")
            ids = batch.column("doc_id").to_numpy()
            words = find_words(batch.column("text"))
            counts = np.maximum(np.diff(words.first) - window + 1, 0)
            doc, start = ids.repeat(counts), spans(np.zeros(len(ids), np.int64), counts)
            hashes = hash_windows(hash_words(words), window)[spans(words.first[:-1], counts)]
            _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
            again = (doc != doc[first][group]) | (start != start[first][group])
            if again.any():
                yield _packed(int(ids[0] % buckets), doc[again], start[again], None)
            first.sort()
            bucket = (hashes[first] & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            first, bucket = first[order], bucket[order]
            for a, b in _runs(bucket):
                part = first[a:b]
                yield _packed(int(bucket[a]), doc[part], start[part], hashes[part])

    def compare(table: pa.Table) -> pa.Table:
        known, found = [], []
        for row in table.to_batches(max_chunksize=1):
            ids, counts, starts = _planes(row[1], np.int64), _planes(row[2], np.uint32), _planes(row[3], np.uint32)
            if row.column(4).null_count:
                known.append((ids.repeat(counts), starts))
            else:
                found.append((ids.repeat(counts), starts, _planes(row[4], np.uint64, 7)))
        if found:
            doc, start, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(hashes)
            equal = np.append(False, hashes[order[1:]] == hashes[order[:-1]])
            order = order[equal | np.append(equal[1:], False)]
            order = order[np.lexsort((start[order], doc[order], hashes[order]))]
            doc, start, hashes = doc[order], start[order], hashes[order]
            place = np.arange(len(order))
            first = np.maximum.accumulate(np.where(np.append(True, hashes[1:] != hashes[:-1])[: len(order)], place, 0))
            again = (doc != doc[first]) | (start != start[first])
            known.append((doc[again], start[again]))
        doc, start = (np.concatenate(x) for x in zip(*known, strict=True))
        part = (mix(doc.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((start, doc, part))
        doc, start, part = doc[order], start[order], part[order]
        rows = [_packed(int(part[a]), doc[a:b], start[a:b], None) for a, b in _runs(part)]
        return pa.Table.from_batches(rows or [_packed(0, doc, start, None).slice(0, 0)])

    def gather(table: pa.Table) -> pa.Table:
        rows = [(_planes(row[1], np.int64).repeat(_planes(row[2], np.uint32)), _planes(row[3], np.uint32)) for row in table.to_batches(max_chunksize=1)]
        doc, start = (np.concatenate(x) for x in zip(*rows, strict=True))
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order].astype(np.int32)
        cuts = np.array([a for a, _ in _runs(doc)], np.int32)
        starts = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(doc)).astype(np.int32)), pa.array(start))
        return pa.table([pa.array(doc[cuts]), starts], ["doc_id", "starts"])

    repeats = docs.mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(compare, PACKED)
    return repeats.groupBy("bucket").applyInArrow(gather, "doc_id long, starts array<int>")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut repeated passages from the text and add ``n_words`` and ``removed``.

    ``removed`` lists the maximal intervals that were cut, as (start, end) in
    words with an exclusive end.  The words left are joined by one space.  A
    null or empty text becomes an empty one.  Columns named ``n_words`` or
    ``removed`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "n_words", "removed")]
    starts = repeated_windows(docs, window).toDF("__doc", "__starts")
    joined = docs.select(*kept, "text").join(starts, F.col("doc_id") == F.col("__doc"), "left").drop("__doc")
    interval = T.StructType().add("start", "integer").add("end", "integer")
    schema = T.StructType([docs.schema[c] for c in kept]).add("text", "string").add("n_words", "long").add("removed", T.ArrayType(interval))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = find_words(batch.column("text"))
            texts, removed = _cut(words, batch.column("__starts"), window)
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, texts, pa.array(np.diff(words.first)), removed], schema.names)

    return joined.mapInArrow(cut, schema)


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of words, how many of them repeat an earlier passage, and a digest of the rest."""
    docs = without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return docs.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def _cut(words, starts: pa.Array, window: int) -> tuple[pa.Array, pa.Array]:
    """The texts without the words that repeated windows cover, and the intervals of those words."""
    n_docs = len(words.first) - 1
    n_starts = np.array([len(s) if s.is_valid else 0 for s in starts], np.int64)
    first = starts.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + words.first[:-1].repeat(n_starts)
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + window, -1)
    covered = np.cumsum(change[:-1]) > 0

    doc = np.arange(n_docs).repeat(np.diff(words.first))
    fresh = np.append(True, doc[1:] != doc[:-1])[: len(doc)]
    begins = np.flatnonzero(covered & (fresh | ~np.append(False, covered[:-1])[: len(doc)]))
    ends = np.flatnonzero(covered & (np.append(fresh[1:], True) | ~np.append(covered[1:], False))[: len(doc)]) + 1
    offset = words.first[doc[begins]]
    intervals = pa.StructArray.from_arrays([pa.array((x - offset).astype(np.int32)) for x in (begins, ends)], ["start", "end"])
    removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.first).astype(np.int32)), intervals)

    left = np.flatnonzero(~covered)
    last = np.append(doc[left][1:] != doc[left][:-1], True)[: len(left)]
    lengths = words.ends[left] - words.starts[left] + ~last  # all but a text's last word bring a space
    data = np.append(words.data, np.uint8(32))[spans(words.starts[left], lengths)]
    after = np.cumsum(lengths)
    data[after[~last] - 1] = 32
    offsets = np.append(0, after)[np.searchsorted(left, words.first)].astype(np.int64)
    return pa.LargeStringArray.from_buffers(n_docs, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string()), removed


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of equal values."""
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)] if len(values) else [0]
    return list(itertools.pairwise(cuts))


def _packed(bucket: int, doc: np.ndarray, start: np.ndarray, hashes: np.ndarray | None) -> pa.RecordBatch:
    runs = np.array(_runs(doc), np.int64).reshape(-1, 2)
    cuts, counts = runs[:, 0], runs[:, 1] - runs[:, 0]
    values = [_bytes(doc[cuts]), _bytes(counts.astype(np.uint32)), _bytes(start.astype(np.uint32)), None if hashes is None else _bytes(hashes, 7)]
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), *(pa.array([v], pa.binary()) for v in values)], ["bucket", "docs", "counts", "starts", "hashes"])


def _bytes(values: np.ndarray, upper: int | None = None) -> bytes:
    """All first bytes of the numbers, then all second ones and so on, which Spark compresses well; ``upper`` keeps only so many of the highest."""
    planes = values.view(np.uint8).reshape(len(values), -1).T
    return planes[-upper if upper else 0 :].tobytes()


def _planes(column: pa.Array, kind: type, upper: int | None = None) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(column[0].as_buffer(), np.uint8).reshape(upper or size, -1)
    result = np.zeros((planes.shape[1], size), np.uint8)
    result[:, size - len(planes) :] = planes.T
    return result.view(kind).ravel()
