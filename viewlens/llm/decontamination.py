"""Find benchmark items in documents, also when some characters have changed.

If a passage of n characters occurs in a text with at most e edits, then the
two share at least n + 1 - q(e + 1) of their q-grams, and these lie on e + 1
neighbouring diagonals (the q-gram lemma).  Of q-grams that do not overlap, each
edit destroys at most one, so all but e are shared.  These few are looked up
first, and counted in overlapping bands of diagonals.  Where enough of them meet,
all q-grams are counted, and only regions that reach the bound are aligned,
within the band.

Short passages that overlap are looked for beside the long ones, so that a
document which quotes only a stretch of an item is found too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.words import hash_windows, mix, spans, text_chunks

Q = 8
MAX_EDITS = 0.08
MIN_CHARS = 24  # shorter items must occur unchanged; one edit can turn them into others
PASSAGE_CHARS = 150
EXCERPT_CHARS = 50
EXCERPT_STEP = 25  # any EXCERPT_CHARS + EXCERPT_STEP characters of an item hold a whole excerpt
BLOCK_CHARS = 4_000_000  # of benchmark text that one pass over the documents looks for
MEETINGS = 2_000_000  # of equal q-grams that are held at once
CELLS = 1_000_000  # of a table of places and q-grams
_TABLE_BITS = 22


class Passages(NamedTuple):
    """Passages of a benchmark, and where their q-grams that do not overlap occur."""

    items: list[int]
    starts: list[int]
    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    table: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    short: dict[int, dict[int, list[int]]]  # by length and hash; these must occur unchanged


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row and the offset of each text; letters in lower case, white space as one space."""
    codes = np.frombuffer("".join([t or "" for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.append(0, np.cumsum([len(t or "") for t in texts])).astype(np.int64)
    space = ((codes >= 9) & (codes <= 13)) | (codes == 32) | (codes == 160)
    upper = ((codes >= 65) & (codes <= 90)) | ((codes >= 192) & (codes <= 222) & (codes != 215))
    codes = np.where(space, np.uint32(32), codes + np.uint32(32) * upper)
    kept = np.ones(len(codes), bool)
    kept[1:] = ~(space[1:] & space[:-1])
    kept[offsets[:-1][offsets[:-1] < len(codes)]] = True
    return codes[kept], np.append(0, np.cumsum(kept))[offsets]


def prepare(items: list[tuple[int, str]], max_edits: float = MAX_EDITS) -> Passages:
    """Cut items into passages of at most ``PASSAGE_CHARS`` characters and into overlapping excerpts, and index their q-grams."""
    ids, starts, texts, short = [], [], [], {}
    for item, text in items:
        codes = characters([text.strip()])[0]
        if len(codes) >= MIN_CHARS:
            parts = np.array_split(codes, math.ceil(len(codes) / PASSAGE_CHARS))
            places = [0, *np.cumsum([len(part) for part in parts])[:-1].tolist()]
            if (more := len(codes) - EXCERPT_CHARS) > 0:
                excerpts = np.linspace(0, more, math.ceil(more / EXCERPT_STEP) + 1).astype(int).tolist()
                parts += [codes[at : at + EXCERPT_CHARS] for at in excerpts]
                places += excerpts
            ids += [item] * len(parts)
            starts += places
            texts += parts
        elif len(codes):
            value = int(hash_windows(codes.astype(np.uint64), len(codes))[0])
            short.setdefault(len(codes), {}).setdefault(value, []).append(len(texts))
            ids.append(item)
            starts.append(0)
            texts.append(codes)
    lengths = np.array([len(t) for t in texts], np.int64)
    edits = (lengths * max_edits).astype(np.int64)
    codes = np.concatenate(texts) if texts else np.zeros(0, np.uint32)
    counts = np.where(lengths < MIN_CHARS, 0, lengths // Q)
    place = Q * spans(np.zeros(len(texts), np.int64), counts)
    grams = _grams(codes)[np.repeat(np.cumsum(lengths) - lengths, counts) + place]
    order = np.argsort(grams, kind="stable")
    grams, first = np.unique(grams[order], return_index=True)
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[grams >> np.uint64(64 - _TABLE_BITS)] = True
    passage = np.repeat(np.arange(len(texts)), counts)[order]
    return Passages(ids, starts, texts, edits, lengths // Q - edits, table, grams, np.append(first, len(order)), passage, place[order], short)


def find_passages(texts: list[str | None], known: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, passages and numbers of edits of all passages that occur in the texts."""
    codes, offsets = characters(texts)
    grams = _grams(codes)
    at = np.flatnonzero(known.table[grams >> np.uint64(64 - _TABLE_BITS)])
    gram = np.minimum(np.searchsorted(known.grams, grams[at]), len(known.grams) - 1)
    same = known.grams[gram] == grams[at]
    at, gram = at[same], gram[same]
    counts = known.first[gram + 1] - known.first[gram]
    regions = [_regions(at[a:b], gram[a:b], counts[a:b], known) for a, b in _slices(at, counts)]
    passage, begin = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *regions], axis=1), axis=1)

    rows, found, edits = [], [], []
    cuts = np.append(np.flatnonzero(np.diff(passage, prepend=-1)), len(passage))
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        number, starts = int(passage[first]), begin[first:last]
        text, most = known.texts[number], int(known.edits[number])
        starts = starts[shared_grams(grams, starts, _grams(text)[: len(text) - Q + 1], 2 * most + 2) >= len(text) + 1 - Q * (most + 1)]
        if not len(starts):
            continue
        distances, middle = align(codes, starts, text, most)
        good = distances <= most
        rows.append(np.searchsorted(offsets, middle[good], "right") - 1)
        found.append(np.full(good.sum(), number))
        edits.append(distances[good])
    if exact := find_short(codes, offsets, known):
        row, number = np.array(exact, np.int64).T
        rows.append(row)
        found.append(number)
        edits.append(np.zeros(len(row), np.int64))
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) if x else empty for x in (rows, found, edits))


def _slices(at: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut places in a text so that each part has about ``MEETINGS`` meetings; parts overlap by more than a passage."""
    total, begin, overlap = np.cumsum(counts), 0, 2 * PASSAGE_CHARS
    while begin < len(at):
        end = max(np.searchsorted(total, total[begin] + MEETINGS), np.searchsorted(at, at[begin] + 2 * overlap))
        yield begin, end
        begin = np.searchsorted(at, at[end] - overlap) if end < len(at) else end


def _regions(at: np.ndarray, gram: np.ndarray, counts: np.ndarray, known: Passages) -> np.ndarray:
    """Passages and first diagonals of the bands where enough q-grams meet."""
    entry = spans(known.first[gram], counts)
    passage = known.passage[entry]
    # Two neighbouring strips of e + 1 diagonals hold any e + 1 neighbouring ones.
    width = known.edits[passage] + 1
    strip = (at.repeat(counts) - known.place[entry] + (1 << 20) * width) // width
    strips, shared = np.unique(passage << 42 | strip, return_counts=True)
    # Where only the second of two strips has meetings, the band begins one strip earlier.
    strips, place = np.unique([strips - 1, strips], return_inverse=True)
    both = np.bincount(place.ravel(), np.tile(shared, 2)).astype(np.int64)
    strips = strips[both >= known.needed[strips >> 42]]
    passage = strips >> 42
    return np.array([passage, ((strips & ((1 << 42) - 1)) - (1 << 20)) * (known.edits[passage] + 1)])


def shared_grams(grams: np.ndarray, starts: np.ndarray, own: np.ndarray, width: int) -> np.ndarray:
    """How many q-grams of a passage each band of ``width`` diagonals of the text holds."""
    result = []
    for part in np.array_split(starts, len(starts) * len(own) // CELLS + 1):
        places = part[:, None] + np.arange(len(own))
        equal = np.zeros(places.shape, bool)
        for shift in range(width):
            equal |= grams[np.clip(places + shift, 0, len(grams) - 1)] == own
        result.append(equal.sum(axis=1))
    return np.concatenate(result)


def find_short(codes: np.ndarray, offsets: np.ndarray, known: Passages) -> list[tuple[int, int]]:
    """Rows and passages of the short items that occur unchanged and do not begin or end inside a word."""
    found = set()
    for size, numbers in known.short.items():
        hashes = hash_windows(codes.astype(np.uint64), size)
        places = np.flatnonzero(np.isin(hashes, np.array(list(numbers), np.uint64)))
        rows = np.searchsorted(offsets, places, "right") - 1
        for at, row in zip(places.tolist(), rows.tolist(), strict=True):
            end = at + size
            inside = lambda i: chr(codes[i - 1]).isalnum() and chr(codes[i]).isalnum()
            if end <= offsets[row + 1] and not (at > offsets[row] and inside(at)) and not (end < offsets[row + 1] and inside(end)):
                found |= {(row, number) for number in numbers[int(hashes[at])]}
    return sorted(found)


def align(codes: np.ndarray, starts: np.ndarray, passage: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edit distance of a passage to the best stretch of text near each start, within a band of diagonals, and a place inside that stretch."""
    band = np.arange(-edits, 3 * edits + 2)
    places = starts[:, None] + band
    costs = np.zeros(places.shape, np.int64)
    padded = lambda at: np.where((at >= 0) & (at < len(codes)), codes[np.clip(at, 0, len(codes) - 1)], 0)
    for i, code in enumerate(passage):
        changed = costs + (padded(places + i) != code)
        missing = np.append(costs[:, 1:] + 1, np.full((len(starts), 1), len(passage)), axis=1)
        costs = np.minimum.accumulate(np.minimum(changed, missing) - band, axis=1) + band
    best = costs.argmin(axis=1)
    return costs.min(axis=1), np.clip(starts + band[best] + len(passage) // 2, 0, max(0, len(codes) - 1))


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """Benchmark items (item_id, text) that documents (doc_id, text) hold, as rows (doc_id, item_id, passages, edits).

    Items longer than ``PASSAGE_CHARS`` characters are looked for in parts, and
    in overlapping excerpts, so that every unchanged stretch of 75 or
    more characters is found.  ``passages`` counts the parts found that do not
    overlap and ``edits`` their edits.  Case and
    the kind and amount of white space make no difference.  Items of
    fewer than ``MIN_CHARS`` characters must occur unchanged, as whole words.
    Null and empty texts match nothing.  A large benchmark is split into blocks, each with its own pass over the documents.
    """
    benchmark = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    blocks = math.ceil((benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS) or 1
    schema = "doc_id long, item_id long, start int, chars int, edits int"
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about BLOCK_CHARS characters
        known = docs.sparkSession.sparkContext.broadcast(prepare([tuple(r) for r in rows], max_edits))

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            if not known.value.texts:
                return
            items, starts = np.array(known.value.items, np.int64), np.array(known.value.starts, np.int32)
            chars = np.array([len(t) for t in known.value.texts], np.int32)
            for batch in text_chunks(batches):
                row, passage, edits = find_passages(batch.column("text").to_pylist(), known.value)
                columns = [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (items[passage], starts[passage], chars[passage], edits.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "chars", "edits"])

        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.unionAll(part)
    # A passage may show up in two neighbouring bands, or twice in a text.
    best = found.groupBy("doc_id", "item_id", "start", "chars").agg(F.min("edits").alias("edits"))
    parts = F.array_sort(F.collect_list(F.struct("start", (-F.col("chars")).alias("less"), "edits")))  # the longest of each start first
    none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("passages"), F.lit(0).cast("long").alias("edits"))

    def count(done, part):
        more = F.struct((part["start"] - part["less"]).alias("end"), (done["passages"] + 1).alias("passages"), (done["edits"] + part["edits"]).alias("edits"))
        return F.when(part["start"] >= done["end"], more).otherwise(done)

    counted = best.groupBy("doc_id", "item_id").agg(parts.alias("parts")).withColumn("sums", F.aggregate("parts", none, count))
    return counted.select("doc_id", "item_id", "sums.passages", "sums.edits")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without a doc_id go if any such row holds one."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("__leaked")).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("__leaked")), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each place on; the last places wrap around and match by chance only."""
    values = codes.astype(np.uint64)
    size = 1
    while size < Q:  # Q is a power of two
        values = values * np.uint64(0x9E3779B97F4A7C15) + np.roll(values, -size) * np.uint64(0xC2B2AE3D27D4EB4F + 2 * size)
        size *= 2
    return mix(values)
