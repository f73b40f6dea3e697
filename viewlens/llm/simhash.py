"""Group near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint has 64 bits; each is 1 if it is set in over half of the hashes of
a document's word shingles.  Documents whose fingerprints differ in few bits are
linked.

Fingerprints are compared in tiles: sorted by their number of set bits, cut into
tiles, and each tile held against others with exclusive-or and bit counts.  Two
fingerprints differ in at least as many bits as their numbers of set bits do, so
tiles further apart than the radius are skipped.

Two fingerprints that differ in at most r bits agree in whole parts: of any n
parts, n - r are equal.  So only fingerprints that agree in such parts are put
together, which loses no link and keeps the work from growing with the square of
the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viewlens.operators.components import connected_components
from viewlens.session import saved
from viewlens.llm.words import find_words, spans, text_chunks

WORDS = 5
RADIUS = 4
SEED = 42
TILE = 256  # fingerprints that are compared with another tile at once
GROUP = 2048  # fingerprints that a task compares with each other, or with as many others
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def fingerprints(texts: pa.Array, words: int = WORDS) -> np.ndarray:
    """SimHash of each text: of its shingles of ``words`` words, repeats included, joined by spaces, with A-Z in lower case.

    A text of fewer words has one shingle, its whole sequence; the fingerprint
    of a text without words, or null, is 0.
    """
    found = find_words(texts)
    counts = np.diff(found.first)
    sizes = found.ends - found.starts + 1
    begins = np.cumsum(sizes) - sizes
    result = np.zeros(len(counts), np.uint64)
    if not len(sizes):
        return result
    # All words one after the other, each followed by one space.
    joined = LOWER[found.data[np.minimum(spans(found.starts, sizes), len(found.data) - 1)]]
    joined[begins + sizes - 1] = 32
    joined = joined.tobytes()
    shingles = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    first = spans(found.first[:-1], shingles)
    last = np.minimum(first + words, found.first[1:].repeat(shingles)) - 1
    bounds = zip(begins[first].tolist(), (begins + sizes - 1)[last].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in bounds), np.uint64, len(first))
    full = np.flatnonzero(shingles)
    starts = (np.cumsum(shingles) - shingles)[full]
    for bit in np.arange(64, dtype=np.uint64):
        ones = np.add.reduceat((hashes >> bit & np.uint64(1)).astype(np.uint8), starts, dtype=np.int64)
        result[full] |= (2 * ones > shingles[full]).astype(np.uint64) << bit
    return result


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all fingerprints of two sets that differ in at most ``radius`` bits, found tile by tile."""
    a, b = (np.argsort(np.bitwise_count(side), kind="stable") for side in (left, right))
    ones_a, ones_b = np.bitwise_count(left)[a].astype(np.int64), np.bitwise_count(right)[b].astype(np.int64)
    found = [np.zeros((2, 0), np.int64)]
    for i in range(0, len(a), TILE):
        tile = a[i : i + TILE]
        near = np.searchsorted(ones_b, [ones_a[i] - radius, ones_a[i + len(tile) - 1] + radius + 1])
        for j in range(near[0], near[1], TILE):
            other = b[j : min(j + TILE, near[1])]
            x, y = np.nonzero(np.bitwise_count(left[tile, None] ^ right[other]) <= radius)
            found.append(np.array([tile[x], other[y]]))
    return tuple(np.concatenate(found, axis=1))


def shared_parts(count: int, radius: int) -> list[int]:
    """Masks such that any two fingerprints within ``radius`` bits are equal under one of them.

    The more fingerprints there are, the more bits each mask keeps, so that
    about ``GROUP`` of them or fewer agree by chance.
    """
    for parts in range(radius + 1, 65):
        edges = [64 * i // parts for i in range(parts + 1)]
        if count >> (64 * (parts - radius) // parts) <= GROUP:
            break
    pieces = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(parts)]
    return [sum(chosen) for chosen in combinations(pieces, parts - radius)]


def linked_documents(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (u, v) between documents (doc_id, fingerprint), enough to connect all whose fingerprints differ in at most ``radius`` bits.

    Groups that agree in the same parts share a task while they are small.  A
    large group is cut by numbers of set bits, and its pieces meet two by two.
    """
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    masks = shared_parts(prints.count(), radius)
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask)).cast("long")).alias("part")) for i, mask in enumerate(masks)))
    placed = prints.select("doc_id", "fingerprint", F.bit_count("fingerprint").alias("ones"), F.explode(keys).alias("key")).select("doc_id", "fingerprint", "ones", "key.*")
    same = ["mask", "part"]
    counts = placed.groupBy(*same, "ones").agg(F.count("*").alias("n"))
    counts = counts.withColumn("size", F.sum("n").over(Window.partitionBy(*same))).where("size > 1")
    counts = saved(counts.withColumn("before", F.sum("n").over(Window.partitionBy(*same).orderBy("ones")) - F.col("n")), "sizes")

    groups = (counts.where(F.col("size") <= GROUP).agg(F.sum("n")).first()[0] or 0) // GROUP + 1
    small = counts.where(F.col("size") <= GROUP).select(*same).distinct()
    whole = [F.lit(-1).cast("long").alias(name) for name in ("piece", "a", "b")]
    small = placed.join(small.hint("merge"), same).select("doc_id", "fingerprint", F.lit(-1).alias("mask"), F.pmod(F.xxhash64(*same), F.lit(groups)).alias("part"), *whole)

    large = counts.where(F.col("size") > GROUP)
    piece = F.floor((F.col("before") + F.pmod(F.xxhash64("fingerprint"), "n")) / GROUP)
    cut = placed.join(large.hint("merge"), [*same, "ones"]).select("doc_id", "fingerprint", *same, "ones", piece.alias("piece"))
    pieces = cut.groupBy(*same, "piece").agg(F.min("ones").alias("least"), F.max("ones").alias("most"))
    one, two = pieces.toDF(*same, "a", "a_least", "a_most"), pieces.toDF(*same, "b", "b_least", "b_most")
    meet = one.join(two, same).where(F.expr(f"a <= b AND b_least <= a_most + {radius}")).select(*same, "a", "b")
    sides = meet.select(*same, F.explode(F.array_distinct(F.array("a", "b"))).alias("piece"), "a", "b")
    large = cut.join(sides.hint("merge"), [*same, "piece"]).select("doc_id", "fingerprint", *same, "piece", "a", "b")

    def compare(table: pa.Table) -> pa.Table:
        ids, values = table.column("doc_id").to_numpy(), table.column("fingerprint").to_numpy().view(np.uint64)
        piece, a, b = (table.column(name).to_numpy() for name in ("piece", "a", "b"))
        left, right = np.flatnonzero(piece == a), np.flatnonzero(piece == b)
        x, y = close_pairs(values[left], values[right], radius)
        nodes, ends = np.unique(ids[[left[x], right[y]]], return_inverse=True)
        x, y = ends.reshape(2, -1)
        # A link from each document to the smallest that it leads to says as much as all links.
        least, before = np.arange(len(nodes)), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, x, before[y])
            np.minimum.at(least, y, before[x])
        moved = least != np.arange(len(nodes))
        return pa.table([nodes[moved], nodes[least[moved]]], ["u", "v"])

    return small.unionAll(large).groupBy("mask", "part", "a", "b").applyInArrow(compare, "u long, v long")


def similar_documents(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint of each document (doc_id, text) and its group: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included.  Texts without words share fingerprint 0 and are linked like
    all others.  Rows without a doc_id have a fingerprint but no component; rows
    that share a doc_id keep their own fingerprints.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fingerprints(batch.column("text"), words).view(np.int64))], ["doc_id", "fingerprint"])

    signed = saved(docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, fingerprint long"), "fingerprints")
    firsts = saved(signed.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "firsts")
    found = connected_components(linked_documents(firsts, radius))
    firsts = firsts.join(found.hint("merge"), F.col("doc_id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    rows = signed.join(firsts.hint("merge"), "fingerprint", "left")
    text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return rows.select("doc_id", text.alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents with similar fingerprints, by shingles of four words."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), words=4)
