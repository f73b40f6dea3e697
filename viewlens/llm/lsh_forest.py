"""Find groups of near-duplicate documents with an LSH forest.

Each document has a long MinHash signature of its word shingles.  Every tree of
the forest is a sorted order of all documents by another part of the signature,
so documents that share a long prefix lie side by side.  Neighbours that agree
in at least ``PREFIX`` values are candidates.  Where documents are dense,
neighbours share far more than that; where they are sparse, the short prefix
still joins them.

Candidates only say which documents to compare.  Connected candidates are put
into blocks and compared by their whole shingle sets, until no two documents of
a group can be similar without being connected.

Joins with tables that grow with the documents ask for a merge join, so that
none of these tables is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators.components import connected_components
from viewlens.session import saved
from viewlens.llm.words import find_words, hash_windows, hash_words, mix, text_chunks

WORDS = 5
PERCENT = 80
TREES = 32
PREFIX = 6
TAIL = 24  # further values by which a tree is sorted, five bits of each
MIN_EQUAL = 16  # of these, how many candidates share at least
PACK = 128  # documents of small groups that are compared together
BLOCK = 512  # documents of a large group in one block
ANCHORS = 64  # documents of a large group that are compared with all its blocks, about


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of all texts, sorted within each text, and how many each text has.

    Letters A-Z count as lower case.  A text of fewer words than ``size`` has
    one shingle, its whole sequence; one without words has none.
    """
    words = find_words(texts)
    counts = np.diff(words.first)
    own = hash_words(words, lower=True)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = np.zeros(len(own), np.uint64)
    hashes[: max(0, len(own) - size + 1)] = hash_windows(own, size)
    for i in short:
        first, last = words.first[i], words.first[i + 1]
        hashes[first] = hash_windows(np.append(own[first:last], np.zeros(size - (last - first), np.uint64)), size)[0]
    text = np.arange(len(counts)).repeat(counts)
    place = np.arange(len(own)) - words.first[text]
    valid = place <= np.maximum(counts - size, 0)[text]
    hashes, text = hashes[valid], text[valid]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
    return hashes[new], np.bincount(text[new], minlength=len(counts))


def with_signatures(docs: DataFrame, words: int) -> DataFrame:
    """Size, hash and signature of each document's shingle set: (doc_id, n_shingles, set_hash, signature)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(2).integers(0, 2**63, (2, TREES * PREFIX), np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in text_chunks(batches):
            hashes, sizes = shingle_sets(batch.column("text"), words)
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sizes), TREES * PREFIX), np.uint64)
            whole = np.zeros((len(sizes), 2), np.uint64)
            if len(full):
                begins = (np.cumsum(sizes) - sizes)[full]
                for i, (change, factor) in enumerate(factors.T):
                    signature[full, i] = np.minimum.reduceat((hashes ^ change) * factor, begins)
                whole[full, 0] = np.add.reduceat(mix(hashes), begins)
                whole[full, 1] = np.add.reduceat(mix(hashes + np.uint64(1)), begins)
            # Per tree a hash of its prefix, then five bits of every value.
            trees = mix(signature).reshape(len(sizes), TREES, PREFIX)
            prefix = np.zeros(trees.shape[:2], np.uint64)
            for i in range(PREFIX):
                prefix = mix(prefix * np.uint64(3) + trees[:, :, i])
            bits = (mix(signature) >> np.uint64(59)).astype(np.uint8)
            packed = [p.tobytes() + b.tobytes() for p, b in zip(prefix, bits, strict=True)]
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([w.tobytes() for w in whole], pa.binary()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_hash", "signature"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_hash binary, signature binary")


def candidates(signatures: DataFrame) -> DataFrame:
    """Pairs (u, v) of documents that are neighbours in some tree and agree in enough values.

    Two neighbours that fall into different partitions are missed in that tree
    only; true near-duplicates are neighbours in about ten.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            prefix = rows[:, : TREES * 8].copy().view(np.int64)
            bits = rows[:, TREES * 8 :].astype(np.int64)
            ids = batch.column("doc_id").to_numpy()
            for tree in range(TREES):
                tail = np.roll(bits, -(tree + 1) * PREFIX, axis=1)[:, :TAIL].reshape(len(ids), 2, -1)
                keys = sum(tail[:, :, i] << (5 * (TAIL // 2 - 1 - i)) for i in range(TAIL // 2))
                # The tree's number makes equal prefixes of different trees differ.
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (prefix[:, tree] ^ tree, keys[:, 0], keys[:, 1], ids)], ["prefix", "high", "low", "doc_id"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((4, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([last, [c.to_numpy() for c in batch.columns]], axis=1)
            last = rows[:, -1:]
            near = np.flatnonzero((rows[0, 1:] == rows[0, :-1]) & (rows[3, 1:] != rows[3, :-1]))
            differ = rows[1:3, near] ^ rows[1:3, near + 1]
            equal = sum(((differ >> (5 * i)) & 31 == 0).sum(axis=0) for i in range(TAIL // 2))
            near = near[equal >= MIN_EQUAL] if len(near) else near
            yield pa.RecordBatch.from_arrays([pa.array(rows[3, near]), pa.array(rows[3, near + 1])], ["u", "v"])

    placed = signatures.select("doc_id", "signature").mapInArrow(place, "prefix long, high long, low long, doc_id long")
    order = ["prefix", "high", "low", "doc_id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(neighbours, "u long, v long")


def exact_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the documents of each group (node, component) and link those whose similarity is at least ``percent``.

    Returns (u, v) with enough links to connect what is similar.  Small groups
    share a task.  A large one is dealt out in blocks, and a few of its
    documents, its anchors, are compared with every block.  That connects
    most near copies.  What is still apart from the largest cluster is then
    compared with all the rest, so that work grows with the square of only
    these documents.  No task holds more than two blocks, or a block and the anchors.
    """
    groups = saved(groups, "groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    packs = (sizes.where(F.col("size") <= PACK).agg(F.sum("size")).first()[0] or 0) // PACK + 1
    placed = groups.join(sizes, "component").withColumnRenamed("node", "doc_id")
    texts = saved(docs.select("doc_id", "text").join(placed.hint("merge"), "doc_id"), "grouped-texts")
    small, n_blocks = F.col("size") <= PACK, F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), n_blocks).cast("int")
    anchor = F.pmod(F.xxhash64("doc_id", F.lit("anchor")), F.ceil(F.col("size") / ANCHORS)) == 0
    pack = F.when(small, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.col("component"))
    blocks = F.when(small, F.array(F.lit(-1))).when(anchor, F.sequence(F.lit(0), n_blocks - 1)).otherwise(F.array(block))
    near = saved(compared(texts.select("doc_id", "text", pack.alias("pack"), F.explode(blocks).alias("a"), F.lit(0).alias("b")), words, percent), "near")

    large = texts.where(F.col("size") > BLOCK)
    members = placed.where(F.col("size") > BLOCK)
    clusters = connected_components(near.join(members.select(F.col("doc_id").alias("u")).hint("merge"), "u", "left_semi"))
    clusters = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    members = saved(members.join(clusters.hint("merge"), "doc_id", "left").withColumn("cluster", F.coalesce("cluster", "doc_id")), "clusters")
    counts = members.groupBy("component", "cluster").agg(F.count("*").alias("n"))
    largest = counts.groupBy("component").agg(F.max(F.struct("n", "cluster")).alias("largest"), F.sum("n").alias("all"))
    largest = largest.select("component", "largest.cluster", F.ceil((F.col("all") - F.col("largest.n")) / BLOCK).cast("int").alias("n_apart")).where("n_apart > 0")
    # Blocks of documents that are apart come first, those of the largest cluster after them.
    apart_block = F.pmod(F.xxhash64("doc_id"), F.col("n_apart")).cast("int")
    apart = F.sequence(F.lit(0), F.col("n_apart") - 1)
    cell = lambda a, b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    with_others = F.transform(F.filter(F.sequence(F.lit(0), F.col("n_apart") + n_blocks - 1), lambda i: i != apart_block), lambda i: cell(apart_block, i))
    with_apart = F.transform(apart, lambda i: cell(i, F.col("n_apart") + block))
    rest = members.join(largest.withColumnRenamed("cluster", "main"), "component")
    rest = rest.select("doc_id", F.when(F.col("cluster") == F.col("main"), with_apart).otherwise(with_others).alias("cells"))
    cells = large.select("doc_id", "text", F.col("component").alias("pack")).join(rest.hint("merge"), "doc_id").select("doc_id", "text", "pack", F.inline("cells"))
    return near.unionAll(compared(cells, words, percent))


def compared(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (u, v) between similar texts among those that share a cell (pack, a, b)."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("doc_id").to_numpy()
        linked = similar(*shingle_sets(table.column("text").combine_chunks(), words), percent)
        first = ids.copy()
        while (first != (first := np.where(linked, first, np.iinfo(np.int64).max).min(axis=1))).any():
            pass
        return pa.table([ids[first != ids], first[first != ids]], ["u", "v"])

    return texts.groupBy("pack", "a", "b").applyInArrow(compare, "u long, v long")


def similar(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a batch have a Jaccard similarity of at least ``percent`` with which, themselves included."""
    row = np.arange(len(sizes)).repeat(sizes)
    _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    step = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [begin, begin + step])
        part = np.zeros((len(sizes), step), np.float32)
        part[row[a:b], column[a:b] - begin] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes - common
    return (100 * common.astype(np.int64) >= percent * union.astype(np.int64)) | np.eye(len(sizes), dtype=bool)


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents (doc_id, text) by links between near-duplicates.

    Two documents are linked if the Jaccard similarity of their shingle sets is
    at least ``percent``.  Returns (doc_id, n_shingles, component_id, kept):
    ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    marks that document.  A text without words, or null, is linked with
    nothing.  Rows without a doc_id are kept and have no component.  Rows that
    share a doc_id count as one document.
    """
    signatures = saved(with_signatures(docs, words), "signatures")
    sets = signatures.where("n_shingles > 0 and doc_id is not null")
    firsts = saved(sets.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id")), "sets")
    distinct = signatures.join(firsts.select(F.col("first_id").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
    groups = connected_components(candidates(distinct))
    found = connected_components(exact_links(docs, groups, words, percent))
    firsts = firsts.join(found, F.col("first_id") == F.col("node"), "left").select("set_hash", "n_shingles", F.coalesce("component", "first_id").alias("component"))
    rows = signatures.select("doc_id", "n_shingles", "set_hash").join(firsts.hint("merge"), ["set_hash", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=4)
