"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them.

The best segmentation of a word is the one whose pieces have the highest sum of
scores (Viterbi).  A batch works on each distinct word once, and all words of
one length advance together: hashes of every substring are looked up in the
sorted keys of the pieces, and the best piece that ends at each byte is kept as
a pointer back.

Texts are taken as they are, without normalisation, so decoding gives back the
same text.  What no piece covers becomes byte pieces.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.llm.words import BASE, Words, hash_words, mix, spans, text_chunks, utf8

_SPACE = 32
_BEGIN_BITS = 20
_START = np.uint64(0x9E37)


class Vocabulary(NamedTuple):
    """Sorted keys of the pieces with their ids and scores; the byte pieces; and the bytes of each id."""

    begun: np.ndarray  # whether any key begins with these bits
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    byte_score: float
    alone: np.ndarray  # bytes that no piece of several bytes contains
    pieces: list[bytes]


def load_vocabulary(path: str | None = None, ranked: bool = True) -> Vocabulary:
    """Read a model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.

    The model needs all 256 byte pieces.  A ``ranked`` model scores its pieces
    by rank alone, as merge models do; they then get the log probabilities of
    Zipf's law.  Otherwise the stored scores are log probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = model.get_piece_size()
    pieces, byte_ids, found = [b""] * size, np.zeros(256, np.int32), {}
    for i in range(size):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            byte_ids[value], pieces[i] = i, bytes([value])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i] = model.id_to_piece(i).replace("▁", " ").encode()
            found[pieces[i]] = i
    ids = np.array(list(found.values()), np.int32)
    scores = np.array([model.get_score(int(i)) for i in ids])
    if ranked:
        ranks = scores.max(initial=0) - scores
        scores = -np.log((ranks + 1) * (math.log(len(ids)) + 0.5772))
    keys = np.array([_key(piece) for piece in found], np.uint64)
    order = np.argsort(keys)
    alone = np.ones(256, bool)
    alone[list({b for piece in found if len(piece) > 1 for b in piece})] = False
    begun = np.zeros(1 << _BEGIN_BITS, bool)
    begun[keys >> np.uint64(64 - _BEGIN_BITS)] = True
    return Vocabulary(begun, keys[order], ids[order], scores[order], max(map(len, found)), byte_ids, float(scores.min()) - 10, alone, pieces)


def encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Piece ids of each text; an empty or null text has none."""
    data, offsets = utf8(texts)
    full = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][full], _SPACE)  # every text starts with a space, like its other words
    offsets = offsets + np.append(0, np.cumsum(full))
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = ((data[1:] == _SPACE) & (data[:-1] != _SPACE)) | vocabulary.alone[data[1:]] | vocabulary.alone[data[:-1]]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    words = Words(data, edges[:-1], edges[1:], np.searchsorted(edges, offsets))
    lengths = words.ends - words.starts
    _, first, place = np.unique(mix(hash_words(words) + lengths.astype(np.uint64)), return_index=True, return_inverse=True)

    counts = np.zeros(len(first), np.int64)
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for length in np.unique(lengths[first]):
        same = np.flatnonzero(lengths[first] == length)
        step = max(1, (1 << 20) // int(length * min(length, vocabulary.longest)))
        for group in (same[i : i + step] for i in range(0, len(same), step)):
            ids, counts[group] = best_pieces(data[words.starts[first[group]][:, None] + np.arange(length)], vocabulary)
            parts.append((group, ids))
    begins = np.zeros(len(first), np.int64)
    done = 0
    for group, _ in parts:
        begins[group] = done + np.cumsum(counts[group]) - counts[group]
        done += counts[group].sum()
    ids = np.concatenate([ids for _, ids in parts]) if parts else np.zeros(0, np.int32)
    tokens = ids[spans(begins[place], counts[place])]
    ends = np.append(0, np.cumsum(counts[place]))[words.first]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens, pa.int32()))


def best_pieces(words: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best segmentation of words of one length, a row of bytes each: all piece ids in a row, and how many each word has."""
    count, length = words.shape
    reach = min(length, vocabulary.longest)
    # Score and id of the piece with one more byte than the last index says that ends before each byte.
    scores = np.full((length + 1, count, reach), -np.inf)
    ids = np.zeros((length + 1, count, reach), np.int32)
    hashes = np.full((count, length), _START, np.uint64)
    for size in range(1, reach + 1):
        hashes = hashes[:, : length - size + 1] * np.uint64(BASE) + words[:, size - 1 :] + np.uint64(1)
        keys = mix(hashes)
        word, begin = np.nonzero(vocabulary.begun[keys >> np.uint64(64 - _BEGIN_BITS)])  # few substrings get further
        keys = keys[word, begin]
        at = np.minimum(np.searchsorted(vocabulary.keys, keys), len(vocabulary.keys) - 1)
        found = vocabulary.keys[at] == keys
        word, end, at = word[found], begin[found] + size, at[found]
        scores[end, word, size - 1] = vocabulary.scores[at]
        ids[end, word, size - 1] = vocabulary.ids[at]
    single = scores[1:, :, 0] == -np.inf
    scores[1:, :, 0][single] = vocabulary.byte_score
    ids[1:, :, 0][single] = vocabulary.byte_ids[words.T[single]]

    best = np.full((count, length + reach), -np.inf)  # best[:, reach - 1 + i] is the best score of the first i bytes
    best[:, reach - 1] = 0
    back = np.zeros((length + 1, count), np.int64)
    row = np.arange(count)
    for end in range(1, length + 1):
        sums = best[:, end - 1 : end + reach - 1][:, ::-1] + scores[end]
        back[end] = sums.argmax(axis=1)
        best[:, end + reach - 1] = sums[row, back[end]]

    end, steps = np.full(count, length), []
    while (end > 0).any():
        size = back[end, row]
        steps.append(np.where(end > 0, ids[end, row, size], -1))
        end = np.maximum(end - size - 1, 0)
    found = np.stack(steps[::-1], axis=1)
    return found[found >= 0], (found >= 0).sum(axis=1)


def decode(tokens: list[int], vocabulary: Vocabulary) -> str:
    """The text of piece ids; bytes that form no character become replacement characters."""
    return b"".join([vocabulary.pieces[i] for i in tokens])[1:].decode("utf-8", "replace")


def with_tokens(docs: DataFrame, vocabulary: Vocabulary | None = None, text: str = "text", output: str = "tokens") -> DataFrame:
    """Add the piece ids of a text column; a null text has null.  A column named ``output`` is replaced."""
    vocabulary = vocabulary or load_vocabulary()
    return _mapped(docs, vocabulary, text, output, T.ArrayType(T.IntegerType()), lambda column, known: encode(column, known))


def with_decoded(docs: DataFrame, vocabulary: Vocabulary | None = None, tokens: str = "tokens", output: str = "text") -> DataFrame:
    """Add the text of a column of piece ids; null ids give null.  A column named ``output`` is replaced."""
    vocabulary = vocabulary or load_vocabulary()
    return _mapped(docs, vocabulary, tokens, output, T.StringType(), lambda column, known: pa.array([decode(t or [], known) for t in column.to_pylist()], pa.string()))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back the text."""
    vocabulary = load_vocabulary()
    docs = with_tokens(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), vocabulary)
    docs = with_decoded(docs, vocabulary, output="decoded")
    return docs.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def _mapped(docs: DataFrame, vocabulary: Vocabulary, column: str, output: str, kind: T.DataType, convert) -> DataFrame:
    kept = [c for c in docs.columns if c != output]
    read = kept if column in kept else [*kept, column]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    is_text = docs.schema[column].dataType == T.StringType()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, column) if is_text else _pieces(batches):
            known = batch.column(column)
            result = convert(known, shared.value)
            if known.null_count:
                result = pc.if_else(known.is_valid(), result, pa.scalar(None, result.type))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), result], [*kept, output])

    return docs.select(read).mapInArrow(run, T.StructType([docs.schema[c] for c in kept]).add(output, kind))


def _pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


def _key(piece: bytes) -> int:
    value = int(_START)
    for byte in piece:
        value = (value * BASE + byte + 1) % 2**64
    return int(mix(np.array([value], np.uint64))[0])
