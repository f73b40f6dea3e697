"""Fingerprints that follow edit distance: Order MinHash over word k-mers.

Each entry of a fingerprint comes from its own random order of the text's
k-mers, in which repeated k-mers count apart by their occurrence number.  The
smallest few are taken, put back into text order and hashed as a tuple.  Two
texts agree in an entry only if they share those k-mers in the same order, so
moved passages lower the likeness as well as changed ones.

Long runs without spaces, as in Chinese or Thai text, have no words to tell
apart.  They are read as overlapping pieces of a few characters instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.llm.words import Words, find_words, hash_windows, hash_words, mix, spans, text_chunks

ENTRIES = 64
WORDS = 2
TUPLE = 2
LONG = 32  # bytes above which a run without spaces is read in pieces
PIECE = 4  # characters of a piece
_DIGITS = 4  # hexadecimal digits of an entry
_PLACE = np.uint64((1 << 28) - 1)  # low bits that hold a k-mer's place in its batch


def with_fingerprint(
    docs: DataFrame, text: str = "text", output: str = "fingerprint", entries: int = ENTRIES, words: int = WORDS, tuple_size: int = TUPLE
) -> DataFrame:
    """Add the fingerprint of a text column as ``entries`` four-digit hexadecimal numbers in one string.

    A text of fewer than ``words`` words is one k-mer; a text without words,
    or null, has a fingerprint of zeros.  Equal texts have equal fingerprints.
    A column named ``output`` is replaced.
    """
    kept = [c for c in docs.columns if c != output]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, text):
            prints = fingerprints(batch.column(text), entries, words, tuple_size)
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(prints, pa.string())], [*kept, output])

    return docs.select(kept).mapInArrow(add, T.StructType([docs.schema[c] for c in kept]).add(output, "string"))


def likeness(a: str, b: str, entries: int = ENTRIES) -> Column:
    """Share of the entries in which two fingerprint columns agree, from 0 to 1."""
    entry = lambda name, i: F.substring(name, i * _DIGITS + 1, _DIGITS)
    same = [F.when(entry(a, i) == entry(b, i), 1).otherwise(0) for i in range(entries)]
    return F.aggregate(F.array(same), F.lit(0), lambda total, x: total + x) / F.lit(float(entries))


def with_pieces(words: Words) -> Words:
    """Replace each word of more than ``LONG`` bytes by its overlapping pieces, one for each character that begins one."""
    long = words.ends - words.starts > LONG
    if not long.any():
        return words
    # Whatever follows a word begins a character too, so the last piece ends with the word.
    chars = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    begins, ends = np.searchsorted(chars, words.starts[long]), np.searchsorted(chars, words.ends[long])
    counts = np.ones(len(long), np.int64)
    counts[long] = ends - begins - PIECE + 1
    pieces = spans(begins, counts[long])
    starts, stops = words.starts.repeat(counts), words.ends.repeat(counts)
    inside = long.repeat(counts)
    starts[inside], stops[inside] = chars[pieces], chars[pieces + PIECE]
    return Words(words.data, starts, stops, np.append(0, np.cumsum(counts))[words.first])


def fingerprints(texts: pa.Array, entries: int, size: int, tuple_size: int) -> list[str]:
    """The fingerprints of a batch of texts."""
    words = with_pieces(find_words(texts))
    counts = np.diff(words.first)
    grams = hash_windows(np.append(hash_words(words), np.zeros(size - 1, np.uint64)), size)
    # The last k-mers of a text would reach into the next one; short texts keep one, hashed from their own words.
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    own = hash_words(words)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        first, last = words.first[i], words.first[i + 1]
        grams[first] = hash_windows(np.append(own[first:last], np.zeros(size - (last - first), np.uint64)), size)[0]
    grams = grams[spans(words.first[:-1], kept)]
    full = np.flatnonzero(kept)
    result = np.zeros((len(texts), entries), np.uint16)
    if len(full):
        begins = (np.cumsum(kept) - kept)[full]
        result[full] = _signatures(grams, begins, kept[full], entries, tuple_size)
    packed = result.astype(">u2").tobytes().hex()
    width = entries * _DIGITS
    return [packed[i * width : (i + 1) * width] for i in range(len(texts))]


def _signatures(grams: np.ndarray, begins: np.ndarray, counts: np.ndarray, entries: int, tuple_size: int) -> np.ndarray:
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    numbered = mix(grams + _occurrence(grams, text) * np.uint64(0xD1B54A32D192ED03))
    place = np.arange(len(grams), dtype=np.uint64)
    factors = np.random.default_rng(10).integers(1, 2**63, entries, np.uint64) * np.uint64(2) + np.uint64(1)
    none = np.uint64(2**64 - 1)
    result = np.empty((len(counts), entries), np.uint16)
    for entry, factor in enumerate(factors):
        ranks = (numbered * factor) & ~_PLACE | place
        chosen = np.empty((tuple_size, len(counts)), np.uint64)
        for k in range(tuple_size):
            smallest = np.minimum.reduceat(ranks, begins)
            chosen[k] = np.where(smallest == none, none, smallest & _PLACE)
            ranks[chosen[k][smallest != none].astype(np.int64)] = none
        chosen.sort(axis=0)  # back into text order
        value = np.zeros(len(counts), np.uint64)
        for places in chosen:
            found = places != none
            value[found] = mix(value[found] * np.uint64(3) + grams[places[found].astype(np.int64)])
        result[:, entry] = (value >> np.uint64(48)).astype(np.uint16)
    return result


def _occurrence(grams: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each k-mer came before in its text."""
    keys = mix(grams + text * np.uint64(0xA0761D6478BD642F))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    index = np.arange(len(keys))
    new = np.append(True, ordered[1:] != ordered[:-1])
    result = np.empty(len(keys), np.uint64)
    result[order] = (index - np.maximum.accumulate(np.where(new, index, 0))).astype(np.uint64)
    return result
