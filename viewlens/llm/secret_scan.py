"""Find secrets in texts, by pattern and by how badly a tokenizer compresses them.

Keys with a known form are found by pattern: assignments such as
``password=...``, cloud access keys and long hexadecimal strings.  Any other
long run of key characters is tested with a byte-pair vocabulary learned from
ordinary text.  Language takes two or more characters per token; random
strings take fewer, since their character pairs are rare.  If a run as a whole
reads like language, its parts between separators are tested, so that a name or
path does not hide the key behind it.  Digests and
identifiers of a known form are random too but no secrets, and are left out
of that test.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.llm.words import text_chunks

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Forms of MD5, SHA-1 and SHA-2 digests, of UUIDs and of plain numbers.
KNOWN = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_=+/-]+)")
KNOWN_PART = re.compile(r"(?<![A-Za-z0-9])(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}|[0-9a-f]{56}|[0-9a-f]{40}|[0-9a-f]{32})(?![A-Za-z0-9])")
PIECE = re.compile(r"[A-Za-z0-9]+")
MIN_KEY = 20
DIGIT, LETTER, SMALL, CAPITAL = map(re.compile, ("[0-9]", "[A-Za-z]", "[a-z]", "[A-Z]"))
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_RATIO = 1.9
SPAN = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")


def load_ranks(path: str | None = None) -> bytes:
    """The bytes of a rank file; by default the 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@functools.lru_cache(1)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's bytes, kept for the next batch of a task."""
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def find_spans(text: str, encoding: tiktoken.Encoding, max_ratio: float = MAX_RATIO) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in characters, ordered by start, then in the order of KINDS."""
    folded = text.lower()
    found = []
    if any(word in folded for word in ("passw", "secret", "token", "api")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    # Runs and the spans found so far are walked side by side; spans that overlap count as one.
    base, at = merged((a, b) for _, a, b in found), 0
    for m in RUN.finditer(text):
        while at < len(base) and base[at][1] <= m.start():
            at += 1
        last = at
        while last < len(base) and base[last][0] < m.end():
            last += 1
        covered = base[at:last]
        if not covered and _is_random(text, *m.span(), encoding, max_ratio):
            found.append(("random", *m.span()))
        elif is_mixed(m[0]) and not KNOWN.fullmatch(m[0]):
            start = m.start()
            for a, b in sorted([*covered, *(k.span() for k in KNOWN_PART.finditer(text, *m.span())), (m.end(), m.end())]):
                found += [("random", *part) for part in random_parts(text, start, a, encoding, max_ratio)]
                start = max(start, b)
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap joined."""
    result = []
    for start, end in sorted(spans):
        if result and start < result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def is_mixed(part: str) -> bool:
    """Whether a string mixes letters and digits, or has a capital after a small letter; others are long words or numbers."""
    small = SMALL.search(part)
    return bool((DIGIT.search(part) and LETTER.search(part)) or (small and CAPITAL.search(part, small.end())))


def random_parts(text: str, start: int, end: int, encoding: tiktoken.Encoding, max_ratio: float = MAX_RATIO) -> list[tuple[int, int]]:
    """Bounds of the random strings in a stretch of key characters.

    They begin and end at separators.  Keys may hold separators themselves, so
    neighbouring pieces are joined as long as that adds more surplus tokens
    than it costs.
    """
    if end - start < MIN_KEY:
        return []
    pieces = [m.span() for m in PIECE.finditer(text, start, end)]
    surplus = [max_ratio * len(encoding.encode_ordinary(text[a:b])) - (b - a) for a, b in pieces]
    found, first = [], 0
    while first < len(pieces):
        total, most, last, at = 0.0, 0.0, first, first
        while at < len(pieces) and total >= 0:
            total, at = total + surplus[at], at + 1
            if total > most:
                most, last = total, at
        if last > first:
            a, b = pieces[first][0], pieces[last - 1][1]
            while b < end and text[b] == "=":  # padding
                b += 1
            if _is_random(text, a, b, encoding, max_ratio):
                found.append((a, b))
        first = max(last, first + 1)
    return found


def _is_random(text: str, start: int, end: int, encoding: tiktoken.Encoding, max_ratio: float) -> bool:
    part = text[start:end]
    return len(part) >= MIN_KEY and is_mixed(part) and not KNOWN.fullmatch(part) and len(part) < max_ratio * len(encoding.encode_ordinary(part))


def with_secrets(docs: DataFrame, text: str = "text", output: str = "secrets", ranks: bytes | None = None, max_ratio: float = MAX_RATIO) -> DataFrame:
    """Add the secrets of a text column as an array of (kind, start, end).

    Positions count characters and the end is exclusive.  A null or empty text
    has none.  A column named ``output`` is replaced.
    """
    ranks = ranks or load_ranks()
    kept = [c for c in docs.columns if c != output]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in text_chunks(batches, text):
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t or "", encoding, max_ratio)] for t in batch.column(text).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(spans, kind)], [*kept, output])

    return docs.select(kept).mapInArrow(add, T.StructType([docs.schema[c] for c in kept]).add(output, T.ArrayType(SPAN)))


def redact(docs: DataFrame, mark: str = "[secret]", text: str = "text", ranks: bytes | None = None) -> DataFrame:
    """Replace every secret in the text by ``mark``; overlapping secrets become one mark.

    All rows and columns stay; texts without secrets are unchanged, nulls included.
    """
    found = "__secrets"
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))

    def step(done, span):
        between = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        fresh = F.struct(span["end"].alias("end"), F.concat(done["text"], between, F.lit(mark)).alias("text"))
        inside = F.struct(F.greatest(done["end"], span["end"]).alias("end"), done["text"].alias("text"))
        return F.when(span["start"] >= done["end"], fresh).otherwise(inside)

    rest = lambda done: F.concat(done["text"], F.substring(F.col(text), done["end"] + 1, F.length(text)))
    clean = F.when(F.size(found) > 0, F.aggregate(found, start, step, rest)).otherwise(F.col(text))
    return with_secrets(docs, text, found, ranks).withColumn(text, clean).select(docs.columns)


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many secrets of each patterned kind it holds, a digest of those and all spans as text."""
    docs = with_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    patterned = F.filter("secrets", lambda s: s["kind"] != "random")
    return docs.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(patterned), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
