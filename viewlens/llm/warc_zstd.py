"""Write and read web archives in the .warc.zst format.

Such a file starts with a skippable frame that holds a compression dictionary.
Each record follows as a frame of its own, so a reader needs memory for one
record only and can tell where a damaged one begins.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.storage import open_file
from viewlens.session import new_work_dir, saved

DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
ARCHIVE_BYTES = 64 << 20  # payload after which a task starts its next archive
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "path string, offset long, type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"
_NAMES = [field.split()[0] for field in RECORDS.split(", ")]


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Archive pages (page_id, url, html), and list the files as (path, records).

    Of pages with equal html of at least ``min_revisit_bytes``, the one with
    the smallest page_id is stored as a response and the others as revisits
    without content.  A null html counts as empty.  Repeated rows are each
    stored.  Pages without a page_id are stored as responses.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    first = pages.groupBy(F.col("digest").alias("same")).agg(F.min("page_id").alias("first_id"))
    revisit = (F.octet_length("html") >= min_revisit_bytes) & (F.col("first_id") < F.col("page_id"))
    pages = pages.join(first, F.col("digest") == F.col("same")).select("page_id", "url", "html", F.when(revisit, F.col("first_id")).alias("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in _parts(batch) for row in part.to_pylist())
        row = next(rows, None)
        while row:
            # Names are new for each attempt; only those of finished tasks are listed.
            path, count, size, head = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0, 0, [row]
            while len(head) < 200 and (row := next(rows, None)):
                head.append(row)
            dictionary = _train([r["html"].encode()[:8192] for r in head])
            compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
            with open_file(path, "w") as file:
                if dictionary:
                    data = dictionary.as_bytes()
                    file.write(DICTIONARY_FRAME + len(data).to_bytes(4, "little") + data)
                row = None
                while head or (size < ARCHIVE_BYTES and (row := next(rows, None))):
                    page = head.pop(0) if head else row
                    row = None
                    file.write(compressor.compress(_record(page, date)))
                    count, size = count + 1, size + len(page["html"])
            yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])
            row = next(rows, None)

    return saved(pages.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of the archives in column ``path``.

    ``problem`` says what is wrong with a record whose frame, headers, length
    or digest is not right; its payload is null.  After a damaged frame,
    reading goes on at the next one.  ``payload_bytes`` is the full payload's
    length, for revisits too.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held, size = [], 0
                for offset, data, problem in frames(path):
                    held.append({"path": path, "offset": offset, **(parse_record(data) if data is not None else {"problem": problem})})
                    size += len(data or b"")
                    if size > 4 << 20:
                        yield _batch(held)
                        held, size = [], 0
                yield _batch(held)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def frames(path: str) -> Iterator[tuple[int, bytes | None, str | None]]:
    """Offset and content of each frame of an archive; a message instead of the content if it cannot be decoded."""
    with open_file(path) as file:
        head, dictionary, offset = file.read(8), None, 0
        if head[:4] == DICTIONARY_FRAME:
            data = file.read(int.from_bytes(head[4:], "little"))
            offset, head = 8 + len(data), b""
            if data[:4] == zstandard.FRAME_HEADER:
                data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
            dictionary = zstandard.ZstdCompressionDict(data)
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        rest = head
        while rest or (rest := file.read(1 << 20)):
            frame, parts, used, problem = decompressor.decompressobj(), [], 0, None
            try:
                while not frame.eof:
                    if not rest and not (rest := file.read(1 << 20)):
                        problem = "the last frame is cut off"
                        break
                    parts.append(frame.decompress(rest))
                    used += len(rest)
                    rest = frame.unused_data if frame.eof else b""
            except zstandard.ZstdError as error:
                problem = f"the frame cannot be decoded: {error}"
            if problem:
                yield offset, None, problem
                # A damaged length can reach over intact frames, so the search begins inside the damaged one.
                if (offset := next_frame(file, offset + 1)) is None:
                    return
                file.seek(offset)
                rest = b""
                continue
            yield offset, b"".join(parts), None
            offset += used - len(rest)


def next_frame(file, offset: int) -> int | None:
    """Where the next frame header begins, from an offset on."""
    file.seek(offset)
    data = b""
    while more := file.read(1 << 20):
        data += more
        if (at := data.find(zstandard.FRAME_HEADER)) >= 0:
            return offset + at
        offset, data = offset + max(0, len(data) - 3), data[-3:]
    return None


def parse_record(data: bytes) -> dict:
    """Fields of one record, or its ``problem``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    fields = {
        "type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if name not in headers]
    if not re.fullmatch(r"WARC/1\.[01]", version) or missing:
        return fields | {"problem": f"missing headers: {', '.join(missing)}" if missing else "no WARC version line"}
    length = headers["content-length"]
    if not length.isascii() or not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return fields | {"problem": f"length {length} does not match a block of {len(rest) - 4}"}
    payload = rest[:-4]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        full = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        if fields["type"] == "revisit":
            return fields | {"payload_bytes": int(full[1]) if full else None}
        if full and int(full[1]) != len(payload):
            return fields | {"problem": f"payload of {len(payload)} bytes, {int(full[1])} announced"}
    if fields["payload_digest"] and fields["payload_digest"] != _digest(payload):
        return fields | {"problem": "the payload does not match its digest"}
    return fields | {"payload_bytes": len(payload), "payload": payload}


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read them back: size, digest and record type of each, and the page a revisit refers to."""
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_work_dir(spark, "warc"))
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = read_archives(archives)
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), "problem")


def _record(page: dict, date: str) -> bytes:
    payload = page["html"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    again = page["first_id"] is not None
    block = http if again else http + payload
    headers = {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": _urn(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~") if page["url"] else None,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Refers-To": _urn(page["first_id"]) if again else None,
        "WARC-Profile": REVISIT if again else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _train(samples: list[bytes], size: int = 1 << 15) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for a task's pages; none for a few or tiny ones, which cannot train one."""
    if len(set(samples)) < 50 or sum(map(len, samples)) < 10 * size:
        return None
    return zstandard.train_dictionary(size, samples, k=64, d=8)


def _parts(batch: pa.RecordBatch, rows: int = 200) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _batch(records: list[dict]) -> pa.RecordBatch:
    kinds = {"offset": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in records], kinds.get(n, pa.string())) for n in _NAMES], _NAMES)
