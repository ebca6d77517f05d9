"""Web archives in WARC 1.1 with Zstandard: written with revisit records, read back and validated.

A file opens with a skippable frame that holds the compression dictionary, then has one
frame for each record, so that readers can start at any record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsift.llm.frames import FILE_BYTES, pack_files, read_files, skippable, write_frames

DICTIONARY = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:x-record:"
BATCH_BYTES = 4 << 20
READ_BYTES = 1 << 13

RECORDS = """record_id string, record_type string, target_uri string, refers_to string,
payload_digest string, payload_bytes long, payload binary, problem string"""


def sha1_base32(column: str) -> F.Column:
    """SHA-1 as upper-case base32, five bits of the hexadecimal digest at a time."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    bits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(column), k, 10), 16, 32), 8, "0") for k in range(1, 41, 10)))
    return F.translate(bits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", letters)


def mark_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to`` to records of ``record_id`` and ``payload``.

    Among equal payloads of at least ``least_bytes`` bytes, the record with the largest id is
    kept whole (``refers_to`` null) and the others refer to it. Null payloads count as empty.
    """
    hashed = records.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("payload_digest", sha1_base32("payload"))
    kept = (
        hashed.filter(F.octet_length("payload") >= least_bytes)
        .groupBy("payload_digest").agg(F.max("record_id").alias("refers_to"))
    )
    own = (F.octet_length("payload") < least_bytes) | (F.col("refers_to") == F.col("record_id"))
    return hashed.join(kept.hint("shuffle_hash"), "payload_digest", "left").withColumn("refers_to", F.when(~own, F.col("refers_to")))


def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header only."""
    payload, first = row["payload"], row["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    uri = re.sub(r"[\s\x00-\x1f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), row["url"] or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <{ID}{row['record_id']}>",
        *([f"WARC-Target-URI: {uri}"] if uri else []), f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
        *([f"WARC-Refers-To: <{ID}{first}>", f"WARC-Profile: {PROFILE}"] if first is not None else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", "",
    ]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def _dictionary(pages: DataFrame, documents: int = 200, size: int = 65536) -> bytes:
    """A dictionary from a bounded sample: up to 20,000 bytes of each of the first ``documents`` payloads."""
    rows = pages.select(F.substring(F.coalesce("payload", F.lit(b"")), 1, 20_000).alias("p")).limit(documents).collect()
    try:
        return zstandard.train_dictionary(size, [bytes(row.p) for row in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_warc(records: DataFrame, path: str, date: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write ``record_id``, ``url`` and ``payload`` as archives under ``path``; see mark_revisits.

    Null urls leave out the target header. ``date`` is the WARC-Date of all records. Archives are full at
    about ``file_bytes`` bytes.
    """
    body = _dictionary(records)

    def archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(body) if body else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        records = (packer.compress(_record(batch.slice(k, 1).to_pylist()[0], date)) for batch in batches for k in range(len(batch)))
        yield from pack_files(records, skippable(DICTIONARY, body) if body else b"", file_bytes=file_bytes)

    marked = mark_revisits(records.select("record_id", "url", "payload"), least_bytes)
    write_frames(marked.mapInArrow(archive, "frame binary"), path)


def read_frames(content: memoryview) -> Iterator[tuple[bytes | None, str | None]]:
    """Decode a file frame by frame with the dictionary of its leading skippable frame.

    Gives each frame's bytes, or None and what is wrong with it; the file can't be followed
    beyond a broken frame.
    """
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(content):
        magic, size = struct.unpack("<II", content[at : at + 8]) if at + 8 <= len(content) else (0, 0)
        if magic in SKIPPABLE:
            if magic == DICTIONARY and at == 0:
                body = bytes(content[8 : 8 + size])
                if body[:4] == zstandard.FRAME_HEADER:
                    body = zstandard.ZstdDecompressor().decompress(body)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(body))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        try:
            while not frame.eof:
                if at >= len(content):
                    raise zstandard.ZstdError("the last frame is cut off")
                parts.append(frame.decompress(content[at : at + READ_BYTES]))
                at += min(READ_BYTES, len(content) - at)
            at -= len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield None, f"broken frame: {error}"
            return
        yield b"".join(parts), None


def parse_record(record: bytes) -> dict:
    """Fields of one WARC record; ``problem`` names the first header or length that is wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    named = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = named.get("content-length", "")
    block = rest[: int(length)] if length.isascii() and length.isdigit() else b""
    http, _, payload = block.partition(b"\r\n\r\n")
    sent = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    digest, kind = named.get("warc-payload-digest", "").removeprefix("sha1:"), named.get("warc-type")
    problem = None
    if not version.startswith("WARC/1."):
        problem = "no WARC version line"
    elif missing := [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in named]:
        problem = f"no {missing[0]} header"
    elif not length.isdigit() or rest[int(length) :] != b"\r\n\r\n":
        problem = "the record's length isn't its content-length"
    elif kind == "response" and sent and int(sent[1]) != len(payload):
        problem = "the payload's length isn't its content-length"
    elif kind == "response" and digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        problem = "the payload doesn't have its digest"
    return {
        "record_id": named.get("warc-record-id", "").strip("<>"), "record_type": kind, "target_uri": named.get("warc-target-uri"),
        "refers_to": named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None,
        "payload_digest": digest or None, "payload_bytes": int(sent[1]) if sent else len(payload), "payload": payload, "problem": problem,
    }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``; a broken frame gives a row with only ``problem``."""
    schema = pa.schema([(k, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for k, t in (x.split() for x in RECORDS.split(","))])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for record, problem in read_frames(memoryview(content.as_buffer())):
                    rows.append(parse_record(record) if record is not None else {"problem": problem})
                    held += len(record or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read_files(spark, path).mapInArrow(parse, RECORDS)
