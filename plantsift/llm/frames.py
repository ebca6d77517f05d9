"""Files of zstandard frames, written and read by Spark's own committed file sources.

Every row is a run of frames. Spark's text writer puts an empty skippable frame after each row,
which zstandard readers pass over, so the files are plain .zst streams on any file system
that Spark can reach, and a lost task leaves no half file behind.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
# A full file has this many rows. Its size is far below the 2 GiB that a reader takes.
FILE_ROWS, FILE_BYTES = 32, 128 << 20


def skippable(magic: int, body: bytes) -> bytes:
    return struct.pack("<II", magic, len(body)) + body


def pack_files(
    frames: Iterable[bytes], head: bytes, tail: Callable[[list[tuple[int, int]]], bytes] | None = None, file_bytes: int = FILE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rows for write_frames, for files of about ``file_bytes`` bytes.

    Each file opens with ``head`` and closes with what ``tail`` makes of the offset and size of every
    frame in it. Without frames there is no row.
    """
    row, held, rows, offset, places = [head], len(head), 0, len(head), []
    for frame in frames:
        places.append((offset, len(frame)))
        row.append(frame)
        held, offset = held + len(frame), offset + len(frame)
        if held < file_bytes // FILE_ROWS:
            continue
        rows += 1
        full = rows == FILE_ROWS
        if full and tail:
            row.append(tail(places))
        yield pa.record_batch({"frame": pa.array([b"".join(row)], pa.binary())})
        row, held, offset = [], 0, offset + len(EMPTY_FRAME)
        if full:
            row, held, rows, offset, places = [head], len(head), 0, len(head), []
    if places:
        yield pa.record_batch({"frame": pa.array([b"".join([*row, tail(places) if tail else b""])], pa.binary())})


def write_frames(rows: DataFrame, path: str) -> None:
    """Write the binary column ``frame`` of pack_files, in the order of the rows in each partition."""
    text = rows.select(F.col("frame").cast("string"))
    text.write.option("lineSep", EMPTY_FRAME.decode("latin-1")).option("maxRecordsPerFile", FILE_ROWS).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``path`` and ``content``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
