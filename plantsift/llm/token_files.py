"""Token ids in binary files: one zstandard frame per document, one shared dictionary.

The dictionary is trained on serialized id arrays, so short documents compress well on
their own. Each file starts with a header frame that names the dictionary by its SHA-256
and ends with an index frame holding the document ids, frame offsets and token counts;
one document is read by seeking to its frame, without decoding the rest.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from plantsift.llm.frames import EMPTY_FRAME, FILE_BYTES, pack_files, read_files, skippable, write_frames

HEADER, INDEX = 0x184D2A51, 0x184D2A52
LEVEL = 3
CACHED_WORDS = 1_000_000
BATCH_BYTES = 4 << 20
NO_ID = -(2**63)

# Letters that keep their meaning alone: one lower case each, none that joins with a neighbour.
_LETTERS = "A-Za-zß-öø-ÿÀ-ÖØ-Þ"
_PLAIN = re.compile(f"([{_LETTERS}]+)([.,!?;:#$%&*|]+)?")


@functools.cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(file)


class WordIds(dict):
    """Serialized ids by word in UTF-8, for lower-casing tokenizers whose words never reach across
    white space and whose letters and marks part.

    Each run of letters goes through the tokenizer's model once. The cache empties itself
    when full, so its memory is bounded.
    """

    def __init__(self, file: str):
        self.tokenizer = _tokenizer(file)
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = str.maketrans({c: spell(c)[0][0] for c in map(chr, range(0xDF, 0x100))})

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word.decode()
        parts = _PLAIN.fullmatch(text)
        if not parts:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif parts[2]:
            self[word] = ids = self[parts[1].encode()] + self[parts[2].encode()]
            return ids
        elif (lower := text.lower()) != text:
            self[word] = ids = self[lower.encode()]
            return ids
        else:
            found = [token.id for token in self.tokenizer.model.tokenize(text.translate(self.spelling))]
        self[word] = ids = struct.pack(f"<{len(found)}I", *found)
        return ids


@functools.cache
def _word_ids(file: str) -> WordIds:
    return WordIds(file)


def encode_text(text: bytes, file: str, end_id: int, by_word: bool = False) -> bytes:
    """The ids of a text in UTF-8 and the end id, as little-endian unsigned 32-bit integers.

    ``by_word`` looks words up in a cache, many times faster; see WordIds for where it holds.
    """
    end = struct.pack("<I", end_id)
    if by_word:
        return b"".join([*map(_word_ids(file).__getitem__, text.split()), end])
    return np.array(_tokenizer(file).encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes() + end


def train_dictionary(docs: DataFrame, file: str, end_id: int, by_word: bool = False, documents: int = 400, chars: int = 2000, size: int = 65536) -> bytes:
    """A dictionary from the serialized ids of a bounded sample: the first ``chars`` characters
    of the ``documents`` documents with the smallest id hashes. Too small a sample for training
    serves as it is; without documents the dictionary is empty."""
    sample = docs.select(F.xxhash64("doc_id").alias("h"), F.substring("text", 1, chars).alias("text")).orderBy("h", "text").limit(documents)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [encode_text((text or "").encode(), file, end_id, by_word) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"ids": pa.array(arrays, pa.binary())})

    arrays = [bytes(row.ids) for row in sample.mapInArrow(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[:size]


def _dictionary(body: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(body) if len(body) >= 8 else None


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False, file_bytes: int = FILE_BYTES) -> None:
    """Write every document's ids under ``path`` in ascending order of ``doc_id``.

    Null and empty texts hold the end id alone; repeated ids stay repeated, in the order of their
    texts; other columns are ignored. Files are full at about ``file_bytes`` bytes. The dictionary lies beside the files in ``path/dictionary``.
    """
    spark = docs.sparkSession
    body = train_dictionary(docs, tokenizer_file, end_id, by_word)
    digest = hashlib.sha256(body).hexdigest()
    spark.createDataFrame([(digest, bytearray(body))], "sha256 string, body binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = _dictionary(body)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        header = skippable(HEADER, json.dumps({"ids": "<u4", "end_id": end_id, "dictionary": digest}).encode())
        ids, counts = [], []

        def frames() -> Iterator[bytes]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                    tokens = encode_text(text.as_buffer().to_pybytes() if text.is_valid else b"", tokenizer_file, end_id, by_word)
                    ids.append(NO_ID if doc_id is None else doc_id)
                    counts.append(len(tokens) // 4)
                    yield packer.compress(tokens)

        def index(places: list[tuple[int, int]]) -> bytes:
            offsets, sizes = zip(*places, strict=True)
            table = np.array([ids, offsets, sizes, counts], "<i8").tobytes()
            closing = skippable(INDEX, table + struct.pack("<Q", len(ids)))
            ids.clear()
            counts.clear()
            return closing

        yield from pack_files(frames(), header, index, file_bytes)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_frames(ordered.mapInArrow(files, "frame binary"), f"{path}/ids")


def read_index(content: bytes) -> np.ndarray:
    """Four rows from a file's end: document ids, frame offsets, frame sizes and token counts."""
    end = len(content) - len(EMPTY_FRAME)
    (n,) = struct.unpack("<Q", content[end - 8 : end])
    return np.frombuffer(content[end - 8 - 32 * n : end - 8], "<i8").reshape(4, n)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    stored = spark.read.parquet(f"{path}/dictionary").first()
    body, digest = bytes(stored.body), stored.sha256
    if hashlib.sha256(body).hexdigest() != digest:
        raise ValueError(f"the dictionary of {path} doesn't have the hash that it is stored under")

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                if content.as_buffer().size:
                    index = read_index(content.as_buffer())
                    yield pa.record_batch({"path": [file], "first_id": [int(index[0, 0])], "n": [int(index[3].sum())]})

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=_dictionary(body))
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                data = content.as_buffer()
                if not data.size:
                    continue
                (size,) = struct.unpack("<I", data[4:8])
                if json.loads(bytes(data[8 : 8 + size]))["dictionary"] != digest:
                    raise ValueError(f"{file} was written with another dictionary")
                ids, offsets, sizes, counts = read_index(data)
                before = np.cumsum(counts) - counts
                bounds = np.flatnonzero(np.diff(np.cumsum(counts * 4) // BATCH_BYTES)) + 1
                for rows in np.split(np.arange(len(ids)), bounds):
                    arrays = [reader.decompress(data[offsets[k] : offsets[k] + sizes[k]]) for k in rows]
                    yield pa.record_batch({
                        "path": pa.array([file] * len(rows)),
                        "doc_id": pa.array(ids[rows], mask=ids[rows] == NO_ID),
                        "before": pa.array(before[rows]),
                        "ids": pa.array(arrays, pa.binary()),
                    })

    files = read_files(spark, f"{path}/ids")
    order = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(totals, "path string, first_id long, n long").select("path", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("file_start"))
    # One short row per file, fewer than the listing that Spark's driver holds of the same files.
    return (
        files.mapInArrow(documents, "path string, doc_id long, before long, ids binary")
        .join(F.broadcast(starts), "path")
        .select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "ids")
    )
