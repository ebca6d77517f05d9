"""Passages that occur more than once in a corpus, found through fixed blocks.

Every document is cut into non-overlapping reference blocks of half a passage's length, so any
repeat of a whole passage holds a reference block of each of its documents. Every rolling
window of that length probes the blocks. Around the hits, windows of the full length are
compared; those that are equal elsewhere join to maximal exact repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantsift.functions.sizing import shared_dir
from plantsift.llm.words import mix, read_words, slices, window_hashes

PLACES = "bucket int, hashes binary, doc_ids binary, positions binary"

# Text whose windows share a bucket, and documents whose hits are brought together, in one task.
BUCKET_BYTES = 8 << 20
GROUP_DOCUMENTS = 4096


def _planes(values: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane: planes that hardly change shrink to nothing in the shuffle."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _parts(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct keys, and for each the indices that have it."""
    order = np.argsort(keys, kind="stable")
    used, first = np.unique(keys[order], return_index=True)
    return used, np.split(order, first[1:]) if len(used) else []


def _deal(hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray, buckets: int, kind: type) -> pa.RecordBatch:
    """Places of windows packed by bucket, a part of the hash range. ``kind`` sets how many bits of the hash travel."""
    used, parts = _parts(((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint16 if buckets < 2**16 else np.int64))
    short = hashes.astype(kind)
    return pa.record_batch({
        "bucket": pa.array(used.astype(np.int32)), "hashes": pa.array([short[p].tobytes() for p in parts], pa.binary()),
        "doc_ids": pa.array([_planes(doc_ids[p]) for p in parts], pa.binary()), "positions": pa.array([_planes(positions[p]) for p in parts], pa.binary()),
    })


def _repeats(places: DataFrame, kind: type, block: int | None, groups: int) -> DataFrame:
    """Places whose hash occurs twice or more, as ``doc_id`` and packed ``positions``. With ``block``, only
    hashes that a reference block has: one whose position is a multiple of it.

    A bucket's hits travel packed by one of ``groups`` groups of documents, so their rows don't grow with
    the number of buckets that a document is in."""
    def find(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        hashes = np.concatenate([np.frombuffer(x, kind) for x in rows["hashes"]])
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        size = np.diff(new, append=len(hashes))
        positions = np.concatenate([_values(x, np.uint32) for x in rows["positions"]])
        live = size > 1
        if block:
            live &= np.add.reduceat(positions[order] % block == 0, new, dtype=np.int64) > 0
        found = order[np.repeat(live, size)]
        doc_ids, positions = np.concatenate([_values(x, np.int64) for x in rows["doc_ids"]])[found], positions[found]
        used, parts = _parts((mix(doc_ids.view(np.uint64)) % np.uint64(groups)).astype(np.int64))
        return pa.table({
            "part": used, "doc_ids": pa.array([_planes(doc_ids[p]) for p in parts], pa.binary()),
            "positions": pa.array([_planes(positions[p]) for p in parts], pa.binary()),
        })

    def by_document(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        positions = np.concatenate([_values(x, np.uint32) for x in rows["positions"]])
        used, parts = _parts(np.concatenate([_values(x, np.int64) for x in rows["doc_ids"]]))
        return pa.table({"doc_id": used, "positions": pa.array([positions[p].tobytes() for p in parts], pa.binary())})

    found = places.groupBy("bucket").applyInArrow(find, "part long, doc_ids binary, positions binary")
    return found.groupBy("part").applyInArrow(by_document, "doc_id long, positions binary")


def _covering(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``length`` from one of ``starts``."""
    edges = np.zeros(n + length + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges)[:n] > 0


def _positions(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint32).astype(np.int64)


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that are left, joined by spaces.

    A word goes if it lies in a run of ``window`` words that also starts anywhere else, in this or
    another document; all occurrences go. Null texts count as empty; document ids are unique.
    Windows are compared by 64-bit hash.
    """
    shared_dir(docs.sparkSession)
    block = (window + 1) // 2
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size, count = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    buckets, groups = (size or 0) // BUCKET_BYTES + 1, count // GROUP_DOCUMENTS + 1

    def probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for start, end in slices(batch["text"]):
                words = read_words(batch["text"].slice(start, end - start))
                sizes = np.diff(words.first)
                position = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], sizes)
                size = np.repeat(sizes, sizes)
                at = np.flatnonzero((position + block <= size) & (size >= window))
                if len(at):
                    hashes = window_hashes(words.hashes, block)
                    yield _deal(hashes[at], np.repeat(ids[start:end], sizes)[at], position[at].astype(np.uint32), buckets, np.uint32)

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["positions"].is_valid())
            ids = batch["doc_id"].to_numpy()
            for start, end in slices(batch["text"]):
                words = read_words(batch["text"].slice(start, end - start))
                hashes, found = window_hashes(words.hashes, window), []
                for k, (first, last) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    hits = _positions(batch["positions"][start + k])
                    near = np.flatnonzero(_covering(np.maximum(hits - (window - block), 0), window - block + 1, last - first - window + 1))
                    found.append((np.full(len(near), ids[start + k]), near))
                at = np.concatenate([x + first for (_, x), first in zip(found, words.first[:-1], strict=True)])
                if len(at):
                    yield _deal(hashes[at], np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found]).astype(np.uint32), buckets, np.uint64)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, repeated in zip(batch["text"], batch["positions"], strict=True):
                words, gone = text.as_buffer().to_pybytes().split(), 0
                sizes.append(len(words))
                if repeated.is_valid:
                    out = _covering(_positions(repeated), window, len(words))
                    words, gone = list(compress(words, ~out)), int(out.sum())
                removed.append(gone)
                texts.append(b" ".join(words))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string())})

    hits = _repeats(docs.mapInArrow(probes, PLACES), np.uint32, block, groups).checkpoint()
    repeated = _repeats(docs.join(hits, "doc_id", "left").mapInArrow(passages, PLACES), np.uint64, None, groups)
    return docs.join(repeated, "doc_id", "left").mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")
