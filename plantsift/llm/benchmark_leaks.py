"""Find documents that contain benchmark items, reworded ones included.

Each block of benchmark passages spans a latent space: the right singular vectors of its TF-IDF
matrix, from a distributed randomised SVD of a rank that covers every passage of the block. All
windows of all documents are projected into it, and those with a high cosine to a passage are
candidates. A candidate is a leak if its words hold most of the item as a common subsequence, or
a good part of it with the whole answer. Short items, too few words for that, are found as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantsift.llm.words import Words, distinct, folding, read_words, slices, window_hashes

FEATURES = 1 << 16
SEGMENT, SEGMENTS = 16, 4
PASSAGE = 48
# Items of fewer words are found by exact match, and those of fewer than LEAST_RUN only as a whole text.
LEAST_WORDS, LEAST_RUN = 8, 4
BLOCK_PASSAGES, SCAN_BLOCKS = 256, 8

_FOLD = folding(r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~""")


class Item(NamedTuple):
    """A benchmark item: its words' hashes, and how many of the last ones are the answer."""

    item_id: int
    words: np.ndarray
    answer: int


def text_frequency(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many texts have each hashed word, and how many there are. The counts have a fixed size."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            n += len(batch)
            for start, end in slices(batch["text"]):
                words = read_words(batch["text"].slice(start, end - start), _FOLD)
                text = np.repeat(np.arange(end - start), np.diff(words.first))
                own = distinct(text * FEATURES + feature(words.hashes))
                seen += np.bincount(own % FEATURES, minlength=FEATURES)
        yield pa.record_batch({"seen": pa.array([np.append(seen, n).tobytes()], pa.binary())})

    counted = texts.select("text").mapInArrow(count, "seen binary").rdd.map(lambda row: np.frombuffer(row.seen, np.int64))
    seen = counted.treeAggregate(np.zeros(FEATURES + 1, np.int64), np.add, np.add, depth=3)
    return seen[:-1], int(seen[-1])


def feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def read_items(rows: Iterable[tuple[int, str | None]]) -> list[Item]:
    """Items with words. The last sentence is the answer."""
    found = []
    for item_id, text in rows:
        last = (text or "").rstrip(" \t\n.?!").replace("?", ".").rpartition(".")[2]
        words, answer = (read_words(pa.array([t]), _FOLD).hashes for t in (text or "", last))
        if len(words):
            found.append(Item(item_id, words, len(answer)))
    return found


def passages(items: list[Item], weight: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """TF-IDF rows of the passages of all items but short ones: number of the item, features and weights."""
    for k, item in enumerate(items):
        for start in range(0, max(1, len(item.words) - LEAST_WORDS), PASSAGE) if len(item.words) >= LEAST_WORDS else ():
            features, counts = np.unique(feature(item.words[start : start + PASSAGE]), return_counts=True)
            yield k, features, counts * weight[features]


def latent_space(benchmark: DataFrame, weight: np.ndarray, turns: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The features that benchmark passages use, and their coordinates in the latent space.

    Randomised SVD: a random start is multiplied by the Gram matrix of all passages, summed over
    Spark's partitions, and made orthogonal again, ``turns`` times. It has a column for every passage,
    so that each lies in the space whole.
    """
    rows = benchmark.select("item_id", "text").rdd.mapPartitions(lambda part: [[(f, w) for _, f, w in passages(read_items(part), weight)]])
    used = rows.map(lambda part: np.unique(np.concatenate([np.zeros(0, np.int64), *(f for f, _ in part)])))
    features = used.treeAggregate(np.zeros(0, np.int64), np.union1d, np.union1d)
    rank = rows.map(len).sum()
    basis = np.random.default_rng(1).standard_normal((len(features), min(rank, len(features))))

    def gram(part: list) -> np.ndarray:
        out = np.zeros_like(basis)
        for found, weights in part:
            at = np.searchsorted(features, found)
            out[at] += np.outer(weights, weights @ basis[at])
        return out

    for _ in range(turns):
        basis = np.linalg.qr(rows.map(gram).treeAggregate(np.zeros_like(basis), np.add, np.add))[0] if len(features) else basis
    return features, basis.astype(np.float32)


def common_subsequence(item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each prefix of ``item``, whether it lengthens the longest common subsequence with ``words``."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    whole = (1 << len(item)) - 1
    row = whole
    for word in words.tolist():
        if mask := places.get(word):
            both = row & mask
            row = (row + both | row - both) & whole
    return np.array([not row >> k & 1 for k in range(len(item))])


def is_leak(item: Item, words: np.ndarray, most: float = 0.8, part: float = 0.6) -> float | None:
    """Share of the item in ``words`` in its order, if it is at least ``most``, or ``part`` with the answer whole."""
    if np.isin(item.words, words).mean() < part:
        return None
    share = common_subsequence(item.words, words).mean()
    if share >= most:
        return float(share)
    answer = item.words[len(item.words) - item.answer :]
    if share >= part and item.answer >= 3 and common_subsequence(answer, words).all():
        return float(share)
    return None


class Block(NamedTuple):
    """Items and what their search needs: for each word feature its row in ``table``, the latent
    coordinates of a weighted word; for each passage its item, unit vector and least projection."""

    items: list[Item]
    row: np.ndarray
    table: np.ndarray
    owner: np.ndarray
    latent: np.ndarray
    faint: np.ndarray


def prepare(benchmark: DataFrame, weight: np.ndarray) -> Block:
    items = read_items(benchmark.collect())
    features, basis = latent_space(benchmark, weight)
    row = np.full(FEATURES, -1, np.int32)
    row[features] = np.arange(len(features))
    owner, latent = [], []
    for k, found, weights in passages(items, weight):
        owner.append(k)
        latent.append(weights @ basis[np.searchsorted(features, found)])
    owner, latent = np.array(owner, np.int64), np.array(latent, np.float32).reshape(len(owner), basis.shape[1])
    size = np.linalg.norm(latent, axis=1)
    some = size > 0
    # A window that holds an item has at least half of its weight.
    return Block(items, row, (basis * weight[features, None]).astype(np.float32), owner[some], (latent[some] / size[some, None]).T, 0.5 * size[some])


def short_leaks(items: list[Item], words: Words) -> Iterator[tuple[int, int]]:
    """Number of the text and the item for every short item whose words stand in a row, or are the whole text."""
    by_length: dict[int, dict[int, list[int]]] = {}
    for k, item in enumerate(items):
        if (n := len(item.words)) < LEAST_WORDS:
            by_length.setdefault(n, {}).setdefault(int(window_hashes(item.words, n)[0]), []).append(k)
    for n, runs in by_length.items():
        hashes = window_hashes(words.hashes, n)
        at = np.flatnonzero(np.isin(hashes, np.array(list(runs), np.uint64)))
        text = np.searchsorted(words.first, at, "right") - 1
        inside = at + n <= words.first[text + 1]
        if n < LEAST_RUN:
            inside &= (at == words.first[text]) & (at + n == words.first[text + 1])
        yield from {(t, k) for t, h in zip(text[inside].tolist(), hashes[at[inside]].tolist(), strict=True) for k in runs[h]}


def long_leaks(block: Block, words: Words, least_cosine: float) -> Iterator[tuple[int, int, float]]:
    """Number of the text, the item and its share for every longer item that a text contains."""
    sizes = np.diff(words.first)
    # Segments of each text, with empty ones after it so that no window spans two texts.
    first = np.concatenate([[0], np.cumsum(-(-sizes // SEGMENT) + SEGMENTS - 1)])
    position = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], sizes)
    segment = position // SEGMENT + np.repeat(first[:-1], sizes)
    rows = block.row[feature(words.hashes)]
    at = np.flatnonzero(rows >= 0)
    if not len(at):
        return
    used, begin = np.unique(segment[at], return_index=True)
    sums = np.zeros((first[-1] + SEGMENTS - 1, block.table.shape[1]), np.float32)
    sums[used] = np.add.reduceat(block.table[rows[at]], begin)
    windows = reduce(np.add, (sums[k : k + first[-1]] for k in range(SEGMENTS)))
    length = np.linalg.norm(windows, axis=1)
    strong = np.flatnonzero(length >= block.faint.min(initial=np.inf))
    along = windows[strong] @ block.latent
    window, passage = np.nonzero((along >= least_cosine * length[strong, None]) & (along >= block.faint))
    text = np.searchsorted(first, strong[window], "right") - 1
    done = set()
    for t, w, k in zip(text.tolist(), (strong[window] - first[text]).tolist(), block.owner[passage].tolist(), strict=True):
        if (t, k) in done:
            continue
        reach = len(block.items[k].words)
        low, high = max(0, w * SEGMENT - reach), (w + SEGMENTS) * SEGMENT + reach
        share = is_leak(block.items[k], words.hashes[words.first[t] + low : min(words.first[t] + high, words.first[t + 1])])
        if share is not None:
            done.add((t, k))
            yield t, k, share


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_cosine: float = 0.5) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` for every document and benchmark item that it contains.

    Case and punctuation don't count. Null and empty texts and items contain nothing. Items of four to
    seven words are found where they stand word for word, shorter ones where they are the whole text. The
    items are dealt over blocks of about BLOCK_PASSAGES passages; one pass over the documents serves SCAN_BLOCKS of them.
    """
    # Weights come from the benchmark alone: an item's words keep theirs however many documents it leaked into.
    seen, n = text_frequency(benchmark)
    weight = np.log((n + 1) / np.maximum(seen, 1))

    def search(blocks: list[Block]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(blocks)

        def leaks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for start, end in slices(batch["text"]):
                    words = read_words(batch["text"].slice(start, end - start), _FOLD)
                    for block in shared.value:
                        here = [*((t, k, 1.0) for t, k in short_leaks(block.items, words)), *long_leaks(block, words, least_cosine)]
                        found += [(batch["doc_id"][start + t].as_py(), block.items[k].item_id, share) for t, k, share in here]
                ids, items, shares = zip(*found, strict=True) if found else ((), (), ())
                yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "item_id": pa.array(items, pa.int64()), "share": pa.array(shares, pa.float64())})

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(leaks, "doc_id long, item_id long, share double")

    n_passages = benchmark.agg(F.sum(F.ceil(F.regexp_count("text", F.lit(r"\S+")) / PASSAGE))).first()[0] or 0
    n_blocks = max(1, round(n_passages / BLOCK_PASSAGES))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    block = lambda k: prepare(benchmark.filter(number == k).select("item_id", "text"), weight)
    return reduce(DataFrame.union, [search([block(k) for k in range(at, min(at + SCAN_BLOCKS, n_blocks))]) for at in range(0, n_blocks, SCAN_BLOCKS)])
