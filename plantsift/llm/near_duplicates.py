"""Near-duplicate documents by a chosen-path join of their shingle sets.

Every document has minwise tokens: the smallest shingle hashes in equal parts of the hash
range. Each tree first parts the documents by one token. Nodes that are still large branch on:
each member follows BRANCHES more tokens into child nodes, so similar documents stay together in
some branch while unrelated ones part. Small nodes are compared exhaustively, first by short
sketches, and those of their members that may be similar by their full sets. Trees repeat this. No token of a branch is used twice, so even a link whose nodes stay large
in all trees is missed less than once in a million at a similarity of 85 percent, and about
five times at 80.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantsift.functions.components import connected_components
from plantsift.functions.sizing import shared_dir
from plantsift.llm.words import distinct, folding, mix, read_words, slices, window_hashes

SHINGLE_WORDS = 5
TREES = 8
NODE = 2000
COLUMNS = 2048
LEVELS, BRANCHES = 3, 3

# A sketch holds the SKETCH smallest shingles. Similar sets share at least their similarity less
# SLACK of them; at 80 percent, fewer than one pair in a million shares less.
SKETCH = 64
SLACK = 25

_LOWER = folding()
_ORDERS = np.random.default_rng(7).integers(0, 2**31, LEVELS * TREES * BRANCHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles in lower case; a text under five words is one shingle, without words none."""
    for start, end in slices(texts):
        words = read_words(texts.slice(start, end - start), _LOWER)
        runs = window_hashes(words.hashes, SHINGLE_WORDS)
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            if last - first >= SHINGLE_WORDS:
                yield distinct(runs[first : last - SHINGLE_WORDS + 1])
            else:
                yield window_hashes(words.hashes[first:last], last - first) if last > first else np.zeros(0, np.uint64)


def least_by_part(shingles: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``parts`` equal parts of the hash range have shingles, and the smallest in each."""
    part = (shingles >> np.uint64(65 - parts.bit_length())).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    return part[first], shingles[first]


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """One token per tree; an empty part takes the token of the next part that has one."""
    part, least = least_by_part(shingles, TREES)
    at = np.searchsorted(part, np.arange(TREES)) % len(part)
    return mix(least[at] + np.arange(TREES, dtype=np.uint64)).view(np.int64)


def path_tokens(shingles: np.ndarray) -> np.ndarray:
    """Tokens to branch by, BRANCHES for each level and tree: the least shingle in as many random orders."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.array([(high * order).min() for order in _ORDERS], np.uint32).view(np.int32)


def sign(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (sums over the whole set, equal for equal sets), ``tokens``, ``path`` (tokens to branch by) and ``sketch`` of every text."""
    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, tokens, paths, sketches = [], [], [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                same.append(f"{shingles.sum()}-{mix(shingles + np.uint64(1)).sum()}-{len(shingles)}" if len(shingles) else None)
                tokens.append(minwise_tokens(shingles) if len(shingles) else None)
                paths.append(path_tokens(shingles) if len(shingles) else None)
                sketches.append(shingles[:SKETCH].astype(np.uint32).tobytes())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "same": pa.array(same, pa.string()), "tokens": pa.array(tokens, pa.list_(pa.int64())),
                "path": pa.array(paths, pa.list_(pa.int32())), "sketch": pa.array(sketches, pa.binary()),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(signed, "doc_id long, n_shingles long, same string, tokens array<long>, path array<int>, sketch binary")


def branch(signed: DataFrame) -> DataFrame:
    """Small nodes of all trees as ``node``, ``doc_id``; of nodes with the same members, one.

    Nodes that stay large to the end are cut into blocks, and each pair of blocks is a node, so
    nothing is left out.
    """
    level = signed.select(F.posexplode("tokens").alias("tree", "node"), "doc_id")
    leaves = []
    for depth in range(LEVELS + 1):
        sizes = level.groupBy("node").agg(F.count("*").alias("n"), F.sum(F.shiftright(F.xxhash64("doc_id"), 24)).alias("members")).filter("n > 1").checkpoint()
        small = sizes.filter(F.col("n") <= NODE).groupBy("n", "members").agg(F.min("node").alias("node")).select("node")
        leaves.append(level.select("node", "doc_id").join(small, "node"))
        large = sizes.filter(F.col("n") > NODE)
        if depth == LEVELS:
            large = large.groupBy("n", "members").agg(F.min("node").alias("node"))
        large = large.select("node", "n")
        if large.isEmpty():
            break
        level = level.join(large, "node")
        if depth < LEVELS:
            chosen = F.slice("path", (F.col("tree") + depth * TREES) * BRANCHES + 1, BRANCHES)
            children = F.transform(chosen, lambda token, k: F.xxhash64("node", k, token))
            level = level.join(signed.select("doc_id", "path"), "doc_id").select("tree", F.explode(children).alias("node"), "doc_id").checkpoint()
        else:
            blocks = F.ceil(2 * F.col("n") / NODE)
            cut = level.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            leaves.append(cut.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "doc_id"))
    return reduce(DataFrame.union, leaves)


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, as products of membership columns."""
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, code, count = np.unique(shingles, return_inverse=True, return_counts=True)
    order = np.argsort(code, kind="stable")
    order = order[count[code[order]] > 1]
    owner, code = owner[order], np.unique(code[order], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(code.max(initial=-1)) + 1, COLUMNS):
        low, high = np.searchsorted(code, [start, start + COLUMNS])
        members = np.zeros((len(sets), COLUMNS), np.float32)
        members[owner[low:high], code[low:high] - start] = 1
        shared += members @ members.T
    return shared


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each member, the first one that links reach."""
    np.fill_diagonal(linked, True)
    first = np.arange(len(linked))
    while True:
        near = np.where(linked, first, len(linked)).min(axis=1)
        near = np.minimum(near, near[near])
        if (near == first).all():
            return first
        first = near


def link_members(sets: list[np.ndarray], least_percent: int) -> np.ndarray:
    """For each set, the first one that links reach. Links share ``least_percent`` percent of their union."""
    shared, sizes = shared_shingles(sets).astype(np.int64), np.array([len(x) for x in sets])
    return first_reached(100 * shared >= least_percent * (sizes[:, None] + sizes - shared))


def link_sketches(sketches: list[np.ndarray], least_percent: int) -> np.ndarray:
    """For each sketch, the first one reached over sketches that share enough to be of similar sets."""
    shared, sizes = shared_shingles(sketches).astype(np.int64), np.array([len(x) for x in sketches])
    return first_reached(100 * shared >= (least_percent - SLACK) * np.minimum(sizes[:, None], sizes))


def likely_groups(nodes: DataFrame, sketches: DataFrame, least_percent: int) -> DataFrame:
    """Members of nodes that may be similar, as ``likely``, ``doc_id``; a group that several nodes find is one."""
    def group(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        first = link_sketches([np.frombuffer(x.as_buffer(), np.uint32) for x in table["sketch"]], least_percent)
        size, key = np.bincount(first, minlength=len(ids)), np.zeros(len(ids), np.uint64)
        np.add.at(key, first, mix(ids.view(np.uint64) + np.uint64(1)))
        chosen = size[first] > 1
        return pa.table({"likely": mix(key + size.astype(np.uint64))[first[chosen]].view(np.int64), "doc_id": ids[chosen]})

    met = nodes.join(sketches, "doc_id").select("node", "doc_id", "sketch")
    return met.groupBy("node").applyInArrow(group, "likely long, doc_id long").distinct()


def find_links(groups: DataFrame, docs: DataFrame, least_percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that join the linked members of each group (``likely``, ``doc_id``), one for each member at most."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": pa.array([x.tobytes() for x in shingle_sets(batch["text"])], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        first = link_members([np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]], least_percent)
        joined = np.flatnonzero(first != np.arange(len(ids)))
        return pa.table({"a": ids[first[joined]], "b": ids[joined]})

    texts = docs.join(groups.select("doc_id").distinct(), "doc_id", "left_semi").select(F.col("doc_id").cast("long"), "text")
    full = texts.mapInArrow(sets, "doc_id long, shingles binary")
    return groups.join(full, "doc_id").select("likely", "doc_id", "shingles").groupBy("likely").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, least_percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for every document.

    Documents are linked if their sets of lower-cased five-word shingles share at least
    ``least_percent`` percent of their union. Documents with equal sets are compared once.
    Null and blank texts are linked with nothing. Document ids are unique.
    """
    shared_dir(docs.sparkSession)
    signed = sign(docs.select("doc_id", "text")).checkpoint()
    firsts = signed.filter("same IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("first_id"))
    known = signed.select("doc_id", "n_shingles", "same").join(firsts, "same", "left")
    distinct = signed.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "tokens", "path", "sketch").checkpoint()
    groups = likely_groups(branch(distinct), distinct.select("doc_id", "sketch"), least_percent).checkpoint()
    components = connected_components(find_links(groups, docs, least_percent)).select(F.col("node").alias("first_id"), "component")
    return known.join(components, "first_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
