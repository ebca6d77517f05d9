"""Mix sources to target weights, in words.

Each source's documents are packed one after another into blocks of a fixed number of
words. Every output shard draws how many of its slots come from which source; the slots
of a source walk through a pseudorandom permutation of its blocks, once per pass, and a
join on the block's index brings in the words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantsift.functions.sizing import shared_dir

BLOCK_WORDS = 512
SHARD_SLOTS = 4096
CHUNK_DOCUMENTS = 4096

WORD = r"[^ \t-\r]+"


def source_key(source: str | Column = "source") -> Column:
    """Source as text that joins and sorts null last."""
    source = F.col(source) if isinstance(source, str) else source
    return F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source))


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source_key`` and ``size`` in words of every document."""
    return docs.select("doc_id", source_key().alias("source_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, share: float, most: float, passes: int = 0) -> DataFrame:
    """Words to take from each source of ``sizes`` (source_key, source_size, weight).

    ``passes`` whole copies of every source come first. The rest of ``share`` times all words
    is dealt by weight; no source gives more than ``most`` times its size, and what it can't
    give goes to the others by weight.
    """
    # One row per source. Sources reach their cap in the order of size per weight, so running
    # sums tell where the sharing stops at the first source that isn't full.
    room = (most - passes) * F.col("source_size")
    everything, order = Window.partitionBy(F.lit(1)), Window.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    words = (share - passes) * F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    level = words / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    full = F.col("level") * F.col("weight") >= room
    return (
        sizes.withColumn("level", level).withColumn("full", full)
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", passes * F.col("source_size") + F.when(F.col("full"), room).otherwise(F.col("weight") * F.col("level")))
        .drop("level", "full")
    )


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Image of each index under a pseudorandom permutation of ``range(size)``.

    A four-round Feistel network permutes the next power of four; indices that land outside
    the range walk on until they are inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            h = (right + np.uint64((key + turn * 0x9E3779B9) % 2**32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) & mask
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def draw_slots(targets: DataFrame, seed: int, block: int = BLOCK_WORDS, per_shard: int = SHARD_SLOTS) -> DataFrame:
    """Slots of the mix: ``shard``, ``slot``, ``source_key``, ``pass``, ``block`` and ``take``, the words to take.

    A source's slots fall on the shards by a multinomial draw, so that the counts in a shard
    vary as if each slot were drawn by weight while every source's total stays exact. The
    short block at a source's end closes each pass; the last slot is cut to the words still due.
    """
    shards = F.ceil(F.sum(F.ceil(F.col("target") / block)).over(Window.partitionBy(F.lit(1))) / per_shard)
    size, due = F.col("source_size"), F.col("due")
    counted = (
        targets.withColumn("shards", F.greatest(shards, F.lit(1)).cast("long")).withColumn("due", F.round("target").cast("long"))
        .filter(due > 0)
        .withColumn("blocks", F.ceil(size / block).cast("long"))
        .withColumn("slots", F.floor(due / size) * F.col("blocks") + F.ceil((due % size) / block))
    )

    def counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                rng = np.random.default_rng([seed, zlib.crc32(row.source_key.encode())])
                n = rng.multinomial(row.slots, np.full(row.shards, 1 / row.shards))
                shard = np.flatnonzero(n)
                first = np.cumsum(n) - n
                yield pd.DataFrame({"source_key": row.source_key, "source_size": row.source_size, "blocks": row.blocks, "due": row.due, "shard": shard, "first": first[shard], "n": n[shard]})

    def slots(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                slot = np.arange(row.first, row.first + row.n)
                turn, at = np.divmod(slot, row.blocks)
                full = row.source_size // block
                chosen = at.copy()
                key = zlib.crc32(f"{seed} {row.source_key}".encode())
                for t in np.unique(turn):
                    here = (turn == t) & (at < full)
                    chosen[here] = permuted(at[here], full, key + int(t))
                take = np.minimum(row.due - turn * row.source_size - at * block, block)
                yield pd.DataFrame({"shard": row.shard, "slot": slot, "source_key": row.source_key, "pass": turn, "block": chosen, "take": take})

    drawn = counted.select("source_key", "source_size", "blocks", "due", "slots", "shards").mapInPandas(
        counts, "source_key string, source_size long, blocks long, due long, shard long, first long, n long"
    )
    return drawn.repartition("source_key", "shard").mapInPandas(slots, "shard long, slot long, source_key string, pass long, block long, take long")


def pack_blocks(docs: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """Cut each source's words into blocks: the pieces of documents (``doc_id``, ``size``, ``source_key``).

    A piece has its ``block``, where it starts ``in_block``, its first word ``from_word`` and ``words``.
    Documents are dealt over chunks by the hash of their id, so that no source's running sum
    stands in one task.
    """
    chunks = docs.count() // CHUNK_DOCUMENTS + 1
    dealt = docs.filter("size > 0").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    sums = dealt.groupBy("source_key", "chunk").agg(F.sum("size").alias("words"))
    past = Window.partitionBy("source_key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("source_key", "chunk", F.coalesce(F.sum("words").over(past), F.lit(0)).alias("base"))
    earlier = Window.partitionBy("source_key", "chunk").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    first, end = F.greatest(F.col("at"), F.col("block") * block), F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block)
    return (
        dealt.join(bases, ["source_key", "chunk"]).withColumn("at", start)
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block))))
        .select("source_key", "block", "doc_id", (first - F.col("block") * block).alias("in_block"), (first - F.col("at")).alias("from_word"), (end - first).alias("words"))
    )


def mix_sources(docs: DataFrame, weights: DataFrame, share: float, most: float, passes: int = 0, seed: int = 1) -> DataFrame:
    """The mix as pieces of documents: ``shard``, ``slot``, ``pass``, ``in_block``, ``doc_id``, ``from_word``, ``words``.

    ``docs`` has ``doc_id``, ``source_key`` and ``size`` in words, ``weights`` has ``source_key`` and a
    positive ``weight``. A null source is a source of its own; empty documents and sources give nothing.
    """
    sizes = docs.groupBy("source_key").agg(F.sum("size").alias("source_size")).join(weights, "source_key")
    slots = draw_slots(source_targets(sizes, share, most, passes), seed)
    taken = F.least(F.col("words"), F.col("take") - F.col("in_block"))
    return (
        pack_blocks(docs).join(slots, ["source_key", "block"])
        .withColumn("words", taken).filter("words > 0")
        .select("shard", "slot", "source_key", "pass", "in_block", "doc_id", "from_word", "words")
    )


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights for the sources of ``sizes`` in ascending order, repeating ``cycle``; one row per source."""
    rank = F.row_number().over(Window.orderBy("source_key")) - 1
    return sizes.select("source_key", F.element_at(F.array(*map(F.lit, cycle)), (rank % len(cycle) + 1).cast("int")).cast("double").alias("weight"))


def mix_texts(docs: DataFrame, cycle: tuple[float, ...], share: float, most: float, passes: int = 0) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    The first ``passes`` passes give every document as it is. What the mix takes beyond them comes as
    pieces: parts of a text with its own white space, and ``n_chars`` to match. Sources weigh ``cycle``
    in turn, in ascending order. Rows that share a ``doc_id`` each give the pieces drawn for any of them.
    """
    shared_dir(docs.sparkSession)
    sizes = sized(docs).checkpoint()
    weights = cycled_weights(sizes.groupBy("source_key").agg(F.sum("size").alias("source_size")), cycle)
    beyond = mix_sources(sizes, weights, share, most, passes).filter(F.col("pass") >= passes)
    drawn = beyond.groupBy("doc_id").agg(F.collect_list(F.struct("from_word", "words")).alias("_pieces"))
    cut = docs.join(drawn, "doc_id").withColumn("_words", F.regexp_extract_all("text", F.lit(WORD + r"[ \t-\r]*"), F.lit(0)))
    texts = F.transform("_pieces", lambda p: F.rtrim(F.array_join(F.slice("_words", (p["from_word"] + 1).cast("int"), p["words"].cast("int")), "")))
    pieces = cut.withColumn("text", F.explode(texts)).withColumn("n_chars", F.length("text").cast("long"))
    return reduce(DataFrame.unionByName, [docs] * passes + [pieces.select(docs.columns)])
