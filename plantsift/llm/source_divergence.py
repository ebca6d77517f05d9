"""How the sources of each language differ in their words.

A term is a run of letters and non-ASCII characters, A to Z lowered. Terms that at least LEAST_DOCS
documents of a language hold are kept. Every source of a language, and the language as a whole, gives
every kept term a smoothed share in billionths. The divergence of a share p from a share q is
(p - q)^2 / q, rounded down: summed over all kept terms for two sources, and for single terms that a
source uses more than its language does.

Words are counted by sorting pointers: every word of an Arrow buffer is a pointer to its first byte,
and a multikey quicksort with slices of eight bytes as its characters brings equal words together. A run
of equal pointers gives the uses and documents of a term, so words are never copied before they are counted.

Null texts, languages and sources count as empty. Sources without terms still appear. All arithmetic is
exact. A language without kept terms has divergences of 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantsift.functions.sizing import shared_dir

LEAST_DOCS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200

SORT_BYTES = 8 << 20
BUCKET_ROWS = 100_000
CELLS = 1 << 21

# Bytes of terms; every other byte, 0 here, ends one. A to Z become small letters.
_TERM = np.arange(256, dtype=np.uint8)
_TERM[65:91] += 32
_TERM[[*range(65), *range(91, 97), *range(123, 128)]] = 0


def sort_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the words ``data[start:end]`` by their bytes, and which of them begin a run of equal ones.

    Equal words keep their order. Each pass compares the next eight bytes, and only of words that are
    still equal to others and have bytes left. Words hold no zero bytes.
    """
    windows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    order, first = np.arange(len(starts)), np.zeros(len(starts), bool)
    first[:1] = True
    at, depth = order.copy(), 0
    while len(at):
        words = order[at]
        begin = np.minimum(starts[words] + depth, len(data))
        chars = windows[begin]
        chars[np.arange(8) >= (ends[words] - begin)[:, None]] = 0
        keys = chars.view(">u8")[:, 0].astype(np.uint64)
        by = np.lexsort((keys, np.cumsum(first[at])))
        order[at], keys = words[by], keys[by]
        first[at[1:]] |= keys[1:] != keys[:-1]
        depth += 8
        run = np.cumsum(first[at]) - 1
        longer = ends[order[at]] - starts[order[at]] > depth
        tied = (np.bincount(run) > 1) & (np.bincount(run, longer) > 0)
        at = at[tied[run]]
    return order, first


def _ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about SORT_BYTES of text each, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + SORT_BYTES, "right")))
        yield low, high
        low = high


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Uses and documents of every term in every language and source."""
    texts = pc.fill_null(batch["text"].cast(pa.large_string()), "")
    ended = pc.binary_join_element_wise(texts, *(pa.scalar(s, pa.large_string()) for s in ("", " ")))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[: len(ended) + 1]
    data = _TERM[np.frombuffer(ended.buffers()[2], np.uint8)[: offsets[-1]]]
    edges = np.flatnonzero(np.diff(data != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    rows = np.searchsorted(offsets, starts, "right") - 1

    langs, sources = (pc.fill_null(batch[c].cast(pa.string()), "").dictionary_encode() for c in ("lang", "source"))
    groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    by_group = np.argsort(groups[rows], kind="stable")
    starts, ends, rows = starts[by_group], ends[by_group], rows[by_group]

    order, first = sort_pointers(data, starts, ends)
    rows, group = rows[order], groups[rows[order]]
    first[1:] |= group[1:] != group[:-1]
    runs = np.flatnonzero(first)
    uses = np.diff(runs, append=len(order))
    new_row = first.copy()
    new_row[1:] |= rows[1:] != rows[:-1]
    docs = np.add.reduceat(new_row.astype(np.int64), runs) if len(runs) else runs
    body = data.tobytes()
    terms = [body[s:e] for s, e in zip(starts[order[runs]].tolist(), ends[order[runs]].tolist())]
    return pa.record_batch({
        "lang": langs.dictionary.take(pa.array(group[runs] // len(sources.dictionary))),
        "source": sources.dictionary.take(pa.array(group[runs] % len(sources.dictionary))),
        "term": pa.array(terms, pa.binary()).cast(pa.string()), "uses": uses, "docs": docs,
    })


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``uses`` and ``docs``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in _ranges(batch["text"]):
                yield _count_terms(batch.slice(low, high - low))

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, uses long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))


def _share(uses: str, all_uses: str, terms: str) -> Column:
    """The smoothed share of a term in billionths; decimals keep the product exact."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * cast({uses} + 1 as decimal(19, 0))) div cast({all_uses} + {terms} as decimal(20, 0))")


def _divergences(shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every source from every other, summed over the terms of one bucket.

    Terms and sources form a table of shares, made for as many terms at once as give CELLS cells.
    """
    sources = sources.reset_index(drop=True)
    size = len(sources)
    column = pd.Series(sources.index, sources["source"])[shares["source"]].to_numpy()
    row, terms = pd.factorize(shares["term"])
    order = np.argsort(row, kind="stable")
    row, column, share = row[order], column[order], shares["share"].to_numpy()[order]
    total, step = np.zeros((size, size), np.int64), max(1, CELLS // max(size, 1))
    for low in range(0, len(terms), step):
        table = np.tile(sources["no_use"].to_numpy(), (min(step, len(terms) - low), 1))
        a, b = np.searchsorted(row, (low, low + step))
        table[row[a:b] - low, column[a:b]] = share[a:b]
        for other in range(size):
            q = table[:, other : other + 1]
            total[:, other] += ((table - q) ** 2 // q).sum(axis=0)
    one, two = np.nonzero(~np.eye(size, dtype=bool))
    names = sources["source"].to_numpy()
    lang = sources["lang"].iloc[0] if size else None
    return pd.DataFrame({"lang": lang, "source": names[one], "item": names[two], "value": total[one, two]})


def compare_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergences between the sources of every language, and each source's most telling terms.

    Takes ``lang``, ``source`` and ``text``. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``, highest value first: in part ``pair`` every other source of the language, in part ``term`` the
    ``top_terms`` terms that the source uses more than its language does.
    """
    shared_dir(docs.sparkSession)
    same = Window.partitionBy("lang", "term")
    kept = count_terms(docs).select(
        "lang", "source", "term", "uses", F.sum("uses").over(same).alias("lang_uses"), F.sum("docs").over(same).alias("lang_docs"),
        (F.col("source") == F.min("source").over(same)).alias("first"),
    ).filter(F.col("lang_docs") >= least_docs).checkpoint()

    sizes = kept.groupBy("lang", "source").agg(F.sum("uses").alias("n"), F.count_if("first").alias("v"), F.count("*").alias("rows"))
    whole = Window.partitionBy("lang")
    zero = lambda name: F.coalesce(name, F.lit(0))
    found = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = found.join(sizes, ["lang", "source"], "left").select(
        "lang", "source", zero("n").alias("n"), F.sum(zero("n")).over(whole).alias("lang_n"), F.sum(zero("v")).over(whole).alias("terms"),
        (F.sum(zero("rows")).over(whole) / BUCKET_ROWS).cast("long").alias("last_bucket"),
    ).checkpoint()
    shared = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), F.col("last_bucket") + 1).alias("bucket"),
        _share("uses", "n", "terms").alias("share"), _share("lang_uses", "lang_n", "terms").alias("lang_share"),
    )

    no_use = F.when(F.col("terms") > 0, _share("0", "n", "terms")).otherwise(1).alias("no_use")
    everywhere = groups.select("lang", "source", no_use, F.explode(F.sequence(F.lit(0).cast("long"), "last_bucket")))
    everywhere = everywhere.toDF("lang", "source", "no_use", "bucket")  # new columns, apart from those of ``shared``
    pairs = (
        shared.select("lang", "bucket", "source", "term", "share").groupBy("lang", "bucket").cogroup(everywhere.groupBy("lang", "bucket"))
        .applyInPandas(_divergences, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    p, q = F.col("share"), F.col("lang_share")
    terms = shared.filter(p > q).select("lang", "source", F.col("term").alias("item"), F.expr("(share - lang_share) * (share - lang_share) div lang_share").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (
        pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
        .unionByName(terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank")).filter(F.col("rank") <= top_terms))
    )
