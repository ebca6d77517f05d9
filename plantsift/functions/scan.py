"""Prefix scans that stay parallel when one file or one session is huge.

Two order-dependent computations need running state: the forward fill of joined
records (a single order over the whole table) and the replay of chat sessions (an
order per session).  A plain window would put a whole table, or a whole hot
session, into one task.  Both scans here cut the order into bounded chunks,
compute each chunk's running values locally, summarise every chunk, carry the
summaries forward over the (much smaller) chunk table, and combine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNB = Window.unboundedPreceding


def moved_once(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys``, so that everything made from the result reads one shuffle."""
    # Without the condition, always true, each use would move its own choice of columns.
    return df.repartition(*keys).where((F.spark_partition_id() >= 0) | (F.hash(*df.columns) == 0))


# ---------------------------------------------------------------------------
# Global forward fill
# ---------------------------------------------------------------------------


def _ends(keys: list[str], order: list[Column | str]) -> Column:
    """Whether a row is the last of its ``keys`` in ``order``."""
    return F.lead(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*order)).isNull()


def _carry_over_ordered(chunks: DataFrame, order: list[str], cols: list[str], ranges: int) -> DataFrame:
    """For each row of ``chunks`` (one row per chunk, unique in ``order``), the last
    non-null value of every column among the rows strictly before it.

    The chunk table is range partitioned; each range is scanned locally and the
    range summaries (at most ``ranges`` rows, a fixed bound) are carried over in a
    single small window.
    """
    # Range partitioning reads its input twice, once for a sample.  Dealt out first, the chunks are computed once;
    # the condition, always true, keeps the two steps apart.
    dealt = chunks.repartition(ranges).where(F.spark_partition_id() >= 0)
    ranged = dealt.repartitionByRange(ranges, *[F.col(c).asc_nulls_first() for c in order]).withColumn(
        "_range", F.spark_partition_id()
    )
    w_inc = Window.partitionBy("_range").orderBy(*order).rowsBetween(_UNB, Window.currentRow)
    w_exc = Window.partitionBy("_range").orderBy(*order).rowsBetween(_UNB, -1)
    local = ranged.select(
        *order,
        "_range",
        *[F.last(c, ignorenulls=True).over(w_exc).alias(f"_x_{c}") for c in cols],
        *[F.last(c, ignorenulls=True).over(w_inc).alias(f"_i_{c}") for c in cols],
        _ends(["_range"], order).alias("_end"),
    )
    summary = local.where("_end").select("_range", *[F.col(f"_i_{c}").alias(f"_r_{c}") for c in cols])
    w_ranges = Window.orderBy("_range").rowsBetween(_UNB, -1)
    carried = summary.select(
        "_range", *[F.last(f"_r_{c}", ignorenulls=True).over(w_ranges).alias(f"_r_{c}") for c in cols]
    )
    return local.join(F.broadcast(carried), "_range", "left").select(
        *order, *[F.coalesce(F.col(f"_x_{c}"), F.col(f"_r_{c}")).alias(c) for c in cols]
    )


def forward_fill_ordered(
    df: DataFrame,
    major: str,
    minor: str,
    ties: list[str],
    fill_cols: list[str],
    bucket_rows: int = 4096,
    ranges: int | None = None,
    unpacked: dict[str, Column] | None = None,
) -> DataFrame:
    """Fill each null of ``fill_cols`` with the nearest earlier non-null value in the
    order (major, minor, *ties), ascending with nulls first, over the whole table.

    ``major`` and ``minor`` must be non-null (file name and row number).  Rows that are
    equal in the whole order must be copies of each other.  The rows are shuffled once:
    the chunk summaries read the same shuffle, and only they are moved again.
    ``unpacked`` are columns made from the others after that shuffle, so that the rows can
    move in a compact form.
    """
    if ranges is None:
        ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_keys = [major, "_bucket"]
    chunked = moved_once(df.withColumn("_bucket", F.floor(F.col(minor) / F.lit(bucket_rows))), *chunk_keys)
    chunked = chunked.withColumns(unpacked or {})
    all_cols = [*df.columns, *(unpacked or {})]
    in_order = [F.col(c).asc_nulls_first() for c in [minor, *ties]]
    w_inc = Window.partitionBy(*chunk_keys).orderBy(*in_order).rowsBetween(_UNB, Window.currentRow)
    local = chunked.select(
        *[c for c in all_cols if c not in fill_cols], "_bucket",
        *[F.last(c, ignorenulls=True).over(w_inc).alias(f"_f_{c}") for c in fill_cols],
        _ends(chunk_keys, in_order).alias("_end"),
    )
    summaries = local.where("_end").select(*chunk_keys, *[F.col(f"_f_{c}").alias(f"_c_{c}") for c in fill_cols])
    carry = _carry_over_ordered(summaries, chunk_keys, [f"_c_{c}" for c in fill_cols], ranges)
    return local.join(carry, chunk_keys, "left").select(
        *[F.coalesce(f"_f_{c}", f"_c_{c}").alias(c) if c in fill_cols else F.col(c) for c in all_cols]
    )


# ---------------------------------------------------------------------------
# Per-key (segmented) scan
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class ScanSpec:
    """One running value of a segmented scan.

    kind ``sum``: running sum of ``src`` (numeric).  kind ``max``: running maximum of
    ``src`` (any orderable type, nulls ignored).  kind ``state``: ``src`` is a
    transition array (state index -> next state index, 0-based) and the output is
    the state before the row, starting from ``start``.  ``inclusive`` applies to sum
    and max; states are always reported before the row.
    """

    out: str
    src: str
    kind: str
    inclusive: bool = True
    start: int = 0
    states: int = 0


def _apply_fns(fns: Column, start: Column) -> Column:
    return F.aggregate(fns, start, lambda s, f: F.element_at(f, s + 1))


def _compose_fns(fns: Column, states: int) -> Column:
    identity = F.sequence(F.lit(0), F.lit(states - 1))
    return F.aggregate(fns, identity, lambda acc, f: F.transform(acc, lambda s: F.element_at(f, s + 1)))


def segmented_scan(
    df: DataFrame,
    keys: list[str],
    pos: str,
    specs: list[ScanSpec],
    max_pos: int,
    chunk: int = 64,
    chunk_col: str | None = None,
) -> DataFrame:
    """Running values per key in ``pos`` order; (keys, pos) must be unique.

    Rows are cut into chunks of ``chunk`` consecutive positions.  Within a chunk a
    bounded window computes local running values; chunk summaries are scanned
    recursively (positions divided by ``chunk``) and carried in.  ``max_pos`` is an
    upper bound of ``pos`` (for example max(seq) read from the table), which fixes
    the recursion depth without inspecting the data.  ``chunk_col`` names a column that
    already holds ``pos`` divided by ``chunk``; rows partitioned by it aren't moved again.
    """
    c = chunk_col or f"_c_{pos}"
    data = df if chunk_col else df.withColumn(c, F.floor(F.col(pos) / F.lit(chunk)))
    part = [*keys, c]
    w_exc = Window.partitionBy(*part).orderBy(pos).rowsBetween(_UNB, -1)
    local_cols = []
    for s in specs:
        if s.kind == "state":
            local_cols.append(F.collect_list(s.src).over(w_exc).alias(f"_l_{s.out}"))
        elif s.kind == "sum":
            local_cols.append(F.coalesce(F.sum(s.src).over(w_exc), F.lit(0)).alias(f"_l_{s.out}"))
        elif s.kind == "max":
            local_cols.append(F.max(s.src).over(w_exc).alias(f"_l_{s.out}"))
        else:
            raise ValueError(f"unknown scan kind {s.kind}")
    local = data.select("*", *local_cols)

    if max_pos < chunk:
        carried = local
        carry = {s.out: None for s in specs}
    else:
        aggs = []
        for s in specs:
            name = f"_src_{s.out}"
            if s.kind == "state":
                fns = F.transform(
                    F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(s.src).alias("f")))),
                    lambda x: x["f"],
                )
                aggs.append(_compose_fns(fns, s.states).alias(name))
            elif s.kind == "sum":
                aggs.append(F.sum(s.src).alias(name))
            else:
                aggs.append(F.max(s.src).alias(name))
        summaries = data.groupBy(*part).agg(*aggs)
        inner = [ScanSpec(f"_t_{s.out}", f"_src_{s.out}", s.kind, False, s.start, s.states) for s in specs]
        scanned = segmented_scan(summaries, keys, c, inner, max_pos // chunk, chunk).select(
            *part, *[f"_t_{s.out}" for s in specs]
        )
        carried = local.join(scanned, part, "left")
        carry = {s.out: F.col(f"_t_{s.out}") for s in specs}

    outs = []
    for s in specs:
        loc = F.col(f"_l_{s.out}")
        car = carry[s.out]
        if s.kind == "state":
            start = F.lit(s.start) if car is None else car
            outs.append(_apply_fns(loc, start).alias(s.out))
        elif s.kind == "sum":
            exc = loc if car is None else loc + F.coalesce(car, F.lit(0))
            outs.append((exc + F.coalesce(F.col(s.src), F.lit(0)) if s.inclusive else exc).alias(s.out))
        else:
            exc = loc if car is None else F.greatest(loc, car)
            outs.append((F.greatest(exc, F.col(s.src)) if s.inclusive else exc).alias(s.out))
    return carried.select(*df.columns, *outs)


def global_rank(df: DataFrame, order: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``rank`` (0, 1, 2, ...) in the total order ``order`` (ascending, unique
    keys) without moving the whole table into one task.

    Rows are range partitioned; each range numbers its rows locally, and the
    ranges' row counts (at most ``ranges`` rows) are summed in order to give every
    range its offset.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(ranges, *[F.col(c).asc_nulls_first() for c in order]).withColumn(
        "_range", F.spark_partition_id()
    )
    w = Window.partitionBy("_range").orderBy(*order)
    local = ranged.withColumn("_rn", F.row_number().over(w) - 1)
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(_UNB, -1)), F.lit(0)).alias("_off"),
    )
    return local.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_off") + F.col("_rn")).alias("rank")
    )
