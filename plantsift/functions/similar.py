"""Exact similarity join of texts by edit distance.

sim(a, b) = floor(100 * (m - d) / m), with d the code-point edit distance and m the longer length, is
at least t only if d <= tau = floor((100 - t) * m / 100).  The longer text is cut into tau + 1 pieces.
Going through the pieces from the left, there is a first one, number i, that no edit touches and that
has exactly i edits before it, so at most tau - i behind it.  The shorter text holds this piece, moved
by no more than these edits allow.  Texts therefore meet in an ordinary join on (length of the longer
text, piece number, piece), and only pairs that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sim_int(a: Column, b: Column) -> Column:
    """floor(100 * (m - d) / m); 0 when both are empty, and without a comparison when the lengths alone decide so."""
    m, least = F.greatest(F.length(a), F.length(b)), F.least(F.length(a), F.length(b))
    return F.when(m > 100 * least, F.lit(0)).when(m == 0, F.lit(0)).otherwise(F.floor(100 * (m - F.levenshtein(a, b)) / m)).cast("int")


def _edits(length: Column, threshold: int) -> Column:
    return F.floor((100 - threshold) * length / 100).cast("int")


def _piece(length: Column, edits: Column, i: Column) -> tuple[Column, Column]:
    """Start and length of piece ``i`` of a text that is cut into edits + 1 pieces."""
    start = F.floor(i * length / (edits + 1)).cast("int")
    return start, F.floor((i + 1) * length / (edits + 1)).cast("int") - start


def _as_longer(text: Column, threshold: int) -> Column:
    """Join keys of a text for all texts that are no longer than it."""
    m = F.length(text)
    tau = _edits(m, threshold)

    def key(i: Column) -> Column:
        start, size = _piece(m, tau, i)
        return F.xxhash64(m, i, F.substring(text, start + 1, size))

    return F.transform(F.sequence(F.lit(0), tau), key)


def _as_shorter(text: Column, threshold: int) -> Column:
    """Join keys of a text for all texts that are at least as long."""
    n = F.length(text)

    def for_length(m: Column) -> Column:
        tau = _edits(m, threshold)

        def for_piece(i: Column) -> Column:
            start, size = _piece(m, tau, i)
            low = F.greatest(-i, n - m - tau + i, -start)
            high = F.least(i, n - m + tau - i, n - size - start)
            moves = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
            return F.transform(moves, lambda by: F.xxhash64(m, i, F.substring(text, start + by + 1, size)))

        return F.flatten(F.transform(F.sequence(F.lit(0), tau), for_piece))

    return F.flatten(F.transform(F.sequence(n, F.floor(100 * n / threshold).cast("int")), for_length))


def similar_texts(left: DataFrame, right: DataFrame, threshold: int) -> DataFrame:
    """All pairs of a text ``a`` of ``left`` and ``b`` of ``right`` with sim >= threshold (1 to 100): a, b, score.

    Both tables hold one column of distinct, non-empty texts, and each is read twice."""
    a, b = left.toDF("a"), right.toDF("b")
    keyed = lambda df, text, keys: df.select(text, F.explode(F.array_distinct(keys(F.col(text), threshold))).alias("key"))
    longer_a = keyed(a, "a", _as_longer).join(keyed(b, "b", _as_shorter), "key")
    longer_b = keyed(b, "b", _as_longer).join(keyed(a, "a", _as_shorter), "key").where(F.length("a") < F.length("b"))
    met = longer_a.select("a", "b").unionByName(longer_b.select("a", "b")).distinct()
    return met.withColumn("score", sim_int(F.col("a"), F.col("b"))).where(F.col("score") >= threshold)
