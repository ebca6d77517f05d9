"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Every row is a leaf. The leaves of a source, in order, are hashed together in runs of three until one
node remains; the nodes of the sources are hashed alike into the root. A row's proof holds what stands
beside its node in every run on the way up, so a copy of the row can be checked against the root alone.

Trees are cut into superblocks of FAN ** ROUNDS leaves. Superblocks are reduced to their top nodes, those again,
and so on. On the way back, the nodes of every superblock are cogrouped with the proof of its top node,
and one function finishes the reduction, joins the proofs and folds the copies. No task holds more than
a superblock, whatever the size of a source; small sources share a task.

Null values count as different from empty ones. Leaves of equal order follow each other by digest. An
empty dataset has no rows and no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantsift.functions.sizing import bounded_broadcast, shared_dir

FAN = 3
ROUNDS = 7

NODES = "block long, name string, tree string, place long, n long, node string"
PROOFS = "block long, name string, node string, subroot string, root string, proof array<string>"
ROWS = "id {}, leaf string, subroot string, root string, proof array<string>, folded_root string"


def digest(*nodes: str) -> str:
    """Lower-case hex SHA-256 of the nodes' texts, one after another."""
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def fold(node: str, proof: Sequence[str]) -> str:
    """The root that a node and its proof lead to; the proof alternates between what stands before and after it."""
    for before, after in zip(proof[::2], proof[1::2]):
        node = digest(before, node, after)
    return node


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of all values, each as ``-`` for null, else its length in bytes, a colon and its text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _placed(leaves: DataFrame, order: str) -> DataFrame:
    """Adds ``place`` (from 0 in each ``tree``, by ``order`` and node) and ``n``, the tree's size.

    Rows are sorted in ranges and numbered there; the sizes of the ranges give every range its start.
    """
    by = ["tree", order, "node"]
    ranged = leaves.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("part")
    ).checkpoint()
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        "tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("n"),
    )
    return ranged.join(bounded_broadcast(starts), ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _grouped(nodes: DataFrame, groups: int, block: int) -> DataFrame:
    """Adds ``group``: the superblock of a large tree's node, one of ``groups`` shared ones for a small tree's."""
    large = F.xxhash64("tree", F.floor(F.col("place") / block))
    return nodes.withColumn("group", F.when(F.col("n") > block, large).otherwise(F.pmod(F.xxhash64("tree"), F.lit(groups))))


def _superblocks(frame: pd.DataFrame, rounds: int) -> Iterator[tuple[str, int, int, pd.DataFrame, list[list[str]]]]:
    """Tree, place above, tree size, rows and all levels of nodes, up to the single top node, of every superblock."""
    frame = frame.sort_values(["tree", "place"])
    trees, above = frame["tree"].to_numpy(), frame["place"].to_numpy() // FAN**rounds
    starts = np.flatnonzero(np.append(True, (trees[1:] != trees[:-1]) | (above[1:] != above[:-1]))) if len(frame) else []
    for low, high in zip(starts, [*starts[1:], len(frame)]):
        rows = frame.iloc[low:high]
        n = left = int(rows["n"].iloc[0])
        levels = [rows["node"].tolist()]
        while left > 1 and len(levels) <= rounds:
            last = levels[-1]
            levels.append([digest(*last[i : i + FAN]) for i in range(0, len(last), FAN)])
            left = -(-left // FAN)
        yield trees[low], int(above[low]), n, rows, levels


def _reduce(block: int, frame: pd.DataFrame, rounds: int) -> pd.DataFrame:
    """The top node of every superblock, placed in the next level of its tree."""
    tops = [(block, f"{above}:{tree}", tree, above, -(-n // FAN**rounds), levels[-1][0]) for tree, above, n, _, levels in _superblocks(frame, rounds)]
    return pd.DataFrame(tops, columns=["block", "name", "tree", "place", "n", "node"])


def _prove(nodes: pd.DataFrame, tops: pd.DataFrame, rounds: int) -> Iterator[tuple[pd.DataFrame, list, str, str]]:
    """Rows, their proofs up to the root, subroot and root of every superblock, given the proofs of the top nodes."""
    known = {name: rest for name, *rest in zip(tops["name"], tops["proof"], tops["subroot"], tops["root"])}
    for tree, above, _, rows, levels in _superblocks(nodes, rounds):
        proof, subroot, root = known[f"{above}:{tree}"]
        proofs = [list(proof)]
        for level in reversed(levels[:-1]):
            runs = [i - i % FAN for i in range(len(level))]
            proofs = [["".join(level[run:i]), "".join(level[i + 1 : run + FAN]), *proofs[i // FAN]] for i, run in enumerate(runs)]
        yield rows, proofs, subroot, root


def _prove_nodes(nodes: pd.DataFrame, tops: pd.DataFrame, rounds: int) -> pd.DataFrame:
    found = [
        rows[["block", "name", "node"]].assign(subroot=subroot, root=root, proof=proofs)
        for rows, proofs, subroot, root in _prove(nodes, tops, rounds)
    ]
    return pd.concat(found) if found else pd.DataFrame(columns=["block", "name", "node", "subroot", "root", "proof"])


def _prove_rows(nodes: pd.DataFrame, tops: pd.DataFrame, rounds: int) -> pd.DataFrame:
    found = [
        rows[["id"]].assign(leaf=rows["node"], subroot=subroot, root=root, proof=proofs, folded_root=list(map(fold, rows["received"], proofs)))
        for rows, proofs, subroot, root in _prove(nodes, tops, rounds)
    ]
    return pd.concat(found) if found else pd.DataFrame(columns=["id", "leaf", "subroot", "root", "proof", "folded_root"])


def build_manifest(
    docs: DataFrame, fields: Sequence[str], received: Mapping[str, str] | None = None, order: str = "doc_id", source: str = "source", rounds: int = ROUNDS,
) -> DataFrame:
    """Digests and proof of every row of ``docs``, and whether the copy of it that was received is intact.

    Leaves cover ``fields``; ``received`` names, for fields that a copy may have changed, the column with
    the copy's value. Returns the ``order`` column, ``leaf``, ``subroot`` (of its ``source``), ``root``,
    ``proof`` (see fold), ``folded_root`` (from the copy and the proof) and ``verified``. Superblocks
    hold ``rounds`` rounds of runs; the result doesn't depend on it.
    """
    shared_dir(docs.sparkSession)
    copied = received or {}
    leaves = docs.select(
        F.col(order).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),
        leaf_digest([F.col(f) for f in fields]).alias("node"), leaf_digest([F.col(copied.get(f, f)) for f in fields]).alias("received"),
    ).checkpoint()
    placed = _placed(leaves, "id")
    rows, largest = placed.agg(F.count("*"), F.max("n")).first()
    block = FAN**rounds
    groups = rows // block + 1

    def climb(nodes: DataFrame, size: int) -> list[DataFrame]:
        """The levels above ``nodes``, until no tree has more than one node."""
        levels = []
        while not levels or size > 1:
            nodes = _grouped(nodes, groups, block).groupBy("group").applyInPandas(lambda key, frame: _reduce(key[0], frame, rounds), NODES).checkpoint()
            levels.append(nodes)
            size = -(-size // block)
        return levels

    *inner, subroots = climb(placed.select("tree", "place", "n", "node"), largest or 0)
    sources = _placed(subroots.select("block", "name", F.col("tree").alias("source_key"), F.lit("").alias("tree"), "node"), "source_key").drop("source_key")
    upper = climb(sources, sources.count())

    no_proof = F.array().cast("array<string>").alias("proof")
    tops = upper[-1].select("block", "name", F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), no_proof)

    def descend(nodes: DataFrame, tops: DataFrame, prove: Callable, schema: str) -> DataFrame:
        pairs = _grouped(nodes, groups, block).groupBy("group").cogroup(tops.groupBy("block"))
        return pairs.applyInPandas(lambda nodes, tops: prove(nodes, tops, rounds), schema)

    for level in reversed(upper[:-1]):
        tops = descend(level, tops, _prove_nodes, PROOFS)
    tops = descend(sources, tops, _prove_nodes, PROOFS).withColumn("subroot", F.col("node"))
    for level in reversed(inner):
        tops = descend(level, tops, _prove_nodes, PROOFS)
    proved = descend(placed, tops, _prove_rows, ROWS.format(docs.schema[order].dataType.simpleString()))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", order)
