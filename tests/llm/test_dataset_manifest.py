"""The manifest against a plain computation of the same tree, on documents made up for the tests."""

import hashlib
import random

import pytest

from plantsift.llm import dataset_manifest

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, received string, tree string, place int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top node, and for every node its siblings on the way up."""
    at, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = i - i % 3
            beside[k].append("".join(nodes[run:i] + nodes[i + 1 : run + 3]))
            at[k] = i // 3
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    by_source = {}
    for r in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(r[1], []).append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([leaf(*r[:3]) for r in by_source[s]]) for s in order}
    root, above = climb([tops[s][0] for s in order])
    return {
        r[0]: (leaf(*r[:3]), tops[s][0], root, "".join([*tops[s][1][i], *above[k]]), r[2] == r[3])
        for k, s in enumerate(order) for i, r in enumerate(by_source[s])
    }


@pytest.mark.parametrize("rounds", [1, 2, 7])
def test_manifest(spark, rounds):
    """Small superblocks give trees of several levels; the sources are a hot one, small ones, none and an empty name."""
    rng = random.Random(3)
    names = ["hot"] * 70 + [None, "", "é", "z", "one"] + [f"s{k}" for k in range(12)]
    rows = []
    for k in rng.sample(range(-50, 1000), 300):
        text = rng.choice([None, "", "a\nb", "ü" * 5, f"text {k}"])
        rows.append((k, rng.choice(names), text, text if k % 3 else "damaged", "other", 1))
    got = dataset_manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), FIELDS, received={"text": "received"}, rounds=rounds).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, "".join(r.proof), r.verified) for r in got} == expected(rows)
    assert len(got) == len(rows)
    assert all(dataset_manifest.fold(r.leaf, r.proof) == r.root for r in got)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert dataset_manifest.build_manifest(empty, FIELDS).collect() == []
    one = spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)
    row = dataset_manifest.build_manifest(one, FIELDS).first()
    assert row.leaf == row.subroot == row.root == leaf(1, None, None) and row.proof == [] and row.verified
    twice = spark.createDataFrame([(None, "a", "x" * 1_000_000, None, None, None)] * 2 + [(5, "a", "y", None, None, None)] * 2, SCHEMA)
    rows = dataset_manifest.build_manifest(twice, FIELDS).collect()
    assert len(rows) == 4 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
