"""Exact duplicates against a kept index, on small documents made up for the tests."""

import glob
import hashlib

import pytest

from plantsift.llm import exact_duplicates
from plantsift.functions.sizing import fresh_dir

SCHEMA = "doc_id long, text string, digest string, deal int, keep_id string"


def make(spark, rows):
    return spark.createDataFrame([(k, t, "other", 1, "x") for k, t in rows], SCHEMA)


def found(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect()), key=repr)


def test_deliveries_one_after_another(spark):
    path = fresh_dir(spark, "digests")
    exact_duplicates.create_index(spark, path, buckets=5)
    assert found(exact_duplicates.add_documents(make(spark, []), path)) == []
    first = make(spark, [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "a "), (None, "a"), (None, "only")])
    expected = sorted([(1, 2, 3, False), (2, 2, 3, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (None, 2, 3, False), (None, None, 1, True)], key=repr)
    assert found(exact_duplicates.add_documents(first, path)) == expected
    again = exact_duplicates.add_documents(first, path)
    assert found(again) == expected, "a repeated delivery changes nothing"
    later = exact_duplicates.add_documents(make(spark, [(9, "a"), (10, "new"), (11, "new"), (11, "new")]), path)
    assert found(later) == sorted([(9, 2, 1, False), (10, 11, 3, False), (11, 11, 3, True), (11, 11, 3, True)], key=repr)
    index = exact_duplicates.open_index(spark, path)
    texts = ["a", "", "a ", "only", "new"]
    assert sorted(bytes(r.digest).hex() for r in index.collect()) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in texts)


def test_a_common_text_and_a_long_one(spark):
    path = fresh_dir(spark, "digests")
    exact_duplicates.create_index(spark, path)
    rows = [(k, "same") for k in range(3000)] + [(5000, "x" * 2_000_000), (5001, "x" * 2_000_000)]
    result = exact_duplicates.add_documents(make(spark, rows).repartition(6), path).collect()
    assert {(r.keep_id, r.group_size) for r in result} == {(2999, 3000), (5001, 2)}
    assert sum(r.kept for r in result) == 2 and len(result) == 3002


def test_index_is_bucketed_and_stays_in_place(spark):
    path = fresh_dir(spark, "digests")
    exact_duplicates.create_index(spark, path, buckets=8)
    exact_duplicates.add_documents(make(spark, [(k, str(k)) for k in range(200)]), path)
    files = glob.glob(f"{path.removeprefix('file:')}/digests/*.parquet")
    assert len({f.rsplit("_", 1)[1] for f in files}) == 8
    index = exact_duplicates.open_index(spark, path)
    plan = index.groupBy("digest").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    with pytest.raises(FileNotFoundError):
        exact_duplicates.open_index(spark, path + "-missing")
