"""The whole pipeline over small tables made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer")
ITEM = "Which metal melts in a warm hand, shines like silver and sinks in water? The answer is gallium metal."


def write_tables(spark, folder, docs):
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, ITEM)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_pipeline(spark, tmp_path):
    """Clean documents stay; short ones, near copies and leaks go."""
    rng = random.Random(8)
    prose = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(120))
    clean = [prose() for _ in range(30)]
    texts = [*clean, clean[3] + " more", clean[4], "too short", None, "", f"{prose()} {ITEM} {prose()}"]
    write_tables(spark, tmp_path, [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)])
    found = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert {r.doc_id for r in found} == set(range(30))
    assert len(found) > 30 and [r.doc_id for r in found] == sorted(r.doc_id for r in found)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
