"""Archives, token files, mixing, URLs and threads, on small rows made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantsift.llm import quoted_threads, source_mixing, token_files, url_templates, warc

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_warc_round_trip(spark, tmp_path):
    pages = [(1, "http://a/\n b", b"same"), (2, None, b"same"), (3, "u", None), (4, "u", b""), (5, "é", bytes(range(256)) * 900)]
    warc.write_warc(spark.createDataFrame(pages, "record_id long, url string, payload binary"), f"{tmp_path}/w", "2024-01-01T00:00:00Z")
    found = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_warc(spark, f"{tmp_path}/w").collect()}
    assert {k: r.record_type for k, r in found.items()} == {1: "revisit", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    assert found[1].refers_to.endswith(":2") and found[1].payload_bytes == 4 and bytes(found[5].payload) == pages[4][2]
    assert all(r.problem is None for r in found.values())


def test_small_archives(spark, tmp_path):
    """One partition becomes many archives, each readable alone."""
    pages = spark.range(300).select(F.col("id").alias("record_id"), F.lit("u").alias("url"), F.encode(F.repeat(F.sha2(F.col("id").cast("string"), 256), 9), "UTF-8").alias("payload"))
    warc.write_warc(pages.coalesce(1), f"{tmp_path}/w", "2024-01-01T00:00:00Z", file_bytes=20_000)
    found = warc.read_warc(spark, f"{tmp_path}/w")
    assert found.filter("problem IS NULL").select("record_id").distinct().count() == found.count() == 300
    assert len(list((tmp_path / "w").glob("part-*"))) > 3
    warc.write_warc(pages.limit(0), f"{tmp_path}/none", "2024-01-01T00:00:00Z")
    assert warc.read_warc(spark, f"{tmp_path}/none").count() == 0


def test_broken_records_are_named():
    assert warc.parse_record(b"junk")["problem"] == "no WARC version line"
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nWARC-Date: d\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"
    assert "length" in warc.parse_record(record)["problem"]
    assert [p is not None for _, p in warc.read_frames(memoryview(b"\x28\xb5\x2f\xfdbroken"))] == [True]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer")
def test_token_files(spark, tmp_path):
    texts = ["Then, the end.", None, "", "don't 12 ÉTÉ!! \x1c a\u00a0b e\u0301t ß $$$", "<|endoftext|> x", "A<|startoftext|>b <|EndOfText|>", "word " * 3000]
    docs = spark.createDataFrame([(k * 7, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    for by_word in (True, False):
        path, start = f"{tmp_path}/{by_word}", 0
        token_files.write_token_files(docs, path, TOKENIZER, 2, by_word)
        for row, text in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), texts, strict=True):
            ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
            assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == ids
            start += len(ids)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer")
def test_small_token_files(spark, tmp_path):
    """Many files from few partitions give the same places; rows of one id follow each other by text."""
    rows = [(k // 2, f"{'b' if k % 2 else 'a'} {k * 7919} " * 20) for k in range(400)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    token_files.write_token_files(docs, f"{tmp_path}/t", TOKENIZER, 2, file_bytes=1_000)
    assert len(list((tmp_path / "t" / "ids").glob("part-*"))) > 10
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    for row, (doc_id, text) in zip(token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("start").collect(), rows, strict=True):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", TOKENIZER, 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_permutation():
    for size in (1, 2, 7, 64, 1000):
        assert sorted(source_mixing.permuted(np.arange(size), size, 3)) == list(range(size))


def test_mix(spark):
    docs = spark.createDataFrame([(k, f"s{k % 3}" if k % 4 else None, (k * 37) % 900) for k in range(400)], "doc_id long, source string, size long").select("doc_id", source_mixing.source_key().alias("source_key"), "size")
    sizes = docs.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weights = source_mixing.cycled_weights(sizes, (5.0, 2.0, 1.0))
    targets = {r.source_key: r for r in source_mixing.source_targets(sizes.join(weights, "source_key"), 1.5, 2.0).collect()}
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * sum(r.source_size for r in targets.values()))
    open_ = {r.target / r.weight for r in targets.values() if r.target < 2 * r.source_size}
    assert len(open_) <= 1 or max(open_) == pytest.approx(min(open_))
    mix = source_mixing.mix_sources(docs, weights, 1.5, 2.0)
    taken = {r.source_key: r.n for r in mix.groupBy("source_key").agg(F.sum("words").alias("n")).collect()}
    assert all(abs(taken.get(k, 0) - r.target) <= 1 for k, r in targets.items())
    assert mix.groupBy("doc_id").agg(F.sum("words").alias("n")).join(docs, "doc_id").filter("n > 2 * size").isEmpty()
    assert sorted(map(tuple, mix.collect())) == sorted(map(tuple, source_mixing.mix_sources(docs, weights, 1.5, 2.0).collect()))


def test_mixed_texts(spark):
    """Every document stays as it is; pieces beyond them are parts of their texts, half as many words in all."""
    texts = {k: "\n".join(f"  w{k}  x{j}" for j in range((k * 37) % 900)) for k in range(60)} | {60: None, 61: ""}
    docs = spark.createDataFrame([(k, t, f"s{k % 3}", None, "other") for k, t in texts.items()], "doc_id long, text string, source string, n_chars long, pieces string")
    found = source_mixing.mix_texts(docs, (5.0, 2.0, 1.0), 1.5, 2.0, passes=1).collect()
    pieces = [r for r in found if r.n_chars is not None]
    assert {r.doc_id: r.text for r in found if r.n_chars is None} == texts and len(found) == len(texts) + len(pieces)
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) and r.pieces == "other" for r in pieces)
    size = sum(len((t or "").split()) for t in texts.values())
    assert abs(sum(len(r.text.split()) for r in pieces) - size / 2) <= 3
    assert source_mixing.mix_texts(docs.limit(0), (5.0,), 1.5, 2.0, passes=1).count() == 0


def test_urls(spark):
    urls = ["HTTP://A.Example.ORG/es/1?x", "http://notexample.org", "x://b.com/de/7#t", None, "no url", "s://h.net?q/", "http://example.org/en/12"]
    urls += [f"http://c.com/{a}/{k}" for a in ("fr", "de") for k in range(60)]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(pages, rules).collect()}
    assert [found[k] for k in range(7)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("notexample.org", "", None, "allow"), ("b.com", "/de/7", "com/de/", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("h.net", "", None, "allow"), ("example.org", "/en/12", "example.org/en/1", "block"),
    ]
    assert len(found) == len(urls)


def test_threads(spark):
    """Invented mail: a chain of three, a second reply to its start, a copy, and messages without text."""
    mail = [
        (1, "Shall we meet?"), (2, "Yes, at noon.\n> Shall we  meet?"), (3, "Fine\n> Yes, at noon.\n>> shall we meet"), (4, "No\n>Shall we meet?"),
        (5, "Shall we meet?"), (6, None), (7, ""), (8, "Who?\n> never sent"),
    ]
    found = quoted_threads.build_conversations(spark.createDataFrame([(*m, "role") for m in mail], "message_id long, text string, role string"))
    rows = {r.message_id: (r.conversation_id, r.depth, r.text) for r in found.collect()}
    assert rows == {1: (1, 0, "Shall we meet?"), 2: (1, 1, "Yes, at noon."), 3: (1, 2, "Fine"), 4: (1, 1, "No"), 5: (1, 0, "Shall we meet?"), 6: (6, 0, ""), 7: (7, 0, ""), 8: (8, 0, "Who?")}
