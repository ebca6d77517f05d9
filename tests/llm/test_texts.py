"""Text operators against plain Python, on small documents made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantsift.llm import benchmark_leaks, near_duplicates, personal_data, quality_rules, quoted_threads, repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORD = r"[^\x20\x09-\x0D]+"


def made_up_texts() -> list[str | None]:
    """Random prose with exact and near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["stone", "river", "Maple", "of", "the", "and"]) + str(rng.randrange(60)) for _ in range(n))
    base, passage = prose(300), prose(50)
    near = base.split()
    near[40], near[200] = "changed", "too"
    farther = list(near)
    farther[90], farther[150] = "again", "once"
    return [
        None, "", " \n\t ", "one", "one", "ONE", base, base.upper(), " ".join(near), " ".join(farther), base, prose(80) + " " + passage,
        passage + "\n" + prose(10), "a b c a b c a b", "line\nline\n\n \nother\nline", "é\u3000ü " * 60, "x" * 50_000, prose(20_000), "#$% a|b <c> & *", *(prose(70) for _ in range(12)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    langs = [None, "en", "fr"]
    return spark.createDataFrame([(k, t, langs[k % 3], None, None, "other") for k, t in enumerate(texts)], SCHEMA).repartition(3)


def words(text):
    return re.findall(WORD, text or "")


def test_quality_counts(docs):
    found = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    for k, text in enumerate(made_up_texts()):
        w, runs = words(text), defaultdict(list)
        for i in range(len(w) - 2):
            runs[tuple(w[i : i + 3])].append(i)
        covered = {j for at in runs.values() if len(at) > 1 for i in at for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_cutoffs_need_proof(spark):
    """2,000 labelled good documents prove a cutoff, 100 can't; severe bad documents then go."""
    rows = [(k, lang, 0.1 if k % 5 else 5.0) for lang, low, n in (("en", 0, 5000), (None, 10_000, 100)) for k in range(low, low + n)]
    measured = spark.createDataFrame([(*r, 100, 0) for r in rows], "doc_id long, lang string, severity double, n_words long, n_repeat_words long")
    labels = measured.select("doc_id", F.when(F.col("severity") < 1, 1).otherwise(0).alias("quality"))
    cutoffs = quality_rules.certified_cutoffs(measured, labels)
    assert [r.lang for r in cutoffs.collect()] == ["en"]
    kept = quality_rules.apply_rules(measured, cutoffs).groupBy("lang").agg(F.count_if("kept").alias("n")).collect()
    assert {r.lang: r.n for r in kept} == {"en": 4000, None: 100}
    assert quality_rules.apply_rules(measured.limit(0), quality_rules.certified_cutoffs(measured.limit(0), labels)).count() == 0


def test_binomial_tail(spark):
    from math import comb

    got = spark.range(1).select(*(quality_rules.binomial_tail(F.lit(n), F.lit(k).cast("long"), 0.03) for n, k in ((200, 0), (200, 3), (50, 7)))).first()
    assert np.allclose(got, [sum(comb(n, i) * 0.03**i * 0.97 ** (n - i) for i in range(k + 1)) for n, k in ((200, 0), (200, 3), (50, 7))])


def test_near_duplicates(docs):
    texts, sets = made_up_texts(), {}
    for k, text in enumerate(texts):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_large_nodes_branch_and_are_cut(docs, monkeypatch):
    """With tiny nodes, the same groups come out of deeper levels and pairs of blocks."""
    whole = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()))
    monkeypatch.setattr(near_duplicates, "NODE", 2)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == whole


def test_repeated_passages(docs):
    texts = dict(enumerate(map(words, made_up_texts())))
    starts = Counter(tuple(w[i : i + 35]) for w in texts.values() for i in range(len(w) - 34))
    for r in repeated_passages.remove_repeats(docs).collect():
        w = texts[r.doc_id]
        gone = {j for i in range(len(w) - 34) if starts[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (r.n_words, r.n_removed, r.text) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_personal_data(spark):
    """Addresses and numbers are made up."""
    texts = {
        "a@b.c_x@d.e, me@x.org.": "email:0:5,email:5:11,email:13:21", "é 10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8": "ip:2:12,ip:23:30,ip:31:38",
        "4111 1111-1111 1111": "card:0:19", "4111 1111 1111 1112": "", "+1 (555) 010-9999 x": "phone:0:17", "DE89 3704 0044 0532 0130 00": "iban:0:27",
        "DE89 3704 0044 0532 0130 00 BIC": "iban:0:27", "GB82WEST12345698765432 2024 EUR": "iban:0:22",
        "call 555-010-9999 or 555-010-8888, 555-010-7777": "local_phone:5:17,local_phone:21:33,local_phone:35:47",
        "call 555-010-9999": "local_phone:5:17", "part 555-010-9999": "", "": "", None: "", "7" * 30_000: "", "﷐a@b.cd": "email:1:7",
    }
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs).select("doc_id", personal_data.spell(F.col("spans")).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in found} == dict(enumerate(texts.values()))


def test_benchmark_leaks(spark, docs):
    item = "Which metal melts in a warm hand, shines like silver and sinks in water? The answer is gallium metal."
    reworded = item.replace("shines like", "looks like").replace("Which metal", "What metal").upper()
    rows = [(100, "words before it. " * 9 + item + " and after"), (101, reworded), (102, "The answer is in a warm hand."), (103, None)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(texts, benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(100, 1), (101, 1)]
    assert benchmark_leaks.find_leaks(texts.limit(0), benchmark).count() == 0
    assert benchmark_leaks.find_leaks(texts, benchmark.limit(0)).count() == 0


def test_short_items(spark):
    """Items of a few words are found word for word, those of one to three only as a whole text, whatever else the benchmark has."""
    items = {1: "Who built the tower?", 2: "A tower", 3: "who built the TOWER", 4: "?!", 5: "long item " * 10}
    texts = {1: "Say who built -- the tower here", 2: "who built the", 3: "tower who built the new tower", 4: "a tower.", 5: "see a tower", 6: None}
    make = lambda rows, key: spark.createDataFrame(list(rows.items()), f"{key} long, text string").coalesce(1)
    for known in (items, {k: t for k, t in items.items() if k < 5}):
        found = benchmark_leaks.find_leaks(make(texts, "doc_id"), make(known, "item_id"))
        assert sorted(map(tuple, found.collect())) == [(1, 1, 1.0), (1, 3, 1.0), (4, 2, 1.0)]


def test_blocks_of_items(spark, monkeypatch):
    """Many small blocks, a few for each pass over the documents, find what one block finds."""
    monkeypatch.setattr(benchmark_leaks, "BLOCK_PASSAGES", 5)
    monkeypatch.setattr(benchmark_leaks, "SCAN_BLOCKS", 3)
    rng = random.Random(4)
    items = [" ".join(f"w{rng.randrange(900)}" for _ in range(30)) for _ in range(40)]
    docs = spark.createDataFrame([(k, f"{items[k]} {items[-1 - k]}") for k in range(20)], "doc_id long, text string")
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted((k, i) for k in range(20) for i in (k, 39 - k))


def test_widespread_leaks(spark):
    """Items that a third of the documents hold, or whose words all documents use, are found everywhere."""
    rng = random.Random(3)
    item = "Which metal melts in a warm hand, shines like silver and sinks in water? The answer is gallium metal."
    everyday = "The man and the boy went to the house by the river and had a good day."
    used = everyday.lower().replace(".", "").split()
    texts = [" ".join(rng.sample(used, len(used)) + [f"w{rng.randrange(500)}" for _ in range(80)]) + (f" {item}" if k % 3 == 0 else "") for k in range(90)]
    rows = [*enumerate(texts), (90, f"{texts[1]} {everyday}")]
    benchmark = spark.createDataFrame([(1, item), (2, everyday)], "item_id long, text string")
    found = benchmark_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [*((k, 1) for k in range(0, 90, 3)), (90, 2)]


def test_leaks_of_many_items(spark):
    """An item is found among words of hundreds of others that weigh more."""
    item = " ".join(f"own{k}" for k in range(30))
    benchmark = spark.createDataFrame([*((k, f"heavy{k} " * 20) for k in range(300)), (300, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"heavy1 heavy2 heavy3 {item} heavy4 heavy5 heavy6")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()] == [(1, 300)]


def test_separate_pairs_with_shared_boilerplate(spark, monkeypatch):
    """Pairs just above the limit are all found when most documents share a large node."""
    monkeypatch.setattr(near_duplicates, "NODE", 50)
    rng = random.Random(6)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    boilerplate, texts = prose(150), []
    for _ in range(700):
        own = prose(80)
        texts += [" ".join(boilerplate + own + prose(20)), " ".join(boilerplate + own + prose(20))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, least_percent=80)
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: k - k % 2 for k in range(1400)}


def test_partial_quotes(spark):
    """Replies find what they answer by one paragraph, by lines they answer between, and without older quotes. The messages are made up."""
    texts = {
        1: "The pump leaks.\n\nThe valve is stuck.\nThanks", 2: "Another matter\nThanks", 3: "Since when?\n> The valve is stuck.",
        4: "> The pump leaks.\nBadly?\n> Thanks\nWelcome", 5: "Since May.\n> Since when?", 6: "No idea\n> never written",
    }
    found = quoted_threads.build_conversations(spark.createDataFrame(list(texts.items()), "message_id long, text string")).collect()
    assert {r.message_id: (r.parent_id, r.conversation_id, r.depth) for r in found} == {
        1: (None, 1, 0), 2: (None, 2, 0), 3: (1, 1, 1), 4: (1, 1, 1), 5: (3, 1, 2), 6: (None, 6, 0),
    }


def test_quoted_lines_that_stood_elsewhere(spark):
    """Made-up messages: the parent is found though earlier and later ones have each line that is quoted. Other columns stay, whatever their names."""
    texts = {
        1: "The pump leaks.\nBye", 2: "The valve is stuck.\nHello", 3: "The pump leaks.\nThe valve is stuck.\nSince May.",
        40_000: "The pump leaks.\nReally", 40_001: "The valve is stuck.\nYes", 90_000: "Which one?\n> The pump leaks.\n> The valve is stuck.\nPlease say.",
    }
    rows = [(k, t, "a", "b", "c") for k, t in texts.items()]
    found = quoted_threads.build_conversations(spark.createDataFrame(rows, "message_id long, text string, key string, depth string, copy_of string"))
    assert {r.message_id: r.parent_id for r in found.collect()} == dict.fromkeys(texts) | {90_000: 3}
    assert found.filter("key = 'a'").count() == 6 and len(found.columns) == len(set(found.columns)) == 7
    assert quoted_threads.build_conversations(found.limit(0).select("message_id", "text")).count() == 0
