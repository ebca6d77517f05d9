"""Differences between sources against plain Python, on documents made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plantsift.llm import source_divergence

SCHEMA = "lang string, source string, text string, term string, uses long"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows, least_docs=3, top=200):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    groups = sorted({(lang or "", source or "") for lang, source, *_ in rows})
    for lang, source, text, *_ in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = {t for t, n in docs[lang].items() if n >= least_docs}
        sources = [s for g, s in groups if g == lang]
        whole = sum((uses[lang, s] for s in sources), Counter())

        def shares(count):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (n + len(kept)) for t in kept}

        of, q = {s: shares(uses[lang, s]) for s in sources}, shares(whole)
        f = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(-sum(f(of[s][t], of[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-f(of[s][t], q[t]), t.encode(), t) for t in kept if uses[lang, s][t] and of[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, k) for k, (value, _, item) in enumerate(ranked, 1)}
    return out


def made_up_rows():
    rng = random.Random(11)
    words = ["the", "The", "stone", "extraordinary", "extraordinarily", "extraord", "é", "Éa", "naïve", "日本語の長い言葉です", "x" * 900, "x" * 901]
    rows = []
    for k in range(400):
        text = rng.choice([" ", "-", "1", "\n", "\x7f"]).join(rng.choices(words, weights=range(1, 13), k=rng.randrange(40)))
        rows.append((rng.choice(["en", "en", "de", None]), rng.choice(["hot"] * 5 + ["a", "B", "é", "", None]), text, "other", 7))
    return [*rows, ("none", "a", "7 !", None, None), ("none", "b", None, None, None), ("few", "a", "rare rare", None, None), ("en", "new", "", None, None)]


@pytest.mark.parametrize("bucket_rows", [5, 100_000])
def test_audit(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(source_divergence, "BUCKET_ROWS", bucket_rows)
    rows = made_up_rows()
    got = [tuple(r) for r in source_divergence.compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), top_terms=4).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, top=4)


def test_empty_table(spark):
    assert source_divergence.compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pointer_sort():
    rng = random.Random(2)
    words = [bytes(rng.choices(b"ab", k=rng.choice([1, 7, 8, 9, 16, 17, 30]))) for _ in range(3000)] + [b"a" * 5000, b"a" * 5001, b"a" * 5000]
    data = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = ends - [len(w) for w in words]
    order, first = source_divergence.sort_pointers(data, starts, ends)
    assert order.tolist() == sorted(range(len(words)), key=lambda k: (words[k], k))
    assert first.tolist() == [k == 0 or words[order[k]] != words[order[k - 1]] for k in range(len(words))]
